"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.session import checkpoint_root


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the cluster's shared checkpoint folder.

    Later steps read the stored rows, so neither a second use nor a lost
    executor repeats the work behind them.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Like ``settled``, as a Parquet table: smaller on disk, and later steps read only the columns they use."""
    path = f"{checkpoint_root(df.sparkSession)}/table-{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_bytes(column: str = "text"):
    """UTF-8 bytes of a text column; a missing text counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")
