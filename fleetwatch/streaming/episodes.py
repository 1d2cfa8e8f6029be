"""Failure episodes and outages kept current from streams of checks and
host observations.

Every change of an episode is written once, when no earlier row can arrive any more: as it
opens, grows and is resolved. Rows that still wait for earlier ones stay in the stream's state. A
result joins both, so it covers every row seen, while the waiting ones can still be joined by late ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwatch.functions.columns import ts_lit
from fleetwatch.operators.episodes import connectivity_episodes, failure_episodes
from fleetwatch.schemas import EPISODES, HOST_OBSERVATIONS, MOUNT_CHECKS, OUTAGES
from fleetwatch.sources.tables import data_files
from fleetwatch.streaming.ordered import EpisodeState, Fold, OrderedFold

DEFAULT_DELAY = dt.timedelta(hours=2)
END_OF_TIME = dt.datetime(9999, 12, 31)
CHECK_FACTS = StructType([MOUNT_CHECKS[name] for name in ("id", "timestamp", "workstation", "mount_point", "status")])
CONTACT_FACTS = StructType([HOST_OBSERVATIONS[name] for name in ("id", "timestamp", "workstation", "issue_type", "error_message", "is_online")])


class ChangeWriter:
    """Writes the episodes that a batch changed to a folder of their own under ``folder``.

    An open episode has changed if ``last_seen``, the time of its last failing row, is among the rows just folded.
    """

    def __init__(self, folder: str, schema: StructType, last_seen: str):
        self.folder, self.schema, self.last_seen = folder.rstrip("/"), schema, last_seen

    def __call__(self, episodes: DataFrame, batch_id: int, before: dt.datetime | None, until: dt.datetime) -> None:
        spark, path = episodes.sparkSession, f"{self.folder}/batch={batch_id}"
        changes = episodes if before is None else episodes.where(F.col("resolved") | (F.col(self.last_seen) > ts_lit(before)))
        if data_files(spark, path):  # written by an attempt that failed later on
            changes = changes.exceptAll(spark.read.schema(self.schema).parquet(path).select(*changes.columns))
        changes.write.mode("append").parquet(path)


def _resolved(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    if not data_files(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).select(*schema.fieldNames()).where("resolved")


def run_fold(rows: DataFrame, facts: StructType, target: OrderedFold, checkpoint: str, once: bool, interval: str):
    """Feeds a stream to ``target``: until all that is available is folded, or in the returned query."""
    writer = rows.select(*facts.fieldNames()).writeStream.foreachBatch(target).option("checkpointLocation", checkpoint)
    if not once:
        return writer.trigger(processingTime=interval).start()
    writer.trigger(availableNow=True).start().awaitTermination()


def _result(spark: SparkSession, folder: str, checkpoint: str, facts: StructType, schema: StructType, fold: Fold) -> DataFrame:
    state = EpisodeState(spark, checkpoint, facts, schema)
    return _resolved(spark, folder, schema).unionByName(fold(state.waiting(), END_OF_TIME, seeds=state.opened()))


def streamed_failure_episodes(spark: SparkSession, folder: str, checkpoint: str) -> DataFrame:
    """The failure episodes of every check that a stream has seen by its last finished batch."""
    return _result(spark, folder, checkpoint, CHECK_FACTS, EPISODES, failure_episodes)


def stream_failure_episodes(check_stream: DataFrame, folder: str, checkpoint: str, delay: dt.timedelta = DEFAULT_DELAY,
                            once: bool = True, interval: str = "1 minute", opened: DataFrame | None = None):
    """Keep failure episodes current as checks arrive, and write each change of one to ``folder``.

    With ``once`` the stream processes what is available and the episodes are returned, else the running query.
    ``opened`` may hold episodes that were open before the first check, one for each host and mount.
    """
    spark = check_stream.sparkSession
    target = OrderedFold(EpisodeState(spark, checkpoint, CHECK_FACTS, EPISODES), failure_episodes, delay,
                         ChangeWriter(folder, EPISODES, "last_failure"), opened)
    return run_fold(check_stream, CHECK_FACTS, target, checkpoint, once, interval) or streamed_failure_episodes(spark, folder, checkpoint)


def streamed_outages(spark: SparkSession, folder: str, checkpoint: str) -> DataFrame:
    """The outages of every observation that a stream has seen by its last finished batch."""
    return _result(spark, folder, checkpoint, CONTACT_FACTS, OUTAGES, connectivity_episodes)


def stream_connectivity_episodes(observation_stream: DataFrame, folder: str, checkpoint: str, delay: dt.timedelta = DEFAULT_DELAY,
                                 once: bool = True, interval: str = "1 minute"):
    """Keep outages current as host observations arrive, and write each change of one to ``folder``."""
    spark = observation_stream.sparkSession
    target = OrderedFold(EpisodeState(spark, checkpoint, CONTACT_FACTS, OUTAGES), connectivity_episodes, delay,
                         ChangeWriter(folder, OUTAGES, "timestamp"))
    return run_fold(observation_stream, CONTACT_FACTS, target, checkpoint, once, interval) or streamed_outages(spark, folder, checkpoint)
