"""Ingestion of captured probe output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NORMALISED_COLUMNS = (
    "seq", "cycle_ts", "timestamp", "received_at", "workstation", "probe", "mount_point",
    "software_name", "exit_code", "ok", "stdout", "stderr", "timed_out", "monitored_by",
)


def _drop_final_newline(text) -> F.Column:
    """Remove exactly one trailing line feed; other trailing whitespace stays."""
    return F.when(text.endswith("\n"), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(F.coalesce(text, F.lit("")))


def drop_redeliveries(raw: DataFrame) -> DataFrame:
    """One row per capture.  A re-delivery repeats every column of the
    capture (only its load time may differ, and the earliest is kept), so
    the rows are grouped on all other columns.  Grouping on every column,
    rather than on ``seq`` alone, keeps the aggregation hash-based (no
    per-column "first" over long text, which would force a sort) and lets
    filters on any column, such as the probe kind, reach the Parquet scan
    below the de-duplication."""
    keys = [c for c in raw.columns if c != "received_at"]
    if "received_at" not in raw.columns:
        return raw.distinct()
    return raw.groupBy(*keys).agg(F.min("received_at").alias("received_at")).select(*raw.columns)


def ingest_probes(raw: DataFrame, accepted_codes=(0,)) -> DataFrame:
    """Normalised captures, one row per ``seq`` (re-deliveries are exact copies)."""
    return normalised(drop_redeliveries(raw), accepted_codes)


def normalised(raw: DataFrame, accepted_codes=(0,)) -> DataFrame:
    """Captures in one form: a timed-out command becomes exit code 255 with
    empty output, missing output becomes empty text without its final line
    feed, and ``ok`` marks a non-timed-out run whose code is accepted."""
    timed = F.coalesce(F.col("timed_out") == F.lit(True), F.lit(False))
    exit_code = F.when(timed, F.lit(255)).otherwise(F.col("exit_code")).cast("int")
    return raw.select(
        "seq", "cycle_ts", "timestamp", "received_at", "workstation", "probe", "mount_point",
        "software_name",
        exit_code.alias("exit_code"),
        (F.col("exit_code").isNotNull() & ~timed & F.col("exit_code").isin(*accepted_codes)).alias("ok"),
        F.when(timed, F.lit("")).otherwise(_drop_final_newline(F.col("stdout"))).alias("stdout"),
        F.when(timed, F.lit("")).otherwise(_drop_final_newline(F.col("stderr"))).alias("stderr"),
        "timed_out", "monitored_by",
    )
