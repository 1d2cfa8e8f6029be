"""Backfill: bring exported history into a store and rebuild episode state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.operators.episodes import episode_state_merge
from fleetwatch.operators.validation import episode_flags
from fleetwatch.schemas import EPISODES, MOUNT_CHECKS
from fleetwatch.sources.tsv import import_tsv

QUARANTINE_SCHEMA = "table_name string, row_id bigint, rule string"


def required_missing(df: DataFrame, table: str, id_col: str, required: list[str]) -> DataFrame:
    """Rows whose required values are missing (or did not convert)."""
    broken = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(f"missing_{c}")) for c in required]))
    return df.select(F.lit(table).alias("table_name"), F.col(id_col).alias("row_id"), F.explode(broken).alias("rule"))


def history_backfill(store, checks_folder: str, episodes_folder: str, as_of) -> DataFrame:
    """Import exported checks and episodes, set aside rows that cannot be
    used (required values missing or unconvertible), record the rules the
    episodes break, store the imported history and the episodes rebuilt by
    ``episode_state_merge`` as new tables, and return the rebuilt episodes."""
    spark = store.spark
    checks = import_tsv(spark, checks_folder, "workstation_mount_status", MOUNT_CHECKS)
    stored = import_tsv(spark, episodes_folder, "mount_failures", EPISODES)
    check_bad = required_missing(checks, "workstation_mount_status", "id", ["id", "timestamp", "workstation", "mount_point", "status"])
    episode_bad = required_missing(stored, "mount_failures", "id", ["id", "workstation", "mount_point", "first_failure", "last_failure"])
    quarantine = check_bad.unionByName(episode_bad).unionByName(episode_flags(stored))
    store.replace("quarantine", quarantine, note="backfill")
    checks = checks.join(check_bad.select(F.col("row_id").alias("id")).distinct(), "id", "left_anti")
    stored = stored.join(episode_bad.select(F.col("row_id").alias("id")).distinct(), "id", "left_anti")
    store.replace("workstation_mount_status", checks, note="backfill")
    store.replace("mount_failures", episode_state_merge(stored, store.read("workstation_mount_status"), as_of), note="backfill")
    return store.read("mount_failures")
