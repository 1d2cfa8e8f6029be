"""Appending new checks to the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.columns import ts_lit
from fleetwatch.schemas import MOUNT_CHECKS, SOFTWARE_CHECKS


def mount_check_defaults(rows: DataFrame, as_of) -> DataFrame:
    """Stored defaults: a missing time is ``as_of``, missing users 0 and a
    missing monitor ``unknown``."""
    filled = {
        "timestamp": F.coalesce(F.col("timestamp"), ts_lit(as_of)),
        "users_active": F.coalesce(F.col("users_active"), F.lit(0).cast("long")),
        "monitored_by": F.coalesce(F.col("monitored_by"), F.lit("unknown")),
    }
    return rows.select(*[filled.get(c, F.col(c)).alias(c) for c in MOUNT_CHECKS.fieldNames()])


def software_check_defaults(rows: DataFrame) -> DataFrame:
    """Stored defaults: check time 0 and the path ``<mount>/<package>``."""
    filled = {
        "check_time_ms": F.coalesce(F.col("check_time_ms"), F.lit(0.0)),
        "software_path": F.coalesce(F.col("software_path"), F.concat(F.col("mount_point"), F.lit("/"), F.col("software_name"))),
    }
    return rows.select(*[filled.get(c, F.col(c)).alias(c) for c in SOFTWARE_CHECKS.fieldNames()])


def append_mount_checks(store, rows: DataFrame, as_of) -> DataFrame:
    """Append checks to the date-partitioned history; ids already stored
    are skipped, so a replayed batch adds nothing.  Returns the rows added."""
    return store.append("workstation_mount_status", mount_check_defaults(rows, as_of), key=["id"], note="mount checks")


def append_software_checks(store, rows: DataFrame) -> DataFrame:
    return store.append("software_availability", software_check_defaults(rows), key=["id"], note="software checks")
