"""Opening a store for SQL: every stored table as a view with its declared
schema, plus the standard report views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.operators import reports
from fleetwatch.schemas import STORED

# Names of the report views registered next to the tables.
REPORT_VIEWS = (
    "workstation_reliability", "software_summary", "recent_failures", "unresolved_failures",
    "attention_needed", "workstation_health", "issues_summary", "recent_mount_checks",
)


def load_tables(store, as_of, keep_hours: int = 168) -> DataFrame:
    """Register all seven stored tables (empty when never written) and the
    report views at ``as_of``; return (table_name, row_count)."""
    spark = store.spark
    tables = {name: store.read(name) for name in STORED}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    checks, hosts = tables["workstation_mount_status"], tables["workstation_status"]
    views = {
        "workstation_reliability": reports.workstation_reliability(checks, as_of, 7),
        "software_summary": reports.software_summary(tables["software_availability"], as_of, 7),
        "recent_failures": reports.recent_failure_summary(tables["mount_failures"], as_of, 24),
        "unresolved_failures": reports.unresolved_failures(tables["mount_failures"], as_of),
        "attention_needed": reports.hosts_needing_attention(hosts),
        "workstation_health": reports.workstation_health(hosts, tables["mount_failures"], tables["connectivity_issues"]),
        "issues_summary": reports.issues_summary(tables["mount_failures"], tables["connectivity_issues"]),
        "recent_mount_checks": reports.recent_mount_checks(checks, hosts, as_of, keep_hours),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out
