"""Reports over the stored tables: reliability, software availability,
recent failures, current status, host detail, attention and issue feeds.

Each report cuts facts to ``timestamp <= as_of`` before anything else, so
the past can be replayed, and filters on the raw time column so the bound
reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.columns import (
    age_hours_half_up,
    minus_days,
    minus_hours,
    pct_half_up,
    seconds_between,
    ts_lit,
)
from fleetwatch.functions.text import format_duration


def validate_keep_hours(keep_hours: int) -> int:
    """Retention is 1 to 720 hours; anything else is refused before work starts."""
    if isinstance(keep_hours, bool) or int(keep_hours) != keep_hours or not 1 <= int(keep_hours) <= 720:
        raise ValueError(f"keep_hours must be an integer from 1 to 720, got {keep_hours!r}")
    return int(keep_hours)


def workstation_reliability(checks: DataFrame, as_of, days: float = 7) -> DataFrame:
    """Per host over ``(as_of - days, as_of]``: total, successful (status
    exactly ``mounted``) and failed checks, the success rate in percent
    rounded half-up to two places, and the latest check time."""
    mounted = F.col("status") == "mounted"
    return (
        checks.filter((F.col("timestamp") > minus_days(as_of, days)) & (F.col("timestamp") <= ts_lit(as_of)))
        .groupBy("workstation")
        .agg(
            F.count(F.lit(1)).alias("total_checks"),
            F.count_if(mounted).alias("successful_checks"),
            F.max("timestamp").alias("last_check"),
        )
        .select(
            "workstation",
            "total_checks",
            "successful_checks",
            (F.col("total_checks") - F.col("successful_checks")).alias("failed_checks"),
            pct_half_up(F.col("successful_checks"), F.col("total_checks")).alias("success_rate"),
            "last_check",
        )
        .orderBy("workstation")
    )


def software_summary(software: DataFrame, as_of, days: float = 7) -> DataFrame:
    """Per host and package over ``[as_of - days, as_of]``: checks, accessible
    checks (null counts as not accessible), unrounded availability and the
    latest check.  Worst availability first."""
    return (
        software.filter((F.col("timestamp") >= minus_days(as_of, days)) & (F.col("timestamp") <= ts_lit(as_of)))
        .groupBy("workstation", "software_name")
        .agg(
            F.count(F.lit(1)).alias("total_checks"),
            F.count_if(F.col("is_accessible")).alias("accessible_count"),
            F.max("timestamp").alias("last_check"),
        )
        .select(
            "workstation",
            "software_name",
            "total_checks",
            "accessible_count",
            (F.lit(100.0) * F.col("accessible_count") / F.col("total_checks")).cast("double").alias("availability_pct"),
            "last_check",
        )
        .orderBy("availability_pct", "workstation", "software_name")
    )


def recent_failure_summary(episodes: DataFrame, as_of, hours: float = 24) -> DataFrame:
    """Per host, episodes (open or resolved) whose last failure falls in
    ``[as_of - hours, as_of]``: how many, on how many mounts, and their span."""
    return (
        episodes.filter(
            (F.col("last_failure") >= minus_hours(as_of, hours)) & (F.col("last_failure") <= ts_lit(as_of))
        )
        .groupBy("workstation")
        .agg(
            F.count(F.lit(1)).alias("failure_count"),
            F.count_distinct("mount_point").alias("affected_mounts"),
            F.min("first_failure").alias("earliest_failure"),
            F.max("last_failure").alias("latest_failure"),
        )
        .orderBy(F.desc("failure_count"), "workstation")
    )


def unresolved_failures(episodes: DataFrame, as_of) -> DataFrame:
    """Open episodes (resolved exactly false) begun by ``as_of``, with the
    fractional days they have been failing.  Most failures first."""
    return (
        episodes.filter((F.col("resolved") == F.lit(False)) & (F.col("first_failure") <= ts_lit(as_of)))
        .select(
            "id",
            "workstation",
            "mount_point",
            "first_failure",
            "last_failure",
            "failure_count",
            (seconds_between(ts_lit(as_of), F.col("first_failure")) / F.lit(86400.0)).alias("days_failing"),
        )
        .orderBy(F.desc_nulls_last("failure_count"), "first_failure", "id")
    )


def recent_connectivity_issues(outages: DataFrame, as_of, hours: float = 24) -> DataFrame:
    """Outages, open or resolved, last seen in ``(as_of - hours, as_of]``, newest first."""
    return (
        outages.filter((F.col("timestamp") > minus_hours(as_of, hours)) & (F.col("timestamp") <= ts_lit(as_of)))
        .select(
            "id", "workstation", "issue_type", "error_message", "timestamp",
            "resolved", "resolved_at", "duration_minutes",
        )
        .orderBy(F.desc("timestamp"), "id")
    )


def host_mount_history(checks: DataFrame, host: str, as_of, hours: float = 24) -> DataFrame:
    """One host's checks in ``(as_of - hours, as_of]``, newest first."""
    return (
        checks.filter(
            (F.col("workstation") == F.lit(host))
            & (F.col("timestamp") > minus_hours(as_of, hours))
            & (F.col("timestamp") <= ts_lit(as_of))
        )
        .select("mount_point", "status", "timestamp", "error_message")
        .orderBy(F.desc("timestamp"))
    )


def host_current_status(hosts: DataFrame, host: str) -> DataFrame:
    """The stored snapshot row of one host, or no row."""
    return hosts.filter(F.col("workstation") == F.lit(host)).select(
        "is_online", "active_users", "user_list", "last_check"
    )


def host_failures(episodes: DataFrame, host: str, as_of, hours: float = 24) -> DataFrame:
    """Episodes of one host that began in ``(as_of - hours, as_of]``; an older
    episode that is still open is left out.  Newest first."""
    return (
        episodes.filter(
            (F.col("workstation") == F.lit(host))
            & (F.col("first_failure") > minus_hours(as_of, hours))
            & (F.col("first_failure") <= ts_lit(as_of))
        )
        .select("id", "mount_point", "first_failure", "last_failure", "failure_count", "resolved")
        .orderBy(F.desc("first_failure"), "id")
    )


def hosts_needing_attention(hosts: DataFrame) -> DataFrame:
    """Every stored host with its next action: check connectivity when the
    status is known and not ``connected``, else check mounts when mount
    status is ``issues``, else monitor."""
    conn = F.col("connectivity_status")
    action = (
        F.when(conn.isNotNull() & (conn != "connected"), "Check connectivity")
        .when(F.col("mount_status") == "issues", "Check mounts")
        .otherwise("Monitor")
    )
    return hosts.select(
        "workstation", action.alias("action_needed"), "last_check", "last_connectivity_issue"
    )


def current_status(checks: DataFrame, hosts: DataFrame, as_of) -> DataFrame:
    """Latest check of every host and mount (all checks tied at the latest
    time), with the host's users and online flag; unknown hosts count as
    offline with no users.

    ``rank() == 1`` lets Spark drop non-top rows on the map side before the
    shuffle, so a host with a huge history does not move it all.
    """
    latest = Window.partitionBy("workstation", "mount_point").orderBy(F.desc("timestamp"))
    top = (
        checks.filter(F.col("timestamp") <= ts_lit(as_of))
        .select("workstation", "mount_point", "timestamp", "status")
        .withColumn("_rank", F.rank().over(latest))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )
    snapshot = hosts.select("workstation", "active_users", "is_online", "user_list")
    return (
        top.join(snapshot, "workstation", "left")
        .select(
            "workstation",
            "mount_point",
            "timestamp",
            "status",
            F.coalesce(F.col("active_users"), F.lit(0).cast("long")).alias("active_users"),
            F.coalesce(F.col("is_online"), F.lit(False)).alias("is_online"),
            "user_list",
        )
        .orderBy("workstation", "mount_point")
    )


def recent_mount_checks(checks: DataFrame, hosts: DataFrame, as_of, keep_hours: int = 168) -> DataFrame:
    """Checks within the retention window, each carrying its host's current
    online flag, connectivity and users (null for unknown hosts)."""
    keep_hours = validate_keep_hours(keep_hours)
    snapshot = hosts.select("workstation", "is_online", "connectivity_status", "active_users")
    recent = checks.filter(
        (F.col("timestamp") > minus_hours(as_of, keep_hours)) & (F.col("timestamp") <= ts_lit(as_of))
    )
    return recent.join(snapshot, "workstation", "left").select(*checks.columns, "is_online", "connectivity_status", "active_users")


def workstation_health(hosts: DataFrame, episodes: DataFrame, outages: DataFrame) -> DataFrame:
    """Every stored host with its number of failing mounts (distinct open
    episodes' mounts) and open outages.  Each side is aggregated before the
    join so no row is multiplied."""
    failing = (
        episodes.filter(F.col("resolved") == F.lit(False))
        .groupBy("workstation")
        .agg(F.count_distinct("mount_point").alias("failed_mounts"))
    )
    down = (
        outages.filter(F.col("resolved") == F.lit(False))
        .groupBy("workstation")
        .agg(F.count_distinct("id").alias("connectivity_issues"))
    )
    return (
        hosts.select("workstation", "is_online", "connectivity_status", "last_check", "mount_status", "active_users")
        .join(failing, "workstation", "left")
        .join(down, "workstation", "left")
        .select(
            "workstation", "is_online", "connectivity_status", "last_check", "mount_status", "active_users",
            F.coalesce("failed_mounts", F.lit(0).cast("long")).alias("failed_mounts"),
            F.coalesce("connectivity_issues", F.lit(0).cast("long")).alias("connectivity_issues"),
        )
    )


def issues_summary(episodes: DataFrame, outages: DataFrame) -> DataFrame:
    """One feed of open problems, newest first: failing mounts (by last
    failure) and open outages (by last sighting)."""
    mounts = episodes.filter(F.col("resolved") == F.lit(False)).select(
        F.lit("mount_failure").alias("issue_type"),
        "workstation",
        F.col("mount_point").alias("details"),
        F.col("last_failure").alias("timestamp"),
    )
    hosts = outages.filter(F.col("resolved") == F.lit(False)).select(
        F.lit("connectivity").alias("issue_type"),
        "workstation",
        F.concat(F.col("issue_type"), F.lit(": "), F.coalesce(F.col("error_message"), F.lit("No details"))).alias("details"),
        "timestamp",
    )
    return mounts.unionByName(hosts).orderBy(F.desc("timestamp"))


def failure_history(episodes: DataFrame, as_of, days: float = 7, limit: int = 50) -> DataFrame:
    """The newest ``limit`` episodes begun in ``[as_of - days, as_of]`` with
    a readable resolution and duration.  The limit is the report's purpose;
    Spark plans it as a top-k."""
    resolved = F.col("resolved") == F.lit(True)
    window = episodes.filter(
        (F.col("first_failure") >= minus_days(as_of, days)) & (F.col("first_failure") <= ts_lit(as_of))
    )
    top = window.orderBy(F.desc("first_failure"), "workstation", "mount_point").limit(int(limit))
    seconds = F.timestamp_diff("SECOND", F.col("first_failure"), F.col("resolved_at"))
    return top.select(
        "workstation",
        "mount_point",
        F.col("first_failure").alias("failed_at"),
        "last_failure",
        "failure_count",
        "resolved",
        "resolved_at",
        F.when(resolved, F.date_format("resolved_at", "yyyy-MM-dd HH:mm:ss")).otherwise(F.lit("Unresolved")).alias("resolved_text"),
        F.when(resolved & F.col("resolved_at").isNotNull(), format_duration(seconds)).otherwise(F.lit("Ongoing")).alias("duration"),
    )


def last_successful_check(checks: DataFrame, as_of) -> DataFrame:
    """Per host, the latest check with status exactly ``mounted`` on any mount."""
    return (
        checks.filter((F.col("status") == "mounted") & (F.col("timestamp") <= ts_lit(as_of)))
        .groupBy("workstation")
        .agg(F.max("timestamp").alias("last_successful_check"))
    )


def data_age(checks: DataFrame, as_of, tz: str = "America/Chicago") -> DataFrame:
    """Oldest and newest stored check in local time, their ages in hours
    (half-up, one decimal) and the number of checks up to ``as_of``."""
    agg = checks.filter(F.col("timestamp") <= ts_lit(as_of)).agg(
        F.min("timestamp").alias("_oldest"), F.max("timestamp").alias("_newest"), F.count(F.lit(1)).alias("total_rows")
    )
    return agg.select(
        F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("_oldest")).alias("oldest_local"),
        F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("_newest")).alias("newest_local"),
        age_hours_half_up(ts_lit(as_of), F.col("_oldest")).alias("oldest_age_hours"),
        age_hours_half_up(ts_lit(as_of), F.col("_newest")).alias("newest_age_hours"),
        "total_rows",
    )


RECORD_LABELS = (
    # Labels of the store's record counts, in display order.
    ("Mount status records", "workstation_mount_status"),
    ("Workstation status", "workstation_status"),
    ("Software checks", "software_availability"),
    ("Mount failures", "mount_failures"),
)


def record_counts_ordered(checks: DataFrame, hosts: DataFrame, software: DataFrame, episodes: DataFrame) -> DataFrame:
    """Labelled row counts with their display position ``_pos``."""
    frames = {
        "workstation_mount_status": checks,
        "workstation_status": hosts,
        "software_availability": software,
        "mount_failures": episodes,
    }
    parts = [
        frames[name].agg(F.count(F.lit(1)).alias("records")).select(
            F.lit(pos).alias("_pos"), F.lit(label).alias("table_name"), "records"
        )
        for pos, (label, name) in enumerate(RECORD_LABELS)
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy("_pos")


def record_counts(checks: DataFrame, hosts: DataFrame, software: DataFrame, episodes: DataFrame) -> DataFrame:
    """Row counts of the four main stored tables, labelled, in a fixed order."""
    return record_counts_ordered(checks, hosts, software, episodes).select("table_name", "records")
