"""Declared schemas of every table.  Files are always read with these; no
schema is ever inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TS = TimestampNTZType()


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw captures: one row per command run on a host.
PROBE_RESULTS = _struct(
    ("seq", LongType()), ("cycle_ts", TS), ("timestamp", TS), ("received_at", TS),
    ("workstation", StringType()), ("probe", StringType()), ("mount_point", StringType()),
    ("software_name", StringType()), ("exit_code", IntegerType()), ("stdout", StringType()),
    ("stderr", StringType()), ("timed_out", BooleanType()), ("monitored_by", StringType()),
)

# Stored mount checks, one per host, mount and pass.
MOUNT_CHECKS = _struct(
    ("id", LongType()), ("timestamp", TS), ("workstation", StringType()), ("mount_point", StringType()),
    ("device", StringType()), ("filesystem", StringType()), ("status", StringType()),
    ("response_time_ms", DoubleType()), ("error_message", StringType()), ("action_taken", StringType()),
    ("users_active", LongType()), ("monitored_by", StringType()), ("slurm_job_id", StringType()),
)

# Stored package checks.
SOFTWARE_CHECKS = _struct(
    ("id", LongType()), ("timestamp", TS), ("workstation", StringType()), ("software_name", StringType()),
    ("mount_point", StringType()), ("software_path", StringType()), ("is_accessible", BooleanType()),
    ("check_time_ms", DoubleType()), ("error_message", StringType()),
)

# One contact attempt per host and pass.
HOST_OBSERVATIONS = _struct(
    ("id", LongType()), ("timestamp", TS), ("workstation", StringType()), ("is_online", BooleanType()),
    ("connectivity_status", StringType()), ("issue_type", StringType()), ("error_message", StringType()),
    ("active_users", LongType()), ("user_list", StringType()), ("mount_status", StringType()),
    ("checked_by", StringType()),
)

# Per-host snapshot.
HOST_STATUS = _struct(
    ("workstation", StringType()), ("is_online", BooleanType()), ("connectivity_status", StringType()),
    ("last_check", TS), ("last_connectivity_issue", TS), ("active_users", LongType()),
    ("user_list", StringType()), ("mount_status", StringType()), ("checked_by", StringType()),
    ("last_successful_check", TS),
)

# Mount failure episodes.
EPISODES = _struct(
    ("id", LongType()), ("workstation", StringType()), ("mount_point", StringType()),
    ("first_failure", TS), ("last_failure", TS), ("failure_count", LongType()),
    ("resolved", BooleanType()), ("resolved_at", TS),
)

# Host outages.
OUTAGES = _struct(
    ("id", LongType()), ("timestamp", TS), ("first_seen", TS), ("workstation", StringType()),
    ("issue_type", StringType()), ("error_message", StringType()), ("resolved", BooleanType()),
    ("resolved_at", TS), ("duration_minutes", DoubleType()),
)

# Alerts deferred during quiet hours.
OFF_HOURS_QUEUE = _struct(
    ("id", LongType()), ("detected_at", TS), ("workstation", StringType()), ("issue_type", StringType()),
    ("details", StringType()), ("notified", BooleanType()), ("notification_sent_at", TS),
)

# The retention policy, kept as a one-row table for export.
MONITOR_CONFIG = _struct(("id", LongType()), ("keep_hours", LongType()), ("aggressive_cleanup", BooleanType()))

# Configuration dimensions.
INVENTORY = _struct(("host_pos", LongType()), ("host", StringType()), ("mounts", ArrayType(StringType())))
SOFTWARE_SPEC = _struct(("mount", StringType()), ("software", ArrayType(StringType())))
NESTED_MOUNTS = _struct(("child", StringType()), ("parent", StringType()))
MUTED_HOSTS = _struct(("workstation", StringType()))

# Messages ready to send, and acknowledgements of digested queue rows.
OUTBOX = _struct(
    ("message_key", StringType()), ("kind", StringType()), ("sent_for", TS), ("sender", StringType()),
    ("recipients", ArrayType(StringType())), ("subject", StringType()), ("body", StringType()),
)
QUEUE_ACKS = _struct(("id", LongType()), ("notified", BooleanType()), ("notification_sent_at", TS))

# Normalised probe captures.
PROBES_NORMALISED = _struct(
    ("seq", LongType()), ("cycle_ts", TS), ("timestamp", TS), ("received_at", TS),
    ("workstation", StringType()), ("probe", StringType()), ("mount_point", StringType()),
    ("software_name", StringType()), ("exit_code", IntegerType()), ("ok", BooleanType()),
    ("stdout", StringType()), ("stderr", StringType()), ("timed_out", BooleanType()), ("monitored_by", StringType()),
)

# Episode keys already alerted on.
ALERT_KEYS = _struct(("workstation", StringType()), ("mount_point", StringType()), ("first_failure", TS), ("alert_at", TS))

# Rows set aside by validation, with the rule they break.
QUARANTINE = _struct(("table_name", StringType()), ("row_id", LongType()), ("rule", StringType()))

# Copies of the rows themselves, with every rule they break.
RULES = StructField("rules", ArrayType(StringType()))
QUARANTINED_PROBES = StructType([*PROBE_RESULTS.fields, RULES])
QUARANTINED_EPISODES = StructType([*EPISODES.fields, RULES])

# Checks of each day, host and mount, kept when the checks themselves expire, and the checks counted in them.
DAILY_CHECKS = _struct(("day", DateType()), ("workstation", StringType()), ("mount_point", StringType()), ("checks", LongType()),
                       ("successful", LongType()), ("first_failure_at", TS))
COUNTED_CHECKS = _struct(("id", LongType()), ("timestamp", TS))

# Passes whose results are stored.
PROCESSED_PASSES = _struct(("cycle_ts", TS), ("workstation", StringType()))

# What each pass was last reported as, and the parts of the stored tables before each run.
EVALUATED_PASSES = _struct(
    ("cycle_ts", TS), ("workstation", StringType()), ("seqs", ArrayType(LongType())), ("last_capture", TS), ("probed", BooleanType()),
    ("ping", _struct(("exit_code", IntegerType()), ("timestamp", TS), ("stderr", StringType()), ("monitored_by", StringType()))),
    ("host_pos", LongType()), ("online", BooleanType()), ("users", LongType()), ("user_list", StringType()),
    ("latest", _struct(("seq", LongType()), ("timestamp", TS))),
    ("mounts", ArrayType(_struct(
        ("seq", LongType()), ("timestamp", TS), ("monitored_by", StringType()), ("mount_pos", IntegerType()), ("mount_point", StringType()),
        ("listed_as", StringType()), ("nested", BooleanType()), ("missing", BooleanType()), ("device", StringType())))),
    ("software", ArrayType(_struct(
        ("spec_pos", LongType()), ("pkg_pos", IntegerType()), ("mount_point", StringType()), ("software_name", StringType()),
        ("is_accessible", BooleanType())))),
    ("issues", ArrayType(_struct(*[(name, StringType()) for name in ("type", "severity", "description", "mount_point", "software", "raw_error")]))),
    ("run", LongType()),
)
RUN_STARTS = _struct(("run", LongType()), ("table_name", StringType()), ("parts", ArrayType(StringType())))

# Alerts on mount failures that lasted, and where each one went.
FAILURE_ALERTS = _struct(("id", LongType()), ("workstation", StringType()), ("mount_point", StringType()), ("first_failure", TS),
                         ("alert_at", TS), ("route", StringType()))

# Lines of an imported file that could not be read.
SET_ASIDE_LINES = _struct(("table_name", StringType()), ("line", StringType()), ("reason", StringType()))

# Stored tables by name.
STORED = {
    "workstation_mount_status": MOUNT_CHECKS,
    "software_availability": SOFTWARE_CHECKS,
    "workstation_status": HOST_STATUS,
    "mount_failures": EPISODES,
    "connectivity_issues": OUTAGES,
    "off_hours_issues": OFF_HOURS_QUEUE,
    "monitor_config": MONITOR_CONFIG,
}

# Every table the library reads, by name.
TABLES = {
    **STORED,
    "probe_results": PROBE_RESULTS,
    "host_observations": HOST_OBSERVATIONS,
    "inventory": INVENTORY,
    "software_spec": SOFTWARE_SPEC,
    "nested_mounts": NESTED_MOUNTS,
    "muted_hosts": MUTED_HOSTS,
    "outbox": OUTBOX,
    "queue_acks": QUEUE_ACKS,
    "alert_keys": ALERT_KEYS,
    "daily_checks": DAILY_CHECKS,
    "counted_checks": COUNTED_CHECKS,
    "probes": PROBES_NORMALISED,
    "quarantine": QUARANTINE,
    "quarantined_probes": QUARANTINED_PROBES,
    "quarantined_episodes": QUARANTINED_EPISODES,
    "processed_passes": PROCESSED_PASSES,
    "evaluated_passes": EVALUATED_PASSES,
    "run_starts": RUN_STARTS,
    "failure_alerts": FAILURE_ALERTS,
    "set_aside_lines": SET_ASIDE_LINES,
}
