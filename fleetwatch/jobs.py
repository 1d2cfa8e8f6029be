"""Runnable jobs: each reads the tables of a folder (``<folder>/<name>.parquet``)
and returns one report or result as a DataFrame.

Every job takes ``(spark, folder)`` and optional parameters.  When ``as_of``
is not given it is the time of the latest stored mount check, so a report
describes the data it is given.  Jobs that write (appends, new state
versions, exports) use a fresh folder under the session's shared
checkpoint folder unless ``store_root`` / ``directory`` is given, and
return what they wrote as read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.functions.schedule import QuietHours, is_quiet
from fleetwatch.functions.columns import ts_lit
from fleetwatch.operators import alerts, availability, cycle, episodes, incidents, probes, reports, retention, validation
from fleetwatch.schemas import ALERT_KEYS, PROBES_NORMALISED
from fleetwatch.session import checkpoint_root
from fleetwatch.sources import config, store as store_mod, tsv
from fleetwatch.sources.probes import drop_redeliveries, ingest_probes as _ingest, normalised
from fleetwatch.sources.tables import read_table

DIMENSIONS = ("inventory", "nested_mounts", "software_spec", "muted_hosts")


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def latest_check_time(spark: SparkSession, folder: str) -> dt.datetime:
    """Time of the latest stored mount check (one aggregated value)."""
    value = _t(spark, folder, "workstation_mount_status").agg(F.max("timestamp")).first()[0]
    if value is None:
        raise ValueError("no stored mount checks to take as_of from")
    return value


def _as_of(spark, folder, as_of):
    return latest_check_time(spark, folder) if as_of is None else as_of


def latest_time(spark: SparkSession, folder: str, table: str, column: str) -> dt.datetime:
    """Latest value of a time column of a table (one aggregated value)."""
    value = _t(spark, folder, table).agg(F.max(column)).first()[0]
    if value is None:
        raise ValueError(f"{table} has no {column} to take as_of from")
    return value


def _episodes_as_of(spark, folder, as_of):
    """Reports over the episode table default to its latest failure."""
    return latest_time(spark, folder, "mount_failures", "last_failure") if as_of is None else as_of


def _outages_as_of(spark, folder, as_of):
    """Reports over the outage table default to its latest sighting."""
    return latest_time(spark, folder, "connectivity_issues", "timestamp") if as_of is None else as_of


def _scratch(spark: SparkSession, kind: str) -> str:
    return f"{checkpoint_root(spark)}/{kind}-{uuid.uuid4().hex}"


def _probes(spark, folder) -> DataFrame:
    return _ingest(_t(spark, folder, "probe_results"))


def _captures(spark, folder) -> DataFrame:
    """Captures with their re-deliveries, for the pass evaluation, which ignores repeats."""
    return normalised(_t(spark, folder, "probe_results"))


def _dims(spark, folder):
    return [_t(spark, folder, n) for n in DIMENSIONS]


# -- reports over stored tables -------------------------------------------

def workstation_reliability(spark, folder, as_of=None, days=7):
    return reports.workstation_reliability(_t(spark, folder, "workstation_mount_status"), _as_of(spark, folder, as_of), days)


def software_summary(spark, folder, as_of=None, days=7):
    return reports.software_summary(_t(spark, folder, "software_availability"), _as_of(spark, folder, as_of), days)


def recent_failure_summary(spark, folder, as_of=None, hours=24):
    return reports.recent_failure_summary(_t(spark, folder, "mount_failures"), _episodes_as_of(spark, folder, as_of), hours)


def unresolved_failures(spark, folder, as_of=None):
    return reports.unresolved_failures(_t(spark, folder, "mount_failures"), _episodes_as_of(spark, folder, as_of))


def recent_connectivity_issues(spark, folder, as_of=None, hours=24):
    return reports.recent_connectivity_issues(_t(spark, folder, "connectivity_issues"), _outages_as_of(spark, folder, as_of), hours)


def _busiest_host(spark, folder) -> str:
    """The host with the most stored checks: the default subject of the
    host detail reports."""
    return (
        _t(spark, folder, "workstation_mount_status").groupBy("workstation").count()
        .orderBy(F.desc("count"), "workstation").first()[0]
    )


def host_mount_history(spark, folder, host=None, as_of=None, hours=24):
    host = host or _busiest_host(spark, folder)
    return reports.host_mount_history(_t(spark, folder, "workstation_mount_status"), host, _as_of(spark, folder, as_of), hours)


def host_current_status(spark, folder, host=None):
    host = host or _busiest_host(spark, folder)
    return reports.host_current_status(_t(spark, folder, "workstation_status"), host)


def host_failures(spark, folder, host=None, as_of=None, hours=24):
    """Defaults to the last day of the episode table for the host with
    the most stored checks."""
    host = host or _busiest_host(spark, folder)
    return reports.host_failures(_t(spark, folder, "mount_failures"), host, _episodes_as_of(spark, folder, as_of), hours)


def hosts_needing_attention(spark, folder):
    return reports.hosts_needing_attention(_t(spark, folder, "workstation_status"))


def current_status(spark, folder, as_of=None):
    return reports.current_status(
        _t(spark, folder, "workstation_mount_status"), _t(spark, folder, "workstation_status"), _as_of(spark, folder, as_of)
    )


def recent_mount_checks(spark, folder, as_of=None, keep_hours=168):
    return reports.recent_mount_checks(
        _t(spark, folder, "workstation_mount_status"), _t(spark, folder, "workstation_status"),
        _as_of(spark, folder, as_of), keep_hours,
    )


def workstation_health(spark, folder):
    return reports.workstation_health(
        _t(spark, folder, "workstation_status"), _t(spark, folder, "mount_failures"), _t(spark, folder, "connectivity_issues")
    )


def issues_summary(spark, folder):
    return reports.issues_summary(_t(spark, folder, "mount_failures"), _t(spark, folder, "connectivity_issues"))


def failure_history(spark, folder, as_of=None, days=7, limit=50):
    return reports.failure_history(_t(spark, folder, "mount_failures"), _episodes_as_of(spark, folder, as_of), days, limit)


def last_successful_check(spark, folder, as_of=None):
    return reports.last_successful_check(_t(spark, folder, "workstation_mount_status"), _as_of(spark, folder, as_of))


def data_age(spark, folder, as_of=None, tz="America/Chicago"):
    return reports.data_age(_t(spark, folder, "workstation_mount_status"), _as_of(spark, folder, as_of), tz)


def record_counts(spark, folder):
    return reports.record_counts(
        _t(spark, folder, "workstation_mount_status"), _t(spark, folder, "workstation_status"),
        _t(spark, folder, "software_availability"), _t(spark, folder, "mount_failures"),
    )


def _stored(spark, folder) -> dict[str, DataFrame]:
    names = ("workstation_mount_status", "workstation_status", "software_availability", "mount_failures",
             "connectivity_issues", "off_hours_issues")
    return {n: _t(spark, folder, n) for n in names}


def store_health(spark, folder, as_of=None, keep_hours=168, aggressive=False, tz="America/Chicago", mode="all"):
    paths = [f"{folder.rstrip('/')}/{n}.parquet" for n in ("workstation_mount_status", "workstation_status",
                                                          "software_availability", "mount_failures")]
    return retention.store_health(_stored(spark, folder), _as_of(spark, folder, as_of), keep_hours, aggressive, tz, mode,
                                  store_paths=paths if mode == "all" else None)


def retention_preview(spark, folder, as_of=None, keep_hours=168):
    return retention.retention_preview(_stored(spark, folder), _as_of(spark, folder, as_of), keep_hours)


# -- episode state ---------------------------------------------------------

def failure_episodes(spark, folder, as_of=None):
    return episodes.failure_episodes(_t(spark, folder, "workstation_mount_status"), _as_of(spark, folder, as_of))


def connectivity_episodes(spark, folder, as_of=None):
    return episodes.connectivity_episodes(_t(spark, folder, "host_observations"), _as_of(spark, folder, as_of))


def host_connectivity(spark, folder, as_of=None):
    return episodes.host_connectivity(_t(spark, folder, "host_observations"), _as_of(spark, folder, as_of))


def dedupe_alerts(spark, folder, as_of=None, store_root=None):
    """Alert keys are remembered in the store, so a rerun emits only new
    episodes."""
    store = store_mod.Store(spark, store_root or _scratch(spark, "alerts"), schemas={"alert_keys": ALERT_KEYS})
    fresh = episodes.dedupe_alerts(
        _t(spark, folder, "workstation_mount_status"), _t(spark, folder, "muted_hosts"),
        _as_of(spark, folder, as_of), store.read("alert_keys"),
    )
    return store.append("alert_keys", fresh, key=["workstation", "mount_point", "first_failure"])


def suppress_transients(spark, folder, as_of=None, grace=dt.timedelta(hours=2)):
    return episodes.suppress_transients(_t(spark, folder, "workstation_mount_status"), _as_of(spark, folder, as_of), grace)


def episode_state_merge(spark, folder, as_of=None, store_root=None):
    """Continue the stored episodes with the stored checks and record the
    result as a new version of the episode table."""
    store = store_mod.store_from_folder(spark, store_root or _scratch(spark, "state"), folder, ["mount_failures"])
    merged = episodes.episode_state_merge(store.read("mount_failures"), _t(spark, folder, "workstation_mount_status"),
                                          _as_of(spark, folder, as_of))
    store.replace("mount_failures", merged, note="episode merge")
    return store.read("mount_failures")


def outage_state_merge(spark, folder, as_of=None, store_root=None):
    store = store_mod.store_from_folder(spark, store_root or _scratch(spark, "state"), folder, ["connectivity_issues"])
    merged = episodes.outage_state_merge(store.read("connectivity_issues"), _t(spark, folder, "host_observations"),
                                         _as_of(spark, folder, as_of))
    store.replace("connectivity_issues", merged, note="outage merge")
    return store.read("connectivity_issues")


def upsert_host_status(spark, folder, as_of=None, store_root=None):
    store = store_mod.store_from_folder(spark, store_root or _scratch(spark, "state"), folder, ["workstation_status"])
    merged = episodes.upsert_host_status(
        store.read("workstation_status"), _t(spark, folder, "host_observations"),
        _t(spark, folder, "workstation_mount_status"), _as_of(spark, folder, as_of),
    )
    store.replace("workstation_status", merged, note="host upsert")
    return store.read("workstation_status")


def daily_availability(spark, folder, as_of=None, store_root=None):
    """Bring the lasting daily record up to date with the stored checks and return it."""
    store = store_mod.Store(spark, store_root or _scratch(spark, "store"))
    availability.record_checks(store, _t(spark, folder, "workstation_mount_status"), _as_of(spark, folder, as_of))
    return availability.daily_availability(store.read("daily_checks"))


def apply_retention(spark, folder, as_of=None, keep_hours=168, store_root=None):
    """Expired checks are counted in the daily record before they go."""
    names = ("workstation_mount_status", "software_availability", "mount_failures", "connectivity_issues")
    store = store_mod.store_from_folder(spark, store_root or _scratch(spark, "store"), folder, names)
    as_of = _as_of(spark, folder, as_of)
    reports.validate_keep_hours(keep_hours)
    with store.transaction():
        availability.record_checks(store, store.read("workstation_mount_status"), as_of)
        return retention.apply_retention(store, as_of, keep_hours)


def reclaim_space(spark, folder, as_of=None, keep_hours=168, store_root=None):
    """Apply retention to a stored copy of the tables and free the disk space of what went. The tables in ``folder`` are only read."""
    as_of = _as_of(spark, folder, as_of)
    reports.validate_keep_hours(keep_hours)
    store = store_mod.Store(spark, store_root or _scratch(spark, "store"))
    for name in (*retention.FACT_TABLES, *retention.STATE_TABLES):
        if not store.exists(name):
            store.replace(name, _t(spark, folder, name), note="copy")
    return retention.reclaim_space(store, as_of, keep_hours)


# -- probes and passes -----------------------------------------------------

def ingest_probes(spark, folder, store_root=None):
    """Normalise the captures and store them as a table."""
    store = store_mod.Store(spark, store_root or _scratch(spark, "probes"), schemas={"probes": PROBES_NORMALISED})
    store.replace("probes", _probes(spark, folder), note="ingest")
    return store.read("probes")


def listing_outcomes(spark, folder):
    return probes.listing_outcomes(_probes(spark, folder))


def parse_mount_listings(spark, folder):
    return probes.parse_mount_listings(_probes(spark, folder))


def classify_errors(spark, folder):
    return probes.classify_errors(_probes(spark, folder))


def parse_directory_checks(spark, folder):
    return probes.parse_directory_checks(_probes(spark, folder), _t(spark, folder, "inventory"))


def active_users(spark, folder, tracking=True, max_names=None):
    return probes.active_users(_probes(spark, folder), tracking, max_names)


def decode_exit_codes(spark, folder):
    return probes.decode_exit_codes(_probes(spark, folder))


def expand_inventory(spark, folder):
    return config.expand_inventory(_t(spark, folder, "inventory"))


def expand_software_spec(spark, folder):
    return config.expand_software_spec(_t(spark, folder, "software_spec"))


def validate_inventory(spark, folder):
    inv, nested, spec, muted = _dims(spark, folder)
    return config.validate_inventory(inv, spec, nested, muted)


def validate_rows(spark, folder, store_root=None):
    """Flag rows that break a rule and store copies of them with their rules."""
    store = store_mod.Store(spark, store_root or _scratch(spark, "quarantine"))
    raw, stored = _t(spark, folder, "probe_results"), _t(spark, folder, "mount_failures")
    with store.transaction():
        validation.set_aside(store, "quarantined_probes", drop_redeliveries(validation.broken_probes(raw)), validation.probe_flags(raw), "seq")
        validation.set_aside(store, "quarantined_episodes", stored, validation.episode_flags(stored), "id")
    return store.read("quarantine")


def reconcile_mounts(spark, folder):
    return cycle.reconcile_mounts(_captures(spark, folder), _t(spark, folder, "inventory"))


def resolve_nested_mounts(spark, folder):
    return cycle.resolve_nested_mounts(_captures(spark, folder), _t(spark, folder, "inventory"), _t(spark, folder, "nested_mounts"))


def remount_candidates(spark, folder, attempt_fix=True):
    return cycle.remount_candidates(_captures(spark, folder), _t(spark, folder, "inventory"), _t(spark, folder, "nested_mounts"), attempt_fix)


def remount_outcomes(spark, folder, attempt_fix=True):
    return cycle.remount_outcomes(_captures(spark, folder), _t(spark, folder, "inventory"), _t(spark, folder, "nested_mounts"), attempt_fix)


def software_checks(spark, folder):
    return cycle.software_checks(_captures(spark, folder), _t(spark, folder, "inventory"), _t(spark, folder, "software_spec"))


def cycle_issues(spark, folder):
    inv, nested, spec, _ = _dims(spark, folder)
    return cycle.cycle_issues(_captures(spark, folder), inv, nested, spec)


def cycle_reports(spark, folder, attempt_fix=True):
    inv, nested, spec, _ = _dims(spark, folder)
    return cycle.cycle_reports(_captures(spark, folder), inv, nested, spec, attempt_fix)


def cycle_summary(spark, folder):
    inv, nested, spec, _ = _dims(spark, folder)
    return cycle.cycle_summary(_captures(spark, folder), inv, nested, spec)


def critical_hosts(spark, folder):
    inv, nested, spec, _ = _dims(spark, folder)
    return cycle.critical_hosts(_captures(spark, folder), inv, nested, spec)


def mute_alerts(spark, folder):
    inv, nested, spec, muted = _dims(spark, folder)
    return cycle.mute_alerts(cycle.critical_hosts(_captures(spark, folder), inv, nested, spec), muted)


def alert_subjects(spark, folder, prefix="Alert: "):
    return cycle.alert_subjects(mute_alerts(spark, folder), prefix)


def cycle_report_text(spark, folder):
    return cycle.cycle_report_text(cycle_reports(spark, folder))


def tag_quiet_hours(spark, folder, schedule=QuietHours()):
    return alerts.tag_quiet_hours(_t(spark, folder, "probe_results"), schedule)


def route_alerts(spark, folder, schedule=QuietHours(), enabled=True, store_root=None, **message):
    """Store every pass's alert in the outbox or the off-hours queue; ``message`` may name sender and recipients."""
    inv, nested, spec, muted = _dims(spark, folder)
    store = store_mod.store_from_folder(spark, store_root or _scratch(spark, "alerts"), folder, ["off_hours_issues"])
    evaluation = cycle.PassEvaluation(_captures(spark, folder), inv, nested, spec, materialize=True)
    found = alerts.route_alerts(store, evaluation, muted, schedule, enabled, **message)
    evaluation.release()
    return found


def outbox(spark, folder, as_of=None, schedule=QuietHours(), enabled=True, store_root=None, **message):
    """Every message that alert routing over all passes and the digest of the given queue send."""
    root = store_root or _scratch(spark, "alerts")
    route_alerts(spark, folder, schedule, enabled, root, **message)
    store = store_mod.Store(spark, root)
    if enabled:
        as_of = next_send_time(spark, latest_check_time(spark, folder), schedule) if as_of is None else as_of
        alerts.flush_digest(store, _t(spark, folder, "nested_mounts"), as_of, schedule, queue=_t(spark, folder, "off_hours_issues"), **message)
    return store.read("outbox")


# -- what lies behind failures ---------------------------------------------

def shared_failures(spark, folder, as_of=None, min_hosts=2):
    return incidents.shared_failures(_t(spark, folder, "workstation_mount_status"), _as_of(spark, folder, as_of), min_hosts)


def affected_users(spark, folder, as_of=None):
    return incidents.affected_users(_t(spark, folder, "workstation_mount_status"), _t(spark, folder, "host_observations"), _as_of(spark, folder, as_of))


def monitoring_gaps(spark, folder, max_gap=dt.timedelta(hours=2)):
    return incidents.monitoring_gaps(_t(spark, folder, "probe_results"), _t(spark, folder, "inventory"), max_gap)


def remount_failure_reasons(spark, folder):
    return incidents.remount_failure_reasons(_probes(spark, folder), _t(spark, folder, "inventory"), _t(spark, folder, "nested_mounts"))


def software_outages(spark, folder, as_of=None):
    return incidents.software_outages(_t(spark, folder, "software_availability"), _t(spark, folder, "workstation_mount_status"), _as_of(spark, folder, as_of))


def flapping_mounts(spark, folder, as_of=None, window=dt.timedelta(hours=24), min_episodes=2):
    return incidents.flapping_mounts(_t(spark, folder, "workstation_mount_status"), _as_of(spark, folder, as_of), window, min_episodes)


def inventory_drift(spark, folder):
    return incidents.inventory_drift(_probes(spark, folder), _t(spark, folder, "inventory"), _t(spark, folder, "nested_mounts"))


# -- the off-hours queue ---------------------------------------------------

def pending_off_hours(spark, folder):
    return alerts.pending_off_hours(_t(spark, folder, "off_hours_issues"))


def parse_issue_messages(spark, folder):
    return alerts.parse_issue_messages(_t(spark, folder, "off_hours_issues"))


def off_hours_digest(spark, folder, as_of=None):
    return alerts.off_hours_digest(_t(spark, folder, "off_hours_issues"), _t(spark, folder, "nested_mounts"), _as_of(spark, folder, as_of))


def off_hours_totals(spark, folder, as_of=None):
    return alerts.off_hours_totals(_t(spark, folder, "off_hours_issues"), _t(spark, folder, "nested_mounts"), _as_of(spark, folder, as_of))


def digest_text(spark, folder, as_of=None):
    return alerts.digest_text(_t(spark, folder, "off_hours_issues"), _t(spark, folder, "nested_mounts"), _as_of(spark, folder, as_of))


def next_send_time(spark, after, schedule=QuietHours()) -> dt.datetime:
    """First whole hour after ``after`` that is outside quiet hours (the
    morning digest time), searched over the following week."""
    hours = spark.range(1, 24 * 8).select(F.timestamp_add("HOUR", F.col("id"), F.date_trunc("hour", ts_lit(after))).alias("t"))
    found = hours.filter(~is_quiet(F.col("t"), schedule)).agg(F.min("t")).first()[0]
    return found if found is not None else after


def flush_digest(spark, folder, as_of=None, schedule=QuietHours(), store_root=None):
    """Send the digest at the first non-quiet hour after the latest stored
    check (unless ``as_of`` is given) and acknowledge the rows read."""
    if as_of is None:
        as_of = next_send_time(spark, latest_check_time(spark, folder), schedule)
    store = store_mod.store_from_folder(spark, store_root or _scratch(spark, "digest"), folder, ["off_hours_issues"])
    return alerts.flush_digest(store, _t(spark, folder, "nested_mounts"), as_of, schedule)


# -- appends, imports and exports ------------------------------------------

def export_tables_tsv(spark, folder, as_of=None, keep_hours=168, aggressive=False, directory=None):
    return tsv.export_tables_tsv(_stored(spark, folder), directory or _scratch(spark, "exports"), _as_of(spark, folder, as_of),
                                 keep_hours, aggressive)


def export_summaries_tsv(spark, folder, as_of=None, directory=None):
    return tsv.export_summaries_tsv(_stored(spark, folder), directory or _scratch(spark, "exports"), _as_of(spark, folder, as_of))


def store_export_run(spark, folder, as_of=None, keep_hours=168, aggressive=False, directory=None):
    return tsv.store_export_run(_stored(spark, folder), directory or _scratch(spark, "exports"), _as_of(spark, folder, as_of),
                                keep_hours, aggressive)


def load_tables(spark, folder, store_root=None):
    """Open every stored table of a store with its declared schema, register
    the report views, and count the rows of each."""
    from fleetwatch.sources.catalog import load_tables as _load

    store = store_mod.store_from_folder(spark, store_root or _scratch(spark, "store"), folder, _present_stored(spark, folder))
    return _load(store, latest_check_time(spark, folder))


def _present_stored(spark, folder):
    """Stored tables that exist in ``folder`` (the policy table may not)."""
    from fleetwatch.schemas import STORED

    found = []
    for name in STORED:
        try:
            spark.read.schema(STORED[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")
        except AnalysisException:
            continue
        found.append(name)
    return found


# -- the monitoring run ----------------------------------------------------

STATE_TABLES = ("workstation_mount_status", "software_availability", "mount_failures", "connectivity_issues",
                "workstation_status", "off_hours_issues", "host_observations")


def open_store(spark, folder, store_root=None) -> store_mod.Store:
    """A store whose first version is the stored tables of ``folder``."""
    return store_mod.store_from_folder(spark, store_root or _scratch(spark, "store"), folder, STATE_TABLES)


def hourly_monitor_run(spark, folder, store_root=None, keep_hours=168, attempt_fix=True,
                       schedule=QuietHours(), alerts_enabled=True, cycles=None):
    """Run the monitor over every captured pass in ``folder`` against a store
    holding the folder's stored history; returns the cycle summaries."""
    from fleetwatch.plans.monitor import hourly_monitor_run as _run

    inv, nested, spec, muted = _dims(spark, folder)
    store = open_store(spark, folder, store_root)
    return _run(store, _t(spark, folder, "probe_results"), inv, nested, spec, muted, keep_hours=keep_hours,
                attempt_fix=attempt_fix, schedule=schedule, alerts_enabled=alerts_enabled, cycles=cycles)


def correct_late_passes(spark, folder, store_root=None, wait=dt.timedelta(hours=1), **options):
    """Evaluate every pass of ``folder`` when it was due, then correct those whose captures came later; returns the corrections."""
    from fleetwatch.plans import late_captures

    inv, nested, spec, muted = _dims(spark, folder)
    store = open_store(spark, folder, store_root)
    captures = _t(spark, folder, "probe_results")
    late_captures.evaluate_in_time(store, captures, inv, nested, spec, muted, wait, **options)
    return late_captures.correct_late_passes(store, captures, inv, nested, spec, muted, **options)
