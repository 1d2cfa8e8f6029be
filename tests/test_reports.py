"""Reports over the stored tables, each compared with rows worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetwatch.operators import reports
from fleetwatch.schemas import STORED
from fleetwatch.sources.catalog import load_tables
from fleetwatch.sources.history import append_mount_checks, append_software_checks
from fleetwatch.sources.store import Store
from fleetwatch.sources.tsv import export_summaries_tsv, export_tables_tsv, import_tsv, write_tsv

NOON = dt.datetime(2026, 11, 10, 12)


def ago(**span) -> dt.datetime:
    return NOON - dt.timedelta(**span)


def table(spark, name: str, *rows: dict):
    """A stored table of the given rows; fields that a row leaves out are null."""
    schema = STORED[name]
    assert all(set(row) <= set(schema.fieldNames()) for row in rows)
    return spark.createDataFrame([tuple(row.get(field) for field in schema.fieldNames()) for row in rows], schema)


def values(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def check(n: int, when: dt.datetime, host="ws1", mount="/a", status="mounted", **more) -> dict:
    return dict(id=n, timestamp=when, workstation=host, mount_point=mount, status=status, **more)


def episode(n: int, first: dt.datetime, last: dt.datetime, host="ws1", mount="/a", resolved=False, **more) -> dict:
    return dict(id=n, first_failure=first, last_failure=last, workstation=host, mount_point=mount, resolved=resolved, **more)


def outage(n: int, when: dt.datetime, host="ws1", kind="timeout", resolved=False, **more) -> dict:
    return dict(id=n, timestamp=when, workstation=host, issue_type=kind, resolved=resolved, **more)


def test_packages_with_the_worst_availability_come_first(spark):
    def package(when, name, accessible):
        return dict(timestamp=when, workstation="ws1", software_name=name, is_accessible=accessible)

    software = table(
        spark, "software_availability", package(ago(days=7), "gcc", True), package(ago(hours=1), "gcc", False), package(ago(hours=2), "gcc", None),
        package(ago(days=7, seconds=1), "gcc", True), package(ago(hours=-1), "gcc", True), package(ago(hours=3), "awk", True),
        package(ago(hours=1), "zsh", False))
    assert values(reports.software_summary(software, NOON, 7)) == [
        ("ws1", "zsh", 1, 0, 0.0, ago(hours=1)), ("ws1", "gcc", 3, 1, pytest.approx(100 / 3), ago(hours=1)), ("ws1", "awk", 1, 1, 100.0, ago(hours=3))]


def test_failures_active_in_the_last_hours(spark):
    found = table(
        spark, "mount_failures", episode(1, ago(days=9), ago(hours=24), resolved=True), episode(2, ago(hours=2), ago(hours=1)),
        episode(3, ago(days=3), ago(hours=25), mount="/b"), episode(4, ago(hours=4), ago(hours=3), host="ws2"),
        episode(5, ago(hours=1), ago(hours=-1), host="ws3"))
    assert values(reports.recent_failure_summary(found, NOON)) == [
        ("ws1", 2, 1, ago(days=9), ago(hours=1)), ("ws2", 1, 1, ago(hours=4), ago(hours=3))]


def test_outages_seen_in_the_last_hours(spark):
    found = table(spark, "connectivity_issues", outage(1, ago(hours=24)), outage(2, ago(hours=23), resolved=True), outage(3, NOON), outage(4, ago(hours=-1)))
    assert [row.id for row in reports.recent_connectivity_issues(found, NOON).collect()] == [3, 2]


def test_details_of_one_host(spark):
    checks = table(
        spark, "workstation_mount_status", check(1, ago(hours=24)), check(2, ago(hours=2), status="failed", error_message="stale"),
        check(3, ago(hours=1), mount="/b"), check(4, ago(hours=1), host="ws2"), check(5, ago(hours=-1)))
    assert values(reports.host_mount_history(checks, "ws1", NOON)) == [("/b", "mounted", ago(hours=1), None), ("/a", "failed", ago(hours=2), "stale")]
    hosts = table(spark, "workstation_status", dict(workstation="ws1", is_online=True, active_users=2, user_list="a,b", last_check=NOON))
    assert values(reports.host_current_status(hosts, "ws1")) == [(True, 2, "a,b", NOON)]
    assert values(reports.host_current_status(hosts, "ws")) == []
    failures = table(  # the open failure that began before the window is left out
        spark, "mount_failures", episode(1, ago(hours=30), NOON), episode(2, ago(hours=5), ago(hours=4), resolved=True), episode(3, ago(hours=1), NOON),
        episode(4, ago(hours=1), NOON, host="ws2"))
    assert [row.id for row in reports.host_failures(failures, "ws1", NOON).collect()] == [3, 2]


def test_next_action_of_each_host(spark):
    states = {"a": (None, "issues"), "b": ("connected", "ok"), "c": ("timeout", "issues"), "d": (None, None), "e": ("connected", "issues")}
    hosts = table(spark, "workstation_status", *(
        dict(workstation=name, connectivity_status=contact, mount_status=mounts) for name, (contact, mounts) in states.items()))
    assert {row.workstation: row.action_needed for row in reports.hosts_needing_attention(hosts).collect()} == {
        "a": "Check mounts", "b": "Monitor", "c": "Check connectivity", "d": "Monitor", "e": "Check mounts"}


def test_recent_checks_carry_the_state_of_their_host(spark):
    checks = table(spark, "workstation_mount_status", check(1, ago(hours=2)), check(2, ago(hours=1)), check(3, NOON, host="ws9"))
    hosts = table(spark, "workstation_status", dict(workstation="ws1", is_online=False, connectivity_status="timeout", active_users=0))
    found = reports.recent_mount_checks(checks, hosts, NOON, keep_hours=2).select("id", "is_online", "connectivity_status", "active_users")
    assert sorted(values(found)) == [(2, False, "timeout", 0), (3, None, None, None)]
    with pytest.raises(ValueError):
        reports.recent_mount_checks(checks, hosts, NOON, keep_hours=721)


def test_open_problems_of_each_host_and_in_one_feed(spark):
    hosts = table(spark, "workstation_status", dict(workstation="ws1", mount_status="issues"), dict(workstation="ws2"))
    failures = table(
        spark, "mount_failures", episode(1, ago(hours=9), ago(hours=8)), episode(2, ago(hours=3), ago(hours=2)), episode(3, ago(hours=3), ago(hours=1), resolved=True),
        episode(4, ago(hours=3), ago(hours=1), mount="/b", resolved=None))
    outages = table(spark, "connectivity_issues", outage(1, ago(hours=4)), outage(2, ago(hours=1), error_message="no route"), outage(3, NOON, resolved=True))
    health = reports.workstation_health(hosts, failures, outages).select("workstation", "mount_status", "failed_mounts", "connectivity_issues")
    assert sorted(values(health)) == [("ws1", "issues", 1, 2), ("ws2", None, 0, 0)]
    assert values(reports.issues_summary(failures, outages)) == [
        ("connectivity", "ws1", "timeout: no route", ago(hours=1)), ("mount_failure", "ws1", "/a", ago(hours=2)),
        ("connectivity", "ws1", "timeout: No details", ago(hours=4)), ("mount_failure", "ws1", "/a", ago(hours=8))]


def test_newest_failures_with_readable_durations(spark):
    found = table(
        spark, "mount_failures", episode(1, ago(hours=1), ago(hours=1), resolved=True, resolved_at=ago(minutes=58, seconds=59)),
        episode(2, ago(hours=2), ago(hours=1)), episode(3, ago(hours=3), ago(hours=1), resolved=True), episode(4, ago(hours=4), ago(hours=1)),
        episode(5, ago(days=8), NOON))
    shown = reports.failure_history(found, NOON, limit=3).select("failed_at", "resolved_text", "duration")
    assert values(shown) == [(ago(hours=1), "2026-11-10 11:01:01", "1m 1s"), (ago(hours=2), "Unresolved", "Ongoing"), (ago(hours=3), None, "Ongoing")]
    assert reports.failure_history(found, NOON).count() == 4


def test_appended_checks_get_defaults_and_are_stored_once(spark, scratch):
    store = Store(spark, scratch)
    new = table(spark, "workstation_mount_status", check(1, None), check(2, ago(days=1), users_active=3, monitored_by="cron"))
    append_mount_checks(store, new, NOON)
    append_mount_checks(store, new, ago(hours=-5))
    found = store.read("workstation_mount_status").select("id", "timestamp", "users_active", "monitored_by")
    assert sorted(values(found)) == [(1, NOON, 0, "unknown"), (2, ago(days=1), 3, "cron")]
    append_software_checks(store, table(spark, "software_availability", dict(id=1, timestamp=NOON, workstation="ws1", mount_point="/a", software_name="gcc")))
    assert values(store.read("software_availability").select("software_path", "check_time_ms")) == [("/a/gcc", 0.0)]
    assert dict(values(load_tables(store, NOON))) == {name: 0 for name in STORED} | {"workstation_mount_status": 2, "software_availability": 1}
    assert values(spark.sql("SELECT workstation, total_checks FROM workstation_reliability")) == [("ws1", 2)]


def test_exports_hold_the_rows_that_they_report(spark, scratch):
    tables = {name: table(spark, name) for name in STORED}
    tables["workstation_mount_status"] = table(spark, "workstation_mount_status", check(1, ago(hours=2)), check(2, ago(hours=1), error_message="a\tb\nc"))
    written = dict(values(export_tables_tsv(tables, f"{scratch}/tables", NOON)))
    assert written == {"workstation_mount_status": 2, "workstation_status": 0, "mount_failures": 0, "software_availability": 0, "off_hours_issues": 0, "monitor_config": 1}
    back = import_tsv(spark, f"{scratch}/tables/export_20261110_120000/workstation_mount_status", "workstation_mount_status")
    assert values(back) == values(tables["workstation_mount_status"].orderBy("timestamp", ascending=False))
    summaries = dict(values(export_summaries_tsv(tables, f"{scratch}/reports", NOON)))
    assert summaries == {"current_status": 1, "workstation_reliability": 1, "software_summary": 0, "unresolved_failures": 0}


def test_several_tasks_read_one_large_file(spark, scratch):
    hosts = [dict(workstation=f"ws{n}", is_online=n % 2 == 0, user_list='say "hi"\tto all' if n % 3 else "") for n in range(500)]
    given = table(spark, "workstation_status", *hosts)
    write_tsv(given.coalesce(1), f"{scratch}/hosts")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        back = import_tsv(spark, f"{scratch}/hosts", "workstation_status")
        assert back.rdd.getNumPartitions() > 1
        assert sorted(values(back), key=str) == sorted(values(given), key=str)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
