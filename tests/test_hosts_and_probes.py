"""Host state, alerts and probe output, each compared with rows worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from fleetwatch.operators import alerts, episodes, probes
from fleetwatch.schemas import TABLES

NOON = dt.datetime(2026, 11, 10, 12)
MUTED, INVENTORY = "muted_hosts", "inventory"


def at(hour: float) -> dt.datetime:
    return NOON.replace(hour=0) + dt.timedelta(hours=hour)


def table(spark, name: str, *rows: dict):
    """A table of the given rows; fields that a row leaves out are null."""
    schema = TABLES[name]
    assert all(set(row) <= set(schema.fieldNames()) for row in rows)
    return spark.createDataFrame([tuple(row.get(field) for field in schema.fieldNames()) for row in rows], schema)


def values(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def contact(n: int, hour: float, host: str, online=None, issue=None, users=0) -> dict:
    return dict(id=n, timestamp=at(hour), workstation=host, is_online=online, issue_type=issue, active_users=users)


def test_latest_contact_sets_the_state_of_a_host(spark):
    seen = table(
        spark, "host_observations", contact(1, 8, "ws1", False, "timeout"), contact(2, 9, "ws1", True, users=2), contact(3, 9, "ws2", True),
        contact(4, 9, "ws2", False, "refused"), contact(5, 7, "ws3", None), contact(6, 13, "ws3", True))
    assert values(episodes.host_connectivity(seen, NOON)) == [
        ("ws1", "connected", at(8)), ("ws2", "refused", at(9)), ("ws3", "unknown", None)]

    old = table(
        spark, "workstation_status",
        dict(workstation="ws1", is_online=False, connectivity_status="timeout", last_check=at(1), last_connectivity_issue=at(1), last_successful_check=at(6)),
        dict(workstation="ws9", is_online=True, last_check=at(2), active_users=4))
    checks = table(spark, "workstation_mount_status", dict(id=1, timestamp=at(5), workstation="ws1", mount_point="/a", status="mounted"),
                   dict(id=2, timestamp=at(4), workstation="ws7", mount_point="/a", status="mounted"))
    columns = ["workstation", "is_online", "connectivity_status", "last_check", "last_connectivity_issue", "active_users", "last_successful_check"]
    expected = [
        ("ws1", True, "connected", at(9), at(8), 2, at(6)), ("ws2", False, "refused", at(9), at(9), 0, None),
        ("ws3", None, "unknown", at(7), None, 0, None), ("ws9", True, "unknown", at(2), None, 4, None)]
    assert values(episodes.upsert_host_status(old, seen, checks, NOON).select(*columns)) == expected
    with_checked = episodes.upsert_host_status(old, seen, checks, NOON, include_check_hosts=True).select(*columns)
    assert values(with_checked) == sorted([*expected, ("ws7", None, "unknown", None, None, None, at(4))], key=str)


def test_one_alert_for_each_failure_that_lasts(spark):
    def checks_of(host, first_id, statuses):
        return [dict(id=first_id + hour, timestamp=at(hour), workstation=host, mount_point="/a", status=status) for hour, status in enumerate(statuses)]

    up, down = "mounted", "not_mounted"
    checks = table(spark, "workstation_mount_status", *checks_of("ws1", 1, [up, down, up, down, down, down, up]), *checks_of("ws2", 20, [down, down]))
    assert values(episodes.dedupe_alerts(checks, table(spark, MUTED, dict(workstation="ws2")), NOON)) == [
        ("ws1", "/a", at(1), at(1)), ("ws1", "/a", at(3), at(3))]
    sent = table(spark, "alert_keys", dict(workstation="ws1", mount_point="/a", first_failure=at(1)))
    assert values(episodes.dedupe_alerts(checks, table(spark, MUTED), NOON, sent)) == [("ws1", "/a", at(3), at(3)), ("ws2", "/a", at(0), at(0))]
    # the first failure of ws1 ended after exactly the grace period, so it counts as a short disturbance
    lasting = episodes.suppress_transients(checks, NOON, dt.timedelta(hours=1)).select("workstation", "first_failure", "alert_at")
    assert values(lasting) == [("ws1", at(3), at(4)), ("ws2", at(0), at(1))]
    assert values(episodes.suppress_transients(checks, at(1), dt.timedelta(hours=2))) == []


def test_directory_states(spark):
    inventory = table(spark, INVENTORY, dict(host_pos=0, host="ws1", mounts=["/a", "/b", "/a"]), dict(host_pos=1, host="ws2", mounts=["/c"]))

    def capture(n, host, code, text, probe="dir_check"):
        return dict(seq=n, cycle_ts=NOON, workstation=host, probe=probe, exit_code=code, stdout=text)

    found = probes.parse_directory_checks(table(
        spark, "probes", capture(1, "ws1", 0, "/a:missing\nno state\n/x:y: exists\n/a:exists"), capture(2, "ws1", 255, "/a:exists"), capture(3, "ws2", None, None),
        capture(4, "ws9", 1, ""), capture(5, "ws1", 0, "/a:exists", probe="who")), inventory)
    assert values(found.select("seq", "mount_point", "state")) == [
        (1, "/a", "exists"), (1, "/x:y", " exists"), (2, "/a", "error"), (2, "/b", "error"), (3, "/c", "error")]


def test_exit_codes_have_names(spark):
    codes = [0, 3, 64, 137, 150, 161, None]
    captures = table(spark, "probes", *(dict(seq=n, exit_code=code) for n, code in enumerate(codes)))
    assert values(probes.decode_exit_codes(captures).select("seq", "code_name", "is_signal", "signal")) == [
        (0, "SUCCESS", False, 0), (1, "EXIT_3", False, 0), (2, "BASEVALUE", False, 0), (3, "KILLEDBYKILL", True, 9), (4, "EXIT_150", False, 0),
        (5, "KILLEDBYMAX", False, 0), (6, None, False, 0)]


def test_pending_alerts_and_their_totals(spark):
    def alert(n, hour, host, details, notified=False):
        return dict(id=n, detected_at=at(hour), workstation=host, issue_type="x", details=details, notified=notified)

    queue = table(
        spark, "off_hours_issues", alert(1, 3, "ws1", "ws1: mount /a is not mounted"), alert(2, 2, "ws2", "ws2: mount /b is not mounted"),
        alert(3, 1, "ws3", "ws3: mount /c is not mounted", notified=True), alert(4, 4, "ws1", "mount.nfs: protocol error at /Data/sub"),
        alert(5, 1, "ws4", None, notified=None))
    nested = table(spark, "nested_mounts", dict(child="/data/sub", parent="/data"))
    assert [row.id for row in alerts.pending_off_hours(queue).collect()] == [2, 1, 4]
    sent = table(spark, "queue_acks", dict(id=2, notified=True))
    assert [row.id for row in alerts.pending_off_hours(queue, sent).collect()] == [1, 4]
    assert values(alerts.off_hours_totals(queue, nested, NOON)) == [(2, 2, 0)]  # the message on a nested mount is noise
    assert values(alerts.off_hours_totals(queue, nested, at(2))) == [(1, 1, 0)]
