"""Shared failures, affected users, monitoring gaps and failed remounts, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from fleetwatch.operators import episodes, incidents
from fleetwatch.schemas import HOST_OBSERVATIONS, INVENTORY, MOUNT_CHECKS, NESTED_MOUNTS, PROBE_RESULTS, SOFTWARE_CHECKS
from fleetwatch.sources.probes import ingest_probes

from tests.conftest import rows

START = dt.datetime(2024, 3, 1, 20)


def hour(n):
    return START + dt.timedelta(hours=n)


def table(spark, schema, dicts):
    return spark.createDataFrame([tuple(d.get(name) for name in schema.fieldNames()) for d in dicts], schema)


def checks_of(spark, hours=30):
    dice, found = random.Random(5), []
    for host in ("ws1", "ws2", "ws3", "ws4"):
        for mount in ("/a", "/b"):
            status = "mounted"
            for n in range(hours):
                status = dice.choice(["mounted", "failed"]) if dice.random() < 0.4 else status
                found.append(dict(id=len(found) + 1, timestamp=hour(n), workstation=host, mount_point=mount, status=status))
    return table(spark, MOUNT_CHECKS, found)


def test_shared_failures_equal_a_count_by_the_hour(spark):
    checks, last = checks_of(spark), 29
    failing = {(r.mount_point, n): set() for r in checks.collect() for n in range(last + 1)}
    for r in checks.filter("status = 'failed'").collect():
        failing[r.mount_point, int((r.timestamp - START).total_seconds() // 3600)].add(r.workstation)
    want = []
    for mount in ("/a", "/b"):
        n = 0
        while n <= last:
            begin = n
            while n <= last and len(failing[mount, n]) >= 2:
                n += 1
            if n > begin:
                sets = [failing[mount, k] for k in range(begin, n)]
                want.append((mount, hour(begin), hour(n) if n <= last else None, max(map(len, sets)), len(set.union(*sets))))
            n += 1
    found = incidents.shared_failures(checks, hour(last)).select("mount_point", "started_at", "ended_at", "peak_hosts", "host_count")
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == want and len(want) > 4


def test_affected_users_equal_a_search_of_all_episodes(spark):
    checks = checks_of(spark)
    lists = ["ann,bo", "ann,ann,", None, "", " bo"]
    seen = table(spark, HOST_OBSERVATIONS, [dict(id=n, timestamp=hour(n), workstation="ws1", user_list=lists[n % 5]) for n in range(40)])
    want = {}
    for e in episodes.failure_episodes(checks, hour(29)).filter("workstation = 'ws1'").collect():
        for n in range(30):
            if e.first_failure <= hour(n) and (e.resolved_at is None or hour(n) < e.resolved_at):
                for name in set((lists[n % 5] or "").split(",")) - {""}:
                    want.setdefault((e.id, name), []).append(hour(n))
    found = incidents.affected_users(checks, seen, hour(29)).collect()
    assert {(r.id, r.user_name): (r.sightings, r.first_sighting, r.last_sighting) for r in found} == {
        key: (len(at), min(at), max(at)) for key, at in want.items()}


def test_monitoring_gaps(spark):
    passes = {"ws1": [0, 2, 3, 8], "ws2": [4], "other": [9]}
    probes = table(spark, PROBE_RESULTS, [dict(seq=n, workstation=host, cycle_ts=hour(n), probe="ping") for host, at in passes.items() for n in at])
    inventory = table(spark, INVENTORY, [dict(host_pos=n, host=host, mounts=[]) for n, host in enumerate(["ws1", "ws2", "ws3"])])
    found = [tuple(r) for r in incidents.monitoring_gaps(probes, inventory).orderBy("workstation", "gap_start").collect()]
    assert found == [("ws1", hour(3), hour(8), False), ("ws2", hour(0), hour(4), False), ("ws2", hour(4), hour(9), False), ("ws3", hour(0), hour(9), True)]
    assert incidents.monitoring_gaps(probes.limit(0), inventory).count() == 0


def test_remount_failure_reasons(spark):
    captures = []

    def add(at, probe, **more):
        captures.append(dict(seq=len(captures), workstation="ws1", cycle_ts=hour(at), timestamp=hour(at), probe=probe, timed_out=False) | {"exit_code": 0} | more)

    remounts = [None, dict(), dict(exit_code=32, stderr=" Access denied\n"), dict(exit_code=None, timed_out=True), dict(exit_code=32, stderr="Access denied")]
    for n, remount in enumerate(remounts):
        add(n, "ping")
        add(n, "mount_list", stdout="")
        if remount is not None:
            add(n, "remount", mount_point="/a", **remount)
    inventory = table(spark, INVENTORY, [dict(host_pos=0, host="ws1", mounts=["/a"])])
    found = incidents.remount_failure_reasons(ingest_probes(table(spark, PROBE_RESULTS, captures)), inventory, table(spark, NESTED_MOUNTS, []))
    assert {r.reason: (r.failures, r.first_at, r.last_at) for r in found.collect()} == {
        "Not attempted": (1, hour(0), hour(0)), "Not listed after remount": (1, hour(1), hour(1)),
        "Access denied": (2, hour(2), hour(4)), "Exit code 255": (1, hour(3), hour(3))}


def test_package_outages_tell_mount_from_package(spark):
    checks, dice, found = checks_of(spark), random.Random(8), []
    for host in ("ws1", "ws2", "ws9"):
        for n in range(30):
            for name in ("one", "two"):
                found.append(dict(id=len(found) + 1, timestamp=hour(n), workstation=host, mount_point="/a", software_name=name,
                                  is_accessible=dice.choice([True, True, False, None])))
    as_of = hour(25)
    spans = [tuple(r) for r in episodes.failure_episodes(checks, as_of).select("workstation", "mount_point", "first_failure", "resolved_at").collect()]
    want, open_now = [], {}
    for c in found:
        key = (c["workstation"], c["mount_point"], c["software_name"])
        if c["timestamp"] > as_of:
            continue
        if c["is_accessible"]:
            if key in open_now:
                open_now.pop(key)[6] = c["timestamp"]
            continue
        if key not in open_now:
            open_now[key] = [c["id"], *key, c["timestamp"], None, None, 0, 0]
            want.append(open_now[key])
        outage = open_now[key]
        outage[5], outage[7] = c["timestamp"], outage[7] + 1
        outage[8] += any((w, m) == key[:2] and first <= c["timestamp"] and (end is None or c["timestamp"] < end) for w, m, first, end in spans)
    got = incidents.software_outages(table(spark, SOFTWARE_CHECKS, found), checks, as_of)
    assert rows(got) == rows(want)
    assert 0 < sum(row[8] for row in want) < sum(row[7] for row in want)


def test_flapping_mounts_equal_a_count_from_each_failure(spark):
    checks, as_of, width = checks_of(spark), hour(29), dt.timedelta(hours=8)
    begun = {}
    for r in episodes.failure_episodes(checks, as_of).collect():
        begun.setdefault((r.workstation, r.mount_point), []).append(r.first_failure)
    want = []
    for key, times in begun.items():
        near = {at: sum(at <= other < at + width for other in times) for at in times}
        if max(near.values()) >= 3:
            want.append((*key, len(times), max(near.values()), min(at for at in times if near[at] == max(near.values()))))
    assert 0 < len(want) < len(begun)
    assert rows(incidents.flapping_mounts(checks, as_of, width, 3)) == rows(want)


def test_inventory_drift(spark):
    def listing(seq, host, mounts, code=0):
        return dict(seq=seq, cycle_ts=hour(seq), timestamp=hour(seq), workstation=host, probe="mount_list", exit_code=code, timed_out=False, stderr="",
                    stdout="\n".join(f"{name} : already mounted" for name in mounts))

    probes = ingest_probes(table(spark, PROBE_RESULTS, [
        listing(1, "ws1", ["/a", "/boot", "/boot"]), listing(1, "ws1", ["/a", "/boot", "/boot"]), listing(2, "ws1", ["/a", "/boot"]),
        listing(3, "ws2", ["/a"], code=1), listing(4, "ws3", ["/A", "/p"]), listing(5, "new", ["/a"])]))
    inventory = table(spark, INVENTORY, [dict(host="ws1", host_pos=0, mounts=["/a", "/old", None, "/old"]), dict(host="ws1", host_pos=1, mounts=["/older"]),
                                         dict(host="ws2", host_pos=2, mounts=["/b"]), dict(host="ws3", host_pos=3, mounts=["/a", "/p/sub", "/p"]), dict(host="ws4", host_pos=4, mounts=None)])
    nested = table(spark, NESTED_MOUNTS, [dict(child="/p/sub", parent="/p"), dict(child="/p/sub", parent="/q")])
    assert rows(incidents.inventory_drift(probes, inventory, nested)) == rows([
        ("ws1", "/boot", "not_configured", 2, hour(2), 0), ("ws1", "/old", "never_listed", 0, None, 1), ("ws1", "/older", "never_listed", 0, None, 1),
        ("ws3", "/A", "not_configured", 1, hour(4), 0), ("ws3", "/a", "never_listed", 0, None, 2), ("new", "/a", "not_configured", 1, hour(5), 2)])
