"""The evaluation of passes and the monitoring run, on captures made up for the tests."""

from __future__ import annotations

import datetime as dt
import threading

from fleetwatch import jobs
from fleetwatch.operators import cycle, episodes
from fleetwatch.schemas import INVENTORY, MOUNT_CHECKS, MUTED_HOSTS, NESTED_MOUNTS, PROBE_RESULTS, SOFTWARE_SPEC
from fleetwatch.sources.probes import ingest_probes, normalised
from fleetwatch.sources.store import Store
from fleetwatch.streaming.cycles import stream_cycles
from fleetwatch.streaming.episodes import stream_failure_episodes

from tests.conftest import rows

NOON = dt.datetime(2024, 1, 2, 12)
NIGHT = dt.datetime(2024, 1, 2, 23)
MANY = [f"/many/{i}" for i in range(600)]


def _dims(spark):
    return (
        spark.createDataFrame([(0, "ws1", ["/a", "/b", "/a/sub"]), (1, "ws2", ["/a"]), (2, "ws3", ["/a"]), (3, "ws4", MANY)], INVENTORY),
        spark.createDataFrame([("/a/sub", "/a")], NESTED_MOUNTS),
        spark.createDataFrame([("/a", ["tool"])], SOFTWARE_SPEC),
        spark.createDataFrame([("ws3",)], MUTED_HOSTS),
    )


def _captures(spark, at, first=1):
    """ws1: /b was missing and came back, /a/sub is nested, a package is gone. ws2: offline. ws3: the listing failed. ws4: healthy."""
    found, later = [], at + dt.timedelta(minutes=1)

    def add(host, probe, code=0, out="", err="", mount=None, package=None):
        found.append((first + len(found), at, later, later, host, probe, mount, package, code, out, err, False, "mon"))

    add("ws1", "ping")
    add("ws1", "who")
    add("ws1", "mount_list", out="/a : already mounted\n")
    add("ws1", "remount", mount="/b")
    add("ws1", "mount_recheck", mount="/b", out="/a : already mounted\nsrv:/b on /b : successfully mounted\n/b : already mounted\n")
    add("ws1", "software", out="0", mount="/a", package="tool")
    add("ws2", "ping", code=1)
    add("ws3", "ping")
    add("ws3", "mount_list", code=255, err="ssh: connection refused")
    add("ws4", "ping")
    add("ws4", "mount_list", out="".join(f"{mount} : already mounted\n" for mount in MANY))
    add("ws4", "software")  # breaks a rule: names no package
    return spark.createDataFrame(found, PROBE_RESULTS)


def test_reports_of_a_pass(spark):
    inventory, nested, spec, muted = _dims(spark)
    probes = ingest_probes(_captures(spark, NOON))
    found = {r.workstation: r for r in cycle.cycle_reports(probes, inventory, nested, spec).collect()}
    assert found["ws1"].mounts == {"/a": "mounted", "/b": "remounted", "/a/sub": "nested_mount"}
    assert found["ws1"].software == {"tool": False}
    # a remount that worked keeps its issue
    assert [(i.type, i.severity, i.mount_point) for i in found["ws1"].issues] == [
        ("mount_failure", "critical", "/b"), ("software_missing", "warning", "/a")]
    assert (found["ws2"].online, found["ws2"].mounts, found["ws2"].issues) == (False, {}, [])
    assert [i.type for i in found["ws3"].issues] == ["connectivity"]
    assert set(found["ws4"].mounts.values()) == {"mounted"} and len(found["ws4"].mounts) == 600
    summary = cycle.cycle_summary(probes, inventory, nested, spec)
    assert [tuple(r) for r in summary.collect()] == [(NOON, 4, 3, 1, 2)]
    critical = cycle.mute_alerts(cycle.critical_hosts(probes, inventory, nested, spec), muted)
    assert [r.subject for r in cycle.alert_subjects(critical).collect()] == ["Alert: 1 offline: ws2 | 1 mount failures"]


def test_packages_come_in_the_order_of_the_specification(spark):
    at = NOON
    captures = spark.createDataFrame([
        (1, at, at, at, "ws1", "ping", None, None, 0, "", "", False, "mon"),
        (2, at, at, at, "ws1", "mount_list", None, None, 0, "/a : already mounted\n/b : already mounted\n", "", False, "mon"),
        (3, at, at, at, "ws1", "software", "/b", "tool", 0, "1", "", False, "mon"),
        (3, at, at, at + dt.timedelta(hours=1), "ws1", "software", "/b", "tool", 0, "1", "", False, "mon"),  # delivered twice
        (4, at, at, at, "ws1", "software", "/a", "tool", 0, "0", "", False, "mon"),
    ], PROBE_RESULTS)
    inventory = spark.createDataFrame([(0, "ws1", ["/a", "/b"])], INVENTORY)
    spec = spark.createDataFrame([("/b", ["kit", "tool"]), ("/a", ["tool", "pen"])], SOFTWARE_SPEC).coalesce(1)
    nested = spark.createDataFrame([], NESTED_MOUNTS)
    for probes in (ingest_probes(captures), normalised(captures)):
        (report,) = cycle.cycle_reports(probes, inventory, nested, spec).collect()
        assert report.software == {"kit": False, "tool": False, "pen": False}  # /a is specified last
        assert [(i.mount_point, i.software) for i in report.issues] == [("/b", "kit"), ("/a", "tool"), ("/a", "pen")]


def test_captures_are_read_and_shuffled_once(spark, sf):
    plan = jobs.cycle_reports(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("probe_results.parquet") == 1 and plan.count("hashpartitioning(cycle_ts") == 1


STATE = ("workstation_mount_status", "software_availability", "host_observations", "mount_failures", "connectivity_issues",
         "workstation_status", "outbox", "off_hours_issues", "quarantined_probes", "processed_passes")


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(folder)


def test_a_late_check_after_a_restart_gives_the_batch_result(spark, scratch):
    def check(n, hour, status):
        values = dict(id=n, timestamp=NOON.replace(hour=hour), workstation="ws1", mount_point="/a", status=status)
        return tuple(values.get(name) for name in MOUNT_CHECKS.fieldNames())

    checks = spark.createDataFrame([check(1, 8, "failed"), check(2, 9, "mounted"), check(3, 10, "failed")], MOUNT_CHECKS)

    def run():
        return stream_failure_episodes(_stream(spark, f"{scratch}/in", MOUNT_CHECKS), f"{scratch}/changes", f"{scratch}/cp", dt.timedelta(hours=6))

    checks.filter("id != 2").write.parquet(f"{scratch}/in/0")
    assert [r.failure_count for r in run().collect()] == [2]
    checks.filter("id = 2").write.parquet(f"{scratch}/in/1")
    assert rows(run()) == rows(episodes.failure_episodes(checks, NIGHT))
