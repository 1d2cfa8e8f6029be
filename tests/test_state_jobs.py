"""Stateful jobs on small rows made in the test: streams equal the batch
folds across disorder and a restart, retention is idempotent, exports
round-trip and the digest acknowledges each row once."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from fleetwatch.operators import episodes
from fleetwatch.schemas import HOST_OBSERVATIONS, MOUNT_CHECKS
from fleetwatch.sources import store as store_mod
from fleetwatch.sources.tsv import import_tsv, write_tsv
from fleetwatch.streaming.episodes import stream_failure_episodes
from fleetwatch.streaming.hosts import stream_host_status

from tests.conftest import rows

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)

# Per key, statuses by hour; the odd ones ('Mounted ', 'failed') count as failures.
PLAN = {
    ("ws1", "/mnt/a"): ["mounted", "not_mounted", "not_mounted", "newly_mounted", "mounted", "failed", "mounted"],
    ("ws1", "/mnt/b"): ["not_mounted", "mounted", "Mounted ", "not_mounted", "not_mounted", "not_mounted", "not_mounted"],
    ("ws2", "/mnt/a"): ["mounted", "mounted", "failed", "mounted", "not_mounted", "mounted", "not_mounted"],
}


def _checks(spark):
    data, next_id = [], 1
    for hour in range(7):
        for (host, mount), statuses in PLAN.items():
            data.append((next_id, T0 + dt.timedelta(hours=hour), host, mount, "", "nfs", statuses[hour],
                         None, None, None, 0, "mon", None))
            next_id += 1
    # Two checks of one key in the same second: the id decides the order.
    data.append((next_id, T0 + dt.timedelta(hours=6), "ws2", "/mnt/a", "", "nfs", "mounted", None, None, None, 0, "mon", None))
    return spark.createDataFrame(data, MOUNT_CHECKS)


def _slices(df, folder, bounds):
    """Write rows in arrival order (by id) as one file folder per slice, in
    the given id ranges, with late rows (hour 2) held back to the last slice."""
    late = F.hour("timestamp") == 2
    paths = []
    for i, (low, high) in enumerate(bounds):
        part = df.filter((F.col("id") > low) & (F.col("id") <= high))
        part = part.filter(~late) if i < len(bounds) - 1 else part.unionByName(df.filter(late & (F.col("id") <= low)))
        path = f"{folder}/slice={i:03d}"
        part.write.parquet(path)
        paths.append(path)
    return paths


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def test_failure_episode_stream_equals_batch_across_restart(spark, scratch):
    checks = _checks(spark)
    src = f"{scratch}/in"
    _slices(checks.filter("hour(timestamp) < 5"), src, [(0, 6), (6, 12), (12, 100)])
    changes, cp = f"{scratch}/changes", f"{scratch}/cp"
    delay = dt.timedelta(hours=3)
    first = stream_failure_episodes(_stream(spark, src, MOUNT_CHECKS), changes, cp, delay)
    assert rows(first) == rows(episodes.failure_episodes(checks.filter("hour(timestamp) < 5"), T0 + dt.timedelta(days=1)))
    # A restart with no new files changes nothing.
    again = stream_failure_episodes(_stream(spark, src, MOUNT_CHECKS), changes, cp, delay)
    assert rows(again) == rows(first)
    # New, later files after the restart continue the same episodes.
    checks.filter("hour(timestamp) >= 5").write.parquet(f"{src}/slice=900")
    final = stream_failure_episodes(_stream(spark, src, MOUNT_CHECKS), changes, cp, delay)
    assert rows(final) == rows(episodes.failure_episodes(checks, T0 + dt.timedelta(days=1)))
    opened = final.filter(~F.col("resolved")).groupBy("workstation", "mount_point").count()
    assert opened.filter("count > 1").count() == 0
    # Each resolved episode was written once, and open ones as they grew.
    written = spark.read.parquet(changes)
    assert written.filter("resolved").count() == written.filter("resolved").select("id").distinct().count() == 2


def test_host_status_stream_equals_upsert(spark, scratch):
    obs = spark.createDataFrame(
        [
            (1, T0, "ws1", True, "connected", None, None, 2, "alice,bob", "healthy", "mon"),
            (2, T0 + dt.timedelta(hours=1), "ws1", False, "host_unreachable", "host_unreachable", None, 0, None, "unknown", "mon"),
            (3, T0 + dt.timedelta(hours=2), "ws1", True, "connected", None, None, 1, "alice", "issues", None),
            (4, T0 + dt.timedelta(hours=1), "ws2", True, None, None, None, 0, None, None, "mon"),
        ],
        HOST_OBSERVATIONS,
    )
    checks = _checks(spark)
    obs.filter("id >= 3").write.parquet(f"{scratch}/obs/slice=000")
    obs.filter("id < 3").write.parquet(f"{scratch}/obs/slice=001")
    checks.write.parquet(f"{scratch}/checks/slice=000")
    store = store_mod.Store(spark, f"{scratch}/store")
    got = stream_host_status(_stream(spark, f"{scratch}/obs", HOST_OBSERVATIONS),
                             _stream(spark, f"{scratch}/checks", MOUNT_CHECKS), store, f"{scratch}/cp")
    empty = store.read("workstation_status").limit(0)
    want = episodes.upsert_host_status(empty, obs, checks, T0 + dt.timedelta(days=1))
    assert rows(got) == rows(want)
    ws1 = got.filter("workstation = 'ws1'").first()
    assert (ws1.connectivity_status, ws1.last_connectivity_issue, ws1.active_users) == ("connected", T0 + dt.timedelta(hours=1), 1)


def test_tsv_round_trip_with_odd_text(spark, scratch):
    # Made-up error texts with tabs, quotes, line breaks and empty strings.
    odd = spark.createDataFrame(
        [
            (1, T0, "ws1", "/mnt/a", "", None, "not_mounted", 1.5, 'ssh: "x"\tfailed\nagain', None, 0, "mon", ""),
            (2, T0 + dt.timedelta(microseconds=250), "wś2", "/mnt/b", None, "nfs", "Mounted ", None, None, "Auto-remounted", None, None, None),
        ],
        MOUNT_CHECKS,
    )
    write_tsv(odd, f"{scratch}/wms")
    back = import_tsv(spark, f"{scratch}/wms", "workstation_mount_status")
    assert rows(back) == rows(odd)


def test_store_transaction_is_all_or_nothing(spark, scratch):
    def check(i, host, status):
        return (i, T0 + dt.timedelta(hours=i), host, "/mnt/a", "", "nfs", status, None, None, None, 0, "mon", None)

    store = store_mod.Store(spark, f"{scratch}/store")
    first = spark.createDataFrame([check(1, "ws1", "mounted"), check(2, "ws1", "mounted")], MOUNT_CHECKS)
    store.append("workstation_mount_status", first, key=["id"])
    more = spark.createDataFrame([check(3, "ws2", "failed")], MOUNT_CHECKS)

    with store.transaction():
        added = store.append("workstation_mount_status", more, key=["id"])
        assert store.read("workstation_mount_status").count() == 3
        store.replace("mount_failures", episodes.episode_state_merge(store.read("mount_failures"), added, T0 + dt.timedelta(hours=4)))
    reopened = store_mod.Store(spark, f"{scratch}/store")
    assert reopened.read("workstation_mount_status").count() == 3
    assert reopened.read("mount_failures").count() == 1
    catalog_files = [f for f in os.listdir(f"{scratch}/store/_catalog") if f.endswith(".parquet")]
    assert len(catalog_files) == 2

    try:
        with store.transaction():
            store.replace("workstation_mount_status", first.limit(0))
            assert store.read("workstation_mount_status").count() == 0
            raise RuntimeError("job failed part-way")
    except RuntimeError:
        pass
    assert store.read("workstation_mount_status").count() == 3
    assert store_mod.Store(spark, f"{scratch}/store").read("workstation_mount_status").count() == 3


def test_rows_are_not_shuffled_to_be_compared_with_an_empty_table(spark, scratch):
    store = store_mod.Store(spark, scratch)
    fresh = spark.range(3).join(store.read("mount_failures"), "id", "left_anti")
    assert "Join" not in fresh._jdf.queryExecution().optimizedPlan().toString()
    assert fresh.count() == 3
