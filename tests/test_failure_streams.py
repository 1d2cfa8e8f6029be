"""Streams of failures and outages against the batch folds. All checks are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from fleetwatch.operators import episodes
from fleetwatch.schemas import EPISODES, HOST_OBSERVATIONS, MOUNT_CHECKS
from fleetwatch.sources.store import Store
from fleetwatch.streaming.episodes import CHECK_FACTS, stream_connectivity_episodes, stream_failure_episodes
from fleetwatch.streaming.failure_alerts import stream_failure_alerts
from fleetwatch.streaming.hosts import check_events, host_facts
from fleetwatch.streaming.ordered import EpisodeState
from fleetwatch.streaming.progress import Progress

from tests.conftest import rows

T0 = dt.datetime(2024, 1, 1)
END = dt.datetime(2025, 1, 1)
DELAY = dt.timedelta(hours=5)


@pytest.fixture(autouse=True)
def few_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def table(spark, schema, found):
    return spark.createDataFrame([tuple(row.get(name) for name in schema.fieldNames()) for row in found], schema)


def disordered(spark, hours=40):
    """Hourly checks of three mounts, some delivered up to four hours late; ``id`` follows the delivery."""
    draw, found = random.Random(5), []
    for host, mount in [("ws1", "/a"), ("ws1", "/b"), ("ws2", "/a")]:
        for hour in range(hours):
            status = draw.choice(["mounted", "mounted", "failed", "not_mounted", "newly_mounted"])
            found.append((hour + draw.choice([0, 0, 0, 4]), dict(timestamp=T0 + dt.timedelta(hours=hour), workstation=host, mount_point=mount, status=status)))
    found.sort(key=lambda row: row[0])
    return table(spark, MOUNT_CHECKS, [dict(row, id=i) for i, (_, row) in enumerate(found, 1)])


def delivered(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def write(df, folder, name, low, high):
    df.filter(f"id > {low} and id <= {high}").coalesce(1).write.parquet(f"{folder}/{name}")


def test_episodes_go_on_from_those_open_before(spark, scratch):
    checks = disordered(spark, 12)
    before = table(spark, MOUNT_CHECKS, [dict(id=-1, timestamp=T0 - dt.timedelta(hours=9), workstation="ws1", mount_point="/a", status="failed"),
                                         dict(id=-2, timestamp=T0 - dt.timedelta(hours=8), workstation="ws3", mount_point="/a", status="failed")])
    write(checks, f"{scratch}/in", 0, 0, 20)
    write(checks, f"{scratch}/in", 1, 20, 99)
    got = stream_failure_episodes(delivered(spark, MOUNT_CHECKS, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/cp", DELAY,
                                  opened=episodes.failure_episodes(before, END))
    assert rows(got) == rows(episodes.failure_episodes(before.unionByName(checks), END))


def test_outages_equal_the_batch(spark, scratch):
    draw = random.Random(2)
    found = []
    for i in range(60):
        issue = draw.choice([None, None, "timeout", "host_unreachable"])
        found.append(dict(id=i + 1, timestamp=T0 + dt.timedelta(hours=i - draw.choice([0, 0, 3])), workstation=draw.choice(["ws1", "ws2"]),
                          issue_type=issue, error_message=issue and f"made up {i}", is_online=draw.choice([True, True, False, None])))
    observations = table(spark, HOST_OBSERVATIONS, found)

    def run():
        return stream_connectivity_episodes(delivered(spark, HOST_OBSERVATIONS, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/cp", DELAY)

    for i in range(3):
        write(observations, f"{scratch}/in", i, 15 * i, 15 * i + 15)
    assert rows(run()) == rows(episodes.connectivity_episodes(observations.filter("id <= 45"), END))
    write(observations, f"{scratch}/in", 3, 45, 60)
    assert rows(run()) == rows(episodes.connectivity_episodes(observations, END))


def test_runs_within_and_across_days_are_folded_from_one_read(spark, scratch):
    draw, found = random.Random(8), []
    for i in range(300):
        found.append(dict(id=i, timestamp=T0 + dt.timedelta(hours=i // 4 * 5), workstation="ws1", mount_point=draw.choice(["/a", "/b"]),
                          status=draw.choice(["mounted", "mounted", "mounted", "failed", "newly_mounted", None])))
    table(spark, MOUNT_CHECKS, found).repartition(3).write.parquet(f"{scratch}/checks")
    wanted, current = [], {}
    for row in found:
        mount, status = row["mount_point"], row["status"]
        if status == "failed":
            first = current.setdefault(mount, [row["id"], "ws1", mount, row["timestamp"], None, 0, False, None])
            first[4:6] = row["timestamp"], first[5] + 1
        elif status == "mounted" and mount in current:
            wanted.append([*current.pop(mount)[:6], True, row["timestamp"]])
    got = episodes.failure_episodes(spark.read.schema(MOUNT_CHECKS).parquet(f"{scratch}/checks"), END)
    assert rows(got) == rows(wanted + list(current.values()))
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1


def test_a_stream_without_rows(spark, scratch):
    table(spark, MOUNT_CHECKS, []).write.parquet(f"{scratch}/in/0")
    assert stream_failure_episodes(delivered(spark, MOUNT_CHECKS, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/cp", DELAY).collect() == []


def test_only_recent_checks_wait(spark, scratch):
    checks = disordered(spark)
    write(checks, f"{scratch}/in", 0, 0, 60)
    write(checks, f"{scratch}/in", 1, 60, 200)
    stream_failure_episodes(delivered(spark, MOUNT_CHECKS, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/cp", DELAY)
    recent = checks.filter(F.col("timestamp") > F.lit(T0 + dt.timedelta(hours=39) - DELAY))
    assert rows(EpisodeState(spark, f"{scratch}/cp", CHECK_FACTS, EPISODES).waiting()) == rows(recent.select(*CHECK_FACTS.fieldNames()))


def test_progress_is_one_row_that_needs_no_python_worker(spark, scratch):
    progress = Progress(Store(spark, f"{scratch}/store"), "outages")
    moved = progress.moved(3, T0 + dt.timedelta(microseconds=7))
    assert rows(moved) == rows([("outages", 3, T0 + dt.timedelta(microseconds=7))])
    assert "ExistingRDD" not in moved._jdf.queryExecution().executedPlan().toString()
    progress.store.replace("stream_progress", moved)
    assert Progress(Store(spark, f"{scratch}/store"), "outages").last() == (3, T0 + dt.timedelta(microseconds=7))


def test_checks_are_not_sorted_for_the_host_snapshot(spark):
    facts = host_facts(check_events(disordered(spark)))
    assert "SortAggregate" not in facts._jdf.queryExecution().executedPlan().toString()
    assert {row.workstation for row in facts.collect()} == {"ws1", "ws2"}
