"""Migration of plain exports and removal of superseded files. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from fleetwatch.schemas import OFF_HOURS_QUEUE
from fleetwatch.sources.plain import column_report, migrate, read_plain
from fleetwatch.sources.store import Store

from tests.conftest import rows

T0 = dt.datetime(2024, 1, 1)

QUEUE = b"""details\tid\tworkstation\tissue_type\tdetected_at\tnotified
 "quoted\\ \xc3\xa9 \t1\tws1\t\t2024-01-01 00:00:00\t1
\t2\tws1\tmount\t2024-01-01 00:00:00.25\t0
a\rb\t3\tWS1\tmount\t2024-01-01 01:00:00\t
one field short\t4\tws1\tmount\t2024-01-01 00:00:00
\t5\tws1\tmount\tyesterday\t1
"""


def test_plain_files_become_typed_rows(spark, scratch):
    with open(f"{scratch}/queue.tsv", "wb") as file:
        file.write(QUEUE)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")  # several tasks read the file
    try:
        found, unread = read_plain(spark, f"{scratch}/queue.tsv", "off_hours_issues")
        assert found.rdd.getNumPartitions() > 1
        assert found.schema == OFF_HOURS_QUEUE
        assert rows(found) == rows([
            (1, T0, "ws1", "", ' "quoted\\ é ', True, None), (2, T0.replace(microsecond=250_000), "ws1", "mount", "", False, None),
            (3, T0.replace(hour=1), "WS1", "mount", "a\rb", None, None)])
        assert sorted(r.reason for r in unread.collect()) == ["detected_at does not fit its type", "number of fields"]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    def run():
        report = migrate(Store(spark, f"{scratch}/store"), {"off_hours_issues": f"{scratch}/queue.tsv"})
        return {r.column_name: (r.row_count, r.null_count, r.distinct_count) for r in report.collect()}

    first = run()
    assert first == {"id": (3, 0, 3), "detected_at": (3, 0, 3), "workstation": (3, 0, 2), "issue_type": (3, 0, 2), "details": (3, 0, 3),
                     "notified": (3, 1, 2), "notification_sent_at": (3, 3, 0)}
    assert run() == first
    assert Store(spark, f"{scratch}/store").read("set_aside_lines").count() == 2


def test_an_empty_file_has_all_columns(spark, scratch):
    open(f"{scratch}/empty.tsv", "w").close()
    report = migrate(Store(spark, f"{scratch}/store"), {"mount_failures": f"{scratch}/empty.tsv"}).collect()
    assert len(report) == 8 and {tuple(r)[2:] for r in report} == {(0, 0, 0)}


def test_columns_are_counted_apart_in_their_own_types(spark):
    found = spark.createDataFrame([(0.0, ""), (-0.0, " "), (float("nan"), "a"), (float("nan"), "A"), (None, None)], "number double, text string")
    report = column_report(found, "made_up")
    assert rows(report) == rows([("made_up", "number", 5, 1, 2), ("made_up", "text", 5, 1, 4)])
    assert "Generate" not in report._jdf.queryExecution().optimizedPlan().toString()
