"""Exact rates, empty fields on import, and stored state that survives reopening. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetwatch.functions.columns import pct_half_up
from fleetwatch.operators import reports
from fleetwatch.schemas import STORED
from fleetwatch.sources.store import store_from_folder
from fleetwatch.sources.tsv import import_tsv, require_new

NOON = dt.datetime(2026, 11, 10, 12)


def test_rates_are_exact_for_large_counts(spark):
    rows = spark.createDataFrame([(333_351, 1_000_003), (1, 8), (0, 5)], "n long, d long")
    assert [r[0] for r in rows.select(pct_half_up(F.col("n"), F.col("d"))).collect()] == [33.33, 12.5, 0.0]


def test_only_the_null_token_is_null_on_import(spark, scratch):
    path = f"{scratch}/nested.tsv"
    with open(path, "w") as file:
        file.write("workstation\tis_online\tuser_list\nws1\t1\t\nws2\t\\N\t\\N\n")
    found = import_tsv(spark, path, "workstation_status").orderBy("workstation").select("workstation", "user_list").collect()
    assert [tuple(r) for r in found] == [("ws1", ""), ("ws2", None)]


def test_an_existing_export_folder_is_refused(spark, scratch):
    with pytest.raises(FileExistsError):
        require_new(spark, scratch)
    require_new(spark, f"{scratch}/new")


def test_reopening_a_store_keeps_its_state(spark, sf, scratch):
    store = store_from_folder(spark, scratch, sf, ["muted_hosts"])
    store.replace("muted_hosts", spark.createDataFrame([("ws-made-up",)], "workstation string"))
    again = store_from_folder(spark, scratch, sf, ["muted_hosts"])
    assert [r[0] for r in again.read("muted_hosts").collect()] == ["ws-made-up"]


def test_current_status_takes_the_latest_check_of_each_mount(spark):
    def check(n, hour, mount, status):
        values = dict(id=n, timestamp=NOON.replace(hour=hour), workstation="ws1", mount_point=mount, status=status)
        return tuple(values.get(name) for name in STORED["workstation_mount_status"].fieldNames())

    checks = spark.createDataFrame(
        [check(1, 8, "/a", "mounted"), check(2, 9, "/a", "not_mounted"), check(3, 9, "/b", "mounted"), check(4, 13, "/b", "failed")],
        STORED["workstation_mount_status"])
    hosts = spark.createDataFrame([], STORED["workstation_status"])
    found = reports.current_status(checks, hosts, NOON).select("mount_point", "status", "is_online").collect()
    assert sorted(tuple(r) for r in found) == [("/a", "not_mounted", False), ("/b", "mounted", False)]
