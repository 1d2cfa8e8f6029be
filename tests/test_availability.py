"""The daily availability record, on checks made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from fleetwatch import jobs
from fleetwatch.sources.store import Store

START = dt.datetime(2024, 3, 1, 20)


def test_record_outlives_expired_checks(spark, sf, scratch):
    whole = jobs.daily_availability(spark, sf)
    assert jobs.apply_retention(spark, sf, keep_hours=24, store_root=scratch).first().mount_deleted > 0
    assert jobs.apply_retention(spark, sf, keep_hours=24, store_root=scratch).first().mount_deleted == 0
    kept = jobs.daily_availability(spark, sf, store_root=scratch)
    assert kept.count() == whole.count() and kept.exceptAll(whole).count() == 0
