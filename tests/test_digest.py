"""The morning digest on queue rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from fleetwatch.operators.alerts import digest_text, texts_naming
from fleetwatch.schemas import OFF_HOURS_QUEUE

T0 = dt.datetime(2024, 1, 1)


def test_texts_are_found_by_any_name(spark):
    draw = random.Random(1)
    texts = [(i, "".join(draw.choices("ab/", k=draw.randint(0, 40)))) for i in range(300)]
    for lengths in ([3], [1], [14], [2, 5, 13, 20]):
        names = ["".join(draw.choices("ab/", k=draw.choice(lengths))) for _ in range(30 if lengths != [1] else 1)]
        found = texts_naming(spark.createDataFrame(texts, "id long, text string"), spark.createDataFrame([(n,) for n in names], "name string"))
        assert sorted(r.id for r in found.collect()) == [i for i, text in texts if any(name in text for name in names)]
    for names in ([], [("",)]):
        found = texts_naming(spark.createDataFrame(texts, "id long, text string"), spark.createDataFrame(names, "name string"))
        assert found.count() == (300 if names else 0)


def test_many_names_need_no_loop_over_all_of_them(spark):
    names = spark.range(50_000).selectExpr("concat('/mnt/made/up/', id, '/') as name")
    texts = spark.range(400).selectExpr("id", "concat('protocol error at /mnt/made/up/', id * 250, '/ today') as text")
    found = texts_naming(texts, names)
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 200


def test_digest_lists_hosts_in_order(spark):
    def row(i, host, details):
        return (i, T0 + dt.timedelta(hours=i), host, "general", details, False, None)

    queue = spark.createDataFrame([
        row(4, "b", "b: Mount point /x is not mounted"), row(2, "b", "b: Mount point /y is not mounted"), row(1, "b", "b: ssh failed"), row(3, "a", "a: odd"),
        row(5, "c", "c: Protocol error at /N/sub")], OFF_HOURS_QUEUE)
    nested = spark.createDataFrame([("/n/SUB", "/n")], "child string, parent string")
    (message,) = digest_text(queue, nested, T0 + dt.timedelta(days=1)).collect()
    assert message.subject == "Off-hours summary: 2 hosts, 2 mount issues, 1 connectivity issues"
    assert message.body.split("\n\n")[1].split("\n") == [
        "a:", "  Other (2024-01-01 03:00): a: odd", "b:", "  Mount issues: 2 between 2024-01-01 02:00 and 2024-01-01 04:00",
        "  Connectivity issues: 1 between 2024-01-01 01:00 and 2024-01-01 01:00"]
