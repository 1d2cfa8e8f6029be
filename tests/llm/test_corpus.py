"""Operators over whole corpora against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import functions as F

from fleetwatch.llm import simhash, suffixes, warc
from fleetwatch.llm.components import connected_components


def roots(nodes, links):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {node: find(node) for node in nodes}


def test_crowded_fingerprints_get_all_their_links(spark):
    draw = random.Random(1)
    values = [draw.getrandbits(64)]
    while len(values) < 200:
        value = draw.choice(values)
        for _ in range(draw.choice([1, 2, 3])):
            value ^= 1 << draw.randrange(64)
        values = list(dict.fromkeys([*values, value]))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    found = connected_components(simhash.near_links(spark.createDataFrame([(v,) for v in signed], "print long"), pair_bound=20))
    got = {r.node: r.root for r in found.collect()}
    assert {v: got.get(v, v) for v in signed} == roots(signed, links)


def test_near_duplicates_of_odd_rows(spark):
    rows = [(5, "a b c d", "x"), (3, "A  b c\td", "x"), (3, "a b c d", "x"), (None, None, "x"), (9, "", None), (7, "q r s", "x")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, print string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 9), (3, 3), (3, 3), (5, 3), (7, 7), (9, 9)]
    assert {r.fingerprint for r in found if r.doc_id in (None, 9)} == {"0" * 16}


def test_suffix_array_is_sorted():
    draw = random.Random(5)
    for _ in range(500):
        text = np.array([draw.randrange(1, draw.choice([2, 3, 300])) for _ in range(draw.randrange(50))], np.int64)
        assert suffixes.suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_repeated_passages_equal_brute_force(spark):
    draw, length = random.Random(5), 64
    base = [" ".join(draw.choices(["the", "ß", "on", "tion", str(draw.random())], k=100)) for _ in range(4)]
    texts = [None, "", "a" * 300, "ab" * 90, base[0], base[0], "x" * 63]
    for _ in range(80):
        text = draw.choice(base)
        part = list(text[draw.randrange(len(text)):])
        if part:
            part[draw.randrange(len(part))] = "é"
        texts.append("".join(part))
    seen: dict[bytes, int] = {}
    data = [(text or "").encode() for text in texts]
    for text in data:
        for i in range(len(text) - length + 1):
            seen[text[i:i + length]] = seen.get(text[i:i + length], 0) + 1
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in suffixes.remove_repeats(docs, length).collect():
        text = data[r.row.doc_id]
        gone = {j for i in range(len(text) - length + 1) if seen[text[i:i + length]] > 1 for j in range(i, i + length)}
        assert bytes(r.kept) == bytes(c for i, c in enumerate(text) if i not in gone)
        assert (r.n_removed, r.n_spans) == (len(gone), sum(i - 1 not in gone for i in gone))


def test_passage_in_many_texts_is_never_sorted_at_once(spark, monkeypatch):
    draw, length, passage = random.Random(6), 64, "".join(random.Random(7).choices("abcdefgh", k=80))
    texts = ["".join([*draw.choices("0123456789", k=50), passage, *draw.choices("0123456789", k=50)]) for _ in range(9000)]
    seen = Counter(text[i:i + length] for text in texts for i in range(len(text) - length + 1))
    sort = suffixes.repeated_windows

    def bounded(blocks, length):
        assert sum(map(len, blocks)) <= 600_000
        return sort(blocks, length)

    monkeypatch.setattr(suffixes, "repeated_windows", bounded)
    cloudpickle.register_pickle_by_value(suffixes)  # workers get the bounded sort too
    try:
        found = suffixes.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), length).collect()
    finally:
        cloudpickle.unregister_pickle_by_value(suffixes)
    assert len(found) == len(texts)
    for r in found:
        text = texts[r.row.doc_id]
        gone = {j for i in range(len(text) - length + 1) if seen[text[i:i + length]] > 1 for j in range(i, i + length)}
        assert bytes(r.kept).decode() == "".join(c for i, c in enumerate(text) if i not in gone)


def test_audit_finds_damaged_records(spark, scratch):
    kind = "page_id long, url string, html string, size string"
    pages = [(1, "u", "<p>WARC/1.0\r\nx</p>", "c"), (None, None, None, "c"), (2, "v" * 5000, "two", "c"), (2, "v" * 5000, "two", "c"),
             *((i, "v", f"page {i} " * draw, "c") for i, draw in zip(range(3, 90), [50, 900] * 50))]

    def damaged(filed):
        html = F.when(F.col("page_id") == 10, "cage").when(F.col("page_id") == 25, F.substring("html", 1, 9)).otherwise(F.col("html"))
        left = filed.where("page_id is null or page_id not in (40, 41)").withColumn("html", html)
        return left.unionByName(left.where("page_id = 60").withColumns({"page_id": F.lit(61), "html": F.lit("new")}))

    warc.write_archives(spark.createDataFrame(pages, kind), f"{scratch}/both", {"one": lambda filed: filed, "two": damaged}, pages_per_file=30)
    one, two = (warc.read_records(spark, f"{scratch}/both/replica={name}") for name in ("one", "two"))
    assert one.where("size > 0").count() == len(pages) + 1  # one page holds the line that begins a record
    assert sorted((r.page_id, r.state) for r in warc.audit_replicas(one, two).collect()) == [
        (10, "changed"), (25, "changed"), (40, "missing"), (41, "missing"), (61, "added")]
    assert warc.audit_replicas(one, one).count() == 0
    assert {r.page_id for r in one.collect()} == {page for page, *_ in pages}


def test_archives_of_no_pages(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/none", {"one": lambda filed: filed})
    nothing = warc.read_records(spark, f"{scratch}/none/replica=one")
    assert warc.audit_replicas(nothing, nothing).collect() == []
