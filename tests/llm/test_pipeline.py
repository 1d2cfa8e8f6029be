"""The corpus pipeline on documents made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = "river stone market winter music garden letter window summer village bridge forest doctor island paper"


def text(draw, n):
    return " ".join(f"{draw.choice(WORDS.split())}{draw.randrange(3000)}" for _ in range(n)) + "."


def documents(spark, found):
    return spark.createDataFrame(found, "doc_id long, again string, text string, `row` int, n_chars long")


def test_a_passage_of_many_documents_goes_and_the_rest_stays(spark, scratch):
    draw = random.Random(4)
    passage = " ".join(draw.choices(WORDS.split(), k=52))
    own = [(text(draw, 60), text(draw, 60)) for _ in range(50)]
    found = [(i, "x", f"{a}\n{passage}\n{b}", i, 0) for i, (a, b) in enumerate(own)]
    found += [(100 + i, None, text(draw, 80), None, None) for i in range(20)] + [(200, "y", found[3][2], 1, 1), (None, "z", None, 1, 1), (300, "", "", 1, 1)]
    docs = documents(spark, found)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, scratch)
        assert docs.columns == columns
    left = {r.doc_id: r for r in docs.collect()}
    assert set(left) == {*range(50), *range(100, 120)} and left[7].again == "x"
    for i, (a, b) in enumerate(own):
        assert len(a) + len(b) - 20 < left[i].n_chars <= len(a) + len(b) + 2 + 20
        assert a[:-20] in left[i].text and passage[50:-50] not in left[i].text
    documents(spark, found).write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == set(left)


def test_no_documents(spark, scratch):
    documents(spark, []).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
