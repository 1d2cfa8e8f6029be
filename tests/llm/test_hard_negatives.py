"""Hard negatives against brute force. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetwatch.llm.hard_negatives import exact_products, mine_hard_negatives, primes_for, residues

SCHEMA = "vec_id long, label int, embedding array<float>, part string"


@pytest.mark.parametrize("largest, width", [(5, 3), (200, 64), (1 << 24, 40), (1 << 30, 3), (90, 3000)])
def test_products_are_exact(largest, width):
    draw = np.random.default_rng(0)
    a, b = draw.integers(-largest, largest + 1, (7, width)), draw.integers(-largest, largest + 1, (9, width))
    primes = primes_for(width * largest ** 2)
    assert (exact_products(residues(a, primes), residues(b, primes), primes) == a.astype(object) @ b.T.astype(object)).all()


def mined(rows) -> set[tuple]:
    """The same result by sorting all rows for every anchor."""
    usable = [(i, label, [math.floor(256 * x) for x in vector]) for i, label, vector, _ in rows
              if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector)]
    found = set()
    for anchor, own, vector in usable:
        if anchor % 10:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, other)), i, label) for i, label, other in usable if i != anchor)
        for positive, i, _ in [r for r in ranked if r[2] == own][:5]:
            inside = [r for r in ranked if r[2] != own and 80 * -positive <= 100 * -r[0] <= 100 * -positive]
            found |= {(anchor, i, rank, r[1], -positive, -r[0]) for rank, r in enumerate(inside[:5], 1)}
    return found


def test_rows_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(3, 4))
    rows = [(i, int(draw.integers(4)), (centres[i % 3] + draw.normal(size=4) * 0.3).astype(np.float32).tolist(), "x") for i in range(150)]
    rows += [(i, i % 2, [0.5, 0.5, -0.5, 0.25], "x") for i in range(150, 300)]  # equal vectors tie
    rows += [(300, None, [1.0] * 4, "x"), (310, 1, None, "x"), (320, 1, [1.0, None, 1.0, 1.0], "x"), (330, 1, [math.nan] * 4, "x"),
             (340, 1, [math.inf] * 4, "x"), (None, 1, [1.0] * 4, "x"), (350, 2, [], "x"), (351, 3, [1.0, 1.0], "x"), (352, 9, [1e30] * 4, "x")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, group_rows=20).collect()
    assert len(found) == len({tuple(r) for r in found}) > 100
    assert {tuple(r) for r in found} == mined(rows[:-1])


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
