"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Scores are exact integer inner products, worked out by matrix multiplication in a residue number
system. Vectors are reduced modulo several small primes, chosen so that every sum of products
stays below 2**24 and float32 multiplies them without rounding. The remainders of a score
modulo all primes then give the signed score itself, by the Chinese remainder theorem.

Rows are dealt into groups of bounded size. Each task holds one group and lets all anchors stream past it,
first against the rows of their own label to find positives, then against those of other labels to
find negatives in the window below each positive's score. A group passes on only its best rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE = 1024  # components multiplied at once; their products of remainders sum up to less than 2**24
PRIMES = [p for p in range(255, 2, -2) if all(p % q for q in range(3, isqrt(p) + 1, 2))]
ROWS, ANCHORS = 4096, 512  # size of one block of scores
LONGEST = 2.0 ** 62  # bound of a squared length, and so of every score


def primes_for(bound: int) -> list[int]:
    """The fewest primes whose remainders tell all numbers from ``-bound`` to ``bound`` apart."""
    count = 1
    while prod(PRIMES[:count]) <= 2 * bound:
        count += 1
    return PRIMES[:count]


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders from ``-(prime - 1) / 2`` to ``(prime - 1) / 2``."""
    return values - prime * np.rint(values / prime)


def residues(matrix: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """The matrix modulo each prime."""
    return [_centred(matrix.astype(np.float64), p).astype(np.float32) for p in primes]


def exact_products(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all rows of two matrices given by their residues."""
    digits, scores, weight = [], 0, 1
    for a, b, p in zip(left, right, primes):
        remainder = np.zeros((len(a), len(b)))
        for start in range(0, a.shape[1], SLICE):
            part = a[:, start:start + SLICE] @ b[:, start:start + SLICE].T
            remainder = _centred(remainder + part, p)
        # the next digit of the score, in a number system whose places are worth 1, p1, p1 * p2, ...
        place = 1
        for digit, q in zip(digits, primes):
            remainder -= digit * (place % p)
            place *= q
        digit = _centred(_centred(remainder, p) * pow(place, -1, p), p)
        digits.append(digit)
        scores = scores + digit.astype(np.int64) * weight
        weight *= p
    return scores


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows, filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    found = np.zeros((len(vectors), width), np.int64)
    found[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return found


def _groups(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[tuple | None, pa.RecordBatch]]:
    """Each batch of anchors with the rows ``(ids, labels, matrix)`` of its group; rows come before anchors."""
    group, parts, rows = None, [], None
    for batch in batches:
        keys = batch["part"].to_numpy() * 2 + batch["is_anchor"].to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
        for start, end in zip(edges, edges[1:]):
            if start == end:
                continue
            if keys[start] // 2 != group:
                group, parts, rows = keys[start] // 2, [], None
            run = batch.slice(start, end - start)
            if keys[start] % 2 == 0:
                parts.append((run["vec_id"].to_numpy(), run["label"].to_numpy(), _matrix(run["vector"], width).astype(np.int32)))
            elif parts or rows:
                if rows is None:
                    rows, parts = tuple(map(np.concatenate, zip(*parts))), []
                    order = np.argsort(rows[0], kind="stable")
                    rows = tuple(column[order] for column in rows)
                yield rows, run


class _Window:
    """The best ``count`` rows whose score lies from ``low`` to ``high``; rows are offered by rising id."""

    def __init__(self, count: int, low: int, high: int):
        self.count, self.low, self.high = count, low, high
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        inside = np.flatnonzero((scores >= self.low) & (scores <= self.high))
        if not len(inside):
            return
        if len(inside) > self.count:  # all above the score of the last place, then the first ones that equal it
            last = np.partition(scores[inside], len(inside) - self.count)[len(inside) - self.count]
            above = inside[scores[inside] > last]
            inside = np.concatenate([above, inside[scores[inside] == last][:self.count - len(above)]])
        ids, scores = np.concatenate([self.ids, ids[inside]]), np.concatenate([self.scores, scores[inside]])
        best = np.lexsort((ids, -scores))[:self.count]
        self.ids, self.scores = ids[best], scores[best]
        if len(best) == self.count:
            self.low = int(self.scores[-1]) + 1  # a later row of equal score has a larger id


def _mined(batches: Iterable[pa.RecordBatch], width: int, primes: list[int], count: int, window: tuple[int, int] | None):
    """The best rows of each group for every anchor: of its own label without a window, else of other labels inside it."""
    names = ["anchor_id", "positive_id", "positive_score", "found_id", "score"]
    for (ids, labels, matrix), run in _groups(batches, width):
        own_ids, own_labels, own_matrix = run["vec_id"].to_numpy(), run["label"].to_numpy(), _matrix(run["vector"], width)
        targets = run["positives"].to_pylist()
        for label in np.unique(own_labels):
            rows, mine = np.flatnonzero((labels == label) == (window is None)), np.flatnonzero(own_labels == label)
            for anchors in np.split(mine, range(ANCHORS, len(mine), ANCHORS)):
                if window is None:
                    sought = [[(None, None, _Window(count, -1 << 62, 1 << 62))] for _ in anchors]
                else:
                    sought = [[(p["id"], p["score"], _Window(count, -(-p["score"] * window[0] // window[1]), p["score"]))
                               for p in targets[anchor]] for anchor in anchors]
                left = residues(own_matrix[anchors], primes)
                for block in np.split(rows, range(ROWS, len(rows), ROWS)):
                    scores = exact_products(left, residues(matrix[block], primes), primes)
                    for anchor, line, windows in zip(own_ids[anchors], scores, sought):
                        others = ids[block]
                        if window is None and (own := others == anchor).any():
                            others, line = others[~own], line[~own]
                        for *_, best in windows:
                            best.offer(others, line)
                found = [(anchor, positive, high, i, s) for anchor, windows in zip(own_ids[anchors], sought)
                         for positive, high, best in windows for i, s in zip(best.ids, best.scores)]
                columns = zip(*found) if found else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names)


def _ranked(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    best = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def usable_vector(vector: Column, scale: int) -> Column:
    """The vector in whole steps of ``1 / scale``, rounded down; missing if it has a missing or non-finite
    component or is so long that scores could leave the range of a long."""
    steps = F.transform(vector, lambda x: F.floor(F.when(F.abs(x) < 2.0 ** 62 / scale, x.cast("double")) * scale))
    squared = F.aggregate(steps, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return F.when(squared < LONGEST, steps)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                        window: tuple[int, int] = (80, 100), scale: int = 256, group_rows: int = 1 << 20) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for rows ``(vec_id, label, embedding)``.

    ``anchors`` says which rows are anchors. An anchor's positives are the best other rows of its label; the
    negatives of a positive are the best rows of other labels that score no more than it and at least ``window[0] / window[1]``
    of that. Higher scores come first, of equal ones the smaller ``vec_id``. Components count in
    whole steps of ``1 / scale``, rounded down.

    Rows without id, label or vector, or with a missing or non-finite component, take no part, nor do vectors
    so long (2**31 steps) that a score could leave the range of a long. Of vectors of unequal
    length the shorter one counts as filled up with zeros. Repeated rows count one by one; of anchors with
    the same id one is taken. An anchor without positives, or a positive without negatives, gives no
    rows. Other columns are ignored, and an empty table gives an empty result.

    A task holds up to about ``group_rows`` rows; every group sees each anchor once in either pass.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                          usable_vector(F.col("embedding"), scale).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("is_anchor"))
    rows = rows.where("vec_id is not null and label is not null and vector is not null")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    size, width, longest = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
    width, primes = max(width or 0, 1), primes_for(int((longest or 0) * 1.000001) + 1)
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // group_rows))

    asked = rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    asked = asked.select("vec_id", "row.label", "row.vector")

    def search(queries: DataFrame, count: int, bounds: tuple[int, int] | None) -> DataFrame:
        kind = "array<struct<id: long, score: long>>"
        dealt = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("part"), F.lit(False).alias("is_anchor"),
                            "vec_id", "label", "vector", F.lit(None).cast(kind).alias("positives"))
        everywhere = queries.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1))).alias("part"),
                                    F.lit(True).alias("is_anchor"), "vec_id", "label", "vector", F.col("positives").cast(kind).alias("positives"))
        met = dealt.unionByName(everywhere).repartition(groups, "part").sortWithinPartitions("part", "is_anchor")
        return met.mapInArrow(lambda batches: _mined(batches, width, primes, count, bounds),
                              "anchor_id long, positive_id long, positive_score long, found_id long, score long")

    near = _ranked(search(asked.withColumn("positives", F.lit(None)), positives, None), ["anchor_id"], positives)
    targets = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("found_id").alias("id"), "score")).alias("positives"))  # at most ``positives`` of them
    hard = _ranked(search(asked.join(targets, "vec_id"), negatives, window), ["anchor_id", "positive_id"], negatives)
    return hard.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
                       F.col("score").alias("negative_score"))
