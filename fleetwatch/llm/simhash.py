"""Near-duplicate documents by SimHash fingerprints.

A fingerprint sums up the word shingles of a text in 64 bits; texts that
share most of their shingles get fingerprints that differ in few bits.
Links are found with pigeonring filtering. Cut two fingerprints that differ
in at most ``t`` bits into ``m`` segments laid out as a ring: from at least one
segment, every chain of ``l`` consecutive segments differs in at most
``l * t / m`` bits. The chains whose budget is below one bit must be equal,
which gives the join key; the longer chains prune candidates before the full
distance is taken.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.components import connected_components
from fleetwatch.llm.tables import settled, text_bytes

BITS = 64
SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Unsigned SimHash of the word shingles of a UTF-8 text.

    A-Z count as a-z and words end at ASCII white space. A text of fewer words than a
    shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(run, SEED) for run in map(b" ".join, runs)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _BLOCK):
        block = hashes[start:start + _BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, print)`` for every row; ``print`` is the fingerprint as a signed 64-bit number."""

    def prints(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "print"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    return rows.mapInArrow(prints, "doc_id long, print long")


def near_links(prints: DataFrame, max_bits: int = 2, segments: int = 8, pair_bound: int = 64) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints ``print`` within ``max_bits`` of each other.

    Keys shared by up to ``pair_bound`` fingerprints are compared pair by pair.
    Beyond it (a crowd of near copies) pairs would grow with the square of the
    crowd, so its members are linked through the values within one bit of
    them: two fingerprints are at most two bits apart exactly if they share
    such a value. That holds for ``max_bits`` 2, the only distance for which
    crowds are linked without pairs; other distances compare all pairs.
    """
    width = BITS // segments
    if BITS % segments or not 0 < max_bits < segments:
        raise ValueError("segments must divide 64 and exceed max_bits")
    # the longest chain for each whole-bit budget; shorter ones are implied
    chains = {length * max_bits // segments: length for length in range(1, segments + 1)}
    equal = chains.pop(0)
    mask = lambda length: F.lit(-1 if length * width == BITS else (1 << length * width) - 1)

    def turned(start: int):
        value = F.col("print")
        return value if not start else F.shiftrightunsigned(value, start).bitwiseOR(F.shiftleft(value, BITS - start))

    keyed = prints.select(
        "print", F.posexplode(F.array(*(turned(i * width) for i in range(segments)))).alias("slot", "ring")
    ).withColumn("key", F.col("ring").bitwiseAND(mask(equal)))
    sizes = keyed.groupBy("slot", "key").agg(F.count("*").alias("size")).where("size > 1")
    shared = settled(keyed.join(sizes, ["slot", "key"]))
    few = shared if max_bits != 2 else shared.where(F.col("size") <= pair_bound)
    left, right = few.select("slot", "key", "ring", F.col("print").alias("a")), few.select(
        "slot", "key", F.col("ring").alias("other"), F.col("print").alias("b"))
    apart = F.col("ring").bitwiseXOR(F.col("other"))
    within = F.lit(True)
    for budget, length in chains.items():
        within &= F.bit_count(apart.bitwiseAND(mask(length))) <= budget
    pairs = left.join(right, ["slot", "key"]).where((F.col("ring") < F.col("other")) & within).select("a", "b")
    if max_bits != 2:
        return pairs
    crowd = shared.where(F.col("size") > pair_bound).select("print").distinct()
    flips = F.array(F.lit(0), *(F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(BITS)))
    near = crowd.select("print", F.explode(F.transform(flips, lambda bit: F.col("print").bitwiseXOR(bit))).alias("near"))
    # at most 65 distinct fingerprints lie within one bit of a value
    stars = near.groupBy("near").agg(F.collect_list("print").alias("members")).where(F.size("members") > 1)
    return pairs.unionByName(stars.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a != b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Groups of near-duplicate documents: one row ``(doc_id, fingerprint, component_id)`` per row of ``docs``.

    ``fingerprint`` is 16 lowercase hex digits. ``component_id`` is the smallest ``doc_id``
    reachable over links of at most ``max_bits`` differing bits, the document's own included.
    Missing and empty texts, and texts of white space, have fingerprint zero and are linked
    like any other. Repeated rows are returned as often as they occur. A missing ``doc_id`` is
    never the smallest; a group in which no row has one gets a missing ``component_id``. Other
    columns are ignored, and an empty table gives an empty result.
    """
    prints = settled(with_fingerprints(docs, shingle_words))
    distinct = settled(prints.groupBy("print").agg(F.min("doc_id").alias("least")))
    roots = connected_components(near_links(distinct.select("print"), max_bits))
    grouped = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print"))
    ids = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    component = grouped.join(ids, "root").select("print", "component_id")
    return prints.join(component, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
