"""Removal of long passages that occur more than once, found with suffix arrays.

A byte goes if it lies in a string of ``length`` bytes that also starts anywhere else in the
corpus. Sorting every suffix of the corpus would bring equal strings together, but most text never
repeats. So the work is first cut into blocks that can be sorted apart:

1. Each window of ``length`` bytes is marked by the smallest hash of the short strings in it. Equal
   windows have equal marks. Windows in a row with one mark form a block.
2. Blocks of equal content are merged into one class and counted. All windows of a class that
   occurs twice are repeated, and a mark that only one block has needs no more work.
3. What is left are blocks that share a mark but differ in part, as at the edge of a copied
   passage. One block of each class is sent to the task of its mark, which sorts all suffixes of
   the blocks with the difference-cover algorithm and compares the prefixes of neighbours.
4. A passage inside many different texts gives its mark a different block in each of them. The
   blocks of such crowded marks are not brought together: their single windows are counted by
   hash, spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.tables import stored, text_bytes

GRAM = 32  # bytes of the short strings that mark a window
CHUNK = 300_000  # bytes of blocks from which a sort begins; marks with more are crowded
_CODES = np.random.default_rng(7).integers(1 << 63, size=256, dtype=np.uint64) | np.uint64(1)
_FACTOR = 0x9E3779B97F4A7C15


def window_marks(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all short strings of a text, and for each window of ``length`` bytes the smallest of them."""
    hashes, size, factor = _CODES[text], 1, _FACTOR
    while size < GRAM:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        size, factor = 2 * size, factor * factor % (1 << 64)
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(_FACTOR)
    least, size, wanted = hashes, 1, length - GRAM + 1
    while 2 * size <= wanted:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < wanted:
        least = np.minimum(least[:size - wanted], least[wanted - size:])
    return hashes, least


def blocks_of(text: bytes, length: int) -> Iterator[tuple[int, int, int, int, bool]]:
    """Blocks ``(mark, content, start, stop, again)`` of a text: the windows from ``start`` up to ``stop`` have one mark.

    ``content`` is a hash of all bytes in them; ``again`` tells that the marking string occurs twice in these.
    """
    if len(text) < length:
        return
    hashes, marks = window_marks(np.frombuffer(text, np.uint8), length)
    edges = [0, *(np.flatnonzero(marks[1:] != marks[:-1]) + 1).tolist(), len(marks)]
    for start, stop in zip(edges, edges[1:]):
        mark = marks[start]
        again = np.count_nonzero(hashes[start:stop + length - GRAM] == mark) > 1
        yield int(mark.view(np.int64)), xxhash.xxh3_64_intdigest(text[start:stop + length - 1]) - (1 << 63), start, stop, bool(again)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by the difference-cover algorithm.

    ``text`` holds positive numbers. Triples at the starts that 3 does not divide are sorted and
    named; if names repeat, the text of the names is sorted in the same way. The other
    suffixes are sorted by their first number and the rank of the rest, then merged in.
    """
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    padded = np.concatenate([text, np.zeros(3, text.dtype)]).astype(np.int64)
    size = int(padded.max()) + 2
    ones, twos, noughts = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3), np.arange(0, n, 3)
    sample = np.concatenate([ones, twos])
    pairs = padded[sample] * size + padded[sample + 1]
    if size >= 1 << 20:  # three numbers no longer fit into 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    found, names = np.unique(pairs * size + padded[sample + 2], return_inverse=True)
    order = np.argsort(names) if len(found) == len(sample) else suffix_array(names + 1)
    rank = np.zeros(n + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    width = len(sample) + 1

    first = padded[noughts] * width + rank[noughts + 1]
    by_first = np.argsort(first, kind="stable")
    noughts, first = noughts[by_first], first[by_first]
    sampled = sample[order]
    sampled = sampled[sampled < n]
    ones, twos = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    before = np.searchsorted(padded[ones] * width + rank[ones + 1], first)
    pair_names = np.unique(np.concatenate([padded[noughts] * size + padded[noughts + 1], padded[twos] * size + padded[twos + 1]]), return_inverse=True)[1]
    second = pair_names * width + rank[np.concatenate([noughts, twos]) + 2]
    before += np.searchsorted(second[len(noughts):], second[:len(noughts)])

    out = np.full(n, -1, np.int64)
    out[before + np.arange(len(noughts))] = noughts
    out[out < 0] = sampled
    return out


def repeated_windows(blocks: list[bytes], length: int) -> list[np.ndarray]:
    """For each block, which of its windows of ``length`` bytes also start elsewhere in the blocks."""
    joined = np.frombuffer(b"\0".join(blocks) + bytes(length + 8), np.uint8)
    starts = np.cumsum([0] + [len(block) + 1 for block in blocks])
    n = int(starts[-1]) - 1
    text = joined[:n].astype(np.int64) + 1
    text[starts[1:-1] - 1] = 257 + np.arange(len(blocks) - 1)  # every gap differs from all else
    order = suffix_array(text)
    ends = np.repeat(starts[1:] - 1, np.diff(starts))[:n]
    whole = order + length <= ends[order]
    one, other = order[:-1], order[1:]
    alive = np.flatnonzero(whole[:-1] & whole[1:])
    words = joined.astype(np.uint64)
    for shift in (1, 2, 4):  # the eight bytes from each place as one number
        words = (words[:-shift] << np.uint64(8 * shift)) | words[shift:]
    for at in [*range(0, length - 7, 8), length - 8]:
        alive = alive[words[one[alive] + at] == words[other[alive] + at]]
    again = np.zeros(n + 1, bool)
    again[one[alive]] = again[other[alive]] = True
    return [again[start:start + max(0, len(block) - length + 1)] for start, block in zip(starts, blocks)]


def runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """Where true values begin and end."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _sorted_windows(blocks: DataFrame, length: int) -> DataFrame:
    """Repeated windows ``(mark, content, first, last)`` of the blocks ``(mark, content, bytes)``, for marks that are not crowded."""

    def sort_chunk(held: dict[tuple[int, int], bytes]) -> pa.RecordBatch:
        found = [(*key, first, last) for key, flags in zip(held, repeated_windows(list(held.values()), length)) for first, last in runs(flags)]
        columns = zip(*found) if found else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["mark", "content", "first", "last"])

    def sort_marks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], bytes] = {}
        size, last = 0, None
        for batch in batches:
            for mark, content, data in zip(*(batch[name].to_pylist() for name in ("mark", "content", "bytes"))):
                if mark != last and size >= CHUNK:  # only blocks of one mark can have windows in common
                    yield sort_chunk(held)
                    held, size = {}, 0
                last = mark
                if (mark, content) not in held:
                    held[mark, content] = data
                    size += len(data)
        if held:
            yield sort_chunk(held)

    return blocks.repartition("mark").sortWithinPartitions("mark").mapInArrow(
        sort_marks, "mark long, content long, first long, last long")


def _counted_windows(blocks: DataFrame, ends: DataFrame, length: int) -> DataFrame:
    """Like ``_sorted_windows``, for any number of blocks under a mark; ``ends(mark, content, at)`` has the number of windows of each block."""

    def hash_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for mark, content, data in zip(*(batch[name].to_pylist() for name in ("mark", "content", "bytes"))):
                n = len(data) - length + 1
                for start in range(0, n, 10_000):
                    places = range(start, min(start + 10_000, n))
                    hashes = [xxhash.xxh3_64_intdigest(data[at:at + length]) - (1 << 63) for at in places]
                    columns = [[mark] * len(places), [content] * len(places), places, hashes]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["mark", "content", "at", "window"])

    windows = blocks.mapInArrow(hash_windows, "mark long, content long, at long, window long")
    single = windows.groupBy("mark", "window").agg(F.count("*").alias("n"), F.min("content").alias("content"), F.min("at").alias("at")).where("n = 1")
    # what lies between two single windows of a block is repeated
    before = F.lag("at", 1, -1).over(Window.partitionBy("mark", "content").orderBy("at"))
    return single.select("mark", "content", "at").unionByName(ends).withColumn("first", before + 1).where("first < at").select(
        "mark", "content", "first", F.col("at").alias("last"))


def repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """``(key, spans)``: the byte ranges that go, for each text that has any; ``key`` is the MD5 of the text.

    Spans are sorted and do not touch. Strings are judged on the texts as given and never run
    across two of them.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["mark", "content", "start", "stop", "again"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows, keys, ids = [], [], []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    found = list(blocks_of(text, length))
                    rows += found
                    keys += [hashlib.md5(text).digest()] * len(found)
                    ids += [doc_id] * len(found)
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [[]] * 5, kinds)]
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(ids, pa.int64()), *columns], ["key", "doc_id", *names])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    found = stored(
        texts.mapInArrow(cut, "key binary, doc_id long, mark long, content long, start long, stop long, again boolean")
        .groupBy("mark", "content", "key", "start", "stop", "again").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")))
    # most text never repeats: a mark that a single block has, and has once, needs no more work
    shared = found.groupBy("mark").agg(F.sum("n").alias("n"), F.max("again").alias("again")).where("n > 1 or again").select("mark")
    blocks = stored(found.join(shared, "mark", "left_semi"))
    classes = stored(blocks.groupBy("mark", "content").agg(
        F.sum("n").alias("n"), F.max("again").alias("again"), F.min(F.struct("key", "doc_id", "start", "stop")).alias("at")))
    # a mark needs sorting if some block under it is the only one of its class but not of the mark
    size = F.col("at.stop") - F.col("at.start") + length - 1
    open_marks = classes.groupBy("mark").agg(
        F.count("*").alias("classes"), F.min("n").alias("least"), F.max("again").alias("again"), (F.sum(size) > CHUNK).alias("crowded"))
    open_marks = stored(open_marks.where("least = 1 and (classes > 1 or again)").select("mark", "crowded"))
    unsettled = classes.join(open_marks, "mark")
    wanted = unsettled.groupBy("at.key", "at.doc_id").agg(
        F.collect_list(F.struct("mark", "crowded", "content", "at.start", "at.stop")).alias("blocks"))
    keyed = texts.withColumn("key", F.unhex(F.md5("text")))
    holders = keyed.join(wanted.withColumnRenamed("doc_id", "holder"), "key").where(F.col("doc_id").eqNullSafe(F.col("holder")))
    edges = holders.select("text", F.explode("blocks").alias("block")).select(
        "block.mark", "block.crowded", "block.content",
        F.substring("text", F.col("block.start").cast("int") + 1, (F.col("block.stop") - F.col("block.start")).cast("int") + length - 1).alias("bytes"))
    alone = F.col("n") == 1
    ends = unsettled.where("crowded").select("mark", "content", (F.col("at.stop") - F.col("at.start")).alias("at"))
    again = _sorted_windows(edges.where("not crowded"), length).unionByName(_counted_windows(edges.where("crowded"), ends, length))
    some = again.join(classes.where(alone).select("mark", "content"), ["mark", "content"], "left_semi")
    part = blocks.join(some, ["mark", "content"]).select("key", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + length - 1).alias("stop"))
    whole = blocks.join(classes.where(~alone).select("mark", "content"), ["mark", "content"], "left_semi").select("key", "start", (F.col("stop") + length - 1).alias("stop"))
    return part.unionByName(whole).groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))


def joined_spans(spans: list[dict]) -> list[tuple[int, int]]:
    """Sorted spans with those that overlap or touch made one."""
    out: list[list[int]] = []
    for span in spans:
        if out and span["start"] <= out[-1][1]:
            out[-1][1] = max(out[-1][1], span["stop"])
        else:
            out.append([span["start"], span["stop"]])
    return [(start, stop) for start, stop in out]


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Every row of ``docs`` without its repeated passages: ``(row, n_bytes, n_removed, n_spans, kept)``.

    ``row`` is a struct of the row's columns other than ``text``, so names cannot clash. ``kept`` holds the
    bytes left, which may break off within a character where a passage began or ended there.
    Missing texts count as empty; texts shorter than ``length`` bytes stay whole. Of equal texts that
    are long enough nothing stays. An empty table gives an empty result.
    """
    others = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    rows = docs.select(F.struct(*others).alias("row"), text_bytes().alias("text")).withColumn("key", F.unhex(F.md5("text")))
    marked = rows.join(repeated_passages(docs, length), "key", "left")

    def cleared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                out = []
                for text, spans in zip(part["text"].to_pylist(), part["spans"].to_pylist()):
                    spans = joined_spans(spans or [])
                    edges = [0, *(edge for span in spans for edge in span), len(text)]
                    kept = b"".join(text[start:stop] for start, stop in zip(edges[::2], edges[1::2]))
                    out.append((len(text), len(text) - len(kept), len(spans), kept))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                columns = [pa.array(c, kind) for c, kind in zip(zip(*out) if out else [[]] * 4, kinds)]
                yield pa.RecordBatch.from_arrays([part["row"], *columns], ["row", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = marked.schema["row"].dataType.simpleString()
    return marked.select("row", "text", "spans").mapInArrow(cleared, f"row {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
