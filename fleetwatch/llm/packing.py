"""Packing documents into training sequences by minimum bin slack.

Every sequence starts with the longest piece that is left. A subset-sum table over the lengths
still at hand, one bit per total, then gives the multiset that fills the rest of the sequence
closest to capacity; walking the table back gives how many pieces of each length it takes.
"""

from __future__ import annotations

import json
import re
import struct
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.memo import BYTE_SYMBOLS, Memo

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
# How byte-level vocabularies of this kind split a text before merging
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_RUN = re.compile(r" \s|\s[ \n]")


def fullest(lengths: Counter, capacity: int) -> Counter:
    """The multiset of ``lengths`` (length: how many there are) whose total comes closest to ``capacity`` from below."""
    reachable, steps = 1, []
    within = (1 << capacity + 1) - 1
    for length in sorted((x for x in lengths if x <= capacity), reverse=True):
        left = min(lengths[length], capacity // length)
        taken = 1
        while left:  # 1, 2, 4, ... pieces of a length at a time reach every number of them
            taken = min(taken, left)
            steps.append((length, taken, reachable))
            reachable |= reachable << length * taken & within
            left -= taken
            taken *= 2
        if reachable >> capacity & 1:
            break
    total, chosen = reachable.bit_length() - 1, Counter()
    for length, taken, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += taken
            total -= length * taken
    return chosen


def sequences(lengths: Iterable[int], capacity: int, last: bool) -> Iterator[list[tuple[int, int, int]]]:
    """Full sequences from pieces of the given lengths, each a list of ``(piece, start, length)``.

    If no choice fills a sequence, the next longest piece is cut to close the gap. What can no longer
    fill a sequence comes out at the end: as one list if ``last`` is false, otherwise as sequences
    whose lengths are powers of two.
    """
    heap: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for piece, length in enumerate(lengths):
        heap[length].append((piece, 0))
    counts = Counter({length: len(pieces) for length, pieces in heap.items()})
    total = sum(length * n for length, n in counts.items())

    def take(length: int) -> tuple[int, int]:
        counts[length] -= 1
        if not counts[length]:
            del counts[length]
        return heap[length].pop()

    while total >= capacity:
        longest = max(counts)
        sequence = [(*take(longest), longest)]
        for length, n in fullest(counts, capacity - longest).items():
            sequence += [(*take(length), length) for _ in range(n)]
        gap = capacity - sum(length for _, _, length in sequence)
        if gap:
            longest = max(counts)
            piece, start = take(longest)
            sequence.append((piece, start, gap))
            heap[longest - gap].append((piece, start + gap))
            counts[longest - gap] += 1
        total -= capacity
        yield sequence
    rest = [(piece, start, length) for length in counts for piece, start in heap[length]]
    if rest and not last:
        yield rest
    while rest and last:
        room = 1 << total.bit_length() - 1
        total -= room
        sequence = []
        while room:
            piece, start, length = rest.pop()
            if length > room:
                rest.append((piece, start + room, length - room))
                length = room
            sequence.append((piece, start, length))
            room -= length
        yield sequence


@lru_cache(maxsize=1)  # a worker keeps it, and its memo, for its next tasks
def encoder(definition: bytes, end_id: int) -> Callable[[str], bytes]:
    """A function that gives a text's ids and ``end_id`` as little-endian unsigned 32-bit integers.

    ``definition`` is the JSON file of a byte-level BPE vocabulary whose ids follow the order of its merges.
    """
    parts = json.loads(definition)
    byte_of = {chr(BYTE_SYMBOLS.get(byte, byte)): byte for byte in range(256)}
    ranks = {bytes(map(byte_of.get, token)): rank for token, rank in parts["model"]["vocab"].items()}
    special = {token["content"]: token["id"] for token in parts["added_tokens"]}
    library = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> bytes:
        has_special = any(mark in text for mark in special)
        ids = library.encode(text, allowed_special="all") if has_special else library.encode_ordinary(text)  # the latter takes half the time
        return struct.pack(f"<{len(ids)}I", *ids)

    memo = Memo(lambda part: encode(part[1:] if part.startswith(" \n") else part))  # a word that begins a line keeps its line feed
    end = np.array([end_id], "<u4").tobytes()

    def ids(text: str) -> bytes:
        if _RUN.search(text):  # runs of white space are cut by what follows them
            return encode(text) + end
        first, *others = text.replace("\n", " \n").split(" ")
        return memo[first] + b"".join([memo[" " + word] for word in others]) + end

    return ids


def pack_documents(docs: DataFrame, definition: bytes, end_id: int, capacity: int = 2048, window_tokens: int = 4_000_000) -> DataFrame:
    """Every token of ``docs(doc_id, text)`` in sequences of ``capacity``; one row per piece of a document.

    A row has the piece's document, its start there and its length, its ids (little-endian unsigned
    32-bit), the document's token count, and its sequence and offset. Documents longer than a
    sequence are cut into full ones first. Each task packs its own documents, ``window_tokens`` at
    a time, and hands what fills no sequence to the next window; so nothing is shuffled, memory is
    bounded by the window and the longest document, and only the last few sequences of a task
    are shorter, with lengths that are powers of two. Missing and empty texts have the end token alone.
    Repeated rows and missing ids are packed like any other, other columns are ignored, and an
    empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value, end_id)
        number = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []  # (doc_id, start, ids, doc_tokens)
        held = 0

        def rows(pieces: list[tuple[tuple, int, int]], sequence: int) -> Iterator[tuple]:
            offset = 0
            for (doc, start, ids, tokens), skip, length in pieces:
                yield doc, start + skip, length, ids[4 * skip:4 * (skip + length)], tokens, sequence, offset
                offset += length

        def batch_of(out: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

        def pack(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal waiting, held, number
            pieces, waiting, held, out = waiting, [], 0, []
            for found in sequences([len(ids) // 4 for _, _, ids, _ in pieces], capacity, last):
                chosen = [(pieces[piece], skip, length) for piece, skip, length in found]
                size = sum(length for _, _, length in found)
                if size < capacity and not last:
                    waiting = [(p[0], p[1] + skip, p[2][4 * skip:4 * (skip + length)], p[3]) for p, skip, length in chosen]
                    held = size
                    break
                out += rows(chosen, number)
                number += 1
                if len(out) >= 2000:
                    yield batch_of(out)
                    out = []
            if out:
                yield batch_of(out)

        for batch in batches:
            full = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py())
                tokens = len(ids) // 4
                whole = tokens - tokens % capacity
                for start in range(0, whole, capacity):
                    full += rows([((doc, 0, ids, tokens), start, capacity)], number)
                    number += 1
                if tokens > whole:
                    waiting.append((doc, whole, ids[4 * whole:], tokens))
                    held += tokens - whole
                if len(full) >= 2000:
                    yield batch_of(full)
                    full = []
                if held >= window_tokens:
                    yield from pack(last=False)
            if full:
                yield batch_of(full)
        yield from pack(last=True)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(packed, PIECES)
