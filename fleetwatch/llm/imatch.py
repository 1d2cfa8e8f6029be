"""Document fingerprints by I-Match with several randomised lexicons.

The lexicon holds the terms whose inverse document frequency lies in a chosen band: neither
the words that every text has nor those of hardly any. A fingerprint has one signature for each
random subset of the lexicon: the hash of the text's distinct terms in the subset, in sorted
order. One changed term alters only the signatures of the subsets that hold it. Subsets are of
different density, so that short and long texts both have signatures over few terms.

Some texts have hardly a term in the lexicon, and there one new term changes everything. So every
fingerprint has a second half, whose signatures are drawn from all words of the text, one word
each. Texts are compared half by half.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.tables import text_bytes

SIGNATURES = 64
DENSITIES = 8  # a subset holds one term in 16, 32, 64, ... of the lexicon
NONE = "0" * 8  # signature of a text that has no term in a subset
_DRAWS = np.random.default_rng(11).integers(1 << 63, size=SIGNATURES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def drawn_words(terms: set[bytes]) -> str:
    """Signatures of one word each, drawn at random but alike for all texts; ``NONE`` for a text without words."""
    least = np.full(SIGNATURES, (1 << 32) - 1, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms))
    for start in range(0, len(hashes), 4096):
        least = np.minimum(least, (hashes[start:start + 4096, None] * _DRAWS >> np.uint64(32)).min(axis=0))
    return least.astype(">u4").tobytes().hex() if terms else NONE * SIGNATURES


@dataclass
class Lexicon:
    """Places of the sorted terms, and for each term the subsets that hold it."""

    places: dict[bytes, int]
    subsets: np.ndarray

    @classmethod
    def of(cls, terms: Iterable[bytes]) -> Lexicon:
        places = {term: place for place, term in enumerate(sorted(terms))}
        subsets = np.zeros((len(places), SIGNATURES), bool)
        for i in range(SIGNATURES):
            draws = np.fromiter((xxhash.xxh32_intdigest(term, i) for term in places), np.uint64, len(places))
            subsets[:, i] = draws < (1 << 32) // (16 << i % DENSITIES)
        return cls(places, subsets)

    def fingerprint(self, text: bytes) -> str:
        """Signatures of 8 hex digits each: one for each subset of the lexicon, then as many drawn from all words."""
        terms = set(text.lower().split())
        places = np.array(sorted(self.places[term] for term in terms if term in self.places), np.int64)
        held = self.subsets[places]
        return "".join(xxhash.xxh32_hexdigest(places[held[:, i]].tobytes()) if some else NONE
                       for i, some in enumerate(held.any(axis=0).tolist())) + drawn_words(terms)


def likeness(one: str, other: str) -> float:
    """How alike two fingerprints are, from 0 to 1: the greater of the shares of equal signatures in their two halves.

    Signatures that neither has do not count. Two texts without words are alike.
    """
    shares = []
    for half in range(0, 16 * SIGNATURES, 8 * SIGNATURES):
        pairs = [(one[i:i + 8], other[i:i + 8]) for i in range(half, half + 8 * SIGNATURES, 8)]
        pairs = [pair for pair in pairs if pair != (NONE, NONE)]
        if pairs:
            shares.append(sum(a == b for a, b in pairs) / len(pairs))
    return max(shares, default=1.0)


def build_lexicon(docs: DataFrame, rarest: float = 0.001, commonest: float = 0.1) -> Lexicon:
    """Terms that occur in at least the share ``rarest`` and at most the share ``commonest`` of the texts.

    The lower share bounds the lexicon: it has at most the mean number of distinct words of a text,
    divided by ``rarest``, however many texts there are. Document frequencies cover all texts.
    """

    def frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text in batch["text"].to_pylist():
                found.update(set(text.lower().split()))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(found.values(), pa.int64())], ["term", "n"])

    texts = docs.select(text_bytes().alias("text"))
    total = texts.count()
    counts = texts.mapInArrow(frequencies, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    band = counts.where((F.col("n") >= max(2, rarest * total)) & (F.col("n") <= max(2, commonest * total)))
    return Lexicon.of(band.select("term").toArrow()["term"].to_pylist())


def compare_fingerprints(rows: DataFrame, lexicon: Lexicon, texts: list[str], pairs: list[tuple[str, str]]) -> DataFrame:
    """The fingerprint of each text column and the likeness of each pair of them, for every row.

    The fingerprint of column ``x`` is called ``x_print``, the likeness of a pair ``x_y``. Missing
    texts count as empty; two empty texts are alike. Equal texts have equal fingerprints. Texts of any
    length are read whole. All other columns are kept in the struct ``row``, so names cannot clash. Repeated
    rows are returned each, and an empty table gives an empty result.
    """
    shared = rows.sparkSession.sparkContext.broadcast(lexicon)
    kept = F.struct(*(F.col(f"`{name}`") for name in rows.columns if name not in texts)).alias("row")

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = {name: [shared.value.fingerprint(text.as_py()) for text in batch[name]] for name in texts}
            columns = {"row": batch["row"]}
            columns |= {f"{name}_print": pa.array(found, pa.string()) for name, found in prints.items()}
            columns |= {f"{a}_{b}": pa.array([likeness(*pair) for pair in zip(prints[a], prints[b])], pa.float64()) for a, b in pairs}
            yield pa.RecordBatch.from_pydict(columns)

    given = rows.select(kept, *(text_bytes(name).alias(name) for name in texts))
    schema = [f"row {given.schema['row'].dataType.simpleString()}", *(f"{name}_print string" for name in texts), *(f"{a}_{b} double" for a, b in pairs)]
    return given.mapInArrow(compared, ", ".join(schema))
