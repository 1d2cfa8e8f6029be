"""BPE encoding and decoding with forced boundaries.

A pair of neighbouring byte symbols that occurs inside no vocabulary token can never be merged
over, whatever surrounds it. Such pairs mark certain cuts: the fragments between them are
encoded on their own and their ids put one after another. White space is one such cut in
vocabularies that drop it, so most fragments are single words, which recur and are kept in a memo.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterable
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from fleetwatch.llm.memo import BYTE_SYMBOLS, Memo

LATIN_END = "\u0250"  # combining marks and scripts with special casing lie beyond


class ForcedBoundaryCodec:
    """Encoder and decoder for a byte-level BPE vocabulary with word ends that drops white space."""

    def __init__(self, definition: bytes):
        self.library = Tokenizer.from_buffer(definition)
        parts = json.loads(definition)
        vocabulary, end = parts["model"]["vocab"], parts["model"]["end_of_word_suffix"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in parts["model"]["merges"]]
        self.closing = self.library.model  # merges a fragment that ends a word
        self.inner = models.BPE(vocab=vocabulary, merges=merges)
        self.split = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = [token["content"] for token in parts["added_tokens"]]
        self.joined = set()
        for token in vocabulary:
            symbols = token.removesuffix(end)
            self.joined.update(map("".join, zip(symbols, symbols[1:])))
        if any(" " in token for token in vocabulary):
            raise ValueError("the vocabulary keeps white space")
        self.memo = Memo(self._word)

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids as little-endian unsigned 32-bit integers, and the text that they decode to."""
        found = [self.memo[word] for word in text.replace("\n", " ").split(" ") if word]
        return b"".join([ids for ids, _ in found]), " ".join([tokens for _, tokens in found if tokens])

    def _word(self, word: str) -> tuple[bytes, str]:
        if "<" in word and any(mark in word for mark in self.special):
            found = self.library.encode(word, add_special_tokens=False)
            ids, tokens = found.ids, found.tokens
        else:
            ids, tokens = [], []
            for symbols in self._parts(word):
                *inner, last = self.fragments(symbols)
                for token in [t for fragment in inner for t in self.inner.tokenize(fragment)] + self.closing.tokenize(last):
                    ids.append(token.id)
                    tokens.append(token.value)
        return struct.pack(f"<{len(ids)}I", *ids), " ".join(tokens)

    def _parts(self, word: str) -> list[str]:
        """Byte symbols of the letter runs, digits and punctuation runs of a word."""
        if max(word) < LATIN_END:  # already composed, and each letter has one lower-case form
            return [part.encode().decode("latin-1").translate(BYTE_SYMBOLS) for part in self.split.findall(word.lower())]
        clean = self.library.normalizer.normalize_str(word)
        return [symbols for symbols, _ in self.library.pre_tokenizer.pre_tokenize_str(clean)]

    def fragments(self, symbols: str) -> list[str]:
        """The byte symbols of a word, cut wherever no token can span two neighbours."""
        cuts = [i + 1 for i, pair in enumerate(map("".join, zip(symbols, symbols[1:]))) if pair not in self.joined]
        return [symbols[i:j] for i, j in zip([0, *cuts], [*cuts, None])]


@lru_cache(maxsize=1)  # a worker keeps it, and its memo, for its next tasks
def codec(definition: bytes) -> ForcedBoundaryCodec:
    return ForcedBoundaryCodec(definition)


def encode_documents(docs: DataFrame, definition: bytes) -> DataFrame:
    """``(doc_id, ids, decoded)`` for every row of ``docs(doc_id, text)``.

    ``ids`` holds little-endian unsigned 32-bit integers, ``decoded`` the text that the ids decode to.
    A missing or empty text gives no ids and an empty text. Repeated rows and missing ids are
    returned as they come, other columns are ignored, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        known = codec(shared.value)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                found = [known.encode(text.as_py()) for text in part["text"]]
                ids, decoded = pa.array([f[0] for f in found], pa.binary()), pa.array([f[1] for f in found], pa.string())
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids, decoded], ["doc_id", "ids", "decoded"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(encoded, "doc_id long, ids binary, decoded string")
