"""SentencePiece BPE encoding by a table of last tokens, and decoding.

The encoding of a text begins with the encoding of each of its prefixes that ends at a token, so
every prefix has one last token. Walking through a text once, an automaton names the vocabulary
entries that end at each character. Of these, the last token of the prefix is the only one that the
merges leave standing beside the last token of the shorter prefix before it. The token ids
are then read off from the end of the table backwards.

No entry of the vocabulary runs across the start of a word, so the table is built word by
word, and words that recur are looked up in a memo.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.memo import Memo

MARK = "▁"  # stands for a space in vocabulary entries
_WORDS = re.compile(r" *[^ ]+| +")


class PrefixTableCodec:
    """Encoder and decoder for a SentencePiece BPE model that keeps white space and falls back to bytes."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.begin, self.end = struct.pack("<I", library.bos_id()), struct.pack("<I", library.eos_id())
        self.entries, self.scores, self.byte_ids, self.spelling = {}, {}, [b""] * 256, []
        for i in range(library.get_piece_size()):
            piece, packed = library.id_to_piece(i), struct.pack("<I", i)
            if library.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = packed
                self.spelling.append(bytes([int(piece[1:-1], 16)]))
            elif library.is_control(i) or library.is_unknown(i):
                self.spelling.append(b" \xe2\x81\x87 " if library.is_unknown(i) else b"")
            else:
                piece = piece.replace(MARK, " ")
                self.entries[piece], self.scores[piece] = packed, library.get_score(i)
                self.spelling.append(piece.encode())
        if any(" " in entry.lstrip(" ") for entry in self.entries):
            raise ValueError("the vocabulary has entries that run across the start of a word")
        self.automaton = ahocorasick.Automaton()
        for entry in self.entries:
            if len(entry) > 1:
                self.automaton.add_word(entry, (len(entry) - 1, entry))
        self.automaton.make_automaton()
        self.beside = Memo(self._stand_beside)
        self.words = Memo(self._word)

    def encode(self, text: str) -> bytes:
        """Ids with begin and end, as little-endian unsigned 32-bit integers."""
        text = text.replace(MARK, " ")
        if not text:
            words = []
        elif "  " in text or text[0] == " " or text[-1] == " ":
            words = _WORDS.findall(" " + text)  # a run of spaces belongs to the word behind it
        else:
            words = [" " + word for word in text.split(" ")]
        return b"".join([self.begin, *map(self.words.__getitem__, words), self.end])

    def decode(self, ids: bytes) -> str:
        """The text that ids stand for, without the space put before each text when it was encoded."""
        spelled = b"".join(map(self.spelling.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return spelled.removeprefix(b" ").decode("utf-8", "replace")

    def _word(self, word: str) -> bytes:
        return b"".join([self.entries.get(token) or self._bytes(token) for token in self.tokens(word)])

    def _bytes(self, character: str) -> bytes:
        return b"".join([self.byte_ids[b] for b in character.encode()])

    def tokens(self, word: str) -> list[str]:
        """The tokens of a word; characters that the vocabulary lacks stand alone."""
        last = ["", *word]  # last token of each prefix: its last character, unless a longer entry fits
        beside, found = self.beside, -1
        for at, (shift, entry) in self.automaton.iter(word):  # the longest entry that ends at a character comes first
            if at != found and beside[last[at - shift], entry]:
                last[at + 1], found = entry, at
        backwards, i = [], len(word)
        while i:
            backwards.append(last[i])
            i -= len(last[i])
        return backwards[::-1]

    def _stand_beside(self, pair: tuple[str, str]) -> bool:
        """Whether the merges turn the characters of two neighbours into exactly these two tokens."""
        left, right = pair
        return self.merged(left + right) == [token for token in pair if token]

    def merged(self, text: str) -> list[str]:
        """Tokens of a short text by the merges themselves: the best pair first, of equal ones the leftmost."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]


@lru_cache(maxsize=1)  # a worker keeps it, and its memos, for its next tasks
def codec(model: bytes) -> PrefixTableCodec:
    return PrefixTableCodec(model)


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, ids, decoded)`` for every row of ``docs(doc_id, text)``.

    ``ids`` holds little-endian unsigned 32-bit integers, begin and end ids included; ``decoded`` is the
    text that they stand for. Both equal what the SentencePiece library gives for the whole text,
    however long it is. A missing or empty text has just the begin and end ids and decodes to an empty text.
    Repeated rows and missing document ids are returned as they come, other columns are ignored,
    and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        known = codec(shared.value)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                ids = [known.encode(text.as_py()) for text in part["text"]]
                columns = [part["doc_id"], pa.array(ids, pa.binary()), pa.array(map(known.decode, ids), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(encoded, "doc_id long, ids binary, decoded string")
