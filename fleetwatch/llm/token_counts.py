"""Token counts of whole texts under a SentencePiece BPE vocabulary.

Merges never cross the start of a word here: no vocabulary entry holds a word-start mark
after another character. A text therefore falls into words that are counted one by one.
Entries that encode alone as one token are found beforehand; a word that equals one
counts 1 at once, and only the other words go through the merges.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.memo import Memo

MARK = "▁"  # stands for a space in vocabulary entries
_WORDS = re.compile(r" *[^ ]+| +")


@lru_cache(maxsize=1)  # a worker keeps it, and its memo, for its next tasks
def counter(model: bytes) -> Callable[[str], int]:
    """A function that gives the number of tokens of a text."""
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    entries = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    if any(MARK in entry.lstrip(MARK) for entry in entries):
        raise ValueError("the vocabulary has entries that run across the start of a word")
    words = [entry[1:] for entry in entries if entry.startswith(MARK) and entry != MARK]
    whole = {word: 1 for word, ids in zip(words, library.encode(words, num_threads=1)) if len(ids) == 1}
    memo = Memo(lambda word: len(library.encode(word)), known={word.replace(MARK, " "): 1 for word in whole})
    look_up = memo.__getitem__

    def count(text: str) -> int:
        if not text:
            return 0
        text = text.replace(MARK, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            # a run of spaces belongs to the word behind it; the library itself puts one space before a text
            return sum(look_up(word[1:]) if len(word) > 1 else 1 for word in _WORDS.findall(" " + text))
        return sum(map(look_up, text.split(" ")))

    return count


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``docs(doc_id, text)``.

    Counts equal those of the SentencePiece library on the whole text, without begin or end tokens.
    A missing or empty text has 0 bytes and 0 tokens. Repeated rows and missing ids are returned
    as they come, other columns are ignored, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def counts(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        count = counter(shared.value)
        for batch in batches:
            found = pa.array([count(text.as_py()) for text in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], found], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(counts, "doc_id long, n_bytes long, n_tokens long")
