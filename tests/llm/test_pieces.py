"""SentencePiece encoding by prefix tables against the library itself. All texts are made up for the tests."""

from __future__ import annotations

import random
import struct

import pytest
import sentencepiece

from fleetwatch.llm.memo import tokenizer_file
from fleetwatch.llm.piece_codec import codec, encode_pieces

ODD = ["", " ", "  a", "a  ", "\n", " \n \n", "a\tb\x00c", "<s> x</s>", "<unk><0x0A>", "▁▁", "éé", "𝒳x", "ａ　b\r\n", " " * 50,
       "a" + " " * 37 + "b", "a" * 5000, "=-" * 900, "漢字かな", "�"]
PARTS = [" ", "  ", "a", "b", "e", "th", "he", "ing", "\n", "=", "-", "0", "1", "é", "𝒳", "漢", "▁", "<", "s", ">", "\t", ".", "er", "re", "ion", "tion"]


@pytest.fixture(scope="module")
def model() -> bytes:
    return tokenizer_file("piece_bpe_32k.model")


def test_ids_and_texts_equal_the_library(model):
    library, own, draw = sentencepiece.SentencePieceProcessor(model_proto=model), codec(model), random.Random(1)
    texts = ODD + ["".join(draw.choices(PARTS, k=draw.randint(1, 25))) for _ in range(5000)]
    texts += ["".join(draw.choices("abcdefghijklmnopqrstuvwxyzetaoinshr", k=draw.randint(1, 25))) for _ in range(5000)]
    for text in texts:
        want = library.encode(text, add_bos=True, add_eos=True)
        ids = own.encode(text)
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == want, text
        assert own.decode(ids) == library.decode(want), text


def test_odd_rows(spark, model):
    docs = spark.createDataFrame([(1, None, "x"), (1, "ab", "x"), (1, "ab", "x"), (None, "c " * 100_000, "x")], "doc_id long, text string, ids string")
    found = sorted((r.doc_id or 0, len(r.ids) // 4, len(r.decoded)) for r in encode_pieces(docs, model).collect())
    assert found == [(0, 100_003, 200_000), (1, 2, 0), (1, 3, 2), (1, 3, 2)]
    assert encode_pieces(docs.limit(0), model).collect() == []
