"""Runnable jobs: each applies one corpus operator to a whole table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm.bpe import encode_documents
from fleetwatch.llm.html_text import extract_text
from fleetwatch.llm.lattice import score_documents
from fleetwatch.llm.line_quality import judge
from fleetwatch.llm.memo import tokenizer_file
from fleetwatch.llm.packing import pack_documents
from fleetwatch.llm.piece_codec import encode_pieces
from fleetwatch.llm.simhash import near_duplicates
from fleetwatch.llm.suffixes import remove_repeats
from fleetwatch.llm.tables import read_table
from fleetwatch.llm.token_counts import count_tokens

LONGEST_CONTEXT = 4096  # tokens


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learned from nine in ten of them."""
    return score_documents(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size and token count of every document, and whether it is too long for one context."""
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LONGEST_CONTEXT)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 400 bytes or more that occur again are gone."""
    left = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return left.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text.alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(read_table(spark, folder, "pages"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return _digests(encode_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json")))


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids, begin and end included, and of the text they decode to."""
    return _digests(encode_pieces(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model")))


def _digests(encoded: DataFrame) -> DataFrame:
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether it is kept."""
    verdicts = judge(read_table(spark, folder, "documents").select("doc_id", "text"))
    return verdicts.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
