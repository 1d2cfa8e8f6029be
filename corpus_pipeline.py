"""From raw documents to packed training sequences.

Low-quality documents go first, then near copies, then passages that still repeat across documents;
what is left is packed. Each stage takes the documents that the one before it kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwatch.llm.line_quality import judge
from fleetwatch.llm.memo import tokenizer_file
from fleetwatch.llm.packing import pack_documents
from fleetwatch.llm.simhash import near_duplicates
from fleetwatch.llm.suffixes import remove_repeats
from fleetwatch.llm.tables import read_table
from fleetwatch.session import checkpoint_root


PASSAGE = 200  # bytes; shorter than any passage of 50 words in ordinary prose


def _with_text(rows: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The columns of ``row`` in their order, with a new text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*(new.get(name, F.col(f"row.`{name}`")).alias(name) for name in columns))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines."""
    return _with_text(judge(docs, spaced=False).where("kept"), docs.columns, F.col("cleaned"))


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Of rows that repeat both id and text one stays. Rows without an id cannot be named and all stay.
    """
    first = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    again = F.row_number().over(Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id"))
    named = docs.join(first, "doc_id", "left_semi").select(F.struct("*").alias("row"), again.alias("again"))
    return named.where("again = 1").select("row.*").unionByName(docs.where("doc_id is null"))


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of ``PASSAGE`` bytes or more that also stand elsewhere."""
    rows = remove_repeats(docs, PASSAGE)
    return _with_text(rows, docs.columns, F.make_valid_utf8(F.col("kept").cast("string")))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 2048 tokens, one row for each piece of a document."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_copies", near_copies),
    ("repeated_passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` of ``folder``; each stage's result is stored in the shared folder and read again."""
    root = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4()}"
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
