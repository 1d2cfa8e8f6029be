"""WARC archives of web pages, and fixity audits of their replicas.

An audit hashes every record, then ranges of records by their offsets, then ranges of ranges up to
one root for each file: a Merkle tree. Replicas whose roots agree are equal. Where roots differ, only
the children of differing nodes are compared, down to the damaged records.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwatch.llm.tables import settled
from fleetwatch.sources.tables import data_files

BEGIN = "WARC/1.0\r\n"
END = "\r\n\r\n"  # follows each record
# Bytes of a file that one node covers, from the lowest nodes up; above them is the file's root
RANGES = (1 << 16, 1 << 20, 1 << 24, 1 << 28)


def write_archives(pages: DataFrame, folder: str, replicas: dict[str, Callable[[DataFrame], DataFrame]], pages_per_file: int = 2000,
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Writes ``pages(page_id, url, html)`` as compressed WARC files, once for each of the ``replicas``.

    A replica lies in the folder ``replica=<name>`` of the new folder ``folder`` and holds what its function makes
    of the pages. Pages go to files by ranges of ``page_id``, in its order, so equal pages give equal files, and they are
    shuffled once for all replicas. A missing ``html`` is archived as an empty page, a missing id or address as an empty field;
    pages without an id share a file. Repeated rows are archived each and other columns are ignored.
    """
    filed = pages.select(F.floor(F.col("page_id") / pages_per_file).alias("file"), "page_id", "url", "html").repartition("file")
    html, text = F.coalesce("html", F.lit("")), lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    record = F.concat(
        F.lit(BEGIN + "WARC-Type: resource\r\nWARC-Record-ID: <urn:md5:"), F.md5(F.concat_ws(" ", text("page_id"), text("url"), html)),
        F.lit(">\r\nWARC-Target-URI: "), F.regexp_replace(text("url"), "[\\r\\n]", " "), F.lit(f"\r\nWARC-Date: {date}\r\nPage-Number: "), text("page_id"),
        F.lit("\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length(html).cast("string"), F.lit(END), html)
    parts = [change(filed).select(F.lit(name).alias("replica"), "file", "page_id", record.alias("value")).sortWithinPartitions("replica", "file", "page_id", "value")
             for name, change in replicas.items()]
    reduce(DataFrame.unionByName, parts).select("replica", "file", "value").write.partitionBy("replica", "file").option(
        "lineSep", END).option("compression", "gzip").text(folder)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """``(file, offset, size, page_id, digest)`` for each record of an archive; ``digest`` is its SHA-256.

    Files are cut wherever a record's first line stands. Should a page hold that line too, its record
    comes in two parts with a digest each, so every byte is covered all the same.
    """
    if not data_files(spark, folder):  # an archive of no pages
        return spark.createDataFrame([], "file long, offset long, size long, page_id long, digest binary")
    lines = spark.read.option("lineSep", BEGIN).schema("value string, file long").text(folder)
    parts = lines.select(
        F.coalesce("file", F.lit(-1)).alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"),
        F.octet_length("value").cast("long").alias("size"), F.unhex(F.sha2(F.col("value").cast("binary"), 256)).alias("digest"),
        F.expr(r"try_cast(regexp_extract(substring_index(value, '\r\n\r\n', 1), '\r\nPage-Number: ([0-9-]*)\r\n', 1) as long)").alias("page_id"))
    before = Window.partitionBy("file").orderBy("block", "place").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.col("size") + len(BEGIN)).over(before), F.lit(0))
    return parts.select("file", offset.alias("offset"), "size", "page_id", "digest")


def _node(child: Column) -> Column:
    """Hash over the hashes of a node's children in the order of their offsets."""
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("offset", child.alias("digest")))), lambda item: F.hex(item["digest"]))
    return F.unhex(F.sha2(F.array_join(ordered, ""), 256))


def merkle_levels(records: DataFrame) -> list[DataFrame]:
    """Tables ``(file, offset, digest)`` of a tree's nodes, the lowest first and the files' roots last."""
    levels, below = [], records
    for size in RANGES:
        start = F.floor(F.col("offset") / size) * size
        below = settled(below.groupBy("file", start.alias("start")).agg(_node(F.col("digest")).alias("digest")).withColumnRenamed("start", "offset"))
        levels.append(below)
    return [*levels, settled(below.groupBy("file").agg(_node(F.col("digest")).alias("digest")).withColumn("offset", F.lit(0).cast("long")))]


def _differing(one: DataFrame, other: DataFrame) -> DataFrame:
    """Nodes ``(file, offset)`` that two replicas do not share."""
    joined = one.alias("a").join(other.alias("b"), ["file", "offset"], "full")
    return joined.where(~F.col("a.digest").eqNullSafe(F.col("b.digest"))).select("file", "offset")


def audit_replicas(one: DataFrame, other: DataFrame) -> DataFrame:
    """Records that differ between two replicas given as tables of :func:`read_records`.

    Returns ``(file, offset, size, page_id, state)``. ``state`` is ``changed`` for a page whose record differs,
    ``missing`` or ``added`` for records that the second replica lacks or has beside the first's. Records that only
    moved within their file, as one before them grew or went, are intact. Equal replicas, and empty ones, give an empty result.
    """
    one, other = settled(one), settled(other)
    trees = [merkle_levels(one), merkle_levels(other)]
    suspects = _differing(trees[0][-1], trees[1][-1]).select("file")
    keys = ["file"]
    for level in range(len(RANGES), 0, -1):
        nodes = [tree[level - 1].join(suspects, keys, "left_semi") if level == len(RANGES) else _under(tree[level - 1], suspects, RANGES[level]) for tree in trees]
        suspects = settled(_differing(*nodes))
    near, far = (_under(records, suspects, RANGES[0]) for records in (one, other))
    gone, new = _without(near, far), _without(far, near)
    a, b = _numbered(gone, F.coalesce("page_id", F.lit(-1))).alias("a"), _numbered(new, F.coalesce("page_id", F.lit(-1))).alias("b")
    found = a.join(b, ["file", "key", "nth"], "full")
    state = F.when(F.col("b.digest").isNull(), "missing").when(F.col("a.digest").isNull(), "added").otherwise("changed")
    return found.select("file", *(F.coalesce(f"a.{name}", f"b.{name}").alias(name) for name in ("offset", "size", "page_id")), state.alias("state"))


def _numbered(records: DataFrame, key: Column) -> DataFrame:
    """Records with a ``key`` and their place among those of their file that have the same."""
    return records.withColumn("key", key).withColumn("nth", F.row_number().over(Window.partitionBy("file", "key").orderBy("offset")))


def _without(records: DataFrame, others: DataFrame) -> DataFrame:
    """Records that have no equal among ``others`` in their file, wherever it lies; each of the others counts for one."""
    one, other = _numbered(records, F.col("digest")), _numbered(others, F.col("digest"))
    return one.join(other, ["file", "key", "nth"], "left_anti").drop("key", "nth")


def _under(nodes: DataFrame, parents: DataFrame, size: int) -> DataFrame:
    """Nodes whose parent, which covers ``size`` bytes, is among ``parents``."""
    parents = parents.select("file", F.col("offset").alias("parent"))
    return nodes.withColumn("parent", F.floor(F.col("offset") / size) * size).join(parents, ["file", "parent"], "left_semi").drop("parent")
