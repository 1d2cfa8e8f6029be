"""Migration of plain tab-separated exports, as a database shell writes them, into typed tables.

The first line of a file names its columns. Fields are parted by tabs and nothing is quoted or
escaped, so quotes and backslashes are ordinary characters. Only line feeds end a line, which lets several tasks read
one large file. Nulls and empty texts look the same: an empty field is an empty text in a text column, else null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetwatch.schemas import STORED
from fleetwatch.sources.tsv import IMPORT_ALIASES

# The column that names a row, so that a second run loads no row again.
ROW_KEYS = {"workstation_mount_status": "id", "workstation_status": "workstation", "software_availability": "id", "mount_failures": "id",
            "off_hours_issues": "id"}


def read_plain(spark: SparkSession, path: str, table: str) -> tuple[DataFrame, DataFrame]:
    """The rows of an exported ``table`` with its declared types, and the lines that cannot be read, with the reason.

    Columns are found by name, in any order, also by the older names in ``IMPORT_ALIASES``; columns that the file lacks are null.
    A line is set aside if its number of fields is not the header's or a field does not fit its column's type.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    head = lines.where(F.col("_metadata.file_block_start") == 0).first()
    header = head.value.split("\t") if head else []
    cells = lines.where(F.col("value") != (head.value if head else "")).withColumn("cells", F.split("value", "\t", -1))
    columns, misfits = [], []
    for field in STORED[table].fields:
        name = next((name for name in (field.name, *IMPORT_ALIASES.get(field.name, ())) if name in header), None)
        if name is None:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        cell = F.get("cells", F.lit(header.index(name)))
        if isinstance(field.dataType, StringType):
            columns.append(cell.alias(field.name))
        else:
            columns.append(F.nullif(cell, F.lit("")).try_cast(field.dataType).alias(field.name))
            misfits.append(F.when((cell != "") & columns[-1].isNull(), F.lit(f"{name} does not fit its type")))
    reason = F.coalesce(F.when(F.size("cells") != len(header), "number of fields"), *misfits, F.lit(None))
    judged = cells.withColumn("reason", reason)
    return judged.where("reason is null").select(*columns), judged.where("reason is not null").select(
        F.lit(table).alias("table_name"), F.col("value").alias("line"), "reason")


def migrate(store, files: dict[str, str]) -> DataFrame:
    """Load the exported ``files``, one for each table name, into ``store`` and report on every column of what is stored.

    Rows already stored are skipped and lines that cannot be read go to ``set_aside_lines``, so a second run adds nothing.
    """
    with store.transaction():
        for table, path in files.items():
            rows, unread = read_plain(store.spark, path, table)
            store.append(table, rows, key=[ROW_KEYS[table]], note="migration")
            store.append("set_aside_lines", unread, key=["table_name", "line"], note="migration")
    return reduce(DataFrame.unionByName, (column_report(store.read(table), table) for table in files))


def column_report(rows: DataFrame, table: str) -> DataFrame:
    """``(table_name, column_name, row_count, null_count, distinct_count)`` for every column.

    Each column is read and counted by itself, in its own type, so a task holds the different values of one column, not of all.
    Equal values are counted together before the shuffle.
    """
    def report(name: str) -> DataFrame:
        found = rows.groupBy(F.col(name).alias("value")).agg(F.count("*").alias("n"))
        none = F.lit(0).cast("long")
        return found.agg(F.coalesce(F.sum("n"), none).alias("row_count"),
                         F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), none).alias("null_count"),
                         F.count("value").alias("distinct_count")
                         ).select(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"), "*")

    return reduce(DataFrame.unionByName, map(report, rows.columns))
