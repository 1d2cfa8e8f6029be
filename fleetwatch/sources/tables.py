"""Declared-schema reads of table folders.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of files).
Columns are selected by name in the declared order, so extra columns in the
files are ignored and the result type never depends on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwatch.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of ``root`` with its declared schema."""
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name)).select(*schema.fieldNames())


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with the declared columns of ``name``."""
    return spark.createDataFrame([], TABLES[name])


def data_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, size in bytes, modification time in epoch milliseconds) of
    every data file under ``path``, from a recursive file-system listing;
    hidden and marker files (``.``/``_`` prefixes) are skipped.  Only file
    metadata is read, never rows."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    found = []
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        name = status.getPath().getName()
        if not (name.startswith(".") or name.startswith("_")):
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return found
