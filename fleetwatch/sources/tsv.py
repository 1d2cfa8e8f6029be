"""Tab-separated exports of stored tables and reports, and their import.

Exports write one folder per table (with a header) inside a new folder named
from the export time, plus a list of the files written.  Booleans are 0/1,
times ``yyyy-MM-dd HH:mm:ss`` with microseconds only when non-zero, null is
``\\N`` and an empty string stays empty; text with tabs or line breaks is
quoted.  Import reads by header name and converts each value to its declared
type, so exports round-trip exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType, TimestampNTZType

from fleetwatch.functions.columns import parse_time
from fleetwatch.schemas import MONITOR_CONFIG, STORED
from fleetwatch.sources.tables import data_files

NULL_TOKEN = "\\N"

CSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "nullValue": NULL_TOKEN,
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Tables exported by the export job, each newest first by this column.
EXPORT_ORDER = {
    "workstation_mount_status": "timestamp",
    "workstation_status": "last_check",
    "mount_failures": "first_failure",
    "software_availability": "timestamp",
    "off_hours_issues": "detected_at",
}

# Alternative header names accepted on import.
IMPORT_ALIASES = {"last_check": ("last_seen",), "software_path": ("mount_point",)}


def export_folder(directory: str, as_of) -> str:
    """Name of the export folder for ``as_of``."""
    return f"{directory.rstrip('/')}/export_{parse_time(as_of):%Y%m%d_%H%M%S}"


def require_new(spark: SparkSession, folder: str) -> None:
    """Refuses a folder that exists, before anything is written."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        raise FileExistsError(f"export folder exists: {folder}")


def to_text(df: DataFrame) -> DataFrame:
    """Every column as export text: booleans 0/1, times without a zero
    fraction, everything else as Spark prints it."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, BooleanType):
            c = c.cast("int").cast("string")
        elif isinstance(field.dataType, TimestampNTZType):
            c = F.when(F.date_format(c, "SSSSSS") == "000000", F.date_format(c, "yyyy-MM-dd HH:mm:ss")).otherwise(
                F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
            )
        else:
            c = c.cast("string")
        cols.append(c.alias(field.name))
    return df.select(*cols)


def write_tsv(df: DataFrame, folder: str) -> int:
    """Write ``df`` as tab-separated text with a header into a new folder; returns the number of rows, counted while they are written."""
    written = Observation()
    to_text(df).observe(written, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").options(**CSV_OPTIONS).csv(folder)
    return written.get.get("n", 0)


def write_file_list(spark: SparkSession, folder: str, names) -> DataFrame:
    """List every data file written under ``folder/<name>`` into
    ``folder/_files`` (one path per line) and return the list."""
    entries = sorted({(name, f[0]) for name in names for f in data_files(spark, f"{folder}/{name}")})
    listed = spark.createDataFrame(entries, "item string, file string").orderBy("item", "file")
    listed.select(F.concat_ws("\t", "item", "file").alias("value")).coalesce(1).write.mode("errorifexists").text(f"{folder}/_files")
    return listed


def monitor_config_row(spark: SparkSession, keep_hours: int, aggressive: bool) -> DataFrame:
    return spark.createDataFrame([(1, int(keep_hours), bool(aggressive))], MONITOR_CONFIG)


def export_tables(tables: dict[str, DataFrame], folder: str, keep_hours: int = 168, aggressive: bool = False) -> DataFrame:
    """Write the five stored tables, newest first, and the retention policy
    into ``folder``; returns (table_name, rows_written)."""
    from fleetwatch.operators.reports import validate_keep_hours

    keep_hours = validate_keep_hours(keep_hours)
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name, order_col in EXPORT_ORDER.items():
        df = tables[name].select(*STORED[name].fieldNames())
        counts.append((name, write_tsv(df.orderBy(F.desc_nulls_last(order_col)), f"{folder}/{name}")))
    write_tsv(monitor_config_row(spark, keep_hours, aggressive), f"{folder}/monitor_config")
    counts.append(("monitor_config", 1))
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


def export_tables_tsv(tables: dict[str, DataFrame], directory: str, as_of, keep_hours: int = 168, aggressive: bool = False) -> DataFrame:
    """Export the stored tables into a new folder named from ``as_of`` and
    list the files written.  An existing export folder is never reused."""
    folder = export_folder(directory, as_of)
    require_new(next(iter(tables.values())).sparkSession, folder)
    result = export_tables(tables, folder, keep_hours, aggressive)
    write_file_list(result.sparkSession, folder, [*EXPORT_ORDER, "monitor_config"])
    return result


def summary_reports(tables: dict[str, DataFrame], as_of) -> dict[str, DataFrame]:
    """The four summary reports, all at one ``as_of``."""
    from fleetwatch.operators import reports

    return {
        "current_status": reports.current_status(tables["workstation_mount_status"], tables["workstation_status"], as_of),
        "workstation_reliability": reports.workstation_reliability(tables["workstation_mount_status"], as_of, days=7),
        "software_summary": reports.software_summary(tables["software_availability"], as_of, days=7),
        "unresolved_failures": reports.unresolved_failures(tables["mount_failures"], as_of),
    }


def export_summaries(tables: dict[str, DataFrame], folder: str, as_of) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name, report in summary_reports(tables, as_of).items():
        # The report ends in a global sort, so its part files, read in name
        # order (as the file list records them), keep the report's row order.
        counts.append((name, write_tsv(report, f"{folder}/{name}")))
    return spark.createDataFrame(counts, "report_name string, rows_written bigint")


def export_summaries_tsv(tables: dict[str, DataFrame], directory: str, as_of) -> DataFrame:
    """Export the four summary reports, computed at one ``as_of``, into a
    new folder named from it; returns (report_name, rows_written)."""
    folder = export_folder(directory, as_of)
    require_new(next(iter(tables.values())).sparkSession, folder)
    result = export_summaries(tables, folder, as_of)
    write_file_list(result.sparkSession, folder, [r.report_name for r in result.collect()])
    return result


def store_export_run(tables: dict[str, DataFrame], directory: str, as_of, keep_hours: int = 168, aggressive: bool = False) -> DataFrame:
    """Export all stored tables and the summary reports together into one
    new timestamped folder with one file list; returns (kind, name,
    rows_written)."""
    folder = export_folder(directory, as_of)
    require_new(next(iter(tables.values())).sparkSession, folder)
    t = export_tables(tables, folder, keep_hours, aggressive)
    r = export_summaries(tables, folder, as_of)
    names = [*EXPORT_ORDER, "monitor_config", *summary_reports(tables, as_of)]
    write_file_list(t.sparkSession, folder, names)
    return t.select(F.lit("table").alias("kind"), F.col("table_name").alias("name"), "rows_written").unionByName(
        r.select(F.lit("report").alias("kind"), F.col("report_name").alias("name"), "rows_written")
    )


def records_span_lines(spark: SparkSession, folder: str) -> bool:
    """Whether a quoted text in the files may hold a line break.  Only then must one task read a whole file."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(folder)
    return not lines.where((quotes % 2 == 1) | F.col("value").contains("\r")).isEmpty()


def import_tsv(spark: SparkSession, folder: str, table: str, schema: StructType | None = None) -> DataFrame:
    """Read an exported table back with its declared types.

    Columns are found by header name (accepting the older names in
    ``IMPORT_ALIASES``); values that do not convert become null.
    """
    schema = schema or STORED[table]
    # Only the null token is a null.  The reader also turns bare empty fields into nulls,
    # so it gets a marker that no file holds, and both are put right below.
    reader = spark.read.options(**CSV_OPTIONS).option("nullValue", "\0").option("mode", "PERMISSIVE")
    raw = (reader.option("multiLine", "true") if records_span_lines(spark, folder) else reader.option("lineSep", "\n")).csv(folder)
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        names = [field.name, *IMPORT_ALIASES.get(field.name, ())]
        source = next((n for n in names if n in present), None)
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            text = F.when(F.col(f"`{source}`") == NULL_TOKEN, F.lit(None)).otherwise(F.coalesce(f"`{source}`", F.lit("")))
            cols.append(text.try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)
