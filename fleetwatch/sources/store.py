"""A folder of stored tables with copy-on-write versions.

Plain Parquet cannot delete or replace rows in place, and no table format
is assumed, so each stored table is a list of immutable parts recorded in
a small catalog table (``<root>/_catalog``).  Appends add parts; retention
and state updates record a new version.  Readers of an older version are
never disturbed, and a failed job leaves the previous version current.

Date-partitioned tables record one part per date folder, so retention can
drop whole expired days from a version without reading them and rewrites
only the day that straddles the cutoff.

Inside ``transaction()`` the versions recorded by a multi-step job are
written to the catalog together when the block ends, so a job that fails
part-way leaves every table at its version from before the job.

One writer per store is assumed; the catalog itself is a few rows per
version and is the only thing collected to the driver.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from fleetwatch.schemas import STORED, TABLES
from fleetwatch.sources.tables import data_files

CATALOG_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("version", LongType()),
        StructField("parts", ArrayType(StringType())),
        StructField("note", StringType()),
    ]
)

# Tables stored as one folder per UTC date of this column.
DATE_PARTITIONED = {
    "workstation_mount_status": "timestamp",
    "software_availability": "timestamp",
    "off_hours_issues": "detected_at",
    "daily_checks": "day",
    "counted_checks": "timestamp",
    "evaluated_passes": "cycle_ts",
}

# Tables stored as one folder per value of this column, so a filter on it
# reads only the matching folders.
KIND_PARTITIONED = {"probes": "probe"}

_DATE_IN_PATH = re.compile(r"/date=(\d{4}-\d{2}-\d{2})$")


class Store:
    """Stored tables under ``root``; see the module notes."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(TABLES)
        self.schemas.update(STORED)
        if schemas:
            self.schemas.update(schemas)
        # Current (version, parts) of every table, read from the catalog once
        # and kept up to date by this writer's commits.
        self._known: dict[str, tuple[int, list[str]]] | None = None
        # Parts that this object has written, the only ones that it may remove.
        self._written: dict[str, list[str]] = {}
        # Versions recorded inside an open transaction, not yet in the catalog.
        self._open: dict[str, tuple] | None = None

    # -- catalog -------------------------------------------------------
    def _catalog(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(CATALOG_SCHEMA).parquet(f"{self.root}/_catalog")
        except AnalysisException:
            return None

    def _load(self) -> dict[str, tuple[int, list[str]]]:
        if self._known is None:
            cat = self._catalog()
            self._known = {}
            if cat is not None:
                latest = cat.groupBy("table_name").agg(F.max(F.struct("version", "parts")).alias("v"))
                for row in latest.select("table_name", "v.version", "v.parts").collect():
                    self._known[row.table_name] = (int(row.version), list(row.parts))
        return self._known

    def current(self, name: str) -> tuple[int, list[str]] | None:
        """(version, parts) of the current version of ``name``, if any."""
        found = self._load().get(name)
        return None if found is None else (found[0], list(found[1]))

    def _versions(self) -> dict[str, int]:
        return {name: version for name, (version, _) in self._load().items()}

    def commit(self, changes: dict[str, tuple[list[str], str]]) -> None:
        """Record new versions of several tables at once: one catalog file
        holds them all, so readers see every change of a step or none.
        Inside a transaction they are held until the transaction ends."""
        if not changes:
            return
        versions = self._versions()
        rows = [(name, versions.get(name, 0) + 1, list(parts), note) for name, (parts, note) in changes.items()]
        if self._open is None:
            self._write_catalog(rows)
        else:
            self._open.update((row[0], row) for row in rows)
        known = self._load()
        for name, version, parts, _ in rows:
            known[name] = (version, parts)

    def _write_catalog(self, rows: list[tuple]) -> None:
        # one literal in one task: rows made from Python objects would start Python workers on every core
        entries = json.dumps([dict(zip(CATALOG_SCHEMA.fieldNames(), row)) for row in rows])
        catalog = self.spark.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(entries), ArrayType(CATALOG_SCHEMA))))
        catalog.write.mode("append").parquet(f"{self.root}/_catalog")

    @contextmanager
    def transaction(self):
        """Hold every version recorded in the block and write them to the
        catalog in one file when it ends.  Reads inside the block see its
        own writes; if the block raises, nothing it recorded becomes
        current.  A transaction inside another one joins it."""
        if self._open is not None:
            yield self
            return
        before = dict(self._load())
        self._open = {}
        try:
            yield self
            held, self._open = list(self._open.values()), None
            if held:
                self._write_catalog(held)
        except BaseException:
            self._known = before
            raise
        finally:
            self._open = None

    def _record(self, name: str, parts: list[str], note: str) -> int:
        self.commit({name: (parts, note)})
        return self.current(name)[0]

    # -- reading -------------------------------------------------------
    def schema(self, name: str) -> StructType:
        return self.schemas[name]

    def read_parts(self, name: str, parts: list[str]) -> DataFrame:
        schema = self.schema(name)
        if not parts:
            # the limit tells the optimizer that nothing is there, so joins with it cost no shuffle
            return self.spark.createDataFrame([], schema).limit(0)
        if name not in KIND_PARTITIONED:
            # One scan over every part: Spark packs the files into read tasks
            # by size, and the plan stays one node however many parts pile up.
            return self.spark.read.schema(schema).parquet(*parts).select(*schema.fieldNames())
        # Each part has its own partition folders, which one multi-root scan
        # cannot discover together, so these parts are read one by one.
        frames = [self.spark.read.schema(schema).parquet(p).select(*schema.fieldNames()) for p in parts]
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out

    def read(self, name: str) -> DataFrame:
        """The current rows of ``name``; a table never written is empty."""
        cur = self.current(name)
        return self.read_parts(name, [] if cur is None else cur[1])

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    # -- writing -------------------------------------------------------
    def _new_folder(self, name: str) -> str:
        return f"{self.root}/{name}/part-{uuid.uuid4().hex}"

    def _write(self, name: str, df: DataFrame) -> list[str]:
        """Write rows to a fresh folder and return the parts it created."""
        parts = self._write_parts(name, df)
        self._written.setdefault(name, []).extend(parts)
        return parts

    def remove_superseded(self, name: str) -> None:
        """Delete the parts of ``name`` that the current version no longer needs, if this object wrote them.

        Older versions can then no longer be read.
        """
        if self._open is not None:
            raise RuntimeError("parts cannot be removed within a transaction")
        needed = set(self.current(name)[1]) if self.exists(name) else set()
        written = self._written.get(name, [])
        for part in written:
            if part not in needed:
                path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(part)
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self._written[name] = [part for part in written if part in needed]

    def stored_bytes(self, name: str) -> int:
        """Size of all files of ``name`` under this store, superseded versions included."""
        return sum(size for _, size, _ in data_files(self.spark, f"{self.root}/{name}"))

    def _write_parts(self, name: str, df: DataFrame) -> list[str]:
        schema = self.schema(name)
        folder = self._new_folder(name)
        rows = df.select(*schema.fieldNames())
        kind_col = KIND_PARTITIONED.get(name)
        if kind_col is not None:
            rows.write.mode("errorifexists").partitionBy(kind_col).parquet(folder)
            return [folder]
        time_col = DATE_PARTITIONED.get(name)
        if time_col is None:
            rows.write.mode("errorifexists").parquet(folder)
            return [folder]
        dated = rows.withColumn("date", F.to_date(F.col(time_col)))
        dated.write.mode("errorifexists").partitionBy("date").parquet(folder)
        return self._date_folders(folder)

    def _date_folders(self, folder: str) -> list[str]:
        """The ``date=`` folders a partitioned write created, from a listing
        of ``folder`` (no second pass over the rows)."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = sorted(st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory())
        return [f"{folder}/{n}" for n in names if n.startswith("date=")]

    def _parts_for_keys(self, name: str, df: DataFrame, parts: list[str]) -> list[str]:
        """Parts that can hold a key of ``df``.  A stored key always carries
        the same time, so in a date-partitioned table only the days of the
        new rows (and undated parts) need to be searched."""
        time_col = DATE_PARTITIONED.get(name)
        if time_col is None or not any(part_date(p) for p in parts):
            return parts
        days = {r[0] for r in df.select(F.to_date(F.col(time_col))).distinct().collect()}
        return [p for p in parts if part_date(p) is None or part_date(p) in days]

    def read_days_of(self, name: str, df: DataFrame) -> DataFrame:
        """The current rows of ``name`` on the days that ``df`` has."""
        cur = self.current(name)
        return self.read_parts(name, self._parts_for_keys(name, df, [] if cur is None else cur[1]))

    def merge_days(self, name: str, df: DataFrame, combine) -> int:
        """New version in which ``combine`` has made one table of ``df`` and the
        stored rows of its days; other days are kept without being read."""
        cur = self.current(name)
        parts = [] if cur is None else cur[1]
        near = self._parts_for_keys(name, df, parts)
        merged = combine(self.read_parts(name, near).unionByName(df))
        return self.replace_parts(name, [p for p in parts if p not in near], merged, note="merge")

    def adopt(self, name: str, path: str, note: str = "adopted") -> int:
        """Make existing files (read-only to the store) the current version."""
        return self._record(name, [path], note)

    def stage_append(self, name: str, df: DataFrame, key: list[str] | None = None,
                     parts: list[str] | None = None) -> tuple[list[str], list[str]]:
        """Write rows for an append without recording it: returns (all parts
        of the would-be version, the new parts).  With ``key``, rows whose key
        is already in ``parts`` (default: the current version) are skipped."""
        if parts is None:
            cur = self.current(name)
            parts = [] if cur is None else cur[1]
        if key:
            near = self._parts_for_keys(name, df, parts)
            df = df.join(self.read_parts(name, near).select(*key), key, "left_anti")
        new_parts = self._write(name, df)
        return parts + new_parts, new_parts

    def stage_replace(self, name: str, df: DataFrame) -> list[str]:
        """Write rows for a new version without recording it."""
        return self._write(name, df)

    def append(self, name: str, df: DataFrame, key: list[str] | None = None, note: str = "append") -> DataFrame:
        """Append rows without touching existing ones.  With ``key``, rows
        whose key is already stored are skipped, so replaying a batch adds
        nothing twice.  Returns the appended rows as read back."""
        parts, new_parts = self.stage_append(name, df, key)
        self.commit({name: (parts, note)})
        return self.read_parts(name, new_parts)

    def numbered(self, rows: DataFrame, groups: list[str], order: list[str], taken: list[str]) -> DataFrame:
        """``rows`` with a new ``id`` each, greater than every id in the tables ``taken``.

        Rows equal in ``groups`` are numbered in ``order``. Write the result once and read the ids back:
        computing it again may number the rows otherwise.
        """
        last = max(self.read(name).agg(F.max("id")).first()[0] or 0 for name in taken)
        placed = rows.repartition(*groups).sortWithinPartitions(*order)
        return placed.withColumn("id", F.monotonically_increasing_id() + last + 1)

    def replace(self, name: str, df: DataFrame, note: str = "replace") -> int:
        """Record ``df`` as a new version of ``name``.  The rows are written
        to new folders first, so ``df`` may read the current version."""
        return self._record(name, self._write(name, df), note)

    def replace_parts(self, name: str, keep: list[str], rewritten: DataFrame | None, note: str) -> int:
        """New version made of some current parts kept as they are plus the
        rows of ``rewritten``."""
        new_parts = [] if rewritten is None else self._write(name, rewritten)
        return self._record(name, keep + new_parts, note)


def part_date(path: str) -> dt.date | None:
    """The date of a date-partition part, or None."""
    m = _DATE_IN_PATH.search(path)
    return dt.date.fromisoformat(m.group(1)) if m else None


def store_from_folder(spark: SparkSession, root: str, source: str, names) -> Store:
    """A store whose first version of each table is the files of
    ``<source>/<name>.parquet``; later versions are written under ``root``.
    A table that the store already has keeps its state."""
    store = Store(spark, root)
    for name in names:
        if not store.exists(name):
            store.adopt(name, f"{source.rstrip('/')}/{name}.parquet", note="initial")
    return store
