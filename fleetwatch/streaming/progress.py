"""How far the streams that write stored tables have come.

Each micro-batch ends in one store commit that records what it wrote together with its batch id.
A batch replayed after a failure either finds its id recorded and does nothing,
or finds nothing recorded and starts over.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from fleetwatch.functions.columns import ts_lit

PROGRESS = StructType(
    [
        StructField("stream", StringType()),
        StructField("batch_id", LongType()),
        StructField("event_time", TimestampNTZType()),
    ]
)


class Progress:
    """One stored row for a stream, with its last batch and the latest event time seen."""

    def __init__(self, store, stream: str):
        self.store, self.stream = store, stream
        store.schemas.setdefault("stream_progress", PROGRESS)

    def last(self) -> tuple[int, dt.datetime | None]:
        row = self.store.read("stream_progress").filter(F.col("stream") == self.stream).first()
        return (-1, None) if row is None else (row.batch_id, row.event_time)

    def moved(self, batch_id: int, event_time: dt.datetime | None) -> DataFrame:
        """The table's rows once this stream has done ``batch_id``."""
        others = self.store.read("stream_progress").filter(F.col("stream") != self.stream)
        time = F.lit(None).cast("timestamp_ntz") if event_time is None else ts_lit(event_time)
        row = self.store.spark.range(0, 1, 1, 1).select(
            F.lit(self.stream).alias("stream"), F.lit(int(batch_id)).cast("long").alias("batch_id"), time.alias("event_time"))
        return others.unionByName(row).coalesce(1)
