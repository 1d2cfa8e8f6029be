"""Folds of episodes whose rows must be taken in order, from a stream that delivers them out of order.

A row waits until the stream's clock, the latest time seen, is ``delay`` past it, since an earlier one may arrive until
then. Each micro-batch folds all rows that are ready at once, starting from the episodes that were open. What is kept between
batches is the rows of the last ``delay`` and the open episodes, however long the history is. It lies beside Spark's own checkpoint
and is recorded together with the batch id, so a batch that failed part-way starts over.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwatch.functions.columns import ts_lit
from fleetwatch.session import together
from fleetwatch.sources.store import Store
from fleetwatch.streaming.progress import Progress

Fold = Callable[..., DataFrame]


class EpisodeState:
    """What a stream keeps between batches: the rows that ``waiting`` and the episodes as the last batch left them."""

    def __init__(self, spark: SparkSession, checkpoint: str, rows: StructType, episodes: StructType):
        self.store = Store(spark, f"{checkpoint.rstrip('/')}/episodes", {"waiting": rows, "folded": episodes})
        self.progress = Progress(self.store, "episodes")

    def opened(self) -> DataFrame:
        return self.store.read("folded").where("not resolved")

    def waiting(self) -> DataFrame:
        return self.store.read("waiting")


class OrderedFold:
    """``foreachBatch`` target that folds rows with ``timestamp`` and ``id`` into episodes.

    ``publish`` gets the episodes of each batch with its id and the times until which rows were folded before and are now. Rows
    that arrive more than ``delay`` after a later one are left out.
    """

    def __init__(self, state: EpisodeState, fold: Fold, delay: dt.timedelta, publish: Callable, opened: DataFrame | None = None):
        self.state, self.fold, self.delay, self.publish = state, fold, delay, publish
        if opened is not None and not state.store.exists("folded"):
            state.store.replace("folded", opened, note="open before the stream")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        state, store = self.state, self.state.store
        done, clock = state.progress.last()
        if batch_id <= done:
            return
        for name in ("waiting", "folded"):
            store.remove_superseded(name)
        before = clock and clock - self.delay
        latest = batch.agg(F.max("timestamp")).first()[0]
        clock = max((time for time in (latest, clock) if time is not None), default=None)
        until = clock and clock - self.delay
        time = F.col("timestamp")
        rows = state.waiting().unionByName(batch if before is None else batch.where(time > ts_lit(before)))

        def fold_ready() -> list[str]:
            folded = store.stage_replace("folded", self.fold(rows.where(time <= ts_lit(until)), until, seeds=state.opened()))
            self.publish(store.read_parts("folded", folded), batch_id, before, until)
            return folded

        steps = {"stream_progress": lambda: store.stage_replace("stream_progress", state.progress.moved(batch_id, clock))}
        if until is not None:
            steps |= {"waiting": lambda: store.stage_replace("waiting", rows.where(time > ts_lit(until))), "folded": fold_ready}
        store.commit({name: (parts, f"batch {batch_id}") for name, parts in zip(steps, together(*steps.values()))})
