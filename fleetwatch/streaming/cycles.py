"""The continuous monitor: captures arrive as a stream, and each pass is
evaluated once its cycle is complete.

A cycle is complete when the stream's clock (the latest capture receipt
seen) is ``delay`` past the end of its hour, so late captures of that
cycle have arrived.  Complete cycles are run through the monitoring run
(store checks and software rows, advance episodes, outages and the host
snapshot, expire old rows, route alerts) and their summaries recorded.
Every write of the run is keyed, cycles already summarised are never run
again, and each micro-batch's writes and its batch id are recorded in one
store transaction, so stopping and restarting from the checkpoint repeats
no output and a batch that failed part-way starts over cleanly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.columns import ts_lit
from fleetwatch.functions.schedule import QuietHours
from fleetwatch.operators.cycle import cycle_summary
from fleetwatch.plans.monitor import hourly_monitor_run
from fleetwatch.schemas import PROBE_RESULTS
from fleetwatch.sources.probes import drop_redeliveries, ingest_probes
from fleetwatch.streaming.progress import Progress

SUMMARY = "cycle_ts timestamp_ntz, total_hosts bigint, online_hosts bigint, offline_hosts bigint, hosts_with_issues bigint"
CYCLE_LENGTH = dt.timedelta(hours=1)


class CycleStream:
    """``foreachBatch`` target of the continuous monitor."""

    name = "cycles"

    def __init__(self, store, inventory, nested, spec, muted, delay: dt.timedelta = dt.timedelta(hours=2),
                 keep_hours: int = 168, attempt_fix: bool = True, schedule: QuietHours = QuietHours(),
                 alerts_enabled: bool = True):
        self.store = store
        self.dims = (inventory, nested, spec, muted)
        self.delay = delay
        self.options = dict(keep_hours=keep_hours, attempt_fix=attempt_fix, schedule=schedule, alerts_enabled=alerts_enabled)
        store.schemas.setdefault("pending_probes", PROBE_RESULTS)
        store.schemas.setdefault("late_probes", PROBE_RESULTS)
        store.schemas.setdefault("cycle_summaries", store.spark.createDataFrame([], SUMMARY).schema)
        self.progress = Progress(store, self.name)

    def _run_ready(self, clock: dt.datetime | None) -> None:
        store = self.store
        pending = store.read("pending_probes")
        done = store.read("cycle_summaries").select("cycle_ts")
        todo = pending.join(done, "cycle_ts", "left_anti")
        if clock is None:
            return
        # Captures of a cycle that already ran are kept aside, not dropped.
        store.append("late_probes", pending.join(done, "cycle_ts", "left_semi"), key=["seq"], note="cycle stream late")
        cutoff = clock - self.delay - CYCLE_LENGTH
        ready = todo.filter(F.col("cycle_ts") <= ts_lit(cutoff))
        if ready.limit(1).count() > 0:
            summary = hourly_monitor_run(store, ready, *self.dims, **self.options)
            store.append("cycle_summaries", summary, key=["cycle_ts"], note="cycle stream")
        store.replace("pending_probes", todo.filter(F.col("cycle_ts") > ts_lit(cutoff)), note="cycle stream pending")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        done, before = self.progress.last()
        if batch_id <= done:
            return
        with self.store.transaction():
            self.store.append("pending_probes", drop_redeliveries(batch), key=["seq"], note=f"batch {batch_id}")
            latest = batch.agg(F.max(F.coalesce("received_at", "timestamp"))).first()[0]
            known = [t for t in (latest, before) if t is not None]
            clock = max(known) if known else None
            self._run_ready(clock)
            self.store.replace("stream_progress", self.progress.moved(batch_id, clock), note=f"{self.name} batch {batch_id} done")

    def result(self) -> DataFrame:
        """Summaries of every cycle seen. Those still waiting for late captures are evaluated but not stored."""
        done = self.store.read("cycle_summaries")
        waiting = self.store.read("pending_probes").join(done.select("cycle_ts"), "cycle_ts", "left_anti")
        inventory, nested, spec, _ = self.dims
        return done.unionByName(cycle_summary(ingest_probes(waiting), inventory, nested, spec))


def stream_cycles(probe_stream: DataFrame, store, inventory, nested, spec, muted, checkpoint: str,
                  delay: dt.timedelta = dt.timedelta(hours=2), once: bool = True, interval: str = "1 minute", **options):
    """Run the monitor on a stream of captures.  With ``once`` it processes
    what is available and returns all cycle summaries; otherwise it returns the running query."""
    target = CycleStream(store, inventory, nested, spec, muted, delay, **options)
    writer = probe_stream.writeStream.foreachBatch(target.process).option("checkpointLocation", checkpoint)
    if once:
        writer.trigger(availableNow=True).start().awaitTermination()
        return target.result()
    return writer.trigger(processingTime=interval).start()
