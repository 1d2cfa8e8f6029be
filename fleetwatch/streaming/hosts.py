"""The per-host snapshot kept current from streams of host observations and
mount checks.

The snapshot only needs, per host, the latest observation by
``(timestamp, id)``, the latest failed contact and the latest ``mounted``
check.  These are maxima, so merging each micro-batch into a small
per-host fact table gives the same result in any arrival order, and no
watermark is needed.  Each micro-batch is one store commit of the facts,
the published ``workstation_status`` table and the batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.schemas import HOST_STATUS
from fleetwatch.session import together
from fleetwatch.streaming.progress import Progress

FACTS = (
    "workstation string, latest struct<timestamp:timestamp_ntz,id:bigint,issue_type:string,is_online:boolean,"
    "active_users:bigint,user_list:string,mount_status:string,checked_by:string>, "
    "last_connectivity_issue timestamp_ntz, last_successful_check timestamp_ntz"
)

# Columns of the combined stream: observations and checks side by side.
EVENT_COLUMNS = (
    "kind", "id", "timestamp", "workstation", "is_online", "issue_type", "active_users", "user_list",
    "mount_status", "checked_by", "status",
)


def observation_events(observations: DataFrame) -> DataFrame:
    return observations.select(
        F.lit("observation").alias("kind"), "id", "timestamp", "workstation", "is_online", "issue_type", "active_users",
        "user_list", "mount_status", "checked_by", F.lit(None).cast("string").alias("status"),
    )


def check_events(checks: DataFrame) -> DataFrame:
    null = F.lit(None)
    return checks.select(
        F.lit("check").alias("kind"), "id", "timestamp", "workstation", null.cast("boolean").alias("is_online"),
        null.cast("string").alias("issue_type"), null.cast("long").alias("active_users"), null.cast("string").alias("user_list"),
        null.cast("string").alias("mount_status"), null.cast("string").alias("checked_by"), "status",
    )


def host_facts(events: DataFrame) -> DataFrame:
    """What the events tell of each host, in up to two rows: one from its observations, one from its checks.

    Apart, the many checks are aggregated by hashing; the latest observation, a struct, needs its rows sorted.
    """
    latest = F.struct("timestamp", "id", "issue_type", "is_online", "active_users", "user_list", "mount_status", "checked_by")
    seen = events.where("kind = 'observation'").groupBy("workstation").agg(
        F.max(latest).alias("latest"), F.max(F.when(F.col("issue_type").isNotNull(), F.col("timestamp"))).alias("last_connectivity_issue"))
    checked = events.where("kind = 'check'").groupBy("workstation").agg(
        F.max(F.when(F.col("status") == "mounted", F.col("timestamp"))).alias("last_successful_check"))
    return seen.unionByName(checked, allowMissingColumns=True)


def merge_facts(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.unionByName(new).groupBy("workstation").agg(
        F.max("latest").alias("latest"),
        F.max("last_connectivity_issue").alias("last_connectivity_issue"),
        F.max("last_successful_check").alias("last_successful_check"),
    )


def snapshot(facts: DataFrame) -> DataFrame:
    """The host snapshot from the per-host facts."""
    l = F.col("latest")
    conn = (
        F.when(l.isNull(), F.lit("unknown"))
        .when(l["issue_type"].isNotNull(), l["issue_type"])
        .when(l["is_online"] == F.lit(True), F.lit("connected"))
        .otherwise(F.lit("unknown"))
    )
    return facts.select(
        "workstation", l["is_online"].alias("is_online"), conn.alias("connectivity_status"), l["timestamp"].alias("last_check"),
        "last_connectivity_issue", l["active_users"].alias("active_users"), l["user_list"].alias("user_list"),
        l["mount_status"].alias("mount_status"), l["checked_by"].alias("checked_by"), "last_successful_check",
    ).select(*HOST_STATUS.fieldNames())


class HostSnapshotStream:
    """``foreachBatch`` target keeping ``host_facts`` and the published
    ``workstation_status`` current."""

    name = "host_status"

    def __init__(self, store):
        self.store = store
        spark = store.spark
        store.schemas.setdefault("host_facts", spark.createDataFrame([], FACTS).schema)
        self.progress = Progress(store, self.name)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.progress.last()[0]:
            return
        store = self.store
        facts = merge_facts(store.read("host_facts"), host_facts(batch))
        fact_parts, progress_parts = together(
            lambda: store.stage_replace("host_facts", facts),
            lambda: store.stage_replace("stream_progress", self.progress.moved(batch_id, None)))
        status_parts = store.stage_replace("workstation_status", snapshot(store.read_parts("host_facts", fact_parts)))
        store.commit({
            "host_facts": (fact_parts, f"batch {batch_id}"),
            "workstation_status": (status_parts, f"batch {batch_id}"),
            "stream_progress": (progress_parts, f"{self.name} batch {batch_id} done"),
        })


def stream_host_status(observation_stream: DataFrame, check_stream: DataFrame, store, checkpoint: str, once: bool = True,
                       interval: str = "1 minute"):
    """Keep the host snapshot current from both streams; with ``once``
    process what is available and return the published snapshot."""
    events = observation_events(observation_stream).unionByName(check_events(check_stream))
    target = HostSnapshotStream(store)
    writer = events.writeStream.foreachBatch(target.process).option("checkpointLocation", checkpoint)
    if once:
        writer.trigger(availableNow=True).start().awaitTermination()
        return store.read("workstation_status")
    return writer.trigger(processingTime=interval).start()
