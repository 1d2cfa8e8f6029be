"""Continuous alerting on mount failures that last.

A host's mount raises one alert when it has failed for ``grace``, however many failing checks
follow, and none if it recovers by then. With a grace of zero every failure is alerted, once. An alert is
stored as soon as it is certain: when the stream's watermark has passed its time, so that no check can
still arrive that ends the failure before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from fleetwatch.functions.columns import ts_lit
from fleetwatch.functions.schedule import QuietHours, is_quiet
from fleetwatch.operators.alerts import outbox_rows
from fleetwatch.operators.episodes import failure_episodes, lasting_episodes
from fleetwatch.schemas import EPISODES
from fleetwatch.streaming.episodes import CHECK_FACTS, DEFAULT_DELAY, run_fold
from fleetwatch.streaming.ordered import EpisodeState, OrderedFold

MOUNT = ["workstation", "mount_point"]
ALERTED = StructType([*EPISODES.fields, StructField("alerted", BooleanType())])  # whether an episode had lasted for the grace by the end of a batch


def routed(alerts: DataFrame, muted: DataFrame, schedule: QuietHours) -> DataFrame:
    """Alerts of hosts that are not muted, with their route: the queue in quiet hours, else the outbox."""
    heard = alerts.join(muted.select("workstation").distinct(), "workstation", "left_anti")
    return heard.select("id", *MOUNT, "first_failure", "alert_at", F.when(is_quiet(F.col("alert_at"), schedule), "queue").otherwise("outbox").alias("route"))


class AlertWriter:
    """``foreachBatch`` target that stores alerts with their messages; all are keyed, so a replayed batch stores nothing twice."""

    def __init__(self, store, muted: DataFrame, schedule: QuietHours, sender: str, recipients: tuple[str, ...]):
        self.store, self.muted, self.schedule, self.sender, self.recipients = store, muted, schedule, sender, recipients

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        with store.transaction():
            new = store.append("failure_alerts", routed(batch, self.muted, self.schedule), key=["id"], note="failure alerts")
            text = F.concat("workstation", F.lit(": Mount point "), "mount_point", F.lit(" is not mounted since "),
                            F.date_format("first_failure", "yyyy-MM-dd HH:mm:ss"))
            messages = new.where("route = 'outbox'").select("id", F.col("alert_at").alias("sent_for"), F.concat(F.lit("Alert: "), text).alias("subject"), text.alias("body"))
            store.append("outbox", outbox_rows(messages, "failure", F.col("id").cast("string"), self.sender, self.recipients),
                         key=["message_key"], note="failure alerts")
            queued = new.where("route = 'queue'").select(
                F.col("alert_at").alias("detected_at"), "workstation", F.lit("mount_failure").alias("issue_type"), text.alias("details"),
                F.lit(False).alias("notified"), F.lit(None).cast("timestamp_ntz").alias("notification_sent_at"))
            store.append("off_hours_issues", store.numbered(queued, ["detected_at", "workstation"], ["detected_at", "details"], ["off_hours_issues"]),
                         key=["detected_at", "details"], note="failure alerts")


def due_alerts(episodes: DataFrame, opened: DataFrame, as_of: dt.datetime, grace: dt.timedelta) -> DataFrame:
    """Alerts of the ``episodes`` that lasted for ``grace`` by ``as_of``, but for those that had their alert when last ``opened``."""
    return lasting_episodes(episodes, as_of, grace).join(opened.where("alerted").select("id"), "id", "left_anti")


def stream_failure_alerts(check_stream: DataFrame, store, muted: DataFrame, checkpoint: str, grace: dt.timedelta,
                          delay: dt.timedelta = DEFAULT_DELAY, schedule: QuietHours = QuietHours(), sender: str = "fleet-monitor",
                          recipients: tuple[str, ...] = (), once: bool = True, interval: str = "1 minute"):
    """Alert on each mount failure that lasts longer than ``grace``, as checks arrive.

    Alerts go to ``failure_alerts``, and their messages to the outbox or, in quiet hours, to the off-hours queue.
    With ``once`` the stream processes what is available and returns all alerts by the latest check; those
    that are not certain yet are shown but not stored. Otherwise it returns the running query.
    """
    spark = check_stream.sparkSession
    state = EpisodeState(spark, checkpoint, CHECK_FACTS, ALERTED)
    write = AlertWriter(store, muted, schedule, sender, recipients)

    def fold(checks: DataFrame, as_of: dt.datetime, seeds: DataFrame) -> DataFrame:
        return failure_episodes(checks, as_of, seeds).withColumn("alerted", F.col("first_failure") <= ts_lit(as_of - grace))

    def publish(episodes: DataFrame, batch_id: int, before: dt.datetime | None, until: dt.datetime) -> None:
        write(due_alerts(episodes, state.opened(), until, grace), batch_id)

    query = run_fold(check_stream, CHECK_FACTS, OrderedFold(state, fold, delay, publish), checkpoint, once, interval)
    if query:
        return query
    state = EpisodeState(spark, checkpoint, CHECK_FACTS, ALERTED)
    latest = state.progress.last()[1] or dt.datetime.min
    expected = due_alerts(failure_episodes(state.waiting(), latest, state.opened()), state.opened(), latest, grace)
    return store.read("failure_alerts").unionByName(routed(expected, muted, schedule))
