"""Alert routing, the off-hours queue and the morning digest.

Alerts raised in quiet hours are queued, one row per problem, and sent
later as one digest; otherwise they go to an outbox table that a mail
relay drains.  Delivery itself is outside the library.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.columns import ts_lit
from fleetwatch.functions.schedule import QuietHours, is_quiet, local_time
from fleetwatch.functions.text import digest_class, queue_issue_type, queue_workstation
from fleetwatch.operators.cycle import PassEvaluation, alert_subjects, cycle_report_text, materialized, mute_alerts

# Lengths of the beginnings by which texts are searched for mount names; a name is found by the longest that it has.
ANCHORS = (12, 4, 1, 0)


def tag_quiet_hours(probes: DataFrame, schedule: QuietHours = QuietHours()) -> DataFrame:
    """Each distinct pass time with its local time and whether it is quiet."""
    return probes.select("cycle_ts").distinct().select(
        "cycle_ts",
        local_time(F.col("cycle_ts"), schedule.tz).alias("local_ts"),
        is_quiet(F.col("cycle_ts"), schedule).alias("quiet"),
    )


def parse_issue_messages(queue: DataFrame) -> DataFrame:
    """Host and issue type re-derived from each queued alert's text."""
    return queue.select(
        "id", "details", queue_workstation(F.col("details")).alias("workstation"), queue_issue_type(F.col("details")).alias("issue_type")
    )


ROUTE_COLUMNS = ("cycle_ts", "route", "subject", "details", "workstation", "issue_type")


def route_alerts(
    store,
    evaluation: PassEvaluation,
    muted: DataFrame,
    schedule: QuietHours = QuietHours(),
    enabled: bool = True,
    prefix: str = "Alert: ",
    sender: str = "fleet-monitor",
    recipients: tuple[str, ...] = (),
) -> DataFrame:
    """Stores each cycle's alert where ``routes`` sends it, and returns those rows.

    Outbox messages carry the cycle's report as their body and are keyed by the cycle; queue rows are
    keyed by time and text. So a replay stores nothing twice.
    """
    found = materialized(routes(evaluation, muted, schedule, enabled, prefix))
    at = F.col("cycle_ts")
    # a cycle that has its message needs no other text
    known = store.read("outbox").filter(F.col("kind") == "alert").select(F.col("sent_for").alias("cycle_ts"))
    sent = found.filter(F.col("route") == "outbox").select("cycle_ts", "subject").join(known, "cycle_ts", "left_anti")
    reports = evaluation.reports.join(sent.select("cycle_ts"), "cycle_ts", "left_semi")
    messages = sent.join(cycle_report_text(reports), "cycle_ts").withColumn("sent_for", at)
    queued = found.filter(F.col("route") == "queue").select(
        at.alias("detected_at"), "workstation", "issue_type", "details", F.lit(False).alias("notified"),
        F.lit(None).cast("timestamp_ntz").alias("notification_sent_at"),
    )
    with store.transaction():
        store.append("outbox", outbox_rows(messages, "alert", F.date_format(at, "yyyy-MM-dd HH:mm:ss.SSSSSS"), sender, recipients),
                     key=["message_key"], note="alerts")
        store.append("off_hours_issues", store.numbered(queued, ["detected_at", "workstation"], ["detected_at", "details"], ["off_hours_issues"]),
                     key=["detected_at", "details"], note="alerts")
    return found


def routes(
    evaluation: PassEvaluation,
    muted: DataFrame,
    schedule: QuietHours = QuietHours(),
    enabled: bool = True,
    prefix: str = "Alert: ",
) -> DataFrame:
    """Where each cycle's alert goes.

    Outside quiet hours the subject goes to the outbox.  In quiet hours the
    alert is deferred instead as one queue row per offline pass and per real
    issue of that cycle (muted hosts included, as in the report body), with
    host and type derived from the text the way the queue writer does.
    Disabled alerting routes nothing.
    """
    null = F.lit(None).cast("string")
    subjects = alert_subjects(mute_alerts(evaluation.critical, muted), prefix)
    if not enabled:
        subjects = subjects.filter(F.lit(False))
    tagged = subjects.withColumn("_quiet", is_quiet(F.col("cycle_ts"), schedule))
    outbox = tagged.filter(~F.col("_quiet")).select(
        "cycle_ts", F.lit("outbox").alias("route"), "subject", null.alias("details"), null.alias("workstation"), null.alias("issue_type")
    )
    quiet_cycles = tagged.filter("_quiet").select("cycle_ts")
    offline = (
        evaluation.passes.filter(~F.col("online")).join(quiet_cycles, "cycle_ts", "left_semi")
        .select("cycle_ts", F.concat(F.col("workstation"), F.lit(": offline")).alias("details"))
    )
    issues = (
        evaluation.issues.filter(F.col("severity") != "info")
        .join(quiet_cycles, "cycle_ts", "left_semi")
        .select("cycle_ts", F.concat(F.col("workstation"), F.lit(": "), F.col("description")).alias("details"))
    )
    queued = offline.unionByName(issues).select(
        "cycle_ts", F.lit("queue").alias("route"), null.alias("subject"), "details",
        queue_workstation(F.col("details")).alias("workstation"), queue_issue_type(F.col("details")).alias("issue_type"),
    )
    return outbox.unionByName(queued)


def pending_off_hours(queue: DataFrame, acknowledged: DataFrame | None = None) -> DataFrame:
    """Queued alerts not yet sent in a digest (notified exactly false, and
    not acknowledged by an earlier digest run), oldest first."""
    pending = queue.filter(F.col("notified") == F.lit(False))
    if acknowledged is not None:
        pending = pending.join(acknowledged.select("id"), "id", "left_anti")
    return pending.select("id", "detected_at", "workstation", "issue_type", "details").orderBy("detected_at", "id")


def _classified(queue: DataFrame, nested: DataFrame, as_of, acknowledged: DataFrame | None = None) -> DataFrame:
    """Pending rows up to ``as_of`` with their digest class; rows naming a
    nested child mount together with ``protocol`` are dropped as noise."""
    rows = pending_off_hours(queue, acknowledged).filter(F.col("detected_at") <= ts_lit(as_of)).withColumn(
        "_t", F.lower(F.coalesce(F.col("details"), F.lit("")))
    )
    names = nested.select(F.lower(F.col("child")).alias("name")).distinct()
    noise = texts_naming(rows.filter(F.col("_t").contains("protocol")).select("id", F.col("_t").alias("text")), names)
    return rows.join(noise, "id", "left_anti").withColumn("class", digest_class(F.col("_t")))


def texts_naming(texts: DataFrame, names: DataFrame) -> DataFrame:
    """The ``id`` of each of the ``texts(id, text)`` that contains one of the ``names(name)``.

    Texts and names meet by the beginning of a name, so not every text is tested against every name.
    """
    size = F.greatest(*(F.when(F.length("name") >= n, n).otherwise(0) for n in ANCHORS))
    anchored = names.withColumn("size", size).withColumn("anchor", F.expr("substring(name, 1, size)"))
    sizes = [row["size"] for row in anchored.select("size").distinct().collect()]
    if not sizes:
        return texts.select("id").limit(0)
    parts = F.explode(F.array(*map(F.lit, sizes))).alias("size")
    spots = F.expr("explode(array_distinct(transform(sequence(1, greatest(length(text) - size + 1, 1)), at -> substring(text, at, size)))) as anchor")
    cut = texts.select("id", "text", parts).select("id", "text", "size", spots)
    return cut.join(anchored, ["size", "anchor"]).filter(F.col("text").contains(F.col("name"))).select("id").distinct()


def off_hours_digest(queue: DataFrame, nested: DataFrame, as_of, acknowledged: DataFrame | None = None) -> DataFrame:
    """Pending alerts per stored host and reclassified kind (mount,
    connectivity, other): first and last time and count."""
    return (
        _classified(queue, nested, as_of, acknowledged)
        .groupBy("workstation", "class")
        .agg(F.min("detected_at").alias("first_at"), F.max("detected_at").alias("last_at"), F.count(F.lit(1)).alias("issue_count"))
    )


def off_hours_totals(queue: DataFrame, nested: DataFrame, as_of, acknowledged: DataFrame | None = None) -> DataFrame:
    """Digest headline: hosts with any remaining item, and the numbers of
    mount and connectivity items."""
    return _classified(queue, nested, as_of, acknowledged).agg(
        F.count_distinct("workstation").alias("hosts_with_issues"),
        F.count_if(F.col("class") == "mount").alias("mount_failures"),
        F.count_if(F.col("class") == "connectivity").alias("connectivity_issues"),
    )


def digest_lines(queue: DataFrame, nested: DataFrame, as_of, acknowledged: DataFrame | None = None) -> DataFrame:
    """The digest body as ordered line rows: per host by name, a summary
    line per mount and connectivity class, and each ``other`` item singly
    (cut to 80 characters)."""
    rows = _classified(queue, nested, as_of, acknowledged)
    fmt = "yyyy-MM-dd HH:mm"
    grouped = (
        rows.filter(F.col("class") != "other")
        .groupBy("workstation", "class")
        .agg(F.min("detected_at").alias("first_at"), F.max("detected_at").alias("last_at"), F.count(F.lit(1)).alias("n"))
        .select(
            "workstation",
            F.when(F.col("class") == "mount", F.lit(1)).otherwise(F.lit(2)).alias("section"),
            F.lit(0).cast("long").alias("item"),
            F.col("n"),
            F.format_string(
                "  %s: %d between %s and %s",
                F.when(F.col("class") == "mount", F.lit("Mount issues")).otherwise(F.lit("Connectivity issues")),
                F.col("n"), F.date_format("first_at", fmt), F.date_format("last_at", fmt),
            ).alias("text"),
        )
    )
    others = rows.filter(F.col("class") == "other").select(
        "workstation", F.lit(3).alias("section"), F.col("id").alias("item"), F.lit(1).cast("long").alias("n"),
        F.format_string("  Other (%s): %s", F.date_format("detected_at", fmt), F.substring(F.coalesce("details", F.lit("")), 1, 80)).alias("text"),
    )
    heads = rows.select("workstation").distinct().select(
        "workstation", F.lit(0).alias("section"), F.lit(0).cast("long").alias("item"), F.lit(0).cast("long").alias("n"), F.concat(F.col("workstation"), F.lit(":")).alias("text")
    )
    return heads.unionByName(grouped).unionByName(others)


def digest_text(queue: DataFrame, nested: DataFrame, as_of, acknowledged: DataFrame | None = None) -> DataFrame:
    """The morning digest as one row of subject and body, or no row when
    nothing remains to report."""
    counted = [F.sum(F.when(F.col("section") == section, F.col("n")).otherwise(0)).alias(name)
               for section, name in ((1, "mount_failures"), (2, "connectivity_issues"))]
    lines = F.sort_array(F.collect_list(F.struct("section", "item", "text")))
    hosts = digest_lines(queue, nested, as_of, acknowledged).groupBy("workstation").agg(
        F.array_join(F.transform(lines, lambda line: line["text"]), "\n").alias("text"), *counted)
    per_run = hosts.agg(
        F.count("workstation").alias("hosts_with_issues"), *(F.sum(name).alias(name) for name in ("mount_failures", "connectivity_issues")),
        F.sort_array(F.collect_list(F.struct("workstation", "text"))).alias("_l"),
    )
    body_lines = F.transform("_l", lambda x: x["text"])
    subject = F.format_string(
        "Off-hours summary: %d hosts, %d mount issues, %d connectivity issues",
        F.col("hosts_with_issues"), F.col("mount_failures"), F.col("connectivity_issues"),
    )
    header = F.format_string(
        "Issues detected during quiet hours up to %s\nHosts with issues: %d\nMount issues: %d\nConnectivity issues: %d",
        F.date_format(ts_lit(as_of), "yyyy-MM-dd HH:mm"),
        F.col("hosts_with_issues"), F.col("mount_failures"), F.col("connectivity_issues"),
    )
    return per_run.filter(F.col("hosts_with_issues") > 0).select(
        subject.alias("subject"), F.concat_ws("\n\n", header, F.array_join(body_lines, "\n")).alias("body")
    )


def outbox_rows(messages: DataFrame, kind: str, key: Column, sender: str, recipients: tuple[str, ...]) -> DataFrame:
    """Messages ``(sent_for, subject, body)`` as outbox rows. The same message always gets the same key."""
    return messages.select(
        F.concat(F.lit(f"{kind}:"), key).alias("message_key"), F.lit(kind).alias("kind"), "sent_for", F.lit(sender).alias("sender"),
        F.array(*(F.lit(name) for name in recipients)).cast("array<string>").alias("recipients"), "subject", "body",
    )


def flush_digest(store, nested: DataFrame, as_of, schedule: QuietHours = QuietHours(),
                 sender: str = "fleet-monitor", recipients: tuple[str, ...] = (), queue: DataFrame | None = None) -> DataFrame:
    """Send the digest of pending queued alerts, once quiet hours are over.

    In quiet hours nothing happens.  Otherwise the rows read are the
    pending rows of ``queue`` (the stored queue by default) detected by
    ``as_of``; the digest of the rows that are not dropped as noise goes to
    the outbox (nothing is sent when all were noise), then every row read is
    acknowledged with ``as_of``.  The outbox message is keyed by the smallest
    id read and acknowledgements by id, so a second run sends and marks
    nothing.
    """
    open_now = ~is_quiet(ts_lit(as_of), schedule)
    acks = store.read("queue_acks")
    queue = (store.read("off_hours_issues") if queue is None else queue).filter(open_now)
    read = pending_off_hours(queue, acks).filter(F.col("detected_at") <= ts_lit(as_of))
    message = digest_text(queue, nested, as_of, acks).withColumn("sent_for", ts_lit(as_of))
    least = read.agg(F.min("id")).first()[0]
    marked = read.select("id", F.lit(True).alias("notified"), ts_lit(as_of).alias("notification_sent_at"))
    with store.transaction():  # the message and the marks are stored together or not at all
        store.append("outbox", outbox_rows(message, "digest", F.lit(str(least)), sender, recipients), key=["message_key"])
        return store.append("queue_acks", marked, key=["id"])
