"""What lies behind failures: storage servers shared by hosts, people affected, hosts left unprobed, remounts that fail,
packages that fail with or without their mount, mounts that come and go, and configuration that hosts have outgrown."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.columns import ts_lit
from fleetwatch.functions.text import strip_ws
from fleetwatch.operators.cycle import PASS, PassEvaluation
from fleetwatch.operators.episodes import failure_episodes, numbered_runs
from fleetwatch.operators.probes import listed_mounts, outcome_columns


def _days(start: Column, end: Column) -> Column:
    """One row for each day from ``start`` to ``end``, as a join key for spans of time."""
    return F.explode(F.sequence(F.to_date(start), F.to_date(end))).alias("day")


def shared_failures(checks: DataFrame, as_of, min_hosts: int = 2) -> DataFrame:
    """Periods in which at least ``min_hosts`` hosts failed to have the same mount at every moment.

    That points to the storage server, not the hosts. ``ended_at`` is null while the period lasts.
    The running count of hosts sees one row for each moment at which a mount's failures begin or end.
    """
    start, end = F.col("first_failure"), F.col("resolved_at")
    found = failure_episodes(checks, as_of).filter(end.isNull() | (end > start)).select("workstation", "mount_point", "first_failure", "resolved_at")
    edges = found.select("mount_point", start.alias("at"), F.lit(1).alias("change")).unionByName(
        found.filter(end.isNotNull()).select("mount_point", end.alias("at"), F.lit(-1).alias("change")))
    in_time = Window.partitionBy("mount_point").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    many = F.col("hosts") >= min_hosts
    begins = many & (F.col("hosts") - F.col("change") < min_hosts)
    periods = (
        edges.groupBy("mount_point", "at").agg(F.sum("change").alias("change"))
        .withColumn("hosts", F.sum("change").over(in_time))
        .withColumn("period", F.sum(begins.cast("long")).over(in_time)).filter("period > 0")
        .groupBy("mount_point", "period")
        .agg(F.min(F.when(many, F.col("at"))).alias("started_at"), F.min(F.when(~many, F.col("at"))).alias("ended_at"), F.max("hosts").alias("peak_hosts"))
    )
    now = ts_lit(as_of)
    by_day = periods.select("*", _days(F.col("started_at"), F.coalesce("ended_at", now)))
    failing = found.select("*", _days(start, F.coalesce(end, now)))
    together = (end.isNull() | (end > F.col("started_at"))) & (F.col("ended_at").isNull() | (start < F.col("ended_at")))
    return (
        by_day.join(failing, ["mount_point", "day"]).filter(together)
        .groupBy("mount_point", "started_at", "ended_at", "peak_hosts").agg(F.count_distinct("workstation").alias("host_count"))
    )


def affected_users(checks: DataFrame, observations: DataFrame, as_of) -> DataFrame:
    """Users seen on a host while one of its mounts was failing, one row per failure episode and user."""
    found = failure_episodes(checks, as_of)
    failing = found.select("id", "workstation", "mount_point", "first_failure", "resolved_at", _days(F.col("first_failure"), F.coalesce("resolved_at", ts_lit(as_of))))
    names = F.array_remove(F.array_distinct(F.split("user_list", ",")), "")
    seen = observations.filter(F.col("timestamp") <= ts_lit(as_of)).select(
        "workstation", "timestamp", F.to_date("timestamp").alias("day"), F.explode(names).alias("user_name"))
    during = (F.col("first_failure") <= F.col("timestamp")) & (F.col("resolved_at").isNull() | (F.col("timestamp") < F.col("resolved_at")))
    return (
        seen.join(failing, ["workstation", "day"]).filter(during)
        .groupBy("id", "user_name", "workstation", "mount_point", "first_failure")
        .agg(F.count("*").alias("sightings"), F.min("timestamp").alias("first_sighting"), F.max("timestamp").alias("last_sighting"))
    )


def monitoring_gaps(probes: DataFrame, inventory: DataFrame, max_gap: dt.timedelta = dt.timedelta(hours=2)) -> DataFrame:
    """Spans over ``max_gap`` in which a configured host was not pinged, so that silence is not taken for health.

    Spans count from the first to the last pass of any host. A host never pinged has one row for all that time.
    """
    pings = probes.filter(F.col("probe") == "ping").select("workstation", "cycle_ts").distinct()
    first, last = pings.agg(F.min("cycle_ts"), F.max("cycle_ts")).first()
    hosts = inventory.select(F.col("host").alias("workstation")).distinct()
    if first is None:
        return hosts.limit(0).select("workstation", *(ts_lit(dt.datetime.min).alias(name) for name in ("gap_start", "gap_end")), F.lit(True).alias("never_probed"))
    probed = pings.join(hosts, "workstation", "left_semi")
    ends = probed.select("workstation").distinct().select("workstation", F.explode(F.array(ts_lit(first), ts_lit(last))).alias("cycle_ts"))
    before = F.lag("cycle_ts").over(Window.partitionBy("workstation").orderBy("cycle_ts"))
    gaps = probed.unionByName(ends).select("workstation", before.alias("gap_start"), F.col("cycle_ts").alias("gap_end"), F.lit(False).alias("never_probed"))
    never = hosts.join(probed, "workstation", "left_anti").select("workstation", ts_lit(first).alias("gap_start"), ts_lit(last).alias("gap_end"), F.lit(True).alias("never_probed"))
    return gaps.filter(F.col("gap_end") - F.col("gap_start") > F.lit(max_gap)).unionByName(never)


def remount_failure_reasons(probes: DataFrame, inventory: DataFrame, nested: DataFrame) -> DataFrame:
    """Why planned remounts failed, counted per host, mount and reason: what the last remount command of the pass said."""
    keys = [*PASS, "mount_point"]
    failed = PassEvaluation(probes, inventory, nested).remounts.filter(~F.col("remounted")).select(*keys)
    tried = probes.filter(F.col("probe") == "remount").groupBy(*keys).agg(F.max(F.struct("seq", "exit_code", "stderr")).alias("last"))
    said = F.nullif(strip_ws(F.col("last.stderr")), F.lit(""))
    code = F.coalesce(F.col("last.exit_code"), F.lit(-1)).cast("string")
    reason = (
        F.when(F.col("last").isNull(), "Not attempted").when(F.col("last.exit_code") == 0, "Not listed after remount")
        .otherwise(F.coalesce(said, F.concat(F.lit("Exit code "), code)))
    )
    return failed.join(tried, keys, "left").groupBy("workstation", "mount_point", reason.alias("reason")).agg(
        F.count("*").alias("failures"), F.min("cycle_ts").alias("first_at"), F.max("cycle_ts").alias("last_at"))


def software_outages(software: DataFrame, checks: DataFrame, as_of) -> DataFrame:
    """Runs of failed package checks, and how many of these fell in a failure of the package's mount.

    Per host, mount and package, in ``(timestamp, id)`` order: a check that is not accessible, or has no
    result, opens an outage or extends the open one; an accessible one ends it. With no
    ``mount_failed_checks`` the mount worked throughout, and the package itself is at fault.
    """
    mount = ["workstation", "mount_point"]
    keys = [*mount, "software_name"]
    known = software.filter(F.col("timestamp") <= ts_lit(as_of)).select("id", "timestamp", *keys, F.coalesce("is_accessible", F.lit(False)).alias("works"))
    now = ts_lit(as_of)
    failing = failure_episodes(checks, as_of).select(
        *mount, "first_failure", "resolved_at", _days(F.col("first_failure"), F.coalesce("resolved_at", now)), F.lit(True).alias("mount_failed"))
    facts = numbered_runs(known, keys, F.col("works")).withColumn("day", F.to_date("timestamp")).alias("fact")
    during = (F.col("first_failure") <= F.col("timestamp")) & (F.col("resolved_at").isNull() | (F.col("timestamp") < F.col("resolved_at")))
    same = [F.col(f"fact.{name}") == F.col(f"failing.{name}") for name in (*mount, "day")]
    placed = facts.join(failing.alias("failing"), [*same, during, ~F.col("works")], "left").select("fact.*", "mount_failed")
    failed = ~F.col("works")
    found = placed.groupBy(*keys, "_grp").agg(
        F.min(F.when(failed, F.struct("timestamp", "id"))).alias("first"), F.max(F.when(failed, F.col("timestamp"))).alias("last_failed_at"),
        F.max(F.when(F.col("works"), F.col("timestamp"))).alias("ended_at"), F.count_if(failed).alias("failed_checks"),
        F.count("mount_failed").alias("mount_failed_checks"))
    return found.filter(F.col("first").isNotNull()).select(
        "first.id", *keys, F.col("first.timestamp").alias("started_at"), "last_failed_at", "ended_at", "failed_checks", "mount_failed_checks")


def flapping_mounts(checks: DataFrame, as_of, window: dt.timedelta = dt.timedelta(hours=24), min_episodes: int = 2) -> DataFrame:
    """Mounts that failed at least ``min_episodes`` times within some span of length ``window``.

    ``peak_episodes`` is the most failures that began in one such span and ``peak_start`` when the first such span began.
    """
    mount, at = ["workstation", "mount_point"], F.unix_micros(F.col("first_failure").cast("timestamp"))
    ahead = Window.partitionBy(*mount).orderBy("at").rangeBetween(0, window // dt.timedelta(microseconds=1) - 1)
    begun = failure_episodes(checks, as_of).select(*mount, "first_failure", at.alias("at")).withColumn("near", F.count("*").over(ahead))
    peak = F.max(F.struct("near", (-F.col("at")).alias("earliest"), "first_failure"))
    return begun.groupBy(*mount).agg(F.count("*").alias("episodes"), peak.alias("peak")).filter(F.col("peak.near") >= min_episodes).select(
        *mount, "episodes", F.col("peak.near").alias("peak_episodes"), F.col("peak.first_failure").alias("peak_start"))


def inventory_drift(probes: DataFrame, inventory: DataFrame, nested: DataFrame) -> DataFrame:
    """Mounts that a host lists but its configuration lacks, and mounts configured but never listed.

    Hosts without a successful listing have no ``never_listed`` mounts, nor has a host that lists the parent of a nested mount.
    ``configured_hosts`` counts the hosts that are configured to have the mount, which tells shared storage from local disks.
    """
    pair = ["workstation", "mount_point"]
    names = F.array_distinct(F.transform(listed_mounts(F.col("stdout")), lambda row: row["mount_point"]))
    listings = probes.filter(F.col("probe") == "mount_list").select("workstation", "cycle_ts", names.alias("names"), *outcome_columns()).filter("success")
    listed = listings.select("workstation", "cycle_ts", F.explode("names").alias("mount_point")).groupBy(*pair).agg(
        F.count("*").alias("listings"), F.max("cycle_ts").alias("last_listed"))
    configured = inventory.select(F.col("host").alias("workstation"), F.explode("mounts").alias("mount_point")).filter("mount_point is not null").distinct()
    covered = listed.join(nested.select(F.col("parent").alias("mount_point"), "child"), "mount_point").select("workstation", F.col("child").alias("mount_point"))
    never = configured.join(listings.select("workstation").distinct(), "workstation", "left_semi").join(listed, pair, "left_anti").join(covered, pair, "left_anti")
    found = listed.join(configured, pair, "left_anti").select(*pair, F.lit("not_configured").alias("kind"), "listings", "last_listed").unionByName(
        never.select(*pair, F.lit("never_listed").alias("kind"), F.lit(0).cast("long").alias("listings"), F.lit(None).cast("timestamp_ntz").alias("last_listed")))
    spread = configured.groupBy("mount_point").agg(F.count("*").alias("configured_hosts"))
    return found.join(spread, "mount_point", "left").select(
        *pair, "kind", "listings", "last_listed", F.coalesce("configured_hosts", F.lit(0).cast("long")).alias("configured_hosts"))
