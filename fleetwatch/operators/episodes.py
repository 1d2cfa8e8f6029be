"""Episode state: mount failure episodes, host outages, host connectivity
and the per-host snapshot, derived from ordered facts.

The stored system maintains these with row triggers, one row at a time.
Here they are batch folds.  Both folds have the same shape: per key, rows in
``(timestamp, id)`` order, where one kind of row ends the current run (a
``mounted`` check ends a failure episode, a good contact ends an outage).
Numbering each row by how many run-ending rows precede it puts every
episode, and the row that resolves it, into one group, so the fold becomes
one windowed count and one aggregation.

Both are computed in two levels, per key and day and then across days, so a
single host or mount holding a large share of all rows is still spread over
many tasks. Most rows are good ones that follow another good one. They are
dropped on the first level, so the second sees little more than the episodes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.columns import micros_between, ts_lit


def _zero() -> Column:
    return F.lit(0).cast("long")


def numbered_runs(df: DataFrame, keys: list[str], ends_run: Column, split: str = "hour") -> DataFrame:
    """Add ``_grp``: per key, the number of rows before this one, in
    ``(timestamp, id)`` order, for which ``ends_run`` is true.

    Rows are first counted per key and ``split`` bucket, then a running
    total over the (few) buckets of a key gives each bucket its offset, and
    a window inside each key and bucket adds the local count.
    """
    marked = df.withColumn("_bucket", F.date_trunc(split, F.col("timestamp"))).withColumn(
        "_end", F.coalesce(ends_run, F.lit(False)).cast("long")
    )
    per_bucket = marked.groupBy(*keys, "_bucket").agg(F.sum("_end").alias("_n"))
    across = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(across), _zero()).alias("_before"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy("timestamp", "id").rowsBetween(Window.unboundedPreceding, -1)
    local = marked.withColumn("_local", F.coalesce(F.sum("_end").over(inside), _zero()))
    return local.join(offsets, [*keys, "_bucket"]).withColumn("_grp", F.col("_before") + F.col("_local")).drop(
        "_bucket", "_before", "_local", "_end"
    )


def _failing(status: Column) -> Column:
    return ~status.isin("mounted", "newly_mounted")


def folded_runs(rows: DataFrame, keys: list[str], first: Column, last: Column, n: Column, seeds: DataFrame | None, split: str) -> DataFrame:
    """Fold rows with the flag ``_end`` into runs, per key in ``(timestamp, id)`` order: ``(*keys, _first, _last, _n, _res)``.

    A run goes on until a row with ``_end``, whose time is ``_res``; it has the least ``first``, the greatest ``last`` and the
    sum of ``n``. ``seeds`` has the same columns for runs that began before all rows. Runs without ``first`` are left out.
    """
    order = Window.partitionBy(*keys, "_bucket").orderBy("timestamp", "id")
    placed = rows.dropna(subset=keys).withColumn("_bucket", F.date_trunc(split, "timestamp")).select(
        "*", F.coalesce(F.sum(F.col("_end").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, -1)), _zero()).alias("_local"),
        F.lag("_end", 1, False).over(order).alias("_ended"))
    # a row that ends nothing within its bucket only matters as the first one, which may end a run of an earlier bucket
    parts = placed.where(~(F.col("_end") & F.col("_ended"))).groupBy(*keys, "_bucket", "_local").agg(
        F.min(first).alias("_first"), F.max(last).alias("_last"), F.sum(n).alias("_n"), F.max(F.when(F.col("_end"), F.col("timestamp"))).alias("_res"))
    if seeds is not None:
        parts = parts.unionByName(seeds, allowMissingColumns=True)  # without a bucket they come first
    across = Window.partitionBy(*keys).orderBy("_bucket", "_local").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("_grp", F.count("_res").over(across)).groupBy(*keys, "_grp").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_n").alias("_n"), F.max("_res").alias("_res")
    ).where("_first is not null").drop("_grp")


def failure_episodes(checks: DataFrame, as_of, seeds: DataFrame | None = None, split: str = "day") -> DataFrame:
    """Fold mount checks up to ``as_of`` into failure episodes.

    Per host and mount, in ``(timestamp, id)`` order: any status other than
    exactly ``mounted`` or ``newly_mounted`` opens an episode or extends the
    open one; ``mounted`` resolves it; ``newly_mounted`` changes nothing.
    An episode takes the id of the check that opened it.

    ``seeds`` are episodes open before the first check, at most one per
    host and mount; each continues with its id, first failure and count.
    """
    keys = ["workstation", "mount_point"]
    facts = checks.filter(F.col("timestamp") <= ts_lit(as_of)).select("id", "timestamp", *keys, "status")
    fail = _failing(F.col("status"))
    if seeds is not None:
        seeds = seeds.select(
            *keys,
            F.struct(F.lit(0).alias("src"), F.col("first_failure").alias("ts"), F.col("id").alias("id")).alias("_first"),
            F.struct(F.lit(0).alias("src"), F.col("last_failure").alias("ts")).alias("_last"),
            F.coalesce(F.col("failure_count"), _zero()).alias("_n"),
        )
    runs = folded_runs(
        facts.withColumn("_end", F.coalesce(F.col("status") == "mounted", F.lit(False))),
        keys,
        F.when(fail, F.struct(F.lit(1).alias("src"), F.col("timestamp").alias("ts"), F.col("id").alias("id"))),
        F.when(fail, F.struct(F.lit(1).alias("src"), F.col("timestamp").alias("ts"))),
        fail.cast("long"),
        seeds,
        split,
    )
    return runs.select(
        F.col("_first.id").alias("id"),
        *keys,
        F.col("_first.ts").alias("first_failure"),
        F.col("_last.ts").alias("last_failure"),
        F.col("_n").alias("failure_count"),
        F.col("_res").isNotNull().alias("resolved"),
        F.col("_res").alias("resolved_at"),
    )


def _split_open(stored: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Per key, the open row (resolved exactly false) with the greatest id is
    the state to continue; every other stored row passes through."""
    open_rows = stored.filter(F.col("resolved") == F.lit(False))
    newest = open_rows.groupBy(*keys).agg(F.max("id").alias("id"))
    seeds = open_rows.join(newest, [*keys, "id"], "left_semi")
    rest = stored.join(seeds.select("id"), "id", "left_anti")
    return seeds, rest


def episode_state_merge(stored: DataFrame, checks: DataFrame, as_of, split: str = "day") -> DataFrame:
    """Continue stored episodes with the checks up to ``as_of``.  Stored
    rows other than each key's newest open one pass through unchanged."""
    keys = ["workstation", "mount_point"]
    seeds, rest = _split_open(stored, keys)
    folded = failure_episodes(checks, as_of, seeds=seeds, split=split)
    return rest.select(*folded.columns).unionByName(folded)


def connectivity_episodes(observations: DataFrame, as_of, seeds: DataFrame | None = None, split: str = "day") -> DataFrame:
    """Fold contact attempts up to ``as_of`` into outages per host.

    A failed contact (issue_type set) opens an outage or overwrites the open
    one's timestamp, type and message; a good contact (no issue, online)
    resolves it, and its duration runs from the last sighting.  Other rows
    change nothing.  ``seeds`` are outages open before the first row.
    """
    keys = ["workstation"]
    facts = observations.filter(F.col("timestamp") <= ts_lit(as_of)).select(
        "id", "timestamp", "workstation", "issue_type", "error_message", "is_online"
    )
    good = F.col("issue_type").isNull() & (F.col("is_online") == F.lit(True))
    failed = F.col("issue_type").isNotNull()
    if seeds is not None:
        seeds = seeds.select(
            *keys,
            F.struct(F.lit(0).alias("src"), F.col("timestamp").alias("ts"), F.col("id").alias("id"),
                     F.col("first_seen").alias("first_seen")).alias("_first"),
            F.struct(F.lit(0).alias("src"), F.col("timestamp").alias("ts"), F.col("id").alias("id"),
                     F.col("issue_type").alias("issue_type"), F.col("error_message").alias("error_message")).alias("_last"),
        )
    runs = folded_runs(
        facts.withColumn("_end", F.coalesce(good, F.lit(False))),
        keys,
        F.when(failed, F.struct(F.lit(1).alias("src"), F.col("timestamp").alias("ts"), F.col("id").alias("id"),
                                F.col("timestamp").alias("first_seen"))),
        F.when(failed, F.struct(F.lit(1).alias("src"), F.col("timestamp").alias("ts"), F.col("id").alias("id"),
                                F.col("issue_type").alias("issue_type"), F.col("error_message").alias("error_message"))),
        failed.cast("long"),
        seeds,
        split,
    )
    return runs.select(
        F.col("_first.id").alias("id"),
        F.col("_last.ts").alias("timestamp"),
        F.col("_first.first_seen").alias("first_seen"),
        "workstation",
        F.col("_last.issue_type").alias("issue_type"),
        F.col("_last.error_message").alias("error_message"),
        F.col("_res").isNotNull().alias("resolved"),
        F.col("_res").alias("resolved_at"),
        (micros_between(F.col("_res"), F.col("_last.ts")).cast("double") / F.lit(60_000_000.0)).alias("duration_minutes"),
    )


def outage_state_merge(stored: DataFrame, observations: DataFrame, as_of, split: str = "day") -> DataFrame:
    """Continue stored outages with observations up to ``as_of``."""
    seeds, rest = _split_open(stored, ["workstation"])
    folded = connectivity_episodes(observations, as_of, seeds=seeds, split=split)
    return rest.select(*folded.columns).unionByName(folded)


def _latest_contact(observations: DataFrame, as_of) -> DataFrame:
    """Per host: the latest observation by (timestamp, id) and the time of
    the latest failed contact."""
    return (
        observations.filter(F.col("timestamp") <= ts_lit(as_of))
        .groupBy("workstation")
        .agg(
            F.max(
                F.struct(
                    "timestamp", "id", "issue_type", "is_online", "active_users", "user_list", "mount_status", "checked_by"
                )
            ).alias("_l"),
            F.max(F.when(F.col("issue_type").isNotNull(), F.col("timestamp"))).alias("last_connectivity_issue"),
        )
        .select(
            "workstation",
            F.when(F.col("_l.issue_type").isNotNull(), F.col("_l.issue_type"))
            .when(F.col("_l.is_online") == F.lit(True), F.lit("connected"))
            .otherwise(F.lit("unknown"))
            .alias("connectivity_status"),
            "last_connectivity_issue",
            "_l",
        )
    )


def host_connectivity(observations: DataFrame, as_of) -> DataFrame:
    """Per host: connectivity from its latest contact (the issue type, else
    ``connected`` when online, else ``unknown``) and the time of its last
    connectivity problem, which survives recovery."""
    return _latest_contact(observations, as_of).select("workstation", "connectivity_status", "last_connectivity_issue")


def upsert_host_status(
    old: DataFrame,
    observations: DataFrame,
    checks: DataFrame,
    as_of,
    include_check_hosts: bool = False,
) -> DataFrame:
    """Merge observations up to ``as_of`` into the stored host snapshot.

    The latest observation of a host sets its state and ``last_check``;
    hosts without observations keep their row.  The last connectivity
    problem and last successful check are the later of the stored and the
    derived value.  With ``include_check_hosts`` a host seen only in checks
    also gets a row.
    """
    from fleetwatch.operators.reports import last_successful_check

    new = _latest_contact(observations, as_of).select(
        "workstation",
        F.col("_l.is_online").alias("n_is_online"),
        F.col("connectivity_status").alias("n_conn"),
        F.col("_l.timestamp").alias("n_last_check"),
        F.col("last_connectivity_issue").alias("n_lci"),
        F.col("_l.active_users").alias("n_users"),
        F.col("_l.user_list").alias("n_user_list"),
        F.col("_l.mount_status").alias("n_mount_status"),
        F.col("_l.checked_by").alias("n_checked_by"),
        F.lit(True).alias("_seen"),
    )
    success = last_successful_check(checks, as_of).withColumnRenamed("last_successful_check", "n_lsc")
    hosts = old.join(new, "workstation", "full")
    if include_check_hosts:
        seen_in_checks = checks.filter(F.col("timestamp") <= ts_lit(as_of)).select("workstation").distinct()
        hosts = hosts.join(seen_in_checks, "workstation", "full")
    hosts = hosts.join(success, "workstation", "left")
    seen = F.col("_seen") == F.lit(True)

    def pick(new_col: str, old_col: str) -> Column:
        return F.when(seen, F.col(new_col)).otherwise(F.col(old_col))

    return hosts.select(
        "workstation",
        pick("n_is_online", "is_online").alias("is_online"),
        F.coalesce(pick("n_conn", "connectivity_status"), F.lit("unknown")).alias("connectivity_status"),
        pick("n_last_check", "last_check").alias("last_check"),
        F.greatest(F.col("last_connectivity_issue"), F.col("n_lci")).alias("last_connectivity_issue"),
        pick("n_users", "active_users").alias("active_users"),
        pick("n_user_list", "user_list").alias("user_list"),
        pick("n_mount_status", "mount_status").alias("mount_status"),
        pick("n_checked_by", "checked_by").alias("checked_by"),
        F.greatest(F.col("last_successful_check"), F.col("n_lsc")).alias("last_successful_check"),
    )


def dedupe_alerts(checks: DataFrame, muted: DataFrame, as_of, already_emitted: DataFrame | None = None) -> DataFrame:
    """One alert per failure episode of an unmuted host, keyed by host,
    mount and first failure, at the time of the opening check.  Keys in
    ``already_emitted`` (from earlier runs) are not emitted again."""
    keys = ["workstation", "mount_point", "first_failure"]
    alerts = (
        failure_episodes(checks, as_of)
        .join(muted.select("workstation").distinct(), "workstation", "left_anti")
        .select(*keys, F.col("first_failure").alias("alert_at"))
        .dropDuplicates(keys)
    )
    if already_emitted is not None:
        alerts = alerts.join(already_emitted.select(*keys), keys, "left_anti")
    return alerts


def suppress_transients(checks: DataFrame, as_of, grace: dt.timedelta) -> DataFrame:
    """Episodes that are still open ``grace`` after they began (or ended
    strictly later); shorter ones are treated as transient and not alerted."""
    if grace is None:
        raise ValueError("grace is required")
    return lasting_episodes(failure_episodes(checks, as_of), as_of, grace)


def lasting_episodes(found: DataFrame, as_of, grace: dt.timedelta) -> DataFrame:
    """The episodes that lasted longer than ``grace`` by ``as_of``, with the time ``alert_at`` when that was so."""
    micros = int(grace / dt.timedelta(microseconds=1))
    return (
        found.withColumn("alert_at", F.timestamp_add("MICROSECOND", F.lit(micros), F.col("first_failure")))
        .filter(
            (F.col("alert_at") <= ts_lit(as_of))
            & (~F.col("resolved") | (F.col("resolved_at") > F.col("alert_at")))
        )
        .select("id", "workstation", "mount_point", "first_failure", "alert_at")
    )
