"""Evaluation of monitoring passes from normalised probes.

A pass is one host in one monitor cycle, ``(cycle_ts, workstation)``, that has a ping capture; it is
online when its latest ping exited 0. From the listings of a pass the expected mounts are reconciled,
nested mounts resolved, remounts planned and judged, required software checked, and the pass's
issues, report, summary and alert rows derived.

All captures of a pass meet in one row (``captures_by_pass``), so the captures are read and shuffled
once, whatever is asked of them. That row is bounded by the commands one monitor runs on one host in
one cycle, and a host probed far more often than the rest still spreads over its many cycles. What a
host should have (``host_plans``) joins by host name; the rest is array functions within the row.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.text import listing_issue_columns, listing_rule
from fleetwatch.operators.probes import listed_mounts, outcome_columns, user_columns
from fleetwatch.session import checkpoint_root

PASS = ["cycle_ts", "workstation"]

ISSUE_FIELDS = ("type", "severity", "description", "mount_point", "software", "raw_error")

ISSUE_ARRAY = f"array<struct<{','.join(f'{name}:string' for name in ISSUE_FIELDS)}>>"


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once and checkpointed to the session's shared
    checkpoint folder, for a table that several outputs read."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _null_string() -> Column:
    return F.lit(None).cast("string")


def _first_where(rows: Column, field: str, key: Column, wanted: str) -> Column:
    """``wanted`` of the first struct in ``rows`` whose ``field`` is ``key``, else null."""
    return F.get(rows[wanted], (F.array_position(rows[field], key) - 1).cast("int"))


def capture_ids() -> Column:
    """The sorted ids of the captures in a group; a pass with the same ones has the same evaluation."""
    return F.sort_array(F.collect_set("seq")).alias("seqs")


def captures_by_pass(probes: DataFrame, tracking: bool = True) -> DataFrame:
    """One row for each cycle and host with what all its captures say.

    Every aggregate ignores repeats, so re-delivered captures may be left in. Arrays are in capture
    order, newest first for remounts and packages.
    """
    kind = F.col("probe")

    def latest(probe: str, *fields: str) -> Column:
        return F.max_by(F.struct(*fields), F.when(kind == probe, F.col("seq"))).alias(probe)

    def every(probe: str, *fields, newest_first: bool = False) -> Column:
        return F.sort_array(F.collect_set(F.when(kind == probe, F.struct("seq", *fields))), asc=not newest_first).alias(probe)

    output = ("exit_code", "stdout", "stderr")
    package = F.when(F.col("mount_point").isNotNull() & F.col("software_name").isNotNull(), F.struct("mount_point", "software_name"))
    # collecting before the shuffle would only sort the rows once more
    grouped = probes.repartition(*PASS).groupBy(*PASS).agg(
        latest("ping", "exit_code", "timestamp", "stderr", "monitored_by"),
        latest("who", "exit_code", "stdout", "timed_out"),
        every("mount_list", "timestamp", "monitored_by", *output),
        every("mount_recheck", "mount_point", *output, newest_first=True),
        every("software", package.alias("package"), F.col("stdout").contains("1").alias("ok"), newest_first=True),
        F.collect_set(F.when((kind == "remount") & (F.col("exit_code") == 0), F.col("mount_point"))).alias("remounted"),
        capture_ids(), F.max("timestamp").alias("last_capture"),
    )

    def listing(row: Column) -> Column:
        kept = [row[name].alias(name) for name in ("seq", "timestamp", "monitored_by")]
        return F.struct(*kept, *outcome_columns(row.getField), listed_mounts(row["stdout"]).alias("listed"))

    def explained(row: Column) -> Column:
        error = row["error_message"]
        issue = F.when(~row["success"], F.struct(*listing_issue_columns(error, listing_rule(error))))
        return row.withField("issue", issue)

    def relisting(row: Column) -> Column:
        device = _first_where(listed_mounts(row["stdout"]), "mount_point", row["mount_point"], "device")
        return F.struct(row["mount_point"].alias("mount_point"), F.when(outcome_columns(row.getField)[0], device).alias("device"))

    return grouped.select(
        *PASS, "ping", F.struct(*user_columns(tracking, field=F.col("who").getField)).alias("who"),
        F.transform(F.transform("mount_list", listing), explained).alias("listings"),
        F.filter(F.transform("mount_recheck", relisting), lambda row: row["device"].isNotNull()).alias("relisted"),
        F.col("software").alias("packages"), "remounted", "seqs", "last_capture",
    )


def host_plans(inventory: DataFrame, nested: DataFrame | None = None, spec: DataFrame | None = None) -> DataFrame:
    """What each configured host should have: its distinct mounts in configured order, each with the
    mounts it may be nested in and the packages it must hold.

    Packages carry their place in the specification: first the row of their mount, then their own in its list.
    """
    rows = inventory.select("host", "host_pos", F.posexplode_outer("mounts").alias("mount_pos", "mount_point"))
    expected = rows.groupBy("host", "mount_point").agg(F.min("mount_pos").alias("mount_pos"), F.min("host_pos").alias("host_pos"))
    parents = F.lit(None).cast("array<string>").alias("parents")
    packages = F.lit(None).cast("array<struct<spec_pos:bigint,pkg_pos:int,software_name:string>>").alias("packages")
    if nested is not None:
        expected = expected.join(nested.groupBy(F.col("child").alias("mount_point")).agg(F.collect_set("parent").alias("parents")), "mount_point", "left")
        parents = F.col("parents")
    if spec is not None:
        listed = spec.select(F.monotonically_increasing_id().alias("spec_pos"), "mount", "software").select(
            "spec_pos", F.col("mount").alias("mount_point"), F.posexplode("software").alias("pkg_pos", "software_name"))
        first = listed.groupBy("mount_point", "software_name").agg(F.min(F.struct("spec_pos", "pkg_pos")).alias("at"))
        by_mount = first.groupBy("mount_point").agg(F.sort_array(F.collect_list(F.struct("at.spec_pos", "at.pkg_pos", "software_name"))).alias("packages"))
        expected = expected.join(by_mount, "mount_point", "left")
        packages = F.col("packages")
    mount = F.when(F.col("mount_pos").isNotNull(), F.struct("mount_pos", "mount_point", parents, packages))
    return expected.groupBy(F.col("host").alias("workstation")).agg(
        F.min("host_pos").alias("host_pos"), F.sort_array(F.collect_list(mount)).alias("expected"))


class PassEvaluation:
    """The evaluation of every pass in ``probes`` (normalised captures, repeats allowed).

    ``evaluated`` holds one row for each pass; the other tables are read off it. With ``materialize``
    it is cached (memory, spilling to disk) until ``release``, for runs that write several outputs; a
    lost executor's part is computed again from the captures. ``evaluated`` may be set to rows that were stored earlier.
    """

    def __init__(
        self,
        probes: DataFrame,
        inventory: DataFrame,
        nested: DataFrame | None = None,
        spec: DataFrame | None = None,
        attempt_fix: bool = True,
        tracking: bool = True,
        materialize: bool = False,
    ):
        self.probes = probes
        self.plans = host_plans(inventory, nested, spec)
        self.attempt_fix = attempt_fix
        self.tracking = tracking
        self.materialize = materialize

    @cached_property
    def evaluated(self) -> DataFrame:
        """Per cycle and host: contact, users, and arrays of its mounts, packages and issues."""
        online = F.coalesce(F.col("ping.exit_code") == 0, F.lit(False))
        latest = F.get("listings", F.size("listings") - 1)
        rows = (
            captures_by_pass(self.probes, self.tracking)
            .join(self.plans, "workstation", "left")
            .select(*PASS, "seqs", "last_capture", F.col("ping").isNotNull().alias("probed"), "ping", "host_pos", online.alias("online"), F.coalesce("who.users", F.lit(0).cast("long")).alias("users"),
                    F.col("who.user_list").alias("user_list"), latest.alias("latest"), "listings", "expected", "packages", "remounted", "relisted")
            .withColumn("mounts", self._mounts())
            .withColumn("software", _software())
            .withColumn("issues", _issues())
            .drop("expected", "packages", "remounted", "relisted", "listings")
            .withColumn("latest", F.struct("latest.seq", "latest.timestamp"))
        )
        return rows.persist(StorageLevel.MEMORY_AND_DISK) if self.materialize else rows

    def release(self) -> None:
        """Drop the cached evaluation once the outputs are written."""
        if self.materialize:
            self.evaluated.unpersist()

    def _mounts(self) -> Column:
        """Each expected mount in each successful listing of the pass, and how its remount ended.

        ``listed_as`` is the device it is listed with, null if it isn't listed; ``device`` is the one after a remount that worked.
        """
        may_fix = F.lit(bool(self.attempt_fix)) & (F.col("users") == 0)

        def seen(listing: Column, mount: Column) -> Column:
            return F.struct(
                listing["seq"].alias("seq"), listing["timestamp"].alias("timestamp"), listing["monitored_by"].alias("monitored_by"),
                mount["mount_pos"].alias("mount_pos"), mount["mount_point"].alias("mount_point"),
                _first_where(listing["listed"], "mount_point", mount["mount_point"], "device").alias("listed_as"),
                F.coalesce(F.arrays_overlap(mount["parents"], listing["listed"]["mount_point"]), F.lit(False)).alias("nested"))

        def judged(mount: Column) -> Column:
            missing = mount["listed_as"].isNull() & ~mount["nested"]
            tried = missing & may_fix & F.array_contains("remounted", mount["mount_point"])
            device = F.when(tried, _first_where(F.col("relisted"), "mount_point", mount["mount_point"], "device"))
            fields = ("seq", "timestamp", "monitored_by", "mount_pos", "mount_point", "listed_as", "nested")
            return F.struct(*[mount[name].alias(name) for name in fields], missing.alias("missing"), device.alias("device"))

        good = F.filter("listings", lambda listing: listing["success"])
        return F.transform(F.flatten(F.transform(good, lambda listing: F.transform("expected", lambda mount: seen(listing, mount)))), judged)

    # -- mounts ----------------------------------------------------------
    @cached_property
    def mounts(self) -> DataFrame:
        """``_mounts`` as rows."""
        return self.evaluated.select(*PASS, "users", F.inline("mounts"))

    def _states(self, state: Column, device: Column) -> DataFrame:
        return self.mounts.select("seq", *PASS, "mount_pos", "mount_point", state.alias("state"), device.alias("device"), F.lit("nfs").alias("filesystem"))

    @cached_property
    def reconciled(self) -> DataFrame:
        return self._states(F.when(F.col("listed_as").isNull(), "not_mounted").otherwise("mounted"), F.coalesce("listed_as", F.lit("")))

    @cached_property
    def resolved(self) -> DataFrame:
        state = F.when(F.col("nested"), "nested_mount").when(F.col("missing"), "not_mounted").otherwise("mounted")
        return self._states(state, F.when(F.col("nested"), "").otherwise(F.coalesce("listed_as", F.lit(""))))

    @cached_property
    def candidates(self) -> DataFrame:
        remount = F.lit(bool(self.attempt_fix)) & (F.col("users") == 0)
        return self.mounts.filter("missing").select(
            "seq", *PASS, "mount_point", "users",
            F.when(remount, F.lit("remount")).otherwise(F.lit("skip")).alias("action"),
            F.when(remount, _null_string()).when(F.col("users") > 0, F.lit("users active")).otherwise(F.lit("fixing disabled")).alias("reason"),
        )

    @cached_property
    def remounts(self) -> DataFrame:
        worked = F.col("device").isNotNull()
        return self.mounts.filter(F.col("missing") & (F.col("users") == 0) & F.lit(bool(self.attempt_fix))).select(
            "seq", *PASS, "mount_point",
            worked.alias("remounted"),
            F.when(worked, F.lit("remounted")).otherwise(F.lit("not_mounted")).alias("state"),
            F.coalesce("device", F.lit("")).alias("device"),
        )

    # -- software and issues ---------------------------------------------
    @cached_property
    def software(self) -> DataFrame:
        return self.evaluated.select(*PASS, F.inline("software")).select(
            *PASS, "mount_point", "software_name", F.concat("mount_point", F.lit("/"), "software_name").alias("software_path"), "is_accessible")

    @cached_property
    def issues(self) -> DataFrame:
        """Issues of all listed passes, online or not."""
        return self.evaluated.select(*PASS, F.inline("issues"))

    # -- per pass and per cycle ----------------------------------------
    @cached_property
    def passes(self) -> DataFrame:
        """Every probed pass and whether the host answered its latest ping."""
        return self.evaluated.filter("probed").select(*PASS, "online")

    @cached_property
    def reports(self) -> DataFrame:
        latest = F.filter("mounts", lambda mount: mount["seq"] == F.col("latest.seq"))

        def state(mount: Column) -> Column:
            fixed = F.when(mount["device"].isNotNull(), "remounted").when(mount["missing"], "not_mounted")
            return F.when(mount["nested"], "nested_mount").otherwise(F.coalesce(fixed, F.lit("mounted")))

        mounts = F.map_from_entries(F.transform(latest, lambda mount: F.struct(mount["mount_point"], state(mount))))
        last_first = F.reverse("software")
        names = F.array_distinct("software.software_name")
        software = F.map_from_arrays(names, F.transform(names, lambda name: _first_where(last_first, "software_name", name, "is_accessible")))

        def when_online(value: Column, empty: Column) -> Column:
            return F.when(F.col("online"), F.coalesce(value, empty)).otherwise(empty)

        return self.evaluated.filter("probed").select(
            *PASS, "online",
            when_online(F.col("users"), F.lit(0).cast("long")).alias("users"),
            F.when(F.col("online"), F.col("user_list")).alias("user_list"),
            when_online(mounts, F.create_map().cast("map<string,string>")).alias("mounts"),
            when_online(software, F.create_map().cast("map<string,boolean>")).alias("software"),
            when_online(F.col("issues"), F.array().cast(ISSUE_ARRAY)).alias("issues"),
        )

    @cached_property
    def summary(self) -> DataFrame:
        return self.evaluated.filter("probed").groupBy("cycle_ts").agg(
            F.count(F.lit(1)).alias("total_hosts"),
            F.count_if("online").alias("online_hosts"),
            F.count_if(~F.col("online")).alias("offline_hosts"),
            F.count_if(F.col("online") & (F.size("issues") > 0)).alias("hosts_with_issues"),
        )

    @cached_property
    def critical(self) -> DataFrame:
        failures = F.size(F.filter("issues", lambda issue: (issue["type"] == "mount_failure") & (issue["severity"] == "critical")))
        rows = self.evaluated.filter("probed").select(
            *PASS, "host_pos", (~F.col("online")).alias("offline"), F.when(F.col("online"), failures).otherwise(0).cast("long").alias("mount_failures"))
        return rows.filter(F.col("offline") | (F.col("mount_failures") > 0))


def _software() -> Column:
    """The packages required on the expected mounts, in the order of the specification, with the latest result of each.

    Only online passes whose latest listing worked, or failed for its mounts, are checked.
    """
    listing = F.col("latest")
    checked = F.col("online") & (listing["success"] | (listing["issue"]["issue_type"] == "mount_failure"))

    def result(mount: Column, package: Column) -> Column:
        ok = _first_where(F.col("packages"), "package", F.struct(mount["mount_point"].alias("mount_point"), package["software_name"].alias("software_name")), "ok")
        return F.struct(package["spec_pos"].alias("spec_pos"), package["pkg_pos"].alias("pkg_pos"), mount["mount_point"].alias("mount_point"),
                        package["software_name"].alias("software_name"), F.coalesce(ok, F.lit(False)).alias("is_accessible"))

    stocked = F.filter("expected", lambda mount: mount["packages"].isNotNull())
    results = F.flatten(F.transform(stocked, lambda mount: F.transform(mount["packages"], lambda package: result(mount, package))))
    return F.when(checked, F.sort_array(results))


def _issues() -> Column:
    """The issues of a pass in order: failed listings, then missing mounts as configured, then packages as specified."""

    def issue(type_: Column, severity: Column, description: Column, mount_point=None, software=None, raw_error=None) -> Column:
        values = (type_, severity, description, mount_point, software, raw_error)
        return F.struct(*[(_null_string() if value is None else value).alias(name) for name, value in zip(ISSUE_FIELDS, values)])

    failed = F.filter("listings", lambda listing: listing["issue"]["severity"] != "info")
    errors = F.transform(failed, lambda listing: issue(
        listing["issue"]["issue_type"], listing["issue"]["severity"], listing["issue"]["description"], raw_error=listing["error_message"]))
    missing = F.sort_array(F.transform(F.filter("mounts", lambda mount: mount["missing"]), lambda mount: F.struct(
        mount["mount_pos"].alias("mount_pos"), mount["seq"].alias("seq"), mount["mount_point"].alias("mount_point"))))
    mounts = F.transform(missing, lambda mount: issue(
        F.lit("mount_failure"), F.lit("critical"), F.concat(F.lit("Mount point "), mount["mount_point"], F.lit(" is not mounted")), mount["mount_point"]))
    packages = F.transform(F.filter("software", lambda package: ~package["is_accessible"]), lambda package: issue(
        F.lit("software_missing"), F.lit("warning"),
        F.concat(F.lit("Software "), package["software_name"], F.lit(" not accessible on "), package["mount_point"]),
        package["mount_point"], package["software_name"]))
    none = F.array().cast(ISSUE_ARRAY)
    return F.concat(errors, F.coalesce(mounts, none), F.coalesce(packages, none))


# -- queries over one evaluation --------------------------------------------

def reconcile_mounts(probes: DataFrame, inventory: DataFrame) -> DataFrame:
    """For each successful listing, every distinct expected mount of the
    host: ``mounted`` when the listing shows it (any status), with the
    device of its last line, else ``not_mounted``.  Extra listed mounts are
    ignored; an empty successful listing fails every expected mount."""
    return PassEvaluation(probes, inventory).reconciled


def resolve_nested_mounts(probes: DataFrame, inventory: DataFrame, nested: DataFrame) -> DataFrame:
    """Reconciled mounts where an expected child whose parent is listed in
    the same listing becomes ``nested_mount`` (device empty), even when the
    child is listed too."""
    return PassEvaluation(probes, inventory, nested).resolved


def remount_candidates(probes: DataFrame, inventory: DataFrame, nested: DataFrame, attempt_fix: bool = True) -> DataFrame:
    """Missing mounts as a work list: remount when fixing is on and nobody
    is logged in, otherwise skip with the reason."""
    return PassEvaluation(probes, inventory, nested, attempt_fix=attempt_fix).candidates


def remount_outcomes(probes: DataFrame, inventory: DataFrame, nested: DataFrame, attempt_fix: bool = True) -> DataFrame:
    """Judge each planned remount: it worked when the pass has a remount of
    that mount exiting 0 and a successful re-listing that shows it.  Then
    the mount's state is ``remounted`` and its device comes from the
    re-listing."""
    return PassEvaluation(probes, inventory, nested, attempt_fix=attempt_fix).remounts


def software_checks(probes: DataFrame, inventory: DataFrame, spec: DataFrame) -> DataFrame:
    """One result per required package of each expected mount, for online
    passes whose listing succeeded or failed with a mount failure.  A
    package is accessible when its latest probe printed ``1``."""
    return PassEvaluation(probes, inventory, spec=spec).software


def cycle_issues(probes: DataFrame, inventory: DataFrame, nested: DataFrame, spec: DataFrame) -> DataFrame:
    """Every issue of every listed pass, online or not: non-info listing errors, one
    critical failure per missing mount (even if later remounted) and one
    warning per inaccessible package."""
    return PassEvaluation(probes, inventory, nested, spec).issues


def cycle_reports(probes: DataFrame, inventory: DataFrame, nested: DataFrame, spec: DataFrame, attempt_fix: bool = True) -> DataFrame:
    """One nested report per pass: online flag, users, mount states,
    package accessibility and the ordered issue list.  Offline passes have
    no users, empty maps and no issues."""
    return PassEvaluation(probes, inventory, nested, spec, attempt_fix).reports


def cycle_summary(probes: DataFrame, inventory: DataFrame, nested: DataFrame, spec: DataFrame) -> DataFrame:
    """Per cycle: passes, online and offline hosts, and online hosts with a
    real (non-info) issue.  Offline hosts are never counted as having
    issues, so an all-offline cycle reports 0 there."""
    return PassEvaluation(probes, inventory, nested, spec).summary


def critical_hosts(probes: DataFrame, inventory: DataFrame, nested: DataFrame, spec: DataFrame) -> DataFrame:
    """Passes that must alert: offline, or with a critical mount failure.
    Warnings and info never alert."""
    return PassEvaluation(probes, inventory, nested, spec).critical


def mute_alerts(critical: DataFrame, muted: DataFrame) -> DataFrame:
    """Drop muted hosts (exact names) from the alerting list only."""
    return critical.join(muted.select("workstation").distinct(), "workstation", "left_anti").select(*critical.columns)


def alert_subjects(unmuted: DataFrame, prefix: str = "Alert: ") -> DataFrame:
    """Per cycle with alerting hosts, the subject: offline hosts named in
    inventory order (unknown hosts last, by name), then the number of hosts
    with mount failures, joined by `` | ``."""
    offline = F.col("offline")
    order = F.struct(F.col("host_pos").isNull().alias("a"), F.col("host_pos").alias("b"), F.col("workstation").alias("c"))
    agg = unmuted.groupBy("cycle_ts").agg(
        F.count_if(offline).alias("offline_count"),
        F.count_if(~offline).alias("mount_failure_hosts"),
        F.sort_array(F.collect_list(F.when(offline, order))).alias("_names"),
    )
    names = F.array_join(F.transform("_names", lambda x: x["c"]), ", ")
    part_one = F.when(F.col("offline_count") > 0, F.concat(F.col("offline_count").cast("string"), F.lit(" offline: "), names))
    part_two = F.when(F.col("mount_failure_hosts") > 0, F.concat(F.col("mount_failure_hosts").cast("string"), F.lit(" mount failures")))
    return agg.select(
        "cycle_ts", "offline_count", "mount_failure_hosts",
        F.concat(F.lit(prefix), F.concat_ws(" | ", part_one, part_two)).alias("subject"),
    )


SECTION_LINES = 1 << 32  # line numbers of one section of a host's report


def cycle_report_lines(reports: DataFrame) -> DataFrame:
    """The per-host lines of the alert bodies, one row per line, with the
    keys that place them: hosts by name, then offline, mount failures,
    connectivity issues and other issues."""
    offline = reports.filter(~F.col("online")).select(
        "cycle_ts", "workstation", F.lit(0).alias("line_no"), F.concat(F.col("workstation"), F.lit(": OFFLINE")).alias("text")
    )
    exploded = reports.filter("online").select("cycle_ts", "workstation", F.posexplode("issues").alias("pos", "i")).filter(
        F.col("i.severity") != "info"
    )
    section = (
        F.when(F.col("i.type") == "mount_failure", F.lit(1))
        .when(F.col("i.type") == "connectivity", F.lit(2))
        .otherwise(F.lit(3))
    )
    # Section titles of the report body.
    titles = {1: "  Mount failures:", 2: "  Connectivity issues:", 3: "  Other issues:"}
    title = F.element_at(F.create_map(*[x for k, v in titles.items() for x in (F.lit(k), F.lit(v))]), F.col("_s"))
    issue_lines = exploded.select(
        "cycle_ts", "workstation", (section * SECTION_LINES + F.col("pos") + 1).alias("line_no"),
        F.concat(F.lit("    - "), F.col("i.description")).alias("text"),
    )
    heads = exploded.select("cycle_ts", "workstation", section.alias("_s")).distinct().select(
        "cycle_ts", "workstation", (F.col("_s") * SECTION_LINES).alias("line_no"), title.alias("text")
    )
    host_heads = exploded.select("cycle_ts", "workstation").distinct().select(
        "cycle_ts", "workstation", F.lit(0).alias("line_no"), F.concat(F.col("workstation"), F.lit(":")).alias("text")
    )
    return offline.unionByName(host_heads).unionByName(heads).unionByName(issue_lines)


def cycle_report_text(reports: DataFrame) -> DataFrame:
    """One plain-text alert body per cycle from the pass reports: the
    counts, then each host with problems by name (offline, or its mount
    failures, connectivity issues and other issues in that order), or an
    all-healthy line."""
    reports = materialized(reports)
    lines = cycle_report_lines(reports)
    per_cycle = lines.groupBy("cycle_ts").agg(
        F.sort_array(F.collect_list(F.struct("workstation", "line_no", "text"))).alias("_l")
    )
    counts = reports.groupBy("cycle_ts").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if("online").alias("online_n"),
        F.count_if(F.col("online") & F.exists("issues", lambda i: i["severity"] != "info")).alias("issues_n"),
    )
    header = F.format_string(
        "Fleet mount report for %s\nHosts checked: %d, online: %d, offline: %d, with issues: %d",
        F.date_format("cycle_ts", "yyyy-MM-dd HH:mm:ss"), F.col("total"), F.col("online_n"),
        F.col("total") - F.col("online_n"), F.col("issues_n"),
    )
    healthy = F.format_string("All %d hosts healthy: every expected mount and package verified.", F.col("total"))
    body = F.array_join(F.transform("_l", lambda x: x["text"]), "\n")
    return counts.join(per_cycle, "cycle_ts", "left").select(
        "cycle_ts",
        F.when(F.col("_l").isNull(), F.concat_ws("\n\n", header, healthy)).otherwise(F.concat_ws("\n\n", header, body)).alias("body"),
    )
