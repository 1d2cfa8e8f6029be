"""Interpretation of normalised probe output (see ``ingest_probes``):
listing outcomes, listing lines, error classes, directory checks, logged-in
users and exit-code names.  All parsing is done with built-in string and
array functions, so it stays inside generated JVM code."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.columns import strip_ws
from fleetwatch.functions.text import listing_issue_columns, listing_rule
from fleetwatch.sources.config import expected_mounts

# Line breaks recognised when splitting command output into lines: the same
# set Python's str.splitlines uses.
LINE_BREAKS = "\r\n|[\n\r\u000b\u000c\u001c\u001d\u001e\u0085\u2028\u2029]"


Fields = Callable[[str], Column]  # the column of a capture's field, wherever the capture lies


def outcome_columns(field: Fields = F.col) -> list[Column]:
    """Whether a listing succeeded, and its error text if not.

    A listing succeeds on exit code 0, or when it reports the (case-sensitive) nested-mount protocol error.
    """
    success = F.coalesce((field("exit_code") == 0) | field("stderr").contains("Protocol not supported"), F.lit(False))
    error = F.when(success, F.lit(None).cast("string")).when(
        F.coalesce(field("stderr"), F.lit("")) != "", field("stderr")
    ).otherwise(F.concat(F.lit("Exit code "), F.coalesce(field("exit_code"), F.lit(-1)).cast("string")))
    return [success.alias("success"), error.alias("error_message")]


def listing_outcomes(probes: DataFrame) -> DataFrame:
    """Per mount listing: whether it succeeded, and its error text if not
    (stderr, else ``Exit code N``)."""
    return probes.filter(F.col("probe") == "mount_list").select("seq", "cycle_ts", "workstation", *outcome_columns())


def _listing_line(line: Column) -> list[Column]:
    """Mount point, device and status that one line of a listing names; the status is null for ignored mounts.

    The part left of `` : ``, stripped, is the mount point; the right part, stripped and lower-cased,
    gives the status (``already mounted``, ``successfully mounted``, else unknown). The device is the
    text before `` on `` in the whole line, else empty.
    """
    right = F.lower(strip_ws(F.substring(line, F.locate(" : ", line) + 3, F.lit(1 << 30))))
    status = (
        F.when(right.contains("already mounted"), F.lit("mounted"))
        .when(right.contains("successfully mounted"), F.lit("newly_mounted"))
        .when(right.contains("ignored"), F.lit(None).cast("string"))
        .otherwise(F.lit("unknown"))
    )
    device = F.when(line.contains(" on "), strip_ws(F.substring_index(line, " on ", 1))).otherwise(F.lit(""))
    return [strip_ws(F.substring_index(line, " : ", 1)).alias("mount_point"), device.alias("device"), status.alias("status")]


def listed_mounts(text: Column) -> Column:
    """The mounts that a listing's output names, as an array of structs, last line first."""
    lines = F.filter(F.split(text, r"\r?\n"), lambda line: line.contains(" : "))
    return F.reverse(F.filter(F.transform(lines, lambda line: F.struct(*_listing_line(line))), lambda row: row["status"].isNotNull()))


def parse_mount_listings(probes: DataFrame) -> DataFrame:
    """One row per listed mount in ``mount_list`` and ``mount_recheck``
    output, whatever the exit code.  Lines without `` : `` and ignored
    mounts give no row."""
    lines = probes.filter(F.col("probe").isin("mount_list", "mount_recheck")).select(
        "seq", "probe", "cycle_ts", "workstation",
        F.posexplode(F.split(F.col("stdout"), r"\r?\n")).alias("line_no", "line"),
    )
    return (
        lines.filter(F.col("line").contains(" : "))
        .select("seq", "line_no", "probe", "cycle_ts", "workstation", *_listing_line(F.col("line")))
        .filter(F.col("status").isNotNull())
    )


def classify_errors(probes: DataFrame) -> DataFrame:
    """Issue type, severity and description of each failed listing."""
    failed = listing_outcomes(probes).filter(~F.col("success"))
    ruled = failed.withColumn("_rule", listing_rule(F.col("error_message")))
    return ruled.select(
        "seq", "workstation", "error_message", *listing_issue_columns(F.col("error_message"), F.col("_rule"))
    )


def parse_directory_checks(probes: DataFrame, inventory: DataFrame) -> DataFrame:
    """State per mount directory from ``dir_check`` output.

    On exit code 0 each line with a colon splits at its last colon into
    path and state (both untrimmed), the last line for a path winning.  On
    any other outcome every expected mount of the host is in state
    ``error``.
    """
    checks = probes.filter(F.col("probe") == "dir_check")
    good = checks.filter(F.col("exit_code") == 0)
    lines = good.select(
        "seq", "cycle_ts", "workstation", F.posexplode(F.split(F.col("stdout"), LINE_BREAKS)).alias("line_no", "line")
    ).filter(F.col("line").contains(":"))
    parsed = (
        lines.select(
            "seq", "cycle_ts", "workstation", "line_no",
            F.regexp_extract("line", r"^(.*):", 1).alias("mount_point"),
            F.regexp_extract("line", r"^.*:(.*)$", 1).alias("state"),
        )
        .groupBy("seq", "cycle_ts", "workstation", "mount_point")
        .agg(F.max_by("state", "line_no").alias("state"))
    )
    failed = checks.filter(F.coalesce(F.col("exit_code") != 0, F.lit(True))).select("seq", "cycle_ts", "workstation")
    expected = expected_mounts(inventory).select(F.col("host").alias("workstation"), "mount_point")
    errors = failed.join(expected, "workstation").select(
        "seq", "cycle_ts", "workstation", "mount_point", F.lit("error").alias("state")
    )
    return parsed.unionByName(errors)


def user_columns(tracking: bool = True, max_names: int | None = None, field: Fields = F.col) -> list[Column]:
    """Number and sorted comma list of the distinct users (text before the first space of each
    non-blank line) in ``who`` output.  A failed or blank capture, or tracking turned off, gives 0 and null."""
    lines = F.split(field("stdout"), "\n")
    users = F.array_sort(
        F.array_distinct(
            F.transform(F.filter(lines, lambda line: strip_ws(line) != ""), lambda line: F.substring_index(line, " ", 1))
        )
    )
    usable = (field("exit_code") == 0) & ~field("timed_out") & (strip_ws(field("stdout")) != "") & F.lit(bool(tracking))
    shown = users if max_names is None else F.slice(users, 1, int(max_names))
    return [
        F.when(usable, F.size(users)).otherwise(F.lit(0)).cast("long").alias("users"),
        F.when(usable, F.array_join(shown, ",")).alias("user_list"),
    ]


def active_users(probes: DataFrame, tracking: bool = True, max_names: int | None = None) -> DataFrame:
    """Users seen by each ``who`` capture, as in ``user_columns``."""
    who = probes.filter(F.col("probe") == "who")
    return who.select("seq", "cycle_ts", "workstation", *user_columns(tracking, max_names)).withColumnRenamed("users", "active_users")


# Names of command exit codes used by the probe collector.  64 is also the
# first reserved code, so it keeps its first name, BASEVALUE.
EXIT_CODE_NAMES = {
    0: "SUCCESS", 1: "GENERAL", 2: "BUILTIN", 6: "NODEVICE", 9: "USERORGROUPEXISTS", 10: "NOSUDO",
    64: "BASEVALUE", 65: "DATAERR", 66: "NOINPUT", 67: "NOUSER", 68: "NOHOST", 69: "UNAVAILABLE",
    70: "SOFTWARE", 71: "OSERR", 72: "OSFILE", 73: "CANTCREAT", 74: "IOERR", 75: "TEMPFAIL",
    76: "PROTOCOL", 77: "NOPERM", 78: "CONFIG", 124: "TIMEOUT", 125: "TIMEOUTFAILED",
    126: "NOTEXECUTABLE", 127: "NOSUCHCOMMAND", 128: "KILLEDBYSIGNAL", 130: "KILLEDBYCTRLC",
    137: "KILLEDBYKILL", 141: "KILLEDBYPIPE", 143: "KILLEDBYTERM", 161: "KILLEDBYMAX", 255: "OUTOFRANGE",
}


def decode_exit_codes(probes: DataFrame) -> DataFrame:
    """Name each probe's exit code, or ``EXIT_n`` when it has no name.
    Named codes from 129 to 160 are deaths by signal ``code - 128``."""
    names = F.create_map(*[x for code, name in EXIT_CODE_NAMES.items() for x in (F.lit(code), F.lit(name))])
    code = F.col("exit_code")
    named = F.element_at(names, code)
    is_signal = named.isNotNull() & (code > 128) & (code < 161)
    return probes.select(
        "seq", "cycle_ts", "workstation", "probe", "exit_code", "timed_out",
        F.when(code.isNull(), F.lit(None).cast("string"))
        .otherwise(F.coalesce(named, F.concat(F.lit("EXIT_"), code.cast("string"))))
        .alias("code_name"),
        F.coalesce(is_signal, F.lit(False)).alias("is_signal"),
        F.when(is_signal, code - 128).otherwise(F.lit(0)).alias("signal"),
    )
