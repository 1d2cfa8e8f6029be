"""Hand-built cases for the model's rules, with small rows made in the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from fleetwatch.functions.text import digest_class, format_duration, listing_issue_columns, listing_rule, queue_issue_type
from fleetwatch.operators import episodes, probes, reports
from fleetwatch.schemas import HOST_OBSERVATIONS, MOUNT_CHECKS, PROBE_RESULTS
from fleetwatch.sources.probes import ingest_probes

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def checks_df(spark, statuses, host="ws1", mount="/mnt/a", start_id=1):
    data = [
        (start_id + i, T0 + dt.timedelta(hours=i), host, mount, None, None, s, None, None, None, None, None, None)
        for i, s in enumerate(statuses)
    ]
    return spark.createDataFrame(data, MOUNT_CHECKS)


HOURS = ["mounted", "not_mounted", "newly_mounted", "not_mounted", "mounted", "failed", "mounted", "not_mounted", "newly_mounted"]


def test_failure_episodes_hand_case(spark):
    got = episodes.failure_episodes(checks_df(spark, HOURS), T0 + dt.timedelta(hours=19)).orderBy("id").collect()
    assert [(r.id, r.failure_count, r.resolved) for r in got] == [(2, 2, True), (6, 1, True), (8, 1, False)]
    assert got[0].last_failure == T0 + dt.timedelta(hours=3)
    assert got[0].resolved_at == T0 + dt.timedelta(hours=4)
    assert got[2].resolved_at is None


def test_seeded_fold_equals_full_fold(spark):
    full = episodes.failure_episodes(checks_df(spark, HOURS), T0 + dt.timedelta(hours=19))
    for cut in range(1, len(HOURS)):
        first = episodes.failure_episodes(checks_df(spark, HOURS[:cut]), T0 + dt.timedelta(hours=19))
        rest = checks_df(spark, HOURS[cut:], start_id=1 + cut).withColumn(
            "timestamp", F.timestamp_add("HOUR", F.lit(cut), F.col("timestamp"))
        )
        merged = episodes.episode_state_merge(first, rest, T0 + dt.timedelta(hours=19))
        assert sorted(merged.collect()) == sorted(full.collect()), cut


def test_reliability_and_unresolved(spark):
    checks = checks_df(spark, HOURS)
    r = reports.workstation_reliability(checks, T0 + dt.timedelta(hours=19), 7).first()
    assert (r.total_checks, r.successful_checks, r.failed_checks, r.success_rate) == (9, 3, 6, 33.33)
    eps = episodes.failure_episodes(checks, T0 + dt.timedelta(hours=19))
    u = reports.unresolved_failures(eps, T0 + dt.timedelta(hours=19)).collect()
    assert len(u) == 1 and abs(u[0].days_failing - 0.5) < 1e-12


def test_rate_rounding_is_exact(spark):
    for ok, n, want in [(165, 168, 98.21), (201, 20000, 1.01), (1, 3, 33.33), (2, 3, 66.67)]:
        checks = checks_df(spark, ["mounted"] * ok + ["failed"] * (n - ok))
        assert reports.workstation_reliability(checks, T0 + dt.timedelta(hours=n), 10000).first().success_rate == want


def test_reliability_window_bounds(spark):
    checks = checks_df(spark, ["mounted", "failed", "mounted"])
    as_of = T0 + dt.timedelta(days=7)
    # the check at exactly as_of - 7 days is outside the window
    assert reports.workstation_reliability(checks, as_of, 7).first().total_checks == 2


def test_outage_hand_case(spark):
    obs = spark.createDataFrame(
        [
            (1, dt.datetime(2024, 1, 1, 10), "ws1", False, "ssh_failed", "ssh_failed", "refused", 0, None, "unknown", "m"),
            (2, dt.datetime(2024, 1, 1, 11), "ws1", False, "timeout", "timeout", None, 0, None, "unknown", "m"),
            (3, dt.datetime(2024, 1, 1, 11, 30), "ws1", True, "connected", None, None, 1, "u", "healthy", "m"),
        ],
        HOST_OBSERVATIONS,
    )
    r = episodes.connectivity_episodes(obs, dt.datetime(2024, 1, 2)).collect()
    assert len(r) == 1
    r = r[0]
    assert (r.id, r.issue_type, r.error_message, r.first_seen, r.timestamp, r.duration_minutes) == (
        1, "timeout", None, dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 11), 30.0)
    c = episodes.host_connectivity(obs, dt.datetime(2024, 1, 2)).first()
    assert (c.connectivity_status, c.last_connectivity_issue) == ("connected", dt.datetime(2024, 1, 1, 11))


def test_current_status_keeps_ties(spark):
    data = [
        (1, T0, "ws1", "/mnt/a", None, None, "mounted", None, None, None, None, None, None),
        (2, T0, "ws1", "/mnt/a", None, None, "failed", None, None, None, None, None, None),
        (3, T0 - dt.timedelta(hours=1), "ws1", "/mnt/a", None, None, "mounted", None, None, None, None, None, None),
    ]
    hosts = spark.createDataFrame([], "workstation string, active_users bigint, is_online boolean, user_list string")
    got = reports.current_status(spark.createDataFrame(data, MOUNT_CHECKS), hosts, T0).collect()
    assert sorted(r.status for r in got) == ["failed", "mounted"]
    assert all(r.active_users == 0 and r.is_online is False for r in got)


def test_durations(spark):
    values = [59, 60, 3599, 3600, 90000, 2471]
    got = spark.createDataFrame([(v,) for v in values], "s long").select(format_duration(F.col("s")).alias("d")).collect()
    assert [r.d for r in got] == ["59s", "1m 0s", "59m 59s", "1h 0m", "25h 0m", "41m 11s"]


def _probe(seq, probe, stdout, exit_code=0, stderr="", timed_out=False):
    return (seq, T0, T0, T0, "ws1", probe, None, None, exit_code, stdout, stderr, timed_out, "mon")


def test_listing_lines(spark):
    out = "\n".join([
        "/mnt/apps   : already mounted",
        "/mnt/tools : Successfully Mounted",
        "/mnt/x : busy : retry",
        "srv:/v on /mnt/y : already mounted",
        "/ : ignored",
        "/mnt/z: already mounted",
        "\t/mnt/tab\t : already mounted\r",
    ]) + "\n"
    raw = spark.createDataFrame([_probe(1, "mount_list", out)], PROBE_RESULTS)
    got = probes.parse_mount_listings(ingest_probes(raw)).orderBy("line_no").collect()
    assert [(r.mount_point, r.status, r.device) for r in got] == [
        ("/mnt/apps", "mounted", ""), ("/mnt/tools", "newly_mounted", ""), ("/mnt/x", "unknown", ""),
        ("srv:/v on /mnt/y", "mounted", "srv:/v"), ("/mnt/tab", "mounted", ""),
    ]


def test_ingest_and_outcomes(spark):
    raw = spark.createDataFrame(
        [
            _probe(1, "mount_list", "a : already mounted\n\n", 0),
            _probe(1, "mount_list", "a : already mounted\n\n", 0),  # a re-delivered copy
            _probe(2, "mount_list", None, None, None, True),
            _probe(3, "mount_list", "", 32, "mount.nfs: Protocol not supported\n"),
            _probe(4, "mount_list", "", None, ""),
        ],
        PROBE_RESULTS,
    )
    norm = ingest_probes(raw)
    assert norm.count() == 4
    first = norm.filter("seq = 1").first()
    assert first.stdout == "a : already mounted\n" and first.ok
    timed = norm.filter("seq = 2").first()
    assert (timed.exit_code, timed.stdout, timed.stderr, timed.ok) == (255, "", "", False)
    got = {r.seq: (r.success, r.error_message) for r in probes.listing_outcomes(norm).collect()}
    assert got == {1: (True, None), 2: (False, "Exit code 255"), 3: (True, None), 4: (False, "Exit code -1")}


def test_three_classifiers_disagree(spark):
    texts = ["", "()", "Exit code 255", "ws1: mount timeout", "ws1: ssh failed during mount", "ws1: cannot connect",
             "ws1: stale file handle", "ws1: Protocol not supported"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("r", listing_rule(F.col("t")))
    got = df.select(
        listing_issue_columns(F.col("t"), F.col("r"))[0].alias("x3"),
        queue_issue_type(F.col("t")).alias("x5"),
        digest_class(F.lower(F.col("t"))).alias("a8"),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("mount_failure", "general", "other"), ("connectivity", "general", "other"), ("mount_failure", "general", "other"),
        ("connectivity", "mount_failure", "mount"), ("connectivity", "mount_failure", "connectivity"),
        ("connectivity", "connectivity", "other"), ("mount_failure", "general", "other"), ("config_info", "general", "other"),
    ]


def test_users(spark):
    # made-up session lines for the test
    out = "bob pts/1 x\nalice pts/2 y\n\nbob pts/3 z\n  \n"
    raw = spark.createDataFrame([_probe(1, "who", out), _probe(2, "who", "  \n"), _probe(3, "who", out, 1)], PROBE_RESULTS)
    got = {r.seq: (r.active_users, r.user_list) for r in probes.active_users(ingest_probes(raw)).collect()}
    assert got == {1: (2, "alice,bob"), 2: (0, None), 3: (0, None)}
    capped = probes.active_users(ingest_probes(raw), max_names=1).filter("seq = 1").first()
    assert (capped.active_users, capped.user_list) == (2, "alice")


def test_digest_noise_filter_is_exact_however_names_are_anchored(spark, monkeypatch):
    from fleetwatch.operators import alerts
    from fleetwatch.schemas import NESTED_MOUNTS, OFF_HOURS_QUEUE

    details = [
        "ws1: mount /data/child1 protocol not supported",
        "ws1: mount /data/child4 Protocol error",
        "ws2: mount /data/child2 stale handle",
        "ws2: ssh timeout",
        "ws3: protocol mismatch on /data/other",
        None,
        "ws3: /DATA/CHILD5 protocol",
    ]
    queue = spark.createDataFrame(
        [(i, T0 + dt.timedelta(minutes=i), None, None, d, False, None) for i, d in enumerate(details)], OFF_HOURS_QUEUE
    )
    nested = spark.createDataFrame([(f"/data/child{i}", "/data") for i in range(1, 6)], NESTED_MOUNTS)
    as_of = T0 + dt.timedelta(days=1)

    def kept():
        return sorted(r.id for r in alerts._classified(queue, nested, as_of).collect())

    whole = kept()
    assert whole == [2, 3, 4, 5]
    for anchors in [(12,), (2, 1), (0,)]:
        monkeypatch.setattr(alerts, "ANCHORS", (*anchors, 0))
        assert kept() == whole
