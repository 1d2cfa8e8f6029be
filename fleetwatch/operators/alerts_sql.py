"""Reference SQL for the off-hours queue reports; used by the tests."""

PENDING_OFF_HOURS = """
SELECT id, detected_at, workstation, issue_type, details FROM off_hours_issues
WHERE notified = false ORDER BY detected_at, id
"""

PARSE_ISSUE_MESSAGES = """
SELECT id, details,
       CASE WHEN details LIKE '%:%' THEN regexp_replace(split_part(details, ':', 1), '^\\s+|\\s+$', '', 'g') ELSE 'unknown' END AS workstation,
       CASE WHEN details IS NULL OR details NOT LIKE '%:%' THEN 'general'
            WHEN lower(details) LIKE '%mount%' THEN 'mount_failure'
            WHEN lower(details) LIKE '%ssh%' OR lower(details) LIKE '%connect%' THEN 'connectivity'
            ELSE 'general' END AS issue_type
FROM off_hours_issues
"""

_CLASSIFIED = """
WITH p AS (
  SELECT *, lower(coalesce(details, '')) AS t FROM off_hours_issues
  WHERE notified = false AND detected_at <= {as_of}),
k AS (
  SELECT *, CASE WHEN t LIKE '%mount%' AND t NOT LIKE '%ssh%' AND t NOT LIKE '%connection%' THEN 'mount'
                 WHEN t LIKE '%ssh%' OR t LIKE '%connection%' OR t LIKE '%timeout%' THEN 'connectivity'
                 ELSE 'other' END AS class
  FROM p
  WHERE NOT EXISTS (SELECT 1 FROM nested_mounts n WHERE contains(p.t, lower(n.child)) AND contains(p.t, 'protocol')))
"""

OFF_HOURS_DIGEST = _CLASSIFIED + """
SELECT workstation, class, min(detected_at) AS first_at, max(detected_at) AS last_at, count(*)::BIGINT AS issue_count
FROM k GROUP BY workstation, class
"""

OFF_HOURS_TOTALS = _CLASSIFIED + """
SELECT count(DISTINCT workstation)::BIGINT AS hosts_with_issues,
       count(*) FILTER (WHERE class = 'mount')::BIGINT AS mount_failures,
       count(*) FILTER (WHERE class = 'connectivity')::BIGINT AS connectivity_issues
FROM k
"""

TAG_QUIET_HOURS = """
WITH c AS (SELECT DISTINCT cycle_ts FROM probe_results),
l AS (SELECT cycle_ts, timezone('{tz}', cycle_ts AT TIME ZONE 'UTC') AS local_ts FROM c)
SELECT cycle_ts, local_ts,
       (hour(local_ts) >= {start} OR hour(local_ts) < {end})
       OR (isodow(local_ts) = 5 AND hour(local_ts) >= 18)
       OR isodow(local_ts) IN (6, 7)
       OR (isodow(local_ts) = 1 AND hour(local_ts) < 6) AS quiet
FROM l
"""
