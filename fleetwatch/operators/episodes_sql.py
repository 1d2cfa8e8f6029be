"""Reference SQL for the episode folds, numbering rows by the run-ending
rows before them; used by the tests."""

# Default time of the jobs: the latest stored check.
LATEST_CHECK_TIME = "(SELECT max(timestamp) FROM workstation_mount_status)"

FAILURE_EPISODES = """
WITH c AS (
  SELECT *, status NOT IN ('mounted', 'newly_mounted') AS fail FROM workstation_mount_status WHERE timestamp <= {as_of}),
g AS (
  SELECT *, coalesce(sum(CASE WHEN status = 'mounted' THEN 1 ELSE 0 END) OVER (
      PARTITION BY workstation, mount_point ORDER BY timestamp, id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS grp
  FROM c)
SELECT arg_min(id, (timestamp, id)) FILTER (WHERE fail) AS id, workstation, mount_point,
       min(timestamp) FILTER (WHERE fail) AS first_failure,
       max(timestamp) FILTER (WHERE fail) AS last_failure,
       count(*) FILTER (WHERE fail)::BIGINT AS failure_count,
       max(timestamp) FILTER (WHERE status = 'mounted') IS NOT NULL AS resolved,
       max(timestamp) FILTER (WHERE status = 'mounted') AS resolved_at
FROM g GROUP BY workstation, mount_point, grp
HAVING count(*) FILTER (WHERE fail) > 0
"""

CONNECTIVITY_EPISODES = """
WITH o AS (
  SELECT *, issue_type IS NOT NULL AS failed, issue_type IS NULL AND is_online IS TRUE AS good
  FROM host_observations WHERE timestamp <= {as_of}),
g AS (
  SELECT *, coalesce(sum(CASE WHEN good THEN 1 ELSE 0 END) OVER (
      PARTITION BY workstation ORDER BY timestamp, id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS grp
  FROM o),
e AS (
  SELECT workstation, grp,
         arg_min(id, (timestamp, id)) FILTER (WHERE failed) AS id,
         min(timestamp) FILTER (WHERE failed) AS first_seen,
         arg_max_null(timestamp, (timestamp, id)) FILTER (WHERE failed) AS last_ts,
         arg_max_null(issue_type, (timestamp, id)) FILTER (WHERE failed) AS issue_type,
         arg_max_null(error_message, (timestamp, id)) FILTER (WHERE failed) AS error_message,
         max(timestamp) FILTER (WHERE good) AS resolved_at,
         count(*) FILTER (WHERE failed) AS n
  FROM g GROUP BY workstation, grp)
SELECT id, last_ts AS timestamp, first_seen, workstation, issue_type, error_message,
       resolved_at IS NOT NULL AS resolved, resolved_at,
       ((epoch_us(resolved_at) - epoch_us(last_ts)) / 60e6)::DOUBLE AS duration_minutes
FROM e WHERE n > 0
"""

HOST_CONNECTIVITY = """
SELECT workstation,
       CASE WHEN arg_max_null(issue_type, (timestamp, id)) IS NOT NULL THEN arg_max_null(issue_type, (timestamp, id))
            WHEN arg_max_null(is_online, (timestamp, id)) IS TRUE THEN 'connected' ELSE 'unknown' END AS connectivity_status,
       max(timestamp) FILTER (WHERE issue_type IS NOT NULL) AS last_connectivity_issue
FROM host_observations WHERE timestamp <= {as_of}
GROUP BY workstation
"""

SUPPRESS_TRANSIENTS = """
WITH e AS (""" + FAILURE_EPISODES + """),
a AS (SELECT *, first_failure + INTERVAL '{grace_minutes} minutes' AS alert_at FROM e)
SELECT id, workstation, mount_point, first_failure, alert_at
FROM a
WHERE alert_at <= {as_of} AND (NOT resolved OR resolved_at > alert_at)
"""

DEDUPE_ALERTS = """
WITH e AS (""" + FAILURE_EPISODES + """)
SELECT DISTINCT workstation, mount_point, first_failure, first_failure AS alert_at
FROM e
WHERE NOT EXISTS (SELECT 1 FROM muted_hosts m WHERE m.workstation = e.workstation)
"""

UPSERT_HOST_STATUS = """
WITH o AS (
  SELECT *, row_number() OVER (
      PARTITION BY workstation
      ORDER BY timestamp DESC, id DESC NULLS LAST, issue_type DESC NULLS LAST, is_online DESC NULLS LAST,
               active_users DESC NULLS LAST, user_list DESC NULLS LAST, mount_status DESC NULLS LAST,
               checked_by DESC NULLS LAST) AS rn,
         max(timestamp) FILTER (WHERE issue_type IS NOT NULL) OVER (PARTITION BY workstation) AS lci
  FROM host_observations WHERE timestamp <= {as_of}),
n AS (
  SELECT workstation, is_online, timestamp AS last_check, active_users, user_list, mount_status, checked_by, lci,
         CASE WHEN issue_type IS NOT NULL THEN issue_type WHEN is_online IS TRUE THEN 'connected' ELSE 'unknown' END AS conn
  FROM o WHERE rn = 1),
ls AS (
  SELECT workstation, max(timestamp) AS lsc
  FROM workstation_mount_status WHERE status = 'mounted' AND timestamp <= {as_of}
  GROUP BY workstation),
h AS (
  SELECT coalesce(s.workstation, n.workstation) AS workstation, n.workstation IS NOT NULL OR n.last_check IS NOT NULL AS seen,
         s.is_online AS s_online, s.connectivity_status AS s_conn, s.last_check AS s_last_check,
         s.last_connectivity_issue AS s_lci, s.active_users AS s_users, s.user_list AS s_user_list,
         s.mount_status AS s_mount_status, s.checked_by AS s_checked_by, s.last_successful_check AS s_lsc,
         n.is_online, n.conn, n.last_check, n.lci, n.active_users, n.user_list, n.mount_status, n.checked_by
  FROM workstation_status s FULL JOIN n ON s.workstation = n.workstation)
SELECT h.workstation,
       CASE WHEN seen THEN is_online ELSE s_online END AS is_online,
       coalesce(CASE WHEN seen THEN conn ELSE s_conn END, 'unknown') AS connectivity_status,
       CASE WHEN seen THEN last_check ELSE s_last_check END AS last_check,
       greatest(s_lci, lci) AS last_connectivity_issue,
       CASE WHEN seen THEN active_users ELSE s_users END AS active_users,
       CASE WHEN seen THEN user_list ELSE s_user_list END AS user_list,
       CASE WHEN seen THEN mount_status ELSE s_mount_status END AS mount_status,
       CASE WHEN seen THEN checked_by ELSE s_checked_by END AS checked_by,
       greatest(s_lsc, ls.lsc) AS last_successful_check
FROM h LEFT JOIN ls ON ls.workstation = h.workstation
"""
