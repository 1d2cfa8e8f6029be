"""Reference SQL for probe interpretation over distinct captures; used by
the tests."""

LISTING_OUTCOMES = """
WITH p AS (SELECT DISTINCT ON (seq) * FROM probe_results WHERE probe = 'mount_list'),
n AS (SELECT seq, cycle_ts, workstation,
             CASE WHEN timed_out THEN 255 ELSE exit_code END AS code,
             CASE WHEN timed_out THEN '' ELSE regexp_replace(coalesce(stderr, ''), '\\n$', '') END AS err
      FROM p)
SELECT seq, cycle_ts, workstation,
       coalesce(code = 0, false) OR contains(err, 'Protocol not supported') AS success,
       CASE WHEN coalesce(code = 0, false) OR contains(err, 'Protocol not supported') THEN NULL
            WHEN err <> '' THEN err
            ELSE 'Exit code ' || coalesce(code, -1) END AS error_message
FROM n
"""

EXPAND_INVENTORY = """
SELECT host_pos, host, (i - 1)::INTEGER AS mount_pos, mounts[i] AS mount_point
FROM inventory, range(1, len(mounts) + 1) r(i)
"""

EXPAND_SOFTWARE_SPEC = """
SELECT mount, (i - 1)::INTEGER AS pkg_pos, software[i] AS software_name
FROM software_spec, range(1, len(software) + 1) r(i)
"""

PASSES = """
SELECT cycle_ts, workstation, coalesce(arg_max_null(exit_code, seq) = 0, false) AS online
FROM (SELECT DISTINCT ON (seq) * FROM probe_results WHERE probe = 'ping')
GROUP BY cycle_ts, workstation
"""

ACTIVE_USERS = """
WITH p AS (SELECT DISTINCT ON (seq) * FROM probe_results WHERE probe = 'who'),
n AS (SELECT seq, cycle_ts, workstation, exit_code, timed_out,
             CASE WHEN timed_out THEN '' ELSE regexp_replace(coalesce(stdout, ''), '\\n$', '') END AS out FROM p),
u AS (SELECT seq, list_sort(list_distinct(list_transform(
          list_filter(string_split(out, chr(10)), lambda l: regexp_replace(l, '^\\s+|\\s+$', '', 'g') <> ''),
          lambda l: split_part(l, ' ', 1)))) AS users
      FROM n)
SELECT n.seq, n.cycle_ts, n.workstation,
       CASE WHEN n.exit_code = 0 AND NOT n.timed_out AND regexp_replace(n.out, '^\\s+|\\s+$', '', 'g') <> ''
            THEN len(u.users) ELSE 0 END::BIGINT AS active_users,
       CASE WHEN n.exit_code = 0 AND NOT n.timed_out AND regexp_replace(n.out, '^\\s+|\\s+$', '', 'g') <> ''
            THEN array_to_string(u.users, ',') END AS user_list
FROM n JOIN u USING (seq)
"""

INGEST_PROBES = """
WITH p AS (SELECT DISTINCT ON (seq) * FROM probe_results ORDER BY seq, received_at)
SELECT seq, cycle_ts, timestamp, received_at, workstation, probe, mount_point, software_name,
       (CASE WHEN coalesce(timed_out, false) THEN 255 ELSE exit_code END)::INTEGER AS exit_code,
       exit_code IS NOT NULL AND NOT coalesce(timed_out, false) AND exit_code IN (0) AS ok,
       CASE WHEN coalesce(timed_out, false) THEN '' ELSE regexp_replace(coalesce(stdout, ''), '\\n$', '') END AS stdout,
       CASE WHEN coalesce(timed_out, false) THEN '' ELSE regexp_replace(coalesce(stderr, ''), '\\n$', '') END AS stderr,
       timed_out, monitored_by
FROM p
"""

CLASSIFY_ERRORS = """
WITH o AS (""" + LISTING_OUTCOMES + """),
f AS (SELECT seq, workstation, error_message,
             lower(regexp_replace(error_message, '^\\s+|\\s+$', '', 'g')) AS t,
             left(error_message, 100) AS head
      FROM o WHERE NOT success),
r AS (SELECT *,
             CASE WHEN error_message IS NULL OR error_message = '' THEN 1
                  WHEN t = '' OR t = '()' THEN 2
                  WHEN contains(t, 'protocol not supported') THEN 3
                  WHEN contains(t, 'ssh') OR contains(t, 'connection') OR contains(t, 'timeout')
                       OR contains(t, 'refused') OR contains(t, 'closed') OR contains(t, 'no route')
                       OR contains(t, 'unreachable') OR contains(t, 'offline') OR contains(t, 'timed out')
                       OR contains(t, 'cannot connect') OR contains(t, 'broken pipe') THEN 4
                  WHEN contains(t, 'mount point') OR contains(t, 'not mounted') OR contains(t, 'stale')
                       OR contains(t, 'permission denied') OR contains(t, 'no such file')
                       OR contains(t, 'device not') THEN 5
                  ELSE 6 END AS rule
      FROM f)
SELECT seq, workstation, error_message,
       CASE WHEN rule IN (2, 4) THEN 'connectivity' WHEN rule = 3 THEN 'config_info' ELSE 'mount_failure' END AS issue_type,
       CASE WHEN rule IN (2, 4) THEN 'warning' WHEN rule = 3 THEN 'info' ELSE 'critical' END AS severity,
       CASE rule WHEN 1 THEN 'Mount point not found'
                 WHEN 2 THEN 'SSH connection timeout - unable to verify mounts'
                 WHEN 3 THEN 'Nested mount configuration (working as designed)'
                 WHEN 4 THEN 'Connection issue: ' || head
                 WHEN 5 THEN 'Mount error: ' || head
                 ELSE 'Mount verification failed: ' || head END AS description
FROM r
"""

PARSE_MOUNT_LISTINGS = """
WITH p AS (SELECT DISTINCT ON (seq) * FROM probe_results WHERE probe IN ('mount_list', 'mount_recheck') ORDER BY seq, received_at),
n AS (SELECT seq, probe, cycle_ts, workstation,
             CASE WHEN coalesce(timed_out, false) THEN '' ELSE regexp_replace(coalesce(stdout, ''), '\\n$', '') END AS out
      FROM p),
s AS (SELECT seq, probe, cycle_ts, workstation, regexp_split_to_array(out, '\\r?\\n') AS lines FROM n),
l AS (SELECT seq, probe, cycle_ts, workstation, (i - 1)::INTEGER AS line_no, lines[i] AS line
      FROM s, range(1, len(lines) + 1) r(i)),
d AS (SELECT seq, line_no, probe, cycle_ts, workstation,
             regexp_replace(left(line, strpos(line, ' : ') - 1), '^\\s+|\\s+$', '', 'g') AS mount_point,
             CASE WHEN contains(line, ' on ')
                  THEN regexp_replace(split_part(line, ' on ', 1), '^\\s+|\\s+$', '', 'g') ELSE '' END AS device,
             lower(regexp_replace(substr(line, strpos(line, ' : ') + 3), '^\\s+|\\s+$', '', 'g')) AS rest
      FROM l WHERE strpos(line, ' : ') > 0)
SELECT seq, line_no, probe, cycle_ts, workstation, mount_point, device,
       CASE WHEN contains(rest, 'already mounted') THEN 'mounted'
            WHEN contains(rest, 'successfully mounted') THEN 'newly_mounted'
            ELSE 'unknown' END AS status
FROM d
WHERE contains(rest, 'already mounted') OR contains(rest, 'successfully mounted') OR NOT contains(rest, 'ignored')
"""

PARSE_DIRECTORY_CHECKS = """
WITH p AS (SELECT DISTINCT ON (seq) * FROM probe_results WHERE probe = 'dir_check' ORDER BY seq, received_at),
n AS (SELECT seq, cycle_ts, workstation,
             CASE WHEN coalesce(timed_out, false) THEN 255 ELSE exit_code END AS code,
             CASE WHEN coalesce(timed_out, false) THEN '' ELSE regexp_replace(coalesce(stdout, ''), '\\n$', '') END AS out
      FROM p),
s AS (SELECT seq, cycle_ts, workstation,
             regexp_split_to_array(out, '\\r\\n|[\\n\\r\\x0b\\x0c\\x1c\\x1d\\x1e\\x{85}\\x{2028}\\x{2029}]') AS lines
      FROM n WHERE code = 0),
l AS (SELECT seq, cycle_ts, workstation, i AS line_no, lines[i] AS line
      FROM s, range(1, len(lines) + 1) r(i) WHERE contains(lines[i], ':')),
parsed AS (SELECT seq, cycle_ts, workstation, regexp_extract(line, '^(.*):', 1) AS mount_point,
                  arg_max(regexp_extract(line, '^.*:(.*)$', 1), line_no) AS state
           FROM l GROUP BY seq, cycle_ts, workstation, regexp_extract(line, '^(.*):', 1)),
expected AS (SELECT DISTINCT host, mount_point FROM (SELECT host, unnest(mounts) AS mount_point FROM inventory))
SELECT seq, cycle_ts, workstation, mount_point, state FROM parsed
UNION ALL
SELECT n.seq, n.cycle_ts, n.workstation, e.mount_point, 'error' AS state
FROM n JOIN expected e ON e.host = n.workstation
WHERE n.code IS NULL OR n.code <> 0
"""

RECONCILE_MOUNTS = """
WITH o AS (""" + LISTING_OUTCOMES + """),
listed AS (SELECT seq, mount_point, arg_max(device, line_no) AS device
           FROM (""" + PARSE_MOUNT_LISTINGS + """) GROUP BY seq, mount_point),
expected AS (SELECT host, mount_point, min(i - 1)::INTEGER AS mount_pos
             FROM (SELECT host, mounts[i] AS mount_point, i FROM inventory, range(1, len(mounts) + 1) r(i))
             GROUP BY host, mount_point)
SELECT o.seq, o.cycle_ts, o.workstation, e.mount_pos, e.mount_point,
       CASE WHEN l.seq IS NOT NULL THEN 'mounted' ELSE 'not_mounted' END AS state,
       coalesce(l.device, '') AS device, 'nfs' AS filesystem
FROM o JOIN expected e ON e.host = o.workstation
LEFT JOIN listed l ON l.seq = o.seq AND l.mount_point = e.mount_point
WHERE o.success
"""
