-- Subscribers with two or more sessions at one valid poll.
WITH valid_polls AS (
  SELECT DISTINCT device_id, poll_ts FROM polls WHERE ok
), latest AS (
  SELECT c.device_id, c.poll_ts, c.command, c.body
  FROM captures c JOIN valid_polls v ON c.device_id = v.device_id AND c.poll_ts = v.poll_ts
  QUALIFY row_number() OVER (PARTITION BY c.device_id, c.poll_ts, c.command ORDER BY c.received_at DESC) = 1
), pieces AS (
  SELECT device_id, poll_ts, command,
         list_transform(string_split(body, chr(10)), lambda x: regexp_replace(x, '\r$', '')) AS parts
  FROM latest WHERE body IS NOT NULL
), all_lines AS (
  SELECT device_id, poll_ts, command, CAST(generate_subscripts(parts, 1) AS INTEGER) AS line_no,
         unnest(parts) AS line
  FROM pieces
), lines AS (
  SELECT * FROM all_lines WHERE NOT regexp_matches(line, '^\s*$')
),
split_eq AS (
  SELECT device_id, poll_ts, command, line_no, line, strpos(line, ' = ') AS p
  FROM lines WHERE starts_with(command, 'snmpwalk')
), split_colon AS (
  SELECT *, CASE WHEN p > 0 THEN substr(line, p + 3) END AS rest,
         CASE WHEN p > 0 THEN strpos(substr(line, p + 3), ': ') ELSE 0 END AS q
  FROM split_eq
), varbinds AS (
  SELECT device_id, poll_ts, command, line_no,
         CASE WHEN p > 0 THEN trim(regexp_replace(trim(substr(line, 1, p - 1)), '^\.', '')) ELSE '' END AS oid,
         CASE WHEN p > 0 AND q > 0 THEN substr(rest, 1, q - 1) ELSE '' END AS value_type,
         CASE WHEN p = 0 THEN line
              ELSE (CASE WHEN q > 0 THEN substr(rest, q + 2) ELSE rest END) END AS raw_value
  FROM split_colon
), varbinds_clean AS (
  SELECT device_id, poll_ts, command, line_no, oid, value_type,
         CASE WHEN oid <> '' AND length(raw_value) >= 2 AND starts_with(raw_value, '"') AND ends_with(raw_value, '"')
              THEN substr(raw_value, 2, length(raw_value) - 2) ELSE raw_value END AS value
  FROM varbinds
),
w_login_any AS (
  SELECT device_id, poll_ts, split_part(oid, '.', -1) AS idx, arg_max(value, line_no) AS login
  FROM varbinds_clean
  WHERE command = 'snmpwalk -On 1.3.6.1.4.1.2011.5.2.1.15.1.3' AND oid <> '' AND starts_with(device_id, 'hw-')
  GROUP BY device_id, poll_ts, split_part(oid, '.', -1)
),
terse_lines AS (
  SELECT device_id, poll_ts, CAST(row_number() OVER (PARTITION BY device_id, poll_ts ORDER BY line_no) AS INTEGER) AS line_no,
         line,
         regexp_extract_all(line, '(\w+)=(<[^>]+>|\S+)', 1) AS k,
         regexp_extract_all(line, '(\w+)=(<[^>]+>|\S+)', 2) AS v
  FROM lines WHERE command = '/interface pppoe-server print terse' AND starts_with(device_id, 'mk-')
), terse_pos AS (
  SELECT *, len(k) + 1 - list_position(list_reverse(k), 'name') AS pn,
         len(k) + 1 - list_position(list_reverse(k), 'interface') AS pi,
         len(k) + 1 - list_position(list_reverse(k), 'uptime') AS pu,
         len(k) + 1 - list_position(list_reverse(k), 'mtu') AS pm
  FROM terse_lines
), terse AS (
  SELECT device_id, poll_ts, line_no, line,
         pn IS NOT NULL AS has_name,
         COALESCE(regexp_replace(trim(v[pn], '<>'), '^pppoe-', ''), '') AS name,
         COALESCE(trim(v[pi], '<>'), '') AS vlan,
         COALESCE(trim(v[pu], '<>'), '') AS uptime,
         COALESCE(trim(v[pm], '<>'), '') AS mtu
  FROM terse_pos
)
SELECT device_id, poll_ts, login AS subscriber, COUNT(*) AS sessions FROM w_login_any GROUP BY ALL HAVING COUNT(*) >= 2
UNION ALL
SELECT device_id, poll_ts, name AS subscriber, COUNT(*) AS sessions FROM terse WHERE has_name GROUP BY ALL HAVING COUNT(*) >= 2
