-- MikroTik drops: names present at a valid poll and absent at the next valid poll.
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
),
seq AS (
  SELECT device_id, poll_ts, lead(poll_ts) OVER (PARTITION BY device_id ORDER BY poll_ts) AS next_poll,
         row_number() OVER (PARTITION BY device_id ORDER BY poll_ts) AS seq
  FROM valid_polls
),
mk_snap AS (
  SELECT device_id, poll_ts, name, arg_max(vlan, line_no) AS vlan, arg_max(uptime, line_no) AS uptime,
         arg_max(mtu, line_no) AS mtu
  FROM terse GROUP BY device_id, poll_ts, name
), mk_drops AS (
  SELECT s.device_id, s.name, s.vlan, s.uptime, s.mtu, s.poll_ts AS last_seen, q.next_poll AS missed_at
  FROM mk_snap s JOIN seq q ON s.device_id = q.device_id AND s.poll_ts = q.poll_ts
  WHERE q.next_poll IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM mk_snap n WHERE n.device_id = s.device_id AND n.poll_ts = q.next_poll
                    AND n.name = s.name)
)
SELECT * FROM mk_drops
