-- For each drop, the first later valid poll with the subscriber present.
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
w_login AS (
  SELECT device_id, poll_ts, split_part(oid, '.', -1) AS idx, arg_max(value, line_no) AS value
  FROM varbinds_clean
  WHERE command = 'snmpwalk -On 1.3.6.1.4.1.2011.5.2.1.15.1.3' AND oid <> '' AND starts_with(device_id, 'hw-')
  GROUP BY device_id, poll_ts, split_part(oid, '.', -1)
),
w_ip AS (
  SELECT device_id, poll_ts, split_part(oid, '.', -1) AS idx, arg_max(value, line_no) AS value
  FROM varbinds_clean
  WHERE command = 'snmpwalk -On 1.3.6.1.4.1.2011.5.2.1.15.1.15' AND oid <> '' AND starts_with(device_id, 'hw-')
  GROUP BY device_id, poll_ts, split_part(oid, '.', -1)
),
w_vlan AS (
  SELECT device_id, poll_ts, split_part(oid, '.', -1) AS idx, arg_max(value, line_no) AS value
  FROM varbinds_clean
  WHERE command = 'snmpwalk -On 1.3.6.1.4.1.2011.5.2.1.15.1.11' AND oid <> '' AND starts_with(device_id, 'hw-')
  GROUP BY device_id, poll_ts, split_part(oid, '.', -1)
),
w_time AS (
  SELECT device_id, poll_ts, split_part(oid, '.', -1) AS idx, arg_max(value, line_no) AS value
  FROM varbinds_clean
  WHERE command = 'snmpwalk -On 1.3.6.1.4.1.2011.5.2.1.16.1.18' AND oid <> '' AND starts_with(device_id, 'hw-')
  GROUP BY device_id, poll_ts, split_part(oid, '.', -1)
),
sessions AS (
  SELECT l.device_id, l.poll_ts, TRY_CAST(l.idx AS INTEGER) AS snmp_index, l.idx AS idx_text, l.value AS login,
         COALESCE(i.value, '') AS ip_address, TRY_CAST(v.value AS INTEGER) AS vlan,
         COALESCE(TRY_CAST(t.value AS BIGINT), 0) AS connection_time,
         i.value AS ip_raw, v.value AS vlan_raw, t.value AS time_raw
  FROM w_login l
  LEFT JOIN w_ip i ON l.device_id = i.device_id AND l.poll_ts = i.poll_ts AND l.idx = i.idx
  LEFT JOIN w_vlan v ON l.device_id = v.device_id AND l.poll_ts = v.poll_ts AND l.idx = v.idx
  LEFT JOIN w_time t ON l.device_id = t.device_id AND l.poll_ts = t.poll_ts AND l.idx = t.idx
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
),
presence AS (
  SELECT DISTINCT device_id, poll_ts, login AS subscriber FROM w_login_any
  UNION
  SELECT DISTINCT device_id, poll_ts, name AS subscriber FROM terse WHERE has_name
),
seq AS (
  SELECT device_id, poll_ts, lead(poll_ts) OVER (PARTITION BY device_id ORDER BY poll_ts) AS next_poll,
         row_number() OVER (PARTITION BY device_id ORDER BY poll_ts) AS seq
  FROM valid_polls
),
hw_snap AS (
  SELECT device_id, poll_ts, snmp_index, login, vlan FROM sessions WHERE snmp_index IS NOT NULL
), hw_drops AS (
  SELECT s.device_id, s.snmp_index, s.login, s.vlan, s.poll_ts AS offline_start, q.next_poll AS detected_at
  FROM hw_snap s JOIN seq q ON s.device_id = q.device_id AND s.poll_ts = q.poll_ts
  WHERE q.next_poll IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM hw_snap n WHERE n.device_id = s.device_id AND n.poll_ts = q.next_poll
                    AND n.snmp_index = s.snmp_index)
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
),
drops AS (
  SELECT device_id, login AS subscriber, offline_start AS dropped_after, detected_at AS next_poll FROM hw_drops
  UNION ALL
  SELECT device_id, name AS subscriber, last_seen AS dropped_after, missed_at AS next_poll FROM mk_drops
)
SELECT device_id, subscriber, dropped_after, reconnected_at,
       CAST((epoch_us(reconnected_at) - epoch_us(dropped_after)) // 1000000 AS BIGINT) AS gap_seconds
FROM (
  SELECT d.device_id, d.subscriber, d.dropped_after,
         (SELECT MIN(p.poll_ts) FROM presence p WHERE p.device_id = d.device_id AND p.subscriber = d.subscriber
            AND p.poll_ts >= MIN(d.next_poll)) AS reconnected_at
  FROM drops d GROUP BY d.device_id, d.subscriber, d.dropped_after
)
