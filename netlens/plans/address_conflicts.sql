-- IP addresses held by two or more Huawei logins in one valid poll.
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
)
SELECT device_id, poll_ts, ip_address, list_sort(list(DISTINCT login)) AS logins
FROM sessions WHERE ip_address <> '' GROUP BY ALL HAVING COUNT(DISTINCT login) >= 2
