-- Login subtree keyed by its last OID component and VLAN-total subtree by its last three.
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
)
SELECT '1.3.6.1.4.1.2011.5.2.1.15.1.3' AS prefix, device_id, poll_ts, split_part(oid, '.', -1) AS index,
       arg_max(value, line_no) AS value
FROM varbinds_clean WHERE starts_with(oid, '1.3.6.1.4.1.2011.5.2.1.15.1.3.')
GROUP BY device_id, poll_ts, split_part(oid, '.', -1)
UNION ALL
SELECT '1.3.6.1.4.1.2011.5.25.40.1.1.13.1.4', device_id, poll_ts,
       split_part(oid, '.', -3) || '.' || split_part(oid, '.', -2) || '.' || split_part(oid, '.', -1),
       arg_max(value, line_no)
FROM varbinds_clean WHERE starts_with(oid, '1.3.6.1.4.1.2011.5.25.40.1.1.13.1.4.')
GROUP BY device_id, poll_ts, split_part(oid, '.', -3) || '.' || split_part(oid, '.', -2) || '.' || split_part(oid, '.', -1)
