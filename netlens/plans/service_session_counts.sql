-- Terse lines per configured service, matched as a whole word in the fifth field.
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
)
, svc AS (SELECT DISTINCT device_id, service FROM pppoe_services),
mk_polls AS (
  SELECT device_id, poll_ts FROM latest
  WHERE command = '/interface pppoe-server print terse' AND starts_with(device_id, 'mk-')
), f AS (
  SELECT device_id, poll_ts,
         replace(COALESCE(list_filter(string_split_regex(line, '\s+'), lambda x: x <> '')[5], ''), 'service=', '') AS field
  FROM lines WHERE command = '/interface pppoe-server print terse' AND starts_with(device_id, 'mk-')
)
SELECT p.device_id, p.poll_ts, s.service,
       (SELECT COUNT(*) FROM f WHERE f.device_id = p.device_id AND f.poll_ts = p.poll_ts
          AND regexp_matches(f.field, '(^|[^\p{L}\p{N}_])' ||
              regexp_replace(s.service, '([\\^$.|?*+()\[\]{}\-/])', '\\\1', 'g') || '([^\p{L}\p{N}_]|$)')) AS sessions
FROM mk_polls p JOIN svc s ON p.device_id = s.device_id
