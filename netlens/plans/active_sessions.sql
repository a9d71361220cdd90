-- MikroTik active sessions: third and last field of data lines of '/ppp active print'.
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
act AS (
  SELECT device_id, poll_ts, line_no, list_filter(string_split_regex(line, '\s+'), lambda x: x <> '') AS f
  FROM lines
  WHERE command = '/ppp active print' AND starts_with(device_id, 'mk-')
    AND NOT (starts_with(line, 'Flags') OR starts_with(line, 'Columns') OR starts_with(line, '#'))
)
SELECT device_id, poll_ts, line_no, f[3] AS name, f[-1] AS address FROM act WHERE len(f) >= 5
