-- First 80 non-blank lines of every SNMP walk capture of a valid poll.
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
SELECT device_id, poll_ts, command, CAST(n AS INTEGER) AS line_no, line FROM (
  SELECT device_id, poll_ts, command, line, row_number() OVER (PARTITION BY device_id, poll_ts, command ORDER BY line_no) AS n
  FROM lines WHERE starts_with(command, 'snmpwalk')
) WHERE n <= 80
