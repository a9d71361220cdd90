-- Per-router recorded, ok, failed, unrecorded and late polls, duplicate captures and null bodies.
WITH devices AS (SELECT device_id FROM polls UNION SELECT device_id FROM captures),
pp AS (SELECT DISTINCT device_id, poll_ts FROM polls),
cp AS (
  SELECT device_id, poll_ts, MAX(received_at) AS landed, COUNT(*) AS n, COUNT(DISTINCT command) AS cmds,
         SUM(CASE WHEN body IS NULL THEN 1 ELSE 0 END) AS nulls
  FROM captures GROUP BY ALL
)
SELECT d.device_id,
  (SELECT COUNT(DISTINCT poll_ts) FROM polls p WHERE p.device_id = d.device_id) AS polls_recorded,
  (SELECT COUNT(DISTINCT poll_ts) FROM polls p WHERE p.device_id = d.device_id AND ok) AS polls_ok,
  (SELECT COUNT(DISTINCT poll_ts) FROM polls p WHERE p.device_id = d.device_id AND NOT ok) AS polls_failed,
  (SELECT COUNT(*) FROM cp WHERE cp.device_id = d.device_id
     AND NOT EXISTS (SELECT 1 FROM pp WHERE pp.device_id = cp.device_id AND pp.poll_ts = cp.poll_ts)) AS unrecorded,
  (SELECT COUNT(*) FROM cp WHERE cp.device_id = d.device_id AND cp.landed > cp.poll_ts + INTERVAL 1 HOUR) AS late,
  (SELECT COALESCE(SUM(n - cmds), 0) FROM cp WHERE cp.device_id = d.device_id) AS duplicate_captures,
  (SELECT COALESCE(SUM(nulls), 0) FROM cp WHERE cp.device_id = d.device_id) AS null_bodies
FROM devices d
