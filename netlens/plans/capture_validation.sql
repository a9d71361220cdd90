-- Status of every landed capture; the first rule that holds wins.
WITH pr AS (SELECT device_id, poll_ts, MAX(CAST(ok AS INTEGER)) AS ok FROM polls GROUP BY ALL),
c AS (
  SELECT c.*, pr.ok,
         MAX(c.received_at) OVER (PARTITION BY c.device_id, c.poll_ts, c.command) AS newest,
         row_number() OVER (PARTITION BY c.device_id, c.poll_ts, c.command, c.received_at, c.body) AS copy_no
  FROM captures c LEFT JOIN pr ON c.device_id = pr.device_id AND c.poll_ts = pr.poll_ts
)
SELECT device_id, poll_ts, command, received_at,
       CASE WHEN ok IS NULL THEN 'unrecorded_poll' WHEN ok = 0 THEN 'failed_poll'
            WHEN body IS NULL THEN 'null_body' WHEN contains(body, 'Timeout: No Response') THEN 'timeout'
            WHEN received_at < newest OR copy_no > 1 THEN 'duplicate' ELSE 'ok' END AS status
FROM c
