-- Alerts per alerted item with first and last alert time, host and name.
WITH da AS (
  SELECT DISTINCT ON (alert_id) *, CASE WHEN regexp_matches(message, 'Item ID:\s*(\d+)') THEN TRY_CAST(regexp_extract(message, 'Item ID:\s*(\d+)', 1) AS BIGINT) END AS item_id
  FROM alerts
)
SELECT a.item_id, h.host, i.name, COUNT(DISTINCT a.alert_id) AS alerts, MIN(a.alert_ts) AS first_alert,
       MAX(a.alert_ts) AS last_alert
FROM da a LEFT JOIN zbx_items i ON i.itemid = a.item_id LEFT JOIN zbx_hosts h ON h.hostid = i.hostid
WHERE a.item_id IS NOT NULL
GROUP BY a.item_id, h.host, i.name
