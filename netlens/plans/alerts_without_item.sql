-- Alerts with no message, no usable item id, or an unknown item.
WITH da AS (
  SELECT DISTINCT ON (alert_id) *, CASE WHEN regexp_matches(message, 'Item ID:\s*(\d+)') THEN TRY_CAST(regexp_extract(message, 'Item ID:\s*(\d+)', 1) AS BIGINT) END AS item_id
  FROM alerts
)
SELECT alert_id, alert_ts,
       CASE WHEN message IS NULL THEN 'no_message' WHEN item_id IS NULL THEN 'no_item_id' ELSE 'unknown_item' END AS reason
FROM da
WHERE message IS NULL OR item_id IS NULL OR item_id NOT IN (SELECT itemid FROM zbx_items)
