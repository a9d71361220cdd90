-- Delivery record of every alert, one per alert id.
WITH da AS (
  SELECT DISTINCT ON (alert_id) *, CASE WHEN regexp_matches(message, 'Item ID:\s*(\d+)') THEN TRY_CAST(regexp_extract(message, 'Item ID:\s*(\d+)', 1) AS BIGINT) END AS item_id
  FROM alerts
)
SELECT alert_id, item_id, chat_id AS number,
       COALESCE(title, '') || chr(10) || chr(10) || COALESCE(message, '') AS caption,
       CASE WHEN item_id IS NOT NULL THEN 'graph_' || CAST(item_id AS VARCHAR) || '.png' END AS filepath,
       'uploads/graphs/' AS destination
FROM da
