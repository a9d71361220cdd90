-- History of the alerted item in the hour up to each alert; one null row when there is none.
WITH da AS (
  SELECT DISTINCT ON (alert_id) *, CASE WHEN regexp_matches(message, 'Item ID:\s*(\d+)') THEN TRY_CAST(regexp_extract(message, 'Item ID:\s*(\d+)', 1) AS BIGINT) END AS item_id
  FROM alerts
), a AS (
  SELECT alert_id, item_id, CAST(floor(epoch_us(alert_ts) / 1000000) AS BIGINT) AS t FROM da WHERE item_id IS NOT NULL
), hits AS (
  SELECT DISTINCT a.alert_id, a.item_id, h.clock, h.value
  FROM a JOIN history_uint h ON h.itemid = a.item_id AND h.clock BETWEEN a.t - 3600 AND a.t
)
SELECT * FROM hits
UNION ALL
SELECT alert_id, item_id, NULL, NULL FROM a WHERE alert_id NOT IN (SELECT alert_id FROM hits)
