-- Hourly statistics per item over distinct history rows.
SELECT itemid, make_timestamp((clock // 3600) * 3600 * 1000000) AS hour,
       COUNT(*) AS samples, MIN(value) AS min_value, MAX(value) AS max_value, AVG(value) AS avg_value
FROM (SELECT DISTINCT itemid, clock, value FROM history_uint)
GROUP BY itemid, make_timestamp((clock // 3600) * 3600 * 1000000)
