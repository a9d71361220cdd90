-- Items with at least one percent of all history rows, exact counts.
SELECT itemid, COUNT(*) AS rows, COUNT(*) / (SELECT COUNT(*) FROM history_uint) AS share
FROM history_uint GROUP BY itemid
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM history_uint)
