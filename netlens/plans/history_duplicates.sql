-- Per item: rows beyond the first in each identical group, and clocks with
-- two or more distinct values.
WITH rows_ AS (
  SELECT itemid, clock, value, COUNT(*) AS n FROM history_uint GROUP BY itemid, clock, value
), clocks AS (
  SELECT itemid, clock, COUNT(*) AS nvalues, SUM(n - 1) AS repeats FROM rows_ GROUP BY itemid, clock
)
SELECT itemid, CAST(SUM(repeats) AS BIGINT) AS repeated_rows,
       CAST(SUM(CASE WHEN nvalues >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS conflicting_clocks
FROM clocks GROUP BY itemid
HAVING SUM(repeats) > 0 OR SUM(CASE WHEN nvalues >= 2 THEN 1 ELSE 0 END) > 0
