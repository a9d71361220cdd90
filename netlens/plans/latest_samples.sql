-- Latest sample per item, written as a join of history to its own MAX(clock).
SELECT h.itemid, h.clock, MAX(h.value) AS value
FROM history_uint h
JOIN (SELECT itemid, MAX(clock) AS clock FROM history_uint GROUP BY itemid) m
  ON h.itemid = m.itemid AND h.clock = m.clock
GROUP BY h.itemid, h.clock
