-- Subscriber items of both vendors whose last sample is older than a day
-- before the newest clock, or that never had one.
WITH items AS (
  SELECT h.host, i.itemid,
         split_part(split_part(split_part(i.name, ' -', 1), 'Cliente ', -1), ':', 1) AS subscriber,
         CASE WHEN ends_with(i.name, ': Bits received') THEN 'download'
              WHEN ends_with(i.name, ': Bits sent') THEN 'upload'
              WHEN ends_with(i.name, '- 3 Horas') THEN 'h3'
              WHEN ends_with(i.name, '- 24 Horas') THEN 'h24'
              WHEN ends_with(i.name, '- 7 Dias') THEN 'd7'
              WHEN ends_with(i.name, '- 15 Dias') THEN 'd15'
              WHEN ends_with(i.name, '- 30 Dias') THEN 'd30' END AS metric
  FROM zbx_items i JOIN zbx_hosts h ON i.hostid = h.hostid
  WHERE starts_with(h.host, 'hw-') AND contains(i.name, 'Cliente')
  UNION ALL
  SELECT h.host, i.itemid,
         trim(split_part(split_part(i.name, 'pppoe-', -1), '>', 1)) AS subscriber,
         CASE WHEN ends_with(i.name, ': Bits received') THEN 'download'
              WHEN ends_with(i.name, ': Bits sent') THEN 'upload'
              WHEN ends_with(i.name, '- 3 Horas') THEN 'h3'
              WHEN ends_with(i.name, '- 7 Dias') THEN 'd7'
              WHEN ends_with(i.name, '- 15 Dias') THEN 'd15'
              WHEN ends_with(i.name, '- 30 Dias') THEN 'd30' END AS metric
  FROM zbx_items i JOIN zbx_hosts h ON i.hostid = h.hostid
  WHERE starts_with(h.host, 'mk-') AND contains(i.name, 'pppoe')
), last AS (
  SELECT itemid, MAX(clock) AS last_clock FROM history_uint GROUP BY itemid
)
SELECT DISTINCT s.host, s.itemid, i.name, l.last_clock
FROM items s JOIN zbx_items i ON s.itemid = i.itemid
LEFT JOIN last l ON s.itemid = l.itemid
WHERE l.last_clock IS NULL OR l.last_clock < (SELECT MAX(clock) FROM history_uint) - 86400
