-- Subscriber names on one host that differ only in letter case.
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
), names AS (SELECT DISTINCT host, subscriber FROM items)
SELECT host, lower(subscriber) AS folded, list_sort(list(subscriber)) AS variants
FROM names GROUP BY host, lower(subscriber) HAVING COUNT(*) >= 2
