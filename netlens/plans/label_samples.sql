-- Latest sample of each subscriber item of both vendors, labelled.
WITH latest AS (
  SELECT h.itemid, h.clock, MAX(h.value) AS value
  FROM history_uint h
  JOIN (SELECT itemid, MAX(clock) AS clock FROM history_uint GROUP BY itemid) m
    ON h.itemid = m.itemid AND h.clock = m.clock
  GROUP BY h.itemid, h.clock
), items AS (
  SELECT 'huawei' AS vendor, * FROM (SELECT h.host, i.itemid,
         split_part(split_part(split_part(i.name, ' -', 1), 'Cliente ', -1), ':', 1) AS subscriber,
         CASE WHEN ends_with(i.name, ': Bits received') THEN 'download'
              WHEN ends_with(i.name, ': Bits sent') THEN 'upload'
              WHEN ends_with(i.name, '- 3 Horas') THEN 'h3'
              WHEN ends_with(i.name, '- 24 Horas') THEN 'h24'
              WHEN ends_with(i.name, '- 7 Dias') THEN 'd7'
              WHEN ends_with(i.name, '- 15 Dias') THEN 'd15'
              WHEN ends_with(i.name, '- 30 Dias') THEN 'd30' END AS metric
  FROM zbx_items i JOIN zbx_hosts h ON i.hostid = h.hostid
  WHERE starts_with(h.host, 'hw-') AND contains(i.name, 'Cliente'))
  UNION ALL
  SELECT 'mikrotik' AS vendor, * FROM (SELECT h.host, i.itemid,
         trim(split_part(split_part(i.name, 'pppoe-', -1), '>', 1)) AS subscriber,
         CASE WHEN ends_with(i.name, ': Bits received') THEN 'download'
              WHEN ends_with(i.name, ': Bits sent') THEN 'upload'
              WHEN ends_with(i.name, '- 3 Horas') THEN 'h3'
              WHEN ends_with(i.name, '- 7 Dias') THEN 'd7'
              WHEN ends_with(i.name, '- 15 Dias') THEN 'd15'
              WHEN ends_with(i.name, '- 30 Dias') THEN 'd30' END AS metric
  FROM zbx_items i JOIN zbx_hosts h ON i.hostid = h.hostid
  WHERE starts_with(h.host, 'mk-') AND contains(i.name, 'pppoe'))
)
SELECT s.vendor, s.host, s.itemid, s.subscriber, s.metric, l.clock, l.value
FROM latest l JOIN items s ON l.itemid = s.itemid
