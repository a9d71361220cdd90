-- Latest traffic per Huawei subscriber, pivoted from each item's latest sample.
WITH latest AS (
  SELECT h.itemid, h.clock, MAX(h.value) AS value
  FROM history_uint h
  JOIN (SELECT itemid, MAX(clock) AS clock FROM history_uint GROUP BY itemid) m
    ON h.itemid = m.itemid AND h.clock = m.clock
  GROUP BY h.itemid, h.clock
), items AS (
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
)
SELECT s.host, s.subscriber,
       MAX(CASE WHEN s.metric = 'download' THEN l.value END) AS download,
       MAX(CASE WHEN s.metric = 'upload' THEN l.value END) AS upload,
       MAX(CASE WHEN s.metric = 'h3' THEN l.value END) AS h3,
       MAX(CASE WHEN s.metric = 'h24' THEN l.value END) AS h24,
       MAX(CASE WHEN s.metric = 'd7' THEN l.value END) AS d7,
       MAX(CASE WHEN s.metric = 'd15' THEN l.value END) AS d15,
       MAX(CASE WHEN s.metric = 'd30' THEN l.value END) AS d30,
       make_timestamp((MAX(l.clock) + 10800) * 1000000) AS latest_timestamp
FROM latest l JOIN items s ON l.itemid = s.itemid
GROUP BY s.host, s.subscriber
