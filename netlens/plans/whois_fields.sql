-- Name fields of the latest whois reply per key, line by line.
WITH lr AS (
  SELECT lookup_key, body FROM whois_replies
  QUALIFY row_number() OVER (PARTITION BY lookup_key ORDER BY fetched_at DESC) = 1
), wl AS (
  SELECT lookup_key, CAST(generate_subscripts(parts, 1) AS INTEGER) AS line_no, unnest(parts) AS line
  FROM (SELECT lookup_key, list_transform(string_split(body, chr(10)), lambda x: regexp_replace(x, '\r$', '')) AS parts FROM lr)
), wf AS (
  SELECT lookup_key, line_no, 'as_name' AS field, regexp_replace(line, '^\s+|\s+$', '', 'g') AS value FROM wl
  WHERE starts_with(lookup_key, 'AS') AND NOT regexp_matches(line, '^\s*$') AND NOT contains(line, 'AS Name')
  UNION ALL
  SELECT lookup_key, line_no, 'owner', regexp_replace(split_part(line, ':', 2), '^[ \t]+', '') FROM wl
  WHERE NOT starts_with(lookup_key, 'AS') AND contains(line, 'owner:')
  UNION ALL
  SELECT lookup_key, line_no, 'org_name', regexp_replace(split_part(line, ':', 3), '^[ \t]+', '') FROM wl
  WHERE NOT starts_with(lookup_key, 'AS') AND contains(line, 'network:Org-Name:')
  UNION ALL
  SELECT lookup_key, line_no, 'netname', regexp_replace(split_part(line, ':', 2), '^[ \t]+', '') FROM wl
  WHERE NOT starts_with(lookup_key, 'AS') AND contains(line, 'netname:')
)
SELECT lookup_key, line_no, field, value FROM wf
