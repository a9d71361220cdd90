-- AS name per BGP peer: ASN reply, then owner, Org-Name, netname of the IP reply.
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
), cand AS (
  SELECT lookup_key, field,
         trim(regexp_replace(string_agg(value, ' ' ORDER BY line_no), '\s+', ' ', 'g')) AS text
  FROM wf GROUP BY lookup_key, field
), c AS (
  SELECT lookup_key,
         MAX(CASE WHEN field = 'as_name' AND text NOT IN ('', 'NO_NAME') THEN text END) AS c_asn,
         MAX(CASE WHEN field = 'owner' AND text <> '' THEN text END) AS c_owner,
         MAX(CASE WHEN field = 'org_name' AND text <> '' THEN text END) AS c_org,
         MAX(CASE WHEN field = 'netname' AND text <> '' THEN text END) AS c_net
  FROM cand GROUP BY lookup_key
)
SELECT p.peer_ip, p.device_id, p.asn,
       COALESCE(ca.c_asn, ci.c_owner, ci.c_org, ci.c_net, 'NO_NAME') AS as_name,
       CASE WHEN ca.c_asn IS NOT NULL THEN 'asn' WHEN ci.c_owner IS NOT NULL THEN 'owner'
            WHEN ci.c_org IS NOT NULL THEN 'org_name' WHEN ci.c_net IS NOT NULL THEN 'netname' ELSE 'none' END AS source
FROM bgp_peers p
LEFT JOIN c ca ON ca.lookup_key = 'AS' || CAST(p.asn AS VARCHAR)
LEFT JOIN c ci ON ci.lookup_key = p.peer_ip
