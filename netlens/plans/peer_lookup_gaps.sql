-- Peers with no whois reply stored for their ASN nor their address.
SELECT peer_ip, device_id, asn, 'both' AS missing FROM bgp_peers p
WHERE NOT EXISTS (SELECT 1 FROM whois_replies r WHERE r.lookup_key = 'AS' || CAST(p.asn AS VARCHAR))
  AND NOT EXISTS (SELECT 1 FROM whois_replies r WHERE r.lookup_key = p.peer_ip)
