"""Every query by name, for the command line and the test suite."""

from __future__ import annotations

from netlens.plans import discovery, enrich, health, presence, reports, traffic

QUERIES = {
    "latest_samples": traffic.latest_samples,
    "subscriber_items": traffic.subscriber_items,
    "label_samples": traffic.label_samples,
    "huawei_traffic_report": traffic.huawei_traffic_report,
    "mikrotik_traffic_report": traffic.mikrotik_traffic_report,
    "top_download_subscribers": traffic.top_download_subscribers,
    "stale_items": traffic.stale_items,
    "traffic_hourly_rollup": traffic.traffic_hourly_rollup,
    "subscriber_p95_traffic": traffic.subscriber_p95_traffic,
    "history_duplicates": traffic.history_duplicates,
    "frequent_items": traffic.frequent_items,
    "case_only_subscriber_collisions": traffic.case_only_subscriber_collisions,
    "assemble_sessions": presence.assemble_sessions,
    "terse_sessions": presence.terse_sessions,
    "active_sessions": presence.active_sessions,
    "mikrotik_active_snapshot": presence.mikrotik_active_snapshot,
    "session_list_export": presence.session_list_export,
    "huawei_drop_events": presence.huawei_drop_events,
    "mikrotik_drop_events": presence.mikrotik_drop_events,
    "huawei_presence_replay": presence.huawei_presence_replay,
    "mikrotik_presence_replay": presence.mikrotik_presence_replay,
    "huawei_presence_sync": presence.huawei_presence_sync,
    "mikrotik_presence_sync": presence.mikrotik_presence_sync,
    "daily_drop_counts": presence.daily_drop_counts,
    "flapping_subscribers": presence.flapping_subscribers,
    "reconnect_gaps": presence.reconnect_gaps,
    "session_episodes": presence.session_episodes,
    "subscriber_last_seen": presence.subscriber_last_seen,
    "subscriber_availability_daily": presence.subscriber_availability_daily,
    "distinct_subscribers_daily": presence.distinct_subscribers_daily,
    "concurrent_logins": presence.concurrent_logins,
    "online_counts_per_poll": presence.online_counts_per_poll,
    "index_reuse": presence.index_reuse,
    "address_conflicts": presence.address_conflicts,
    "capture_lines": presence.capture_lines,
    "snmp_varbinds": presence.snmp_varbinds,
    "vlan_discovery": discovery.vlan_discovery,
    "vlan_discovery_documents": discovery.vlan_discovery_documents,
    "vlan_discovery_serve": discovery.vlan_discovery_serve,
    "interface_description_export": discovery.interface_description_export,
    "physical_ports": discovery.physical_ports,
    "ports_with_aliases": discovery.ports_with_aliases,
    "head_per_walk": discovery.head_per_walk,
    "optical_port_discovery": discovery.optical_port_discovery,
    "optical_port_documents": discovery.optical_port_documents,
    "pppoe_server_discovery": discovery.pppoe_server_discovery,
    "pppoe_server_documents": discovery.pppoe_server_documents,
    "optical_power_readings": discovery.optical_power_readings,
    "optical_power_daily": discovery.optical_power_daily,
    "optical_power_alarms": discovery.optical_power_alarms,
    "vlan_session_gauges": discovery.vlan_session_gauges,
    "pppoe_statistics_totals": discovery.pppoe_statistics_totals,
    "service_session_counts": discovery.service_session_counts,
    "vlan_gauge_reconciliation": discovery.vlan_gauge_reconciliation,
    "whois_fields": enrich.whois_fields,
    "peer_as_names": enrich.peer_as_names,
    "peer_asn_summary": enrich.peer_asn_summary,
    "peer_lookup_gaps": enrich.peer_lookup_gaps,
    "alert_outbox": enrich.alert_outbox,
    "alert_history": enrich.alert_history,
    "alerts_without_item": enrich.alerts_without_item,
    "alert_counts_per_item": enrich.alert_counts_per_item,
    "capture_validation": health.capture_validation,
    "poll_health": health.poll_health,
    "shared_address_groups": presence.shared_address_groups,
    "presence_traffic_mismatch": presence.presence_traffic_mismatch,
    "oid_column": presence.oid_column,
    "session_count_forecast": presence.session_count_forecast,
    "drop_risk_model": presence.drop_risk_model,
    "traffic_anomaly_scores": traffic.traffic_anomaly_scores,
    "subscriber_traffic_clusters": traffic.subscriber_traffic_clusters,
    "subscriber_status_report": presence.subscriber_status_report,
    "address_assignments": presence.address_assignments,
    "access_segment_outages": presence.access_segment_outages,
    "session_durations": presence.session_durations,
    "subscriber_usage_daily": traffic.subscriber_usage_daily,
    "router_busy_hour": traffic.router_busy_hour,
    "vlan_discovery_changes": discovery.vlan_discovery_changes,
    "service_session_trend": discovery.service_session_trend,
    "address_pool_usage": presence.address_pool_usage,
    "optical_power_forecast": discovery.optical_power_forecast,
    "segment_traffic_hourly": reports.segment_traffic_hourly,
    "alert_triage": reports.alert_triage,
    "connection_records": reports.connection_records,
    "router_daily_report": reports.router_daily_report,
    "history_archive": reports.history_archive,
}
