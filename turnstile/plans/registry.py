"""Catalog of the named jobs, each a function of ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from . import (capacity, incidents, ingest, load_tests, metrics, openings, reports, rules, sales, seats, sizing, streams,
               ticketing, triage)

JOBS = {
    "active_sales": capacity.active_sales,
    "season_sales": sales.season_sales,
    "customer_accounts": sales.customer_accounts,
    "account_roster": sales.account_roster,
    "archived_lines": ingest.archived_lines,
    "archived_samples": ingest.archived_samples,
    "dashboard_summary": reports.dashboard_summary,
    "oom_crash_loops": metrics.oom_crash_loops,
    "load_test_report": load_tests.load_test_report,
    "scaling_review": capacity.scaling_review,
    "request_sizing": sizing.request_sizing,
    "section_sales_rollup": sales.section_sales_rollup,
    "stale_seat_locks": seats.stale_seat_locks,
    "merge_duplicate_seats": seats.merge_duplicate_seats,
    "late_corrections": ingest.late_corrections,
    "incident_register": incidents.incident_register,
    "game_demand": capacity.game_demand,
    "demand_forecast": capacity.demand_forecast,
    "expand_sections": ticketing.expand_sections,
    "expand_seats": ticketing.expand_seats,
    "insert_missing_seats": ticketing.insert_missing_seats,
    "build_inventory": ticketing.build_inventory,
    "seat_inventory_build": ticketing.seat_inventory_build,
    "table_row_counts": ticketing.table_row_counts,
    "seats_per_stadium": ticketing.seats_per_stadium,
    "inventory_by_status": ticketing.inventory_by_status,
    "recode_section_names": ticketing.recode_section_names,
    "repair_garbled_sections": ticketing.repair_garbled_sections,
    "column_violations": ticketing.column_violations,
    "duplicate_keys": ticketing.duplicate_keys,
    "orphan_references": ticketing.orphan_references,
    "seat_status_violations": ticketing.seat_status_violations,
    "cascade_delete_games": ticketing.cascade_delete_games,
    "schema_check": ticketing.schema_check,
    "venue_load": ticketing.venue_load,
    "instant_values": metrics.instant_values,
    "counter_rate": metrics.counter_rate,
    "counter_increase": metrics.counter_increase,
    "window_sum": metrics.window_sum,
    "window_max": metrics.window_max,
    "series_catalog": metrics.series_catalog,
    "label_values": metrics.label_values,
    "select_series": metrics.select_series,
    "series_aggregate": metrics.series_aggregate,
    "series_ratio": metrics.series_ratio,
    "series_set_ops": metrics.series_set_ops,
    "cumulative_quantiles": metrics.cumulative_quantiles,
    "pod_service_map": metrics.pod_service_map,
    "top_blocked": reports.top_blocked,
    "request_rate": reports.request_rate,
    "mean_latency": reports.mean_latency,
    "latency_quantiles": reports.latency_quantiles,
    "http_error_pct": reports.http_error_pct,
    "heap_usage": reports.heap_usage,
    "gc_activity": reports.gc_activity,
    "live_threads": reports.live_threads,
    "pod_usage": reports.pod_usage,
    "replica_status": reports.replica_status,
    "node_capacity": reports.node_capacity,
    "cpu_utilization": reports.cpu_utilization,
    "memory_utilization": reports.memory_utilization,
    "service_cpu_utilization": reports.service_cpu_utilization,
    "ready_pods": reports.ready_pods,
    "database_health": reports.database_health,
    "cache_health": reports.cache_health,
    "queue_health": reports.queue_health,
    "waiting_room_pressure": reports.waiting_room_pressure,
    "admission_rate": reports.admission_rate,
    "waiting_users": reports.waiting_users,
    "pool_utilization": reports.pool_utilization,
    "pool_contention": reports.pool_contention,
    "edge_health": reports.edge_health,
    "seat_lock_outcomes": reports.seat_lock_outcomes,
    "booking_flow": reports.booking_flow,
    "endpoint_latency": reports.endpoint_latency,
    "firewall_totals": reports.firewall_totals,
    "firewall_peaks": reports.firewall_peaks,
    "firewall_rates": reports.firewall_rates,
    "service_scorecard": reports.service_scorecard,
    "rds_high_cpu": rules.rds_high_cpu,
    "rds_high_connections": rules.rds_high_connections,
    "rds_high_latency": rules.rds_high_latency,
    "waf_high_block_rate": rules.waf_high_block_rate,
    "elasticache_high_cpu": rules.elasticache_high_cpu,
    "elasticache_high_connections": rules.elasticache_high_connections,
    "sqs_queue_backlog": rules.sqs_queue_backlog,
    "alb_high_5xx_rate": rules.alb_high_5xx_rate,
    "alb_high_latency": rules.alb_high_latency,
    "alb_unhealthy_host": rules.alb_unhealthy_host,
    "cloudfront_high_5xx_rate": rules.cloudfront_high_5xx_rate,
    "pod_oom_killed": rules.pod_oom_killed,
    "pod_crash_loop": rules.pod_crash_loop,
    "pod_image_pull_failure": rules.pod_image_pull_failure,
    "deployment_replicas_unavailable": rules.deployment_replicas_unavailable,
    "pod_pending_too_long": rules.pod_pending_too_long,
    "alert_history": rules.alert_history,
    "alert_routes": rules.alert_routes,
    "alert_digest": rules.alert_digest,
    "alert_annotations": rules.alert_annotations,
    "hold_states": rules.hold_states_demo,
    "parse_alerts": triage.parse_alerts,
    "actionable_alerts": triage.actionable_alerts,
    "first_per_poll": triage.first_per_poll,
    "suppress_repeats": triage.suppress_repeats,
    "attribute_service": triage.attribute_service,
    "analysis_requests": triage.analysis_requests,
    "split_analysis": triage.split_analysis,
    "prioritize_incidents": triage.prioritize_incidents,
    "ticket_payloads": triage.ticket_payloads,
    "chat_payloads": triage.chat_payloads,
    "alert_triage": triage.alert_triage,
    "triage_runs": triage.triage_runs,
    "alert_episodes": rules.alert_episodes,
    "constrained_load": ticketing.constrained_load,
    "hourly_archive": metrics.hourly_archive,
    "sale_opening_report": openings.sale_opening_report,
    "cooldown_ledger": triage.cooldown_ledger,
    "incident_outbox": triage.incident_outbox,
    "queue_replicas": capacity.queue_replicas,
    "cpu_replicas": capacity.cpu_replicas,
    "capacity_plan": capacity.capacity_plan,
    "forecast_vs_replicas": capacity.forecast_vs_replicas,
    "cloud_rollup": ingest.cloud_rollup,
    "dashboard_refresh": reports.dashboard_refresh,
    "stream_rollup": streams.stream_rollup,
    "stream_waf_blocked": streams.stream_waf_blocked,
    "stream_booking_rate": streams.stream_booking_rate,
    "stream_alert_transitions": streams.stream_alert_transitions,
    "stream_triage": streams.stream_triage,
}
