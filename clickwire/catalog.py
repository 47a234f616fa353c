"""Every batch query and replayed stream by name, for the command line."""

from __future__ import annotations

from clickwire.plans import client_streams, erasure, exports, generators, places, release, requests, search_orders, streams, topics, traffic

QUERIES = {
    "client_erasure": erasure.client_erasure,
    "frequent_search_orders": search_orders.frequent_search_orders,
    "silent_client_alerts": client_streams.silent_client_alerts,
    "clients_on_both_topics": client_streams.clients_on_both_topics,
    "previous_request_lookup": traffic.previous_request_lookup,
    "client_reach_over_ranges": traffic.client_reach_over_ranges,
    "unusual_agent_traffic": traffic.unusual_agent_traffic,
    "search_value_table": streams.search_value_table,
    "request_table_layout": places.request_table_layout,
    "busy_request_regions": places.busy_request_regions,
    "anonymised_request_release": release.anonymised_request_release,
    "agent_counts": requests.agent_counts,
    "top_agents": requests.top_agents,
    "interval_agent_counts": requests.interval_agent_counts,
    "browser_family": requests.browser_family_labels,
    "browser_family_counts": requests.browser_family_counts,
    "family_share_per_interval": requests.family_share_per_interval,
    "search_term_counts": requests.search_term_counts,
    "top_client_ips": requests.top_client_ips,
    "null_agent_share_by_day": requests.null_agent_share_by_day,
    "price_histogram_by_family": requests.price_histogram_by_family,
    "price_quantiles_by_browser": requests.price_quantiles_by_browser,
    "approx_distinct_ips": requests.approx_distinct_ips,
    "approx_agent_heavy_hitters": requests.approx_agent_heavy_hitters,
    "request_dedup": requests.request_dedup,
    "geo_grid_counts": requests.geo_grid_counts,
    "browser_version_counts": requests.browser_version_counts,
    "browser_price_draw": requests.browser_price_draw,
    "browser_latitude_draw": requests.browser_latitude_draw,
    "json_decode": topics.json_decode,
    "avro_decode": topics.avro_decode,
    "topic_poll_text": topics.topic_poll_text,
    "topic_publish": topics.topic_publish,
    "avro_encode": topics.avro_encode,
    "json_encode": topics.json_encode,
    "json_to_avro_republish": topics.json_to_avro_republish,
    "avro_to_json_republish": topics.avro_to_json_republish,
    "duplicate_delivery_report": topics.duplicate_delivery_report,
    "message_lateness_profile": topics.message_lateness_profile,
    "late_requests_per_batch": topics.late_requests_per_batch,
    "partition_offset_summary": topics.partition_offset_summary,
    "payload_error_counts": topics.payload_error_counts,
    "quarantine_reason_counts": topics.quarantine_reason_counts,
    "throughput_by_bucket": topics.throughput_by_bucket,
    "export_files_load": exports.export_files_load,
    "salted_band_summary": exports.salted_band_summary,
    "salted_export_publish": exports.salted_export_publish,
    "search_origin_url": exports.search_origin_url,
    "browser_from_price_latitude": exports.browser_from_price_latitude,
    "plain_request_table": generators.plain_request_table,
    "salted_request_table": generators.salted_request_table,
    "skewed_price_draw": generators.skewed_price_draw,
    "request_csv_export": generators.request_csv_export,
    "salted_csv_export": generators.salted_csv_export,
    "request_publisher": generators.request_publisher,
    "running_agent_ranking": streams.running_agent_ranking,
    "json_topic_running_ranking": streams.json_topic_running_ranking,
    "browser_family_running_ranking": streams.browser_family_running_ranking,
    "arrival_batch_agent_counts": streams.arrival_batch_agent_counts,
    "json_topic_batch_counts": streams.json_topic_batch_counts,
    "arrival_batch_family_counts": streams.arrival_batch_family_counts,
    "topic_stream_read": streams.topic_stream_read,
    "topic_decode_quarantine": streams.topic_decode_quarantine,
    "topic_to_request_table": streams.topic_to_request_table,
    "agent_dimension_upsert": streams.agent_dimension_upsert,
    "event_time_window_counts": streams.event_time_window_counts,
    "event_time_family_window_counts": streams.event_time_family_window_counts,
    "live_throughput_stream": streams.live_throughput_stream,
}
