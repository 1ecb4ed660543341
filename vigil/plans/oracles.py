"""Index of the reference SQL kept beside each job, by query name.

``CHECKED`` pairs each job with its reference SQL (DuckDB over the landed
tables, registered as views under their table names); ``ORACLES`` is the SQL
alone.
"""

from vigil.plans import (alert_store, gc, jobs, metrics, policy,
                         security)

CHECKED = {
    "alert_span": (alert_store.alert_span, alert_store.ALERT_SPAN_SQL),
    "alert_scan": (alert_store.alert_scan, alert_store.ALERT_SCAN_SQL),
    "filter_keep_missing": (alert_store.filter_keep_missing,
                            alert_store.FILTER_KEEP_MISSING_SQL),
    "filter_alerts": (alert_store.filter_alerts, alert_store.FILTER_ALERTS_SQL),
    "top_alert_policies": (alert_store.top_alert_policies, alert_store.TOP_ALERT_POLICIES_SQL),
    "alert_bucket_sample": (alert_store.alert_bucket_sample,
                            alert_store.ALERT_BUCKET_SAMPLE_SQL),
    "alert_page": (alert_store.alert_page, alert_store.ALERT_PAGE_SQL),
    "alert_delete_by_query": (alert_store.alert_delete_by_query,
                              alert_store.ALERT_DELETE_BY_QUERY_SQL),
    "alert_tree": (alert_store.alert_tree, alert_store.ALERT_TREE_SQL),
    "change_audit": (policy.change_audit, policy.CHANGE_AUDIT_SQL),
    "policy_snapshot_diff": (policy.policy_snapshot_diff, policy.POLICY_SNAPSHOT_DIFF_SQL),
    "job_runtime_by_user": (jobs.job_runtime_by_user, jobs.JOB_RUNTIME_BY_USER_SQL),
    "gc_event_ingest": (gc.gc_event_ingest, gc.GC_EVENT_INGEST_SQL),
    "perm_gen_alerts": (gc.perm_gen_alerts, gc.PERM_GEN_ALERTS_SQL),
    "gc_pause_alerts": (gc.gc_pause_alerts, gc.GC_PAUSE_ALERTS_SQL),
    "gc_metrics": (gc.gc_metrics, gc.GC_METRICS_SQL),
    "gc_anchored_batches": (gc.gc_anchored_batches, gc.GC_ANCHORED_BATCHES_SQL),
    "failed_login_alerts": (security.failed_login_alerts, security.FAILED_LOGIN_ALERTS_SQL),
    "metric_unpack": (metrics.metric_unpack, metrics.METRIC_UNPACK_SQL),
    "timeseries_aggregate": (metrics.timeseries_aggregate, metrics.TIMESERIES_AGGREGATE_SQL),
    "timeseries_dense": (metrics.timeseries_dense, metrics.TIMESERIES_DENSE_SQL),
    "top_series": (metrics.top_series, metrics.TOP_SERIES_SQL),
    "metric_downsample": (metrics.metric_downsample, metrics.METRIC_DOWNSAMPLE_SQL),
    "scale_packed_metric": (metrics.scale_packed_metric, metrics.SCALE_PACKED_METRIC_SQL),
    "metric_group_stats": (metrics.metric_group_stats, metrics.METRIC_GROUP_STATS_SQL),
    "alert_tree_counts": (alert_store.alert_tree_counts, alert_store.ALERT_TREE_COUNTS_SQL),
    "alert_tree_sort": (alert_store.alert_tree_sort, alert_store.ALERT_TREE_SORT_SQL),
    "job_counters": (jobs.job_counters, jobs.JOB_COUNTERS_SQL),
    "new_jobs": (jobs.new_jobs, jobs.NEW_JOBS_SQL),
    "enrich_scope_sensitivity": (security.enrich_scope_sensitivity,
                                 security.ENRICH_SCOPE_SENSITIVITY_SQL),
    "route_alerts": (policy.route_alerts, policy.ROUTE_ALERTS_SQL),
    "route_log_lines": (security.route_log_lines, security.ROUTE_LOG_LINES_SQL),
    "stream_union": (security.stream_union, security.STREAM_UNION_SQL),
    "hive_query_operations": (jobs.hive_query_operations, jobs.HIVE_QUERY_OPERATIONS_SQL),
}

ORACLES = {name: sql for name, (_, sql) in CHECKED.items()}
