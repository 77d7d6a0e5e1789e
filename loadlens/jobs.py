"""Registry of all telemetry jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from loadlens.plans.archive.audit import archive_audit
from loadlens.plans.archive.charts import archive_dashboard
from loadlens.plans.archive.history import archive_metrics_merge, hit_rate_history
from loadlens.plans.archive.loads import archive_logs_load, archive_metrics_load
from loadlens.plans.comparisons.frontier import latency_frontier
from loadlens.plans.comparisons.history import (
    elapsed_baseline,
    run_regressions,
    similar_runs,
)
from loadlens.plans.comparisons.scaling import scaling_curve
from loadlens.plans.comparisons.setups import (
    config_comparison,
    engine_head_to_head,
    setup_speed_ranking,
)
from loadlens.plans.coverage.conformance import workload_conformance
from loadlens.plans.coverage.failures import read_failure_report
from loadlens.plans.coverage.losses import (
    export_late_loss,
    series_gaps,
    unexported_samples,
)
from loadlens.plans.coverage.members import group_member_reconciliation, lost_members
from loadlens.plans.coverage.registry import run_registry_check
from loadlens.plans.dashboards.network import (
    network_saturation,
    saturation_episodes,
    traffic_reconciliation,
)
from loadlens.plans.dashboards.panels import (
    cache_hit_rate,
    node_command_rates,
    run_dashboard,
)
from loadlens.plans.exports.preview import run_selectors, run_series
from loadlens.plans.ingest.feeds import log_ingest, metric_ingest
from loadlens.plans.ingest.retention import log_retention
from loadlens.plans.ingest.upserts import current_state_upsert, minute_stats_upsert
from loadlens.plans.lifecycle.capacity import concurrent_runs
from loadlens.plans.lifecycle.starts import (
    run_lifecycle,
    run_reconciliation,
    start_admission,
    start_event_routing,
    verification_schedule,
)
from loadlens.plans.lifecycle.states import resource_liveness, state_intervals
from loadlens.plans.lifecycle.teardown import teardown_audit, teardown_lag
from loadlens.plans.lifecycle.usage import resource_usage
from loadlens.plans.logs.load_tasks import (
    client_server_throughput,
    latency_percentiles,
    task_utilisation,
)
from loadlens.plans.logs.overview import log_patterns, log_preview_sample
from loadlens.plans.logs.search import log_search
from loadlens.plans.logs.slow_log import (
    slow_command_summary,
    slow_key_heavy_hitters,
    slowest_commands,
    warning_context,
)
from loadlens.plans.models.anomalies import anomalous_minutes
from loadlens.plans.models.clusters import run_profile_clusters
from loadlens.plans.models.predictions import eviction_risk_model, throughput_model
from loadlens.plans.models.root_cause import regression_root_cause
from loadlens.plans.models.templates import log_template_mining
from loadlens.plans.results.correlations import metric_correlations
from loadlens.plans.results.phases import (
    steady_state_throughput,
    throughput_change_points,
)
from loadlens.plans.results.scorecard import (
    loadgen_bottleneck,
    node_imbalance,
    run_scorecard,
)
from loadlens.plans.results.trends import cache_warmup, memory_fill_forecast
from loadlens.plans.series.catalog import series_cardinality, series_catalog
from loadlens.plans.series.rollups import (
    fleet_metric_pool,
    metric_percentiles,
    series_statistics,
    stats_rollup,
)
from loadlens.plans.series.spikes import metric_spikes
from loadlens.streaming.admission import stream_start_admission
from loadlens.streaming.dashboard import stream_run_dashboard
from loadlens.streaming.leaks import stream_leak_watch
from loadlens.streaming.logs import stream_log_export, stream_slow_command_load
from loadlens.streaming.metrics import (
    stream_derived_metrics,
    stream_minute_stats,
    stream_node_sessions,
)
from loadlens.streaming.notices import stream_run_notices

__all__ = [
    "anomalous_minutes",
    "archive_audit",
    "archive_dashboard",
    "archive_logs_load",
    "archive_metrics_load",
    "archive_metrics_merge",
    "cache_hit_rate",
    "cache_warmup",
    "client_server_throughput",
    "concurrent_runs",
    "config_comparison",
    "current_state_upsert",
    "elapsed_baseline",
    "engine_head_to_head",
    "eviction_risk_model",
    "export_late_loss",
    "fleet_metric_pool",
    "group_member_reconciliation",
    "hit_rate_history",
    "latency_frontier",
    "latency_percentiles",
    "loadgen_bottleneck",
    "log_ingest",
    "log_patterns",
    "log_preview_sample",
    "log_retention",
    "log_search",
    "log_template_mining",
    "lost_members",
    "memory_fill_forecast",
    "metric_correlations",
    "metric_ingest",
    "metric_percentiles",
    "metric_spikes",
    "minute_stats_upsert",
    "network_saturation",
    "node_command_rates",
    "node_imbalance",
    "read_failure_report",
    "regression_root_cause",
    "resource_liveness",
    "resource_usage",
    "run_dashboard",
    "run_lifecycle",
    "run_profile_clusters",
    "run_reconciliation",
    "run_registry_check",
    "run_regressions",
    "run_scorecard",
    "run_selectors",
    "run_series",
    "saturation_episodes",
    "scaling_curve",
    "series_cardinality",
    "series_catalog",
    "series_gaps",
    "series_statistics",
    "setup_speed_ranking",
    "similar_runs",
    "slow_command_summary",
    "slow_key_heavy_hitters",
    "slowest_commands",
    "start_admission",
    "start_event_routing",
    "state_intervals",
    "stats_rollup",
    "steady_state_throughput",
    "stream_derived_metrics",
    "stream_leak_watch",
    "stream_log_export",
    "stream_minute_stats",
    "stream_node_sessions",
    "stream_run_dashboard",
    "stream_run_notices",
    "stream_slow_command_load",
    "stream_start_admission",
    "task_utilisation",
    "teardown_audit",
    "teardown_lag",
    "throughput_change_points",
    "throughput_model",
    "traffic_reconciliation",
    "unexported_samples",
    "verification_schedule",
    "warning_context",
    "workload_conformance",
]
