"""Naming conventions and defaults shared by the telemetry producers and the jobs."""

# Metric namespaces: the cache under test, the load service and the load tasks.
CACHE_NAMESPACE = "AWS/ElastiCache"
SERVICE_NAMESPACE = "AWS/ECS"
TASK_NAMESPACE = "ECS/ContainerInsights"

# Dimension names.
NODE_DIMENSION = "CacheClusterId"
GROUP_DIMENSION = "ReplicationGroupId"
CLUSTER_DIMENSION = "ClusterName"
SERVICE_DIMENSION = "ServiceName"

# A run's load cluster and load service are both named after its cache, with this suffix.
LOADGEN_SUFFIX = "-loadgen"

# Cache metrics that the analyses refer to by name.
CACHE_HITS = "CacheHits"
CACHE_MISSES = "CacheMisses"
CPU_UTILIZATION = "CPUUtilization"
MEMORY_USAGE = "DatabaseMemoryUsagePercentage"
EVICTIONS = "Evictions"
SWAP_USAGE = "SwapUsage"
CONNECTIONS = "CurrConnections"
NEW_CONNECTIONS = "NewConnections"
FRAGMENTATION = "MemoryFragmentationRatio"
REPLICATION_LAG = "ReplicationLag"
BYTES_IN = "NetworkBytesIn"
BYTES_OUT = "NetworkBytesOut"
GET_COMMANDS = "GetTypeCmds"
SET_COMMANDS = "SetTypeCmds"
TYPED_COMMANDS = (
    "HashBasedCmds",
    "ListBasedCmds",
    "SetBasedCmds",
    "SortedSetBasedCmds",
)
COMMANDS = (GET_COMMANDS, SET_COMMANDS, *TYPED_COMMANDS)

# Exported statistics in file order, mapped to their column names.
STATISTICS = {
    "Average": "average",
    "Sum": "total",
    "Maximum": "maximum",
    "Minimum": "minimum",
}
NO_UNIT = "None"

# The six export artefacts, mapped to the object key's prefix and suffix around the cluster id.
ARTEFACT_KEYS = {
    "cache_metrics": ("metrics/", ".csv"),
    "loadgen_metrics": ("metrics/", "-ecs.csv"),
    "loadgen": ("logs/", ".txt"),
    "container_insights": ("logs/container-insights/", ".txt"),
    "elasticache": ("logs/elasticache/", ".txt"),
    "lambda_shutdown_scheduler": ("logs/lambda-shutdown-scheduler/", ".txt"),
}
METRIC_ARTEFACTS = ("cache_metrics", "loadgen_metrics")
LOG_ARTEFACTS = tuple(name for name in ARTEFACT_KEYS if name not in METRIC_ARTEFACTS)

# Defaults for settings that a run or a start rule omits.
DEFAULT_PREFIX = "exports/"
DEFAULT_DURATION_MINUTES = 60
DEFAULT_RETENTION_DAYS = 7
EXPORT_BUFFER_MINUTES = 5
VERIFY_GRACE_MINUTES = 15
DEFAULT_LIMIT_MB_PER_S = 0.0
DEFAULT_LIMIT_GBPS = 10.0

# A row is late if it is ingested more than this long after its event time.
ALLOWED_LATENESS_MINUTES = 5

# Two runs have the same workload if they match on all of these columns.
WORKLOAD_COLUMNS = (
    "shards",
    "replicas",
    "tls",
    "task_count",
    "task_cpu",
    "thread_count",
    "client_count",
    "request_depth",
    "data_size",
    "set_get_ratio",
    "key_pattern",
)
# Columns that identify the cache configuration under test.
SETUP_COLUMNS = ("node_type", "engine", "engine_version")
