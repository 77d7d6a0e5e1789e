"""A small synthetic dataset covering the edge cases that the input schemas allow.

Timestamps are drawn from a coarse grid and names from short lists, so that ties, window boundaries
and key collisions are common. The malformed JSON, CSV and log text is intentional.
"""

from __future__ import annotations

import json
import random
from datetime import timedelta

from loadlens import conventions as names
from loadlens.conventions import (
    CLUSTER_DIMENSION,
    GROUP_DIMENSION,
    NODE_DIMENSION,
    SERVICE_DIMENSION,
)
from tests.building import (
    parse_utc,
    make_deployment,
    make_log_event,
    members,
    make_rule,
    make_run,
    sample,
    make_state,
)

# Shortly before midnight, and before the default cutoff of the incremental export.
START = parse_utc("2024-03-19 23:30")
CLUSTERS = ["a", "a-0001", "b", "é 🚀"]
NODES = ["a-001", "a-001", "a-002", "a-0001-001", "b-001", "b-001", "b-002"]
NODES += ["a-00x", "é 🚀-001", None]
DELAYS_S = [1, 1, 1, 1, 20, 300, 300.001, 900, -30, -7200, 90_000, 2_000_000]

MESSAGES = [
    None,
    "",
    "\n",
    "two\nlines\n\n",
    "bar 10%\rbar 100%\r\n",
    "é ключ 3.5-x1 v.2 — done \u2028 next ٣",
    "progress rate=5 latency_us=7 elapsed_s=1 ",
    "progress rate=1234567890123456 latency_us=7 elapsed_s=1",
    "progress rate=999999999999999 latency_us=999999999999999 elapsed_s=0\r\n\n",
    "progress rate=0 latency_us=0 elapsed_s=3",
    "progress rate=٣ latency_us=7 elapsed_s=1",
    '{"CacheClusterId":"a-001","DurationUs":5,"Command":"GET"',
    '{"CacheClusterId":"a-001","DurationUs":5,"Command":"GET"} and more',
    '{"CacheClusterId":"a-001","DurationUs":5,"Command":"GET"},{"_end":1}',
    '[{"CacheClusterId":"a-001","DurationUs":5,"Command":"GET"}]',
    "{'CacheClusterId':'a-001','DurationUs':5,'Command':'GET'}",
    '{"CacheClusterId":"a-001","DurationUs":"5","Command":"GET"}',
    '{"CacheClusterId":"a-001","DurationUs":5.0,"Command":"GET"}',
    '{"CacheClusterId":"a-001","DurationUs":5e2,"Command":"GET"}',
    '{"CacheClusterId":"a-001","DurationUs":-5,"Command":"GET"}',
    '{"CacheClusterId":"a-001","DurationUs":1000000000000000,"Command":"GET"}',
    '{"CacheClusterId":7,"DurationUs":5,"Command":"GET"}',
    '{"cacheclusterid":"a-001","DurationUs":5,"Command":"GET"}',
    '{"inner":{"CacheClusterId":"a-001","DurationUs":5,"Command":"GET"}}',
    ' {"CacheClusterId":"a-001","\\u0044urationUs":0,"Command":"straße","Key":12}\n',
    '{"CacheClusterId":"a-001","DurationUs":9,"Command":"g\\u0065t","Key":"\\"\\u00e9\\n"}',
    '{"CacheClusterId":"a-001","LogLevel":"warning","Message":"lower case"}',
    '{"CacheClusterId":"a-001","LogLevel":"WARNING","Message":{"not":"text"}}',
    '{"CacheClusterId":null,"LogLevel":"WARNING"}',
    '{"Type":"Task","TaskId":4,"CpuUtilized":1,"CpuReserved":2}',
    '{"Type":"Task","TaskId":"t9","CpuUtilized":"1","CpuReserved":2,"MemoryReserved":true}',
]

METRIC_RECORDS = [
    "2024-02-05T10:07:00+00:00,AWS/ElastiCache,CacheHits,{stat},{value},Count,CacheClusterId=n1",
    "2024-02-05T10:07:00+00:00,AWS/ElastiCache,CacheMisses,{stat},{value},,CacheClusterId=n1",
    "2024-02-16T00:00:00+00:00,AWS/ElastiCache,CacheHits,{stat},{value},Count,CacheClusterId=n;x=1",
    '"2024-02-05T10:08:00+00:00","",Odd,"{stat}","{value}", pad ,"a=1,""2"""',
    '2024-02-05T10:08:00+00:00,N,in"side,{stat},{value},Count,',
    "2024-02-30T10:07:00+00:00,N,M,{stat},{value},Count,",
    "2024-02-05T10:07:60+00:00,N,M,{stat},{value},Count,",
    "2024-02-05T10:07:00Z,N,M,{stat},{value},Count,",
    "2024-02-05T10:07:00+00:00,N,M,{stat},{value},Count",
    "2024-02-05T10:07:00+00:00,N,M,{stat},{value},Count,,extra",
    '2024-02-05T10:07:00+00:00,N,M,{stat},{value},Count,"open',
]
METRIC_VALUES = [
    "2.0",
    "5",
    "0.0",
    "7.5e+1",
    "-.5",
    "3.",
    "1e999",
    "nan",
    " 1",
    "1d",
    "0x1p3",
    "",
]

LOG_FILES = [
    "",
    "LogGroup: only a header",
    "LogGroup: \n",
    "no header\n[2024-02-05T10:07:09] [s] lost\n",
    "Error fetching logs from g: denied\n",
    "LogGroup: g\r\nstray\n\n[2024-02-05T10:07:09] [] a\r\n\nError fetching logs from g: x\nb\n\n",
    "LogGroup: g\n[2024-02-05T10:07:09.120000] [s]] [t] é\n[2024-02-30T10:07:09] [s] no such day\n"
    "[2024-02-05T10:07:09.12] [s] short\n[2024-02-05T10:07:09] [s]\n[2024-02-05T10:07:09] [s] ",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table. Streaming tables are sorted by ingestion time."""
    rng = random.Random(seed)
    return {
        "runs": _generate_runs(rng),
        "group_members": [
            members("a", "a-001", "a-001", None, "a-003"),
            members("a", "a-001", "a-0001-001", ""),
            members("b", "b-001", "b-002", "a-001"),
            members("a-0001"),
            {"cluster_id": "é 🚀", "member_clusters": None},
            members("ancient", "a-002"),
        ],
        "metric_samples": sorted(
            _generate_samples(rng), key=lambda row: row["ingested_at"]
        ),
        "log_events": sorted(_generate_logs(rng), key=lambda row: row["ingested_ms"]),
        "selectors": _generate_selectors(rng),
        "start_rules": [
            make_rule("a", 3),
            make_rule("twin-of-a", 2, 1, service="a"),
            make_rule("a-0001", 1, 0),
            make_rule("b", 0),
            make_rule("backwards", -4, service="b"),
            make_rule("é 🚀", None),
        ],
        "lifecycle_events": sorted(
            _generate_deployments(rng), key=lambda row: row["ingested_at"]
        ),
        "resource_states": _generate_states(rng),
        "export_archive": _generate_archive(rng),
        "archive_runs": [
            {
                "record_id": n,
                "cluster_id": "c",
                "export_time": parse_utc(f"{day} 11:00"),
            }
            | {"node_type": node_type}
            for n, (day, node_type) in enumerate(
                [
                    ("2024-02-05", None),
                    ("2024-02-05", "cache.t4g.micro"),
                    ("2024-02-06", "cache.zero"),
                    ("2024-02-06", None),
                    ("2024-02-16", "CACHE.T4G.MICRO"),
                ]
            )
        ],
        "node_limits": [
            {
                "node_type": "cache.t4g.micro",
                "limit_mb_per_s": 625.0,
                "limit_gbps": 5.0,
            },
            {"node_type": "cache.zero", "limit_mb_per_s": 0.0, "limit_gbps": 0.0},
        ],
        "dashboard_lines": _generate_dashboard_lines(rng),
    }


def _random_timestamp(rng: random.Random, step_s: int = 15):
    return START + timedelta(seconds=step_s * rng.randrange(3600 // step_s))


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 8)


def _generate_runs(rng: random.Random) -> list[dict]:
    runs = [
        make_run(
            run_id,
            rng.choice(["a", "a", "b", *CLUSTERS]),
            _random_timestamp(rng, 150),
            duration_minutes=rng.choice([None, -3, 0, 5, 10, 20, 30]),
            node_type=rng.choice(
                ["cache.t4g.micro", "cache.t4g.micro", "cache.zero", ""]
            ),
            prefix=rng.choice([None, "", "team/", "../", "/abs//"]),
            retention_days=rng.choice([None, 0, 23, 24]),
            engine=rng.choice(["redis", "valkey", "valkey", "Redis"]),
            engine_version=rng.choice(["7", "8"]),
        )
        for run_id in range(1, 25)
    ]
    return runs + [
        make_run(
            25, "a", "2024-03-20 00:00", log_groups=None, verify_time=None, shards=0
        ),
        make_run(26, "a", "2024-03-20 00:00:00.000001", replicas=6, task_count=101),
        make_run(
            27,
            "b",
            "2024-03-20 00:10",
            log_groups={"loadgen": "", "elasticache": "/loadgen/a"},
        ),
        make_run(
            28,
            "silent",
            "2024-04-02 00:00",
            log_groups={"other": "/unowned", "loadgen": None},
        ),
        make_run(
            29,
            "ancient",
            "2024-04-03 00:00",
            duration_minutes=200_000,
            set_get_ratio="all",
        ),
    ]


def _random_dimensions(rng: random.Random) -> dict | None:
    node = rng.choice(NODES)
    cluster = rng.choice(CLUSTERS)
    loadgen = cluster + names.LOADGEN_SUFFIX
    return rng.choice(
        [
            None,
            {},
            {NODE_DIMENSION: node},
            {GROUP_DIMENSION: cluster},
            {NODE_DIMENSION: node, GROUP_DIMENSION: cluster},
            {GROUP_DIMENSION: cluster, NODE_DIMENSION: node},
            {CLUSTER_DIMENSION: loadgen},
            {SERVICE_DIMENSION: loadgen, CLUSTER_DIMENSION: loadgen},
            {
                CLUSTER_DIMENSION: loadgen,
                SERVICE_DIMENSION: rng.choice(["b-loadgen", loadgen]),
                "TaskId": "t",
            },
            rng.choice(
                [{"A": "x;A1=y"}, {"A1": "y", "A": "x"}, {"A": None}, {"A": ""}]
            ),
            {"q": 'say "é", \\ 🚀', "Q": " "},
        ]
    )


def _generate_samples(rng: random.Random) -> list[dict]:
    def random_value(metric: str) -> float:
        if metric in (names.BYTES_IN, names.BYTES_OUT):
            return rng.choice([0, 1, 2, 3, 5]) * 12_500_000_000.0
        return float(rng.choice([0, 0, 1, 40, 41, 89, 90, 95, 100, 100, 700, -2]))

    cache_metrics = [
        *names.COMMANDS[:3],
        names.CACHE_HITS,
        names.CACHE_MISSES,
        names.CPU_UTILIZATION,
        names.MEMORY_USAGE,
    ]
    cache_metrics += [names.BYTES_IN, names.BYTES_OUT, names.EVICTIONS]
    rows = []
    for metric in rng.choices(cache_metrics, k=3000):
        delay_s = rng.choice(DELAYS_S)
        rows.append(
            sample(
                _random_timestamp(rng),
                metric,
                random_value(metric),
                rng.choice(NODES),
                delay_s,
            )
        )
    for _ in range(2500):
        rows.append(
            sample(
                _random_timestamp(rng) - timedelta(microseconds=rng.choice([0, 0, 1])),
                rng.choice(
                    [
                        names.CPU_UTILIZATION,
                        names.CPU_UTILIZATION,
                        names.CACHE_HITS,
                        "a,b",
                        " ",
                        "",
                        None,
                    ]
                ),
                rng.choice(
                    [1.5, 92.0, 95.0, 1e7, 2.0**-15, None, float("nan"), float("-inf")]
                ),
                delay_s=rng.choice(DELAYS_S),
                namespace=_random_namespace(rng),
                dimensions=_random_dimensions(rng),
                unit=rng.choice([None, "None", "", "Count"]),
            )
        )
    for metric in rng.choices(
        ["NetworkTxBytes", "NetworkRxBytes", names.BYTES_IN], k=400
    ):
        series = {
            "namespace": _random_namespace(rng),
            "dimensions": _random_dimensions(rng),
        }
        rows.append(
            sample(
                _random_timestamp(rng), metric, random_value(names.BYTES_IN), **series
            )
        )
    return _with_duplicates(rng, rows)


def _random_namespace(rng: random.Random) -> str:
    known_namespaces = [
        names.CACHE_NAMESPACE,
        names.SERVICE_NAMESPACE,
        names.TASK_NAMESPACE,
    ]
    return rng.choice([*known_namespaces, *known_namespaces, "", "007"])


def _generate_logs(rng: random.Random) -> list[dict]:
    def random_message() -> str | None:
        value = rng.randrange(40)
        node = rng.choice(["a-001", "b-002", "nowhere"])
        slow_log = {
            NODE_DIMENSION: node,
            "DurationUs": value,
            "Command": rng.choice(["GET", "get", "SET"]),
        }
        cpu_usage = {"CpuUtilized": value / 4, "CpuReserved": rng.choice([256, 0, -1])}
        return rng.choice(
            [
                rng.choice(MESSAGES),
                rng.choice(MESSAGES),
                f"progress rate={value} latency_us={value * 7} elapsed_s=1\n",
                json.dumps({**slow_log, "Key": rng.choice(["k", "K", "", None])}),
                json.dumps(
                    {
                        NODE_DIMENSION: node,
                        "LogLevel": "WARNING",
                        "Message": "held → late",
                    }
                ),
                json.dumps(
                    {"Type": "Task", "TaskId": node, "MemoryUtilized": 1e2, **cpu_usage}
                ),
            ]
        )

    log_groups = [
        f"/{artefact}/{cluster}"
        for artefact in names.LOG_ARTEFACTS
        for cluster in "aab"
    ]
    rows = [
        make_log_event(
            event_id,
            _random_timestamp(rng)
            + timedelta(milliseconds=rng.choice([0, 0, 120, -1])),
            random_message(),
            rng.choice([*log_groups, "/unowned", ""]),
            rng.choice([None, "", "s", "S", "\uffff", "🚀"]),
            rng.choice(DELAYS_S),
        )
        for event_id in rng.sample(range(-100, 10_000), 1500)
    ]
    return _with_duplicates(rng, rows)


def _generate_selectors(rng: random.Random) -> list[dict]:
    selectors = [
        {
            "run_id": rng.choice([1, 2, 3, 26, 29, 404]),
            "artefact": rng.choice(["mine", "mine", "../up", ""]),
            "namespace": _random_namespace(rng),
            "dimensions": rng.choice(
                [_random_dimensions(rng)] * 5 + [{"TaskId": "t", "No": "x"}]
            ),
            "metric_names": rng.choice(
                [
                    None,
                    [],
                    [None],
                    [""],
                    [names.CPU_UTILIZATION, None, names.CPU_UTILIZATION],
                ]
            ),
        }
        for _ in range(120)
    ]
    return [
        {"selector_id": n, **row}
        for n, row in enumerate(_with_duplicates(rng, selectors))
    ]


def _generate_deployments(rng: random.Random) -> list[dict]:
    edge_case_overrides = [
        {"source": "AWS.ECS"},
        {"detail": None},
        {"detail": {"event_name": None}},
        {"resources": None},
        {"resources": [None, "service/a", "service/b", "service/a"]},
    ]
    rows = [
        make_deployment(
            event_id,
            _random_timestamp(rng),
            rng.choice(CLUSTERS),
            rng.choice(DELAYS_S),
            **rng.choice([{}] * 15 + edge_case_overrides),
        )
        for event_id in rng.sample(range(10_000), 500)
    ]
    return _with_duplicates(rng, rows)


def _generate_states(rng: random.Random) -> list[dict]:
    return [
        make_state(
            state_id,
            _random_timestamp(rng, 150) + timedelta(days=rng.choice([0, 0, 0, 0, 1])),
            rng.choice(["found"] * 8 + ["not_found", "error", "FOUND"]),
            rng.choice(["service", "service", "service", "cache", "cache", "queue"]),
            rng.choice([*CLUSTERS, "twin-of-a", "backwards"]),
            running_count=rng.choice([1, 1, 1, 1, 1, 2, 0, -1, None]),
            desired_count=rng.choice([1, 1, 1, 1, 1, 1, 0, None]),
            status=rng.choice(["unknown", None, None, "ACTIVE"]),
            error=rng.choice([None, "100% timeout"]),
        )
        for state_id in rng.sample(range(10_000), 500)
    ]


def _generate_archive(rng: random.Random) -> list[dict]:
    def make_metric_file() -> str:
        records = [
            rng.choice(METRIC_RECORDS).format(
                stat=rng.choice([*names.STATISTICS, "Sum", "sum"]),
                value=rng.choice(METRIC_VALUES),
            )
            for _ in range(rng.choice([0, 80, 80]))
        ]
        lines = ["Timestamp,Namespace,MetricName,Stat,Value,Unit,Dimensions", *records]
        return "\r\n".join(lines) + rng.choice(["\r\n", ""])

    folders = [
        "x/20240205-110000/",
        "20240216-110000/",
        "920240216-110000/",
        "20240230-110000/",
    ]
    folders.append("a+b %20/20240205-110000/logs/20240206-110000/")
    suffixes = [before + "c" + after for before, after in names.ARTEFACT_KEYS.values()]
    suffixes += [
        "metrics/-ecs.csv",
        "metrics/-ecs-ecs.csv",
        "metrics/x/c.csv",
        "logs/.txt",
    ]
    suffixes += [
        "logs/other/c.txt",
        "logs/elasticache.txt",
        "metrics/c.txt",
        "metrics/c.csv.bak",
    ]
    suffixes += ["logs/c.txt.00001", "metrics/c.csv.00001"]
    keys = [folder + suffix for folder in folders for suffix in suffixes]
    return [
        {
            "object_key": key,
            "last_modified": parse_utc(rng.choice(["2024-02-14", "2024-02-15"])),
            "body": (
                make_metric_file()
                if ".csv" in key
                else LOG_FILES[index % 13 % len(LOG_FILES)]
            ),
        }
        for index, key in enumerate(keys)
    ]


def _generate_dashboard_lines(rng: random.Random) -> list[dict]:
    formulas = [
        "average",
        "minimum",
        "maximum",
        "sum",
        "per_second",
        "mib_per_s",
        "gbps",
    ]
    formulas += ["share_pct", "share_pct", "limit_mb_per_s", "limit_gbps", "median"]
    metrics = [
        [names.CPU_UTILIZATION],
        [names.CACHE_HITS, names.CPU_UTILIZATION, names.CACHE_HITS],
        [None, names.CACHE_HITS],
        [],
    ]
    return [
        {
            "line_name": f"line{index}",
            "panel": f"panel{index % 7}",
            "namespace": _random_namespace(rng),
            "series_level": rng.choice(["node", "node", "cluster", "service", "group"]),
            "metric_names": rng.choice(metrics),
            "formula": formulas[index % len(formulas)],
            "period_s": rng.choice([60, 300, 300, 7, 0]),
        }
        for index in range(120)
    ]
