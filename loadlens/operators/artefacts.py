"""Build a run's six standard artefacts and join samples and log events to them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat,
    inline,
    lit,
    nullif,
    octet_length,
    posexplode,
    struct,
    when,
)

from loadlens import conventions as names
from loadlens.functions.dimensions import get_dimension
from loadlens.functions.formats import object_key
from loadlens.operators.joins import WINDOW_COLUMNS, join_windows
from loadlens.operators.runs import with_export_window
from loadlens.operators.selectors import cache_selectors, loadgen_selectors
from loadlens.operators.series import PER_SAMPLE_COLUMNS, filter_valid_samples
from loadlens.session import run_concurrently


def expand_run_artefacts(
    runs: DataFrame, artefacts: Sequence[str] = tuple(names.ARTEFACT_KEYS)
) -> DataFrame:
    """Return one row per run and ``artefact``, with ``object_key``, ``log_group`` and the window.

    A log artefact with a missing or empty log group is not configured and has a null object key.
    """
    structs = []
    for artefact in artefacts:
        key = object_key(artefact)
        log_group = lit(None).cast("string")
        if artefact in names.LOG_ARTEFACTS:
            log_group = nullif(col("log_groups")[artefact], lit(""))
            key = when(log_group.isNotNull(), key)
        artefact_col = lit(artefact).alias("artefact")
        structs.append(
            struct(artefact_col, key.alias("object_key"), log_group.alias("log_group"))
        )
    return with_export_window(runs).select("*", inline(array(*structs)))


def get_run_files(
    runs: DataFrame, artefacts: Sequence[str] = tuple(names.ARTEFACT_KEYS)
) -> DataFrame:
    """Return each run's configured artefacts, which are those that produce an output file."""
    return expand_run_artefacts(runs, artefacts).filter(col("object_key").isNotNull())


def build_export_manifest(runs: DataFrame, file_stats: DataFrame) -> DataFrame:
    """Return six rows per run: each artefact's object key, left-joined to its ``file_stats``."""
    artefacts = expand_run_artefacts(runs).select("run_id", "artefact", "object_key")
    return artefacts.join(file_stats, ["run_id", "artefact"], "left").fillna(0)


def series_match_keys() -> Column:
    """Return the join keys that match a row's series to standard selectors; some may be null.

    Standard selectors use fixed dimensions, so the containment check reduces to an equi-join. This
    lets the standard artefacts skip series discovery and scan the samples once.
    """

    def build_match_key(*dimensions: str) -> Column:
        # Length-prefix each value so that different combinations cannot collide.
        parts = [col("namespace")]
        for name in dimensions:
            value = get_dimension(name)
            parts += [
                lit(f"/{name}:"),
                octet_length(value).cast("string"),
                lit("="),
                value,
            ]
        return concat(*parts)

    namespace = col("namespace")
    return (
        when(
            namespace == names.CACHE_NAMESPACE,
            array(
                build_match_key(names.GROUP_DIMENSION),
                build_match_key(names.NODE_DIMENSION),
            ),
        )
        .when(
            namespace == names.SERVICE_NAMESPACE,
            array(build_match_key(names.CLUSTER_DIMENSION, names.SERVICE_DIMENSION)),
        )
        .when(
            namespace == names.TASK_NAMESPACE,
            array(build_match_key(names.CLUSTER_DIMENSION)),
        )
    )


def build_standard_selectors(runs: DataFrame, members: DataFrame) -> DataFrame:
    """Return the selectors for both metric artefacts: cache and load generator."""
    return cache_selectors(runs, members).union(loadgen_selectors(runs))


def get_run_match_keys(runs: DataFrame, selectors: DataFrame) -> DataFrame:
    """Return each run's distinct selector join keys (``claim``) with its export window."""
    match_keys = selectors.select(
        "run_id", "artefact", array_max(series_match_keys()).alias("claim")
    )
    windows = with_export_window(runs).select("run_id", "cluster_id", *WINDOW_COLUMNS)
    return match_keys.distinct().join(windows, "run_id")


def join_samples_to_artefacts(
    samples: DataFrame, runs: DataFrame, selectors: DataFrame, times_only: bool = False
) -> DataFrame:
    """Join samples, valid or not, to each ``run_id, artefact`` whose standard selectors match.

    A series that references both a run's group and one of its members matches on the group only.
    With ``times_only``, samples keep only their time columns. All series with the same join key
    then share packed rows, which are small enough to materialize instead of scanning twice.
    """
    keyed_samples = samples.select(
        "*", posexplode(series_match_keys()).alias("claim_rank", "claim")
    )
    group = get_dimension(names.GROUP_DIMENSION)
    if times_only:
        # Keep ``day``: the join uses it for partition pruning on ingested tables.
        time_cols = [
            name for name in ("day", "ts", "ingested_at") if name in samples.columns
        ]
        keyed_samples = keyed_samples.select(
            *time_cols, "claim_rank", "claim", group.alias("_group")
        )
        group = col("_group")
    run_keys = get_run_match_keys(runs, selectors)
    matched = join_windows(
        keyed_samples,
        run_keys,
        ["claim"],
        varying=PER_SAMPLE_COLUMNS,
        store_packs=times_only,
    )
    is_member_match = col("claim_rank") > 0
    is_group_match = group.eqNullSafe(col("cluster_id"))
    return matched.filter(~(is_member_match & is_group_match)).drop(
        "claim_rank", "claim", "_group"
    )


def join_logs_to_files(
    logs: DataFrame, files: DataFrame, carry: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Join log rows to ``get_run_files`` output, adding ``artefact`` and the ``carry`` columns."""
    return join_windows(
        logs,
        files.select(*carry, "artefact", "log_group", *WINDOW_COLUMNS),
        ["log_group"],
    )


def join_logs_to_runs(
    logs: DataFrame,
    runs: DataFrame,
    artefacts: Sequence[str] = names.LOG_ARTEFACTS,
    carry: Sequence[str] = ("run_id",),
) -> DataFrame:
    """Join log rows to each run and artefact with a matching log group and export window."""
    return join_logs_to_files(logs, get_run_files(runs, artefacts), carry)


def get_artefact_records(
    samples: DataFrame, logs: DataFrame, runs: DataFrame, members: DataFrame
) -> DataFrame:
    """Return ``run_id, artefact, window_end, ingested_at`` per valid sample and distinct event."""
    selectors = build_standard_selectors(runs, members)
    matched_samples, matched_logs = run_concurrently(
        runs.sparkSession,
        lambda: join_samples_to_artefacts(
            filter_valid_samples(samples), runs, selectors, times_only=True
        ),
        lambda: join_logs_to_runs(logs, runs),
    )
    columns = ["run_id", "artefact", "window_end", "ingested_at"]
    events = matched_logs.select(*columns, "event_id").distinct()
    return matched_samples.select(columns).union(events.select(columns))
