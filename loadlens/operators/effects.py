"""Estimate the effect of each setup, controlling for the workloads it was tested with.

The model is ``y = a[workload] + b[setup]``, with a ridge penalty of 1 on every ``a`` and ``b``.
Given the ``b``, each ``a`` has a closed form. Substituting it leaves a positive definite system
in the ``b`` alone, whose size does not depend on the number of runs or workloads::

    (n[s] + 1) b[s] - sum over w, t of n[w,s] n[w,t] / (n[w] + 1) b[t] = target[s]
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    try_divide,
)

from loadlens.storage import checkpoint

MAX_DIRECT_SETUPS = 500
_RESIDUAL_TOLERANCE = 1e-10


def estimate_setup_effects(
    observations: DataFrame, max_direct: int = MAX_DIRECT_SETUPS
) -> DataFrame:
    """Return each setup's ``run_count, workloads, effect`` from rows of ``workload, setup, y``.

    ``y`` is mean-centred first. With up to ``max_direct`` setups, the system is solved directly on
    the driver; larger systems use a distributed conjugate gradient solver.
    """
    aggs = [count("*").alias("n"), F.sum("y").alias("y")]
    cells = checkpoint(observations.groupBy("workload", "setup").agg(*aggs))
    mean = cells.agg(try_divide(F.sum("y"), F.sum("n"))).scalar()
    workload_window = Window.partitionBy("workload")
    cells = cells.withColumns(
        {
            "y": col("y") - col("n") * mean,
            "share": col("n") / (F.sum("n").over(workload_window) + 1),
        }
    )
    setups = checkpoint(
        cells.withColumn(
            "target", col("y") - col("share") * F.sum("y").over(workload_window)
        )
        .groupBy("setup")
        .agg(
            F.sum("n").alias("run_count"),
            count("*").alias("workloads"),
            F.sum("target").alias("target"),
        )
        .withColumn("number", monotonically_increasing_id())
    )
    cells = cells.join(setups, "setup").select("workload", "number", "n", "share")
    solve = _solve_directly if setups.count() <= max_direct else _solve_iteratively
    effects = setups.join(solve(setups, cells), "number")
    return effects.select("setup", "run_count", "workloads", "effect")


def _solve_directly(setups: DataFrame, cells: DataFrame) -> DataFrame:
    setup_table = (
        setups.select("number", "run_count", "target").toArrow().sort_by("number")
    )
    coupling = (
        cells.select("workload", col("number").alias("other"), "n")
        .join(cells.drop("n"), "workload")
        .groupBy("number", "other")
        .agg(F.sum(col("share") * col("n")).alias("weight"))
        .toArrow()
    )
    setup_ids = setup_table["number"].to_numpy()
    row_idx, col_idx = (
        np.searchsorted(setup_ids, coupling[name]) for name in ("number", "other")
    )
    matrix = np.diag(setup_table["run_count"].to_numpy() + 1.0)
    matrix[row_idx, col_idx] -= coupling["weight"].to_numpy()
    effects = np.linalg.solve(matrix, setup_table["target"].to_numpy())
    return setups.sparkSession.createDataFrame(
        pa.table({"number": setup_ids, "effect": effects})
    )


def _solve_iteratively(setups: DataFrame, cells: DataFrame) -> DataFrame:
    cells = checkpoint(cells)
    residual = col("residual")
    direction = col("direction")
    matvec = col("image")
    state = setups.withColumns(
        {"effect": lit(0.0), "residual": col("target"), "direction": col("target")}
    )
    sq_norm = state.agg(F.sum(residual * residual)).first()[0]
    while sq_norm > _RESIDUAL_TOLERANCE**2:
        coupling_term = col("share") * F.sum(col("n") * direction).over(
            Window.partitionBy("workload")
        )
        coupling = cells.join(state, "number").select(
            "number", coupling_term.alias("pull")
        )
        state = checkpoint(
            state.join(
                coupling.groupBy("number").agg(F.sum("pull").alias("pull")), "number"
            )
            .withColumn("image", (col("run_count") + 1) * direction - col("pull"))
            .drop("pull")
        )
        step_size = sq_norm / state.agg(F.sum(direction * matvec)).first()[0]
        state = state.withColumns(
            {
                "effect": col("effect") + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        )
        prev_sq_norm = sq_norm
        sq_norm = state.agg(F.sum(residual * residual)).first()[0]
        state = state.withColumn(
            "direction", residual + sq_norm / prev_sq_norm * direction
        )
    return state.select("number", "effect")
