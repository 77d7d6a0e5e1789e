"""Test every job that has an exact result against its reference SQL on several datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from loadlens import jobs
from loadlens.expected import load_expected_sql, has_expected_sql
from tests.building import write_tables
from tests.comparing import assert_same_rows, run_sql

EXACT_JOBS = [name for name in jobs.__all__ if has_expected_sql(getattr(jobs, name))]
SLOW_PLAN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(
    scope="module", params=["sample", "awkward", "awkward_spread_out", "empty"]
)
def outcomes(request, spark, spread_out, sample_dir, awkward_dir, tmp_path_factory):
    """Map each job name to a future of its actual rows, expected rows and physical plan.

    The jobs are small, so several run concurrently.
    """
    session = spread_out if request.param.endswith("spread_out") else spark
    data_dir = sample_dir if request.param == "sample" else awkward_dir
    if request.param == "empty":
        data_dir = write_tables(tmp_path_factory.mktemp("empty"))

    def run_job(job):
        result_df = job(session, data_dir)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        return result_df.toArrow(), run_sql(data_dir, load_expected_sql(job)), plan

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_job, getattr(jobs, name)) for name in EXACT_JOBS}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_returns_expected_rows_without_slow_operators(outcomes, name):
    actual, expected, plan = outcomes[name].result()
    assert_same_rows(actual, expected)
    assert not [operator for operator in SLOW_PLAN_OPERATORS if operator in plan]
