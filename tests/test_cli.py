"""Test the command-line interface."""

from __future__ import annotations

import pytest

from loadlens import cli, jobs
from tests.building import members, make_run, sample


def test_runs_job_with_options_and_writes_result(spark, make_data, output, capsys):
    data_dir = make_data(
        runs=[make_run(1)],
        group_members=[members("c", "c-001")],
        metric_samples=[
            sample("00:01", "CacheHits", 3.0),
            sample("00:50", "CacheMisses", 1.0),
        ],
    )
    cli.main(["cache_hit_rate", data_dir, "--output", output, "--set", "period_s=3600"])
    assert "75.0" in capsys.readouterr().out
    assert spark.read.parquet(f"{output}/cache_hit_rate").count() == 1


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["cache_hit_rate", "data", "--set", "colour=red"], "colour"),
    ],
)
def test_invalid_arguments_are_reported_before_job_runs(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert complaint in capsys.readouterr().err


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name}: " in help_text for name in jobs.__all__)
