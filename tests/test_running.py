"""Tests for the CLI and the shared workspace directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from curbside import cli, workspace
from tests.comparison import to_sorted_rows


def test_cli_runs_job_with_options_and_saves_result(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    options = ["--periods", "early=2017-2018,late=2024", "--single-file"]
    paths = ["--output-dir", str(tmp_path), "--save", str(tmp_path / "totals")]
    cli.main(["export_period_csv", odd_dir, *options, *paths])
    totals = spark.read.parquet(str(tmp_path / "totals")).select("period", "year")
    assert to_sorted_rows(totals) == [("early", 2017), ("early", 2018), ("late", 2024)]


def test_cli_parses_lists_and_boolean_flags():
    arguments = (
        "enrich_services_holiday_weather in --years 2020 2021 --no-deep-check".split()
    )
    options = cli.build_parser().parse_args(arguments)
    assert (options.data_dir, options.years, options.deep_check) == (
        "in",
        [2020, 2021],
        False,
    )


@pytest.mark.parametrize(
    "periods", ["2016-2019", "a=2021-2019", "a=2016-20199", "a=2016,a=2017"]
)
def test_cli_rejects_malformed_periods(periods):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["export_period_csv", "in", "--periods", periods])


def test_workspace_uses_configured_checkpoint_dir(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(shared_dir.rglob("part-*"))
    workspace.store(workspace.materialize(spark.range(0, 3, 1, 1)))
    assert len(set(shared_dir.rglob("part-*")) - before) == 2
    assert workspace.resolve_output_dir(spark).startswith(f"file:{shared_dir}/job-")


def test_scratch_cleanup_preserves_results_and_existing_tables(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = workspace.store(spark.range(2))
    before = set(shared_dir.glob("job-*"))
    with workspace.scratch_tables(spark) as store_result:
        with workspace.scratch_tables(spark) as store_intermediate:
            intermediate_df = store_intermediate(workspace.store(existing_df))
        result = store_result(intermediate_df.union(existing_df))
    assert result.count() == 4 and existing_df.count() == 2
    assert len(set(shared_dir.glob("job-*")) ^ before) == 1


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=print
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
