"""Tests for the CLI and the cluster's shared checkpoint directory."""

from datetime import date
from types import SimpleNamespace

import pytest

from gridfold import cli
from gridfold.runtime import materialize, new_scratch_dir, get_shared_dir
from gridfold.sinks.outputs import Outputs


def test_optional_job_parameters_become_cli_options():
    parse_args = cli.build_parser().parse_args
    assert parse_args(
        ["satellite_monthly", "in", "out", "--before", "2022-02-01"]
    ).before == date(2022, 2, 1)
    assert (
        parse_args(["projection_table", "in", "out", "--write-csv"]).write_csv is True
    )
    assert (
        parse_args(["drought_spells", "in", "out", "--dry-share", "0.1"]).least_months
        == 3
    )


def test_cli_runs_job_by_name_and_saves_result(spark, odd_dir, out_dir, capsys):
    cli.main(
        [
            "purge_satellite_variables",
            odd_dir,
            out_dir,
            "--zone-types",
            "county",
            "huc",
            "--variables",
            "pr",
        ]
    )
    result_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert {row.zone_type for row in result_df.filter("variable = 'pr'").collect()} == {
        "tribes"
    }

    cli.main(["job_matrix", odd_dir, out_dir])
    assert Outputs(spark, out_dir).table("results/job_matrix").read().count() == 24


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert new_scratch_dir(spark).startswith(checkpoint_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
