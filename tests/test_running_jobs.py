"""Tests for behaviour common to all jobs: the CLI, the shared folder, and empty input."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import assert_rows, get_executed_plan, write_table
from veilframe import cli, runtime
from veilframe.sources.tables import SCHEMAS

JOBS = cli.find_jobs()


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, [])
    return str(folder)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables_and_leaves_nothing_cached(spark, empty, name):
    result = JOBS[name](spark, empty)
    assert "Cartesian" not in get_executed_plan(
        result
    ) and "NestedLoop" not in get_executed_plan(result)
    result.collect()
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    assert not spark.streams.active


def test_cli_passes_typed_arguments_and_writes_result(spark, tiny, output):
    cli.main(
        [
            "minimal_generalization",
            "--tables",
            tiny,
            "--ks",
            "2",
            "5",
            "--max-suppressed-percent",
            "10",
            "--result",
            output,
        ]
    )
    expected = JOBS["minimal_generalization"](
        spark, tiny, ks=(2, 5), max_suppressed_percent=10
    )
    assert_rows(spark.read.parquet(output), expected.collect())


def test_cli_prints_rows_and_rejects_seed_option(spark, tiny, capsys):
    cli.main(["dp_mean", "--tables", tiny])
    assert "mean_wage" in capsys.readouterr().out
    assert all(
        name in cli.build_parser().format_help()
        for name in ("dp_mean", "stream_vote_tally")
    )
    with pytest.raises(SystemExit):
        cli.main(["dp_mean", "--tables", tiny, "--seed", "1"])


def test_documented_job_list_is_up_to_date():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [
        name
        for name, job in JOBS.items()
        if f"| `{name}` | {job.__doc__.splitlines()[0]} |" not in jobs_doc
    ] == []


def test_intermediate_files_use_configured_shared_folder(spark):
    assert runtime.resolve_output_folder(spark, None).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_shared_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(cluster_session)
