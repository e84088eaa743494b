"""Shared fixtures: the Spark session, sample datasets and a factory for small input tables."""

import os
from pathlib import Path

import pytest

from tests.support import write_table
from veilframe.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def make_tables(spark, tmp_path_factory):
    """Return a factory that writes dict rows, keyed by table name, to a new directory. Omitted columns are null."""

    def write_tables(**tables):
        tables_dir = tmp_path_factory.mktemp("tables")
        for name, rows in tables.items():
            write_table(tables_dir / f"{name}.parquet", name, rows)
        return str(tables_dir)

    return write_tables
