"""Test helpers for reading, writing and comparing small tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from veilframe.sources.tables import SCHEMAS


def write_table(path, name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))),
        path,
    )


def read_rows(data_dir, name, once_by=None):
    """Return a table's rows as dicts, deduplicated on the ``once_by`` column if given."""
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    return list({row[once_by]: row for row in rows}.values()) if once_by else rows


def run_sql(data_dir, statement):
    """Run a DuckDB statement over the Parquet tables in a directory and return the column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = conn.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def collect_by_key(df, *keys):
    """Collect rows into a dict indexed by the key columns, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        (row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not a key"
    return rows_by_key


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return 1, float(f"{value:.6g}")
    return (0, 0) if value is None else (1, value)


def _values_match(left, right, tolerance):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance / 1000)
    return left == right


def assert_rows(df, expected, tolerance=1e-9):
    """Assert that ``df`` has exactly the expected rows in any order, comparing doubles with a relative ``tolerance``."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{df.columns}\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
