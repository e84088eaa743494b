"""Check that every job with a SQL equivalent returns the same rows as DuckDB, on both clean and dirty tables."""

import random

import pytest

from tests.support import assert_rows, read_rows, run_sql, write_table
from veilframe.cli import find_jobs
from veilframe.plans import load_sql_statements

STATEMENTS = load_sql_statements()

# Table name -> (nullable columns, whether duplicate rows are allowed).
EDGE_CASE_SPECS = {
    "census_people": (
        "name dob ssn zip age sex education education_num marital_status occupation target",
        False,
    ),
    "census_lines": ("raw_line", False),
    "labour_survey": ("prov noc_43 atothrs hrlyearn", True),
    "ldp_reports": ("prov bits", True),
    "secret_shares": ("y", True),
    "labelled_images": ("pixels label", False),
    "teacher_models": ("", False),
    "teacher_predictions": ("probs", True),
    "saved_votes": ("", True),
    "privacy_ledger": ("curve", True),
    "run_results": (
        "epochs nb_teachers target_eps train_rows achieved_eps final_accuracy best_accuracy",
        True,
    ),
    "run_files": ("body", False),
    "customer": ("c_nationkey c_acctbal c_mktsegment", False),
    "nation": ("", False),
}


@pytest.fixture(scope="module")
def battered(spark, tiny, tmp_path_factory):
    """Write shuffled tiny tables with injected nulls and, where duplicates are allowed, one row filling about a third."""
    folder = tmp_path_factory.mktemp("battered")
    rng = random.Random(7)
    for name, (nullable_columns, allows_duplicates) in EDGE_CASE_SPECS.items():
        rows = list({repr(row): row for row in read_rows(tiny, name)}.values())
        for row in rows:
            row.update(
                {
                    column: None
                    for column in nullable_columns.split()
                    if rng.random() < 0.08
                }
            )
        if allows_duplicates:
            rows += rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (
                len(rows) // 2
            )
        rng.shuffle(rows)
        for part in range(3):
            write_table(
                folder / f"{name}.parquet" / f"{part}.parquet", name, rows[part::3]
            )
    return str(folder)


@pytest.mark.parametrize("folder", ["small", "battered"])
@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(spark, request, job, folder):
    tables = request.getfixturevalue(folder)
    columns, expected = run_sql(tables, STATEMENTS[job])
    result = find_jobs()[job](spark, tables)
    assert result.columns == columns
    assert expected
    assert_rows(result, expected)
