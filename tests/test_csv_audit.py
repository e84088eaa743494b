"""Reading and auditing CSV files of any layout. All records are made up for the tests."""

from decimal import Decimal

import pytest

from tests.support import assert_rows
from veilframe import cli
from veilframe.plans.census import csv_table_audit
from veilframe.runtime import create_local_table
from veilframe.sources.csv_files import read_csv, write_csv

PATIENTS_CSV = """\
n,Age (yrs.),ward,view
1,31,A,flu
2,39.5,A,flu
3,3e1,A,
4,-9,A,flu
5,9,A,cold
6,0,A,cold
7,35,A ,"two
lines"
8,NaN,,flu
9,,"",cold
"""
MANY_LINES = "1,2\n" * 2000


def test_schema_inference_considers_every_value(spark, tmp_path):
    lines = [
        "small,huge,real,padded,word,blank",
        f"007,{10**30},1,1,NaN,",
        f"-Inf,{10**30 + 1},-.5e1, 2,x,",
    ]
    (tmp_path / "a.csv").write_text("\r\n".join(lines))
    table = read_csv(spark, str(tmp_path / "a.csv"))
    assert (table.records, table.number_columns) == (
        2,
        ["small", "huge", "real", "blank"],
    )
    expected = [
        (7, Decimal(10**30), 1.0, "1", "NaN", None),
        (None, Decimal(10**30 + 1), -5.0, " 2", "x", None),
    ]
    assert_rows(table.rows, expected)


def test_infers_narrowest_type_for_boundary_values(spark, tmp_path):
    cells_by_type = {
        "bigint": [
            "",
            '""',
            "-0",
            10**18 - 1,
            2**63 - 1,
            -(2**63),
            "0" * 40 + "1",
            "+Infinity",
            "nan",
        ],
        "decimal(38,0)": [2**63, -(2**63) - 1, 10**38 - 1],
        "double": [10**38, "+1", "1.", "1e400"],
        "string": ["-", "1 ", "1d", "0x1", "1nan", "infinite", "\u0661"],
    }
    types, cells = zip(
        *(
            (dtype, str(cell))
            for dtype, cells in cells_by_type.items()
            for cell in cells
        )
    )
    header = [f"c{position}" for position in range(len(cells))]
    (tmp_path / "a.csv").write_text(
        f"{','.join(header)}\n{','.join(cells)}\n", encoding="utf-8"
    )
    assert read_csv(spark, str(tmp_path)).rows.dtypes == list(zip(header, types))


def test_csv_round_trip_preserves_strings(spark, output):
    texts = [
        'a "b", c',
        " padded ",
        "two\nlines",
        "cr\rand\r\nboth",
        "back\\",
        '"',
        "#",
        "é😀",
        "x" * 50_000,
        None,
    ]
    write_csv(create_local_table(spark, zip(texts), "`a.b` string"), output)
    assert_rows(read_csv(spark, output).rows, zip(texts))


def test_file_is_split_into_partitions_unless_multiline(spark, tmp_path):
    for name, last_field in (("flat", 'x "y"'), ("folded", '"x\ny"')):
        (tmp_path / f"{name}.csv").write_text(
            "a,b\n" + f"1,{'z' * 500}\n" * 20_000 + f"2,{last_field}\n"
        )
    single_line, multiline = (
        read_csv(spark, str(tmp_path), pattern) for pattern in ("flat.*", "folded.*")
    )
    assert single_line.records == multiline.records == 20_001
    assert (
        single_line.rows.rdd.getNumPartitions()
        > multiline.rows.rdd.getNumPartitions()
        == 1
    )


def bytes_read(spark):
    """Return the total number of bytes the local session has read from files."""
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


@pytest.mark.parametrize("first", ['"a ""b"", c"', '"two\nlines"'])
def test_audit_scans_file_only_twice(spark, tmp_path, first):
    file_size = (tmp_path / "a.csv").write_text(
        f"n,note\n1,{first}\n" + f"2,{'z' * 100}\n" * 100_000
    )
    bytes_before = bytes_read(spark)
    csv_table_audit(spark, str(tmp_path), qis=("n",), sensitive="note")
    assert round((bytes_read(spark) - bytes_before) / file_size) == 2


@pytest.mark.parametrize(
    ("files", "expected"),
    [
        (
            ["a,b\n,\n1,x\n1,x\n", "", "a,b\n", '\n"a","b"\r\n"",""\r\n'],
            [(None, None), (1, "x")] * 2,
        ),
        (["a,b\n1,2\n3,4\n", "A,B\n5,6\n"], [(1, 2), (3, 4), (5, 6)]),
        (["a,b\n1,2\na,b\n"], [("1", "2"), ("a", "b")]),
        (["a\n1\n \n\t\n2\n"], [(1,), (2,)]),
        (["a,b\n1,2\uffff\n"], [(1, "2\uffff")]),
        ([f'a,b\n{MANY_LINES}3,"x\ny,"\n'], [(1, "2")] * 2000 + [(3, "x\ny,")]),
        (
            [f'a,b\n{MANY_LINES}3,"\n{"," * 30_000}\n"\n'],
            [(1, "2")] * 2000 + [(3, f"\n{',' * 30_000}\n")],
        ),
        ([""], []),
        ([" \n"], []),
    ],
)
def test_row_count_and_types_match_parsed_rows_for_edge_cases(
    spark, tmp_path, files, expected
):
    for index, text in enumerate(files):
        (tmp_path / f"{index}.csv").write_text(text, encoding="utf-8")
    table = read_csv(spark, str(tmp_path))
    assert table.records == len(expected)
    assert_rows(table.rows, expected)


def test_rejects_header_not_on_first_line(spark, tmp_path):
    (tmp_path / "first.csv").write_text("a,b\n1,2\n3,4\n")
    (tmp_path / "sorted.csv").write_text("1,2\na,b\n")
    with pytest.raises(Exception, match="sorted.csv"):
        read_csv(spark, str(tmp_path))


@pytest.mark.parametrize("second", ["b,a\n1,2\n", "a,b\n1,2,3\n", "a,b\n1\n"])
def test_rejects_files_with_schema_mismatch(spark, tmp_path, second):
    (tmp_path / "first.csv").write_text("a,b\n1,2\n3,4\n")
    (tmp_path / "second.csv").write_text(second)
    with pytest.raises(Exception, match="second.csv"):
        read_csv(spark, str(tmp_path))


def test_audit_compares_numbers_by_value_and_text_exactly(spark, tmp_path, output):
    """Expect four equivalence classes: age buckets 30 and 0 in ward "A", one row in "A ", and null age and ward."""
    (tmp_path / "patients.csv").write_text(PATIENTS_CSV)
    audit_args = [
        "--qis",
        "Age (yrs.)",
        "ward",
        "--digits",
        "Age (yrs.)=1",
        "--sensitive",
        "view",
        "--ks",
        "3",
    ]
    cli.main(
        [
            "csv_table_audit",
            "--tables",
            f"{tmp_path}/patients.csv",
            "--output",
            output,
            *audit_args,
        ]
    )
    header = ["n", "Age (yrs.)", "ward", "view"]
    expected = [("patients.csv", 9, header, header[:2], 4, 1, 3, 2, 1.0, 1.0)]
    assert_rows(spark.read.parquet(f"{output}/table_audit"), expected)


@pytest.mark.parametrize(
    "chosen",
    [
        {"qis": ("age",)},
        {"qis": ("ward",), "sensitive": "illness"},
        {"qis": ("ward",), "digits": ("ward=1",)},
        {"qis": ("ward",), "digits": ("n=1",)},
        {"qis": ("n",), "digits": ("n",)},
    ],
)
def test_rejects_missing_columns_and_invalid_generalizations(spark, tmp_path, chosen):
    (tmp_path / "patients.csv").write_text(PATIENTS_CSV)
    with pytest.raises(ValueError):
        csv_table_audit(spark, str(tmp_path), **chosen)


def test_header_only_file_has_no_equivalence_classes(spark, tmp_path):
    (tmp_path / "none.csv").write_text("a,b\n")
    report = csv_table_audit(
        spark, str(tmp_path), qis=("a",), digits=("a=2",), sensitive="b", ks=(3,)
    )
    assert_rows(
        report.drop("table_name"),
        [(0, ["a", "b"], ["a", "b"], 0, None, 0, 0, None, None)],
    )
