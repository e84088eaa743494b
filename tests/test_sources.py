"""Test parsers on malformed input and writers under reruns and failures. All corrupt input is synthetic."""

import csv
import io
import json
import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows, get_executed_plan, collect_rows
from veilframe.plans import census, images, runs
from veilframe.plans.census.preparation import EXPORT_HEADER
from veilframe.runtime import create_local_table
from veilframe.sources import run_files, store
from veilframe.sources.csv_files import read_csv
from veilframe.sources.csv_lines import parse_csv_lines
from veilframe.sources.image_store import load_images
from veilframe.sources.quarantine import read_load


def parse(spark, lines, schema):
    lines_df = create_local_table(spark, enumerate(lines), "id int, line string")
    return parse_csv_lines(lines_df, "line", schema, "the,header").drop("line")


def files(spark, *bodies):
    return create_local_table(spark, enumerate(bodies), "file_id int, body string")


def run(run_id, **overrides):
    defaults = {
        "study_id": 1,
        "method": "sgd",
        "dataset": "d",
        "status": "OK",
        "finished_at": datetime(2025, 3, 5),
    }
    return {"run_id": run_id, **defaults, **overrides}


def test_csv_parser_round_trips_csv_writer_output(spark):
    rng = random.Random(3)
    records = [
        [
            "".join(rng.choices('a,""\' \t\\#é😀\r', k=rng.randrange(6)))
            for _ in range(3)
        ]
        for _ in range(3000)
    ]
    records.append(['"' * 50_000, "x," * 50_000, "null"])
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    expected = [
        (row_id, "ok", *[field or None for field in record])
        for row_id, record in enumerate(records)
    ]
    assert_rows(parse(spark, lines, "a string, b string, c string"), expected)


def test_csv_parser_validates_structure_before_numeric_fields(spark):
    bad_shapes = ['"open,1', "a", "a,1,", '"a"b,1', 'a,"1', " ", '"a,x"']
    bad_numbers = [
        f"a,{number}"
        for number in (
            "+1",
            " 1",
            "1 ",
            "1.0",
            "1e3",
            "-",
            "٣",
            "2147483648",
            "1\n",
            '"1,0"',
        )
    ]
    valid_cases = {
        "5'10\",-2147483648": ("5'10\"", -(2**31)),
        ',"007"': (None, 7),
        '"",': (None, None),
    }
    parsed_df = parse(
        spark,
        [*bad_shapes, *bad_numbers, *valid_cases, None, "", "the,header"],
        "t string, n int",
    ).drop("id")
    expected = [("bad_shape", None, None)] * len(bad_shapes) + [
        ("bad_number", None, None)
    ] * len(bad_numbers)
    assert collect_rows(parsed_df) == expected + [
        ("ok", *values) for values in valid_cases.values()
    ]


def test_census_load_quarantines_with_file_and_line_and_is_idempotent(
    spark, make_tables, output
):
    lines = [EXPORT_HEADER, "A,,,47401,30" + "," * 8, "cut,off"]
    rows = [
        {"line_id": i, "file_name": "a.csv", "line_no": i + 1, "raw_line": line}
        for i, line in enumerate(lines)
    ]
    tables = make_tables(census_lines=rows)
    for _ in range(2):
        census.census_csv_load(spark, tables, output=output)
    load = read_load(spark, f"{output}/census")
    assert_rows(load.accepted.select("name", "zip", "age"), [("A", 47401, 30)])
    assert_rows(
        load.quarantined.select("file_name", "line_no", "status", "raw_line"),
        [("a.csv", 3, "bad_shape", "cut,off")],
    )


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "people.csv").write_text('Marital Status,Age\n"a ""b"", c",30\nx,\n')
    assert_rows(read_csv(spark, str(tmp_path)).rows, [('a "b", c', 30), ("x", None)])


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with store.scratch_tables(spark) as materialize:
        assert_rows(scratch_df := materialize(spark.range(2)), [(0,), (1,)])
        paths = scratch_df.inputFiles()
    assert paths and not any(store.exists(spark, path) for path in paths)


def test_failed_write_leaves_published_table_unchanged(spark, output):
    store.publish(spark.range(3), output)
    with pytest.raises(Exception, match="stopped"):
        store.publish(
            spark.range(100).selectExpr(
                "if(id < 99, id, raise_error('stopped')) AS id"
            ),
            output,
        )
    assert_rows(store.read_published(spark, output), [(0,), (1,), (2,)])
    assert_rows(store.publish(spark.range(1), output), [(0,)])


def test_publish_failure_between_renames_loses_no_data(spark, output, monkeypatch):
    store.publish(spark.range(3), output)
    original_commit = store._commit

    def fail_final_rename(session, source, target):
        if target == output:
            raise OSError("stopped")
        original_commit(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(store, "_commit", fail_final_rename)
        store.publish(spark.range(100), output)
    assert store.read_published(spark, output).count() == 3
    store.publish(spark.range(1), output)
    assert spark.read.parquet(output).count() == 1


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (census.census_csv_load, "census"),
        (census.l_diverse_release, "release"),
        (images.image_store_load, "images"),
        (runs.run_summary_load, "runs"),
    ],
)
def test_rerun_leaves_no_duplicates_in_parquet_output(spark, tiny, output, job, table):
    job(spark, tiny, output=output)
    initial_rows = spark.read.parquet(f"{output}/{table}").collect()
    job(spark, tiny, output=output)
    assert_rows(spark.read.parquet(f"{output}/{table}"), initial_rows)
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in Path(output, table).rglob("*.parquet")
        )
        == len(initial_rows)
        > 0
    )


def test_release_with_higher_k_overwrites_previous_release(spark, tiny, output):
    for k in (2, 7):
        census.k_anonymous_release(spark, tiny, output=output, k=k)
        class_sizes_df = (
            spark.read.parquet(f"{output}/release").groupBy("zip", "age", "sex").count()
        )
        assert k <= class_sizes_df.agg({"count": "min"}).first()[0] < 2 * k


def test_append_batch_skips_existing_batch_id(spark, output):
    assert store.read_batches(spark, output, "id bigint").count() == 0
    assert store.append_batch(spark.range(1), output, 0)
    assert not store.append_batch(spark.range(5), output, 0)
    assert store.append_batch(spark.range(2), output)
    assert_rows(
        store.read_batches(spark, output, "id bigint"), [(0, 0), (0, 1), (1, 1)]
    )


def test_image_store_preserves_dataset_names_and_prunes_partitions(
    spark, make_tables, output
):
    names = ["glyphs", "Glyphs", "", "007", "a/b=c é", "x" * 300, "x" * 301]
    shape = {"channels": 1, "height": 1, "width": 2}
    cases = [
        ("train", [1, 2], 3),
        ("test", [4, 5], 9),
        ("train", [1], 3),
        ("test", [1, 2], 10),
    ]
    rows = [
        {
            "image_id": 10 * i + j,
            "dataset": name,
            "split": split,
            "pixels": pixels,
            "label": label,
            **shape,
        }
        for i, name in enumerate(names)
        for j, (split, pixels, label) in enumerate(cases)
    ]
    tables = make_tables(labelled_images=rows)
    store_path = f"{output}/images"
    for _ in range(2):
        images.image_store_load(spark, tables, output=output)
    for i, name in enumerate(names):
        assert_rows(
            load_images(spark, store_path, name).select("image_id", "dataset"),
            [(10 * i, name), (10 * i + 1, name)],
        )
    test_df = load_images(spark, store_path, "glyphs", test_only=True)
    assert_rows(test_df.select("image_id", "pixels"), [(1, [4, 5])])
    assert (
        "dataset_folder" in get_executed_plan(test_df).partition("PartitionFilters")[2]
    )
    status_counts_df = (
        read_load(spark, store_path).quarantined.groupBy("status").count()
    )
    assert_rows(
        status_counts_df, [("bad_pixels", len(names)), ("bad_label", len(names))]
    )


def test_summary_parser_maps_columns_by_header_and_nulls_invalid_values(spark):
    legacy_tsv = "status\tteacher_epochs\taccuracy\tdataset\nOK\t50\t.5\t a \n\nOK \t5.0\tNaN\t-\nOK\t50\nFAIL\t 5\t1e999\t\n"
    mixed_tsv = "epochs\tteacher_epochs\tfinal_accuracy\taccuracy\n-\t50\t1d\t1e-1"
    parsed_df = run_files.parse_summaries(
        files(spark, legacy_tsv, mixed_tsv, "", None, "only\ta header")
    )
    assert_rows(
        parsed_df.select(
            "file_id",
            "line_no",
            "outcome",
            "dataset",
            "epochs",
            "final_accuracy",
            "best_accuracy",
        ),
        [
            (0, 2, "ok", " a ", 50, 0.5, 0.5),
            (0, 4, "failed", None, None, None, None),
            (0, 5, "malformed", None, None, None, None),
            (0, 6, "failed", None, None, None, None),
            (1, 2, "failed", None, None, None, 0.1),
        ],
    )


def test_metrics_parser_requires_a_single_valid_json_object(spark):
    valid_cases = {
        '\n{ "epochs":\n 3, "Delta": 1, "achieved_epsilon": 2, "nested": {"epsilon": 9} }\n': (
            3,
            2.0,
            None,
        ),
        '{"epsilon": 1.5, "achieved_epsilon": 2, "epochs": "many", "delta": 1e-05}': (
            None,
            1.5,
            1e-5,
        ),
        "{}": (None, None, None),
    }
    body = '{"epochs": 3}'
    invalid_cases = [
        None,
        "",
        " ",
        "null",
        "7",
        f"[{body}]",
        body[:-1],
        '{"epochs": 3, "a": {}',
        "{'epochs': 3}",
        '{"delta": NaN}',
    ]
    invalid_cases += [
        body + suffix for suffix in (body, f",{body}", " x", "}", "]", ",null")
    ]
    parsed_df = run_files.parse_metrics(files(spark, *valid_cases, *invalid_cases))
    expected = [(True, *row) for row in valid_cases.values()] + [
        (False, None, None, None)
    ] * len(invalid_cases)
    assert (
        collect_rows(parsed_df.select("readable", "epochs", "epsilon", "delta"))
        == expected
    )


def test_training_curve_keeps_last_log_line_per_epoch_after_restart(spark, make_tables):
    lines = [
        "=====",
        "  Epoch 1/3 — loss: 2.0 | accuracy: 0.3",
        "  Epoch 2/3 — loss: 1.0 | accuracy: 0.9 | ε = 1.50, δ = 1e-05",
        "  Epoch 3/3 — loss: nan | accuracy: 0.2 | ε = 2.50, δ = 1e-05",
        "Epoch 2/3 — loss: 1.5 | accuracy: 0.4",
        "  Epoch 4/3 — loss: 1.0 | accuracy: 0.99 ",
        "x Epoch 5/3 — loss: 1.0 | accuracy: 0.99",
        "\tEpoch 6/3 — loss: 1.0 | accuracy: 0.99\r",
        "  Epoch 7/3 — lo",
    ]
    tables = make_tables(
        run_files=[{"file_id": 1, "file_path": "a.log", "body": "\n".join(lines)}]
    )
    expected = [
        (1, 2.0, 0.3, None, 0.3),
        (2, 1.5, 0.4, None, 0.4),
        (3, None, 0.2, 2.5, 0.4),
    ]
    assert_rows(
        runs.training_curve(spark, tables),
        [(1, *row, 0.2, 0.4, True) for row in expected],
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [(runs.run_summary_load, "runs"), (runs.run_metrics_load, "metrics")],
)
def test_run_loads_quarantine_with_file_path_and_are_idempotent(
    spark, small, output, job, table
):
    initial_count = job(spark, small, output=output).count()
    job(spark, small, output=output)
    load = read_load(spark, f"{output}/{table}")
    assert load.all_rows().count() == initial_count
    assert (
        0
        < load.quarantined.filter("file_path IS NOT NULL").count()
        == load.quarantined.count()
        < initial_count / 10
    )


def test_upsert_is_order_independent_and_idempotent(spark, make_tables, tmp_path):
    def make_summary_file(file_id, day, *lines):
        body = "\n".join(
            ["dataset\tepochs\taccuracy\tstatus", *[f"d\t{line}" for line in lines]]
        )
        metadata = {"written_at": datetime(2025, 3, day), "file_path": "x/summary.tsv"}
        return {
            "file_id": file_id,
            "study_id": 1,
            "method": "sgd",
            "body": body,
            **metadata,
        }

    existing_runs = [
        run(90 + epochs, epochs=epochs, final_accuracy=0.5) for epochs in (1, 2, 3)
    ]
    updates = [
        make_summary_file(7, 5, "1\t0.1\tOK", "1\t0.2\tOK", "2\t0.9\tFAIL"),
        make_summary_file(8, 4, "2\t0.3\tOK", "-\t0.4\tOK"),
    ]
    expected = [
        (1, "file", 7, 0.2),
        (2, "stored", 92, 0.5),
        (3, "stored", 93, 0.5),
        (None, "file", 8, 0.4),
    ]
    for name, ordered_updates in (
        ("forward", updates + updates[:1]),
        ("backward", updates[::-1]),
    ):
        for update in ordered_updates:
            tables = make_tables(run_results=existing_runs, run_files=[update])
            merged_df = runs.run_results_upsert(
                spark, tables, output=str(tmp_path / name)
            )
        assert_rows(
            merged_df.select("epochs", "origin", "source_id", "final_accuracy"),
            expected,
        )


def test_summary_sink_handles_arbitrary_text_and_appends_only_new_runs(
    spark, make_tables, output
):
    rng = random.Random(4)
    texts = [
        "-",
        "",
        " - ",
        '"',
        '"quoted"',
        "\\N",
        "null",
        "#",
        "x" * 100_000,
        "\0a\0",
        "﻿b",
    ]
    texts += [
        "".join(rng.choices("a-\"' \t\r\n\\,é ", k=rng.randrange(5)))
        for _ in range(400)
    ]
    rows = [
        run(
            i,
            dataset=text,
            status=text[::-1],
            sigma=rng.random() * 10.0 ** rng.randint(-30, 30),
        )
        for i, text in enumerate(texts)
    ]
    rows[0]["method"] = "ensemble"

    def normalize_field(text):
        return None if text == "-" else text.translate(str.maketrans("\t\r\n", "   "))

    runs.summary_tsv_sink(spark, make_tables(run_results=rows[:200] * 2), output=output)
    initial_files = {path: path.read_bytes() for path in Path(output).rglob("*.tsv")}
    result_df = runs.summary_tsv_sink(
        spark, make_tables(run_results=rows[100:]), output=output
    )
    expected = [
        (
            row["run_id"],
            normalize_field(row["dataset"]),
            normalize_field(row["status"]),
            row["sigma"],
            None,
        )
        for row in rows
    ]
    assert_rows(
        result_df.select("run_id", "dataset", "status", "sigma", "epochs"),
        expected,
        tolerance=0,
    )
    assert {path.parent.name for path in initial_files} == {
        "by_method=sgd",
        "by_method=ensemble",
    }
    assert all(
        path.read_bytes() == content and content.startswith(b"run_id\t")
        for path, content in initial_files.items()
    )


def test_metrics_sink_writes_json_numbers_and_omits_nulls(spark, make_tables, output):
    tables = make_tables(
        run_results=[
            run(1, method="dpsgd", sigma=1.5, dataset='a"\n'),
            run(2, status="FAIL"),
        ]
        * 2
    )
    for _ in range(2):
        runs.metrics_json_sink(spark, tables, output=output)
    (metrics_path,) = Path(output).glob("metrics/by_method=dpsgd/*.json")
    expected = {
        "run_id": 1,
        "study_id": 1,
        "method": "dpsgd",
        "dataset": 'a"\n',
        "noise_scale": 1.5,
        "delta": 1e-5,
    }
    assert json.loads(metrics_path.read_text()) == expected
