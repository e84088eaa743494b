"""Test that streaming results match the batch SQL regardless of arrival order, batch boundaries and failures."""

import json
import math
import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    assert_rows,
    get_executed_plan,
    read_rows,
    collect_rows,
    run_sql,
    write_table,
)
from veilframe.plans import load_sql_statements, streams
from veilframe.runtime import create_local_table
from veilframe.sources.tables import stream_table
from veilframe.streaming import anonymous_release, sinks, vote_tally

SOURCES = {
    streams.stream_ldp_counts: "ldp_reports",
    streams.stream_vote_tally: "teacher_predictions",
    streams.stream_budget_monitor: "privacy_ledger",
    streams.stream_anonymous_release: "census_people",
}


def deliver_files(source_dir, target_dir, table, num_files):
    """Write a table's shuffled rows one file at a time, simulating retries for tables that allow duplicates."""
    rows = read_rows(source_dir, table)
    rng = random.Random(5)
    rows += [] if table == "census_people" else rng.sample(rows, len(rows) // 3)
    rng.shuffle(rows)
    for part in range(num_files):
        write_table(
            target_dir / f"{table}.parquet" / f"{part}.parquet",
            table,
            rows[part::num_files],
        )
        yield str(target_dir)


def assert_stream_matches_sql(spark, job, tables, output):
    assert_rows(
        job(spark, tables, output=output),
        run_sql(tables, load_sql_statements()[job.__name__])[1],
    )


def read_state_store(spark, checkpoint, **options):
    return spark.read.format("statestore").options(**options).load(checkpoint)


def test_release_is_append_only_k_anonymous_and_stores_no_identifiers(
    spark, tiny, tmp_path, output
):
    previous_release = Counter()
    allowed_columns = {"zip", "age", "sex", "education", "target"}
    for tables in deliver_files(tiny, tmp_path / "tables", "census_people", 3):
        release = Counter(
            collect_rows(streams.stream_anonymous_release(spark, tables, output=output))
        )
        assert (
            release > previous_release
            and min(Counter(row[:3] for row in release.elements()).values()) >= 3
        )
        previous_release = release
    assert (
        set(spark.read.parquet(f"{output}/release").drop("batch").columns)
        <= allowed_columns
    )
    state_rows = (
        read_state_store(spark, f"{output}/checkpoints/release")
        .select("key.gate", "value.groupState.held_back")
        .collect()
    )
    assert max(len(buffered_rows) for _, buffered_rows in state_rows) == 2
    assert all(
        set(json.loads(text)) <= allowed_columns
        for key, buffered_rows in state_rows
        for text in [key, *buffered_rows]
    )


def test_micro_batch_updates_state_only_for_affected_equivalence_class(
    spark, tmp_path, output
):
    def process_batch(part, zip_codes):
        rows = [
            {"row_id": 1000 * part + n, "zip": zip_code, "age": 30}
            for n, zip_code in enumerate(zip_codes)
        ]
        write_table(
            tmp_path / "census_people.parquet" / f"{part}.parquet",
            "census_people",
            rows,
        )
        return streams.stream_anonymous_release(spark, str(tmp_path), output=output)

    process_batch(0, [*range(0, 20_000, 100), 700])
    assert_rows(process_batch(1, [700]).select("zip"), [(700,)] * 3)
    changes_df = read_state_store(
        spark,
        f"{output}/checkpoints/release",
        readChangeFeed=True,
        changeStartBatchId=1,
    )
    assert_rows(
        changes_df.select("key.gate", "value.groupState.held_back"),
        [('{"zip":700,"age":30}', [])],
    )


def test_micro_batch_updates_state_only_for_charged_subject(spark, tmp_path, output):
    def process_batch(part, subject_ids):
        charge = {
            "charged_at": datetime(2025, 3, 1),
            "curve": [{"rdp_order": 2.0, "rdp": 1.0}],
        }
        rows = [
            {"charge_id": 1000 * part + subject_id, "subject_id": subject_id, **charge}
            for subject_id in subject_ids
        ]
        write_table(
            tmp_path / "privacy_ledger.parquet" / f"{part}.parquet",
            "privacy_ledger",
            rows,
        )
        return streams.stream_budget_monitor(spark, str(tmp_path), output=output)

    process_batch(0, range(200))
    assert_rows(
        process_batch(1, [7]).select("subject_id", "charges"),
        [(n, 1 + (n == 7)) for n in range(200)],
    )
    changes_df = read_state_store(
        spark,
        f"{output}/checkpoints/daily_balances",
        readChangeFeed=True,
        changeStartBatchId=1,
    )
    assert_rows(
        changes_df.select("key.subject_id", "value.groupState.charges"), [(7, [2, 2])]
    )
    assert_rows(
        spark.read.parquet(f"{output}/daily_balances/batch=1").select("subject_id"),
        [(7,)],
    )


def test_budget_monitor_uses_a_single_shuffle(spark, tiny, output, monkeypatch):
    original_append, plans = sinks.append, []

    def append_spy(table, batch_df, batch_id):
        plans.append(get_executed_plan(batch_df))
        original_append(table, batch_df, batch_id)

    monkeypatch.setattr(sinks, "append", append_spy)
    assert_stream_matches_sql(spark, streams.stream_budget_monitor, tiny, output)
    assert [plan.count("Exchange") for plan in plans] == [1]


def test_budget_monitor_handles_duplicate_charges_malformed_curves_and_null_subject(
    spark, make_tables
):
    def make_charge(charge_id, subject_id, day, entries):
        curve = entries and [
            entry and dict(zip(("rdp_order", "rdp"), entry)) for entry in entries
        ]
        return {
            "charge_id": charge_id,
            "subject_id": subject_id,
            "charged_at": datetime(2025, 3, day),
            "curve": curve,
        }

    rows = [
        make_charge(1, 1, 1, [(2.0, 1.0), (3.0, 0.5), (3.0, 1.0), (1.0, 0.0)]),
        make_charge(2, 1, 2, [(2.0, 1.0), (3.0, math.nan), None]),
        make_charge(3, 1, 3, []),
        make_charge(4, 2, 1, None),
        make_charge(5, 2, 2, [(3.0, 1.0)]),
        make_charge(6, None, 1, [(3.0, 0.25)]),
        make_charge(7, None, 1, [(3.0, 0.5)]),
    ]
    expected = [
        (1, date(2025, 3, 1), 1, 1 + math.log(1e5) / 2, False),
        (1, date(2025, 3, 2), 2, 2 + math.log(1e5), True),
        (1, date(2025, 3, 3), 3, None, True),
        (2, date(2025, 3, 1), 1, None, True),
        (2, date(2025, 3, 2), 2, None, True),
        (None, date(2025, 3, 1), 2, 0.75 + math.log(1e5) / 2, False),
    ]
    assert_rows(
        streams.stream_budget_monitor(spark, make_tables(privacy_ledger=rows * 2)),
        expected,
    )
    assert_rows(
        streams.stream_budget_monitor(spark, make_tables(privacy_ledger=[])), []
    )


def test_release_spreads_hot_key_across_tasks_and_preserves_typed_values(
    spark, tmp_path, output
):
    schema = "town long, seen timestamp_ntz, paid decimal(30,10), note string, marks array<double>"
    hot_key_row = (
        2**62 + 1,
        datetime(2025, 3, 1, 1, 2, 3, 456_789),
        Decimal("12345678901234567890.1"),
        'a "é"\n',
        [0.1, None],
    )
    rows = [hot_key_row] * 8000 + [(None,) * 5] * 3
    create_local_table(spark, [*rows, (2**62, *hot_key_row[1:])], schema).coalesce(
        1
    ).write.parquet(f"{tmp_path}/records")
    stream_df = spark.readStream.schema(schema).parquet(f"{tmp_path}/records")
    sinks.await_all(
        anonymous_release.start(stream_df, stream_df.columns, ["town"], 3, output)
    )
    assert_rows(anonymous_release.read_release(spark, output, schema), rows)
    rows_per_file_df = (
        spark.read.parquet(f"{output}/release").groupBy("_metadata.file_name").count()
    )
    assert max(row["count"] for row in rows_per_file_df.collect()) < len(rows) / 3


def test_invalid_reports_are_quarantined(spark, make_tables, output):
    defaults = {"sent_at": datetime(2025, 3, 1, 23, 59, 59)}
    rows = [
        {"report_id": 1, "bits": [1] * 44, **defaults},
        {"report_id": 2, "bits": [2] * 44, **defaults},
    ]
    estimates_df = streams.stream_ldp_counts(
        spark, make_tables(ldp_reports=rows), output=output
    )
    assert_rows(
        estimates_df.drop("estimate"),
        [(date(2025, 3, 1), slot, 1, 1) for slot in range(44)],
    )
    assert_rows(
        spark.read.parquet(f"{output}/invalid_reports").select("report_id"), [(2,)]
    )


def test_running_query_picks_up_new_files_and_ignores_session_time_zone(
    spark, tmp_path, output
):
    def write_prediction(teacher_no, scored_at):
        row = {
            "ensemble_id": 1,
            "image_id": 1,
            "teacher_no": teacher_no,
            "probs": [0.0] * 9 + [1.0],
            "scored_at": scored_at,
        }
        staging_path = tmp_path / "teacher_predictions.parquet" / "_arriving"
        write_table(staging_path, "teacher_predictions", [row])
        staging_path.rename(staging_path.with_name(f"{teacher_no}.parquet"))

    # Daylight saving time starts in New York between these two timestamps.
    write_prediction(0, datetime(2025, 3, 9, 1, 0, 0, 900_000))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    query = vote_tally.start(
        stream_table(spark, str(tmp_path), "teacher_predictions"),
        output,
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        write_prediction(1, datetime(2025, 3, 9, 4))
        query.processAllAvailable()
    finally:
        query.stop()
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_rows(
        vote_tally.vote_table(output).read(spark),
        [(1, 1, [0] * 9 + [2], 9, 3 * 3600 - 1)],
    )
