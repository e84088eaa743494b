"""Jobs that ingest training run output files, upsert the current results table and export results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from veilframe.operators import experiments
from veilframe.runtime import resolve_output_folder
from veilframe.sources import run_files, run_reports, store
from veilframe.sources.quarantine import publish_load
from veilframe.sources.tables import SCHEMAS, read_table

SETTING_KEYS = ["study_id", "method", "dataset", "epochs", "nb_teachers", "target_eps"]


def _read_run_files(spark: SparkSession, tables: str, suffix: str) -> DataFrame:
    return read_table(spark, tables, "run_files").filter(
        F.col("file_path").endswith(suffix)
    )


def _read_sweep_summaries(spark: SparkSession, sweeps: str, study_id: int) -> DataFrame:
    """Recursively read the summary files in a sweep's output folder as ``run_files`` rows."""
    method = F.regexp_extract("file_path", "/by_method=([^/]*)/[^/]*$", 1)
    metadata = {
        "file_id": F.xxhash64("file_path"),
        "study_id": F.lit(study_id).cast("bigint"),
        "method": method,
    }
    return run_files.read_files(spark, sweeps, "*.tsv").withColumns(metadata)


def run_summary_load(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    sweeps: str | None = None,
    study_id: int = 0,
) -> DataFrame:
    """Load all sweep summaries into one typed table, normalizing their column names.

    Reads the files under ``sweeps`` as study ``study_id`` if that folder is given, otherwise the ``run_files`` table.
    Writes finished and failed runs to ``runs`` and quarantines malformed lines with their path, line number and text.
    """
    is_valid = F.col("outcome") != "malformed"
    files = (
        _read_sweep_summaries(spark, sweeps, study_id)
        if sweeps
        else _read_run_files(spark, tables, "summary.tsv")
    )
    lines = run_files.parse_summaries(files)
    lines = lines.withColumn("line", F.when(~is_valid, F.col("line")))
    load = publish_load(
        lines, f"{resolve_output_folder(spark, output)}/runs", accept=is_valid
    )
    return load.all_rows().select(
        "file_id",
        "line_no",
        "study_id",
        "method",
        "outcome",
        *run_files.SUMMARY_COLUMNS,
    )


def load_study(spark: SparkSession, study: str, study_id: int = 0) -> DataFrame:
    """Load the sweep summaries under the ``study`` folder into a ``run_results`` table in the same folder.

    The folder can then be passed as ``tables`` to the comparison and interpolation jobs. Each load overwrites the
    table, so reloading creates no duplicates. A run ID is the file timestamp in milliseconds, followed by 21 bits
    derived from the file path hash and line number.
    """
    files = run_files.read_files(spark, study, "*.tsv")
    lines = run_files.parse_summaries(
        files, run_files.SUMMARY_COLUMNS | run_files.RUN_SETTINGS
    )
    runs = lines.filter("outcome != 'malformed'").withColumns(
        {
            "run_id": F.expr(
                "shiftleft(unix_millis(written_at), 21) + pmod(hash(file_path) + 0L + line_no, 1 << 21)"
            ),
            "study_id": F.lit(study_id).cast("bigint"),
            "finished_at": F.expr("convert_timezone('UTC', written_at)"),
        }
    )
    columns = StructType.fromDDL(SCHEMAS["run_results"]).names
    return store.publish(runs.select(*columns), f"{study}/run_results.parquet")


def run_metrics_load(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Load the runs' JSON metrics files into one table, normalizing the epsilon and accuracy field names.

    Writes the parsed records to ``metrics`` and quarantines the paths of unreadable files.
    """
    records = run_files.parse_metrics(_read_run_files(spark, tables, "_metrics.json"))
    load = publish_load(
        records,
        f"{resolve_output_folder(spark, output)}/metrics",
        accept=F.col("readable"),
    )
    return load.all_rows().drop("file_path", "written_at")


def training_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each run's log into a per-epoch learning curve, with its best and final accuracy.

    Helps identify runs that stopped early and private runs that degraded as noise accumulated.
    """
    return experiments.learning_curves(
        run_files.parse_logs(_read_run_files(spark, tables, ".log")), "file_id"
    )


def merge_results(candidates: DataFrame, table_path: str) -> DataFrame:
    """Upsert ``candidates`` into a table that holds the latest successful run per experiment setting.

    Each row retains its timestamp and source, so merges are idempotent and order-independent. Timestamp ties are
    broken by preferring file records, then the higher source ID, then the higher line number.
    """
    spark = candidates.sparkSession
    if store.published_path(spark, table_path):
        candidates = candidates.unionByName(
            store.read_published(spark, table_path, candidates.schema)
        )
    result = F.struct(
        *[column for column in candidates.columns if column not in SETTING_KEYS]
    )
    precedence = F.struct(
        "recorded_at", F.col("origin") == "file", "source_id", "line_no"
    )
    latest_runs = experiments.get_latest_records(
        candidates.withColumn("result", result), SETTING_KEYS, precedence, ["result"]
    )
    return store.publish(latest_runs.select(*SETTING_KEYS, "result.*"), table_path)


def run_results_upsert(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Upsert stored runs and new summary files, keeping the latest result per experiment setting.

    Writes ``current_results``. Each merge replaces the whole table, so an interrupted merge leaves the previous
    version readable.
    """
    table_path = f"{resolve_output_folder(spark, output)}/current_results"
    stored_runs = read_table(spark, tables, "run_results").filter("status = 'OK'")
    incoming_runs = run_files.parse_summaries(
        _read_run_files(spark, tables, "summary.tsv")
    ).filter("outcome = 'ok'")
    stored_lineage = [
        "'stored' AS origin",
        "run_id AS source_id",
        "0 AS line_no",
        "finished_at AS recorded_at",
    ]
    file_lineage = [
        "'file' AS origin",
        "file_id AS source_id",
        "line_no",
        "written_at AS recorded_at",
    ]
    merge_results(
        stored_runs.selectExpr(*SETTING_KEYS, *stored_lineage, "final_accuracy"),
        table_path,
    )
    current_results = merge_results(
        incoming_runs.selectExpr(*SETTING_KEYS, *file_lineage, "final_accuracy"),
        table_path,
    )
    return current_results.drop("line_no", "recorded_at")


def summary_tsv_sink(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Export all runs as TSV, one line per run, and return the rows read back from the output.

    Appends to ``summaries``, partitioned by method.
    """
    result_columns = [
        "sigma",
        "achieved_eps",
        "final_accuracy",
        "best_accuracy",
        "wall_time_s",
        "status",
    ]
    runs = (
        read_table(spark, tables, "run_results")
        .select("run_id", *SETTING_KEYS, *result_columns)
        .distinct()
    )
    folder = f"{resolve_output_folder(spark, output)}/summaries"
    run_reports.append_summaries(runs, folder, keys=["run_id"])
    return run_reports.read_summaries(spark, folder, runs.schema)


def metrics_json_sink(
    spark: SparkSession, tables: str, *, output: str | None = None, delta: float = 1e-5
) -> DataFrame:
    """Export successful runs as JSON Lines and return the records read back from the output.

    Appends to ``metrics``, partitioned by method. ``delta`` is the value used in the private runs' privacy accounting.
    """
    records = (
        read_table(spark, tables, "run_results")
        .filter("status = 'OK'")
        .select(
            *[
                "run_id",
                "study_id",
                "method",
                "dataset",
                "epochs",
                "nb_teachers",
                "batch_size",
                "lr",
            ],
            F.col("sigma").alias("noise_scale"),
            F.col("target_eps").alias("target_epsilon"),
            F.col("achieved_eps").alias("achieved_epsilon"),
            F.when(F.col("method") != "sgd", delta).alias("delta"),
            "final_accuracy",
            "best_accuracy",
        )
        .distinct()
    )
    folder = f"{resolve_output_folder(spark, output)}/metrics"
    run_reports.append_metrics(records, folder, keys=["run_id"])
    return run_reports.read_metrics(spark, folder, records.schema)
