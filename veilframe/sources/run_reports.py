"""Writers for training run reports: summary lines, metrics records and logs.

Summaries and metrics are append-only and partitioned by method. Runs that are already stored are skipped, so a
restarted job leaves existing records unchanged.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from veilframe.functions.text import to_single_line
from veilframe.operators.joins import exclude_keys
from veilframe.runtime import run_concurrently
from veilframe.sources import store
from veilframe.sources.run_files import MISSING

# Values are neither quoted nor trimmed. Spark requires a quote character, so use one that cannot occur in a value.
_TSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "quote": "\r",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Maps summary column names to their metrics equivalents, where they differ.
_METRIC_NAMES = {
    "target_eps": "target_epsilon",
    "achieved_eps": "achieved_epsilon",
    "sigma": "noise_scale",
    "accuracy": "student_accuracy",
}

Reader = Callable[[SparkSession, str, StructType], DataFrame]


def read_summaries(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`append_summaries`, parsing ``-`` as null and preserving empty strings."""
    # The CSV reader parses empty fields as null regardless of nullValue, so apply the null marker after reading.
    string_schema = StructType(
        [StructField(field.name, StringType()) for field in schema]
    )
    raw_df = (
        spark.read.schema(string_schema)
        .options(**_TSV_OPTIONS)
        .csv(folder)
        .fillna("")
        .replace(MISSING, None)
    )
    return raw_df.select(*[F.col(field.name).cast(field.dataType) for field in schema])


def read_metrics(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the JSON records written by :func:`append_metrics`."""
    return spark.read.schema(schema).json(folder, mode="FAILFAST").select(*schema.names)


def _build_append_writer(
    runs: DataFrame, folder: str, keys: Sequence[str], read_existing: Reader
) -> DataFrameWriter:
    """Return an append writer for runs not yet in ``folder``, partitioned by method and retaining that column."""
    if store.exists(runs.sparkSession, folder):
        runs = exclude_keys(
            runs, read_existing(runs.sparkSession, folder, runs.schema), keys
        )
    return (
        runs.withColumn("by_method", store.encode_partition_value("method"))
        .write.mode("append")
        .partitionBy("by_method")
    )


def append_summaries(runs: DataFrame, folder: str, keys: Sequence[str]) -> None:
    """Append one tab-separated line per run to its ``method``'s summary, with a header and ``-`` for null."""
    string_columns = [
        field.name for field in runs.schema if isinstance(field.dataType, StringType)
    ]
    summaries = runs.withColumns(
        {
            name: F.nullif(to_single_line(F.col(name)), F.lit(MISSING))
            for name in string_columns
        }
    )
    writer = _build_append_writer(summaries, folder, keys, read_summaries)
    writer.options(
        **_TSV_OPTIONS, nullValue=MISSING, emptyValue="", extension="tsv"
    ).csv(folder)


def append_outcomes(runs: DataFrame, folder: str) -> None:
    """Append sweep results under ``folder``: all runs to ``summaries`` and successful runs to ``metrics``.

    A failed run's ``reason`` is appended to its ``status``. A run that differs from a stored one only in
    ``wall_time_s`` is skipped as a duplicate.
    """
    summaries = runs.withColumn("status", F.concat_ws(": ", "status", "reason")).drop(
        "reason"
    )
    metrics = (
        summaries.filter("status = 'OK'")
        .drop("status")
        .withColumnsRenamed(_METRIC_NAMES)
    )
    run_concurrently(
        runs.sparkSession,
        lambda: append_summaries(
            summaries, f"{folder}/summaries", summaries.drop("wall_time_s").columns
        ),
        lambda: append_metrics(
            metrics, f"{folder}/metrics", metrics.drop("wall_time_s").columns
        ),
    )


def append_metrics(records: DataFrame, folder: str, keys: Sequence[str]) -> None:
    """Append one JSON object per run to its ``method``'s partition, omitting null fields."""
    _build_append_writer(records, folder, keys, read_metrics).json(
        folder, ignoreNullFields=True
    )


def publish_logs(epochs: DataFrame, table: str, delta: float) -> None:
    """Write one log per ``run``, in the format that :func:`veilframe.sources.run_files.parse_logs` reads.

    ``epochs`` has one row per run and ``epoch``, with the run's planned ``epochs``, ``loss``, ``accuracy`` and
    ``epsilon``, which is null for non-private runs.
    """
    progress = F.format_string(
        "  Epoch %d/%d — loss: %.4f | accuracy: %.4f",
        "epoch",
        "epochs",
        "loss",
        "accuracy",
    )
    budget = F.when(
        F.col("epsilon").isNotNull(),
        F.format_string(f" | ε = %.2f, δ = {delta}", "epsilon"),
    )
    line = F.replace(F.concat_ws("", progress, budget), F.lit("NaN"), F.lit("nan"))
    lines = F.sort_array(F.collect_list(F.struct("epoch", line.alias("line"))))["line"]
    logs = epochs.groupBy("run").agg(F.concat_ws("\n", "run", lines).alias("log"))
    store.publish(logs, table, partition_by=["run"], file_format="text")


def publish_curves(curves: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Write one JSON record per ``keys`` group with its ``sigma`` and ``epsilon`` pairs, and return the stored pairs."""
    records = curves.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("sigma", "epsilon"))).alias("curve")
    )
    return store.publish(records, table, file_format="json").select(
        *keys, F.inline("curve")
    )
