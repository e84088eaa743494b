"""Append-only storage for teacher models, partitioned by dataset and ensemble size.

The table may contain several versions of a teacher, trained on shards that overlap those of other versions. A separate
*manifest* therefore lists the teachers in each ensemble, and only the complete set from one manifest may vote.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from veilframe.learning.blocks import MODEL_COLUMNS, MODEL_SCHEMA
from veilframe.operators.images import PIXEL_RANGE
from veilframe.runtime import checkpoint
from veilframe.sources import store

_MANIFEST_SCHEMA = (
    "dataset string, nb_teachers int, teacher_no int, epoch int, "
    "examples bigint, first_id bigint, last_id bigint, digest bigint"
)
TEACHER_SCHEMA = f"{_MANIFEST_SCHEMA}, seconds double, {MODEL_SCHEMA}"


def _has_all_weights() -> Column:
    """Check that a model's weight count matches its layer sizes."""
    weights_per_layer = "transform(layers, (width, layer) -> coalesce((get(layers, layer - 1) + 1L) * width, 0))"
    return F.expr(
        f"size(weights) = aggregate({weights_per_layer}, 0L, (total, count) -> total + count)"
    )


def save_teachers(teachers: DataFrame, folder: str) -> None:
    """Append teachers in a single commit, leaving existing ones unchanged."""
    df = teachers.withColumn("dataset_folder", store.encode_partition_value("dataset"))
    partition_columns = ["dataset_folder", "nb_teachers"]
    store.append_batch(
        df.hint("rebalance", *partition_columns), folder, partition_by=partition_columns
    )


def load_teachers(spark: SparkSession, folder: str) -> DataFrame:
    """Load the saved teachers, skipping any that are uncommitted, truncated or in a corrupt file."""
    teachers = store.read_batches(
        spark, folder, f"{TEACHER_SCHEMA}, dataset_folder string", skip_damaged=True
    )
    return teachers.filter(_has_all_weights()).drop("batch", "dataset_folder")


def with_models(manifest: DataFrame, folder: str) -> DataFrame:
    """Join each teacher in ``manifest`` to its model, training time (``seconds``) and ``saved_models`` count.

    The read fails if a teacher has no saved model.
    """
    teachers = load_teachers(manifest.sparkSession, folder)
    value_columns = ["seconds", *MODEL_COLUMNS]
    join_keys = teachers.drop(*value_columns).columns
    deduplicated = teachers.groupBy(*join_keys).agg(
        F.first(F.struct(*value_columns)).alias("model"), F.count("*").alias("n")
    )
    error_message = F.format_string(
        "teacher %d of %s is missing or unreadable", "teacher_no", "dataset"
    )
    return (
        manifest.join(deduplicated, join_keys, "left")
        .withColumn("model", F.coalesce("model", F.raise_error(error_message)))
        .select(*manifest.columns, "model.*", F.col("n").alias("saved_models"))
    )


def save_manifest(teachers: DataFrame, folder: str) -> None:
    """Append a manifest that registers ``teachers`` as the current ensemble for their dataset and size."""
    manifest = teachers.select(*StructType.fromDDL(_MANIFEST_SCHEMA).names)
    store.append_batch(manifest.hint("rebalance"), f"{folder}_rosters")


def load_ensembles(
    spark: SparkSession, folder: str, size: int, datasets: Sequence[str] = ()
) -> DataFrame:
    """Load the latest ensemble of ``size`` teachers for each of ``datasets``, or for every dataset that has one.

    Fails if no ensemble exists, a requested dataset has none, or one of the teachers cannot be read.
    """
    manifests = store.read_batches(spark, f"{folder}_rosters", _MANIFEST_SCHEMA).filter(
        F.col("nb_teachers") == size
    )
    manifests = (
        manifests.filter(F.col("dataset").isin(*datasets)) if datasets else manifests
    )
    latest_batches = manifests.groupBy("dataset").agg(F.max("batch").alias("batch"))
    if latest_batches.count() < max(len(set(datasets)), 1):
        raise FileNotFoundError(
            f"{folder} lacks an ensemble of {size} teachers for {list(datasets) or 'any dataset'}"
        )
    return checkpoint(
        with_models(
            manifests.join(latest_batches, ["dataset", "batch"]).drop("batch"), folder
        )
    )


def convert_linear_models(models: DataFrame) -> DataFrame:
    """Convert linear models over pixel / 255, with separate ``weights`` and ``bias``, to the standard model schema."""
    return models.selectExpr(
        "* EXCEPT (weights, bias)",
        "array(int(size(weights) div size(bias)), size(bias)) AS layers",
        "array(0D) AS centre",
        f"array(1D / {PIXEL_RANGE}) AS gain",
        "CAST(concat(weights, bias) AS array<double>) AS weights",
    )
