"""Storage for validated images, partitioned by dataset and split so that training reads only what it needs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.operators.images import has_valid_label, is_complete
from veilframe.sources.quarantine import LoadResult, publish_load, read_load
from veilframe.sources.store import encode_partition_value
from veilframe.sources.tables import SCHEMAS


def store_images(images: DataFrame, table: str) -> LoadResult:
    """Overwrite the store with the valid ``images``. Invalid ones are quarantined, with the reason in ``status``."""
    status = (
        F.when(~is_complete(), "bad_pixels")
        .when(~has_valid_label(), "bad_label")
        .otherwise("ok")
    )
    images_with_status = images.withColumns(
        {"status": status, "dataset_folder": encode_partition_value("dataset")}
    )
    return publish_load(
        images_with_status,
        table,
        accept=F.col("status") == "ok",
        partition_by=["dataset_folder", "split"],
    )


def load_images(
    spark: SparkSession,
    table: str,
    dataset: str | None = None,
    *,
    test_only: bool = False,
) -> DataFrame:
    """Read the accepted images, optionally filtered to one dataset or the test split. Other partitions are pruned."""
    images = read_load(
        spark, table, f"{SCHEMAS['labelled_images']}, dataset_folder string"
    ).accepted
    if dataset is not None:
        images = images.filter(
            (F.col("dataset_folder") == encode_partition_value(F.lit(dataset)))
            & (F.col("dataset") == dataset)
        )
    return (images.filter("split = 'test'") if test_only else images).drop(
        "dataset_folder"
    )
