"""Load valid rows and quarantine invalid ones in a single pass and a single commit."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from veilframe.sources import store


class LoadResult(NamedTuple):
    """The accepted and quarantined tables written by a load."""

    accepted: DataFrame
    quarantined: DataFrame

    def all_rows(self) -> DataFrame:
        """Return the union of both tables, with one row per input row."""
        return self.accepted.unionByName(self.quarantined)


def _split_by_area(df: DataFrame) -> LoadResult:
    return LoadResult(
        *(df.filter(F.col("area") == area).drop("area") for area in LoadResult._fields)
    )


def publish_load(
    df: DataFrame, table: str, accept: Column, partition_by: Sequence[str] = ()
) -> LoadResult:
    """Write the rows that satisfy ``accept`` to ``area=accepted`` and the rest to ``area=quarantined``.

    Each area is a standalone Parquet table. Both are replaced atomically, so reruns create no duplicates
    and every row is in exactly one of them.
    """
    routed = df.withColumn("area", F.when(accept, "accepted").otherwise("quarantined"))
    return _split_by_area(
        store.publish(routed, table, partition_by=["area", *partition_by])
    )


def read_load(spark: SparkSession, table: str, schema: str | None = None) -> LoadResult:
    """Read the current result of :func:`publish_load`."""
    read_schema = StructType.fromDDL(f"{schema}, area string") if schema else None
    return _split_by_area(store.read_published(spark, table, read_schema))
