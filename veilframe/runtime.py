"""Utilities for checkpointing, caching, repartitioning and broadcasting intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from veilframe.functions.literals import quoted

BROADCAST_BYTES = 64 * 2**20


def _is_local_master(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``.

    Only a local session, whose executors share one machine, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not _is_local_master(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="veilframe-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if provided, otherwise a unique path under the shared folder."""
    return (
        output.rstrip("/")
        if output
        else f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder, where it survives executor loss, and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an expression that estimates the in-memory size of each row of ``df`` in bytes."""
    size_exprs = [f"{16 * len(df.columns)}L"]
    for name, data_type in df.dtypes:
        if data_type in ("string", "binary"):
            size_exprs.append(f"octet_length({quoted(name)})")
        elif data_type in ("array<int>", "array<bigint>", "array<double>"):
            size_exprs.append(f"8L * array_size({quoted(name)})")
        elif "<" in data_type:
            size_exprs.append(f"octet_length(to_json({quoted(name)}))")
    return F.expr(" + ".join(f"coalesce({size_expr}, 0)" for size_expr in size_exprs))


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df`` in bytes. Returns 0 if it is empty."""
    return df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within ``BROADCAST_BYTES``."""
    return estimate_size_bytes(df) <= BROADCAST_BYTES


def hint_by_size(df: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint to a lookup table if ``size`` is within ``BROADCAST_BYTES``.

    Larger tables get a sort-merge join hint. Adaptive query execution (AQE) splits that join's skewed partitions
    unless an aggregate feeds it directly.
    """
    return df.hint("broadcast" if size <= BROADCAST_BYTES else "merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a lookup table, estimate its size and apply :func:`hint_by_size`."""
    checkpointed = checkpoint(df)
    return hint_by_size(checkpointed, estimate_size_bytes(checkpointed))


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few config rows. Using Arrow embeds them in the plan and avoids Python tasks."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for a CPU-bound stage.

    This is the larger of the shuffle partition count and the core count. Spark's default of 200 partitions applies
    only on a cluster, which may still be scaling up.
    """
    partitions = spark.conf.get("spark.sql.shuffle.partitions", None) or (
        1 if _is_local_master(spark) else 200
    )
    return max(spark.sparkContext.defaultParallelism, int(partitions))


def spread(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Hash-partition ``df`` across all cores. The explicit count stops AQE from coalescing small, costly partitions."""
    return df.repartition(parallelism(df.sparkSession), *keys)


def repartition_if_underpartitioned(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition a scan or checkpoint with :func:`spread` only if it has fewer partitions than there are cores."""
    return (
        spread(df, *keys)
        if df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
