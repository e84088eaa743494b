"""Atomic writes of plain Parquet, JSON or text folders.

Spark's overwrite mode deletes the old table before the new one exists, and its append mode exposes partial
writes. This module writes to a hidden staging folder and renames it into place once the write is complete:

* :func:`publish` replaces the table's folder, which holds only the current rows and works with any reader.
* :func:`append_batch` adds ``<table>/batch=N``; the table is the union of all batches.

Previous versions move to the sibling folder ``_<table>.superseded/N``, and retention is left to the owner. Like a
streaming checkpoint, a table requires a file system with atomic renames and one writer at a time.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from veilframe.runtime import create_local_table, get_shared_folder


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists. Works on any file system that Spark can access."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def _list_folder_numbers(spark: SparkSession, table: str, prefix: str) -> list[int]:
    file_system, hadoop_path = _get_fs_and_path(spark, table)
    if not file_system.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in file_system.listStatus(hadoop_path))
    return sorted(
        int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
    )


def _hidden_sibling_path(table: str, suffix: str) -> str:
    """Return the path of a hidden sibling of the table's folder."""
    parent, slash, name = table.rstrip("/").rpartition("/")
    return f"{parent}{slash}_{name}.{suffix}"


def list_batches(spark: SparkSession, table: str) -> list[int]:
    """Return the table's committed batch IDs in ascending order."""
    return _list_folder_numbers(spark, table, "batch=")


@contextmanager
def _temp_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a uniquely named temporary folder and delete it when the context exits."""
    folder = f"{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def _staged_write(
    df: DataFrame, table: str, partition_by: Sequence[str], file_format: str
) -> Iterator[str]:
    """Write ``df`` to a hidden staging folder and yield its path. Uncommitted data is deleted on exit."""
    with _temp_folder(
        df.sparkSession, _hidden_sibling_path(table, "staging")
    ) as folder:
        df.write.format(file_format).partitionBy(*partition_by).save(f"{folder}/rows")
        yield f"{folder}/rows"


def _commit(spark: SparkSession, staging: str, target: str) -> None:
    file_system, destination = _get_fs_and_path(spark, target)
    file_system.mkdirs(file_system.makeQualified(destination).getParent())
    if file_system.exists(destination) or not file_system.rename(
        _get_fs_and_path(spark, staging)[1], destination
    ):
        raise OSError(
            f"could not commit {target}; is another job writing to this table?"
        )


def _read_with_same_schema(df: DataFrame, path: str, file_format: str) -> DataFrame:
    return (
        df.sparkSession.read.format(file_format)
        .schema(df.schema)
        .load(path)
        .select(*df.columns)
    )


def publish(
    df: DataFrame,
    table: str,
    *,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Overwrite the table with ``df`` using a staged write, and return the stored rows.

    ``check`` validates the staged rows before they become visible. If it raises, the previous version stays current.
    """
    spark = df.sparkSession
    with _staged_write(df, table, partition_by, file_format) as staging:
        if check:
            check(_read_with_same_schema(df, staging, file_format))
        if exists(spark, table):
            superseded = _hidden_sibling_path(table, "superseded")
            _commit(
                spark,
                table,
                f"{superseded}/{max(_list_folder_numbers(spark, superseded, ''), default=0) + 1}",
            )
        _commit(spark, staging, table)
    return _read_with_same_schema(df, table, file_format)


def published_path(spark: SparkSession, table: str) -> str | None:
    """Return the path of the table's current version, or None if nothing has been published.

    Falls back to the latest superseded version if the table's folder is missing, which happens when a job stops
    between the two renames of an overwrite.
    """
    if exists(spark, table):
        return table
    versions = _list_folder_numbers(
        spark, _hidden_sibling_path(table, "superseded"), ""
    )
    return (
        f"{_hidden_sibling_path(table, 'superseded')}/{versions[-1]}"
        if versions
        else None
    )


def read_published(
    spark: SparkSession,
    table: str,
    schema: StructType | str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the table's current version."""
    return spark.read.load(
        published_path(spark, table) or table, format=file_format, schema=schema
    )


def append_batch(
    df: DataFrame,
    table: str,
    batch_id: int | None = None,
    *,
    partition_by: Sequence[str] = (),
) -> bool:
    """Append ``df`` as ``batch_id`` (default: the next ID). Return False without writing if that batch exists."""
    spark = df.sparkSession
    committed_ids = list_batches(spark, table)
    if batch_id in committed_ids:
        return False
    batch_id = max(committed_ids, default=-1) + 1 if batch_id is None else batch_id
    with _staged_write(df, table, partition_by, "parquet") as staging:
        _commit(spark, staging, f"{table}/batch={batch_id}")
    return True


def read_batches(
    spark: SparkSession,
    table: str,
    schema: str,
    numbers: Sequence[int] | None = None,
    *,
    skip_damaged: bool = False,
) -> DataFrame:
    """Read the given batches (default: all committed) with a ``batch`` column, without listing other batches' files."""
    numbers, schema = (
        list_batches(spark, table) if numbers is None else numbers
    ), f"{schema}, batch bigint"
    if not numbers:
        return create_local_table(spark, [], schema)
    reader = spark.read.schema(schema).options(
        basePath=table, ignoreCorruptFiles=skip_damaged
    )
    return reader.parquet(*[f"{table}/batch={number}" for number in numbers])


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes a DataFrame as a temporary Parquet table, deleted when the context exits.

    Unlike a checkpoint, the table is columnar and its disk space is freed deterministically. Files are written to a
    new subfolder of the shared folder.
    """
    with _temp_folder(spark, f"{get_shared_folder(spark)}/scratch") as folder:

        def materialize(df: DataFrame) -> DataFrame:
            df.write.parquet(path := f"{folder}/{uuid.uuid4().hex}")
            return _read_with_same_schema(df, path, "parquet")

        yield materialize


def encode_partition_value(value: str | Column) -> Column:
    """Encode free text as a short ASCII partition value.

    Empty, very long and non-ASCII partition values are not portable across file systems, so tables keep the original
    value in a separate column. Distinct values may map to the same partition.
    """
    return F.coalesce(
        F.nullif(F.substring(F.url_encode(value), 1, 60), F.lit("")), F.lit("-")
    )
