"""Spark utilities shared by all text operators: handling document ids, joining texts, and running kernels."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, LongType

from veilframe import runtime
from veilframe.functions.literals import quoted
from veilframe.llm.texts import BLOCK_BYTES, blocks, cut_out
from veilframe.runtime import (
    checkpoint,
    fits_broadcast,
    spread,
    repartition_if_underpartitioned,
)
from veilframe.sources.store import scratch_tables

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Each 32-byte broadcast row stores 64 bits of the bitmap filter.
_FILTER_BITS_PER_BYTE = 2
# Above this fill ratio, the filter saves too little shuffling to justify a second scan.
_MAX_FILTER_FILL_RATIO = 0.75


def select_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Select ``doc_id`` and ``text``, treating null text as empty, and repartition if needed to use all cores."""
    text = F.coalesce(F.col(quoted(text_col)).cast("string"), F.lit(""))
    return repartition_if_underpartitioned(
        docs.select(F.col(quoted(id_col)).alias("doc_id"), text.alias("text")), "doc_id"
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the maximum ``text`` for each ``doc_id``. Rows with a null id are all kept.

    The ids are checked first, so texts are shuffled only if there are duplicate ids.
    """
    docs_with_id = docs.where("doc_id IS NOT NULL")
    if docs_with_id.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    row = F.struct(*map(quoted, docs.columns))
    deduplicated = docs_with_id.groupBy("doc_id").agg(
        F.max_by(row, F.struct("text", F.to_json(row))).alias("row")
    )
    return deduplicated.select("row.*").union(docs.where("doc_id IS NULL"))


def select_texts_with_unique_ids(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Like :func:`select_texts`, but cast ids to long and return exactly one row per non-null id."""
    texts = docs.select(
        F.col(quoted(id_col)).cast("long").alias("doc_id"),
        F.col(quoted(text_col)).alias("text"),
    )
    return select_texts(deduplicate_by_id(texts.where("doc_id IS NOT NULL")))


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: bool) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and have Spark delete its shuffle files immediately rather than on garbage collection."""
    with _temporary_conf(df.sparkSession, _SHUFFLE_CLEANUP_CONF, True):
        return checkpoint(df.select("*"))


def checkpoint_by_key(df: DataFrame, key: str) -> DataFrame:
    """Partition ``df`` by ``key`` and :func:`checkpoint_and_cleanup` it, so such tables join on it without a shuffle.

    A checkpoint preserves its partitioning only if adaptive query execution (AQE) is disabled for its plan.
    """
    with _temporary_conf(df.sparkSession, "spark.sql.adaptive.enabled", False):
        return checkpoint_and_cleanup(spread(df, key).sortWithinPartitions(key))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`checkpoint_and_cleanup` whose tables are deleted when the ``with`` block exits."""
    with scratch_tables(spark) as write:

        def materialize(df: DataFrame) -> DataFrame:
            with _temporary_conf(spark, _SHUFFLE_CLEANUP_CONF, True):
                return write(df)

        yield materialize


def prefilter_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs``, without shuffling it, into rows whose ``doc_id`` may be in ``ids`` and definite non-matches.

    The filter is a bitmap indexed by id modulo its size, and is always small enough to broadcast. It is exact for about
    130 million consecutive ids, and its false positive rate grows as it fills. A nearly saturated filter is skipped.
    """
    id_type = ids.schema["doc_id"].dataType
    num_bits = max(_FILTER_BITS_PER_BYTE * runtime.BROADCAST_BYTES - 1, 1)

    def locate_bit(doc_id: Column) -> tuple[Column, Column]:
        slot = F.pmod(
            (
                doc_id.cast(id_type)
                if isinstance(id_type, LongType)
                else F.xxhash64(doc_id)
            ),
            F.lit(num_bits),
        )
        return F.shiftright(slot, 6), F.call_function(
            "shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int")
        )

    word_index, bit_mask = locate_bit(F.col("doc_id"))
    bitmap = checkpoint(
        ids.groupBy(word_index.alias("word")).agg(F.bit_or(bit_mask).alias("bits"))
    )
    if (
        bitmap.agg(F.sum(F.bit_count("bits"))).first()[0] or 0
    ) > _MAX_FILTER_FILL_RATIO * num_bits:
        return docs, docs.limit(0)
    word_index, bit_mask = locate_bit(F.col("docs.doc_id"))
    is_set = (word_index == F.col("sieve.word")) & (
        bit_mask.bitwiseAND(F.col("sieve.bits")) != 0
    )
    docs = docs.alias("docs")
    bitmap = F.broadcast(bitmap.alias("sieve"))
    return docs.join(bitmap, is_set, "left_semi"), docs.join(
        bitmap, is_set, "left_anti"
    )


def join_texts(
    df: DataFrame, texts: DataFrame, *, all_texts: bool = False
) -> DataFrame:
    """Join ``df`` with ``texts`` on ``doc_id``. With ``all_texts``, also return unmatched texts, padded with nulls.

    Only texts that pass :func:`prefilter_by_ids` are shuffled.
    """
    df = checkpoint_and_cleanup(df)
    candidates, unmatched = prefilter_by_ids(texts, df)
    if not all_texts:
        return candidates.join(df, "doc_id")
    return candidates.join(df, "doc_id", "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return one row per id not in ``excluded``: the row with the maximum text, which is the one operators evaluate.

    Uses a broadcast anti join if the excluded ids fit. Otherwise shuffles only rows that pass :func:`prefilter_by_ids`.
    """
    docs = deduplicate_by_id(docs)
    ids = checkpoint(excluded.select("doc_id")).alias("dropped")
    is_excluded = F.expr("docs.doc_id = dropped.doc_id")
    if fits_broadcast(ids):
        return docs.alias("docs").join(F.broadcast(ids), is_excluded, "left_anti")
    candidates, unmatched = prefilter_by_ids(docs, ids)
    return unmatched.union(
        candidates.alias("docs").join(ids.hint("merge"), is_excluded, "left_anti")
    )


def merge_intervals(intervals: DataFrame, *keys: str) -> DataFrame:
    """Merge adjacent or overlapping half-open intervals [``start``, ``end``) per ``doc_id`` and ``keys``."""
    window = Window.partitionBy("doc_id", *keys).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.repartition("doc_id")
        .withColumn("after_gap", F.col("start") > previous_max_end)
        .withColumn("island", F.count_if("after_gap").over(window))
        .groupBy("doc_id", *keys, "island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("island")
    )


def in_sample(rate: Column | float, *keys: str) -> Column:
    """Return a predicate that samples rows at ``rate``. It hashes ``keys``, so it is deterministic across retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(2**52)) < F.lit(rate) * 2**52


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for character kernels by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = F.col(quoted(text)) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def map_texts(
    text: Column,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``kernel`` to one block of texts at a time, returning a column with one value per text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_kernel(texts: pa.Array) -> pa.Array:
        results = [
            kernel(texts[block]).cast(arrow_type)
            for block in blocks(texts, block_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Kernels are deterministic. The flag only stops Catalyst from duplicating the UDF in each filter on its result.
    return F.arrow_udf(apply_kernel, spark_type).asNondeterministic()(text)


def remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of ``text`` outside ``spans``, a sorted array of disjoint byte ranges (``start``, ``end``)."""
    return F.arrow_udf(cut_out, "binary")(text.cast("binary"), spans)
