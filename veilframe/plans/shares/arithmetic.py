"""Arithmetic on two columns, ``a`` and ``b``, that are already secret-shared among five custodians."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.functions import field
from veilframe.functions.literals import number_array
from veilframe.operators import sharing
from veilframe.operators.sharing import Scheme
from veilframe.runtime import checkpoint, resolve_output_folder
from veilframe.sources.store import publish
from veilframe.sources.tables import read_table

# The secret sharing scheme used to generate the stored shares.
SCHEME = Scheme.among(custodians=5, degree=2, prime=8191)
OPERANDS = ["a", "b"]


def _read_uploaded_shares(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "secret_shares")


def _get_valid_shares(uploads: DataFrame, *id_columns: str) -> DataFrame:
    return (
        uploads.filter(F.col("y").between(0, SCHEME.prime - 1))
        .select(*id_columns, "operand", "x", "y")
        .distinct()
    )


def _compute_local_products(uploads: DataFrame, *id_columns: str) -> DataFrame:
    """Return the product of each custodian's two shares as ``y``, or null if either share is missing."""
    operands = sharing.align_operands(uploads, id_columns, OPERANDS, SCHEME)
    return operands.select(
        *id_columns, "x", field.multiply("a", "b", SCHEME.prime).alias("y")
    )


def _explode_shares(grouped_shares: DataFrame) -> DataFrame:
    points = number_array(SCHEME.points).cast("array<bigint>")
    return grouped_shares.select(
        "*", F.inline(F.arrays_zip(points.alias("x"), F.col("shares").alias("y")))
    )


def share_add(spark: SparkSession, tables: str) -> DataFrame:
    """Add each custodian's shares of ``a`` and ``b`` per record to produce a share of the sum.

    If a custodian holds only one of the two shares, ``status`` identifies the missing operand.
    """
    return (
        sharing.align_operands(
            _read_uploaded_shares(spark, tables), ["record_id"], OPERANDS, SCHEME
        )
        .dropna(how="all", subset=OPERANDS)
        .select(
            "record_id",
            "x",
            F.expr(
                "CASE WHEN a IS NULL THEN 'missing_a' WHEN b IS NULL THEN 'missing_b' ELSE 'ok' END AS status"
            ),
            field.add("a", "b", SCHEME.prime).alias("y"),
        )
    )


def share_constants(
    spark: SparkSession, tables: str, *, addend: int = 5, factor: int = 5
) -> DataFrame:
    """Shift and scale secret-shared values by public constants without reconstructing them.

    Requires no communication between custodians. Results are reduced modulo the prime.
    """
    return _get_valid_shares(_read_uploaded_shares(spark, tables), "record_id").select(
        "record_id",
        "operand",
        "x",
        field.add("y", addend, SCHEME.prime).alias("y_plus"),
        field.multiply("y", factor, SCHEME.prime).alias("y_times"),
    )


def share_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each pool's total without revealing individual records.

    Only records with shares from all custodians are summed. The total is null if the summed shares are inconsistent.
    """
    uploads = _read_uploaded_shares(spark, tables)
    key_columns = ["record_id", "operand"]
    completeness = sharing.summarize_completeness(uploads, key_columns, SCHEME)
    complete_shares = sharing.drop_incomplete(
        _get_valid_shares(uploads, "pool_id", "record_id"), completeness, key_columns
    )
    sums = sharing.sum_shares(complete_shares, ["pool_id", "operand"], "y", SCHEME)
    totals = sharing.reconstruct(sums, ["pool_id", "operand", "records"], "y", SCHEME)
    return _explode_shares(totals).selectExpr(
        "pool_id", "operand", "x", "records", "y", "secret AS total"
    )


def share_reconstruct(spark: SparkSession, tables: str) -> DataFrame:
    """Reconstruct each secret from any three of its shares, using any extra shares as a consistency check.

    Tampering cannot be detected when only three shares are available.
    """
    return sharing.reconstruct(
        _read_uploaded_shares(spark, tables), ["record_id", "operand"], "y", SCHEME
    ).drop("shares")


def share_multiply(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    seed: str | None = None,
) -> DataFrame:
    """Multiply two secret-shared values and return fresh shares of the product with its reconstructed value.

    Writes skipped records to ``incomplete_records``, with the number of custodians that held both operand shares.
    """
    uploads = _read_uploaded_shares(spark, tables)
    completeness = sharing.summarize_completeness(
        uploads, ["record_id"], SCHEME, OPERANDS
    )
    incomplete_records = publish(
        completeness.filter("NOT complete"),
        f"{resolve_output_folder(spark, output)}/incomplete_records",
    )
    products = sharing.drop_incomplete(
        _compute_local_products(uploads, "record_id"), incomplete_records, ["record_id"]
    )
    grouped_shares = (
        sharing.reduce_degree(products, ["record_id"], "y", SCHEME, "product", seed)
        .groupBy("record_id")
        .agg(
            sharing.collect_ordered_shares("y", SCHEME).alias("shares"),
            sharing.reconstruct_from_quorum("y", SCHEME).alias("product"),
        )
    )
    return _explode_shares(grouped_shares).select("record_id", "x", "y", "product")


def share_inner_product(
    spark: SparkSession, tables: str, *, seed: str | None = None
) -> DataFrame:
    """Compute the inner product of ``a`` and ``b`` per pool without revealing individual factors or products.

    Custodians sum their local products first, so degree reduction runs once per pool instead of once per record.
    """
    uploads = _read_uploaded_shares(spark, tables)
    completeness = checkpoint(
        sharing.summarize_completeness(
            uploads, ["pool_id", "record_id"], SCHEME, OPERANDS
        )
    )
    products = sharing.drop_incomplete(
        _compute_local_products(uploads, "pool_id", "record_id"),
        completeness,
        ["record_id"],
    )
    sums = sharing.sum_shares(products, ["pool_id"], "y", SCHEME)
    results = (
        sharing.reduce_degree(sums, ["pool_id"], "y", SCHEME, "inner product", seed)
        .groupBy("pool_id")
        .agg(sharing.reconstruct_from_quorum("y", SCHEME).alias("inner_product"))
    )
    pool_counts = completeness.groupBy("pool_id").agg(
        F.expr("count_if(complete) AS records"),
        F.expr("count_if(NOT complete) AS skipped_records"),
    )
    return pool_counts.join(results, "pool_id", "left").fillna(0, ["inner_product"])
