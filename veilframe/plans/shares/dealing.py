"""Jobs that split labour survey columns into secret shares, partitioned by custodian, and reconstruct results."""

from pyspark.sql import DataFrame, SparkSession

from veilframe.functions import field
from veilframe.functions.coarsen import floor_divide
from veilframe.operators import sharing
from veilframe.operators.sharing import Scheme
from veilframe.plans.labour.layout import (
    CENTS_PER_DOLLAR,
    HOURS,
    KEY,
    TENTHS_PER_HOUR,
    WAGE,
    read_respondents,
)
from veilframe.runtime import resolve_output_folder
from veilframe.sources.store import publish

PRIME = 8191


def _publish_shares(shares: DataFrame, table_path: str) -> DataFrame:
    """Write the shares partitioned by custodian (``x=<point>``) and return the published table."""
    return publish(shares, table_path, partition_by=["x"])


def share_column(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    column: str = HOURS,
    custodians: int = 5,
    degree: int = 2,
    prime: int = PRIME,
    seed: str | None = None,
) -> DataFrame:
    """Split a labour survey column into secret shares so that fewer than ``degree + 1`` custodians learn nothing.

    Writes ``shares``, partitioned by custodian.
    """
    scheme = Scheme.among(custodians, degree, prime)
    shares = sharing.deal(
        read_respondents(spark, tables, column).dropna(),
        [KEY],
        [column],
        scheme,
        "column",
        seed,
    )
    return _publish_shares(
        shares.withColumnRenamed(column, "y"),
        f"{resolve_output_folder(spark, output)}/shares",
    )


def shared_sum_roundtrip(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    constant: int = 2,
    custodians: int = 4,
    degree: int = 1,
    prime: int = PRIME,
    seed: str | None = None,
) -> DataFrame:
    """Compute total overtime plus a constant without revealing paid or unpaid overtime to any custodian.

    Writes ``input_shares`` and ``result_shares``, both partitioned by custodian. Results are reconstructed from the
    first ``degree + 1`` custodians' outputs.
    """
    scheme = Scheme.among(custodians, degree, prime)
    output = resolve_output_folder(spark, output)
    overtime_columns = ["paidot", "unpaidot"]
    input_shares = sharing.deal(
        read_respondents(spark, tables, *overtime_columns).dropna(),
        [KEY],
        overtime_columns,
        scheme,
        "overtime",
        seed,
    )
    sums = (
        _publish_shares(input_shares, f"{output}/input_shares")
        .withColumn("shifted", field.add("paidot", constant, prime))
        .select(
            KEY, "x", "shifted", field.add("shifted", "unpaidot", prime).alias("total")
        )
    )
    return (
        _publish_shares(sums, f"{output}/result_shares")
        .groupBy(KEY)
        .agg(
            sharing.reconstruct_from_quorum("shifted", scheme).alias("shifted"),
            sharing.reconstruct_from_quorum("total", scheme).alias("total"),
            sharing.collect_ordered_shares("total", scheme).alias("shares"),
        )
    )


def shared_product_roundtrip(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    custodians: int = 5,
    degree: int = 2,
    prime: int = PRIME,
    seed: str | None = None,
) -> DataFrame:
    """Compute weekly pay from whole hours and whole-dollar wages without revealing either to any custodian.

    Writes ``input_shares`` and ``result_shares``, both partitioned by custodian. Products are reduced modulo ``prime``.
    """
    scheme = Scheme.among(custodians, degree, prime)
    scheme.require_multiplication()
    output = resolve_output_folder(spark, output)
    whole_units = {
        "hours": floor_divide(HOURS, TENTHS_PER_HOUR),
        "wage": floor_divide(WAGE, CENTS_PER_DOLLAR),
    }
    factors = (
        read_respondents(spark, tables, HOURS, WAGE).dropna().withColumns(whole_units)
    )
    input_shares = _publish_shares(
        sharing.deal(factors, [KEY], ["hours", "wage"], scheme, "pay", seed),
        f"{output}/input_shares",
    )
    products = input_shares.select(
        KEY, "x", field.multiply("hours", "wage", prime).alias("y")
    )
    return (
        _publish_shares(
            sharing.reduce_degree(products, [KEY], "y", scheme, "weekly pay", seed),
            f"{output}/result_shares",
        )
        .groupBy(KEY)
        .agg(
            sharing.reconstruct_from_quorum("y", scheme).alias("product"),
            sharing.collect_ordered_shares("y", scheme).alias("shares"),
        )
    )
