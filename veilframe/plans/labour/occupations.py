"""Occupation counts under local differential privacy: report encoding and frequency estimation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.operators.local_privacy import UnaryEncoding, estimate_counts, randomize
from veilframe.operators.private_statistics import totals_over_domains
from veilframe.plans.labour.layout import KEY, OCCUPATION_SLOTS, read_respondents
from veilframe.runtime import checkpoint, resolve_output_folder
from veilframe.sources.quarantine import publish_load
from veilframe.sources.store import publish
from veilframe.sources.tables import read_table

FLIP_PROBABILITY = 0.05


def ldp_encode(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    flip_probability: float = FLIP_PROBABILITY,
    seed: str | None = None,
) -> DataFrame:
    """Unary-encode each occupation and randomly flip its bits, simulating client-side randomization.

    Writes ``reports`` and quarantines respondents with an out-of-range code. Neither output contains the true codes.
    """
    encoding = UnaryEncoding(OCCUPATION_SLOTS, flip_probability)
    reports = randomize(
        read_respondents(spark, tables, "noc_43"), KEY, "noc_43", encoding, seed
    )
    reports = reports.select(
        KEY, "bits", F.when(F.col("bits").isNull(), "code_out_of_range").alias("reason")
    )
    load = publish_load(
        reports,
        f"{resolve_output_folder(spark, output)}/reports",
        accept=F.col("reason").isNull(),
    )
    return load.accepted.select(KEY, "bits")


def ldp_decode(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    flip_probability: float = FLIP_PROBABILITY,
) -> DataFrame:
    """Estimate occupation counts per province from randomized reports, deduplicating retries.

    Quarantines malformed reports in ``invalid_reports``.
    """
    encoding = UnaryEncoding(OCCUPATION_SLOTS, flip_probability)
    reports = read_table(spark, tables, "ldp_reports")
    is_valid = encoding.is_valid("bits")
    publish(
        reports.filter(~is_valid).distinct(),
        f"{resolve_output_folder(spark, output)}/invalid_reports",
    )
    return estimate_counts(
        reports.filter(is_valid).select("report_id", "prov", "bits").distinct(),
        ["prov"],
        encoding,
    )


def ldp_occupation_study(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    flip_probability: float = FLIP_PROBABILITY,
    seed: str | None = None,
) -> DataFrame:
    """Simulate randomized response on known occupations to compare estimated and actual counts.

    Writes ``rejected_codes``, the number of respondents whose code is out of range.
    """
    encoding = UnaryEncoding(OCCUPATION_SLOTS, flip_probability)
    reports = randomize(
        read_respondents(spark, tables, "noc_43"), KEY, "noc_43", encoding, seed
    )
    # Rejected respondents have null bits, so the outer explode emits one row with a null slot for each.
    bits = reports.select(
        encoding.slot("noc_43").alias("true_slot"),
        F.posexplode_outer("bits").alias("slot", "bit"),
    )
    slot_counts = checkpoint(
        bits.groupBy("slot").agg(
            F.expr("count(*) AS respondents"),
            F.expr("count_if(slot = true_slot) AS actual"),
            F.expr("sum(bit) AS ones"),
        )
    )
    rejected = slot_counts.filter("slot IS NULL").selectExpr(
        "coalesce(sum(respondents), 0) AS rejected"
    )
    publish(rejected, f"{resolve_output_folder(spark, output)}/rejected_codes")

    measures = {name: F.col(name) for name in ("respondents", "actual", "ones")}
    return totals_over_domains(
        slot_counts, {"slot": range(encoding.slots)}, measures
    ).select(
        "slot",
        "respondents",
        "actual",
        encoding.estimate("ones", "respondents").alias("estimate"),
        F.lit(encoding.epsilon).alias("epsilon"),
    )
