"""Load, profile, filter and generalize census records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.operators import generalize, profile
from veilframe.plans.census.layout import (
    IDENTIFIERS,
    KEY,
    SENSITIVE,
    coarse_categories,
    read_people,
)
from veilframe.runtime import resolve_output_folder
from veilframe.sources.csv_lines import parse_csv_lines
from veilframe.sources.quarantine import publish_load
from veilframe.sources.tables import SCHEMAS, read_table

# Header row of a census export. Its fields match the census columns after the row ID, in order.
EXPORT_HEADER = "Name,DOB,SSN,Zip,Age,Sex,Education,Education-Num,Marital Status,Occupation,Hours per week,Capital Gain,Target"
EXPORT_SCHEMA = SCHEMAS["census_people"].removeprefix("row_id bigint, ")


def census_csv_load(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Parse census CSV lines into typed records, quarantining malformed lines so they cannot fail or corrupt the load.

    Writes ``census``: the typed rows, and a quarantine with each malformed line's file, line number, rejection reason
    and raw text. Returns one row per data line, as stored.
    """
    parsed_df = parse_csv_lines(
        read_table(spark, tables, "census_lines"),
        "raw_line",
        EXPORT_SCHEMA,
        EXPORT_HEADER,
    )
    is_valid = F.col("status") == "ok"
    parsed_df = parsed_df.withColumn("raw_line", F.when(~is_valid, F.col("raw_line")))
    load_result = publish_load(
        parsed_df, f"{resolve_output_folder(spark, output)}/census", accept=is_valid
    )
    return load_result.all_rows().drop("file_name", "line_no", "raw_line")


def table_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each census column: null count, distinct count, minimum, maximum and mean.

    A column whose cardinality is close to the row count is effectively an identifier.
    """
    people_df = read_people(spark, tables).drop(KEY)
    return profile.profile_columns(people_df, people_df.columns)


def record_filter(
    spark: SparkSession,
    tables: str,
    *,
    education: str = "HS-grad",
    min_age: int = 30,
    max_age: int = 39,
    hours_above: int = 40,
) -> DataFrame:
    """Filter census records by education, age range and weekly hours, omitting direct identifiers.

    All three predicates are pushed down to the Parquet scan.
    """
    return (
        read_people(spark, tables)
        .filter(F.col("education") == education)
        .filter(F.col("age").between(min_age, max_age))
        .filter(F.col("hours_per_week") > hours_above)
        .select(KEY, "zip", "age", "sex", "occupation", "hours_per_week", SENSITIVE)
    )


def head_sample(spark: SparkSession, tables: str, *, rows: int = 100) -> DataFrame:
    """Return a deterministic sample: education, marital status and income for the records with the lowest IDs.

    The sample is small enough to verify audit results manually.
    """
    return generalize.limit_by_key(
        read_people(spark, tables).select(
            KEY, "education", "marital_status", SENSITIVE
        ),
        KEY,
        rows,
    )


def generalize_table(
    spark: SparkSession,
    tables: str,
    *,
    zip_digits: int = 2,
    age_digits: int = 1,
    mask: tuple[str, ...] = ("sex",),
) -> DataFrame:
    """Drop direct identifiers, generalize zip and age, and mask the given columns, preserving all rows.

    This alone provides no privacy guarantee; :func:`k_anonymous_release` also suppresses classes smaller than k.
    """
    digits = {"zip": zip_digits, "age": age_digits}
    return generalize.generalize(
        read_people(spark, tables), drop=IDENTIFIERS, digits=digits, mask=mask
    )


def generalize_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Generalize education and marital status to two categories each.

    Any status not in ``NOT_MARRIED``, including null, is treated as married.
    """
    generalized_df = read_people(spark, tables).withColumns(coarse_categories())
    return generalized_df.select(KEY, "education", "marital_status", SENSITIVE)
