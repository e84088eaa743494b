"""The labour survey's public code lists and units."""

from pyspark.sql import DataFrame, SparkSession

from veilframe.sources.tables import read_table

KEY = "rec_num"
PROVINCES = {"prov": range(1, 11)}
OCCUPATIONS = {"noc_43": range(1, 44)}
OCCUPATION_SLOTS = 44

HOURS = "atothrs"
TENTHS_PER_HOUR = 10
HOUR_THRESHOLDS = 990

WAGE = "hrlyearn"
CENTS_PER_DOLLAR = 100


def read_respondents(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    """Read the given columns, deduplicated by respondent. All sensitivity bounds here assume one row per respondent."""
    return (
        read_table(spark, tables, "labour_survey")
        .select(KEY, *columns)
        .dropDuplicates([KEY])
    )
