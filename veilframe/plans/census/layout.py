"""Census column roles and the standard generalization rules for categorical columns."""

from pyspark.sql import Column, DataFrame, SparkSession

from veilframe.functions.coarsen import binarize_by_ordinal, merge_categories
from veilframe.sources.tables import read_table

KEY = "row_id"
IDENTIFIERS = ("name", "dob", "ssn")
QUASI_IDENTIFIERS = ("zip", "sex", "age")
SENSITIVE = "target"

HIGH_SCHOOL_ORDINAL = 9
# The marital statuses that count as not married.
NOT_MARRIED = ("Never-married", "Divorced", "Separated", "Not Married")


def read_people(spark: SparkSession, tables: str) -> DataFrame:
    """Read the census table, including direct identifiers.

    Missing columns raise an error when referenced, because filling them with nulls would overstate anonymity.
    """
    return read_table(spark, tables, "census_people", stored_only=True)


def coarse_categories() -> dict[str, Column]:
    """Return expressions that binarize education (below or at least high school) and marital status (married or not)."""
    return {
        "education": binarize_by_ordinal(
            "education", "education_num", HIGH_SCHOOL_ORDINAL, "<HS", ">=HS"
        ),
        "marital_status": merge_categories(
            "marital_status", {"Not Married": NOT_MARRIED}, default="Married"
        ),
    }
