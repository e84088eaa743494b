"""Suppress equivalence classes that violate a privacy guarantee, and validate the remaining rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.operators.anonymity import DIVERSITY_KINDS, is_diverse
from veilframe.operators.classes import class_profiles, class_sizes
from veilframe.operators.joins import salted_join
from veilframe.validation import require_choice, require_positive


class GuaranteeError(RuntimeError):
    """Raised when a table does not meet the privacy guarantee required to publish it."""


@dataclass(frozen=True)
class Guarantee:
    """Privacy requirement: k-anonymity over ``qis``, plus l-diversity if a ``sensitive`` column is set."""

    qis: Sequence[str]
    k: int
    sensitive: str | None = None
    diversity: float = 1.0
    kind: str = "probabilistic"

    def __post_init__(self) -> None:
        require_positive(k=self.k, diversity=self.diversity)
        require_choice("kind of diversity", self.kind, DIVERSITY_KINDS)


def evaluate_classes(df: DataFrame, guarantee: Guarantee) -> DataFrame:
    """Return one row per class with ``class_rows`` and a ``verdict``: ``kept``, ``too_small`` or ``not_diverse``."""
    verdict = F.when(F.col("n") < guarantee.k, "too_small")
    if guarantee.sensitive is None:
        classes_df = class_sizes(df, guarantee.qis)
    else:
        classes_df = class_profiles(df, guarantee.qis, guarantee.sensitive)
        meets_diversity = F.coalesce(
            is_diverse(guarantee.diversity, guarantee.kind), F.lit(False)
        )
        verdict = verdict.when(~meets_diversity, "not_diverse")
    return classes_df.select(
        *guarantee.qis,
        F.col("n").alias("class_rows"),
        verdict.otherwise("kept").alias("verdict"),
    )


def suppress(
    df: DataFrame,
    verdicts_df: DataFrame,
    qis: Sequence[str],
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of ``df`` whose equivalence class has the verdict ``kept``.

    ``spread_by``, ideally a row ID, salts the join to distribute large classes across tasks.
    """
    valid_classes_df = verdicts_df.filter("verdict = 'kept'")
    return salted_join(
        df,
        valid_classes_df,
        qis,
        size="class_rows",
        spread_by=spread_by,
        how="left_semi",
    )


def suppression_report(verdicts_df: DataFrame) -> DataFrame:
    """Return a single row with the class and row counts for each verdict."""
    agg_exprs = []
    for verdict in ("kept", "too_small", "not_diverse"):
        agg_exprs += [
            f"count_if(verdict = '{verdict}') AS classes_{verdict}",
            f"coalesce(sum(if(verdict = '{verdict}', class_rows, 0)), 0) AS rows_{verdict}",
        ]
    return verdicts_df.selectExpr(*agg_exprs)


def verify(df: DataFrame, guarantee: Guarantee) -> None:
    """Raise :class:`GuaranteeError` unless every equivalence class of ``df`` meets the guarantee."""
    report = suppression_report(evaluate_classes(df, guarantee)).first()
    if report.classes_too_small or report.classes_not_diverse:
        raise GuaranteeError(
            f"{report.classes_too_small} classes are too small and {report.classes_not_diverse} "
            f"are not diverse enough for {guarantee}"
        )
