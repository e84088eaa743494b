"""Privacy accounting for labellings, ledgers and training configurations, and noise calibration to a target epsilon."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.accounting import (
    calibration,
    labellings,
    ledger,
    sampled_gaussian,
    smoothing,
    threshold,
    worst_case,
)
from veilframe.accounting.publication import publishable_epsilon
from veilframe.accounting.renyi import DELTA
from veilframe.functions.literals import explode_grid
from veilframe.operators import voting
from veilframe.operators.joins import salted_join
from veilframe.plans.votes.labels import read_saved_votes
from veilframe.plans.votes.query_costs import CONSENSUS_THRESHOLD, LABELLING_KEYS
from veilframe.runtime import checkpoint, resolve_output_folder, spread
from veilframe.sources.run_reports import publish_curves
from veilframe.sources.store import publish
from veilframe.sources.tables import read_table
from veilframe.validation import require_positive

TARGET_EPSILONS = (1.0, 4.0, 8.0)

# Metadata for columns derived from the private votes. It is stored with the Parquet schema.
NOT_RELEASABLE_METADATA = {
    "releasable": False,
    "comment": "Depends on the private votes; not releasable.",
}


def _mark_private(df: DataFrame, *columns: str) -> DataFrame:
    for column in columns:
        df = df.withMetadata(column, NOT_RELEASABLE_METADATA)
    return df


def ledger_epsilon(
    spark: SparkSession, tables: str, *, delta: float = DELTA
) -> DataFrame:
    """Sum each subject's ledger charges and convert the total to epsilon at the optimal RDP order.

    Epsilon is null if the subject's charges have no order in common, since a missing cost must not count as zero.
    """
    charges = read_table(spark, tables, "privacy_ledger").dropDuplicates(["charge_id"])
    return ledger.compute_balances(
        ledger.totals_by_order(charges, ["subject_id"]), ["subject_id"], delta
    )


def _count_queries_by_sigma(spark: SparkSession, tables: str) -> DataFrame:
    return (
        read_saved_votes(spark, tables, *LABELLING_KEYS, "sigma")
        .groupBy(*LABELLING_KEYS, "sigma")
        .count()
    )


def worst_case_epsilon(
    spark: SparkSession, tables: str, *, delta: float = DELTA
) -> DataFrame:
    """Compute a data-independent upper bound on each labelling's epsilon.

    The bound is loose when teacher consensus is strong, but it is safe to publish as is.
    """
    return (
        _count_queries_by_sigma(spark, tables)
        .groupBy(*LABELLING_KEYS)
        .agg(
            F.expr("sum(count) AS queries"),
            F.expr("sum(count / (sigma * sigma)) AS precision"),
        )
        .transform(worst_case.with_epsilon, "precision", delta)
        .select(*LABELLING_KEYS, "queries", "epsilon", "best_order")
    )


def gnmax_epsilon(
    spark: SparkSession, tables: str, *, delta: float = DELTA
) -> DataFrame:
    """Compute each labelling's data-dependent epsilon, which is lower when teachers agree.

    ``epsilon`` and ``best_order`` depend on the private votes, so their column metadata marks them as not releasable.
    """
    blocks = labellings.build_vote_blocks(
        read_saved_votes(spark, tables, *LABELLING_KEYS, "sigma", "votes"),
        LABELLING_KEYS,
    )
    return _mark_private(
        labellings.data_dependent_epsilon(blocks, [*LABELLING_KEYS, "queries"], delta),
        "epsilon",
        "best_order",
    )


def gnmax_epsilon_smooth(
    spark: SparkSession, tables: str, *, delta: float = DELTA
) -> DataFrame:
    """Compute each labelling's data-dependent epsilon, including the privacy cost of releasing that value.

    Use this value for budgeting. No noise is added to it, so it is also marked as not releasable; for a publishable
    value, use :func:`releasable_epsilon`.
    """
    blocks = labellings.build_vote_blocks(
        read_saved_votes(spark, tables, *LABELLING_KEYS, "sigma", "votes"),
        LABELLING_KEYS,
    )
    epsilons = smoothing.smooth_epsilon(
        blocks, [*LABELLING_KEYS, "queries", "teachers"], delta
    )
    return _mark_private(epsilons, "epsilon", "best_order")


def releasable_epsilon(
    spark: SparkSession,
    tables: str,
    *,
    agreement: float = 0.9,
    delta: float = DELTA,
    seed: str | None = None,
) -> DataFrame:
    """Return a publishable epsilon per labelling: the worst-case bound or a noisy data-dependent estimate.

    ``agreement`` is the expected fraction of teachers that agree. It must be chosen without looking at the votes.
    """
    blocks = labellings.build_vote_blocks(
        read_saved_votes(spark, tables, *LABELLING_KEYS, "sigma", "votes"),
        LABELLING_KEYS,
    )
    return publishable_epsilon(
        blocks, [*LABELLING_KEYS, "queries"], agreement, delta, seed
    )


def confident_labels(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    consensus: float = CONSENSUS_THRESHOLD,
    delta: float = DELTA,
    seed: str | None = None,
) -> DataFrame:
    """Label only the queries that pass a noisy consensus threshold, and compute the privacy cost.

    Low-consensus queries cost the most and are mislabelled most often, so abstaining saves budget and improves accuracy.
    Writes and returns ``releasable/outcomes``, which has no votes. Also writes each labelling's ``private/epsilon``.
    """
    queries = read_saved_votes(spark, tables, *LABELLING_KEYS, "sigma", "votes")
    outcomes = checkpoint(
        voting.with_confident_label(queries, ["query_id"], consensus, seed)
    )
    epsilons = threshold.spent_epsilon(outcomes, LABELLING_KEYS, consensus, delta)
    output = resolve_output_folder(spark, output)
    publish(
        _mark_private(epsilons, "epsilon", "best_order"), f"{output}/private/epsilon"
    )
    return publish(outcomes.drop("sigma", "votes"), f"{output}/releasable/outcomes")


def threshold_epsilon(
    spark: SparkSession,
    tables: str,
    *,
    consensus: float = CONSENSUS_THRESHOLD,
    delta: float = DELTA,
) -> DataFrame:
    """Compute each labelling's expected answer count and epsilon under a noisy consensus threshold."""
    queries = read_saved_votes(spark, tables, *LABELLING_KEYS, "sigma", "votes")
    epsilons = threshold.expected_epsilon(queries, LABELLING_KEYS, consensus, delta)
    return _mark_private(epsilons, "expected_answers", "epsilon", "best_order")


def sigma_sweep(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    sigmas: tuple[float, ...] = labellings.SIGMA_GRID,
    delta: float = DELTA,
) -> DataFrame:
    """Compute each labelling's data-dependent epsilon at every noise level in ``sigmas``.

    Writes ``curves``: one JSON record per labelling, in ascending order of sigma.
    """
    blocks = labellings.build_vote_blocks(
        read_saved_votes(spark, tables, *LABELLING_KEYS, "votes"), LABELLING_KEYS
    )
    curves = labellings.epsilon_by_sigma(blocks, LABELLING_KEYS, sigmas, delta)
    published_curves = publish_curves(
        curves, f"{resolve_output_folder(spark, output)}/curves", LABELLING_KEYS
    )
    return _mark_private(
        published_curves.withColumnRenamed("sigma", "trial_sigma"), "epsilon"
    )


def calibrate_sigma(
    spark: SparkSession,
    tables: str,
    *,
    targets: tuple[float, ...] = TARGET_EPSILONS,
    delta: float = DELTA,
    least_sigma: float = calibration.MIN_SIGMA,
    tail_only: bool = False,
) -> DataFrame:
    """Find the smallest sigma that keeps each labelling's data-dependent epsilon within each target.

    The achieved epsilon includes the cost of publishing it and never exceeds the target. ``tail_only`` restricts the
    search to the tail where epsilon decreases monotonically in sigma, which relies less on strong consensus but may
    leave much of the budget unspent. ``status`` is ``at_floor`` if ``tail_only`` or ``least_sigma`` stopped the search
    before it reached the target, and ``unattainable`` if no sigma meets the target.
    """
    blocks = labellings.build_vote_blocks(
        read_saved_votes(spark, tables, *LABELLING_KEYS, "votes"), LABELLING_KEYS
    )
    calibrated = calibration.calibrate(
        blocks,
        LABELLING_KEYS,
        targets,
        delta,
        least_sigma=least_sigma,
        tail_only=tail_only,
    )
    return _mark_private(calibrated, "sigma", "achieved_eps")


def calibrate_sigma_worst_case(
    spark: SparkSession,
    tables: str,
    *,
    targets: tuple[float, ...] = TARGET_EPSILONS,
    delta: float = DELTA,
) -> DataFrame:
    """Compute the sigma required to meet each target epsilon regardless of the votes.

    Also counts the queries that were answered with a smaller sigma.
    """
    require_positive(target=min(targets))
    counts_by_sigma = checkpoint(_count_queries_by_sigma(spark, tables))
    totals = counts_by_sigma.groupBy(*LABELLING_KEYS).agg(
        F.expr("sum(count) AS queries"), F.expr("count(*) AS n")
    )
    return (
        salted_join(counts_by_sigma, totals, LABELLING_KEYS)
        .withColumn("target_eps", explode_grid(map(float, targets)))
        .transform(worst_case.with_needed_sigma, delta)
        .groupBy(*LABELLING_KEYS, "target_eps", "queries", "needed_sigma", "best_order")
        .agg(F.expr("sum(if(sigma >= needed_sigma, 0, count)) AS queries_below"))
    )


def dpsgd_noise_calibration(
    spark: SparkSession, tables: str, *, delta: float = DELTA
) -> DataFrame:
    """Compute the minimum noise multiplier for each recorded DP-SGD training configuration.

    Compare it with a run's logged noise to check whether the run could have stayed within its budget.
    """
    config_columns = ["train_rows", "batch_size", "epochs", "target_eps"]
    configs = (
        read_table(spark, tables, "run_results")
        .filter(
            "method = 'dpsgd' AND train_rows > 0 AND batch_size > 0 AND epochs > 0 AND target_eps > 0"
        )
        .select(*config_columns)
        .distinct()
        .withColumn("n_steps", F.expr("epochs * ((train_rows - 1) div batch_size + 1)"))
    )
    noise = sampled_gaussian.min_noise_multiplier(
        F.expr("least(1, batch_size / train_rows)"), "n_steps", "target_eps", delta
    )
    return spread(configs, F.xxhash64(*config_columns)).withColumn(
        "noise_multiplier", noise
    )
