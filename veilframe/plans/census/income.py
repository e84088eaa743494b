"""Logistic regression of high income on four census features: non-private, Rényi DP and DP-SGD training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.accounting import sampled_gaussian
from veilframe.accounting.renyi import DELTA
from veilframe.functions.literals import number_array
from veilframe.learning import logistic
from veilframe.learning.private_descent import DPSGDConfig
from veilframe.operators import mechanisms
from veilframe.plans.census.layout import KEY, read_people
from veilframe.runtime import checkpoint, create_local_table
from veilframe.validation import require_positive

# Public (centre, scale) for each feature. Scaled features are clamped to [-3, 3], and nulls are imputed as 0.
FEATURES = {
    "age": (40, 15),
    "education_num": (10, 3),
    "hours_per_week": (40, 15),
    "capital_gain": (0, 5000),
}


def _load_examples(spark: SparkSession, tables: str) -> DataFrame:
    """Load scaled training examples from records with a known income; ``label`` is 1 for high income."""
    feature_exprs = [
        f"least(greatest(coalesce((double({name}) - {centre}) / {scale}, 0), -3), 3) AS {name}"
        for name, (centre, scale) in FEATURES.items()
    ]
    labelled_df = read_people(spark, tables).filter("target IN ('>50K', '<=50K')")
    return labelled_df.selectExpr(
        f"{KEY} AS example_id", *feature_exprs, "int(target = '>50K') AS label"
    )


def _fit(
    spark: SparkSession,
    tables: str,
    grid_df: DataFrame,
    descent: DPSGDConfig,
    seed: str | None = None,
) -> DataFrame:
    return logistic.fit(
        _load_examples(spark, tables), list(FEATURES), grid_df, descent, seed
    )


def logistic_gradient(
    spark: SparkSession,
    tables: str,
    *,
    weights: tuple[float, ...] = (-0.5, 0.5, 0.5, 0.5, 0.5),
) -> DataFrame:
    """Compute the mean logistic loss gradient over the census data at ``weights``, whose first element is the bias.

    This is the exact gradient, without the clipping and noise applied in private training.
    """
    if len(weights) != len(FEATURES) + 1:
        raise ValueError(
            f"expected the bias and {len(FEATURES)} weights, got {weights}"
        )
    gradient_sql = ", ".join(f"avg(slope * {x})" for x in ["1", *FEATURES])
    return (
        _load_examples(spark, tables)
        .withColumn("weights", number_array(map(float, weights)))
        .selectExpr(
            *FEATURES, f"{logistic.loss_derivative_sql(list(FEATURES))} AS slope"
        )
        .selectExpr("count(*) AS examples", f"array({gradient_sql}) AS means")
        .selectExpr("examples", "posexplode(means) AS (dim, gradient)")
        .select("dim", "examples", "gradient")
    )


def logistic_descent(
    spark: SparkSession, tables: str, *, iterations: int = 20, step_size: float = 1.0
) -> DataFrame:
    """Train a non-private income classifier, returning its weights and metrics after each iteration.

    Its accuracy is the best-case baseline for evaluating the private models.
    """
    require_positive(iterations=iterations, step_size=step_size)
    grid_df = create_local_table(
        spark,
        [(iterations, step_size, 0.0)],
        "epochs int, step_size double, noise_multiplier double",
    )
    models_df = _fit(
        spark, tables, grid_df, DPSGDConfig(outputs=1, clip_norm=None, momentum=0)
    )
    return models_df.selectExpr("epoch AS iteration", "weights", "loss", "accuracy")


def rdp_gradient_descent(
    spark: SparkSession,
    tables: str,
    *,
    budgets: tuple[float, ...] = (0.01, 0.1, 1.0),
    order: float = 5.0,
    iterations: int = 20,
    step_size: float = 2.0,
    delta: float = DELTA,
    seed: str | None = None,
) -> DataFrame:
    """Train one income classifier per Rényi DP budget, using full-batch descent with clipped, noisy gradients.

    The weights are differentially private. ``accuracy`` is computed on the private training data and is for the data
    owner only.
    """
    require_positive(iterations=iterations, step_size=step_size)
    # Composed over all steps, the released vector has an L2 sensitivity of sqrt(iterations).
    mechanism_by_budget = {
        budget: mechanisms.renyi(iterations**0.5, order, budget, delta)
        for budget in budgets
    }
    grid_df = create_local_table(
        spark,
        [
            (budget, mechanism.epsilon, mechanism.scale, iterations, step_size)
            for budget, mechanism in mechanism_by_budget.items()
        ],
        "epsilon_bar double, epsilon double, noise_multiplier double, epochs int, step_size double",
    )
    models_df = _fit(
        spark, tables, grid_df, DPSGDConfig(outputs=1, momentum=0), seed
    ).filter("epoch = epochs")
    return models_df.selectExpr(
        "epsilon_bar",
        "examples",
        "noise_multiplier AS sigma",
        "epsilon",
        "weights",
        "accuracy",
    )


def dpsgd_logistic(
    spark: SparkSession,
    tables: str,
    *,
    targets: tuple[float, ...] = (1.0, 4.0, 8.0),
    epochs: int = 5,
    sample_rate: float = 0.1,
    step_size: float = 1.0,
    clip_norm: float = 1.0,
    delta: float = DELTA,
    seed: str | None = None,
) -> DataFrame:
    """Train one income classifier per target epsilon using DP-SGD.

    An epoch is 1 / ``sample_rate`` steps. ``accuracy`` is computed on the private training data and is for the data
    owner only. Raises ``ValueError`` if no noise multiplier can meet a target.
    """
    require_positive(target=min(targets), epochs=epochs, step_size=step_size)
    config = DPSGDConfig(
        outputs=1, sample_rate=sample_rate, clip_norm=clip_norm, momentum=0
    )
    accounting_args = F.lit(sample_rate), F.lit(epochs * config.steps_per_epoch)
    grid_rows = [(target, epochs, step_size) for target in set(targets)]
    grid_df = checkpoint(
        create_local_table(
            spark, grid_rows, "target_eps double, epochs int, step_size double"
        )
        .withColumn(
            "noise_multiplier",
            sampled_gaussian.min_noise_multiplier(
                *accounting_args, "target_eps", delta
            ),
        )
        .withColumn(
            "achieved_eps",
            sampled_gaussian.epsilon_spent(*accounting_args, "noise_multiplier", delta),
        )
    )
    if infeasible_row := grid_df.filter("noise_multiplier IS NULL").first():
        raise ValueError(
            f"no noise meets the target epsilon {infeasible_row.target_eps} at delta {delta}"
        )
    models_df = _fit(spark, tables, grid_df, config, seed).filter("epoch = epochs")
    return models_df.select(
        "target_eps",
        "examples",
        "noise_multiplier",
        "achieved_eps",
        "weights",
        "accuracy",
    )
