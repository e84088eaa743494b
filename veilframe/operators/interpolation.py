"""N-dimensional interpolation between the measured points of an experiment grid."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.functions.literals import explode_grid
from veilframe.operators.joins import salted_join, join_null_safe


def _bracket(df: DataFrame, axis: str, values: Sequence[float]) -> DataFrame:
    """Expand each row into the two weighted grid points that bracket each of ``values`` along ``axis``."""
    points_col = f"_points_{axis}"
    probe_col = f"probe_{axis}"
    neighbours_sql = f"array(struct(_low AS {axis}, 1 - _blend AS _share), struct(_high AS {axis}, _blend AS _share))"
    return (
        df.withColumn(probe_col, explode_grid(values))
        .selectExpr(
            "*",
            f"least(greatest({probe_col}, array_min({points_col})), array_max({points_col})) AS _at",
        )
        .selectExpr("*", f"size(filter({points_col}, point -> point < _at)) AS _below")
        .selectExpr(
            "*",
            f"{points_col}[greatest(_below - 1, 0)] AS _low",
            f"{points_col}[_below] AS _high",
        )
        .selectExpr(
            "*",
            "coalesce(try_divide(double(_at) - _low, double(_high) - _low), 0) AS _fraction",
        )
        .selectExpr("*", "_fraction * _fraction * (3 - 2 * _fraction) AS _blend")
        .selectExpr("*", f"inline({neighbours_sql})")
        .withColumns(
            {
                "_weight": F.expr("_weight * _share"),
                "clamped": F.expr(f"clamped OR _at != {probe_col}"),
            }
        )
        .drop(
            points_col,
            "_at",
            "_below",
            "_low",
            "_high",
            "_fraction",
            "_blend",
            "_share",
        )
    )


def interpolate(
    measurements: DataFrame,
    series_cols: Sequence[str],
    probes: Mapping[str, Sequence[float]],
    metrics: Sequence[str],
    axes_per: Sequence[str] | None = None,
) -> DataFrame:
    """Interpolate ``metrics`` for each series at every combination of ``probes``, the query values per axis column.

    ``measurements`` has one row per series and grid point. Each axis consists of the distinct points measured per
    ``axes_per`` group (per series by default). Out-of-range probes are clamped to the nearest endpoint and flagged
    ``clamped``. Weights use the smoothstep function f^2 * (3 - 2f), which has zero slope at both neighbouring points.
    The estimate is null if any corner of the enclosing grid cell was not measured.

    Each probe is expanded to its corners, which are looked up with an equi-join to avoid a range join.
    """
    axes_per = series_cols if axes_per is None else axes_per
    axes = measurements.groupBy(*axes_per).agg(
        *[
            F.sort_array(F.collect_set(axis)).alias(f"_points_{axis}")
            for axis in probes
        ],
        F.count("*").alias("_rows"),
    )
    if set(axes_per) != set(series_cols):
        axes = salted_join(
            measurements.select(*series_cols).distinct(), axes, axes_per, size="_rows"
        )
    corners = axes.withColumns({"_weight": F.lit(1.0), "clamped": F.lit(False)})
    for axis, values in probes.items():
        corners = _bracket(corners, axis, values)
    estimates = [
        F.when(
            F.count(metric) == F.count("*"), F.sum(F.col(metric) * F.col("_weight"))
        ).alias(metric)
        for metric in metrics
    ]
    return (
        join_null_safe(corners, measurements, [*series_cols, *probes], "left")
        .groupBy(*series_cols, *[f"probe_{axis}" for axis in probes], "clamped")
        .agg(*estimates)
    )
