"""Secret sharing of columns (Shamir 1979) and share multiplication (Ben-Or, Goldwasser and Wigderson 1988).

A shared table has id columns, the custodian's evaluation point ``x``, and one column of shares per secret. Every
custodian operation is row-wise or grouped by ``x``, so it returns the same rows when run on that custodian's
partition alone. Only share generation and reconstruction access multiple custodians' shares of a value.

A cluster that holds all partitions can reconstruct the secrets. They are protected only once the partitions are
distributed to separate custodians.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.functions import field
from veilframe.functions.literals import explode_grid, quoted
from veilframe.functions.noise import integer_sql, key_sql
from veilframe.operators.joins import exclude_keys
from veilframe.runtime import broadcast_if_small
from veilframe.validation import require_columns


@dataclass(frozen=True)
class Scheme:
    """A Shamir scheme using polynomials of ``degree`` modulo ``prime``, with one evaluation point per custodian.

    Any ``degree + 1`` custodians can reconstruct a secret.
    """

    degree: int
    points: Sequence[int]
    prime: int = field.MAX_PRIME

    def __post_init__(self) -> None:
        in_range = 2 <= self.prime <= field.MAX_PRIME
        if not in_range or any(
            self.prime % factor == 0 for factor in range(2, math.isqrt(self.prime) + 1)
        ):
            raise ValueError(
                f"the modulus must be a prime of at most {field.MAX_PRIME}, got {self.prime}"
            )
        if len(set(self.points)) < len(self.points) or not all(
            0 < x < self.prime for x in self.points
        ):
            raise ValueError(
                "the custodians' points must be distinct and lie between 1 and the prime"
            )
        if not 1 <= self.degree < len(self.points):
            raise ValueError(
                f"the degree must be at least 1 and below the {len(self.points)} custodians"
            )

    @classmethod
    def among(
        cls, custodians: int, degree: int, prime: int = field.MAX_PRIME
    ) -> "Scheme":
        """Create a scheme with evaluation points 1 through ``custodians``."""
        return cls(degree, tuple(range(1, custodians + 1)), prime)

    def require_multiplication(self) -> None:
        """Raise if there are too few custodians to reconstruct a product of shares, which has twice the degree."""
        if 2 * self.degree + 1 > len(self.points):
            raise ValueError(
                f"multiplying at degree {self.degree} takes {2 * self.degree + 1} custodians or more"
            )

    def weights(self, quorum: Sequence[int]) -> dict[int, int]:
        """Return the Lagrange weight of each point in ``quorum``. The weighted sum of their shares is the secret."""
        return {
            x: math.prod(
                other * pow(other - x, -1, self.prime) for other in quorum if other != x
            )
            % self.prime
            for x in quorum
        }

    def usable(self, share_col: str) -> Column:
        """Return the share, or null if it is not a valid field element."""
        return F.when(F.col(share_col).between(0, self.prime - 1), F.col(share_col))


def _lookup_sql(mapping: dict[int, int], key_expr: str) -> str:
    return f"map({', '.join(f'{key}L, {value}L' for key, value in mapping.items())})[{key_expr}]"


def deal(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    scheme: Scheme,
    label: str,
    seed: str | None = None,
) -> DataFrame:
    """Split integer ``columns`` into one share per custodian. The output omits the secrets and coefficients.

    Coefficients are uniform over the whole field and keyed by ``label``, column and ``ids``. A retried task
    therefore generates the same polynomial, so custodians never receive shares of different polynomials.
    """
    require_columns(df, [*ids, *columns])
    coefficients, shares = {}, {}
    for i, column in enumerate(columns):
        key = key_sql(seed, (label, column, scheme), *ids)
        names = [f"_coefficient_{i}_{power}" for power in range(scheme.degree, 0, -1)]
        coefficients |= {
            name: F.expr(integer_sql(key, scheme.prime, slot))
            for slot, name in enumerate(names)
        }
        terms = [*map(F.col, names), field.to_field_element(column, scheme.prime)]
        shares[column] = reduce(
            lambda acc, term: (acc * F.col("x") + term) % scheme.prime, terms
        )
    return (
        df.withColumns(coefficients)
        .withColumn("x", explode_grid(scheme.points))
        .select(
            *ids,
            F.col("x").cast("bigint"),
            *[share.alias(column) for column, share in shares.items()],
        )
    )


def align_operands(
    shares: DataFrame, ids: Sequence[str], operands: Sequence[str], scheme: Scheme
) -> DataFrame:
    """Pivot ``(ids, operand, x, y)`` uploads into one column per operand, with null for missing or invalid shares.

    Repeated uploads are deduplicated, and shares with different points or ids are never combined.
    """
    columns = [
        F.max(F.when(F.col("operand") == name, scheme.usable("y"))).alias(name)
        for name in operands
    ]
    return shares.groupBy(*ids, "x").agg(*columns)


def summarize_completeness(
    uploads: DataFrame, ids: Sequence[str], scheme: Scheme, operands: Sequence[str] = ()
) -> DataFrame:
    """Count the ``custodians`` with a valid share ``y`` per id, and flag the id ``complete`` if all have one.

    If ``operands`` is given, a custodian must hold a share of each. Sums and products are only correct if all
    custodians use the same records. To agree on those, they disclose which shares they hold, but never the values.
    """
    operand_filters = [f" AND _operand = {i}" for i in range(1, len(operands) + 1)] or [
        ""
    ]
    checks = [
        " AND ".join(f"bool_or(_holder <=> {x}{clause})" for clause in operand_filters)
        for x in scheme.points
    ]
    tagged_df = uploads.withColumn(
        "_holder", F.when(scheme.usable("y").isNotNull(), F.col("x"))
    )
    if operands:
        tagged_df = tagged_df.withColumn(
            "_operand", F.array_position(F.lit(list(operands)), F.col("operand"))
        )
    counts = tagged_df.groupBy(*ids).agg(
        F.expr(" + ".join(f"int({check})" for check in checks)).alias("custodians")
    )
    return counts.withColumn("complete", F.col("custodians") == len(scheme.points))


def drop_incomplete(
    shares: DataFrame, completeness: DataFrame, ids: Sequence[str]
) -> DataFrame:
    """Drop the ids that :func:`summarize_completeness` marked incomplete. They are usually few enough to broadcast."""
    return exclude_keys(
        shares,
        broadcast_if_small(completeness.filter("NOT complete").select(*ids)),
        ids,
    )


def sum_shares(
    shares: DataFrame, group_cols: Sequence[str], column: str, scheme: Scheme
) -> DataFrame:
    """Count and sum each custodian's shares per group. The sum is that custodian's share of the group total."""
    return shares.groupBy(*group_cols, "x").agg(
        F.count(column).alias("records"),
        field.total(column, scheme.prime).alias(column),
    )


def send_reshares(
    products: DataFrame,
    ids: Sequence[str],
    column: str,
    scheme: Scheme,
    label: str,
    seed: str | None = None,
) -> DataFrame:
    """Reshare each ``sender``'s product share to every custodian ``x`` (step 1 of degree reduction).

    When custodians run separately, each must use its own seed.
    """
    scheme.require_multiplication()
    return deal(
        products.withColumnRenamed("x", "sender"),
        [*ids, "sender"],
        [column],
        scheme,
        label,
        seed,
    )


def receive_reshares(
    reshares: DataFrame, ids: Sequence[str], column: str, scheme: Scheme
) -> DataFrame:
    """Combine each custodian's received reshares into a new share of the original degree (step 2 of the reduction)."""
    return reshares.groupBy(*ids, "x").agg(
        reconstruct_from_quorum(column, scheme, scheme.points, point="sender").alias(
            column
        )
    )


def reduce_degree(
    products: DataFrame,
    ids: Sequence[str],
    column: str,
    scheme: Scheme,
    label: str,
    seed: str | None = None,
) -> DataFrame:
    """Reduce each custodian's product of two shares, or sum of such products, to a share of the scheme's degree."""
    return receive_reshares(
        send_reshares(products, ids, column, scheme, label, seed), ids, column, scheme
    )


def reconstruct_from_quorum(
    column: str, scheme: Scheme, quorum: Sequence[int] | None = None, point: str = "x"
) -> Column:
    """Return an aggregate that reconstructs the secret from a known ``quorum``; null if any of its shares is missing.

    A group must have at most one row per point. The default quorum is the first ``degree + 1`` custodians.
    """
    quorum = scheme.points[: scheme.degree + 1] if quorum is None else quorum
    if len(set(quorum)) <= scheme.degree or not set(quorum) <= set(scheme.points):
        raise ValueError(
            f"opening takes at least {scheme.degree + 1} of the points {scheme.points}"
        )
    weights = scheme.weights(sorted(set(quorum)))
    weighted_share = field.multiply(
        column, F.expr(_lookup_sql(weights, point)), scheme.prime
    )
    return F.when(
        F.count(weighted_share) == len(weights), F.sum(weighted_share) % scheme.prime
    )


def collect_ordered_shares(column: str, scheme: Scheme) -> Column:
    """Return an aggregate that collects shares into an array in ``scheme.points`` order, with null for missing ones."""
    return F.array(
        *[F.expr(f"max(if(x = {x}, {quoted(column)}, NULL))") for x in scheme.points]
    )


def reconstruct(
    shares: DataFrame, ids: Sequence[str], column: str, scheme: Scheme
) -> DataFrame:
    """Reconstruct each id's secret from the available shares. Duplicate uploads from a custodian must be identical.

    The polynomial interpolated from the first ``degree + 1`` valid shares is verified against the remaining ones.
    Returns the ``shares`` in point order, ``n_shares``, a ``status`` (``too_few``, ``inconsistent`` or ``ok``) and
    the ``secret``, which is null unless the status is ``ok``.
    """
    prime = scheme.prime
    indices = range(len(scheme.points))
    basis = indices[: scheme.degree + 1]
    extra_indices = indices[scheme.degree + 1 :]
    inverses = {
        a - b: pow(a - b, -1, prime)
        for a in scheme.points
        for b in scheme.points
        if a != b
    }

    def multiply_mod(*factors: str) -> str:
        return reduce(lambda acc, factor: f"pmod({acc} * {factor}, {prime})", factors)

    def scale_share(i: int) -> str:
        return multiply_mod(
            f"_y{i}",
            *[_lookup_sql(inverses, f"_x{i} - _x{j}") for j in basis if j != i],
        )

    def evaluate_at(x: str) -> str:
        terms = [
            multiply_mod(f"_scaled{i}", *[f"({x} - _x{j})" for j in basis if j != i])
            for i in basis
        ]
        return f"pmod({' + '.join(terms)}, {prime})"

    inconsistent_sql = " OR ".join(
        ["false", *[f"_y{i} != {evaluate_at(f'_x{i}')}" for i in extra_indices]]
    )
    status_sql = f"if(n_shares <= {scheme.degree}, 'too_few', if({inconsistent_sql}, 'inconsistent', 'ok'))"
    # Pack each point and its share into one integer, so missing shares can be filtered out without a lambda.
    packed_sql = ", ".join(
        f"coalesce({x * prime}L + shares[{i}], 0)" for i, x in enumerate(scheme.points)
    )
    return (
        shares.withColumn(column, scheme.usable(column).cast("bigint"))
        .groupBy(*ids)
        .agg(collect_ordered_shares(column, scheme).alias("shares"))
        .selectExpr("*", f"array_remove(array({packed_sql}), 0L) AS _held")
        .selectExpr("*", *[f"get(_held, {i}) div {prime} AS _x{i}" for i in indices])
        .selectExpr("*", *[f"get(_held, {i}) % {prime} AS _y{i}" for i in indices])
        .selectExpr(
            "*",
            "size(_held) AS n_shares",
            *[f"{scale_share(i)} AS _scaled{i}" for i in basis],
        )
        .withColumn("status", F.expr(status_sql))
        .select(
            *ids,
            "shares",
            "n_shares",
            "status",
            F.expr(f"if(status = 'ok', {evaluate_at('0')}, NULL) AS secret"),
        )
    )
