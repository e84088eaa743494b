"""Daily cumulative epsilon per subject, computed from a stream of Rényi charges.

The state store holds each subject's totals by day and RDP order. Charges are pre-aggregated before the shuffle, so a
subject with a large share of the charges does not cause skew.
"""

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from veilframe.accounting import ledger
from veilframe.accounting.renyi import DELTA
from veilframe.streaming import sinks
from veilframe.streaming.deduplicate import deduplicate_by_key
from veilframe.validation import require_delta, require_positive

_DAILY_KEYS = ["subject_id", "charge_date"]
# Days are counted from the Unix epoch. Order 0 is a sentinel for the null order, whose row counts all charges.
_TOTALS_COLUMNS = ["day", "rdp_order", "charges", "rdp"]
_TOTALS_SCHEMA = (
    "subject_id bigint, day int, rdp_order double, charges bigint, rdp double"
)
_STATE_SCHEMA = (
    "day array<int>, rdp_order array<double>, charges array<bigint>, rdp array<double>"
)


def daily_balances(output: str) -> sinks.UpsertLog:
    """Return the table of balances per subject and charge date. ``over_budget`` flags excessive or unknown epsilon."""
    schema = "subject_id bigint, charge_date date, charges bigint, epsilon double, over_budget boolean"
    return sinks.UpsertLog(f"{output}/daily_balances", _DAILY_KEYS, schema)


def _preaggregate_charges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = pa.table(batch).group_by(
            ["subject_id", "day", "rdp_order"], use_threads=False
        )
        sums = sums.aggregate([("rdp", "count"), ("rdp", "sum")])
        yield from sums.rename_columns(
            {"rdp_count": "charges", "rdp_sum": "rdp"}
        ).to_batches()


def _update_subject_totals(
    key: tuple[int], arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a subject's new partial sums into its state and emit all its totals."""
    totals = {(day, order): sums for day, order, *sums in zip(*state.getOption or ())}
    for pdf in arrivals:
        for day, order, charges, rdp in zip(
            *(pdf[name].tolist() for name in _TOTALS_COLUMNS)
        ):
            previous_charges, previous_rdp = totals.get((day, order), (0, 0.0))
            totals[day, order] = previous_charges + charges, previous_rdp + rdp
    columns = tuple(
        map(list, zip(*((*group_key, *sums) for group_key, sums in totals.items())))
    )
    state.update(columns)
    yield pd.DataFrame({"subject_id": key[0]} | dict(zip(_TOTALS_COLUMNS, columns)))


def _stream_updated_totals(charges: DataFrame) -> DataFrame:
    """Return a stream of all daily totals for the subjects charged in each micro-batch."""
    dated_charges = charges.selectExpr(
        "charge_id", "subject_id", "unix_date(to_date(charged_at)) AS day", "curve"
    )
    return (
        ledger.explode_valid_entries(
            deduplicate_by_key(dated_charges, "charge_id"), ["subject_id", "day"]
        )
        .fillna(0.0, ["rdp_order", "rdp"])
        .mapInArrow(_preaggregate_charges, _TOTALS_SCHEMA)
        .groupBy("subject_id")
        .applyInPandasWithState(
            _update_subject_totals,
            _TOTALS_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .withColumns(
            {
                "charge_date": F.date_from_unix_date("day"),
                "rdp_order": F.nullifzero("rdp_order"),
            }
        )
    )


def start(
    charges: DataFrame,
    output: str,
    budget: float,
    delta: float = DELTA,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates :func:`daily_balances`.

    Each charge is added exactly once to the totals for its subject, day and RDP orders. When a subject's totals change,
    all its balances are recomputed, so a late charge also updates subsequent days. Unchanged subjects incur no state
    reads or output writes.
    """
    require_positive(budget=budget)
    require_delta(delta)

    def write_batch(totals: DataFrame, batch_id: int) -> None:
        # The running sums and both aggregations reuse one shuffle by subject. This adds no hot key: a subject has one
        # row per day and order regardless of its charge count, and those rows already come from one task's state.
        balances = ledger.compute_running_balances(
            totals.repartition("subject_id"), ["subject_id"], "charge_date", delta
        )
        over_budget = F.coalesce(F.col("epsilon") > budget, F.lit(True)).alias(
            "over_budget"
        )
        daily_balances(output).write(
            balances.select(*_DAILY_KEYS, "charges", "epsilon", over_budget), batch_id
        )

    return sinks.start(
        _stream_updated_totals(charges),
        f"{output}/checkpoints/daily_balances",
        write_batch,
        interval,
    )
