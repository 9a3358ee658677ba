"""Match payments to debts one-to-one, closest amounts first.

The result is equivalent to greedy matching: rank all eligible pairs and accept each pair whose
sides are both unmatched. Thousands of payments may share an amount, so the candidate pairs are
never enumerated. Instead, for each amount difference in ascending order, a sweep processes the
payments chronologically and matches each against the debt queues of the two amounts at that
distance.

Sweeps run in parallel on *regions*: amount ranges that no eligible pair connects. To keep regions
small, matching runs in rounds: exact amounts first, then a tenfold increase in the allowed
difference (``reach``) per round. Where amounts are dense, one side is exhausted before the reach
grows. Consecutive rows with the same amount and day are run-length encoded into a single *run*, so
a frequent amount costs no more to sweep than a rare one.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, to_date, unix_date

from tablewright.operators.bags import explode_range, union_all
from tablewright.operators.joins import lookup
from tablewright.operators.ordering import OrderedGroups, number_rows
from tablewright.sources.scratch import (
    materialize,
    materialize_with_metrics,
    delete_materialized,
)
from tablewright.sources.shipping import distribute_package

_MATCH_KEY_COLUMNS = ["is_payment", "cents", "day"]
_RUN_COLUMNS = ["region", *_MATCH_KEY_COLUMNS, "place"]


@dataclass(frozen=True)
class PairingInput:
    """Input ``rows`` and the names of their unique id, decimal amount and date/time columns."""

    rows: DataFrame
    id: str
    amount: str
    at: str


@dataclass(slots=True)
class _Run:
    """A run of ``size`` consecutive unmatched rows, starting at row number ``place``."""

    region: int
    is_payment: bool
    cents: int
    day: int
    place: int
    size: int


def pair_closest(
    payments: PairingInput, debts: PairingInput, tolerance: Decimal, max_days: int
) -> DataFrame:
    """Return the matched ids as ``payment`` and ``debt``. Each id is matched at most once.

    A pair is eligible if both amounts are positive and differ by at most ``tolerance``, and the
    payment date is 0 to ``max_days`` days after the debt date. Pairs are ranked by amount
    difference, then by the payment's time and id, then by the debt's. Rows with a null id, amount
    or time never match. Both id columns must have the same type.
    """
    if tolerance < 0 or max_days < 0:
        raise ValueError("tolerance and max_days must not be negative")
    distribute_package(payments.rows.sparkSession)
    scale_factor = 10 ** max(
        side.rows.schema[side.amount].dataType.scale for side in (payments, debts)
    )
    combined = materialize(
        _normalize_to_cents(payments, True, scale_factor).union(
            _normalize_to_cents(debts, False, scale_factor)
        )
    )
    max_reach = int(tolerance * scale_factor)
    reaches = sorted(
        {0, max_reach, *(10**power for power in range(1, len(str(max_reach))))}
    )

    pairs = [combined.selectExpr("id AS payment", "id AS debt").limit(0)]
    unmatched = combined
    for reach in reaches:
        candidate_keys, metrics = materialize_with_metrics(
            _find_candidate_keys(unmatched, reach, max_days), n=count("*")
        )
        if metrics["n"]:
            pairs.append(
                materialize(
                    _run_matching_round(unmatched, candidate_keys, reach, max_days)
                )
            )
            matched_ids = union_all(pairs).selectExpr(
                "stack(2, true, payment, false, debt)"
            )
            unmatched = combined.join(
                matched_ids.toDF("is_payment", "id"), ["is_payment", "id"], "anti"
            )
        delete_materialized(candidate_keys)
    result = materialize(union_all(pairs))
    delete_materialized(combined, *pairs)
    return result


def _normalize_to_cents(
    side: PairingInput, is_payment: bool, scale_factor: int
) -> DataFrame:
    normalized = side.rows.select(
        lit(is_payment).alias("is_payment"),
        col(side.id).alias("id"),
        (col(side.amount) * scale_factor).cast("long").alias("cents"),
        unix_date(to_date(side.at)).alias("day"),
        col(side.at).cast("timestamp_ntz").alias("at"),
    )
    return normalized.dropna().where("cents > 0")


def _find_candidate_keys(df: DataFrame, reach: int, max_days: int) -> DataFrame:
    """Return each side's distinct (amount, day) keys with an eligible match on the other side.

    Uses a binned range join: each key probes only the 2x2 grid cells that can contain a match.
    """
    match_keys = df.select(*_MATCH_KEY_COLUMNS).distinct()
    bin_cents = 2 * reach + 1
    bin_days = max_days + 1
    first_day = f"if(is_payment, day - {max_days}, day)"
    probes = (
        match_keys.selectExpr(
            "*", f"{first_day} AS first", f"{first_day} + {max_days} AS last"
        )
        .selectExpr(
            "*",
            f"explode(sequence(floor(first / {bin_days}), floor(last / {bin_days}))) AS y",
        )
        .selectExpr(
            "*",
            f"explode(sequence(cents DIV {bin_cents}, (cents + {2 * reach}) DIV {bin_cents})) AS x",
        )
    )
    targets = match_keys.selectExpr(
        "NOT is_payment AS is_payment",
        f"(cents + {reach}) DIV {bin_cents} AS x",
        f"floor(day / {bin_days}) AS y",
        "cents AS other_cents",
        "day AS other_day",
    )
    is_eligible = expr(
        f"abs(cents - other_cents) <= {reach} AND other_day BETWEEN first AND last"
    )
    candidates = lookup(
        probes, targets, ["is_payment", "x", "y"], "semi", where=is_eligible
    )
    return candidates.select(*_MATCH_KEY_COLUMNS).distinct()


def _run_matching_round(
    unmatched: DataFrame, candidate_keys: DataFrame, reach: int, max_days: int
) -> DataFrame:
    """Pair up ``unmatched`` rows whose amounts differ by at most ``reach``."""
    regions = candidate_keys.withColumn("region", col("cents"))
    if reach:
        regions = (
            OrderedGroups.of(
                candidate_keys.withColumn("all", lit(True)), "all", ["cents", "day"]
            )
            .annotate(previous={"below": "cents"})
            .annotate(latest={"region": f"if(cents - below <= {reach}, NULL, cents)"})
            .rows()
        )
    candidates = materialize(
        lookup(
            unmatched,
            regions.select(*_MATCH_KEY_COLUMNS, "region"),
            _MATCH_KEY_COLUMNS,
            "inner",
        )
    )
    numbered = number_rows(candidates, ["region", "is_payment", "at", "id"], "place")
    delete_materialized(candidates)

    runs = numbered.select(*_RUN_COLUMNS)
    runs = runs.mapInArrow(
        _run_length_encode, f"{runs.schema.toNullable().toDDL()}, size long"
    )
    sweep = partial(_sweep_regions, reach=reach, max_days=max_days)
    sorted_runs = runs.repartition("region").sortWithinPartitions("place")
    matched_ranges = materialize(
        sorted_runs.mapInArrow(sweep, "payment long, debt long, size long")
    )
    pairs = explode_range(matched_ranges, lit(0), col("size") - 1, "step")
    for side in ["payment", "debt"]:
        ids = numbered.selectExpr("place", f"id AS {side}")
        pairs = (
            pairs.withColumn("place", col(side) + col("step"))
            .drop(side)
            .join(ids, "place")
        )
    return pairs.select("payment", "debt")


def _run_length_encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        values[_RUN_COLUMNS.index("place")] -= np.arange(len(batch))
        run_starts = np.flatnonzero(np.append(True, np.diff(values).any(axis=0)))
        yield batch.take(run_starts).append_column(
            "size", pa.array(np.diff(run_starts, append=len(batch)))
        )


def _sweep_regions(
    batches: Iterator[pa.RecordBatch], reach: int, max_days: int
) -> Iterator[pa.RecordBatch]:
    runs = (_Run(**row) for batch in batches for row in batch.to_pylist())
    regions = (region_runs for _, region_runs in groupby(runs, lambda run: run.region))
    matched_ranges = (
        matched
        for region in regions
        for matched in _match_runs(region, reach, max_days)
    )
    while rows := list(islice(matched_ranges, 10_000)):
        yield pa.record_batch(list(zip(*rows)), ["payment", "debt", "size"])


def _match_runs(
    runs: Iterable[_Run], reach: int, max_days: int
) -> Iterator[tuple[int, int, int]]:
    """Yield matched ranges as (first payment row number, first debt row number, pair count)."""
    payments, debt_queues = [], defaultdict(list)
    for run in runs:
        (payments if run.is_payment else debt_queues[run.cents]).append(run)
    debt_amounts = sorted(debt_queues)
    payments_by_difference = defaultdict(list)
    for run in payments:
        nearby_amounts = debt_amounts[
            bisect_left(debt_amounts, run.cents - reach) : bisect_right(
                debt_amounts, run.cents + reach
            )
        ]
        for difference in {abs(cents - run.cents) for cents in nearby_amounts}:
            payments_by_difference[difference].append(run)

    def find_oldest_eligible_debt(
        cents: int, day: int, cursors: dict[int, int]
    ) -> _Run | None:
        queue = debt_queues.get(cents, [])
        while cursors[cents] < len(queue):
            debt = queue[cursors[cents]]
            if debt.size and debt.day >= day - max_days:
                return debt if debt.day <= day else None
            cursors[cents] += 1
        return None

    for difference, payment_runs in sorted(payments_by_difference.items()):
        cursors = defaultdict(int)
        for payment in payment_runs:
            amounts = payment.cents - difference, payment.cents + difference
            while payment.size:
                candidates = filter(
                    None,
                    (
                        find_oldest_eligible_debt(amount, payment.day, cursors)
                        for amount in amounts
                    ),
                )
                if not (
                    debt := min(candidates, key=lambda run: run.place, default=None)
                ):
                    break
                size = min(payment.size, debt.size)
                yield payment.place, debt.place, size
                for run in (payment, debt):
                    run.place, run.size = run.place + size, run.size - size
