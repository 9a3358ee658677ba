"""Apply charges in order and refuse those exceeding the account balance, as a row trigger would.

Whether a charge is refused depends on every earlier decision, so no window function can express
this. The charges are sorted into evenly sized slices, which split a high-volume account into
*segments*. The first pass streams only the amounts of those accounts, as arrays of integer cents,
to compute each segment's opening balance. This is the only sequential step, and it has a fast path
for chunks in which all charges are posted or all are refused. A second pass then processes all
slices in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    first,
    isnotnull,
    isnull,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tablewright.functions.columns import quoted
from tablewright.operators.joins import lookup
from tablewright.operators.ordering import (
    POSITION_COLUMN,
    SLICE_COLUMN,
    Order,
    OrderedGroups,
)
from tablewright.sources.scratch import materialize
from tablewright.sources.shipping import distribute_package

# Number of charges that are transferred and checked for the fast path as one chunk.
CHUNK_SIZE = 4096

_DECISION_SCHEMA = "refused boolean, base decimal(30,0), spent long"


def charge_accounts(
    charges: DataFrame,
    accounts: DataFrame,
    key: str,
    order: Order,
    amount_column: str,
    balance_column: str,
) -> DataFrame:
    """Apply ``charges`` per account in ``order``, adding ``outcome`` and ``balance_after``.

    A charge is ``invalid`` if it has no amount or no account, ``refused`` if the amount is positive
    and exceeds the balance, and ``posted`` otherwise. A negative amount is a credit. Opening
    balances come from ``accounts``, which has one row per ``key``; a null balance counts as zero.
    Amounts are decimals of up to 18 digits.
    """
    spark = charges.sparkSession
    distribute_package(spark)
    scale = max(
        charges.schema[amount_column].dataType.scale,
        accounts.schema[balance_column].dataType.scale,
    )
    opening_balances = accounts.select(
        key, _cents(zeroifnull(balance_column), scale).alias("_opening")
    )
    cents = when(isnotnull("_opening"), _cents(col(amount_column), scale).cast("long"))
    ordered_charges = OrderedGroups.of(
        lookup(charges, opening_balances, key).withColumn("_cents", cents), key, order
    )

    segment_window = Window.partitionBy(SLICE_COLUMN, key).orderBy(POSITION_COLUMN)
    decision_udf = arrow_udf(
        _process_charge_batches, _DECISION_SCHEMA
    ).asNondeterministic()
    segment_balance = coalesce("_carried", "_opening")
    decisions = (
        lookup(
            ordered_charges.sliced,
            broadcast(_compute_opening_balances(ordered_charges)),
            [SLICE_COLUMN, key],
        )
        .repartitionById(
            int(spark.conf.get("spark.sql.shuffle.partitions")), SLICE_COLUMN
        )
        .withColumn(
            "_opens_with", when(row_number().over(segment_window) == 1, segment_balance)
        )
        .withColumn("_decision", decision_udf(zeroifnull("_cents"), "_opens_with"))
    )
    balance_after = when(isnotnull("_cents"), expr("_decision.base - _decision.spent"))
    outcome = when(isnull("_cents"), "invalid").when(
        col("_decision.refused"), "refused"
    )
    return decisions.select(
        *map(quoted, charges.columns),
        outcome.otherwise("posted").alias("outcome"),
        (balance_after * Decimal(1).scaleb(-scale))
        .cast(f"decimal(38,{scale})")
        .alias("balance_after"),
    )


def _cents(amount: Column, scale: int) -> Column:
    return (amount * 10**scale).cast("decimal(30,0)")


def _compute_opening_balances(ordered_charges: OrderedGroups) -> DataFrame:
    """Compute the opening balance ``_carried`` for each segment of accounts that start a slice.

    The result has at most two rows per slice.
    """
    (key,) = ordered_charges.key
    valid_charges = ordered_charges.sliced.dropna(subset="_cents")
    boundary_charges = lookup(
        valid_charges, broadcast(ordered_charges.openers), key, "semi"
    )
    chunks = boundary_charges.groupBy(
        key, SLICE_COLUMN, expr(f"{POSITION_COLUMN} DIV {CHUNK_SIZE} AS _stretch")
    ).agg(
        sort_array(collect_list(struct(POSITION_COLUMN, "_cents")))["_cents"].alias(
            "_cents"
        ),
        first("_opening").alias("_carried"),
    )
    output_schema = chunks.select(key, SLICE_COLUMN, "_carried").schema.toNullable()

    def carry_forward_balances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previous = {key: None, SLICE_COLUMN: None}
        for batch in batches:
            segments = batch.select(output_schema.names)
            output_rows = []
            for segment, amounts in zip(segments.to_pylist(), batch["_cents"]):
                if segment[key] != previous[key]:
                    balance = int(segment["_carried"])
                if segment != previous:
                    output_rows.append(segment | {"_carried": Decimal(balance)})
                previous, (_, balance) = segment, _apply_charges(
                    amounts.values.to_numpy(), balance
                )
            yield pa.RecordBatch.from_pylist(output_rows, segments.schema)

    sorted_chunks = chunks.repartition(key).sortWithinPartitions(
        key, SLICE_COLUMN, "_stretch"
    )
    return materialize(sorted_chunks.mapInArrow(carry_forward_balances, output_schema))


def _process_charge_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Yield outcomes for sorted amounts, given an opening balance on each segment's first row.

    A balance can overflow 64 bits, so it is returned as the balance at the start of its chunk
    (``base``) and the amount to subtract from it (``spent``).
    """
    balance = 0
    for cents, opening_balances in batches:
        amounts = cents.to_numpy()
        refused = np.zeros(len(cents), bool)
        base_balances = []
        opening_by_index = dict(
            zip(
                np.flatnonzero(opening_balances.is_valid()),
                opening_balances.drop_null().to_pylist(),
            )
        )
        chunk_size = min(CHUNK_SIZE, 2**63 // (int(np.abs(amounts).max()) + 1))
        bounds = sorted(
            {*opening_by_index, *range(0, len(cents), chunk_size), len(cents)}
        )
        for start, end in pairwise(bounds):
            base_balances.append(int(opening_by_index.get(start, balance)))
            refused[start:end], balance = _apply_charges(
                amounts[start:end], base_balances[-1]
            )
        chunk_ids = np.repeat(range(len(base_balances)), np.diff(bounds))
        posted = amounts * ~refused
        spent = np.cumsum(posted)
        spent -= (spent - posted)[bounds[:-1]][chunk_ids]
        columns = [
            refused,
            pa.array(base_balances, opening_balances.type).take(chunk_ids),
            spent,
        ]
        yield pa.StructArray.from_arrays(columns, ["refused", "base", "spent"])


def _apply_charges(
    amounts: np.ndarray, balance: int
) -> tuple[np.ndarray | list[bool], int]:
    """Return a mask of the refused charges in a chunk, and the chunk's closing balance."""
    if len(amounts) > 64 and np.abs(amounts).max() < 2**63 // CHUNK_SIZE:
        spent, is_charge = np.cumsum(amounts), amounts > 0
        if not is_charge.any() or int(spent[is_charge].max()) <= balance:
            return np.zeros(len(amounts), bool), balance - int(spent[-1])
        balance_with_credits = balance - int(amounts[~is_charge].sum())
        if int(amounts[is_charge].min()) > balance_with_credits:
            return is_charge, balance_with_credits
    refused = []
    for amount in amounts.tolist():
        refused.append(amount > 0 and amount > balance)
        balance -= 0 if refused[-1] else amount
    return refused, balance
