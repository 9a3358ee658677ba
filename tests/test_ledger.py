import random
from decimal import Decimal

import pytest

from tablewright.operators.ledger import charge_accounts
from tablewright.plans.changing.jobs import charge_invoice_batch
from tests.event_log import recorded_stages
from tests.support import assert_rows, make_df, query_duckdb, settings

BALANCES = {
    1: Decimal(300),
    2: None,
    3: Decimal(-4),
    4: Decimal(10**6),
    5: Decimal("0.50"),
}


def apply_charges_sequentially(charges):
    balances = {account: balance or 0 for account, balance in BALANCES.items()}
    for account, seq, amount in charges:
        if amount is None or account not in balances:
            yield account, seq, amount, "invalid", None
            continue
        is_refused = amount > max(balances[account], 0)
        balances[account] -= 0 if is_refused else amount
        yield account, seq, amount, "refused" if is_refused else "posted", balances[
            account
        ]


@pytest.mark.parametrize("lowest", [-700, 0], ids=["with credits", "only charges"])
def test_skewed_accounts_span_tasks_and_match_sequential_result(
    spark, spread, tmp_path, lowest
):
    rng = random.Random(3)
    accounts = rng.choices([*BALANCES, None, 99], [12, 1, 1, 6, 1, 3, 1], k=2000)
    amounts = [None, *(Decimal(cents) / 100 for cents in range(lowest, 1000, 25))]
    charges = [
        (account, seq, rng.choice(amounts)) for seq, account in enumerate(accounts)
    ]
    charges_df = make_df(
        spark,
        "id int, turn int, amount decimal(9,2)",
        rng.sample(charges, len(charges)),
    )
    balances_df = make_df(spark, "id int, balance decimal(12,2)", BALANCES.items())
    with recorded_stages(spark, tmp_path) as stages:
        ledger = charge_accounts(
            charges_df, balances_df, "id", ["turn"], "amount", "balance"
        ).toArrow()
    assert_rows(ledger, apply_charges_sequentially(charges))
    assert max(stages[-1].shuffled) < 0.25 * len(charges)


def test_stage_count_is_independent_of_partition_count(spark, tmp_path):
    rng = random.Random(4)
    amounts = [Decimal(rng.randint(-900, 1000)) / 100 for _ in range(20_000)]
    charges = [(1, seq, amount) for seq, amount in enumerate(amounts)]
    charges_df = make_df(spark, "id int, turn int, amount decimal(9,2)", charges)
    balances_df = make_df(spark, "id int, balance decimal(12,2)", BALANCES.items())
    stage_counts = []
    for n_partitions in ["2", "40"]:
        (tmp_path / n_partitions).mkdir()
        with (
            settings(spark, {"spark.sql.shuffle.partitions": n_partitions}),
            recorded_stages(spark, tmp_path / n_partitions) as stages,
        ):
            ledger_df = charge_accounts(
                charges_df, balances_df, "id", ["turn"], "amount", "balance"
            )
            assert_rows(ledger_df, apply_charges_sequentially(charges))
        stage_counts.append(len(stages))
    assert stage_counts[0] == stage_counts[1]


def test_saved_balances_equal_opening_balances_minus_posted_charges(
    spark, databases, tmp_path
):
    ledger = charge_invoice_batch(spark, databases["awkward"], str(tmp_path)).collect()
    buyers = query_duckdb(databases["awkward"], "FROM buyers").to_pylist()
    expected = {buyer["buyer_id"]: buyer for buyer in buyers}
    for row in (row for row in ledger if row.outcome == "posted"):
        expected[row.buyer_id]["balance"] = (
            expected[row.buyer_id]["balance"] or 0
        ) - row.total
    assert_rows(query_duckdb(tmp_path, "FROM buyers"), expected.values())
    unposted = [(row.total, row.outcome) for row in ledger if row.outcome != "posted"]
    quarantined = query_duckdb(
        tmp_path / "quarantine", "SELECT total, outcome FROM invoice_batch"
    )
    assert_rows(quarantined, unposted)
