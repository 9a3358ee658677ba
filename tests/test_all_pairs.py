"""Test pairwise operators that avoid a cross join against brute-force references."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from tablewright import Table, Unique, check_order, find_similar, resolve_conflicts
from tablewright.operators import hot_keys, inversions, similar
from tablewright.operators.pairing import PairingInput, pair_closest
from tablewright.plans.checking.jobs import similar_buyer_names
from tablewright.plans.repairing.jobs import attach_stray_payments
from tests.event_log import recorded_stages
from tests.support import assert_rows, to_multiset, make_df, query_duckdb, settings


def distance(a, b, max_edits):
    """Return the edit distance if it is within ``max_edits``, else any value above that limit."""
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    if not (a and b) or max_edits == 0 or abs(len(a) - len(b)) > max_edits:
        return max(len(a), len(b))
    return 1 + min(
        distance(a[i:], b[j:], max_edits - 1) for i, j in [(1, 0), (0, 1), (1, 1)]
    )


def reference_similar_rows(rows, max_edits):
    neighbors = {key: [] for key, _ in rows}
    for (i, a), (j, b) in combinations([row for row in rows if row[1] is not None], 2):
        if (edit_distance := distance(a, b, max_edits)) <= max_edits:
            neighbors[i].append((edit_distance, j))
            neighbors[j].append((edit_distance, i))
    return [
        (key, len(matches), *min(matches)[::-1])
        for key, matches in neighbors.items()
        if matches
    ]


@pytest.mark.parametrize("most, bucket_pairs", [(2, 300), (1, 10**9), (3, 10**9)])
def test_find_similar_matches_brute_force(spark, monkeypatch, most, bucket_pairs):
    monkeypatch.setattr(similar, "TILE_TEXTS", 16)
    rng = random.Random(1)
    texts = ["".join(rng.choices("abé😀", k=rng.randrange(9))) for _ in range(400)]
    texts += [f"{rng.randrange(99)} trading ltd" for _ in range(60)] + [
        None,
        "ab" * 3000,
        "ba" * 3000,
    ]
    names = make_df(spark, "id int, name string", enumerate(texts))
    result = find_similar(names, "id", "name", most, bucket_pairs=bucket_pairs)
    assert_rows(result, reference_similar_rows(list(enumerate(texts)), most))


def test_common_prefix_and_suffix_do_not_inflate_candidate_pairs(spark, monkeypatch):
    names = spark.range(5000).selectExpr(
        "concat('wholesale ', left(md5(string(id)), 12), ' limited') AS text"
    )
    pair_counts, union_all = [], similar.union_all

    def count_pairs(parts):
        side_counts = (
            union_all(parts).groupBy("bucket").pivot("is_probe", [False, True]).count()
        )
        pair_counts.append(side_counts.selectExpr("sum(`false` * `true`)").first()[0])
        return union_all(parts)

    monkeypatch.setattr(similar, "union_all", count_pairs)
    assert similar.find_similar_pairs(names, 2).isEmpty()
    assert pair_counts[0] < 0.02 * 5000**2


def test_large_buckets_that_fit_in_one_task_are_not_rewritten(spark, tmp_path):
    names = spark.range(6000).selectExpr(
        "left(md5(string(id % 30)), 8) || left(md5(string(id + 30)), 16) AS text"
    )
    with recorded_stages(spark, tmp_path) as stages:
        assert similar.find_similar_pairs(names, 2).isEmpty()
    assert sum(sum(stage.saved) for stage in stages) <= 15 * 6000


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_splitting_buckets_within_task_preserves_all_pairs(spark, monkeypatch, most):
    monkeypatch.setattr(similar, "MAX_BUCKET_SHARE", 1)
    rng = random.Random(most)
    stems = ["".join(rng.choices("ab!é😀", k=rng.randrange(8))) for _ in range(350)]
    texts = [
        rng.choice(["", "aab "]) + stem + rng.choice(["", " ba ba"]) for stem in stems
    ]
    names = make_df(spark, "id int, name string", enumerate(texts))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        result = find_similar(names, "id", "name", most, bucket_pairs=60)
    assert_rows(result, reference_similar_rows(list(enumerate(texts)), most))


@pytest.mark.parametrize("database", ["sf0.001", "awkward"])
def test_similar_buyers(spark, databases, database):
    buyers = to_multiset(
        query_duckdb(databases[database], "SELECT buyer_id, buyer_name FROM buyers")
    )
    keys = [
        (i, (name or "").strip(" ").encode().lower().decode() or None)
        for i, name in buyers
    ]
    assert_rows(
        similar_buyer_names(spark, databases[database]), reference_similar_rows(keys, 2)
    )


def test_inversion_counts_match_brute_force_across_multiple_grids(spark, monkeypatch):
    monkeypatch.setattr(inversions, "MIN_SLICE_POINTS", 1)
    monkeypatch.setattr(inversions, "MAX_SLICE_POINTS", 1)
    series, x, y = np.random.default_rng(2).integers([3, 60, 25], size=(2000, 3)).T
    series[:700], x[:700], y[:700] = 1, 30, 12
    inverted = (series[:, None] == series) & (x[:, None] > x) & (y[:, None] < y)
    rows = np.column_stack(
        [series, x, y, inverted.sum(axis=1), inverted.sum(axis=0)]
    ).tolist()
    df = make_df(
        spark, "weight int, y int, x int", [row[:3] for row in rows] + [(1, None, 3)]
    )
    assert_rows(
        check_order(df, "y", "x", "weight"), [row for row in rows if any(row[3:])]
    )


@pytest.mark.parametrize("group_rows", [10**6, 250])
def test_conflict_resolution_matches_sequential_inserts(spark, group_rows):
    rng = random.Random(3)
    chain = [(i, i, f"c{i // 2}", (i + 1) // 2, -1) for i in range(400)]
    values = [None, *range(40), *[0] * 20]
    random_rows = [
        (
            i,
            *map(rng.choice, [[None, 1, 2], [None, "", *map(str, values)], values]),
            i % 2,
        )
        for i in range(400, 700)
    ]
    inserted = []
    rejected = []
    keys = [("pair", slice(3, 5)), ("text", slice(2, 3))]
    for row in sorted(
        chain + random_rows, key=lambda row: (row[1] is None, row[1] or 0, row[0])
    ):
        key_matches = (
            (
                other[0],
                [
                    key
                    for key, cols in keys
                    if None not in row[cols] and row[cols] == other[cols]
                ],
            )
            for other in inserted
        )
        if conflict := next((match for match in key_matches if match[1]), None):
            rejected.append((*row, conflict[0], ",".join(conflict[1])))
        else:
            inserted.append(row)
    columns = {"id": "int", "rank": "int", "value": "string", "a": "int", "b": "int"}
    table = Table("t", columns, [Unique("text", "value"), Unique("pair", ["a", "b"])])
    df = make_df(spark, table.schema.toDDL(), rng.sample(chain + random_rows, 700))
    resolution = resolve_conflicts(df, table, "id", "rank", group_rows=group_rows)
    assert_rows(resolution.kept, inserted)
    assert_rows(resolution.dropped, rejected)


def match_payments_to_debts(spark, payments, debts):
    return pair_closest(
        PairingInput(
            make_df(spark, "id int, x decimal(9,2), y timestamp_ntz", payments),
            "id",
            "x",
            "y",
        ),
        PairingInput(
            make_df(spark, "no int, owed decimal(9,2), since date", debts),
            "no",
            "owed",
            "since",
        ),
        Decimal("0.25"),
        max_days=5,
    )


def test_pair_closest_matches_greedy_reference(spark, spread):
    rng = random.Random(4)
    start = datetime(1969, 12, 20)
    amounts = [
        Decimal(cents) / 100 for cents in [*range(-3, 900), *[99, 100, 101] * 90]
    ]
    timestamps = [start + timedelta(hours=12 * i) for i in range(50)]
    payments = [(i, rng.choice(amounts), rng.choice(timestamps)) for i in range(500)]
    debts = [
        (i, rng.choice(amounts), start.date() + timedelta(rng.randrange(25)))
        for i in range(500)
    ]
    ranked_pairs = sorted(
        (abs(paid - owed), paid_at, payment_id, debt_date, debt_id)
        for payment_id, paid, paid_at in payments
        for debt_id, owed, debt_date in debts
        if min(paid, owed) > 0
        and abs(paid - owed) <= 0.25
        and 0 <= (paid_at.date() - debt_date).days <= 5
    )
    matches = {}
    for _, _, payment_id, _, debt_id in ranked_pairs:
        if debt_id not in matches.values():
            matches.setdefault(payment_id, debt_id)
    assert_rows(
        match_payments_to_debts(
            spark, payments[::-1] + [(-1, None, start)], debts + [(-1, 1, None)]
        ),
        matches.items(),
    )


def test_pairing_identical_amounts_does_not_cause_task_skew(
    spark, spread, tmp_path, monkeypatch
):
    monkeypatch.setattr(hot_keys, "NEGLIGIBLE_BYTES", 0)
    payments = [(i, Decimal(10), datetime(2024, 1, 2)) for i in range(6000)]
    debts = [(i, Decimal("9.99"), date(2024, 1, 1)) for i in range(10_000, 15_000)]
    with recorded_stages(spark, tmp_path) as stages:
        pairs = match_payments_to_debts(spark, payments, debts)
    assert_rows(pairs, enumerate(range(10_000, 15_000)))
    assert max(n_rows for stage in stages for n_rows in stage.shuffled) < 4000


def test_updates_only_invoice_id_of_matched_payments(spark, databases, tmp_path):
    results = attach_stray_payments(spark, databases["sf0.01"], str(tmp_path)).collect()
    matches = {row.payment_id: row.matched_invoice_id for row in results}
    before = query_duckdb(databases["sf0.01"], "FROM payments").to_pylist()
    after = [
        row | {"invoice_id": matches.get(row["payment_id"]) or row["invoice_id"]}
        for row in before
    ]
    assert before != after
    assert_rows(query_duckdb(tmp_path, "FROM payments"), after)
    unmatched = [row for row in before if matches.get(row["payment_id"], 0) is None]
    assert_rows(query_duckdb(tmp_path / "unattached", "FROM payments"), unmatched)
