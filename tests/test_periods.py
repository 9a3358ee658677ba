"""Compare period operators with a day-by-day reference, with and without a hot key."""

import itertools
import random
from datetime import date, timedelta

import pytest

from tablewright.operators.periods import (
    HOT_KEY_PERIOD_THRESHOLD,
    PeriodSpec,
    find_gaps,
    find_overlaps,
    lookup_effective_period,
    resolve_overlaps,
)
from tests.support import assert_rows, make_df

SPEC = PeriodSpec(id="id", key="item", start="since", end="until")
DAYS = [date.min, *(date(2024, 1, 1) + timedelta(n) for n in range(420)), date.max]


@pytest.fixture(params=[10, 4 * HOT_KEY_PERIOD_THRESHOLD], ids=["sparse", "crowded"])
def periods(request):
    rng = random.Random(request.param)
    rows = [
        (-1, "b", date.min, date.max),
        (-2, "a", DAYS[410], None),
        (-3, None, DAYS[1], None),
    ]
    for i, item in enumerate(
        ["a"] * request.param + ["b"] * (request.param // 3) + ["c"] * 5
    ):
        start = rng.choice(DAYS[1:400])
        rows.append(
            (i, item, start, start + timedelta(rng.choice([-2, 0, 1, 1, 2, 3, 20])))
        )
    return rows


@pytest.fixture
def table(spark, periods):
    return make_df(spark, "id int, item string, since date, until date", periods)


def covering(periods, item, day):
    started = [
        period for period in periods if item and period[1] == item and period[2] <= day
    ]
    return [period for period in started if period[3] is None or day < period[3]]


def winner(periods, item, day):
    return max(
        ((p[2], p[0]) for p in covering(periods, item, day)), default=(None, None)
    )[1]


def stretches(periods, item):
    """Return (period id, start, exclusive end) for each date range with one effective period."""
    runs = itertools.groupby(DAYS, lambda day: winner(periods, item, day))
    starts = [(period_id, next(days)) for period_id, days in runs]
    ends = [start for _, start in starts[1:]] + [None]
    return [(period_id, start, end) for (period_id, start), end in zip(starts, ends)]


def test_lookup_returns_effective_period_for_each_day(spark, periods, table):
    lookup_keys = list(itertools.product(["a", "b", "c", "unknown", None], DAYS))
    lookup_keys_df = make_df(
        spark, "item string, day date", [*lookup_keys, ("a", None)]
    )
    expected = [(*key, winner(periods, *key)) for key in lookup_keys] + [
        ("a", None, None)
    ]
    assert_rows(lookup_effective_period(lookup_keys_df, "day", table, SPEC), expected)


def test_resolve_overlaps_returns_effective_date_ranges(periods, table):
    expected = [
        (period_id, item, *bounds)
        for item in "abc"
        for period_id, *bounds in stretches(periods, item)
        if period_id is not None
    ]
    assert_rows(resolve_overlaps(table, SPEC), expected)


def test_find_gaps_returns_uncovered_ranges_between_periods(periods, table):
    expected = [
        (item, *bounds)
        for item in "abc"
        for period_id, *bounds in stretches(periods, item)[1:-1]
        if period_id is None
    ]
    assert_rows(find_gaps(table, SPEC), expected)


def test_find_overlaps_returns_intersecting_period_pairs(periods, table, spread):
    expected = {
        (
            a[0],
            b[0],
            item,
            max(a[2], b[2]),
            min(filter(None, [a[3], b[3]]), default=None),
        )
        for item, day in itertools.product("abc", DAYS)
        for a, b in itertools.combinations(sorted(covering(periods, item, day)), 2)
    }
    assert_rows(find_overlaps(table, SPEC), expected)
