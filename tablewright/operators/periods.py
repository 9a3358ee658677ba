"""Validity periods: overlaps, gaps and point-in-time lookups.

Periods have date granularity. Before a key's rows enter a window or a collected list, they are
reduced to one per day, so their number is bounded by the date range rather than the data volume.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    nullif,
    sequence,
    sort_array,
    struct,
    unix_date,
    zeroifnull,
)

from tablewright.functions.columns import Names, as_names, filled, is_true, quoted
from tablewright.operators.bags import explode_range
from tablewright.operators.joins import lookup
from tablewright.operators.ordering import number_rows
from tablewright.sources.scratch import materialize_with_metrics

# A key with more periods than this is a hot key, and its timeline is split into bins.
HOT_KEY_PERIOD_THRESHOLD = 48

# Sentinel end day for an open-ended period.
_OPEN_END_DAY = 2**31 - 1


@dataclass(frozen=True)
class PeriodSpec:
    """The names of the columns that define a table's validity periods.

    The row with the unique ``id`` is valid for ``key`` from date ``start`` (inclusive) to date
    ``end`` (exclusive). A null end means open-ended; a period with ``end <= start`` is empty.
    """

    id: str
    key: str
    start: str
    end: str

    def covering(self, df: DataFrame) -> DataFrame:
        """Return the rows that have a key and cover at least one day."""
        end = col(self.end)
        return df.where(
            filled([self.key, self.start]) & (end.isNull() | (end > col(self.start)))
        )


def find_overlaps(df: DataFrame, spec: PeriodSpec) -> DataFrame:
    """Find all pairs of periods with the same key that overlap by at least one day.

    Returns ``first_id`` (the lower), ``second_id``, the key, ``overlap_from`` and ``overlap_to``.

    To avoid pairwise comparison, all endpoints are numbered chronologically, and each period is
    paired with those that start between its own two endpoints. The cost is therefore proportional
    to the number of periods plus the overlaps found, regardless of key skew.
    """
    intervals = spec.covering(df).select(spec.id, spec.key, spec.start, spec.end)
    endpoints = intervals.toDF("id", "key", "start", "end").selectExpr(
        "*", "explode(array(true, false)) AS is_start"
    )
    # Sort ends before starts on the same day so that adjacent periods do not count as overlapping.
    day = expr("if(is_start, start, end)").asc_nulls_last()
    endpoints = number_rows(endpoints, ["key", day, "is_start", "id"], "number")

    earlier = endpoints.groupBy(col("id").alias("earlier_id")).agg(
        F.max("end").alias("earlier_end"),
        F.min("number").alias("opened"),
        F.max("number").alias("closed"),
    )
    inner_positions = explode_range(
        earlier, col("opened") + 1, col("closed") - 1, "number"
    )
    # The planner cannot estimate the size of the exploded left side, so it must not broadcast it.
    pairs = inner_positions.join(endpoints.where("is_start").hint("merge"), "number")
    return pairs.select(
        least("earlier_id", "id").alias("first_id"),
        greatest("earlier_id", "id").alias("second_id"),
        col("key").alias(spec.key),
        col("start").alias("overlap_from"),
        least("earlier_end", "end").alias("overlap_to"),
    )


def find_gaps(df: DataFrame, spec: PeriodSpec) -> DataFrame:
    """Find the uncovered date ranges between the periods of each key.

    Returns the key, ``gap_from`` and the exclusive ``gap_to``.
    """
    endpoints_expr = (
        f"stack(2, {quoted(spec.start)}, 1, {quoted(spec.end)}, -1) AS (day, opened)"
    )
    daily_deltas = (
        spec.covering(df)
        .selectExpr(quoted(spec.key), endpoints_expr)
        .where("day IS NOT NULL")
        .groupBy(spec.key, "day")
        .agg(F.sum("opened").alias("opened"))
    )
    window = Window.partitionBy(spec.key).orderBy("day")
    segments = daily_deltas.select(
        spec.key,
        col("day").alias("gap_from"),
        lead("day").over(window).alias("gap_to"),
        F.sum("opened").over(window).alias("n_open"),
    )
    return segments.where("n_open = 0 AND gap_to IS NOT NULL").drop("n_open")


def resolve_overlaps(df: DataFrame, spec: PeriodSpec, values: Names = ()) -> DataFrame:
    """Remove overlaps by trimming each period to the days on which it takes precedence.

    Precedence is the same as in ``lookup_effective_period``. Returns the id, key, start, end and
    ``values`` of each contiguous segment; a period split by a newer one appears multiple times.
    """
    intervals = _to_day_ranges(df, spec, as_names(values))
    window = Window.partitionBy("_key").orderBy("_from")
    continues_previous = (lag("_to").over(window) == col("_from")) & (
        lag("_winner").over(window) == col("_winner")
    )
    return (
        _build_disjoint_segments(intervals, _hot_key_bin_boundaries(intervals))
        .withColumn("_begins", ~is_true(continues_previous))
        .withColumn("_stretch", count_if("_begins").over(window))
        .groupBy("_key", "_stretch", "_winner")
        .agg(F.min("_from").alias("_from"), F.max("_to").alias("_to"))
        .select(
            f"_winner.{spec.id}",
            col("_key").alias(spec.key),
            date_from_unix_date("_from").alias(spec.start),
            date_from_unix_date(nullif("_to", lit(_OPEN_END_DAY))).alias(spec.end),
            "_winner.values.*",
        )
    )


def lookup_effective_period(
    df: DataFrame,
    date_column: str,
    periods_df: DataFrame,
    spec: PeriodSpec,
    values: Names = (),
) -> DataFrame:
    """Add to each row the id and ``values`` of its key's period in effect on ``date_column``.

    If multiple periods cover the date, the latest start takes precedence, then the highest id.
    Each row of ``df`` appears exactly once, with nulls if no period applies.

    Overlaps are resolved in ``periods_df`` first, so ``df``, usually the much larger side, goes
    through a single join and no aggregation. The timelines of hot keys are split into bins that
    become part of the join key, which limits the number of candidates per row.
    """
    intervals = _to_day_ranges(periods_df, spec, as_names(values))
    boundaries = _hot_key_bin_boundaries(intervals)
    probes = _with_bin_boundaries(df, boundaries, spec.key).withColumn(
        "_day", unix_date(date_column)
    )
    probes = probes.withColumn("_cell", _bin_index(col("_day"), boundaries)).drop(
        "_cuts"
    )
    joined = lookup(
        probes,
        _build_disjoint_segments(intervals, boundaries),
        {spec.key: "_key", "_cell": "_cell"},
        where=expr("_from <= _day AND _day < _to"),
    )
    return joined.select(*df.columns, f"_winner.{spec.id}", "_winner.values.*")


def _to_day_ranges(
    df: DataFrame, spec: PeriodSpec, values: tuple[str, ...]
) -> DataFrame:
    """Convert periods to epoch-day ranges, with a struct that is greater for higher precedence."""
    return spec.covering(df).select(
        col(spec.key).alias("_key"),
        unix_date(spec.start).alias("_from"),
        coalesce(unix_date(spec.end), lit(_OPEN_END_DAY)).alias("_to"),
        struct(spec.start, spec.id, struct(*values).alias("values")).alias("_winner"),
    )


def _hot_key_bin_boundaries(intervals: DataFrame) -> DataFrame | None:
    """Return the start days of each hot key's bins, or ``None`` if there are no hot keys.

    A key whose periods start or end on *n* distinct days gets about sqrt(*n*) bins of sqrt(*n*)
    such days each. *n* is bounded by the date range, regardless of the number of periods.
    """
    hot_keys = (
        intervals.groupBy("_key").count().where(col("count") > HOT_KEY_PERIOD_THRESHOLD)
    )
    boundaries = (
        lookup(intervals, hot_keys, "_key", "semi")
        .selectExpr("_key", "explode(array(_from, _to)) AS day")
        .groupBy("_key")
        .agg(sort_array(collect_set("day")).alias("days"))
        .selectExpr(
            "_key", "filter(days, (day, i) -> i % int(sqrt(size(days))) = 0) AS _cuts"
        )
    )
    boundaries, metrics = materialize_with_metrics(boundaries, keys=count("*"))
    return boundaries if metrics["keys"] else None


def _with_bin_boundaries(
    df: DataFrame, boundaries: DataFrame | None, key: str
) -> DataFrame:
    if boundaries is None:
        return df.withColumn("_cuts", lit(None).cast("array<int>"))
    return lookup(df, boundaries, {key: "_key"})


def _bin_index(day: Column, boundaries: DataFrame | None) -> Column:
    """Return the number of bin boundaries on or before ``day``; always 0 for a non-hot key."""
    if boundaries is None:
        return lit(0)
    return zeroifnull(array_size(F.filter("_cuts", lambda boundary: boundary <= day)))


def _build_disjoint_segments(
    intervals: DataFrame, boundaries: DataFrame | None
) -> DataFrame:
    """Build disjoint day ranges, each within one bin and with its highest-precedence period."""
    bins = sequence(
        _bin_index(col("_from"), boundaries), _bin_index(col("_to") - 1, boundaries)
    )
    # Most ranges are identical once clipped to a bin; deduplicate them by highest precedence.
    clipped = (
        _with_bin_boundaries(intervals, boundaries, "_key")
        .withColumn("_cell", explode(bins))
        .groupBy(
            "_key",
            "_cell",
            expr("greatest(_from, get(_cuts, _cell - 1)) AS _from"),
            expr("least(_to, get(_cuts, _cell)) AS _to"),
        )
        .agg(F.max("_winner").alias("_winner"))
    )
    per_bin = (
        clipped.groupBy("_key", "_cell")
        .agg(collect_list(struct("_from", "_to", "_winner")).alias("shapes"))
        .withColumn("days", expr("sort_array(array_union(shapes._from, shapes._to))"))
    )
    segments_expr = """
        inline(transform(days, (day, i) -> named_struct(
            '_from', day,
            '_to', get(days, i + 1),
            '_winner', array_max(filter(shapes, s -> s._from <= day AND day < s._to)._winner))))
    """
    return per_bin.selectExpr("_key", "_cell", segments_expr).where(
        "_winner IS NOT NULL"
    )
