"""Edit-distance similarity self-join that avoids comparing all pairs.

If a string is split into ``k + 1`` segments, any string within ``k`` edits contains one of them
unchanged at nearly the same position (Li et al., "Pass-Join", 2011). Each distinct string is
therefore indexed in one bucket per segment, and probes the buckets of equal or shorter strings.

Names share whole words, so bucket sizes are skewed. All strings in a bucket share its segment, and
two similar strings are still within ``k`` edits once it is removed. An oversized bucket is
therefore split recursively by the same rule, after stripping its common prefix and suffix. Pairs
are generated only for small buckets and those whose remainders are too short to split.

Each split multiplies the entries, and larger tables need more splits. Only buckets that would
overload a task are therefore split with a shuffle. The others are split locally within their task,
which needs no network or disk I/O.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    levenshtein,
    lit,
    make_valid_utf8,
    reverse,
    split,
    struct,
    xxhash64,
    zip_with,
)

from tablewright.functions.columns import Expression, as_column, quoted
from tablewright.operators.bags import union_all
from tablewright.operators.joins import lookup
from tablewright.operators.similar_buckets import candidate_pairs
from tablewright.operators.sizing import TASK_ROWS, tasks_for_rows
from tablewright.sources.scratch import (
    materialize,
    materialize_with_metrics,
    delete_materialized,
)
from tablewright.sources.shipping import distribute_package

# Approximate number of strings per side of a tile, used to pair buckets that cannot be split.
TILE_TEXTS = 512

# An oversized bucket goes to a single task only if it has at most this fraction of the entries.
MAX_BUCKET_SHARE = 0.01

_ENTRY_COLUMNS = ["text", "is_probe", "bucket", "rest", "length"]


def find_similar(
    df: DataFrame,
    key: str,
    text: Expression,
    max_distance: int,
    *,
    bucket_pairs: int = 10_000,
) -> DataFrame:
    """Find rows whose ``text`` is within ``max_distance`` edits of another row's.

    Returns the unique ``key``, ``n_similar`` (the number of matches), ``nearest_id`` (the key of
    the closest match, lowest key on ties) and ``nearest_distance``. Null strings are ignored. Exact
    duplicates are counted rather than paired, so any number of rows may share a string.
    """
    rows = df.select(
        col(quoted(key)).alias("id"), as_column(text).alias("text")
    ).dropna()
    texts = materialize(
        rows.groupBy("text").agg(count("*").alias("n"), F.min("id").alias("first"))
    )
    pairs = find_similar_pairs(texts, max_distance, bucket_pairs=bucket_pairs)
    pairs = pairs.selectExpr("stack(2, a, b, b, a) AS (text, other)", "distance")
    neighbor_stats = (
        lookup(pairs, texts, {"other": "text"}, "inner")
        .groupBy("text")
        .agg(
            F.sum("n").alias("n_around"),
            F.min(struct("distance", "first")).alias("closest"),
        )
    )
    duplicates = lookup(rows, texts.where("n > 1"), "text", "inner").where("id > first")
    second_ids = duplicates.groupBy("text").agg(F.min("id").alias("second"))
    text_stats = texts.join(neighbor_stats, "text", "left").join(
        second_ids, "text", "left"
    )
    return lookup(
        rows, text_stats.where("n > 1 OR n_around > 0"), "text", "inner"
    ).selectExpr(
        f"id AS {quoted(key)}",
        "n - 1 + zeroifnull(n_around) AS n_similar",
        "if(n = 1, closest.first, if(id = first, second, first)) AS nearest_id",
        "if(n = 1, closest.distance, 0) AS nearest_distance",
    )


def find_similar_pairs(
    texts: DataFrame, max_distance: int, *, bucket_pairs: int = 10_000
) -> DataFrame:
    """Find pairs of distinct ``text`` values within ``max_distance`` edits.

    Returns ``a``, ``b`` and their Levenshtein ``distance`` over the code points of the full
    strings. A bucket is oversized above ``bucket_pairs`` pairs, a threshold that affects only
    performance. The cost grows with the number of pairs found.
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    # Within a bucket, ``length`` is the length of ``rest`` for every indexed (non-probe) entry.
    roles = f"posexplode(concat(array(0), sequence(0, {max_distance}))) AS (role, longer_by)"
    pending = (
        texts.selectExpr("text", roles)
        .selectExpr(
            "text", "role > 0 AS is_probe", "length(text) - longer_by AS length"
        )
        .where("length >= 0")
        .withColumns({"bucket": xxhash64("length"), "rest": col("text")})
    )
    finalized, materialized, entry_counts = [], [], []
    while True:
        entries, metrics = materialize_with_metrics(
            _explode_segments(pending, max_distance), n=count("*")
        )
        entry_counts.append(metrics["n"])
        max_entries = min(int(entry_counts[0] * MAX_BUCKET_SHARE), TASK_ROWS)
        bucket_sizes = entries.groupBy("bucket").agg(
            count_if(~col("is_probe")).alias("n_held"),
            count_if("is_probe").alias("n_probes"),
            (F.min("length") > max_distance).alias("divisible"),
        )
        bucket_sizes = bucket_sizes.where(
            f"NOT divisible OR n_held + n_probes > {max_entries}"
        )
        oversized, bucket_counts = materialize_with_metrics(
            bucket_sizes.where(
                col("n_held") > bucket_pairs / greatest("n_probes", lit(1))
            ),
            all=count("*"),
            divisible=count_if("divisible"),
        )
        materialized += [entries, oversized]
        finalized.append(lookup(entries, oversized, "bucket", "anti"))
        if bucket_counts["all"] > bucket_counts["divisible"]:
            finalized.append(
                _tile_buckets(
                    lookup(entries, oversized.where("NOT divisible"), "bucket", "inner")
                )
            )
        if not bucket_counts["divisible"]:
            break
        pending = _strip_common_affixes(
            lookup(entries, oversized.where("divisible"), "bucket", "semi")
        )

    distribute_package(texts.sparkSession)
    generate_candidates = partial(
        candidate_pairs, k=max_distance, bucket_pairs=bucket_pairs
    )
    pairs = materialize(
        union_all(finalized)
        .select("text", "is_probe", "bucket", make_valid_utf8("rest").alias("rest"))
        .repartition(tasks_for_rows(texts.sparkSession, sum(entry_counts)), "bucket")
        .sortWithinPartitions("bucket", "is_probe")
        .mapInArrow(generate_candidates, "a string, b string")
        .where("length(a) < length(b) OR (length(a) = length(b) AND a < b)")
        .select("a", "b", levenshtein("a", "b", max_distance).alias("distance"))
        .where("distance >= 0")
        .distinct()
    )
    delete_materialized(*materialized)
    return pairs


def _explode_segments(entries: DataFrame, k: int) -> DataFrame:
    """Explode entries into one row per segment or, for probes, per candidate segment position.

    Some segment ``i`` is unchanged with at most ``i`` edits before it and ``k - i`` after it, which
    bounds its shift.
    """
    length_diff = "length(rest) - length"
    shifts = f"sequence(greatest(-i, {length_diff} - {k} + i), least(i, {length_diff} + {k} - i))"
    return (
        entries.selectExpr("*", f"explode(sequence(0, if(length > {k}, {k}, 0))) AS i")
        .selectExpr("*", f"explode(if(is_probe, {shifts}, array(0))) AS shift")
        .selectExpr(
            "*",
            f"int(i * length DIV {k + 1}) + shift AS start",
            f"int((i + 1) * length DIV {k + 1} - i * length DIV {k + 1}) AS size",
        )
        .where("start >= 0 AND start + size <= length(rest)")
        .selectExpr(
            "text",
            "is_probe",
            "xxhash64(bucket, i, substr(rest, start + 1, size)) AS bucket",
            "left(rest, start) || substr(rest, start + size + 1) AS rest",
            "length - size AS length",
        )
    )


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix, which do not affect edit distance."""

    def common_prefix_length(remainder: Column) -> Column:
        min_chars = split(F.min(remainder), "")
        max_chars = split(F.max(remainder), "")
        char_matches = zip_with(
            min_chars, max_chars, lambda left, right: left.eqNullSafe(right)
        )
        return array_position(array_append(char_matches, False), False).cast("int") - 1

    affix_lengths = entries.groupBy("bucket").agg(
        least(common_prefix_length(col("rest")), F.min("length")).alias("head"),
        common_prefix_length(reverse("rest")).alias("tail"),
        F.min("length").alias("shortest"),
    )
    affix_lengths = affix_lengths.selectExpr(
        "bucket", "head", "least(head + tail, shortest) AS both"
    )
    trimmed = lookup(entries, affix_lengths, "bucket", "inner").withColumns(
        {
            "rest": expr("substr(rest, head + 1, length(rest) - both)"),
            "length": expr("length - both"),
        }
    )
    return trimmed.select(*_ENTRY_COLUMNS).distinct()


def _tile_buckets(entries: DataFrame) -> DataFrame:
    """Split buckets into tiles so that each (indexed, probe) pair falls in exactly one tile."""
    index_tiles = f"ceil(n_held / {TILE_TEXTS})"
    probe_tiles = f"ceil(n_probes / {TILE_TEXTS})"
    tile = (
        "xxhash64(bucket, if(is_probe, other, own), if(is_probe, own, other)) AS bucket"
    )
    return entries.selectExpr(
        "*",
        f"pmod(xxhash64(text), if(is_probe, {probe_tiles}, {index_tiles})) + 1 AS own",
        f"explode(sequence(1, greatest(if(is_probe, {index_tiles}, {probe_tiles}), 1))) AS other",
    ).selectExpr("text", "is_probe", tile, "rest", "length")
