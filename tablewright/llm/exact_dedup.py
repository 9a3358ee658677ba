"""Sort-based exact deduplication.

The normalised texts are range-partitioned into even partitions using sampled bounds. Each partition
is sorted by Spark's external sort, and adjacent texts are compared in full, so a hash collision can
never produce a false match. The texts are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    isnull,
    lag,
    lead,
    length,
    lit,
    regexp_replace,
    row_number,
    rpad,
    sha2,
    struct,
    substring,
    xxhash64,
)

from tablewright.llm.corpus import (
    WHITESPACE_PATTERN,
    select_id_and_text,
    range_partition_id,
    row_hash,
    get_shuffle_partitions,
)
from tablewright.sources.scratch import materialize

SAMPLES_PER_RANGE = 40
MAX_SAMPLES = 1_000_000

# Length of the text prefix in a range bound. Texts with the same prefix are ordered by digest.
_PREFIX_BYTES = 16


def find_exact_duplicates(
    docs: DataFrame,
    *,
    ignore: str | None = WHITESPACE_PATTERN,
    prefer_longest: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group exact duplicates and mark one row per group to keep.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_hash`` for
    each row. Texts are compared and hashed after removing all matches of the regex ``ignore``.
    Each group keeps its smallest id or, with ``prefer_longest``, its longest original text, with
    ties broken by smallest id.

    Null texts are treated as empty, and null ids sort last in ties. Duplicate rows are all counted,
    and exactly one row per group is ``kept``. Long texts are not truncated, other columns are not
    read, and empty input gives an empty result.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    bounds = _sample_range_bounds(texts, ignore)
    keyed_texts = _add_range_key(texts, ignore).select(
        "doc_id",
        row_hash(),
        "content",
        "text_sha256",
        "content_key",
        "key",
        (-length("text") if prefer_longest else lit(0)).alias("shortness"),
        range_partition_id(col("key"), bounds, "string").alias("range"),
    )
    runs = materialize(
        _find_duplicate_runs(keyed_texts.repartitionById(len(bounds) + 1, "range"))
    )

    # Each partition has at most two boundary runs, which limits the broadcast size.
    merged_runs = runs.join(
        broadcast(_merge_boundary_runs(runs)), ["range", "run"], "left"
    )
    canonical = coalesce("group_best", "run_best")
    return merged_runs.select(
        "doc_id",
        canonical["doc_id"].alias("keep_id"),
        coalesce("group_size", "run_size").alias("group_size"),
        (
            (canonical["range"] == col("range")) & (canonical["place"] == col("place"))
        ).alias("kept"),
        "text_sha256",
        "row_hash",
    )


def _add_range_key(texts: DataFrame, ignore: str | None) -> DataFrame:
    """Add the normalised ``content`` and a fixed-width range partitioning ``key``.

    The key is salted with a hash of the id so that a large duplicate group can span partitions.
    """
    normalised = regexp_replace("text", ignore, "") if ignore else col("text")
    prefix = rpad(F.hex(substring("content", 1, _PREFIX_BYTES)), 2 * _PREFIX_BYTES, "0")
    return (
        texts.withColumn("content", normalised.cast("binary"))
        .withColumn("text_sha256", sha2("content", 256))
        .withColumn("content_key", concat(prefix, "text_sha256"))
        .withColumn("key", concat("content_key", F.hex(xxhash64("doc_id"))))
    )


def _sample_range_bounds(texts: DataFrame, ignore: str | None) -> list[str]:
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    sample_size = min(SAMPLES_PER_RANGE * n_partitions, MAX_SAMPLES)
    sample = texts.sample(sample_size / max(texts.count(), sample_size), seed=0)
    keys = sorted(
        row.key for row in _add_range_key(sample, ignore).select("key").collect()
    )
    return sorted(
        {keys[len(keys) * i // n_partitions] for i in range(1, n_partitions) if keys}
    )


def _find_duplicate_runs(partitioned: DataFrame) -> DataFrame:
    """Assign rows to runs of equal texts. Only partition boundary rows retain their content."""
    sort_window = Window.partitionBy("range").orderBy("content_key", "content", "key")
    flagged = partitioned.withColumns(
        {
            "place": row_number().over(sort_window),
            "opens_run": ~col("content").eqNullSafe(lag("content").over(sort_window)),
            "is_last": lead("key").over(sort_window).isNull(),
        }
    )
    pruned = flagged.withColumn(
        "content", expr("IF(place = 1 OR is_last, content, NULL)")
    )
    cumulative_window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    run_window = Window.partitionBy("range", "run")
    rank_key = struct(
        "shortness", isnull("doc_id").alias("no_id"), "doc_id", "range", "place"
    )
    return pruned.withColumn(
        "run", count_if("opens_run").over(cumulative_window)
    ).select(
        "doc_id",
        "row_hash",
        "text_sha256",
        "range",
        "place",
        "run",
        "content",
        count("*").over(run_window).alias("run_size"),
        F.min(rank_key).over(run_window).alias("run_best"),
    )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Return the overall group size and canonical row for each run at a partition boundary."""
    boundary_runs = runs.where("content IS NOT NULL").dropDuplicates(["range", "run"])
    group_window = Window.partitionBy("content")
    return boundary_runs.select(
        "range",
        "run",
        F.sum("run_size").over(group_window).alias("group_size"),
        F.min("run_best").over(group_window).alias("group_best"),
    )
