"""DataFrame helpers and expressions shared by corpus operators. None runs Python on executors."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    from_json,
    get,
    lit,
    sha2,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tablewright.functions.columns import quoted
from tablewright.operators.joins import lookup
from tablewright.sources.scratch import materialize_with_metrics

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

# Several copies of a batch are in memory: in Spark's buffers, in transit, and in the Python worker.
SMALL_BATCH_BYTES = 8 * 2**20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(text_column: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(quoted(text_column)), lit(""))


def select_id_and_text(
    docs: DataFrame, id_column: str, text_column: str, *extra_columns: Column
) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any ``extra_columns`` from ``docs``."""
    doc_id = col(quoted(id_column)).cast("long").alias("doc_id")
    return docs.select(doc_id, text_or_empty(text_column).alias("text"), *extra_columns)


def row_hash() -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish different rows that share an id."""
    return xxhash64(col("doc_id").cast("long"), text_or_empty("text")).alias("row_hash")


def id_digest(seed: int, id_column: str) -> Column:
    """Return the hex SHA-256 of ``<seed>:<id>``, a pseudo-random value any system can reproduce."""
    id_string = coalesce(col(id_column).cast("string"), lit(""))
    return sha2(concat(lit(f"{seed}:"), id_string), 256)


def filter_by_decisions(
    docs: DataFrame, decisions: DataFrame, keep_condition: Column
) -> DataFrame:
    """Return the full rows of ``docs`` whose row in ``decisions`` satisfies ``keep_condition``.

    The join key is ``doc_id`` and ``row_hash``, and the result is deduplicated on it. Only the keys
    of dropped and duplicated documents are materialized and joined, so as long as they can be
    broadcast, no other text is shuffled.
    """
    join_keys = ["doc_id", "row_hash"]
    per_document = decisions.groupBy(*join_keys).agg(
        bool_or(keep_condition).alias("kept"), count("*").alias("n")
    )
    flagged_keys, metrics = materialize_with_metrics(
        per_document.where("n > 1 OR NOT kept").drop("n"), repeated=count_if("kept")
    )
    keyed_docs = docs.select(
        "doc_id", row_hash(), struct(*map(quoted, docs.columns)).alias("row")
    )
    result = lookup(keyed_docs, flagged_keys, join_keys, "anti", null_safe=True)
    if metrics["repeated"]:
        duplicates = lookup(
            keyed_docs, flagged_keys.where("kept"), join_keys, "semi", null_safe=True
        )
        result = result.union(duplicates.dropDuplicates(join_keys))
    return result.select("row.*")


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete the shuffle files of each job in the ``with`` block when that job ends."""
    return _temporary_conf(spark, _SHUFFLE_CLEANUP_CONF, "true")


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Reduce the Arrow batch size in the ``with`` block to leave memory for a tokenizer."""
    return _temporary_conf(spark, _BATCH_BYTES_CONF, str(SMALL_BATCH_BYTES))


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def constant_array(values: Sequence, element_type: str) -> Column:
    """Return ``values`` as a single array literal, which is cheap to plan at any length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def range_partition_id(key: Column, bounds: Sequence, key_type: str) -> Column:
    """Return the number of ascending ``bounds`` that are <= ``key``, using binary search."""
    bounds_array = constant_array(bounds, key_type)
    strides = [2**power for power in reversed(range(len(bounds).bit_length()))]

    def search_step(index: Column, stride: Column) -> Column:
        return when(
            get(bounds_array, index + stride - 1) <= key, index + stride
        ).otherwise(index)

    return aggregate(constant_array(strides, "int"), lit(0), search_step)


def sample_rows(df: DataFrame, max_rows: int, seed: int = 0) -> DataFrame:
    """Return a uniform sample of up to ``max_rows`` rows, independent of partitioning."""
    columns = [quoted(name) for name in df.columns]
    sample_key = shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / 2**53
    # Without this filter, every task would send ``max_rows`` rows to the final top-k task.
    candidates = df.where(sample_key < (4 * max_rows + 100) / max(df.count(), 1))
    return candidates.orderBy(sample_key, *columns).limit(max_rows)
