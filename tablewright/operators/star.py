"""Star schema loading: dimensions with surrogate keys, and facts that reference them.

Every dimension has an unknown member: a row with the key ``UNKNOWN_MEMBER_KEY`` and null
attributes. Unmatched facts reference it, so each foreign key matches exactly one dimension row and
joins never drop facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when, xxhash64

from tablewright.functions.columns import Names, as_names, filled, is_true, quoted
from tablewright.operators.bags import literal_rows
from tablewright.operators.changelog import ChangeLog
from tablewright.operators.dedupe import latest_rows
from tablewright.operators.joins import lookup
from tablewright.operators.ordering import OrderedGroups, number_rows

UNKNOWN_MEMBER_KEY = 0


def build_dimension(df: DataFrame, key: Names, surrogate_key: str) -> DataFrame:
    """Build a dimension with one row per natural ``key``, plus the unknown member.

    Rows with a null in any key column are dropped. Members are numbered in ``surrogate_key``.
    """
    members = latest_rows(df.where(filled(key)), key, order=())
    return _with_unknown_member(
        number_rows(members, as_names(key), surrogate_key), surrogate_key
    )


def build_scd2_dimension(
    snapshot: DataFrame, changes: DataFrame, log: ChangeLog, surrogate_key: str
) -> DataFrame:
    """Build an SCD Type 2 dimension from ``snapshot`` and ``changes``, plus the unknown member.

    Each version has its ``surrogate_key``, the log's key, sequence and values, ``valid_from`` and
    the exclusive ``valid_to``. Snapshot rows have no sequence and a null (unbounded)
    ``valid_from``. Among changes with the same timestamp the highest sequence wins, and a delete
    only closes the previous version.
    """
    changes = changes.withColumn("deleted", is_true(log.is_delete))
    changes = changes.select(log.key, log.sequence, *log.values, log.at, "deleted")
    initial_states = snapshot.select(log.key, *log.values, lit(False).alias("deleted"))
    states = changes.unionByName(initial_states, allowMissingColumns=True).where(
        filled(log.key)
    )
    states = latest_rows(states, [log.key, log.at], log.sequence)
    versions = (
        OrderedGroups.of(states, log.key, [log.at])
        .numbered(surrogate_key)
        .annotate(following={"valid_to": col(log.at)})
        .rows()
        .where("NOT deleted")
        .drop("deleted")
    )
    return _with_unknown_member(
        versions.withColumnRenamed(log.at, "valid_from"), surrogate_key
    )


def lookup_surrogate_key(
    facts: DataFrame, dimension: DataFrame, key: Names, surrogate_key: str
) -> DataFrame:
    """Add ``surrogate_key`` to ``facts`` by looking up ``key`` in an unversioned dimension."""
    joined = lookup(facts, dimension.select(*as_names(key), surrogate_key), key)
    return joined.fillna(UNKNOWN_MEMBER_KEY, [surrogate_key])


def lookup_surrogate_key_as_of(
    facts: DataFrame, dimension: DataFrame, key: str, time_col: str, surrogate_key: str
) -> DataFrame:
    """Add to ``facts`` the ``surrogate_key`` of the version of ``key`` valid at ``time_col``.

    A join would pair every fact of a hot key with every version of it. Instead, both are sorted
    into one evenly partitioned timeline, and each version is forward-filled onto later facts.
    """
    versions = dimension.where(filled(key)).select(
        col(key).alias("key"),
        col("valid_from").alias("at"),
        struct(surrogate_key, "valid_to").alias("version"),
    )
    events = facts.select(
        col(key).alias("key"),
        col(time_col).alias("at"),
        struct(*map(quoted, facts.columns)).alias("fact"),
    )
    timeline = versions.unionByName(events, allowMissingColumns=True)
    order = ["at", col("version").isNull(), xxhash64("fact")]
    annotated = OrderedGroups.of(timeline, "key", order).annotate(
        latest={"current": "version"}
    )
    is_valid = expr(
        "at IS NOT NULL AND (current.valid_to IS NULL OR at < current.valid_to)"
    )
    foreign_key = coalesce(
        when(is_valid, col("current")[surrogate_key]), lit(UNKNOWN_MEMBER_KEY)
    )
    return (
        annotated.rows()
        .where("version IS NULL")
        .select("fact.*", foreign_key.alias(surrogate_key))
    )


def _with_unknown_member(members: DataFrame, surrogate_key: str) -> DataFrame:
    unknown = literal_rows(
        members.sparkSession, f"{surrogate_key} bigint", [(UNKNOWN_MEMBER_KEY,)]
    )
    return unknown.unionByName(members, allowMissingColumns=True)
