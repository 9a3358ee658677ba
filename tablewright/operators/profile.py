"""Exact column and relationship statistics, used as the basis for declaring a model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import StringType

from tablewright.functions.columns import quoted, explode_records
from tablewright.model import Model
from tablewright.operators.bags import count_rows_by_key, literal_rows, union_all

# Maximum number of columns profiled per scan. Wider tables take multiple scans.
COLUMNS_PER_SCAN = 16


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute one row of statistics per column of each table, including empty tables.

    Returns ``table_name``, ``column_name``, ``n_rows``, ``n_null``, ``n_distinct``,
    ``max_repeat`` (the row count of the most frequent value) and, for strings, ``max_length``.
    """
    return union_all(
        _profile_column_batch(df, df.columns[start : start + COLUMNS_PER_SCAN]).select(
            lit(name).alias("table_name"), "*"
        )
        for name, df in tables.items()
        for start in range(0, len(df.columns), COLUMNS_PER_SCAN)
    )


def profile_relationships(model: Model, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the observed cardinality of each foreign key in the model, one row per key.

    Returns ``table_name``, ``child_column``, ``n_parents``, ``n_childless``, ``min_children``,
    ``max_children`` and ``mean_children`` (over all parents; null if there are none), and the
    number of child rows with a null key (``n_null``) or no matching parent (``n_orphans``).
    """
    metric_exprs = [
        "coalesce(sum(parents), 0) AS n_parents",
        "coalesce(sum(if(children = 0, parents, 0)), 0) AS n_childless",
        "min(if(parents > 0, children, NULL)) AS min_children",
        "max(if(parents > 0, children, NULL)) AS max_children",
        "try_divide(sum(parents * children), sum(parents)) AS mean_children",
        "coalesce(sum(keyless), 0) AS n_null",
        "coalesce(sum(if(parents = 0, children, 0)), 0) AS n_orphans",
    ]
    return union_all(
        count_rows_by_key(
            [(tables[fk.parent], fk.parent_columns), (tables[table.name], fk.columns)]
        )
        .selectExpr(
            "n_0 AS parents",
            "if(complete, n_1, 0) AS children",
            "if(complete, 0, n_1) AS keyless",
        )
        .selectExpr(*metric_exprs)
        .select(
            lit(table.name).alias("table_name"),
            lit(",".join(fk.columns)).alias("child_column"),
            "*",
        )
        for table in model
        for fk in table.foreign_keys
    )


def _profile_column_batch(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile ``columns`` in one aggregation by unpivoting them into one slot per data type."""
    column_types = [df.schema[name].dataType for name in columns]
    slot_types = list(dict.fromkeys([StringType(), *column_types]))
    unpivoted = df.select(
        explode_records(
            {
                "position": position,
                **{
                    f"slot_{i}": (
                        col(quoted(name))
                        if slot_type == column_type
                        else lit(None).cast(slot_type)
                    )
                    for i, slot_type in enumerate(slot_types)
                },
            }
            for position, (name, column_type) in enumerate(zip(columns, column_types))
        )
    )
    is_null = " AND ".join(f"slot_{i} IS NULL" for i in range(len(slot_types)))
    stats = (
        unpivoted.groupBy(*unpivoted.columns)
        .agg(count("*").alias("n"))
        .groupBy("position")
        .agg(
            expr("sum(n) AS n_rows"),
            expr(f"sum(if({is_null}, n, 0)) AS n_null"),
            expr(f"count_if(NOT ({is_null})) AS n_distinct"),
            expr(f"max(if({is_null}, 0, n)) AS max_repeat"),
            expr("max(length(slot_0)) AS max_length"),
        )
    )
    names_df = literal_rows(
        df.sparkSession, "position int, column_name string", enumerate(columns)
    )
    count_columns = ["n_rows", "n_null", "n_distinct", "max_repeat"]
    return (
        names_df.join(stats, "position", "left")
        .drop("position")
        .fillna(0, count_columns)
    )
