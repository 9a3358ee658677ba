"""Generate a synthetic database of any size that satisfies a model and resembles the source data.

The two steps can run in different environments. ``summarize`` reduces the source tables to exact
quantiles of each column and of the number of children per parent. ``generate`` needs only that
summary and the model. Every value is a function of the seed and the row number, so the result is
unaffected by partitioning or task retries. Columns are sampled independently unless a recipe
defines a dependency between them.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    collect_list,
    concat,
    datediff,
    expr,
    flatten,
    from_json,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DateType, DatetimeType, NumericType, StructField

from tablewright.functions.columns import (
    Names,
    all_of,
    as_names,
    quoted,
    explode_records,
)
from tablewright.model import (
    Cardinality,
    ForeignKey,
    Model,
    ModelError,
    Rule,
    Table,
    Unique,
)
from tablewright.operators.audit import audit
from tablewright.operators.bags import explode_range, union_all
from tablewright.operators.joins import lookup, with_child_totals
from tablewright.operators.ordering import OrderedGroups
from tablewright.sources.parquet import save_tables
from tablewright.sources.scratch import held

QUANTILES = 1000

# Measures that do not correspond to a column.
_ROW_COUNT_MEASURE = "(rows)"
_FAN_OUT_MEASURE = "(per parent)"


@dataclass(frozen=True)
class Recipe:
    """Per-table generation settings that the model does not capture.

    ``private`` lists sensitive string columns. Their values never appear in the summary, and the
    generated values never match a real one. ``offsets`` maps a date or numeric column to a base
    column, to which a sampled offset is added. ``totals`` maps a column to a child table and the
    SQL expression to sum over the child rows.
    """

    private: Names = ()
    offsets: Mapping[str, str] = field(default_factory=dict)
    totals: Mapping[str, tuple[str, str]] = field(default_factory=dict)


class GenerationError(ValueError):
    """Raised when generated rows violate the model, which needs a recipe or is unsupported."""


def summarize(
    model: Model, tables: Mapping[str, DataFrame], recipes: Mapping[str, Recipe]
) -> DataFrame:
    """Compute evenly spaced quantiles per ``table_name`` and ``measure``.

    The quantiles are returned in the string array ``values``. Nulls and values that violate a rule
    on their own column are excluded. A private column contributes only a single digest of all its
    values.
    """
    recipes = defaultdict(Recipe, recipes)
    observed_df = union_all(
        _observations(table, tables, recipes[table.name]) for table in model
    )
    group_cols = ["table_name", "measure"]
    spark = observed_df.sparkSession
    with held(
        observed_df.groupBy(*group_cols, "number", "text").count(), spark
    ) as value_counts_df:
        groups = OrderedGroups.of(value_counts_df, group_cols, ["number", "text"])
    sizes_df = groups.rows().groupBy(*group_cols).agg(F.sum("count").alias("n"))
    cumulative_df = lookup(
        groups.annotate(running_sum={"upto": "count"}).rows(),
        broadcast(sizes_df),
        group_cols,
    )

    def count_quantiles_up_to(rank_sql: str) -> Column:
        return expr(f"({2 * QUANTILES} * ({rank_sql}) + n) DIV (2 * n)")

    n_quantiles = (
        count_quantiles_up_to("upto") - count_quantiles_up_to("upto - count")
    ).cast("int")
    quantiles_df = cumulative_df.withColumn(
        "values", array_repeat("text", n_quantiles)
    ).where("size(values) > 0")
    values = flatten(sort_array(collect_list(struct("upto", "values")))["values"])
    return quantiles_df.groupBy(*group_cols).agg(values.alias("values"))


def generate(
    model: Model,
    summary: DataFrame,
    recipes: Mapping[str, Recipe],
    folder: str,
    factor: float = 1,
    seed: int = 0,
) -> dict[str, DataFrame]:
    """Write synthetic tables to ``folder``, audit them, and return the saved tables.

    A table without a foreign key gets ``factor`` times its source row count. A table with a foreign
    key gets child rows for each parent, within any declared cardinality. Unique columns take the
    row number, and a column that forms a composite key with the foreign key restarts at 1 for each
    parent. No nulls are generated.
    """
    spark, recipes = summary.sparkSession, defaultdict(Recipe, recipes)
    quantiles = defaultdict(dict)
    for name, measure, values in summary.select(
        "table_name", "measure", "values"
    ).collect():
        quantiles[name][measure] = values

    generated = {}
    for table in model.parents_first():
        table_quantiles = quantiles[table.name]
        if fk := _parent_foreign_key(table):
            fan_outs = _fit_to_cardinality(
                model, table, table_quantiles.get(_FAN_OUT_MEASURE, ["0"])
            )
            n_children = _sample_value(
                list(map(str, fan_outs)), seed, table, _FAN_OUT_MEASURE
            ).cast("long")
            fk_cols = (col(parent).alias(child) for child, parent in fk.on.items())
            df = explode_range(generated[fk.parent], lit(1), n_children, "_place")
            row_number = (col("_number") - 1) * max(fan_outs) + col("_place")
            df = df.select(*fk_cols, "_place", row_number.alias("_number"))
        else:
            n_rows = round(factor * int(table_quantiles[_ROW_COUNT_MEASURE][0]))
            df = spark.range(1, n_rows + 1).toDF("_number")
        generated[table.name] = _filled(
            df, table, recipes[table.name], table_quantiles, seed
        )

    saved = {}
    for level in reversed(model.generations()):
        completed = {
            table.name: _with_totals(
                model, table, generated[table.name], saved, recipes[table.name]
            )
            for table in level
        }
        saved |= save_tables(completed, folder)
    if model.constraints() and (
        failures := audit(model, saved).where("violations > 0").collect()
    ):
        names = sorted(f"{row.table_name}.{row.constraint_name}" for row in failures)
        raise GenerationError(f"the rows invented in {folder} break {', '.join(names)}")
    return {table.name: saved[table.name] for table in model}


def _parent_foreign_key(table: Table) -> ForeignKey | None:
    fks = table.foreign_keys
    if len(fks) > 1 or any(fk.parent == table.name for fk in fks):
        raise ModelError(
            f"{table.name} can be invented with only one foreign key, to another table"
        )
    return fks[0] if fks else None


def _sequence_columns(table: Table) -> dict[str, str]:
    """Map one non-foreign-key column of each unique key to the counter that ensures uniqueness."""
    fk = _parent_foreign_key(table)
    fk_cols = set(fk.columns if fk else ())
    counters = {}
    for key in (c.columns for c in table.constraints if isinstance(c, Unique)):
        if non_fk_cols := [name for name in key if name not in fk_cols]:
            per_parent = (
                fk_cols and fk_cols <= set(key) and non_fk_cols[-1] not in counters
            )
            counters[non_fk_cols[-1]] = "_place" if per_parent else "_number"
    return counters


def _sampled_fields(table: Table, recipe: Recipe) -> list[StructField]:
    fk = _parent_foreign_key(table)
    derived_cols = {*(fk.columns if fk else ()), *_sequence_columns(table)}
    derived_cols |= {*as_names(recipe.private), *recipe.totals}
    return [f for f in table.schema if f.name not in derived_cols]


def _observations(
    table: Table, tables: Mapping[str, DataFrame], recipe: Recipe
) -> DataFrame:
    """Return a table's measures in long format, with value ``text`` and sort key ``number``."""
    source_df = tables[table.name]

    def unpivot(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
        wide_df = df.select(*measures.values()).toDF(*measures)
        records = []
        for struct_field in wide_df.schema:
            value = col(quoted(struct_field.name))
            number = (
                value if isinstance(struct_field.dataType, NumericType) else lit(None)
            )
            value_cols = {"number": number.cast("double"), "text": value.cast("string")}
            records.append(
                {"table_name": table.name, "measure": struct_field.name, **value_cols}
            )
        return wide_df.select(explode_records(records)).where("text IS NOT NULL")

    def build_valid_measure(struct_field: StructField) -> Column:
        base_col = recipe.offsets.get(struct_field.name)
        value = col(quoted(struct_field.name))
        if base_col:
            is_date = isinstance(struct_field.dataType, DateType)
            value = datediff(value, base_col) if is_date else value - col(base_col)
        other_cols = set(table.columns) - {struct_field.name, base_col}
        rules = (rule.predicate for rule in table.constraints if isinstance(rule, Rule))
        checks = (
            expr(rule)
            for rule in rules
            if other_cols.isdisjoint(re.findall(r"\w+", rule))
        )
        return when(all_of(checks), value)

    def digest(name: str) -> Column:
        hash_sum = zeroifnull(F.sum(xxhash64(name).cast("decimal(20,0)")))
        return F.hex(pmod(hash_sum, lit(2**48)).cast("long"))

    aggregates = {_ROW_COUNT_MEASURE: F.count("*")} | {
        name: digest(name) for name in as_names(recipe.private)
    }
    observations = [unpivot(source_df, aggregates)]
    if fields := _sampled_fields(table, recipe):
        observations.append(
            unpivot(source_df, {f.name: build_valid_measure(f) for f in fields})
        )
    if fk := _parent_foreign_key(table):
        parent_df = with_child_totals(
            tables[fk.parent], source_df, fk.on, _children=F.count("*")
        )
        observations.append(unpivot(parent_df, {_FAN_OUT_MEASURE: col("_children")}))
    return union_all(observations)


def _fit_to_cardinality(model: Model, child: Table, fan_outs: list[str]) -> list[int]:
    counts = list(map(int, fan_outs))
    for _, constraint in model.constraints():
        if isinstance(constraint, Cardinality) and constraint.child == child.name:
            counts = [max(count, constraint.min_children) for count in counts]
            if constraint.max_children is not None:
                counts = [min(count, constraint.max_children) for count in counts]
    return counts


def _sample_value(values: list[str], seed: int, table: Table, measure: str) -> Column:
    row_hash = xxhash64(lit(f"{seed} {table.name} {measure}"), "_number")
    choices = from_json(lit(json.dumps(values)), "array<string>")
    return get(choices, pmod(row_hash, lit(len(values))).cast("int"))


def _filled(
    df: DataFrame,
    table: Table,
    recipe: Recipe,
    quantiles: Mapping[str, list[str]],
    seed: int,
) -> DataFrame:
    """Populate all columns except totals. ``df`` must already have its counters and foreign key."""
    values = {name: col(counter) for name, counter in _sequence_columns(table).items()}
    for name in as_names(recipe.private):
        # Embed the digest to avoid collisions: a real value cannot contain a hash derived from it.
        values[name] = concat(lit(f"Test {quantiles[name][0]}-"), "_number")
    for struct_field in sorted(
        _sampled_fields(table, recipe), key=lambda f: f.name in recipe.offsets
    ):
        base_col = recipe.offsets.get(struct_field.name)
        default = (
            "2000-01-01"
            if isinstance(struct_field.dataType, DatetimeType) and not base_col
            else "1"
        )
        sampled = _sample_value(
            quantiles.get(struct_field.name, [default]), seed, table, struct_field.name
        )
        if base_col:
            offset_type = (
                "int"
                if isinstance(struct_field.dataType, DateType)
                else struct_field.dataType
            )
            sampled = values[base_col] + sampled.cast(offset_type)
        values[struct_field.name] = sampled.cast(struct_field.dataType)
    return df.withColumns(values)


def _with_totals(
    model: Model,
    table: Table,
    df: DataFrame,
    saved: Mapping[str, DataFrame],
    recipe: Recipe,
) -> DataFrame:
    for name, (child, amount_sql) in recipe.totals.items():
        fk = _parent_foreign_key(model[child])
        df = with_child_totals(
            df, saved[child], fk.on, **{name: F.sum(expr(amount_sql))}
        )
    return df.select([col(quoted(f.name)).cast(f.dataType) for f in table.schema])
