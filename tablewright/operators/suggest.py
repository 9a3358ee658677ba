"""Infer a constraint model from tables that may contain dirty data.

Candidate constraints are derived from inexpensive table statistics. Each candidate is then audited
for its exact violation count, and those within tolerance make up the suggested model.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from os.path import commonprefix

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr
from pyspark.sql.types import DateType, IntegralType, NumericType, StringType

from tablewright.functions.columns import split_column_path, quote_column_path, sql_text
from tablewright.model import (
    Cardinality,
    Constraint,
    ForeignKey,
    Model,
    NotNull,
    Rule,
    Table,
    Unique,
)
from tablewright.operators.audit import audit
from tablewright.operators.bags import count_rows_by_key, literal_rows
from tablewright.operators.facts import (
    KEY_TYPES,
    TableStats,
    collect_table_stats,
    summarize_keys,
)
from tablewright.session import run_in_parallel

Tables = Mapping[str, DataFrame]

# Categorical values that occur in less than this fraction of rows are treated as misspellings.
MIN_CODE_SHARE = 0.01

# At most this fraction of parents may exceed an inferred cardinality's upper bound.
OUTSIZED_PARENT_SHARE = 0.01

# Number of composite key candidates evaluated per table scan.
KEYS_PER_SCAN = 32

# Below this expected duplicate rate, uniqueness may be coincidental and is not evidence of a key.
MIN_EXPECTED_DUPLICATE_RATE = 0.04

_EVIDENCE_SCHEMA = (
    "table_name string, constraint_name string, kind string, definition string, "
    "n_checked bigint, violations bigint, share_kept double"
)


@dataclass(frozen=True)
class Suggestion:
    """A suggested ``model`` and the supporting ``evidence`` for each of its constraints.

    The evidence columns are ``table_name``, ``constraint_name``, ``kind``, ``definition`` (in SQL
    style), ``n_checked`` (applicable rows), ``violations`` (exact count) and ``share_kept`` (pass
    rate).
    """

    model: Model
    evidence: DataFrame


@dataclass(frozen=True)
class _Candidate:
    table: str
    constraint: Constraint
    n_checked: int
    violations: int = 0
    cardinality: _Candidate | None = None

    @property
    def identity(self) -> tuple[str, str, str]:
        return self.table, self.constraint.name, self.constraint.kind

    @property
    def evidence(self) -> tuple:
        metrics = self.n_checked, self.violations, 1 - self.violations / self.n_checked
        return *self.identity, self.constraint.definition, *metrics


def suggest_model(
    tables: Tables,
    tolerance: float = 0.05,
    key_tolerance: float = 0.1,
    *,
    max_key_width: int = 3,
    max_codes: int = 25,
    min_rule_support: int = 20,
) -> Suggestion:
    """Suggest not-null constraints, keys, foreign keys, cardinalities and rules for ``tables``.

    A constraint is suggested if its violation rate on applicable rows is at most ``tolerance``.
    Unique keys have up to ``max_key_width`` columns and use ``key_tolerance`` instead, because
    overlapping exports produce duplicates more often than invalid values. String columns with at
    most ``max_codes`` distinct values get an allowed-values rule, and every rule requires at least
    ``min_rule_support`` non-null values. The result does not depend on column order.
    """
    spark = next(iter(tables.values())).sparkSession

    def profile_table(name: str) -> tuple[TableStats, list[_Candidate]]:
        stats = collect_table_stats(name, tables[name], max_codes)
        return stats, list(
            _suggest_keys(tables[name], stats, key_tolerance, max_key_width)
        )

    def is_within_tolerance(candidate: _Candidate) -> bool:
        max_rate = (
            key_tolerance if isinstance(candidate.constraint, Unique) else tolerance
        )
        return candidate.violations <= max_rate * candidate.n_checked

    profiles = run_in_parallel(spark, profile_table, sorted(tables))
    parent_keys = [
        (stats, key.constraint.columns) for stats, keys in profiles for key in keys
    ]
    fks_by_parent_key = defaultdict(list)
    standalone_candidates = []
    tasks = []
    for stats, _ in profiles:
        standalone_candidates += _suggest_row_constraints(
            stats, tolerance, min_rule_support
        )
        for fk in _suggest_foreign_keys(stats, parent_keys, tables):
            fks_by_parent_key[
                fk.constraint.parent, fk.constraint.parent_columns
            ].append(fk)
    for key in (key for _, keys in profiles for key in keys):
        if fks := fks_by_parent_key[key.table, key.constraint.columns]:
            tasks.append(partial(_measure_foreign_keys, tables, key, fks, tolerance))
        else:
            standalone_candidates.append(key)
    tasks.append(partial(_measure_candidates, tables, standalone_candidates))

    measured = run_in_parallel(spark, lambda task: task(), tasks)
    accepted = [c for c in itertools.chain(*measured) if is_within_tolerance(c)]
    fks = _select_best_foreign_keys(
        [c for c in accepted if isinstance(c.constraint, ForeignKey)]
    )
    accepted = [c for c in accepted if not isinstance(c.constraint, ForeignKey)] + fks
    accepted += [fk.cardinality for fk in fks]
    evidence_df = literal_rows(
        spark, _EVIDENCE_SCHEMA, sorted(c.evidence for c in accepted)
    )
    return Suggestion(_model(tables, accepted), evidence_df)


def _model(tables: Tables, nominees: Sequence[_Candidate]) -> Model:
    def build_table(name: str) -> Table:
        constraints = [c.constraint for c in nominees if c.table == name]
        return Table(name, dict(tables[name].dtypes), constraints)

    return Model(*map(build_table, tables))


def _measure_candidates(
    tables: Tables, nominees: Sequence[_Candidate]
) -> list[_Candidate]:
    """Audit the candidates and return them with exact violation counts."""
    if not nominees:
        return []
    counts = {
        row[:3]: row.violations
        for row in audit(_model(tables, nominees), tables).collect()
    }
    return [replace(c, violations=counts[c.identity]) for c in nominees]


def _make_constraint_name(*parts: str) -> str:
    """Build a constraint name from ``parts``, hex-escaping disallowed characters."""
    joined = "_".join("__".join(split_column_path(part)) for part in parts)
    return re.sub(r"\A_|\W", lambda match: f"x{ord(match[0]):x}_", joined)


def _last_name_token(path: str) -> str:
    return re.split(r"[\W_]", split_column_path(path)[-1])[-1].lower()


def _suggest_row_constraints(
    stats: TableStats, tolerance: float, min_support: int
) -> Iterator[_Candidate]:
    min_support = max(min_support, 1)
    for path, col_stats in stats.columns.items():
        if col_stats.filled and col_stats.filled >= (1 - tolerance) * stats.n_rows:
            yield _Candidate(
                stats.name,
                NotNull(_make_constraint_name(path, "filled"), path),
                stats.n_rows,
            )
        if col_stats.filled >= min_support and (
            rule := _infer_value_rule(stats, path, tolerance)
        ):
            yield _Candidate(stats.name, rule, col_stats.filled)
    for (first, second), order_stats in stats.orders.items():
        if (
            order_stats.filled >= min_support
            and order_stats.before > order_stats.filled / 2
        ):
            predicate = f"{quote_column_path(first)} <= {quote_column_path(second)}"
            rule = Rule(_make_constraint_name(first, "before", second), predicate)
            yield _Candidate(stats.name, rule, order_stats.filled)


def _infer_value_rule(stats: TableStats, path: str, tolerance: float) -> Rule | None:
    """Return the strictest single-column rule that the statistics support, if any."""
    col_stats = stats.columns[path]
    col_sql = quote_column_path(path)
    max_violations = tolerance * col_stats.filled
    counts = stats.codes.get(path, {})
    if frequent := [
        code
        for code in counts
        if code and counts[code] >= MIN_CODE_SHARE * col_stats.filled
    ]:
        in_list = ", ".join(map(sql_text, sorted(frequent)))
        return Rule(_make_constraint_name(path, "listed"), f"{col_sql} IN ({in_list})")
    if isinstance(stats.types[path], StringType) and col_stats.blank <= max_violations:
        return Rule(_make_constraint_name(path, "not_blank"), f"trim({col_sql}) <> ''")
    if not isinstance(stats.types[path], NumericType) or _last_name_token(path) == "id":
        return None
    if col_stats.negative + col_stats.above_one <= max_violations:
        return Rule(
            _make_constraint_name(path, "fraction"), f"{col_sql} BETWEEN 0 AND 1"
        )
    # Reject zero only if it is no more frequent than negative values, which are clearly invalid.
    if (
        col_stats.zero <= col_stats.negative
        and col_stats.negative + col_stats.zero <= max_violations
    ):
        return Rule(_make_constraint_name(path, "positive"), f"{col_sql} > 0")
    return Rule(_make_constraint_name(path, "not_negative"), f"{col_sql} >= 0")


def _suggest_keys(
    df: DataFrame, stats: TableStats, tolerance: float, max_width: int
) -> Iterator[_Candidate]:
    """Yield nearly unique columns, most likely primary key first, then minimal composite keys.

    Exact duplicate rows do not count against a key. In a large table many column combinations are
    unique by chance, so a composite key qualifies only if its duplicate rate is far below the rate
    expected for independent columns.
    """

    def duplicate_rate(summary: Row) -> float:
        return 1 - summary.distinct / max(min(summary.filled, stats.distinct_rows), 1)

    def make_candidate(columns: Sequence[str], summary: Row) -> _Candidate:
        return _Candidate(
            stats.name,
            Unique(_make_constraint_name(*columns, "unique"), columns),
            summary.filled,
        )

    def rank_as_primary_key(path: str) -> tuple[bool, int]:
        tokens = path.lower().split("_")
        shared_prefix_len = max(
            len(commonprefix([stats.name.lower(), token])) for token in tokens
        )
        return not isinstance(stats.types[path], IntegralType), -shared_prefix_len

    eligible = {
        path: summary
        for path, summary in stats.columns.items()
        if _is_key_eligible(stats, path)
    }
    simple_keys = [
        path
        for path, summary in eligible.items()
        if duplicate_rate(summary) <= tolerance and stats.types[path] != DateType()
    ]
    for path in sorted(simple_keys, key=rank_as_primary_key):
        yield make_candidate([path], eligible[path])

    composite_keys = [
        columns
        for width in range(2, max_width + 1)
        for columns in itertools.combinations(
            [p for p in eligible if p not in simple_keys], width
        )
        if math.prod(eligible[path].distinct for path in columns)
        >= stats.distinct_rows / 2
        and _expected_duplicate_rate(stats, columns) >= MIN_EXPECTED_DUPLICATE_RATE
    ]
    minimal_keys: list[set[str]] = []
    for start in range(0, len(composite_keys), KEYS_PER_SCAN):
        batch = composite_keys[start : start + KEYS_PER_SCAN]
        for columns, summary in zip(batch, summarize_keys(df, batch)):
            rate = duplicate_rate(summary)
            if rate <= tolerance and not any(
                key < set(columns) for key in minimal_keys
            ):
                minimal_keys.append(set(columns))
                if rate <= _expected_duplicate_rate(stats, columns) / 4:
                    yield make_candidate(columns, summary)


def _expected_duplicate_rate(stats: TableStats, columns: Sequence[str]) -> float:
    """Estimate the duplicate rate on ``columns``, assuming they are independent."""
    expected_matches = stats.distinct_rows * math.prod(map(stats.agreement, columns))
    return 1 + math.expm1(-expected_matches) / expected_matches


def _is_key_eligible(stats: TableStats, path: str) -> bool:
    col_stats = stats.columns[path]
    data_type = stats.types[path]
    if col_stats.filled < max(2, stats.n_rows / 2):
        return False
    if isinstance(data_type, StringType):
        # Multi-word strings are names or free text rather than keys, even when unique.
        return col_stats.wordy < col_stats.filled / 2
    return isinstance(data_type, KEY_TYPES)


def _suggest_foreign_keys(
    child: TableStats,
    parent_keys: Sequence[tuple[TableStats, tuple[str, ...]]],
    tables: Tables,
) -> Iterator[_Candidate]:
    """Yield foreign key candidates in ``child`` that match ``parent_keys`` by type and name.

    Small integers fall within almost any ID range, so value overlap alone is weak evidence. A
    column must share the key's last name token and must not be its own table's top-ranked key. A
    column named after a key or table (``buyer_id``, but not ``parent_id``) is matched only against
    that key or table.
    """
    child_pk = next((key for stats, key in parent_keys if stats is child), None)
    other_table_keys = {key for stats, key in parent_keys if stats is not child}
    signatures = {
        path: (data_type, _last_name_token(path))
        for path, data_type in child.types.items()
    }

    def can_reference(
        columns: tuple[str, ...], parent: str, key: tuple[str, ...]
    ) -> bool:
        if columns == child_pk or (child.name, columns) == (parent, key):
            return False
        if columns in other_table_keys:
            return columns == key
        prefix = columns[0].lower().rpartition("_")[0]
        # A one- or two-letter prefix, as in ``o_custkey``, abbreviates the column's own table.
        matching_tables = [
            name
            for name in tables
            if len(prefix) > 2 and name.lower().startswith(prefix)
        ]
        return parent in matching_tables or not matching_tables

    for parent, key in parent_keys:
        key_signatures = [(parent.types[part], _last_name_token(part)) for part in key]
        matches = [
            [path for path in signatures if signatures[path] == sig]
            for sig in key_signatures
        ]
        for columns in itertools.product(*matches):
            n_non_null = min(child.columns[path].filled for path in columns)
            if (
                n_non_null
                and len(set(columns)) == len(key)
                and can_reference(columns, parent.name, key)
            ):
                name = _make_constraint_name(
                    *columns, "to", parent.name, *(() if key == columns else key)
                )
                yield _Candidate(
                    child.name, ForeignKey(name, columns, parent.name, key), n_non_null
                )


def _select_best_foreign_keys(links: Sequence[_Candidate]) -> list[_Candidate]:
    """Keep the foreign key with the fewest orphans per child key; self-references win ties."""

    def sort_key(fk: _Candidate) -> tuple[int, bool]:
        return fk.violations, fk.constraint.parent != fk.table

    best = {}
    for fk in sorted(links, key=sort_key):
        best.setdefault((fk.table, fk.constraint.columns), fk)
    return list(best.values())


def _measure_foreign_keys(
    tables: Tables, key: _Candidate, links: Sequence[_Candidate], tolerance: float
) -> list[_Candidate]:
    """Return ``key`` and the foreign keys referencing it (``links``) with exact violation counts.

    All counts come from one aggregation of rows per key value. Each foreign key also gets
    cardinality bounds, derived from the histogram of children per parent.
    """
    key_counts_df = count_rows_by_key(
        [(tables[c.table], c.constraint.columns) for c in [key, *links]]
    )
    counts_sql = ", ".join(f"if(complete, n_{i + 1}, 0)" for i in range(len(links)))
    max_outlier_rate = min(tolerance, OUTSIZED_PARENT_SHARE)
    is_valid_bound = (
        f"children > 0 AND parents > 0 AND above <= {max_outlier_rate} * total"
    )
    summaries = (
        key_counts_df.selectExpr(
            "n_0", "complete", f"posexplode(array({counts_sql})) AS (link, children)"
        )
        .groupBy("link", "children")
        .agg(
            expr("sum(n_0) AS parents"),
            expr("count_if(n_0 = 0) AS absent"),
            expr("count_if(complete AND n_0 > 1) AS repeated"),
        )
        # Window partitions stay small: one row per distinct child count, so fewer than
        # sqrt(2n) + 1 rows for n children.
        .selectExpr(
            "*",
            "sum(parents) OVER (PARTITION BY link) AS total",
            "sum(parents) OVER (PARTITION BY link ORDER BY children DESC) - parents AS above",
        )
        .groupBy("link")
        .agg(
            expr("sum(repeated) AS repeated"),
            expr("sum(absent * children) AS orphans"),
            expr("sum(parents) AS parents"),
            expr("sum(if(children = 0, parents, 0)) AS childless"),
            expr(f"min(children) FILTER (WHERE {is_valid_bound}) AS most"),
            expr(f"zeroifnull(max(above) FILTER (WHERE {is_valid_bound})) AS above"),
        )
        .collect()
    )
    measured = [replace(key, violations=summaries[0].repeated)]
    for fk, summary in zip(links, sorted(summaries)):
        columns = fk.constraint.columns
        min_children = int(
            summary.childless + summary.above <= tolerance * summary.parents
        )
        name = _make_constraint_name(fk.table, "per", *columns)
        bounds = Cardinality(
            name, key.constraint.columns, fk.table, columns, min_children, summary.most
        )
        n_violations = min_children * summary.childless + summary.above
        cardinality = _Candidate(key.table, bounds, summary.parents, n_violations)
        measured.append(
            replace(fk, violations=summary.orphans, cardinality=cardinality)
        )
    return measured
