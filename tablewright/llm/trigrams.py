"""Trigram inverted index and extraction of the trigrams required by a regular expression.

Based on Cox, "Regular expression matching with a trigram index", 2012. The index is lowercased, so
it returns a superset of the matching documents for both case-sensitive and insensitive patterns.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable, Sequence
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    bit_or,
    call_function,
    col,
    expr,
    lit,
)

from tablewright.functions.columns import all_of, any_of
from tablewright.llm.corpus import select_id_and_text

# A query is an AND of clauses. A clause matches if all trigrams of any one of its strings occur.
TrigramQuery = list[frozenset[str]]

# A subpattern that expands to more exact strings than this is treated as a wildcard.
MAX_EXACT_STRINGS = 12

# Texts are split into chunks so that a long text never produces one huge array of positions.
_CHUNK_BYTES = 2048

_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


def trigram_index(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Build the distinct (``trigram``, ``doc_id``) postings. Null and short texts produce none.

    A trigram is three consecutive bytes of the lowercased text. Save the index for repeated
    searches. If it is not materialized, only the postings a search needs are shuffled.
    """
    lowercased = select_id_and_text(docs, id_column, text_column).selectExpr(
        "doc_id", "CAST(lower(text) AS BINARY) AS bytes"
    )
    chunks = lowercased.selectExpr(
        "*", f"explode(sequence(1, greatest(length(bytes), 1), {_CHUNK_BYTES})) AS at"
    ).selectExpr("doc_id", f"substring(bytes, at, {_CHUNK_BYTES + 2}) AS chunk")
    return (
        chunks.selectExpr(
            "*", "explode(sequence(1, greatest(length(chunk) - 2, 1))) AS at"
        )
        .where("at + 2 <= length(chunk)")
        .selectExpr("CAST(substring(chunk, at, 3) AS STRING) AS trigram", "doc_id")
        .distinct()
    )


def search(index: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return each ``doc_id`` matching any of ``queries``, with one flag per query in ``satisfies``.

    Each document's postings are aggregated into bitsets, and the queries are evaluated on those.
    """
    query_trigrams = sorted(
        _extract_trigrams(
            text for query in queries for clause in query for text in clause
        )
    )
    groups = [query_trigrams[i : i + 63] for i in range(0, len(query_trigrams), 63)]

    def build_bitset(trigrams: list[str]) -> Column:
        bit = array_position(lit(trigrams), col("trigram")).cast("int")
        return bit_or(call_function("shiftleft", lit(1).cast("long"), bit))

    def has_trigram(trigram: str) -> Column:
        bit_set, bit = divmod(query_trigrams.index(trigram), 63)
        return expr(f"getbit(bits_{bit_set}, {bit + 1}) = 1")

    def matches_clause(clause: frozenset[str]) -> Column:
        return any_of(
            all_of(map(has_trigram, sorted(_extract_trigrams([text]))))
            for text in sorted(clause)
        )

    flags = array(*(all_of(map(matches_clause, query)) for query in queries))
    return (
        index.where(col("trigram").isin(query_trigrams))
        .groupBy("doc_id")
        .agg(
            *(
                build_bitset(trigrams).alias(f"bits_{i}")
                for i, trigrams in enumerate(groups)
            )
        )
        .select("doc_id", flags.alias("satisfies"))
        .where(array_contains("satisfies", True))
    )


def trigram_query(pattern: str) -> TrigramQuery:
    """Build a trigram query satisfied by every text that contains a match for ``pattern``.

    The query is empty if no trigram is required, or if the pattern uses syntax that is specific to
    Java or that Python parses differently.
    """
    try:
        with warnings.catch_warnings(action="error"):
            parsed = syntax.parse(pattern)
    except (re.error, FutureWarning):
        return []
    if re.search(r"\[[^\]]*\[|\\[v0]|\(\?[a-z]*[ux]", pattern):
        return []
    exact_set, query = _analyze_sequence(parsed)
    return query + _exact_strings_to_query(exact_set)


def _analyze_sequence(items: Iterable[tuple]) -> tuple[set[str] | None, TrigramQuery]:
    """Return the exact strings a sequence matches (None if unknown) and its required clauses."""
    prefixes, query, is_exact = {""}, [], True
    for item in items:
        exact_set, item_query = _analyze_item(*item)
        query += item_query
        if (
            exact_set is not None
            and len(prefixes) * len(exact_set) <= MAX_EXACT_STRINGS
        ):
            prefixes = {prefix + suffix for prefix in prefixes for suffix in exact_set}
        else:
            query += _exact_strings_to_query(prefixes)
            prefixes, is_exact = exact_set or {""}, False
    return (
        (prefixes, query)
        if is_exact
        else (None, query + _exact_strings_to_query(prefixes))
    )


def _analyze_item(
    opcode: object, value: object
) -> tuple[set[str] | None, TrigramQuery]:
    if opcode is syntax.LITERAL and value < 128:
        return {chr(value).lower()}, []
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(value[-1])
    if opcode is syntax.IN:
        return _analyze_alternation([_analyze_item(*member) for member in value])
    if opcode is syntax.BRANCH:
        return _analyze_alternation([_analyze_sequence(branch) for branch in value[1]])
    if opcode in _REPEATS:
        min_repeats, max_repeats, body = value
        exact_set, query = _analyze_sequence(body)
        if min_repeats:
            return None, query + _exact_strings_to_query(exact_set)
        if max_repeats == 1 and exact_set is not None:
            return exact_set | {""}, []
    return None, []


def _analyze_alternation(
    branches: list[tuple[set[str] | None, TrigramQuery]],
) -> tuple[set[str] | None, TrigramQuery]:
    if all(exact_set is not None for exact_set, _ in branches):
        return set().union(*(exact_set for exact_set, _ in branches)), []
    queries = [
        query + _exact_strings_to_query(exact_set) for exact_set, query in branches
    ]
    if not all(queries):
        return None, []
    most_selective = [
        max(query, key=lambda clause: min(map(len, clause))) for query in queries
    ]
    return None, [frozenset().union(*most_selective)]


def _exact_strings_to_query(exact_set: set[str] | None) -> TrigramQuery:
    return [frozenset(exact_set)] if exact_set and min(map(len, exact_set)) >= 3 else []


def _extract_trigrams(texts: Iterable[str]) -> set[str]:
    return {text[i : i + 3] for text in texts for i in range(len(text) - 2)}
