"""Scan texts for credentials: prefilter with a trigram index, then verify with regexes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    expr,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    split,
    transform,
    when,
)

from tablewright.llm.corpus import select_id_and_text, row_hash
from tablewright.llm.trigrams import search, trigram_index, trigram_query
from tablewright.operators.joins import lookup
from tablewright.sources.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """Detects one kind of secret as the leftmost, non-overlapping matches of a Java regex.

    A match is dropped if its capturing ``group`` (0 for the whole match) is shorter than
    ``min_length`` characters. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/:@]+@"),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    *,
    index: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per secret with ``doc_id``, ``kind``, ``start``, ``end`` and ``row_hash``.

    Offsets are in code points. Each rule runs only on documents whose postings satisfy its trigram
    query, or on all documents if it has no required trigram. ``index`` may be a precomputed
    ``trigram_index`` of the same documents.

    Null texts, empty texts and empty input produce no rows. Long texts are scanned in full. Null
    ids are treated like any other id. Duplicate rows are reported once; different texts with the
    same id are reported separately and distinguished by ``row_hash``. Other columns are not read.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    queries = {rule: query for rule in rules if (query := trigram_query(rule.pattern))}
    if queries:
        index = trigram_index(texts) if index is None else index
        candidates = materialize(search(index, list(queries.values())))
        texts = lookup(texts, candidates, "doc_id", null_safe=True)
    is_candidate = {rule: col("satisfies")[i] for i, rule in enumerate(queries)}

    matches = texts.select(
        "doc_id",
        "text",
        *(
            when(is_candidate.get(rule, lit(True)), _extract_groups(rule, 0)).alias(
                f"matches_{i}"
            )
            for i, rule in enumerate(rules)
        ),
    )
    rule_layouts = [
        _compute_match_layout(rule, col(f"matches_{i}")) for i, rule in enumerate(rules)
    ]
    layout_col = posexplode(array(*rule_layouts)).alias("rule", "layout")
    layouts = matches.withColumn("row_hash", row_hash()).select(
        "doc_id", "row_hash", layout_col
    )
    layouts = layouts.where("layout IS NOT NULL").distinct()
    exploded = layouts.selectExpr(
        "doc_id", "row_hash", "rule", "posexplode(layout) AS (place, step)"
    )
    cumulative_window = Window.partitionBy("doc_id", "row_hash", "rule").orderBy(
        "place"
    )
    return (
        exploded.withColumn(
            "end", F.sum(expr("step.gap + step.length")).over(cumulative_window)
        )
        .where("step.accepted")
        .select(
            "doc_id",
            get(lit([rule.kind for rule in rules]), "rule").alias("kind"),
            (col("end") - col("step.length")).alias("start"),
            "end",
            "row_hash",
        )
    )


def _extract_groups(rule: SecretRule, group: int) -> Column:
    return regexp_extract_all("text", lit(rule.pattern), group)


def _compute_match_layout(rule: SecretRule, matches: Column) -> Column:
    """Return each match's preceding ``gap``, its ``length`` and whether it is ``accepted``.

    Spark does not return match offsets, so they are derived from a running sum of these lengths.
    """
    gaps = F.slice(split("text", rule.pattern), 1, size(matches))
    captures = _extract_groups(rule, rule.group) if rule.group else matches
    layout = arrays_zip(
        transform(gaps, lambda gap: length(gap)).alias("gap"),
        transform(matches, lambda match: length(match)).alias("length"),
        transform(captures, lambda capture: length(capture) >= rule.min_length).alias(
            "accepted"
        ),
    )
    return when(size(matches) > 0, layout)
