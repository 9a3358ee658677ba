"""URL filtering with explicit allow/block rules and a trained model as the fallback.

The model is a logistic regression on hashed character n-grams of the host and path. Its weights are
embedded as one fixed-size literal, so scoring is a projection with no shuffle and no Python on the
executors.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    exp,
    get,
    greatest,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sqrt,
    struct,
    transform,
    translate,
    when,
)

from tablewright.functions.columns import quoted
from tablewright.llm.corpus import constant_array, sample_rows
from tablewright.llm.fitting import minimise, sigmoid

GRAM_SIZES = (3, 4, 5)


@dataclass(frozen=True)
class UrlRule:
    """Rule to ``allow`` or ``block`` a host and its subdomains under the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return concat(lit("."), host).endswith(f".{self.host}") & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with one weight per n-gram hash bucket and an intercept."""

    weights: tuple[float, ...]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        def margin(weights: Column) -> Column:
            return aggregate(
                _buckets(host, path, len(self.weights)),
                struct(lit(0.0).alias("sum"), lit(0).alias("n")),
                lambda acc, bucket: struct(
                    (acc["sum"] + get(weights, bucket)).alias("sum"),
                    (acc["n"] + 1).alias("n"),
                ),
                lambda acc: acc["sum"] / sqrt(greatest(acc["n"], lit(1))),
            )

        # Bind the weights outside the aggregate, because Spark does not apply constant folding
        # over a table of literal rows.
        margins = transform(constant_array([self.weights], "array<double>"), margin)
        return 1 / (1 + exp(-margins[0] - self.intercept))


def train_url_model(
    labelled_urls: DataFrame,
    *,
    max_examples: int = 10_000,
    n_buckets: int = 2**14,
    penalty: float = 1e-5,
    url_column: str = "url",
    label_column: str = "blocked",
) -> UrlModel:
    """Fit the model on a uniform sample of at most ``max_examples`` labelled URLs.

    Rows with a null URL or label are ignored. If there are no examples, the model blocks nothing.
    """
    examples = labelled_urls.select(
        col(quoted(url_column)).alias("url"),
        col(quoted(label_column)).cast("boolean").alias("blocked"),
    )
    sample = sample_rows(examples.dropna(), max_examples)
    rows = sample.select(
        _buckets(*parse_host_and_path(col("url")), n_buckets), "blocked"
    ).collect()
    if not rows:
        return UrlModel((0.0,), float("-inf"))

    ngram_counts = np.array([len(buckets) for buckets, _ in rows])
    row_idx = np.repeat(np.arange(len(rows)), ngram_counts)
    bucket_idx = np.concatenate([np.array(buckets, np.int64) for buckets, _ in rows])
    values = 1 / np.sqrt(ngram_counts[row_idx])
    labels = np.array([row.blocked for row in rows], float)

    def gradient(params: np.ndarray) -> np.ndarray:
        weights, intercept = params[:-1], params[-1]
        margins = (
            np.bincount(row_idx, weights[bucket_idx] * values, len(rows)) + intercept
        )
        errors = (sigmoid(margins) - labels) / len(rows)
        grads = (
            np.bincount(bucket_idx, errors[row_idx] * values, n_buckets)
            + penalty * weights
        )
        return np.append(grads, errors.sum())

    *weights, intercept = (
        minimise(gradient, np.zeros(n_buckets + 1), step=2.0).round(4).tolist()
    )
    return UrlModel(tuple(weights), intercept)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    *,
    threshold: float = 0.5,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``. The
    longest matching rule takes precedence, with ties resolved in favour of blocking. If no rule
    matches, ``rule`` is null and the page is blocked if its probability is at least ``threshold``.

    A null URL, or one without ``://``, has an empty host and path and gets the model's base rate.
    Rows are classified independently, so null ids and duplicate rows are preserved. Long URLs are
    not truncated, other columns are not read, and empty input produces an empty result.
    """
    url_host, url_path = parse_host_and_path(col(quoted(url_column)))
    parsed = pages.select(
        col(quoted(id_column)).alias("page_id"),
        url_host.alias("host"),
        url_path.alias("path"),
    )
    host, path = col("host"), col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
    )
    rule_matches = [
        when(rule.fits(host, path), i) for i, rule in enumerate(sorted_rules)
    ]
    scored = parsed.withColumns(
        {
            "winner": coalesce(*rule_matches, lit(None).cast("int")),
            "block_probability": model.block_probability(host, path),
        }
    )
    names = constant_array([rule.name for rule in sorted_rules], "string")
    verdicts = constant_array([rule.verdict for rule in sorted_rules], "string")
    model_verdict = when(col("block_probability") >= threshold, "block").otherwise(
        "allow"
    )
    return scored.select(
        "page_id",
        "host",
        "path",
        get(names, "winner").alias("rule"),
        coalesce(get(verdicts, "winner"), model_verdict).alias("verdict"),
        "block_probability",
    )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path that follow the first ``://``."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _buckets(host: Column, path: Column, n_buckets: int) -> Column:
    """Return the hash bucket of every n-gram, using separate namespaces for host and path."""

    def hash_ngrams(name: str, part: Column, n: int) -> Column:
        padded = concat(lit("^"), part, lit("$"))
        ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))."), 1)
        return transform(
            ngrams, lambda gram: pmod(F.hash(lit(name), gram), lit(n_buckets))
        )

    parts = {"host": host, "path": path}
    return concat(
        *(hash_ngrams(name, parts[name], n) for name in parts for n in GRAM_SIZES)
    )
