"""Resample a corpus to target domain weights using probabilistic domain assignments.

A classifier trained on a labelled table gives each document a posterior over the domains, and its
tokens count towards each domain in that proportion. Projected gradient descent then fits one
sampling rate per document, such that the expected token totals match the targets in the least
squares sense. Each iteration scans a narrow table once and collects only aggregates to the driver.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    explode,
    floor,
    lit,
    map_from_arrays,
    pmod,
    struct,
    xxhash64,
)

from tablewright.functions.columns import quoted
from tablewright.llm.corpus import (
    constant_array,
    select_id_and_text,
    sample_rows,
    row_hash,
    small_arrow_batches,
)
from tablewright.llm.fitting import minimise, softmax
from tablewright.llm.tasks import make_arrow_udf, list_array, map_batches, make_text_udf
from tablewright.llm.token_counts import token_count
from tablewright.llm.vectors import as_matrix
from tablewright.llm.words import SPACE, space_terminated_bytes
from tablewright.sources.scratch import materialize

FEATURE_BITS = 9

# Line search step sizes, all evaluated in one pass. Size 1 is exact as long as no rate is clipped.
STEP_SIZES = 2.0 ** np.arange(0, 8, 0.5)

# Ridge regularization keeps the error of a very rare domain from dominating the loss.
_RIDGE = 0.005


class MissedTargetWarning(UserWarning):
    """The fitted sampling rates miss the token target of at least one domain."""


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial logistic regression on the hashed byte bigrams of a text."""

    domains: tuple[str, ...]
    weights: np.ndarray
    intercepts: np.ndarray

    def posteriors(self, texts: pa.Array) -> pa.Array:
        """Return each text's class probabilities, in the order of ``domains``."""
        return _matrix_to_list_array(
            softmax(_extract_features(texts) @ self.weights + self.intercepts)
        )


@dataclass(frozen=True)
class DescentTrace:
    """Projected gradient descent history, used to recompute any document's sampling rate.

    A document's gradient is its posterior times a vector shared by all documents. Storing only
    those ``steps`` avoids writing a new rate for every document in every iteration.
    """

    start: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        rates = np.full(len(posteriors), min(self.start, self.max_rate), float)
        for step in self.steps:
            rates = self.stepped(rates, posteriors, step)
        return rates

    def stepped(
        self, rates: np.ndarray, posteriors: np.ndarray, step: np.ndarray
    ) -> np.ndarray:
        return np.clip(rates - posteriors @ step, 0, self.max_rate)


@dataclass(frozen=True)
class Mixture:
    """Per-document ``rates``, the resulting ``sample``, and target and expected tokens by domain."""

    rates: DataFrame
    sample: DataFrame
    target: dict[str, float]
    expected: dict[str, float]


def train_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 8000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "domain",
) -> DomainClassifier:
    """Train on the full texts of a uniform sample of at most ``max_examples`` labelled rows.

    ``labels`` maps document ids to domain names. Rows with a null in either column are ignored.
    With no training examples, the classifier has a single domain, ``unknown``.
    """
    labels = labels.select(
        col(quoted(id_column)).cast("long").alias("doc_id"),
        col(quoted(label_column)).cast("string").alias("domain"),
    )
    features_udf = make_text_udf(
        docs.sparkSession,
        lambda x: _matrix_to_list_array(_extract_features(x)),
        "array<float>",
    )
    examples = (
        select_id_and_text(docs, id_column, text_column)
        .join(broadcast(sample_rows(labels.dropna(), max_examples)), "doc_id")
        .select("domain", features_udf("text").alias("features"))
    )
    sample = (
        examples.orderBy(xxhash64("features"), "domain").limit(max_examples).toArrow()
    )
    if not len(sample):
        return DomainClassifier(
            ("unknown",), np.zeros((2**FEATURE_BITS, 1)), np.zeros(1)
        )

    domains, label_indices = np.unique(sample["domain"].to_numpy(), return_inverse=True)
    features = as_matrix(sample["features"].combine_chunks(), 2**FEATURE_BITS)
    mean = features.mean(axis=0)
    scale = np.sqrt(features.var(axis=0).sum()) + np.float32(1e-3)
    inputs = np.column_stack(
        [(features - mean) / scale, np.ones(len(sample), np.float32)]
    )
    one_hot = np.eye(len(domains), dtype=np.float32)[label_indices]

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        return (inputs.T @ (softmax(inputs @ params) - one_hot) + 0.3 * params) / len(
            inputs
        )

    coefficients = minimise(
        compute_gradient,
        np.zeros((inputs.shape[1], len(domains)), np.float32),
        step=1.0,
    )
    weights = coefficients[:-1].astype(float) / scale
    return DomainClassifier(tuple(domains), weights, coefficients[-1] - mean @ weights)


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    *,
    budget: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_passes: int = 30,
    seed: int = 0,
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Mixture:
    """Fit sampling rates that split ``budget`` times the corpus's token count by ``weights``.

    ``rates`` has one row per input row: ``doc_id``, ``row_hash``, ``n_tokens``, ``posteriors`` by
    domain, ``rate`` (0 to ``max_rate``) and ``copies``, the stochastically rounded rate. Gradient
    descent starts from uniform rates and stops once every domain is within ``tolerance`` of its
    target, as a fraction of corpus tokens. Unreachable targets are approximated as closely as the
    bounds and ``max_passes`` allow, and reported with a ``MissedTargetWarning``, which a warnings
    filter can turn into an error.

    ``sample`` repeats each row of ``docs`` ``copies`` times, with all its columns. A rate depends
    only on the text, so it is recomputed map-side to avoid shuffling the text.

    Domains without a weight get a target of 0. Weights of domains unknown to the classifier are
    redistributed; if all are unknown, rates stay uniform. Null and empty texts have no tokens but
    still get a rate. Long texts are not truncated, and null ids pass through. Duplicate rows all
    count and get the same ``copies``. Other columns may have any name. Empty input yields no rows.
    """
    if min([budget, max_rate, *weights.values()]) < 0:
        raise ValueError("weights, budget and max_rate must not be negative")
    spark = docs.sparkSession
    domains = classifier.domains
    classify_udf = make_text_udf(spark, classifier.posteriors, "array<double>")
    with small_arrow_batches(spark):
        classified_df = materialize(
            select_id_and_text(docs, id_column, text_column).select(
                "doc_id",
                row_hash(),
                token_count(spark, col("text"), tokenizer_path).alias("n_tokens"),
                classify_udf("text").alias("posteriors"),
            )
        )
    moments = _sum_over_documents(
        classified_df, _second_moments, len(domains), len(domains)
    )
    n_tokens = max(moments.sum(), 1)
    descent = DescentTrace(budget, max_rate)
    totals = min(budget, max_rate) * moments.sum(axis=0) / n_tokens
    target = np.array([weights.get(domain, 0) for domain in domains], float)
    target = budget * target / target.sum() if target.any() else totals

    # Weight errors by the inverse second moments to keep the problem well conditioned.
    preconditioner = np.linalg.inv(
        moments / n_tokens + _RIDGE / len(domains) * np.eye(len(domains))
    )
    while np.abs(totals - target).max() > tolerance and len(descent.steps) < max_passes:
        gradient = preconditioner @ (totals - target)
        steps = np.outer(STEP_SIZES, gradient)
        evaluate_steps = partial(_compute_trial_totals, descent=descent, steps=steps)
        trial_totals = (
            _sum_over_documents(classified_df, evaluate_steps, len(steps), len(domains))
            / n_tokens
        )
        losses = np.einsum(
            "ij,jk,ik->i", trial_totals - target, preconditioner, trial_totals - target
        )
        if losses.min() > 0.995 * gradient @ (totals - target):
            break
        descent = replace(descent, steps=(*descent.steps, steps[losses.argmin()]))
        totals = trial_totals[losses.argmin()]
    if missed_targets := [
        f"{domain} gets {actual_share:.2%} instead of {target_share:.2%}"
        for domain, actual_share, target_share in zip(domains, totals, target)
        if abs(actual_share - target_share) > tolerance and moments.any()
    ]:
        message = f"of the corpus's tokens, {', '.join(missed_targets)}"
        warnings.warn(message, MissedTargetWarning, stacklevel=2)

    def compute_rates(posteriors: pa.Array) -> pa.Array:
        return pa.array(descent.rates(as_matrix(posteriors, len(domains))))

    rates = classified_df.withColumn(
        "rate", make_arrow_udf(spark, compute_rates, "double")("posteriors")
    )
    posteriors_by_domain = map_from_arrays(
        constant_array(domains, "string"), "posteriors"
    )
    rate_udf = make_text_udf(
        spark, lambda texts: compute_rates(classifier.posteriors(texts)), "double"
    )
    row_struct = struct(*map(quoted, docs.columns)).alias("row")
    sample = (
        select_id_and_text(docs, id_column, text_column, row_struct)
        .select("row", row_hash(), rate_udf("text").alias("rate"))
        .select("row", explode(array_repeat(lit(0), _copies(seed).cast("int"))))
        .select("row.*")
    )
    return Mixture(
        rates.withColumns(
            {"posteriors": posteriors_by_domain, "copies": _copies(seed)}
        ),
        sample,
        dict(zip(domains, (target * moments.sum()).tolist())),
        dict(zip(domains, (totals * moments.sum()).tolist())),
    )


def _copies(seed: int) -> Column:
    """Round ``rate`` stochastically, using a seeded hash so task retries are deterministic."""
    uniform = pmod(xxhash64(lit(seed), "row_hash"), lit(2**40)) / 2**40
    return floor(col("rate") + uniform)


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of the relative frequencies of each text's hashed byte bigrams."""
    data, offsets = space_terminated_bytes(texts)
    bigrams = (
        np.append(np.uint8(SPACE), data)[:-1].astype(np.uint32) << np.uint32(8) | data
    )
    buckets = bigrams * np.uint32(0x9E3779B1) >> np.uint32(32 - FEATURE_BITS)
    row_offsets = np.repeat(np.arange(len(texts)) << FEATURE_BITS, np.diff(offsets))
    counts = np.bincount(row_offsets + buckets, minlength=len(texts) << FEATURE_BITS)
    frequencies = counts.reshape(-1, 2**FEATURE_BITS) / np.diff(offsets)[:, None]
    return np.sqrt(frequencies, dtype=np.float32)


def _second_moments(tokens: np.ndarray, posteriors: np.ndarray) -> np.ndarray:
    return posteriors.T * tokens @ posteriors


def _compute_trial_totals(
    tokens: np.ndarray, posteriors: np.ndarray, descent: DescentTrace, steps: np.ndarray
) -> np.ndarray:
    rates = descent.rates(posteriors)
    trial_rates = np.array([descent.stepped(rates, posteriors, step) for step in steps])
    return trial_rates * tokens @ posteriors


def _sum_over_documents(
    classified_df: DataFrame, aggregate_fn: Callable, n_rows: int, n_domains: int
) -> np.ndarray:
    """Sum the matrices returned by ``aggregate_fn(tokens, posteriors)`` over all documents."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_rows, n_domains))
        for batch in batches:
            total += aggregate_fn(
                batch["n_tokens"].to_numpy(), as_matrix(batch["posteriors"], n_domains)
            )
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    projected_df = classified_df.select("n_tokens", "posteriors")
    sums = (
        map_batches(projected_df, sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    flat_indices, values = (column.to_numpy() for column in sums.toArrow().columns)
    return np.bincount(flat_indices, values, n_rows * n_domains).reshape(
        n_rows, n_domains
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return list_array(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))
