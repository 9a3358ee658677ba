"""Importance resampling to select documents that resemble a target corpus.

Both corpora are modelled as bags of hashed word n-grams. A document's weight is the mean log ratio
of the two models over its n-grams. Taking the top weights after adding Gumbel noise gives a sample
without replacement (Xie et al., "Data selection for language models via importance resampling",
2023). Logarithms are stored as integer thousandths, so results do not depend on summation order.

N-grams are never built as strings. Separators are normalised to single spaces, one pass computes
the prefix CRCs, and each n-gram's CRC is derived from those at its endpoints. No text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    conv,
    desc,
    floor,
    log,
    monotonically_increasing_id,
    when,
)

from tablewright.llm.corpus import (
    select_id_and_text,
    id_digest,
    row_hash,
    text_or_empty,
)
from tablewright.llm.prefix_crc import PrefixCrcs, span_crcs
from tablewright.llm.tasks import blocks, map_batches, offsets_of, ranges, make_text_udf
from tablewright.llm.words import SPACE, split_words
from tablewright.operators.ordering import number_rows
from tablewright.session import run_in_parallel
from tablewright.sources.scratch import materialize

# Words consist of digits, lowercased letters and any non-ASCII bytes.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else SPACE for b in range(256)
).lower()

_LOG_WEIGHT_SCALE = 1000
_WEIGHTS_SCHEMA = "struct<n_words: long, n_features: long, weight: long>"


@dataclass(frozen=True)
class HashedNgrams:
    """Space-joined n-grams of 1 to ``max_words`` words, hashed into buckets with CRC-32."""

    max_words: int = 2
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 1 <= self.n_buckets < 2**32:
            raise ValueError(
                "max_words must be positive, and n_buckets from 1 to 2**32 - 1"
            )

    def buckets(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the bucket ids in order and the n-gram count per text."""
        words = split_words(texts, _NORMALIZATION_TABLE)
        prefix_crcs = PrefixCrcs(words.data)
        starts = words.starts[:-1]
        ends = words.starts[1:] - 1
        start_crcs = prefix_crcs.at(starts)
        end_crcs = prefix_crcs.at(ends)
        for last_offset in range(self.max_words):
            ngram_counts = np.maximum(words.counts - last_offset, 0)
            first = ranges(words.first[:-1], ngram_counts)
            last = first + last_offset
            crcs = span_crcs(
                start_crcs[first], end_crcs[last], ends[last] - starts[first]
            )
            yield crcs % np.uint32(self.n_buckets), ngram_counts

    def count(self, docs: DataFrame, text_column: str = "text") -> np.ndarray:
        """Count the n-grams per bucket across ``docs``, pre-aggregating within each partition."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.n_buckets, np.int64)
            for block in (block for batch in batches for block in blocks(batch[0])):
                for buckets, _ in self.buckets(block):
                    np.add.at(counts, buckets, 1)
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        partial_counts = map_batches(
            docs.select(text_or_empty(text_column)),
            count_partition,
            "bucket long, n long",
        )
        totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(self.n_buckets, np.int64)
        counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
        return counts


@dataclass(frozen=True)
class ImportanceModel:
    """Target-to-source log-likelihood ratios for each bucket of ``features``, scaled by 1000."""

    features: HashedNgrams
    gains: np.ndarray

    def weigh(self, texts: pa.Array) -> pa.Array:
        """Return ``n_words``, ``n_features`` and ``weight`` (floored mean log ratio) per text."""
        totals = np.zeros(len(texts), np.int64)
        ngram_counts = []
        for buckets, counts in self.features.buckets(texts):
            totals += np.diff(offsets_of(self.gains[buckets])[offsets_of(counts)])
            ngram_counts.append(counts)
        n_features = np.sum(ngram_counts, axis=0)
        columns = [ngram_counts[0], n_features, totals // np.maximum(n_features, 1)]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_features", "weight"])


def fit_importance_model(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgrams = HashedNgrams(),
    *,
    text_column: str = "text",
) -> ImportanceModel:
    """Fit a model by comparing the n-gram distributions of ``target`` and ``docs``.

    Bucket counts use add-one smoothing, so an empty table gives the uniform distribution.
    Null texts have no n-grams, and duplicate rows are all counted.
    """
    source_counts, target_counts = run_in_parallel(
        docs.sparkSession,
        lambda texts: features.count(texts, text_column) + 1,
        [docs, target],
    )
    ratios = (
        target_counts
        * float(source_counts.sum())
        / (source_counts * float(target_counts.sum()))
    )
    log_ratios = [math.floor(_LOG_WEIGHT_SCALE * math.log(ratio)) for ratio in ratios]
    return ImportanceModel(features, np.array(log_ratios, np.int64))


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    fraction: float,
    *,
    min_words: int = 0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sample ``fraction`` of the documents with at least ``min_words`` words, rounded down.

    Returns ``doc_id``, ``row_hash``, ``n_words``, ``n_features``, ``weight``, ``score`` (the weight
    plus noise derived from ``seed`` and the id) and ``rank`` for each row. Sampled rows are ranked
    from 1 by descending score, then ascending id; other rows have a null rank. Use
    ``corpus.filter_by_decisions`` to fetch the sampled documents.

    Null and empty texts have no features and a weight of 0, and long texts are not truncated. A
    null id is hashed as an empty string and sorts last in ties. Duplicate rows are ranked
    separately, other columns are not read, and empty input gives an empty result.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie from 0 to 1")
    weight_udf = make_text_udf(docs.sparkSession, model.weigh, _WEIGHTS_SCHEMA)
    scored = materialize(
        select_id_and_text(docs, id_column, text_column)
        .select("doc_id", row_hash(), weight_udf("text").alias("weighed"))
        .select("doc_id", "row_hash", "weighed.*")
        .withColumn("score", col("weight") + _gumbel_noise(seed))
        # A unique tiebreaker lets the sort spread even identical rows across partitions.
        .withColumn("row", monotonically_increasing_id())
    )
    is_eligible = col("n_words") >= min_words
    sample_size, min_score = _find_score_cutoff(
        scored.where(is_eligible), Fraction(str(fraction))
    )

    is_candidate = is_eligible & (col("score") >= min_score)
    order = [desc("score"), asc_nulls_last("doc_id"), "row_hash", "row"]
    ranked = number_rows(scored.where(is_candidate), order, "rank")
    sampled = ranked.withColumn("rank", when(col("rank") <= sample_size, col("rank")))
    return sampled.unionByName(
        scored.where(~is_candidate), allowMissingColumns=True
    ).drop("row")


def _gumbel_noise(seed: int) -> Column:
    hash_value = conv(id_digest(seed, "doc_id").substr(1, 8), 16, 10).cast("double")
    return floor(-_LOG_WEIGHT_SCALE * log(-log((hash_value + 0.5) / 2.0**32)))


def _find_score_cutoff(eligible: DataFrame, fraction: Fraction) -> tuple[int, int]:
    """Return the sample size and the lowest sampled score, so rows below it can skip the sort.

    Scores are logarithms in thousandths, so there are under 150,000 distinct values at any scale.
    """
    histogram = (
        eligible.groupBy("score").count().toArrow().sort_by([("score", "descending")])
    )
    if not len(histogram):
        return 0, 0
    cumulative_counts = np.cumsum(histogram["count"].to_numpy())
    sample_size = math.floor(fraction * int(cumulative_counts[-1]))
    return (
        sample_size,
        histogram["score"][np.searchsorted(cumulative_counts, sample_size)].as_py(),
    )
