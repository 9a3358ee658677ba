"""Toxicity scoring based on compression distance.

Two Zstandard dictionaries are trained, one on toxic text and one on non-toxic text. Each window of
a document is compressed with both and is flagged as toxic if the toxic dictionary's compression
gain reaches a threshold. The threshold and the mapping from flagged window counts to probabilities
are calibrated on held-out documents.

Most of a toxic document is non-toxic, and in a long window the few bytes saved on an insult are
lost in the noise. Windows are therefore short: one word, or part of a long word. Training windows
are selected with the same comparison. Preliminary dictionaries are trained on all the text in each
fold of the sample, and the final toxic dictionary is trained on the windows flagged by enough
folds. The non-toxic dictionary is trained on the non-toxic windows that are frequent or similar to
the flagged ones.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, row_number, xxhash64

from tablewright.functions.columns import quoted
from tablewright.llm.corpus import select_id_and_text, sample_rows
from tablewright.llm.fitting import minimise, sigmoid
from tablewright.llm.tasks import (
    binary_array,
    blocks,
    make_arrow_udf,
    flat_bytes,
    offsets_of,
    ranges,
    release_memory,
)
from tablewright.llm.words import xxh64_avalanche, split_terms

WINDOW_BYTES = 24
DICTIONARY_BYTES = 1_000_000

# Number of folds. Each trains a preliminary dictionary pair and is held out once for calibration.
PARTS = 8

# Minimum gain for a preliminary dictionary pair to flag a window. Calibration selects the required
# fraction of votes from QUORUMS and the final gain threshold from THRESHOLDS.
DRAFT_THRESHOLD = 0.9
QUORUMS = (0.7, 0.55, 0.45, 0.35)
THRESHOLDS = (0.4, 0.6, 0.75, 0.9, 1.0)

# Appended to every window, because Zstandard stores input uncompressed when the savings are small.
# These bytes never occur in text, so they cost the same with any dictionary.
PADDING = b"\xff" * 32
_FILLER = b"\n" * 16

COMPRESSION_PARAMETERS = {
    "strategy": zstandard.STRATEGY_BTLAZY2,
    # Shorter matches occur by chance in any text.
    "min_match": 6,
    "window_log": 22,
    "hash_log": 19,
    "chain_log": 22,
    "search_log": 6,
}

# Scoring batch size in bytes. Duplicate windows within a batch are compressed only once.
_GROUP_BYTES = 8 * 2**20


@dataclass(frozen=True)
class Windows:
    """Dictionary-encoded windows for a batch of texts.

    For each occurrence, ``entries`` holds its index in ``distinct`` and ``owners`` its text index.
    """

    distinct: pa.Array
    entries: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Windows:
        """Split each lowercased, space-padded word into windows of up to ``WINDOW_BYTES``."""
        windows, counts = zip(*map(_split_into_windows, blocks(texts)))
        encoded = pa.chunked_array(windows).dictionary_encode().combine_chunks()
        text_indices = np.repeat(
            np.arange(len(texts), dtype=np.int32), np.concatenate(counts)
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_indices)


@dataclass(frozen=True)
class Dictionaries:
    """Zstandard dictionaries trained on toxic and non-toxic (``ordinary``) text."""

    toxic: bytes
    ordinary: bytes

    def gains(self, windows: pa.Array) -> np.ndarray:
        """Return the bytes ``toxic`` saves over ``ordinary``, relative to the maximum possible."""
        distance = 1 << max(len(self.toxic), len(self.ordinary), 2**10).bit_length()
        lengths = pc.binary_length(windows).to_numpy()
        max_sizes, min_sizes = _compressed_size_bounds(distance)[:, lengths]
        toxic_sizes = _compressed_sizes(windows, self.toxic, distance)
        matched = np.flatnonzero(toxic_sizes < max_sizes)
        gains = np.zeros(len(windows))
        base_sizes = _compressed_sizes(windows.take(matched), self.ordinary, distance)
        savings = base_sizes - toxic_sizes[matched]
        max_savings = base_sizes - min_sizes[matched]
        gains[matched] = np.maximum(savings, 0) / np.maximum(max_savings, 1)
        return gains


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries, the per-window gain threshold and the calibration weights."""

    dictionaries: Dictionaries
    threshold: float
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        batches = blocks(texts.fill_null(""), _GROUP_BYTES)
        return pa.array(np.concatenate([self._of_group(batch) for batch in batches]))

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a column expression for the probability that ``text`` is toxic."""
        broadcast = spark.sparkContext.broadcast(self)
        return make_arrow_udf(
            spark, lambda x: broadcast.value.probabilities(x), "double"
        )(text)

    def _of_group(self, texts: pa.Array) -> np.ndarray:
        windows = Windows.of(texts)
        is_flagged = self.dictionaries.gains(windows.distinct) >= self.threshold
        hits = np.bincount(
            windows.owners[is_flagged[windows.entries]], minlength=len(texts)
        )
        n_windows = np.bincount(windows.owners, minlength=len(texts))
        return sigmoid(_build_calibration_features(hits, n_windows) @ self.weights) * (
            n_windows > 0
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 4000,
    max_bytes: int = 2**24,
    max_example_share: float = 1 / 8,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train on a uniform sample of at most ``max_examples`` texts and ``max_bytes`` per class.

    ``labels`` contains the id and a boolean or 0/1 label. Rows with a null id or label, and labels
    with no matching document, are ignored. To keep one document from dominating the sample, each id
    contributes one text, and texts larger than ``max_example_share`` of ``max_bytes`` are skipped.
    If there are no toxic examples, all scores are close to 0.
    """
    texts, is_toxic, weights = _sample_training_examples(
        select_id_and_text(docs, id_column, text_column),
        labels.select(
            col(quoted(id_column)).cast("long").alias("doc_id"),
            col(quoted(label_column)).cast("boolean").alias("toxic"),
        ).dropna(),
        max_examples,
        max_bytes,
        max_example_share,
    )
    unique_idx = _deduplicate_by_minhash(texts)
    if not is_toxic[unique_idx].any():
        return ToxicityModel(Dictionaries(b"", b""), 1, np.array([-20.0, 0, 0]))
    model = _fit_calibrated_model(
        Windows.of(texts.take(unique_idx)), is_toxic[unique_idx], weights[unique_idx]
    )
    del texts
    release_memory()
    return model


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for each row, without a shuffle.

    Null texts and texts without words score 0. Long texts are not truncated. Rows are scored
    independently, so null ids and duplicate rows are preserved. Other columns are not read, and
    empty input produces an empty result.
    """
    score = model.score(docs.sparkSession, "text").alias("score")
    return select_id_and_text(docs, id_column, text_column).select("doc_id", score)


def train_dictionary(windows: pa.Array) -> bytes:
    """Train a Zstandard dictionary on any number of ``windows``."""
    text = flat_bytes(windows)[0].tobytes()
    samples = [text[start : start + 2**14] for start in range(0, len(text), 2**14)]
    # The trainer requires several samples, even for very small inputs.
    samples += [_FILLER] * 8
    options = {"k": 1024, "d": 8, "steps": 1, "split_point": 1.0, "level": 1}
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples, **options).as_bytes()


def _split_into_windows(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = split_terms(texts)
    padded = pc.binary_join_element_wise(
        b" ", binary_array(words.data, words.starts), b""
    )
    data, offsets = flat_bytes(padded)
    n_windows = -(-np.diff(offsets) // WINDOW_BYTES)
    starts = np.repeat(offsets[:-1], n_windows) + WINDOW_BYTES * ranges(0, n_windows)
    windows = binary_array(data, np.append(starts, len(data)))
    return windows, np.diff(offsets_of(n_windows)[words.first])


def _make_compressor(
    dictionary_bytes: bytes, distance: int
) -> Callable[[bytes], bytes]:
    # A match must cost the same in both dictionaries, so load them as raw content, ignoring their
    # entropy tables, and pad them to a distance at which all match offsets take the same number of
    # bits.
    content = dictionary_bytes + _FILLER[:1] * (distance - 3)
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    parameters = zstandard.ZstdCompressionParameters(**COMPRESSION_PARAMETERS)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress


def _compressed_sizes(
    windows: pa.Array, dictionary: bytes, distance: int
) -> np.ndarray:
    padded = blocks(pc.binary_join_element_wise(windows, PADDING, b""))
    inputs = (
        window for block in padded for window in block.to_numpy(zero_copy_only=False)
    )
    return np.fromiter(
        map(len, map(_make_compressor(dictionary, distance), inputs)), int, len(windows)
    )


@lru_cache
def _compressed_size_bounds(distance: int) -> np.ndarray:
    """Return the no-match and full-match compressed sizes for each window length."""
    longest = bytes(range(65, 65 + WINDOW_BYTES))
    windows = pa.array([longest[:length] for length in range(WINDOW_BYTES + 1)])
    return np.array(
        [
            _compressed_sizes(windows, content, distance)
            for content in (b"", _FILLER + longest)
        ]
    )


def _sample_training_examples(
    texts: DataFrame,
    labels: DataFrame,
    max_examples: int,
    max_bytes: int,
    max_example_share: float,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return sampled texts, labels and sample weights (the inverse sampling rate per class)."""
    toxic, nontoxic = (
        sample_rows(labels.where(c), max_examples) for c in ("toxic", "NOT toxic")
    )
    # The rank filter prunes rows with duplicate ids before the shuffle.
    dedup_window = Window.partitionBy("doc_id", "toxic").orderBy(xxhash64("text"))
    examples = (
        texts.join(F.broadcast(toxic.union(nontoxic).distinct()), "doc_id")
        .where(octet_length("text") <= max_example_share * max_bytes)
        .withColumn("rank", row_number().over(dedup_window))
        .where("rank = 1")
    )
    class_window = Window.partitionBy("toxic").orderBy(xxhash64("doc_id", "text"))
    sample = (
        examples.withColumn("bytes", F.sum(octet_length("text") + 1).over(class_window))
        .where(col("bytes") <= max_bytes)
        .toArrow()
        .sort_by([("toxic", "ascending"), ("bytes", "ascending")])
    )
    is_toxic = sample["toxic"].to_numpy().astype(bool)
    weights = np.zeros(len(sample))
    for label, n_labelled in labels.groupBy("toxic").count().collect():
        weights[is_toxic == label] = n_labelled / max(np.sum(is_toxic == label), 1)
    return sample["text"].combine_chunks(), is_toxic, weights


def _deduplicate_by_minhash(texts: pa.Array) -> np.ndarray:
    """Return the index of the first text for each MinHash of word trigrams.

    Near-duplicates across folds would otherwise inflate the votes for every window they share.
    """
    word_blocks = map(split_terms, blocks(texts))
    hashed = (
        text
        for words in word_blocks
        for text in np.split(words.hashes(), words.first[1:])[:-1]
    )
    representatives = {}
    for i, hashes in enumerate(hashed):
        shingles = (
            xxh64_avalanche(xxh64_avalanche(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
        )
        representatives.setdefault(
            shingles.min() if len(shingles) else hashes.tobytes(), i
        )
    return np.array(list(representatives.values()), np.int64)


def _fit_calibrated_model(
    windows: Windows, is_toxic: np.ndarray, weights: np.ndarray
) -> ToxicityModel:
    """Select the dictionaries, gain threshold and logistic weights by out-of-fold loss."""
    text_folds = (np.arange(len(is_toxic)) % PARTS).astype(np.int8)
    folds = text_folds[windows.owners]
    window_labels = is_toxic[windows.owners]
    # Mask of the distinct windows present in each class and fold.
    present = np.zeros((2, PARTS, len(windows.distinct)), bool)
    present[window_labels.astype(np.int8), folds, windows.entries] = True
    in_nontoxic_fold, in_toxic_fold = present

    def train_on(mask: np.ndarray) -> bytes:
        return train_dictionary(windows.distinct.filter(mask))

    # A window that occurs in only one fold cannot reach any quorum.
    votes = np.zeros(present.shape[1:], bool)
    eligible = in_toxic_fold.sum(axis=0) > 1
    for vote, toxic, nontoxic in zip(votes, in_toxic_fold, in_nontoxic_fold):
        preliminary = Dictionaries(train_on(toxic), train_on(nontoxic))
        vote[eligible] = (
            preliminary.gains(windows.distinct.filter(eligible)) >= DRAFT_THRESHOLD
        )

    # Only these candidate windows can have a positive gain, whichever quorum is selected.
    superset_dictionary = train_on(votes.sum(axis=0) >= min(QUORUMS) * (PARTS - 1))
    candidates = Dictionaries(superset_dictionary, b"").gains(windows.distinct) > 0

    def train_per_quorum(train_folds: np.ndarray) -> list[Dictionaries]:
        support = votes[train_folds].mean(axis=0)
        toxic = in_toxic_fold[train_folds].any(axis=0)
        freq = in_nontoxic_fold[train_folds].mean(axis=0)
        nontoxic = train_on(
            ((freq > 0.5) | (candidates & (freq > 0))) & (support < min(QUORUMS))
        )
        return [
            Dictionaries(train_on(toxic & (support >= quorum)), nontoxic)
            for quorum in QUORUMS
        ]

    hits = np.zeros((len(QUORUMS), len(THRESHOLDS), len(is_toxic)))
    for fold in np.unique(text_folds):
        held_out = present[:, fold].any(axis=0) & candidates
        gains = np.zeros(len(candidates))
        window_idx = windows.entries[folds == fold]
        text_idx = windows.owners[folds == fold]
        for rows, dictionaries in zip(hits, train_per_quorum(np.arange(PARTS) != fold)):
            gains[held_out] = dictionaries.gains(windows.distinct.filter(held_out))
            for row, threshold in zip(rows, THRESHOLDS):
                row += np.bincount(
                    text_idx[gains[window_idx] >= threshold], minlength=len(row)
                )

    n_windows = np.bincount(windows.owners, minlength=len(is_toxic))
    fits = [
        [
            _fit(_build_calibration_features(row, n_windows), is_toxic, weights)
            for row in rows
        ]
        for rows in hits
    ]
    losses = np.array([[loss for loss, _ in row] for row in fits])
    near_optimal = losses <= 1.02 * losses.min() + 1 / len(is_toxic)
    strictest_idx = near_optimal.any(axis=1).argmax()
    # The median near-optimal threshold has the most margin against false positives and negatives.
    threshold_indices = np.flatnonzero(near_optimal[strictest_idx])
    median_idx = threshold_indices[(len(threshold_indices) - 1) // 2]
    dictionaries = train_per_quorum(np.ones(PARTS, bool))[strictest_idx]
    return ToxicityModel(
        dictionaries, THRESHOLDS[median_idx], fits[strictest_idx][median_idx][1]
    )


def _build_calibration_features(hits: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
    """Build the intercept, flagged window count and flagged window rate features."""
    hit_rate = np.tanh(50 * hits / (n_windows + 32))
    return np.column_stack([np.ones(len(hits)), np.tanh(hits / 4), 2 * hit_rate])


def _fit(
    features: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a weighted logistic regression and return its loss and coefficients."""
    norm_weights = weights / weights.sum()
    penalty = 0.02 / len(weights)

    def gradient(params: np.ndarray) -> np.ndarray:
        return (
            norm_weights * (sigmoid(features @ params) - is_toxic)
        ) @ features + penalty * params

    coefs = minimise(gradient, np.zeros(3), step=4 / (norm_weights @ features**2).sum())
    return (
        norm_weights @ np.logaddexp(0, np.where(is_toxic, -1, 1) * (features @ coefs)),
        coefs,
    )
