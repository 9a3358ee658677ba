"""I-Match fingerprints: hashes of a document's mid-IDF terms.

Very common terms are uninformative, and very rare ones tend to be typos. The terms in between form
the *lexicon*, and a signature is the hash of a document's sorted, distinct lexicon terms
(Chowdhury et al., 2002). Since one changed term changes the signature, more signatures are computed
over random subsets of the lexicon (Kołcz et al., 2004). The subsets here are progressively sparser,
so the fraction of matching signatures falls gradually as two texts diverge.

The lexicon can be of any size. Document terms are matched against it with a map-side join if it is
small enough to broadcast, and with a shuffle join otherwise. Both give the same result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    first,
    lit,
    log,
    lower,
    lpad,
    spark_partition_id,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tablewright.functions.columns import Names, as_names, quoted
from tablewright.llm.corpus import (
    select_id_and_text,
    eager_shuffle_cleanup,
    text_or_empty,
)
from tablewright.llm.tasks import (
    blocks,
    make_arrow_udf,
    list_array,
    map_batches,
    offsets_of,
    run_bounds,
    make_text_udf,
)
from tablewright.llm.words import xxh64_avalanche, split_terms
from tablewright.operators.joins import lookup
from tablewright.sources.scratch import materialize_with_metrics

# Lexicons with up to this many terms are broadcast; larger ones use a shuffle join.
MAX_BROADCAST_TERMS = 8_000_000

# Fraction of the lexicon in each random subset. The full-lexicon signature always comes first.
SUBSET_FRACTIONS = tuple(np.geomspace(1 / 2, 1 / 1024, 31))

# A term id is the low bits of its hash; while sorting, the high bits hold the text's index.
_TERM_BITS = np.uint64(51)
_TERM_MASK = np.uint64(2**51 - 1)


@dataclass(frozen=True)
class Lexicon:
    """A materialized table of ``term`` hashes and its row count."""

    terms: DataFrame
    size: int


def build_lexicon(
    docs: DataFrame,
    *,
    min_idf: float = math.log(5),
    max_idf: float = math.log(10_000),
    text_column: str = "text",
) -> Lexicon:
    """Build a lexicon of the terms whose IDF is between ``min_idf`` and ``max_idf``.

    IDF is ``ln(rows / rows with the term)``. Document frequencies are exact and cover all rows,
    including duplicates and nulls. Regardless of corpus size, the lexicon size is at most
    ``exp(max_idf)`` times the mean number of distinct terms per text. Empty input gives an empty
    lexicon.
    """
    n_rows = docs.count()
    counts = map_batches(
        docs.select(text_or_empty(text_column)), _count_terms, "term long, n int"
    )
    frequencies = counts.groupBy("term").agg(F.sum("n").alias("n"))
    idf = log(n_rows / col("n"))
    terms = frequencies.where(idf.between(min_idf - 1e-12, max_idf + 1e-12)).select(
        "term"
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        terms, metrics = materialize_with_metrics(terms, terms=count("*"))
    return Lexicon(terms, metrics["terms"])


def fingerprint_documents(
    docs: DataFrame,
    lexicon: Lexicon,
    *,
    subset_fractions: Sequence[float] = SUBSET_FRACTIONS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, an array of 64-bit signatures, for each row.

    A signature is 0 if the text has no terms in its subset. If a text has no lexicon terms, its
    first signature hashes all its terms instead, so that such texts do not all match. Null and
    empty texts get all zeros, and long texts are not truncated. Null ids and duplicate rows pass
    through, other columns are not read, and empty input gives an empty result.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    return fingerprint_columns(texts, "text", lexicon, subset_fractions).toDF(
        "doc_id", "fingerprint"
    )


def fingerprint_columns(
    df: DataFrame,
    columns: Names,
    lexicon: Lexicon,
    subset_fractions: Sequence[float] = SUBSET_FRACTIONS,
) -> DataFrame:
    """Replace the texts in ``columns`` with fingerprints. The texts may come from any corpus."""
    spark, columns = df.sparkSession, as_names(columns)
    if lexicon.size > MAX_BROADCAST_TERMS:
        return _fingerprint_with_shuffle_join(
            df, columns, lexicon.terms, subset_fractions
        )
    broadcast_terms = spark.sparkContext.broadcast(
        np.sort(lexicon.terms.toArrow()[0]).view(np.uint64)
    )

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        terms, offsets = _terms_by_text(texts)
        positions = np.searchsorted(broadcast_terms.value, terms)
        matched = np.flatnonzero(positions < len(broadcast_terms.value))
        matched = matched[broadcast_terms.value[positions[matched]] == terms[matched]]
        fallback_hashes = _hash_term_groups(terms, offsets)
        return _compute_signatures(
            terms[matched],
            np.searchsorted(matched, offsets),
            fallback_hashes,
            subset_fractions,
        )

    fingerprint_udf = make_text_udf(spark, compute_fingerprints, "array<long>")
    return df.withColumns({name: fingerprint_udf(quoted(name)) for name in columns})


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures, skipping pairs of zeros; 1 if all are zero."""
    compared = zip_with(left, right, lambda a, b: when((a != 0) | (b != 0), a == b))
    n_equal = F.size(F.filter(compared, lambda x: x))
    n_compared = F.size(array_compact(compared))
    return coalesce(try_divide(n_equal, n_compared), lit(1.0))


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a string with 16 hex digits per signature."""
    return lower(
        concat_ws("", transform(fingerprint, lambda x: lpad(F.hex(x), 16, "0")))
    )


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, term) pairs as two parallel arrays."""
    words = split_terms(texts)
    pairs = (
        words.text_numbers().astype(np.uint64) << _TERM_BITS
        | words.hashes() & _TERM_MASK
    )
    pairs.sort()
    pairs = pairs[run_bounds(pairs)[:-1]]
    return (pairs >> _TERM_BITS).astype(np.int64), pairs & _TERM_MASK


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        postings = np.concatenate(
            [_distinct_terms(block)[1] for block in blocks(batch[0])]
        )
        terms, counts = np.unique(postings, return_counts=True)
        yield pa.record_batch(
            {"term": terms.astype(np.int64), "n": counts.astype(np.int32)}
        )


def _terms_by_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct terms, and the per-text offsets."""
    text_indices, terms = _distinct_terms(texts)
    return terms, np.searchsorted(text_indices, np.arange(len(texts) + 1))


def _fingerprint_with_shuffle_join(
    df: DataFrame, columns: Sequence[str], lexicon: DataFrame, shares: Sequence[float]
) -> DataFrame:
    def extract_terms(texts: pa.Array) -> pa.Array:
        terms, offsets = _terms_by_text(texts)
        fields = [
            list_array(terms.view(np.int64), offsets),
            _hash_term_groups(terms, offsets),
        ]
        return pa.StructArray.from_arrays(fields, ["terms", "whole"])

    def fingerprint_term_lists(term_lists: pa.Array, whole: pa.Array) -> pa.Array:
        terms = term_lists.flatten().to_numpy().view(np.uint64)
        sizes = term_lists.value_lengths().to_numpy()
        return _compute_signatures(terms, offsets_of(sizes), whole.to_numpy(), shares)

    extract_terms_udf = make_text_udf(
        df.sparkSession, extract_terms, "terms array<long>, whole long"
    )
    fingerprint_udf = make_arrow_udf(
        df.sparkSession, fingerprint_term_lists, "array<long>"
    )
    tokenized = df.select(
        xxhash64(to_json(struct("*"))).alias("row"),
        # Collapse duplicates only within a partition, so no single task has to re-expand them all.
        spark_partition_id().alias("task"),
        struct(*(quoted(name) for name in df.columns if name not in columns)).alias(
            "others"
        ),
        array(*(extract_terms_udf(quoted(name)) for name in columns)).alias("texts"),
    )
    postings = (
        tokenized.selectExpr(
            "*", "struct(others, texts.whole) AS head", "posexplode(texts.terms)"
        )
        .selectExpr(
            "row", "task", "head", "pos AS text", "posexplode_outer(col) AS (at, term)"
        )
        .withColumn("head", expr("if(text > 0 OR at > 0, NULL, head)"))
    )
    matched_term_exprs = (
        f"sort_array(collect_set(if(text = {i}, known, NULL)))"
        for i in range(len(columns))
    )
    aggregated = (
        lookup(postings, lexicon.selectExpr("term", "term AS known"), "term")
        .groupBy("row", "task")
        .agg(
            array(*map(expr, matched_term_exprs)).alias("terms"),
            first("head", ignorenulls=True).alias("head"),
            count("head").alias("copies"),
        )
    )
    terms = col("terms")
    fallback_hashes = col("head.whole")
    fingerprints = (
        fingerprint_udf(terms[i], fallback_hashes[i]).alias(name)
        for i, name in enumerate(columns)
    )
    exploded = aggregated.withColumn("copies", expr("explode(sequence(1, copies))"))
    return exploded.select("head.others.*", *fingerprints).select(
        *map(quoted, df.columns)
    )


def _compute_signatures(
    terms: np.ndarray, offsets: np.ndarray, whole: np.ndarray, shares: Sequence[float]
) -> pa.Array:
    """Compute fingerprints from lexicon ``terms``. Texts with none fall back to ``whole``."""
    signatures = [
        np.where(np.diff(offsets) > 0, _hash_term_groups(terms, offsets), whole)
    ]
    unique_terms, inverse = np.unique(terms, return_inverse=True)
    for subset_id, fraction in enumerate(shares, 1):
        hashes = xxh64_avalanche(unique_terms | np.uint64(subset_id) << _TERM_BITS)
        selected = np.flatnonzero((hashes < fraction * 2.0**64)[inverse])
        signatures.append(
            _hash_term_groups(terms[selected], np.searchsorted(selected, offsets))
        )
    return list_array(
        np.column_stack(signatures).ravel(), len(signatures) * np.arange(len(offsets))
    )


def _hash_term_groups(terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the XXH64 of the terms between consecutive ``offsets``, or 0 for empty groups."""
    data = terms.astype("<u8").tobytes()
    spans = pairwise((8 * offsets).tolist())
    hashes = [
        xxhash.xxh64_intdigest(data[start:end]) if start < end else 0
        for start, end in spans
    ]
    return np.array(hashes, np.uint64).view(np.int64)
