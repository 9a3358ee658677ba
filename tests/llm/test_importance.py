import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import isnotnull

from tablewright.llm import jobs
from tablewright.llm.corpus import filter_by_decisions
from tablewright.llm.importance import HashedNgrams, fit_importance_model, resample
from tablewright.llm.prefix_crc import PrefixCrcs, span_crcs
from tests.event_log import recorded_stages
from tests.llm.support import (
    make_corpus,
    make_large_text,
    make_edge_case_rows,
    random_text,
)
from tests.support import assert_rows, query_duckdb

OUTPUT_COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def reference_importance_scores(
    rows, target_texts, percent, min_words, seed, max_ngram=2, n_buckets=10_000
):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text):
        words = tokenize(text)
        ngrams = (
            words[i : i + n]
            for n in range(1, max_ngram + 1)
            for i in range(len(words) - n + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % n_buckets for ngram in ngrams]

    features = [hash_ngrams(text) for _, text in rows]
    source_counts = Counter(bucket for buckets in features for bucket in buckets)
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    source_total = source_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    scored, eligible = [], []
    for (doc_id, text), buckets in zip(rows, features):
        weight = sum(map(log_ratios.get, buckets)) // max(len(buckets), 1)
        digest = hashlib.sha256(
            f"{seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        scored.append([doc_id, len(buckets), weight, weight + gumbel_noise, None])
        eligible += scored[-1:] * (len(tokenize(text)) >= min_words)
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return scored


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 4096, 600_000])
def test_span_crcs_from_prefix_crcs_match_zlib(size):
    rng = np.random.default_rng(size)
    data = rng.integers(0, 256, size, np.uint8)
    starts, ends = np.sort(
        [[0, *rng.integers(0, size + 1, 300)] for _ in range(2)], axis=0
    )
    ends[0] = size
    prefix_crcs = PrefixCrcs(data)
    actual = span_crcs(prefix_crcs.at(starts), prefix_crcs.at(ends), ends - starts)
    assert actual.tolist() == [
        zlib.crc32(data[start:end]) for start, end in zip(starts, ends)
    ]


@pytest.mark.parametrize(
    "percent, min_words, longest", [(29, 20, 2), (100, 0, 4), (0, 1, 1)]
)
def test_resample_matches_reference_on_edge_cases(
    spark, spread, percent, min_words, longest
):
    rng = random.Random(1)
    rows = [
        (i, random_text(rng, rng.randrange(40), "abcAB9_-É’")) for i in range(150)
    ] + make_edge_case_rows()
    target_texts = [random_text(rng, 50, "abc") for _ in range(9)] + [None, ""]
    docs = make_corpus(spark, rows)
    model = fit_importance_model(
        docs, make_corpus(spark, enumerate(target_texts)), HashedNgrams(longest, 97)
    )
    resampled = resample(docs, model, percent / 100, min_words=min_words, seed=5)
    assert_rows(
        resampled.select(OUTPUT_COLUMNS),
        reference_importance_scores(
            rows, target_texts, percent, min_words, 5, longest, 97
        ),
    )


def test_job_matches_reference(spark, databases):
    data_dir = databases["sf0.01"]
    docs = query_duckdb(data_dir, "SELECT doc_id, text FROM documents").to_pydict()
    target_texts = query_duckdb(data_dir, "SELECT text FROM benchmark")[
        "text"
    ].to_pylist()
    expected = reference_importance_scores(
        list(zip(*docs.values())), target_texts, 25, 20, 7
    )
    assert_rows(jobs.benchmark_like_documents(spark, data_dir), expected)


def test_sampled_documents_mostly_resemble_the_target(spark):
    rng = random.Random(2)
    docs = make_corpus(
        spark, [(i, random_text(rng, 60, "xyz" if i % 4 else "ab")) for i in range(400)]
    )
    target_docs = make_corpus(
        spark, [(i, random_text(rng, 2000, "ab")) for i in range(30)]
    )
    resampled = resample(docs, fit_importance_model(docs, target_docs), 0.1)
    texts = [
        row.text
        for row in filter_by_decisions(docs, resampled, isnotnull("rank")).collect()
    ]
    assert len(texts) == 40 and sum("a" in text for text in texts) >= 36


def test_handles_empty_corpus_empty_target_and_large_text(spark):
    empty_docs = make_corpus(spark, [])
    large_docs = make_corpus(spark, [(1, make_large_text())])
    model = fit_importance_model(empty_docs, empty_docs)
    assert not model.gains.any() and resample(empty_docs, model, 0.5).isEmpty()
    (row,) = resample(large_docs, model, 1).collect()
    assert (row.n_features, row.rank) == (2 * len(make_large_text().split()) - 1, 1)


def test_ranking_duplicate_rows_avoids_task_skew(spark, spread, tmp_path):
    docs = make_corpus(spark, [(1, "one and the same")] * 3000)
    model = fit_importance_model(docs, docs)
    with recorded_stages(spark, tmp_path) as stages:
        ranks = resample(docs, model, 1).select("rank").toArrow()
    assert_rows(ranks, [(rank,) for rank in range(1, 3001)])
    assert max(n_rows for stage in stages for n_rows in stage.shuffled) < 750
