import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import avg, left, lit

from tablewright.llm import fingerprints
from tablewright.llm.fingerprints import (
    fingerprint_to_hex,
    build_lexicon,
    fingerprint_columns,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.support import (
    make_corpus,
    make_large_text,
    make_edge_case_rows,
    random_text,
)
from tests.support import assert_rows, make_df

IDF_BOUNDS = {"min_idf": math.log(3), "max_idf": math.log(60)}


def hash_terms(text):
    lowered = "".join(character.lower()[0] for character in text or "")
    words = re.findall(r"[^\x00-/:-@\[-`{-~]+", lowered)
    return {xxhash.xxh64_intdigest(word.encode()) % 2**51 for word in words}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    return [
        (doc_id, random_text(rng, 200)) for doc_id in range(150)
    ] + make_edge_case_rows()


@pytest.fixture(scope="module")
def lexicon(spark, rows):
    return build_lexicon(make_corpus(spark, rows), **IDF_BOUNDS)


def test_lexicon_contains_exactly_the_terms_within_idf_bounds(rows, lexicon):
    doc_frequencies = Counter(term for _, text in rows for term in hash_terms(text))
    expected_terms = [
        term for term, n in doc_frequencies.items() if 3 <= len(rows) / n <= 60
    ]
    assert 0 < len(expected_terms) < len(doc_frequencies)
    assert_rows(lexicon.terms, zip(expected_terms))


def is_in_subset(term, subset_id):
    hash_value = term | subset_id << 51
    for shift, factor in [(33, 0xC2B2AE3D27D4EB4F), (29, 0x165667B19E3779F9), (32, 1)]:
        hash_value = (hash_value ^ hash_value >> shift) * factor % 2**64
    return hash_value / 2**64 < 2 ** (-1 - 9 * (subset_id - 1) / 30)


def reference_fingerprint(text, lexicon):
    known_terms = hash_terms(text) & lexicon
    subsets = [
        {term for term in known_terms if is_in_subset(term, i)} for i in range(1, 32)
    ]
    serialized = (
        np.array(sorted(terms), "<u8").tobytes()
        for terms in [known_terms or hash_terms(text), *subsets]
    )
    return "".join(
        xxhash.xxh64_hexdigest(terms) if terms else "0" * 16 for terms in serialized
    )


def test_every_signature_hashes_the_sorted_terms_of_its_subset(spark, rows, lexicon):
    rows, terms = [*rows, (-5, make_large_text())], {
        row.term for row in lexicon.terms.collect()
    }
    fingerprints_df = fingerprint_documents(make_corpus(spark, rows), lexicon)
    expected = [(doc_id, reference_fingerprint(text, terms)) for doc_id, text in rows]
    assert_rows(
        fingerprints_df.withColumn("fingerprint", fingerprint_to_hex("fingerprint")),
        expected,
    )


def test_similarity_ignores_noise_and_decreases_as_words_are_replaced(
    spark, rows, lexicon
):
    pairs = [("empty", None, " ")]
    for (_, text), (_, other_text) in zip(rows[:100], rows[1:]):
        words = text.split()
        pairs.append(("noise", text, ", ".join(reversed(words)).upper() + " a typoxq"))
        pairs += [
            (str(n), text, " ".join(other_text.split()[:n] + words[n:]))
            for n in (4, 50, 200)
        ]
    pairs_df = make_df(spark, "edit string, a string, b string", pairs)
    fingerprints_df = fingerprint_columns(pairs_df, ["a", "b"], lexicon)
    mean_similarity = dict(
        fingerprints_df.groupBy("edit")
        .agg(avg(fingerprint_similarity("a", "b")))
        .collect()
    )
    assert mean_similarity["empty"] == mean_similarity["noise"] == 1
    assert (
        mean_similarity["4"]
        > 0.6
        > mean_similarity["50"]
        > 0.1
        > 0.02
        > mean_similarity["200"]
    )


def test_sort_merge_join_fallback_matches_broadcast(
    spark, spread, rows, lexicon, monkeypatch
):
    docs = make_corpus(spark, rows).withColumn("head", left("text", lit(200)))
    broadcast_df = fingerprint_columns(docs, ["text", "head"], lexicon)
    monkeypatch.setattr(fingerprints, "MAX_BROADCAST_TERMS", 10)
    shuffled_df = fingerprint_columns(docs, ["text", "head"], lexicon)
    assert_rows(shuffled_df, broadcast_df)
    assert (
        "SortMergeJoin" in shuffled_df._jdf.queryExecution().executedPlan().toString()
    )


def test_lexicon_from_empty_table_still_distinguishes_texts(spark):
    empty_lexicon = build_lexicon(make_corpus(spark, []))
    assert fingerprint_documents(make_corpus(spark, []), empty_lexicon).collect() == []
    fingerprints_df = fingerprint_documents(
        make_corpus(spark, [(1, "a b"), (2, "B A"), (3, "c")]), empty_lexicon
    )
    assert fingerprints_df.select("fingerprint").distinct().count() == 2
