import itertools
import random

import numpy as np
import pytest
import xxhash

from tablewright.llm import jobs
from tablewright.llm.simhash import find_near_duplicates, link_fingerprints
from tablewright.llm.words import xxh64
from tests.llm.support import make_corpus, make_edge_case_rows, random_text, split_words
from tests.support import assert_rows, make_df, query_duckdb


def reference_simhash(text):
    words = [word.lower() for word in split_words(text)]
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def signed(bits):
    return bits - (bits >> 63 << 64)


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        pair
        for pair in itertools.combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]


def reference_simhash_groups(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct_fingerprints = {bits for _, bits in doc_fingerprints}
    components = find_connected_components(
        distinct_fingerprints, find_near_duplicate_pairs(distinct_fingerprints, 2)
    )
    docs_with_id = [
        (doc_id, bits) for doc_id, bits in doc_fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            bits,
            min(
                (i for i, other in docs_with_id if other in components[bits]),
                default=None,
            ),
        )
        for doc_id, bits in doc_fingerprints
    ]


def test_vectorised_xxh64_matches_xxhash_at_every_length():
    data = random.Random(0).randbytes(200)
    spans = [(start, length) for start in (0, 3, 120) for length in range(81)]
    hashes = xxh64(np.frombuffer(data, np.uint8), *np.array(spans).T, seed=42)
    assert hashes.tolist() == [
        xxhash.xxh64_intdigest(data[s : s + n], 42) for s, n in spans
    ]


def test_connected_components_match_reference(spark):
    rng = random.Random(2)
    rows = make_edge_case_rows()
    words = random_text(rng, 400).split()
    for doc_id in range(60):
        words[rng.randrange(400)] = "changed"
        rows.append((doc_id, rng.choice([str.upper, str.lower])("\n ".join(words))))
    expected = [
        (doc_id, signed(bits), group_id)
        for doc_id, bits, group_id in reference_simhash_groups(rows)
    ]
    assert (
        len({bits for _, bits, _ in expected})
        > len({group_id for *_, group_id in expected}) + 10
    )
    assert_rows(
        find_near_duplicates(make_corpus(spark, rows)).drop("group", "row_hash"),
        expected,
    )


@pytest.mark.parametrize(
    "max_distance, crowded_cell", [(2, 1000), (2, 3), (1, 3), (3, 8), (0, 3)]
)
def test_edges_respect_max_hamming_distance_and_preserve_components(
    spark, max_distance, crowded_cell
):
    rng = random.Random(3)
    fingerprints = {0, 2**63, 2**64 - 1}
    for centre in [0, *(rng.getrandbits(64) for _ in range(9))]:
        for _ in range(25):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
    fingerprints = list(map(signed, fingerprints))
    fingerprints_df = make_df(spark, "fingerprint long", zip(fingerprints))
    edges = link_fingerprints(
        fingerprints_df, max_distance, crowded_cell=crowded_cell
    ).collect()
    assert all(distance(*edge) <= max_distance for edge in edges)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, max_distance)
    )


def test_dense_cluster_is_connected_without_emitting_all_pairs(spark):
    fingerprints_df = spark.range(2**11).toDF("fingerprint")
    edges = link_fingerprints(fingerprints_df, 2, crowded_cell=8).collect()
    assert len(set(find_connected_components(range(2**11), edges).values())) == 1
    assert len(edges) < 15 * 2**11


def test_empty_table(spark):
    assert find_near_duplicates(make_corpus(spark, [])).isEmpty()


def test_job_formats_fingerprints_as_hex(spark, databases):
    docs = query_duckdb(
        databases["sf0.001"], "SELECT doc_id, text FROM documents"
    ).to_pydict()
    expected = [
        (i, f"{bits:016x}", group_id)
        for i, bits, group_id in reference_simhash_groups(zip(*docs.values()))
    ]
    assert_rows(jobs.near_duplicates(spark, databases["sf0.001"]), expected)
