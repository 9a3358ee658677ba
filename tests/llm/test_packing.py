import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from tablewright.llm import jobs
from tablewright.llm.packing import assemble_sequences, pack_documents
from tests.llm.support import make_corpus, make_edge_case_rows, random_text
from tests.support import assert_rows, query_duckdb

END = 49407


def make_corpus_with_source(spark, rows):
    return make_corpus(spark, rows, ", source string")


def make_skewed_rows():
    rng = random.Random(7)
    sources = rng.choices(["web", "books", "code", None], [12, 5, 2, 1], k=300)
    sources += [f"tiny {i}" for i in range(20)]
    return [
        (i, random_text(rng, rng.randrange(60)), source)
        for i, source in enumerate(sources)
    ]


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def assert_contiguous(segments, sequence_length):
    position = 0
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert (segment.sequence_id, segment.offset) == divmod(
            position, sequence_length
        )
        assert 0 < segment.length <= sequence_length - segment.offset
        position += segment.length


def count_tokens_per_sequence(segments):
    counts = defaultdict(Counter)
    for segment in segments:
        counts[segment.sequence_id][segment.source] += segment.length
    return [counts[sequence_id] for sequence_id in sorted(counts)]


def test_schedule_matches_deficit_round_robin(spark, spread):
    quanta = [2.75, 0.625, 12.625]
    sizes = [90, 200, 130]
    deficits = [0.0] * 3
    remaining = list(sizes)
    expected = []
    while any(remaining):
        for queue, quantum in enumerate(quanta):
            n_dequeued = min(int(deficits[queue] + quantum), remaining[queue])
            deficits[queue] += quantum - n_dequeued
            remaining[queue] -= n_dequeued
            expected += [queue] * n_dequeued

    sources = [
        str(queue) for queue, size in enumerate([*sizes, 50]) for _ in range(size // 10)
    ]
    docs = make_corpus_with_source(
        spark, [(i, "a " * 9, source) for i, source in enumerate(sources)]
    )
    shares = {str(queue): quantum / 16 for queue, quantum in enumerate(quanta)}
    segments = pack_documents(
        docs, end_id=END, sequence_length=16, shares=shares
    ).collect()
    sorted_segments = sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    )
    token_sources = [
        int(segment.source)
        for segment in sorted_segments
        for _ in range(segment.length)
    ]
    assert token_sources == expected + [3] * 50


def test_small_shares_and_small_sources_meet_targets_across_sequences(spark):
    sizes = {"rare": 900, "web": 100_000, **{f"site {i}": 100 for i in range(300)}}
    docs = make_corpus_with_source(
        spark, [(0, "a " * (size - 1), source) for source, size in sizes.items()]
    )
    segments = pack_documents(
        docs, end_id=END, shares={"rare": 0.001}, min_turn=16
    ).collect()
    token_counts = sum(count_tokens_per_sequence(segments)[:20], Counter())
    assert abs(token_counts["rare"] - 0.001 * 20 * 4096) <= 4.096
    assert all(
        abs(token_counts[f"site {i}"] - 100 * 20 * 4096 / 130_000) <= 20
        for i in range(300)
    )

    segments = pack_documents(
        docs.where("source NOT LIKE 'site%'"), end_id=END, shares={"rare": 0.001}
    )
    token_counts = sum(count_tokens_per_sequence(segments.collect())[:20], Counter())
    assert abs(token_counts["rare"] - 0.001 * 20 * 4096) <= 1


def test_every_token_of_edge_case_rows_is_packed_exactly_once(spark, encode):
    rows = [
        (*row, source)
        for row, source in zip(make_edge_case_rows(), ["a", None, ""] * 9)
    ]
    segments = pack_documents(
        make_corpus_with_source(spark, rows), end_id=END, sequence_length=1024
    ).collect()
    assert_contiguous(segments, 1024)
    actual = Counter(
        (segment.doc_id, segment.doc_tokens, *indexed_token)
        for segment in segments
        for indexed_token in enumerate(unpack_token_ids(segment.ids), segment.start)
    )
    documents = [(doc_id, [*encode(text), END]) for doc_id, text, _ in rows]
    assert actual == Counter(
        (i, len(ids), *indexed_token)
        for i, ids in documents
        for indexed_token in enumerate(ids)
    )


def test_full_sequences_match_corpus_mixture_regardless_of_partitioning(spark, spread):
    docs = make_corpus_with_source(spark, make_skewed_rows())
    segments = pack_documents(docs, end_id=END, sequence_length=512).collect()
    *full_sequences, _ = sequences = count_tokens_per_sequence(segments)
    totals = sum(sequences, Counter())
    for source in ["web", "books", "code"]:
        assert all(
            abs(counts[source] - 512 * totals[source] / totals.total()) <= 5
            for counts in full_sequences
        )
    assert_rows(
        pack_documents(docs.repartition(3), end_id=END, sequence_length=512), segments
    )


def test_target_shares_hold_until_a_source_is_exhausted_and_sequences_are_padded(spark):
    docs = make_corpus_with_source(spark, make_skewed_rows())
    shares = {"code": 0.5, "books": 0.25}
    packed = pack_documents(
        docs, end_id=END, sequence_length=512, shares=shares, min_turn=1
    )
    segments = packed.orderBy("sequence_id", "offset").collect()
    assert_contiguous(segments, 512)
    for counts in count_tokens_per_sequence(segments)[1:4]:
        assert abs(counts["code"] - 256) <= 8 and abs(counts["books"] - 128) <= 8

    sequences = (
        assemble_sequences(packed, 512, pad_id=7).orderBy("sequence_id").collect()
    )
    token_ids = [id_ for segment in segments for id_ in unpack_token_ids(segment.ids)]
    padded_ids = token_ids + [7] * (-len(token_ids) % 512)
    assert [
        id_ for sequence in sequences for id_ in unpack_token_ids(sequence.ids)
    ] == padded_ids


def test_empty_table(spark):
    assert (
        pack_documents(make_corpus_with_source(spark, []), end_id=END).collect() == []
    )


def test_job_reports_checksum_for_every_segment(spark, databases, encode):
    docs = query_duckdb(
        databases["sf0.001"], "SELECT doc_id, text FROM documents"
    ).to_pydict()
    tokens_by_doc = {
        i: np.array([*encode(text), 2], "<u4") for i, text in zip(*docs.values())
    }
    segments = jobs.packing_manifest(spark, databases["sf0.001"]).collect()
    assert_contiguous(segments, 4096)
    assert sum(segment.length for segment in segments) == sum(
        map(len, tokens_by_doc.values())
    )
    for segment in segments:
        assert segment.ids_crc32 == zlib.crc32(
            tokens_by_doc[segment.doc_id][segment.start :][: segment.length]
        )
