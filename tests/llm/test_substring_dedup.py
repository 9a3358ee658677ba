import random

import pyarrow as pa
import pytest

from tablewright.llm import jobs, shared_windows
from tablewright.llm.substring_dedup import remove_repeated_passages
from tablewright.llm.suffix_automaton import SuffixAutomaton
from tablewright.operators import hot_keys
from tablewright.plans.common import expected_sql
from tests.event_log import recorded_stages
from tests.llm.support import make_corpus, make_edge_case_rows, random_text, split_words
from tests.support import assert_matches_sql, assert_rows


def reference_substring_dedup(rows, width):
    def get_windows(text):
        words = split_words(text)
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    min_doc_ids = {}
    for doc_id, text in rows:
        for window in get_windows(text) if doc_id is not None else []:
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    for doc_id, text in rows:
        windows = get_windows(text) if doc_id is not None else []
        removed = {
            i + j
            for i, w in enumerate(windows)
            if min_doc_ids[w] < doc_id
            for j in range(width)
        }
        remaining_words = [
            word for i, word in enumerate(split_words(text)) if i not in removed
        ]
        yield doc_id, remaining_words, len(remaining_words) + len(removed), len(
            removed
        ), sorted(removed)


def test_matching_statistics_match_brute_force_search_of_earlier_passages():
    rng = random.Random(4)
    for _ in range(100):
        passages = [
            (i // 2, "".join(rng.choices("ab", k=rng.randrange(15)))) for i in range(6)
        ]
        automaton = SuffixAutomaton.from_bytes(SuffixAutomaton(passages).to_bytes())
        text, doc_id = "".join(rng.choices("aabbc", k=30)), rng.randrange(4)
        earlier = "|".join(
            passage for source_id, passage in passages if source_id < doc_id
        )
        expected = [
            max(n for n in range(end + 1) if text[end - n : end] in earlier)
            for end in range(1, 31)
        ]
        assert list(automaton.matching_statistics(text, doc_id)) == expected


@pytest.mark.parametrize(
    "width, options", [(13, {}), (4, {"shard_words": 3000, "hash_bits": 14})]
)
def test_dedup_matches_brute_force_even_with_hash_collisions(
    spark, spread, width, options
):
    rng = random.Random(5)
    rows = make_edge_case_rows()
    passages = [random_text(rng, n_words) for n_words in (width - 1, width, 20, 60)]
    for doc_id in rng.sample(range(80), 80):
        parts = rng.choices(
            [*passages, random_text(rng, 9), random_text(rng, 30), "la " * 20], k=4
        )
        rows.append((doc_id, rng.choice([" ", "\n\n", "\t"]).join(parts)))
    longest = max((text or "" for _, text in rows), key=lambda text: text.count(" "))
    rows.append((2000, f"new words {longest[1000:60_000]} and more"))

    result = remove_repeated_passages(
        make_corpus(spark, rows), width, **options
    ).collect()
    actual = [
        (
            doc_id,
            split_words(text),
            n_words,
            n_removed,
            [i for span in spans for i in range(*span)],
        )
        for doc_id, text, n_words, n_removed, spans in result
    ]
    assert_rows(actual, reference_substring_dedup(rows, width))


def test_preserves_whitespace_in_remaining_text(spark):
    docs = make_corpus(spark, [(1, "a b c"), (2, " x\n\na  b\tc y\n")])
    cleaned = remove_repeated_passages(docs, 3).select("text", "spans")
    assert_rows(cleaned, [("a b c", []), (" x\n\ny\n", [(1, 4)])])


def test_passage_shared_by_all_documents_does_not_skew_buckets():
    versions = pa.array([0] * 4000, pa.int16())
    docs = pa.record_batch(
        {"doc_id": range(4000), "version": versions, "text": ["a b c"] * 4000}
    )
    packed = pa.Table.from_batches(
        shared_windows._hash_blocks([docs], window=3, n_buckets=20)
    )
    sizes = [len(keys) for keys in packed["keys"].to_pylist()]
    assert max(sizes) < 0.1 * sum(sizes)


def test_duplicate_rows_do_not_cause_task_skew(spark, spread, tmp_path, monkeypatch):
    monkeypatch.setattr(hot_keys, "NEGLIGIBLE_BYTES", 0)
    rng = random.Random(6)
    rows = [(doc_id, random_text(rng, 30)) for doc_id in range(4000)]
    rows += [(5000, rows[0][1])] * 2000
    make_corpus(spark, rows).write.parquet(f"{tmp_path}/docs")
    with recorded_stages(spark, tmp_path) as stages:
        cleaned = remove_repeated_passages(
            spark.read.parquet(f"{tmp_path}/docs"), 13
        ).toArrow()
    assert sorted(cleaned["n_removed"].to_pylist()) == [0] * 4000 + [30] * 2000
    assert max(n_rows for stage in stages for n_rows in stage.shuffled) < 1000


def test_empty_table(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).isEmpty()


def test_job_matches_expected_sql(spark, databases):
    result = jobs.repeated_passages(spark, databases["sf0.01"]).toArrow()
    assert_matches_sql(
        result, databases["sf0.01"], expected_sql(jobs.repeated_passages)
    )
