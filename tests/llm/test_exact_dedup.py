import hashlib
import random
from collections import Counter, defaultdict
from unittest.mock import Mock

import pytest

from tablewright.llm import exact_dedup, jobs
from tablewright.llm.exact_dedup import find_exact_duplicates
from tablewright.plans.common import expected_sql
from tests.llm.support import make_corpus, make_edge_case_rows, random_text, split_words
from tests.support import assert_matches_sql, assert_rows, make_df, settings


def reference_exact_dedup(rows, prefer_longest):
    groups = defaultdict(list)
    for doc_id, text in rows:
        sort_key = -len(text or "") * prefer_longest, doc_id is None, doc_id
        groups[b"".join(split_words(text))].append(sort_key)
    return [
        (
            member[2],
            min(members)[2],
            len(members),
            rank == 0,
            hashlib.sha256(content).hexdigest(),
        )
        for content, members in groups.items()
        for rank, member in enumerate(sorted(members))
    ]


@pytest.mark.parametrize("prefer_longest", [False, True])
def test_groups_spanning_range_partitions_match_reference(spark, prefer_longest):
    rng = random.Random(1)
    texts = [
        f"{'one long shared beginning ' * 3}{random_text(rng, 2)}" for _ in range(40)
    ] + ["a b"] * 30
    rows = [
        (i, rng.choice(texts).replace(" ", rng.choice(["", " ", "\t\n"])))
        for i in range(300)
    ]
    rows += make_edge_case_rows()
    with settings(spark, {"spark.sql.shuffle.partitions": "23"}):
        actual = find_exact_duplicates(
            make_corpus(spark, rows), prefer_longest=prefer_longest
        )
    assert_rows(actual.drop("row_hash"), reference_exact_dedup(rows, prefer_longest))


def test_skewed_duplicate_group_is_spread_across_range_partitions(spark, monkeypatch):
    materialize_spy = Mock(wraps=exact_dedup.materialize)
    monkeypatch.setattr(exact_dedup, "materialize", materialize_spy)
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'copy', hex(id)) AS text"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        actual = find_exact_duplicates(docs)
    assert_rows(
        actual.where("group_size > 1 AND kept").select("doc_id", "group_size"),
        [(0, 2000)],
    )
    assert (
        max(
            Counter(
                materialize_spy.call_args.args[0].toArrow()["range"].to_pylist()
            ).values()
        )
        < 600
    )


def test_supports_custom_column_names_and_no_ignore_pattern(spark):
    rows = [(2, "x", 0), (1, "x ", 0), (3, "x", 0)]
    docs = make_df(spark, "`a.b` int, `c d` string, text int", rows)
    actual = find_exact_duplicates(
        docs, ignore=None, id_column="a.b", text_column="c d"
    )
    assert_rows(actual.select("doc_id", "keep_id"), [(1, 1), (2, 2), (3, 2)])


def test_empty_table(spark):
    assert find_exact_duplicates(make_corpus(spark, [])).isEmpty()


def test_job_matches_expected_sql(spark, databases):
    actual = jobs.exact_duplicates(spark, databases["sf0.01"]).toArrow()
    assert_matches_sql(actual, databases["sf0.01"], expected_sql(jobs.exact_duplicates))
