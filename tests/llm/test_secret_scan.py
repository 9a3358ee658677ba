"""All credentials in this module are fake test data."""

import hashlib
import random
import re

import pytest

from tablewright.llm import jobs
from tablewright.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    SecretRule,
    find_secrets,
)
from tablewright.llm.trigrams import search, trigram_index, trigram_query
from tests.llm.support import make_corpus, make_edge_case_rows
from tests.support import assert_rows

FRAGMENTS = [
    *[
        "PassWord",
        "passwd",
        "token",
        "API_KEY",
        "apikey",
        "secret",
        "to\u212aen",
        "AKIA",
        "akia",
    ],
    *[
        " = ",
        ":",
        '"',
        "='",
        " ",
        "\n",
        "😀",
        "İ",
        "abc",
        "example1",
        "0123456789ab",
        "EXAMPLE0",
    ],
]
SAMPLE_SECRETS = [
    "-----BEGIN RSA PRIVATE KEY-----",
    "ghp_" + "x" * 36,
    "xoxb-made-up-for-a-test",
    "eyJxxxxxxxx.eyJyyyyyyyy.zzzzzzzz",
    "https://user:made-up@example.org/",
    "token=token = made-up",
    "é" * 1023 + "token=across_two_chunks",
    "token=made-up " * 20_000,
]


def reference_secret_scan(text, rules):
    return [
        (rule.kind, *match.span())
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(10)
    fragments = FRAGMENTS + ["EXAMPLE0" * 2, "0123456789ab" * 2]
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(600)]
    duplicate_rows = [
        (None, "secret=made-up"),
        (900, "secret=made-up"),
        (900, " secret=made-up"),
    ] * 2
    return [*enumerate(texts + SAMPLE_SECRETS), *duplicate_rows, *make_edge_case_rows()]


@pytest.mark.parametrize(
    "pattern, clauses",
    [
        ("AKIA[A-Z0-9]{16,}", [{"akia"}]),
        ("(?i)api_?key\\s*=(one|two)+", [{"apikey", "api_key"}, {"one", "two"}]),
        ("gh[po]_.*end", [{"ghp_", "gho_"}, {"end"}]),
        ("first\\d+|\\w+second", [{"first", "second"}]),
        ("[0-9a-f]{24,}", []),
        ("long|no", []),
        ("(optional)?x", []),
        ("(?!not)ab[^c]", []),
        ("abc\\p{L}", []),
        ("ab[c[d]]", []),
    ],
)
def test_trigram_query_extracts_required_literals(pattern, clauses):
    assert sorted(map(sorted, trigram_query(pattern))) == sorted(map(sorted, clauses))


def test_findings_match_full_regex_scan(spark, rows):
    rules = BASE_RULES + FORMAT_RULES
    expected = [
        (doc_id, *span)
        for doc_id, text in set(rows)
        for span in reference_secret_scan(text, rules)
    ]
    assert {kind for _, kind, *_ in expected} == {rule.kind for rule in rules}
    assert_rows(find_secrets(make_corpus(spark, rows)).drop("row_hash"), expected)


def test_prebuilt_index_selects_candidate_documents(spark):
    docs = make_corpus(
        spark, [(1, "ABCD"), (2, "abc bcd"), (3, "abc"), (4, "ab"), (5, "ABCD")]
    )
    index = trigram_index(docs.where("doc_id < 5"))
    assert_rows(index.where("doc_id <> 2"), [("abc", 1), ("bcd", 1), ("abc", 3)])
    assert_rows(search(index, [trigram_query("ABCD")]).select("doc_id"), [(1,), (2,)])
    rules = [SecretRule("indexed", "ABCD"), SecretRule("scanned", "D")]
    findings = find_secrets(docs, rules, index=index).select("doc_id", "kind")
    assert_rows(findings, [(1, "indexed"), (1, "scanned"), (5, "scanned")])


def test_empty_table(spark):
    assert find_secrets(make_corpus(spark, [])).isEmpty()


def test_job_counts_and_hashes_spans_without_python_workers(
    spark, rows, tmp_path, capsys
):
    rows = [*rows, (900, "clean")]
    make_corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    def format_findings(text, rules):
        spans = sorted(reference_secret_scan(text, rules), key=lambda span: span[1])
        return ",".join(":".join(map(str, span)) for span in spans)

    expected = [
        (
            doc_id,
            *(len(reference_secret_scan(text, [rule])) for rule in BASE_RULES),
            hashlib.sha256(format_findings(text, BASE_RULES).encode()).hexdigest(),
            format_findings(text, BASE_RULES + FORMAT_RULES),
        )
        for doc_id, text in rows
    ]
    report = jobs.secrets_per_document(spark, str(tmp_path))
    assert_rows(report, expected)
    report.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
