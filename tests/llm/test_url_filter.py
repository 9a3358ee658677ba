"""Tests for URL filtering. All URLs are synthetic."""

import math
import random

import pytest

from tablewright.llm.url_filter import UrlModel, UrlRule, classify_urls, train_url_model
from tests.llm.support import make_corpus, random_text
from tests.support import assert_rows, make_df

BLOCK_ALL = UrlModel((0.0,), 5.0)
RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("allow", "example.org", "/es/ok"),
    UrlRule("allow", "a.example.com", "/"),
    UrlRule("block", "example.com", "/xy"),
]


def judged(spark, urls, model, rules=()):
    pages = make_corpus(spark, enumerate(urls))
    return classify_urls(pages, model, rules, id_column="doc_id", url_column="text")


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    expected = {
        "https://WWW.Example.ORG/en/A?x=/es/#y": (
            "www.example.org",
            "/en/A",
            "org/",
            "allow",
        ),
        "http://example.org/es/1": ("example.org", "/es/1", "example.org/es/", "block"),
        "http://m.example.org/es/okay": (
            "m.example.org",
            "/es/okay",
            "example.org/es/ok",
            "allow",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.example.com/xy": ("a.example.com", "/xy", "example.com/xy", "block"),
        "http://example.org": ("example.org", "", None, "block"),
        "http://É.test?u=http://example.org/": ("É.test", "", None, "block"),
        "x://a\nb/c\nd": ("a\nb", "/c\nd", None, "block"),
        f"x://org/{'é' * 200_000}": ("org", f"/{'é' * 200_000}", "org/", "allow"),
        "example.org/en/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    verdicts = judged(spark, [*expected] * 2, BLOCK_ALL, RULES)
    assert_rows(
        verdicts.select("host", "path", "rule", "verdict"), [*expected.values()] * 2
    )


def test_model_classifies_unseen_urls_by_host_or_path_without_shuffle(spark, capsys):
    rng = random.Random(11)

    def make_url(blocked):
        parts = [random_text(rng, 1) for _ in range(4)]
        parts[rng.randrange(4)] += rng.choice(
            ["casino", "pills"] if blocked else ["news", ""]
        )
        return "https://{}-{}.example.com/{}/{}".format(*parts)

    labels = [rng.random() < 0.3 for _ in range(1200)]
    examples = [(make_url(label), label) for label in labels[:1000]] + [
        (None, True),
        ("", False),
    ]
    model = train_url_model(
        make_df(spark, "url string, blocked boolean", examples), max_examples=800
    )
    verdicts = judged(spark, map(make_url, labels[1000:]), model)
    predictions = [row.verdict == "block" for row in sorted(verdicts.collect())]
    assert (
        sum(predicted != label for predicted, label in zip(predictions, labels[1000:]))
        <= 2
    )
    verdicts.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_no_labeled_examples_blocks_nothing_and_empty_input_returns_no_rows(spark):
    model = train_url_model(
        make_df(spark, "url string, blocked boolean", [("x://a/", None)])
    )
    verdicts = judged(spark, ["x://a/"], model)
    assert_rows(verdicts.select("verdict", "block_probability"), [("allow", 0)])
    assert judged(spark, [], model, RULES).collect() == []


def test_rule_must_be_allow_or_block():
    with pytest.raises(ValueError, match="allow or block"):
        UrlRule("deny", "org")


def test_block_probability_matches_reference_ngram_scoring(spark):
    rng = random.Random(12)
    model = UrlModel(tuple(rng.gauss(0, 1) for _ in range(64)), -0.2)
    urls = [
        (f"{random_text(rng, 1)}.example", f"/{random_text(rng, 1)}/é😀"[:n])
        for n in range(12)
    ]

    def get_ngrams(host, path):
        padded = {"host": f"^{host}$", "path": f"^{path}$"}.items()
        return [
            (k, v[i : i + n])
            for k, v in padded
            for n in (3, 4, 5)
            for i in range(len(v) - n + 1)
        ]

    ngrams = make_df(
        spark, "part string, gram string", [g for url in urls for g in get_ngrams(*url)]
    )
    hashed = ngrams.selectExpr("part", "gram", "hash(part, gram)").collect()
    weights = {
        (part, gram): model.weights[hash_value % 64]
        for part, gram, hash_value in hashed
    }
    verdicts = judged(
        spark, [f"http://{host}{path}?q" for host, path in urls], model
    ).collect()
    for row, url in zip(sorted(verdicts), urls, strict=True):
        margin = (
            sum(map(weights.get, get_ngrams(*url))) / math.sqrt(len(get_ngrams(*url)))
            - 0.2
        )
        assert row.block_probability == pytest.approx(1 / (1 + math.exp(-margin)))
        assert row.verdict == ("block" if margin >= 0 else "allow")
