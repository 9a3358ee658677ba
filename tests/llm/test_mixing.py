import random

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import jobs
from tablewright.llm.corpus import row_hash
from tablewright.llm.mixing import (
    MissedTargetWarning,
    fit_mixture,
    train_domain_classifier,
)
from tests.llm.support import make_corpus, make_edge_case_rows, random_text
from tests.support import assert_rows, make_df, query_duckdb

ALPHABETS = {"soft": "aeioulmn", "hard": "aekptxz", "digits": "0123456789"}


@pytest.fixture(scope="module")
def rows():
    """Return labelled single-domain texts, plus unlabelled texts that mix two domains equally."""
    rng = random.Random(8)
    domains = rng.choices(list(ALPHABETS), [6, 3, 1], k=600)
    single_domain = [
        (random_text(rng, rng.randint(5, 60), ALPHABETS[domain]), domain)
        for domain in domains
    ]
    mixed_domain = [
        (random_text(rng, 20, "aeioulmn") + random_text(rng, 20, "aekptxz"), None)
        for _ in range(60)
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(single_domain + mixed_domain)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return make_corpus(spark, [row[:2] for row in rows])


@pytest.fixture(scope="module")
def classifier(spark, rows, docs):
    labels = [(doc_id, domain) for doc_id, _, domain in rows[::2]] + [
        (None, "soft"),
        (-5, "lost"),
    ]
    return train_domain_classifier(
        docs, make_df(spark, "doc_id long, domain string", labels)
    )


def sum_tokens_by_domain(rates, weight_column):
    return {
        domain: sum(
            row.n_tokens * row.posteriors[domain] * row[weight_column] for row in rates
        )
        for domain in rates[0].posteriors
    }


def test_classifier_predicts_held_out_labels_and_both_domains_of_mixed_texts(
    rows, classifier
):
    held_out = rows[1::2]
    posteriors = classifier.posteriors(
        pa.array([text for _, text, _ in held_out])
    ).to_pylist()
    assert classifier.domains == ("digits", "hard", "soft")
    assert [classifier.domains[i] for i in np.argmax(posteriors[:300], axis=1)] == [
        domain for *_, domain in held_out[:300]
    ]
    assert np.median(np.min(np.array(posteriors[300:])[:, 1:], axis=1)) > 0.2


@pytest.mark.parametrize("budget, max_rate", [(1.5, 10), (0.52, 1)])
def test_expected_token_totals_match_targets(docs, classifier, budget, max_rate):
    weights = {"soft": 2, "hard": 5, "digits": 2, "absent": 7}
    mixture = fit_mixture(docs, classifier, weights, budget=budget, max_rate=max_rate)
    rates = mixture.rates.collect()
    token_budget = budget * sum(row.n_tokens for row in rates)
    target = {domain: token_budget * weights[domain] / 9 for domain in ALPHABETS}
    assert mixture.target == pytest.approx(target)
    assert sum_tokens_by_domain(rates, "rate") == pytest.approx(mixture.expected)
    assert sum_tokens_by_domain(rates, "rate") == pytest.approx(target, rel=0.002)
    assert sum_tokens_by_domain(rates, "copies") == pytest.approx(target, rel=0.2)
    assert all(
        0 <= row.rate <= max_rate and abs(row.copies - row.rate) < 1 for row in rates
    )


def test_infeasible_target_saturates_rates_at_max_rate(docs, classifier):
    rates = fit_mixture(docs, classifier, {"digits": 1}, max_rate=2).rates.collect()
    assert {row.rate for row in rates if row.posteriors["digits"] > 0.5} == {2}
    assert np.mean([row.rate for row in rates if row.posteriors["digits"] < 0.5]) < 0.05


def test_every_edge_case_row_gets_a_sampling_rate(spark, classifier, encode):
    mixture = fit_mixture(
        make_corpus(spark, make_edge_case_rows()),
        classifier,
        dict.fromkeys(ALPHABETS, 1),
    )
    rates = mixture.rates.collect()
    assert sorted(row.n_tokens for row in rates) == sorted(
        len(encode(t)) for _, t in make_edge_case_rows()
    )
    assert all(0 <= row.rate <= 4 for row in rates)


def test_sample_replicates_rows_by_copy_count_without_a_shuffle(
    spark, docs, classifier, capsys
):
    docs = docs.union(make_corpus(spark, make_edge_case_rows()))
    mixture = fit_mixture(docs, classifier, {"soft": 1, "hard": 4, "digits": 3})
    rates = mixture.rates.collect()
    assert {0, 1, 2} <= {row.copies for row in rates}
    assert mixture.sample.dtypes == docs.dtypes
    expected = [(row.doc_id, row.row_hash) for row in rates for _ in range(row.copies)]
    assert_rows(mixture.sample.select("doc_id", row_hash()), expected)
    mixture.sample.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_rates_are_uniform_without_labels_and_empty_without_documents(spark, docs):
    no_label_classifier = train_domain_classifier(
        docs, make_df(spark, "doc_id long, domain string")
    )
    rates = fit_mixture(docs, no_label_classifier, {"a": 1}, budget=0.5).rates.collect()
    assert {row.rate for row in rates} == {0.5}
    empty_mixture = fit_mixture(
        make_corpus(spark, []), no_label_classifier, {"unknown": 1}
    )
    assert empty_mixture.rates.collect() == empty_mixture.sample.collect() == []


def test_job_matches_domain_weights_and_covers_all_documents(spark, databases):
    rates = jobs.sampling_rates(spark, databases["sf0.01"]).collect()
    total_tokens = sum(row.n_tokens for row in rates)
    shares = {
        domain: tokens / total_tokens
        for domain, tokens in sum_tokens_by_domain(rates, "rate").items()
    }
    assert shares == pytest.approx(jobs.DOMAIN_WEIGHTS, abs=1e-3)
    assert len(rates) == len(
        query_duckdb(databases["sf0.01"], "SELECT doc_id FROM documents")
    )


def test_unclipped_rates_match_least_squares_solution(docs, classifier):
    weights = {"soft": 0.55, "hard": 0.3, "digits": 0.15}
    rates = fit_mixture(docs, classifier, weights, tolerance=1e-8).rates.collect()
    token_counts = np.array([row.n_tokens for row in rates])
    posteriors = np.array(
        [[row.posteriors[domain] for domain in weights] for row in rates]
    )
    residuals = (
        token_counts.sum() * np.array(list(weights.values()))
        - token_counts @ posteriors
    )
    # Take the minimum-norm solution, which minimises the token-weighted sum of squared rate changes.
    rate_deltas = np.linalg.lstsq(posteriors.T * np.sqrt(token_counts), residuals)[
        0
    ] / np.sqrt(token_counts)
    assert [row.rate for row in rates] == pytest.approx(1 + rate_deltas, abs=1e-5)


def test_warns_on_missed_target(docs, classifier):
    with pytest.warns(MissedTargetWarning, match="digits gets .* instead of 100.00%"):
        fit_mixture(docs, classifier, {"digits": 1}, max_rate=1, max_passes=1)
