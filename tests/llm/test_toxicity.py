"""Tests for toxicity scoring. The insults are made-up nonsense words."""

import math
import random
import re

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql.functions import col, when

from tablewright.llm import jobs, toxicity
from tablewright.llm.toxicity import (
    DICTIONARY_BYTES,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.support import (
    make_corpus,
    make_large_text,
    make_edge_case_rows,
    random_text,
)
from tests.support import assert_rows, make_df

INSULTS = [
    f"{start}{end}" for start in ("grub", "snarf", "blort") for end in ("", "y", "head")
]


def text(rng, toxic, insults=3):
    words = random_text(rng, rng.randint(20, 150)).split() + rng.choices(
        INSULTS, k=insults * toxic
    )
    return " ".join(rng.sample(words, len(words)))


def train_model(spark, examples, **options):
    docs = make_corpus(
        spark,
        [(i, text) for i, (text, _) in enumerate(examples)] + make_edge_case_rows(5000),
    )
    labels = [(i, label) for i, (_, label) in enumerate(examples)]
    labels += [(None, 1), (5000, 0), (5001, None), (-7, 1)]
    return train_toxicity_model(
        docs, make_df(spark, "doc_id long, toxic int", labels), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(12)
    return train_model(
        spark, [(text(rng, i % 5 == 0), int(i % 5 == 0)) for i in range(500)]
    )


def test_classifies_unseen_texts_including_insults_in_last_window(model):
    rng = random.Random(13)
    toxic = [text(rng, True) for _ in range(100)] + [
        random_text(rng, 150) + " GRUB, Snarfy!"
    ]
    non_toxic = [text(rng, False) for _ in range(100)] + [
        "grubs blorts snarfing and more"
    ]
    assert min(model.probabilities(pa.array(toxic)).to_pylist()) > 0.5
    assert max(model.probabilities(pa.array(non_toxic)).to_pylist()) < 0.1


def test_scores_match_per_window_compression_reference(spark, model):
    distance = 2 ** max(*map(len, vars(model.dictionaries).values()), 1024).bit_length()

    def make_size_fn(dictionary):
        content = dictionary + b"\n" * (distance - 3)
        content = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
        parameters = zstandard.ZstdCompressionParameters(
            **toxicity.COMPRESSION_PARAMETERS
        )
        compressor = zstandard.ZstdCompressor(
            dict_data=content, compression_params=parameters
        )
        return lambda window: len(compressor.compress(window + toxicity.PADDING))

    toxic_size = make_size_fn(model.dictionaries.toxic)
    non_toxic_size = make_size_fn(model.dictionaries.ordinary)

    def compute_gain(window):
        baseline = bytes(range(65, 65 + len(window)))
        max_gain = non_toxic_size(window) - make_size_fn(b" " * 8 + baseline)(baseline)
        return (non_toxic_size(window) - toxic_size(window)) / max(max_gain, 1)

    def reference_score(text):
        words = [f" {word} ".encode() for word in re.findall(r"[^\W_]+", text.lower())]
        windows = [
            word[start : start + 24]
            for word in words
            for start in range(0, len(word), 24)
        ]
        hits = sum(compute_gain(window) >= model.threshold for window in windows)
        features = [
            1,
            math.tanh(hits / 4),
            2 * math.tanh(50 * hits / (len(windows) + 32)),
        ]
        return 1 / (1 + math.exp(-(model.weights @ features)))

    rng = random.Random(17)
    texts = [text(rng, True, i % 4) for i in range(60)] + [
        "É" * 30 + "Snarfhead! BLORTHEADS"
    ]
    scores = sorted(
        score_toxicity(make_corpus(spark, enumerate(texts)), model).collect()
    )
    assert [row.score for row in scores] == pytest.approx(
        list(map(reference_score, texts))
    )


@pytest.mark.parametrize("n_windows", [0, 1, 300, 300_000])
def test_dictionary_training_handles_any_input_size(n_windows):
    windows = pa.array(
        [b" word%d " % number for number in range(n_windows)], pa.binary()
    )
    dictionary = zstandard.ZstdCompressionDict(toxicity.train_dictionary(windows))
    assert dictionary.dict_id() and min(windows.nbytes, DICTIONARY_BYTES) / 2 < len(
        dictionary
    )
    assert len(dictionary) <= DICTIONARY_BYTES


def test_dictionaries_contain_text_from_their_own_class(model):
    assert all(f" {insult} ".encode() in model.dictionaries.toxic for insult in INSULTS)
    assert not any(
        f" {insult} ".encode() in model.dictionaries.ordinary for insult in INSULTS
    )
    assert re.search(rb" [aeioulnrst]{3,} ", model.dictionaries.ordinary)


def test_large_text_is_not_truncated(model):
    texts = pa.array([make_large_text(), make_large_text() + " ".join(INSULTS)])
    non_toxic_score, toxic_score = model.probabilities(texts).to_pylist()
    assert non_toxic_score < 0.1 and toxic_score > 5 * non_toxic_score


def test_subsampled_training_is_accurate_on_highly_toxic_texts(spark):
    rng = random.Random(14)
    examples = [(text(rng, i % 2, insults=40), i % 2) for i in range(700)]
    model = train_model(spark, examples, max_examples=300)
    scores = model.probabilities(
        pa.array([text(rng, i % 2, insults=40) for i in range(40)])
    )
    assert [round(score) for score in scores.to_pylist()] == [i % 2 for i in range(40)]


def test_oversized_and_duplicate_examples_do_not_dominate_training_sample(spark):
    rng = random.Random(16)
    rows = [(i, text(rng, i % 2)) for i in range(200)]
    rows += [(i, "z" * 70_000) for i in range(200, 600)] + rows[:40] * 300
    labels = make_df(spark, "doc_id long, toxic int", [(i, i % 2) for i in range(600)])
    model = train_toxicity_model(make_corpus(spark, rows), labels, max_bytes=2**16)
    scores = model.probabilities(pa.array([text(rng, i % 2) for i in range(40)]))
    assert [round(score) for score in scores.to_pylist()] == [i % 2 for i in range(40)]


def test_edge_case_rows_are_scored_and_rows_without_words_score_zero(spark, model):
    scores = score_toxicity(make_corpus(spark, make_edge_case_rows()), model).collect()
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= row.score < 0.3 for row in scores
    )
    assert sum(row.score == 0 for row in scores) == 4


@pytest.mark.parametrize(
    "examples", [[], [("only one grub", 1)]], ids=["no toxic", "one toxic"]
)
def test_training_succeeds_with_very_few_examples(spark, examples):
    (score,) = (
        train_model(spark, examples).probabilities(pa.array(["grub"])).to_pylist()
    )
    assert 0 <= score <= (1 if examples else 1e-6)


def test_empty_tables(spark):
    model = train_toxicity_model(
        make_corpus(spark, []), make_df(spark, "doc_id long, toxic int")
    )
    assert score_toxicity(make_corpus(spark, []), model).collect() == []


def test_job_is_accurate_on_held_out_labels(spark, databases):
    scores = jobs.toxicity_scores(spark, databases["sf0.1"])
    held_out = scores.where("held_out").join(
        jobs.read_labels(spark, databases["sf0.1"]), "doc_id"
    )
    f1 = held_out.selectExpr(
        "2 * sum(predicted * toxic) / sum(predicted + toxic)"
    ).first()[0]
    assert f1 > 0.9


def test_job_does_not_leak_held_out_labels_into_training(spark, databases, tmp_path):
    source = databases["sf0.01"]
    flipped = when(jobs.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels = jobs.read_labels(spark, source).withColumn("toxic", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    jobs.read_documents(spark, source).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows(
        jobs.toxicity_scores(spark, str(tmp_path)), jobs.toxicity_scores(spark, source)
    )
