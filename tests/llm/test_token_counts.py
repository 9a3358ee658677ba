import os
import random

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import jobs
from tablewright.llm.chunk_maps import running_totals
from tablewright.llm.pieces import StateMaps, read_tokenizer
from tablewright.llm.token_counts import TokenCounter, count_tokens
from tablewright.llm.token_ids import Encoder
from tests.llm.support import make_corpus, make_large_text, make_edge_case_rows
from tests.support import assert_rows, query_duckdb

# Contractions, special tokens, and characters that normalise or split in unusual ways.
FRAGMENTS = [
    *"''''srevlltmd  aAb1!.\n\0\x1c\x85\xa0\u2003\u200b²ÉİΣßẞǅ\u212b漢😀",
    *[
        "e\u0301",
        "\u1100\u1161",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
    ],
    *["ing", "the", "aaaa", "international"],
]


@pytest.fixture(scope="module")
def tricky_texts():
    rng = random.Random(6)
    characters = list(
        map(chr, rng.sample([*range(0xD800), *range(0xE000, 0x20000)], 300))
    )
    fragment_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(3000)
    ]
    unicode_texts = [
        "".join(rng.choices([*characters, *"a' "], k=4)) for _ in range(500)
    ]
    return [
        *fragment_texts,
        *unicode_texts,
        "a" * 5000,
        "!" * 3001,
        "ha" * 999,
        "we'll " * 50_000,
    ]


@pytest.mark.parametrize("max_transitions", [10**6, 50])
def test_counts_match_reference_tokenizer_for_any_transition_cache_size(
    encode, tricky_texts, max_transitions
):
    counts = TokenCounter(read_tokenizer(), max_transitions).count(
        pa.array(tricky_texts)
    )
    assert counts.tolist() == [len(encode(text)) for text in tricky_texts]


def test_token_ids_match_reference_tokenizer(encode, tricky_texts):
    packed = Encoder(read_tokenizer()).encode(pa.array(tricky_texts)).to_pylist()
    assert [np.frombuffer(ids, "<u2").tolist() for ids in packed] == list(
        map(encode, tricky_texts)
    )


@pytest.mark.parametrize("length", [1, 2, 7, 1000])
def test_prefix_scan_matches_sequential_state_transitions(length):
    maps = StateMaps()
    chunks = np.random.default_rng(length).integers(
        len(maps.applied), size=length, dtype=np.uint8
    )
    expected = [3]
    for chunk in chunks:
        expected.append(maps.applied[chunk, expected[-1]])
    start_states, last_state = maps.scan(chunks, expected[0])
    assert [*start_states, last_state] == expected


@pytest.mark.parametrize("length", [1, 64, 65, 5000])
def test_running_totals_match_sequential_loop_when_states_never_converge(length):
    def step(states, symbols):
        return (3 * states + symbols) % 7, states * symbols % 3

    symbols = np.random.default_rng(length).integers(5, size=length)
    state = 4
    emitted = []
    for symbol in symbols:
        state, count = step(state, symbol)
        emitted.append(count)
    totals, last_state = running_totals(step, symbols, 4)
    assert (totals.tolist(), last_state) == (np.cumsum(emitted).tolist(), state)


def test_counts_across_chunk_boundaries_in_long_words_and_large_text(encode):
    rng = random.Random(7)
    words = [
        "".join(rng.choices(["in", "ter", "nation", "al", "é", "x"], k=3000))
        for _ in range(5)
    ]
    words += [
        "x" * shift + unit * 2000
        for shift in range(5)
        for unit in ["a", "ha", "漢", "-"]
    ]
    *counts, large_text_count = TokenCounter(read_tokenizer()).count(
        pa.array([*words, make_large_text()])
    )
    assert counts == [len(encode(word)) for word in words]
    assert large_text_count == make_large_text().count("\n") * len(
        encode(make_large_text(1))
    )


def test_counts_edge_case_rows_without_shuffle(spark, encode, capsys):
    counts = count_tokens(make_corpus(spark, make_edge_case_rows()))
    expected = [
        (i, len((text or "").encode()), len(encode(text)))
        for i, text in make_edge_case_rows()
    ]
    assert_rows(counts, expected)
    counts.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_empty_table(spark):
    assert count_tokens(make_corpus(spark, [])).collect() == []


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_job_flags_documents_exceeding_context_length(spark, databases, encode):
    docs = query_duckdb(
        databases["sf0.001"], "SELECT doc_id, text FROM documents"
    ).to_pydict()
    sizes = [
        (i, len(text.encode()), len(encode(text))) for i, text in zip(*docs.values())
    ]
    assert_rows(
        jobs.token_counts(spark, databases["sf0.001"]),
        [(*s, s[2] > 2048) for s in sizes],
    )
