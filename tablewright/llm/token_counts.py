"""Exact token counts from a tokenizer compiled into two deterministic transducers.

The first, in ``pieces``, marks pre-token boundaries. The second is built here from the BPE merges.
It reads the marked bytes, and each transition carries the number of tokens it emits. Neither runs
sequentially over a whole text. Instead, texts are split into chunks, possibly mid-word. Each chunk
maps a start state to an end state and a token count, and a parallel prefix scan composes these
maps to get the total.
"""

from __future__ import annotations

import json
import math
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from tablewright.llm.chunk_maps import running_totals
from tablewright.llm.corpus import select_id_and_text
from tablewright.llm.pieces import (
    SPECIAL_TOKEN_MARKER,
    PreTokenizer,
    byte_alphabet,
    read_tokenizer,
)
from tablewright.llm.tasks import (
    BLOCK_BYTES,
    blocks,
    make_arrow_udf,
    flat_bytes,
    offsets_of,
    get_or_build_cached,
)

# A worker clears its transition cache at this size and recompiles transitions on demand.
MAX_TRANSITIONS = 450_000

_WORD_END = b" "
_LAST_BYTE_FLAG = 256
_SYMBOL_BITS = 20
_SYMBOL_MASK = (1 << _SYMBOL_BITS) - 1
_SLOT_BITS = 19


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, without a shuffle.

    Counts match the ``tokenizers`` library with ``add_special_tokens=False``; a special token that
    appears literally in a text counts as one. Null and empty texts have zero tokens, and long texts
    are not truncated. Rows are counted independently, so null ids and duplicate rows pass through.
    Other columns are not read, and an empty input produces an empty result.
    """
    n_tokens = token_count(docs.sparkSession, col("text"), tokenizer_path)
    return select_id_and_text(docs, id_column, text_column).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
    )


def token_count(
    spark: SparkSession, text: Column, tokenizer_path: str | None = None
) -> Column:
    """Return a column expression for the number of tokens in ``text``."""
    definition = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def count(texts: pa.Array) -> pa.Array:
        return pa.array(
            get_or_build_cached(TokenCounter, definition.value).count(
                texts.fill_null("")
            )
        )

    return make_arrow_udf(spark, count, "long")(text)


class TokenCounter:
    """Counts tokens by running the pre-tokenizer followed by the BPE merge transducer."""

    def __init__(self, definition: str, max_transitions: int = MAX_TRANSITIONS) -> None:
        config = json.loads(definition)
        self.merger = MergeTransducer(config["model"], max_transitions)
        # Pre-tokenization does not need the vocabulary.
        config["model"] |= {"vocab": {}, "merges": []}
        self.splitter = PreTokenizer(json.dumps(config))

    def count(self, texts: pa.Array) -> np.ndarray:
        return np.hstack([self._count_block(block) for block in blocks(texts)])

    def _count_block(self, texts: pa.Array) -> np.ndarray:
        pre_tokens, n_pre_tokens = self.splitter.split(texts)
        data, offsets = flat_bytes(pre_tokens)
        symbols = data.astype(np.uint16)
        symbols[offsets[1:] - 1] |= _LAST_BYTE_FLAG
        prefix_sums = np.zeros(len(symbols) + 1, np.int32)
        state = 0
        for start in range(0, len(symbols), 2 * BLOCK_BYTES):
            segment = symbols[start : start + 2 * BLOCK_BYTES]
            totals, state = running_totals(
                self.merger.step, segment, self.merger.make_room(state)
            )
            prefix_sums[start + 1 : start + 1 + len(segment)] = (
                prefix_sums[start] + totals
            )
        return np.diff(prefix_sums[offsets[offsets_of(n_pre_tokens)]]).astype(np.int64)


class MergeTransducer:
    """Byte-pair encoding (BPE) as a deterministic transducer whose transitions count tokens.

    A state is the *pending* input, whose tokenization may still change with later bytes. A
    transition emits the tokens that have become final. There are too many states to enumerate, so
    each transition is compiled on first use, as in the lazy DFAs of regex engines.

    Compilation relies on the fact that a token sequence is a valid BPE tokenization if and only if
    every adjacent pair is (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
    """

    def __init__(self, model: dict, max_transitions: int) -> None:
        char_to_byte = {char: byte for byte, char in enumerate(byte_alphabet())}

        @cache
        def to_bytes(token: str) -> bytes:
            stem = token.removesuffix(model["end_of_word_suffix"])
            return bytes(char_to_byte[char] for char in stem) + _WORD_END * (
                stem != token
            )

        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {
            (to_bytes(a), to_bytes(b)): rank for rank, (a, b) in enumerate(merges)
        }
        self._tokens = {a + b for a, b in self._ranks}
        self._beginnings = {
            token[:size]
            for token in self._tokens
            for size in range(len(token.rstrip(_WORD_END)))
        } | {b""}
        self._max_transitions = max_transitions
        self._forget()

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and the number of tokens emitted for each state-symbol pair."""
        keys = states | symbols
        entries = self._table.take(_hash_to_slots(keys), axis=0)
        targets = entries[:, 1]
        misses = np.flatnonzero(entries[:, 0] != keys)
        if len(misses):
            cached, keys = self._transitions, keys[misses]
            targets[misses] = [
                cached[key] if key in cached else self._compile(key)
                for key in keys.tolist()
            ]
            self._table[_hash_to_slots(keys)] = np.column_stack([keys, targets[misses]])
        emitted = targets & _SYMBOL_MASK
        return targets - emitted, emitted

    def make_room(self, state: int) -> int:
        """Clear the transition cache if it is full, and return ``state``, remapped if needed."""
        if len(self._transitions) < self._max_transitions:
            return state
        state_id = state >> _SYMBOL_BITS
        pending = self._pending[state_id]
        starts = self._last_starts[state_id]
        self._forget()
        return self._state(pending, starts)

    def _forget(self) -> None:
        # Maps (state, symbol) to (next state, token count), each pair packed into one integer.
        self._transitions: dict[int, int] = {}
        # Direct-mapped cache of the last key and value used in each slot, for vectorised lookups.
        self._table = np.full((2**_SLOT_BITS, 2), -1)
        self._numbers = {b"": 0}
        self._pending = [b""]
        # For each state, the start offset of the last token in every prefix of its pending bytes.
        self._last_starts = [(0,)]
        self._neighbours: dict[bytes, bool] = {}

    def _state(self, pending: bytes, last_starts: tuple[int, ...]) -> int:
        state_id = self._numbers.setdefault(pending, len(self._numbers))
        if state_id == len(self._pending):
            self._pending.append(pending)
            self._last_starts.append(last_starts)
        return state_id << _SYMBOL_BITS

    def _compile(self, key: int) -> int:
        self._transitions[key] = target = self._target(
            key >> _SYMBOL_BITS, key & _SYMBOL_MASK
        )
        return target

    def _target(self, state_id: int, symbol: int) -> int:
        pending, starts = (
            self._pending[state_id] + bytes([symbol & 0xFF]),
            self._last_starts[state_id],
        )
        if pending[0] == SPECIAL_TOKEN_MARKER:
            # Skip the marker; the next byte is counted as the special token.
            return 0
        suffix = _WORD_END if symbol & _LAST_BYTE_FLAG else b""
        starts = (*starts, self._last_start(pending, starts, suffix))

        # The token containing the next byte starts at one of these positions. The common prefix
        # of the tokenizations up to each of them is final and can be emitted.
        positions = [len(pending)]
        if not suffix:
            positions = [
                i for i in range(len(pending) + 1) if pending[i:] in self._beginnings
            ]
        prefix_end = positions[0]
        for pos in positions:
            while pos != prefix_end:
                pos, prefix_end = (
                    (starts[pos], prefix_end) if pos > prefix_end else (prefix_end, pos)
                )
        emitted, pos = 0, prefix_end
        while pos:
            emitted, pos = emitted + 1, starts[pos]

        rest = pending[prefix_end:]
        if rest in self._numbers:
            return self._numbers[rest] << _SYMBOL_BITS | emitted
        return (
            self._state(
                rest, tuple(start - prefix_end for start in starts[prefix_end:])
            )
            | emitted
        )

    def _last_start(
        self, pending: bytes, starts: tuple[int, ...], suffix: bytes
    ) -> int:
        """Return the start offset of the last token in ``pending``.

        This is the token that forms a valid BPE pair with its predecessor.
        """
        for pos in range(len(pending) - 1):
            token = pending[pos:] + suffix
            if token in self._tokens and self._fit(
                pending[starts[pos] : pos] if pos else b"", token
            ):
                return pos
        return len(pending) - 1

    def _fit(self, prev_token: bytes, token: bytes) -> bool:
        key = prev_token + _WORD_END + token
        if key not in self._neighbours:
            self._neighbours[key] = self._merged(prev_token + token)[-1] == token
        return self._neighbours[key]

    def _merged(self, text: bytes) -> list[bytes]:
        size = len(text.rstrip(_WORD_END))
        parts = [text[i : i + 1] for i in range(size - 1)] + [text[size - 1 :]]
        while len(parts) > 1:
            ranks = [self._ranks.get(pair, math.inf) for pair in pairwise(parts)]
            if (min_rank := min(ranks)) == math.inf:
                break
            pos = ranks.index(min_rank)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
