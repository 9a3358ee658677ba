"""A tokenizer's normaliser and split pattern, compiled into a byte-level finite-state transducer.

The pattern splits a text into pre-tokens (*pieces*): words, single digits, runs of symbols and
English contractions. The state at each byte depends on all preceding bytes, but the transducer is
not run sequentially. Each input chunk defines a map from start state to end state. These maps
compose, so a parallel prefix scan over them computes all states at once.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from enum import IntEnum
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tablewright.llm.tasks import (
    BLOCK_BYTES,
    binary_array,
    blocks,
    flat_bytes,
    offsets_of,
)
from tablewright.llm.words import space_terminated_bytes, translate

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Never occurs in valid UTF-8. Followed by a continuation byte, it encodes a special token.
SPECIAL_TOKEN_MARKER = 0xFF

_GROUP_BYTES = 12 * 2**20

# The settings that the transducers implement, as they appear in the tokenizer JSON.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

Kind = IntEnum(
    "Kind", "SPACE DIGIT SIGN QUOTE CONTINUATION LETTER STMD RV E L", start=0
)
State = IntEnum("State", "BETWEEN WORD SIGNS QUOTE QUOTE_RV QUOTE_L", start=0)

_CONTRACTION_ENDS = [
    (State.QUOTE, Kind.STMD),
    (State.QUOTE_RV, Kind.E),
    (State.QUOTE_L, Kind.L),
]

# Transition output flags: a piece starts at the current byte, or at the previous byte.
_HERE, _BEFORE = 1, 2


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, by default ``DEFAULT_TOKENIZER`` in ``TOKENIZER_DIR``.

    Only lower-casing BPE tokenizers with an end-of-word suffix can be compiled. Others raise
    ``ValueError``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    model = config["model"]
    if (
        (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        or (config["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
        or not model.get("end_of_word_suffix")
        or any(
            map(model.get, ["dropout", "continuing_subword_prefix", "ignore_merges"])
        )
        or any(
            token["normalized"] or token["single_word"]
            for token in config["added_tokens"]
        )
        or len(config["added_tokens"]) > 64
    ):
        raise ValueError(
            f"{path} is not a lower-casing byte-pair encoding with word ends"
        )
    return definition


def byte_alphabet() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary."""
    is_visible = [chr(byte).isprintable() and chr(byte) != " " for byte in range(256)]
    substitutes = iter(range(256, 512))
    return [chr(byte if is_visible[byte] else next(substitutes)) for byte in range(256)]


def _transition(state: State, kind: Kind) -> tuple[State, int]:
    """Return the next state and output flags of the split pattern's deterministic transducer."""
    if kind == Kind.CONTINUATION:
        return state, 0
    if state == State.QUOTE and kind in (Kind.RV, Kind.L):
        return State.QUOTE_RV if kind == Kind.RV else State.QUOTE_L, 0
    if (state, kind) in _CONTRACTION_ENDS:
        return State.BETWEEN, 0
    if state in (State.QUOTE_RV, State.QUOTE_L):
        next_state, flags = _transition(State.WORD, kind)
        return next_state, flags | _BEFORE
    if kind >= Kind.LETTER:
        return State.WORD, 0 if state == State.WORD else _HERE
    if kind in (Kind.SPACE, Kind.DIGIT):
        return State.BETWEEN, _HERE if kind == Kind.DIGIT else 0
    if state in (State.SIGNS, State.QUOTE):
        return State.SIGNS, 0
    return State.QUOTE if kind == Kind.QUOTE else State.SIGNS, _HERE


class StateMaps:
    """Lookup tables of all reachable state maps and their compositions, indexed by map id."""

    def __init__(self) -> None:
        kind_maps = [
            tuple(_transition(state, kind)[0] for state in State) for kind in Kind
        ]
        maps = list(dict.fromkeys(kind_maps))
        for known_map in maps:
            maps += {_compose(known_map, kind_map) for kind_map in kind_maps} - set(
                maps
            )
        map_ids = {state_map: i for i, state_map in enumerate(maps)}

        self.of_kind = bytes(map_ids[state_map] for state_map in kind_maps).ljust(256)
        # Indexed by [second, first], matching two adjacent bytes read as a little-endian uint16.
        self.composed = np.array(
            [[map_ids[_compose(a, b)] for a in maps] for b in maps], np.uint8
        )
        self.composed = np.pad(self.composed, [(0, 0), (0, 256 - len(maps))])
        self.applied = np.array(maps, np.uint8)

    def scan(self, map_ids: np.ndarray, state: int) -> tuple[np.ndarray, int]:
        """Return each chunk's start state and the final state, given consecutive chunks' map ids.

        The up-sweep composes adjacent chunks pairwise. In the down-sweep, each left half starts in
        its parent's state, and each right half starts in the left half's end state.
        """
        if len(map_ids) == 1:
            return np.array([state], np.uint8), self.applied[map_ids[0], state]
        padded = map_ids
        if len(map_ids) % 2:
            padded = np.append(map_ids, np.uint8(self.of_kind[Kind.CONTINUATION]))
        pair_states, final_state = self.scan(
            self.composed.take(padded.view("<u2")), state
        )
        states = np.repeat(pair_states, 2)
        states[1::2] = self.applied.take(
            padded[::2] * np.uint16(len(State)) + pair_states
        )
        return states[: len(map_ids)], final_state


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


class PreTokenizer:
    """Splits texts into exactly the same pieces as the ``tokenizers`` library.

    Unicode versions differ between libraries, so each character is classified by probing
    ``tokenizers`` on its first occurrence, and the result is cached.
    """

    def __init__(self, definition: str) -> None:
        self.library = Tokenizer.from_str(definition)
        added_tokens = self.library.get_added_tokens_decoder()
        self.special_ids = {
            bytes([SPECIAL_TOKEN_MARKER, 0x80 + i]): id_
            for i, id_ in enumerate(added_tokens)
        }
        self._marks = {
            added_tokens[id_].content: marker
            for marker, id_ in self.special_ids.items()
        }

        self._maps = StateMaps()
        flags = (_transition(state, kind)[1] for state in State for kind in Kind)
        self._emitted = bytes(flags).ljust(256)
        ascii_kinds = bytes(self._probe_kind(chr(byte)) for byte in range(128))
        self._kind_of_byte = ascii_kinds + bytes(
            [Kind.CONTINUATION] * 127 + [Kind.SIGN]
        )
        self._probed, self._simple = np.zeros((2, 0x110000), bool)
        self._kind_of_character = np.zeros(0x110000, np.uint8)

    def per_piece(
        self, texts: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """For each block of ``texts``, yield one value per piece and each text's offset into them.

        Pieces are deduplicated within each group of blocks before ``compute`` maps them to values.
        """
        for group in blocks(texts, _GROUP_BYTES):
            pieces, counts = zip(*map(self.split, blocks(group)))
            # Dictionary encoding drops empty chunks, so the indices are re-sliced per block below.
            encoded = pa.chunked_array(pieces).dictionary_encode().combine_chunks()
            del pieces
            values = pa.concat_arrays(
                [compute(block) for block in blocks(encoded.dictionary)]
            )
            start = 0
            for offsets in map(offsets_of, counts):
                yield values.take(encoded.indices.slice(start, offsets[-1])), offsets
                start += offsets[-1]

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pieces of all ``texts`` as a flat array, and the piece count per text."""
        data, offsets = space_terminated_bytes(self._normalised(texts))
        kinds = translate(data, self._kind_of_byte)
        positions, code_points = self._wide_characters(data)
        kinds[positions] = self._kind_of_character[code_points]
        multibyte_spaces = positions[kinds[positions] == Kind.SPACE]
        kinds[multibyte_spaces + 1] = kinds[
            multibyte_spaces[data[multibyte_spaces] >= 0xE0] + 2
        ] = Kind.SPACE

        states = np.empty_like(kinds)
        state = State.BETWEEN
        for start in range(0, len(kinds), BLOCK_BYTES):
            block = slice(start, start + BLOCK_BYTES)
            states[block], state = self._maps.scan(
                translate(kinds[block], self._maps.of_kind), state
            )
        flags = translate(states * np.uint8(len(Kind)) + kinds, self._emitted)
        is_piece_start = flags & _HERE != 0
        is_piece_start[:-1] |= flags[1:] >= _BEFORE

        non_space = kinds != int(Kind.SPACE)
        bounds = np.flatnonzero(np.append(is_piece_start[non_space], True))
        counts = np.diff(np.searchsorted(np.flatnonzero(is_piece_start), offsets))
        return binary_array(data[non_space], bounds), counts

    def _normalised(self, texts: pa.Array) -> pa.Array:
        """Normalise by lower-casing, falling back to ``tokenizers`` for texts that need more."""
        data, offsets = flat_bytes(texts)
        positions, code_points = self._wide_characters(data)
        fallback_positions = positions[~self._simple[code_points]].tolist()
        for token in self._marks:
            fallback_positions += [
                match.start() for match in re.finditer(re.escape(token.encode()), data)
            ]
        lowercased = pc.utf8_lower(texts).cast(pa.binary())
        if not fallback_positions:
            return lowercased
        normalised = lowercased.to_pylist()
        for row in np.unique(
            np.searchsorted(offsets, fallback_positions, side="right") - 1
        ):
            normalised[row] = self._normalised_by_library(texts[row].as_py())
        return pa.array(normalised, pa.binary())

    def _normalised_by_library(self, text: str) -> bytes:
        special_pattern = "|".join(
            map(re.escape, sorted(self._marks, key=len, reverse=True))
        )
        parts = re.split(f"({special_pattern})", text) if special_pattern else [text]
        normalise = self.library.normalizer.normalize_str
        return b" ".join(
            self._marks.get(part) or normalise(part).encode() for part in parts
        )

    def _wide_characters(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte position and code point of each non-ASCII character, probing new ones."""
        positions = np.flatnonzero((data >= 0xC0) & (data != SPECIAL_TOKEN_MARKER))
        lead_bytes = data[positions].astype(np.int32)
        n_bytes = 2 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
        code_points = lead_bytes & (0x7F >> n_bytes)
        for i in range(1, 4):
            continuation_bits = data.take(positions + i, mode="clip") & 0x3F
            code_points = np.where(
                i < n_bytes, code_points << 6 | continuation_bits, code_points
            )
        for code_point in np.unique(code_points[~self._probed[code_points]]).tolist():
            self._kind_of_character[code_point] = self._probe_kind(chr(code_point))
            self._simple[code_point] = self._probe_simple(chr(code_point))
            self._probed[code_point] = True
        return positions, code_points

    def _probe_kind(self, character: str) -> Kind:
        for kind in (Kind.STMD, Kind.RV, Kind.E, Kind.L):
            if character in kind.name.lower():
                return kind
        pre_tokenize = self.library.pre_tokenizer.pre_tokenize_str
        if not pre_tokenize(character):
            return Kind.SPACE
        if len(pre_tokenize("a" + character)) == 1:
            return Kind.LETTER
        if len(pre_tokenize("!" + character)) == 1:
            return Kind.QUOTE if character == "'" else Kind.SIGN
        return Kind.DIGIT

    def _probe_simple(self, character: str) -> bool:
        """Return whether lower-casing alone normalises the character in any context."""
        may_compose = unicodedata.category(character) in (
            "Mn",
            "Mc",
            "Me",
            "Cn",
        ) or unicodedata.name(character, "").startswith(
            ("HANGUL JUNGSEONG", "HANGUL JONGSEONG")
        )
        normalised = self.library.normalizer.normalize_str(character)
        return not may_compose and normalised in (" ", pc.utf8_lower(character).as_py())
