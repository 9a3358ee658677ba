"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tablewright.llm.tasks import flat_bytes, offsets_of

SPACE = ord(" ")

# Byte translation tables for normalizing text. Any byte mapped to a space is a word delimiter.
CASE_PRESERVING_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
ASCII_LOWERCASE_TABLE = CASE_PRESERVING_TABLE.lower()
_STRIP_PUNCTUATION_TABLE = bytes(
    SPACE if byte < SPACE or chr(byte) in string.punctuation else byte
    for byte in range(256)
)

# The five primes of the XXH64 specification.
_P1, _P2, _P3, _P4, _P5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, indexed consecutively across the batch.

    ``data`` holds each word followed by one space, word ``i`` starts at ``starts[i]``, and text
    ``t`` contains the words in the range ``[first[t], first[t + 1])``.
    """

    data: np.ndarray
    starts: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return the XXH64 hash of each word."""
        return xxh64(self.data, self.starts[:-1], np.diff(self.starts) - 1, seed)

    def run_hashes(
        self, begin: np.ndarray, end: np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Return the XXH64 hash of the space-joined words in each range ``[begin, end)``."""
        starts = self.starts[begin]
        return xxh64(self.data, starts, self.starts[end] - starts - 1, seed)


def split_words(
    texts: pa.Array, translation_table: bytes = CASE_PRESERVING_TABLE
) -> Words:
    """Apply ``translation_table`` and split ``texts`` into words on ASCII whitespace."""
    raw, offsets = space_terminated_bytes(texts)
    data = translate(raw, translation_table)
    mask = data != SPACE
    boundaries = np.flatnonzero(np.diff(mask, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    mask[ends] = True
    return Words(
        data[mask], offsets_of(ends - starts + 1), np.searchsorted(starts, offsets)
    )


def split_terms(texts: pa.Array) -> Words:
    """Split ``texts`` into lowercase words, treating ASCII punctuation as whitespace."""
    return split_words(pc.utf8_lower(texts), _STRIP_PUNCTUATION_TABLE)


def space_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Append a space to each text and return the concatenated bytes and the text offsets."""
    return flat_bytes(pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" "))


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through ``table``. This is faster than NumPy indexing."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def xxh64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    """Compute the XXH64 hash of each span of ``data``, vectorized for spans under 32 bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = lengths.astype(np.uint64) + _P5 + np.uint64(seed)
    short_lengths = np.where(lengths < 32, lengths, 0)

    for offset in (0, 8, 16):
        rows = np.flatnonzero(short_lengths >= offset + 8)
        lane = _rotate_left(uint64_view[starts[rows] + offset] * _P2, 31) * _P1
        hashes[rows] = _rotate_left(hashes[rows] ^ lane, 27) * _P1 + _P4
    rows = np.flatnonzero(short_lengths & 4 != 0)
    lane = uint64_view[starts[rows] + (short_lengths[rows] & 24)] & np.uint64(
        0xFFFFFFFF
    )
    hashes[rows] = _rotate_left(hashes[rows] ^ lane * _P1, 23) * _P2 + _P3
    tail_starts = starts + (short_lengths & 28)
    tail_lengths = short_lengths & 3
    for offset in range(3):
        rows = np.flatnonzero(tail_lengths > offset)
        lane = data[tail_starts[rows] + offset].astype(np.uint64)
        hashes[rows] = _rotate_left(hashes[rows] ^ lane * _P5, 11) * _P1
    hashes = xxh64_avalanche(hashes)

    rows = np.flatnonzero(lengths >= 32)
    buffer = data.tobytes()
    spans = zip(starts[rows].tolist(), (starts[rows] + lengths[rows]).tolist())
    long_hashes = (
        xxhash.xxh64_intdigest(buffer[start:end], seed) for start, end in spans
    )
    hashes[rows] = np.fromiter(long_hashes, np.uint64, len(rows))
    return hashes


def xxh64_avalanche(values: np.ndarray) -> np.ndarray:
    """Apply the XXH64 finalizer, a bijective mix where each input bit affects every output bit."""
    values = (values ^ values >> np.uint64(33)) * _P2
    values = (values ^ values >> np.uint64(29)) * _P3
    return values ^ values >> np.uint64(32)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << np.uint64(bits) | values >> np.uint64(64 - bits)
