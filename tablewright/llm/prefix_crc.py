"""Compute the CRC-32 of any byte span from prefix CRCs built in a single scan.

A CRC register is linear over GF(2): its value after ``a + b`` is its value after ``a``, shifted by
``len(b)`` zero bytes, XOR its value after ``b`` alone. Shifting the register at the start of a span
by the span's length therefore cancels all earlier bytes in the register at its end.
"""

from __future__ import annotations

from functools import cache

import numpy as np

# The reflected CRC-32 polynomial, and the register's initial value and final XOR mask.
_POLYNOMIAL = np.uint32(0xEDB88320)
_ALL_ONES = np.uint32(0xFFFFFFFF)

# Bytes per lane of the vectorised scan. Also the radix of the shift lookup tables.
_LANE_BITS = 6
_LANE = 2**_LANE_BITS


class PrefixCrcs:
    """The CRC register for every prefix of ``data``, from empty to the full input."""

    def __init__(self, data: np.ndarray) -> None:
        lanes = np.zeros((len(data) // _LANE + 1, _LANE), np.uint8)
        lanes.ravel()[: len(data)] = data
        self._within_lane = np.zeros((_LANE + 1, len(lanes)), np.uint32)
        for offset, column in enumerate(np.ascontiguousarray(lanes.T)):
            self._within_lane[offset + 1] = _read_byte(
                self._within_lane[offset], column
            )

        self._before_lane = np.append(np.uint32(0), self._within_lane[-1, :-1])
        for stride in (2**power for power in range((len(lanes) - 1).bit_length())):
            preceding = self._before_lane[:-stride]
            self._before_lane[stride:] ^= shift(
                preceding, np.full(len(preceding), stride * _LANE)
            )

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the CRC register for each prefix length in ``positions``."""
        lane = positions >> _LANE_BITS
        offset = positions & (_LANE - 1)
        return self._within_lane[offset, lane] ^ shift(self._before_lane[lane], offset)


def span_crcs(
    start_crcs: np.ndarray, end_crcs: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the CRC-32 of each span from its length and the prefix CRCs at its start and end."""
    return end_crcs ^ shift(start_crcs ^ _ALL_ONES, lengths) ^ _ALL_ONES


def shift(registers: np.ndarray, n_bytes: np.ndarray, place: int = 0) -> np.ndarray:
    """Return each register advanced by ``n_bytes * 64 ** place`` zero bytes."""
    table = _shift_table(place)
    row_offsets = (n_bytes & (_LANE - 1)) << 8
    register_bytes = np.ascontiguousarray(registers, "<u4").view(np.uint8)
    shifted = table[0].take(row_offsets + register_bytes[::4])
    for byte in range(1, 4):
        shifted ^= table[byte].take(row_offsets + register_bytes[byte::4])
    if len(remaining := np.flatnonzero(n_bytes >= _LANE)):
        shifted[remaining] = shift(
            shifted[remaining], n_bytes[remaining] >> _LANE_BITS, place + 1
        )
    return shifted


@cache
def _shift_table(place: int) -> np.ndarray:
    """Build the shift table for one base-64 place, keyed by register byte, digit and byte value."""
    values = np.arange(256, dtype=np.uint32)
    rows = [np.concatenate([values << np.uint32(8 * byte) for byte in range(4)])]
    half_shift = np.full(len(rows[0]), _LANE // 2)
    while len(rows) < _LANE:
        if place:
            rows.append(
                shift(shift(rows[-1], half_shift, place - 1), half_shift, place - 1)
            )
        else:
            rows.append(_read_byte(rows[-1], np.uint8(0)))
    return np.reshape(rows, (_LANE, 4, 256)).transpose(1, 0, 2).reshape(4, -1)


def _read_byte(registers: np.ndarray, byte: np.ndarray) -> np.ndarray:
    return _byte_table().take(
        registers.astype(np.uint8) ^ byte
    ) ^ registers >> np.uint32(8)


@cache
def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = table >> np.uint32(1) ^ (table & np.uint32(1)) * _POLYNOMIAL
    return table
