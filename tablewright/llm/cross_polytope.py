"""Cross-polytope hashing (Andoni et al., "Practical and optimal LSH for angular distance", 2015).

Each hash applies a pseudo-random rotation to a unit vector (three rounds of random sign flips and
the fast Hadamard transform) and returns the nearest signed axis. A bucket id concatenates several
hashes. The larger a query's projection onto an axis, the more likely its neighbours hash to that
axis. This gives each bucket a *cost* for the query: the negative log of its estimated probability.
A query probes its own bucket and all buckets within a cost budget, at most ``exp(budget)`` of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tablewright.llm.tasks import ranges

# Shorter vectors are zero-padded because low dimensions allow only a few distinct rotations.
MIN_DIMENSIONS = 16

# Increase in an axis's log odds per standard deviation of the query's projection onto it.
SHARPNESS = 2.0

_ROUNDS = 3
_CACHED_COMPONENTS = 2**16


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unscaled Hadamard transform to each column. Its length must be a power of two."""
    length = len(columns)
    source = columns.copy()
    target = np.empty(columns.shape, columns.dtype)
    for n_groups in (2**power for power in range(length.bit_length() - 1)):
        pairs = source.reshape(n_groups, 2, -1)
        results = target.reshape(n_groups, 2, -1)
        np.add(pairs[:, 0], pairs[:, 1], out=results[:, 0])
        np.subtract(pairs[:, 0], pairs[:, 1], out=results[:, 1])
        source, target = target, source
    return source


@dataclass(frozen=True)
class HashTable:
    """An LSH table, defined by the per-round rotation ``signs`` and bit width of each hash.

    A ``b``-bit hash uses the first ``2 ** (b - 1)`` axes, in both directions.
    """

    signs: np.ndarray
    widths: tuple[int, ...]

    @classmethod
    def drawn(cls, dimensions: int, n_bits: int, rng: np.random.Generator) -> HashTable:
        """Create a random table of ``2 ** n_bits`` buckets, using as few hashes as possible."""
        padded_dims = max(1 << (dimensions - 1).bit_length(), MIN_DIMENSIONS)
        n_hashes = -(-n_bits // padded_dims.bit_length())
        widths = tuple(len(bits) for bits in np.array_split(range(n_bits), n_hashes))
        return cls(
            rng.choice(np.float32([-1, 1]), (n_hashes, _ROUNDS, padded_dims, 1)), widths
        )

    @property
    def n_bits(self) -> int:
        return sum(self.widths)

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each unit vector."""
        buckets = np.zeros(len(unit_vectors), np.int64)
        chunk_size = max(_CACHED_COMPONENTS // unit_vectors.shape[1], 64)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(unit_vectors), chunk_size)
        ):
            for width, projections in zip(
                self.widths, self._extents(unit_vectors[chunk])
            ):
                buckets[chunk] = buckets[chunk] << width | projections.argmax(axis=1)
        return buckets

    def budgets_needed(self, queries: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Return the minimum budget each query needs to probe its entry in ``buckets``."""
        total_cost = np.zeros(len(queries))
        remaining_bits = self.n_bits
        for width, costs in zip(self.widths, self._costs(queries)):
            remaining_bits -= width
            total_cost += costs[
                np.arange(len(queries)), buckets >> remaining_bits & (1 << width) - 1
            ]
        return total_cost * (buckets != self.buckets(queries))

    def probes(
        self,
        queries: np.ndarray,
        budget: float,
        n_bits: int,
        prefix: int = 0,
        prefix_bits: int = 0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ascending query indices and the leading ``n_bits`` of the buckets they probe.

        Only buckets that start with ``prefix`` are returned. Bucket ids are built one hash at a
        time, extending each partial id only with the axes that fit within the remaining budget.
        """
        costs_by_hash = list(self._costs(queries))
        remaining_budget = (
            np.maximum(budget - sum(costs.min(axis=1) for costs in costs_by_hash), 0)
            + 1e-6
        )
        query_indices = np.arange(len(queries))
        codes = np.zeros(len(queries), np.int64)
        code_bits = 0
        for width, costs in zip(self.widths, costs_by_hash):
            if code_bits >= n_bits:
                break
            axes = np.argsort(costs, axis=1)
            extra_costs = np.take_along_axis(costs, axes, axis=1) - costs.min(
                axis=1, keepdims=True
            )
            # Offset each query's row so that all rows can be searched as one sorted array.
            row_offset = extra_costs.max() + 2
            flat_costs = (
                extra_costs + row_offset * np.arange(len(queries))[:, None]
            ).ravel()
            limits = (
                np.minimum(remaining_budget, row_offset - 1)
                + row_offset * query_indices
            )
            n_axes = np.searchsorted(flat_costs, limits, side="right") - (
                query_indices << width
            )
            selected = ranges(query_indices << width, n_axes)
            query_indices = selected >> width
            code_bits = code_bits + width
            codes = np.repeat(codes, n_axes) << width | axes.take(selected)
            remaining_budget = np.maximum(
                np.repeat(remaining_budget, n_axes) - extra_costs.take(selected), 0
            )
            if code_bits - width < prefix_bits:
                shared_bits = min(code_bits, prefix_bits)
                matches = (
                    codes >> code_bits - shared_bits
                    == prefix >> prefix_bits - shared_bits
                )
                query_indices = query_indices[matches]
                codes = codes[matches]
                remaining_budget = remaining_budget[matches]
        return query_indices, codes >> code_bits - n_bits

    def _extents(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """For each hash, yield the projections onto each signed axis, in standard deviations."""
        padded = np.zeros((self.signs.shape[2], len(unit_vectors)), np.float32)
        padded[: unit_vectors.shape[1]] = unit_vectors.T / len(padded)
        for round_signs, width in zip(self.signs, self.widths):
            rotated = padded
            for signs in round_signs:
                rotated = hadamard_transform(rotated * signs)
            projections = rotated[: 2 ** (width - 1)].T
            yield np.ascontiguousarray(np.hstack([projections, -projections]))

    def _costs(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        for projections in self._extents(queries):
            log_odds = SHARPNESS * projections.astype(np.float64)
            yield np.log(np.exp(log_odds).sum(axis=1, keepdims=True)) - log_odds
