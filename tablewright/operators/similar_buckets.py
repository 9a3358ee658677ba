"""Per-partition candidate pair generation for the similarity join in ``similar``."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate number of pairs filtered at once, and of characters per output batch.
SCREENED_PAIRS = 2**18
BATCH_CHARACTERS = 2**22

# A string's row index and its remainder after shared segments and affixes are removed.
Member = tuple[int, str]


def candidate_pairs(
    batches: Iterable[pa.RecordBatch], k: int, bucket_pairs: int
) -> Iterator[pa.RecordBatch]:
    """Yield pairs of an indexed string ``a`` and a probe ``b`` that may be within ``k`` edits.

    The input must be sorted by bucket. Every character flips one bit of its string's signature. A
    substitution thus changes at most two bits, and an insertion or deletion changes one bit and the
    length, which prunes most pairs in a bucket.
    """
    for entries in _align_batches_to_buckets(batches):
        texts = entries["text"].combine_chunks()
        remainders = entries["rest"].to_numpy().tolist()
        lengths = np.array(list(map(len, remainders)))
        code_points = np.frombuffer(
            "".join(["\0", *remainders]).encode("utf-32-le"), np.uint32
        )
        prefix_xor = np.bitwise_xor.accumulate(np.uint64(1) << code_points % 64)
        signatures = (
            prefix_xor[lengths.cumsum()] ^ prefix_xor[lengths.cumsum() - lengths]
        )
        candidates, n_candidates = [], 0
        for indexed, probes in _split_large_buckets(
            entries, remainders, k, bucket_pairs
        ):
            max_hamming = (
                (2 * k - lengths[probes] + lengths[indexed[0]])
                .clip(0, 64)
                .astype(np.uint8)
            )
            step = max(SCREENED_PAIRS // len(probes), 1)
            for start in range(0, len(indexed), step):
                diff_bits = (
                    signatures[indexed[start : start + step], None] ^ signatures[probes]
                )
                a, b = np.nonzero(np.bitwise_count(diff_bits) <= max_hamming)
                candidates.append((indexed[start + a], probes[b]))
                n_candidates += len(a)
                if n_candidates > SCREENED_PAIRS:
                    yield from _to_text_pair_batches(texts, candidates)
                    candidates, n_candidates = [], 0
        if n_candidates:
            yield from _to_text_pair_batches(texts, candidates)


def _align_batches_to_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup record batches into tables that end on bucket boundaries."""
    pending = []
    for batch in filter(len, batches):
        buckets = batch["bucket"].to_numpy()
        if boundary := int(np.searchsorted(buckets, buckets[-1])):
            yield pa.Table.from_batches([*pending, batch[:boundary]])
            pending = []
        pending.append(batch[boundary:])
    if pending:
        yield pa.Table.from_batches(pending)


def _split_large_buckets(
    entries: pa.Table, remainders: list[str], k: int, bucket_pairs: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the indexed and probe row positions of each bucket, splitting oversized buckets."""
    buckets = entries["bucket"].to_numpy()
    starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
    ends = np.r_[starts[1:], len(buckets)]
    probe_starts = ends - np.add.reduceat(
        entries["is_probe"].to_numpy().astype(int), starts
    )
    bounds = np.column_stack([starts, probe_starts, ends])[
        (starts < probe_starts) & (probe_starts < ends)
    ]
    for start, probe_start, end in bounds.tolist():
        if (probe_start - start) * (end - probe_start) <= bucket_pairs:
            yield np.arange(start, probe_start), np.arange(probe_start, end)
        else:
            indexed = list(enumerate(remainders[start:probe_start], start))
            probes = list(enumerate(remainders[probe_start:end], probe_start))
            yield from _split_bucket(indexed, probes, k, bucket_pairs)


def _split_bucket(
    indexed: list[Member], probes: list[Member], k: int, bucket_pairs: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Recursively split a bucket by shared segments until sub-buckets are small or unsplittable."""
    is_oversized = len(indexed) * len(probes) > bucket_pairs
    if is_oversized:
        indexed, probes = _strip_common_affixes(indexed, list(set(probes)))
    length = len(indexed[0][1])
    if not is_oversized or length <= k:
        yield tuple(np.array([row for row, _ in side]) for side in (indexed, probes))
        return
    probes_by_length_diff = defaultdict(list)
    for probe in probes:
        probes_by_length_diff[len(probe[1]) - length].append(probe)
    segment_bounds = [i * length // (k + 1) for i in range(k + 2)]
    for i, (start, end) in enumerate(itertools.pairwise(segment_bounds)):
        sub_buckets = defaultdict(lambda: ([], []))
        for row, remainder in indexed:
            sub_buckets[remainder[start:end]][0].append(
                (row, remainder[:start] + remainder[end:])
            )
        for length_diff, members in probes_by_length_diff.items():
            for shift in range(
                max(-i, length_diff - k + i), min(i, length_diff + k - i) + 1
            ):
                low, high = start + shift, end + shift
                for row, remainder in members:
                    if sub_bucket := sub_buckets.get(remainder[low:high]):
                        sub_bucket[1].append((row, remainder[:low] + remainder[high:]))
        for sub_bucket in filter(all, sub_buckets.values()):
            yield from _split_bucket(*sub_bucket, k, bucket_pairs)


def _strip_common_affixes(*sides: list[Member]) -> Iterable[list[Member]]:
    """Strip the prefix and suffix common to all members."""
    texts = [text for side in sides for _, text in side]
    prefix_len = len(commonprefix(texts))
    suffix_len = min(
        len(commonprefix([text[::-1] for text in texts])),
        min(map(len, texts)) - prefix_len,
    )
    if prefix_len == suffix_len == 0:
        return sides
    return [
        [(row, text[prefix_len : len(text) - suffix_len]) for row, text in side]
        for side in sides
    ]


def _to_text_pair_batches(
    texts: pa.Array, candidates: list[tuple[np.ndarray, ...]]
) -> Iterator[pa.RecordBatch]:
    """Convert row index pairs to string pairs, batching by character count to bound batch size."""
    a, b = map(np.concatenate, zip(*candidates))
    batch_ids = (
        pc.utf8_length(texts).to_numpy()[b].cumsum(dtype=int) // BATCH_CHARACTERS
    )
    boundaries = np.flatnonzero(np.diff(batch_ids)) + 1
    for left, right in zip(np.split(a, boundaries), np.split(b, boundaries)):
        yield pa.record_batch([texts.take(left), texts.take(right)], ["a", "b"])
