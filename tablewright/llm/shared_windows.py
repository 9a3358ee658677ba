"""Find candidate duplicate spans across documents by hash, for later word-by-word verification.

Every window of consecutive words is hashed. When a hash occurs in two documents, the occurrence in
the earlier one is the *reference* and the later one is a *candidate*. Both get the same ``home``,
a key identifying the segment of the earlier document that contains the window.

There are as many windows as words, so they are shuffled as packed arrays rather than rows.
Duplicates within a block of documents are resolved before the shuffle. This limits skew: a passage
shared by a third of the corpus sends only one document's windows per block, and has one ``home``
per block.

Every duplicate window becomes a candidate, but after a hash collision its ``home`` segment may
contain different words. ``find_first_occurrences`` finds the true reference for such windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, octet_length, zeroifnull

from tablewright.llm.corpus import get_shuffle_partitions
from tablewright.llm.tasks import (
    binary_array,
    flat_bytes,
    map_batches,
    offsets_of,
    ranges,
    with_memory_release,
    iter_row_blocks,
    run_bounds,
)
from tablewright.llm.words import Words, xxh64_avalanche, split_words

# Bytes of text whose windows are sorted together: per block before the shuffle, per bucket after.
SORT_BLOCK_BYTES = 8 * 2**20

# Maximum windows per home segment, so that one long document cannot overload a shard.
HOME_WINDOWS = 4096

_UNSETTLED, _CANDIDATE, _REFERENCE = range(3)
_PACKED_SCHEMA = (
    "bucket int, role int, keys binary, docs binary, versions binary, places binary"
)
_SPANS_SCHEMA = "doc_id long, version short, home long, is_reference boolean, start int, n_windows int"

_PREFILTER_SLOTS = np.uint64(2**24)


class Records(NamedTuple):
    """Columnar window records: key (hash, later ``home``), document, version and word position."""

    keys: np.ndarray
    docs: np.ndarray
    versions: np.ndarray
    places: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.Table, role: int, id_type: type) -> Records:
        rows = packed.filter(pc.field("role") == role)
        columns = (flat_bytes(rows[name].combine_chunks())[0] for name in cls._fields)
        return cls(
            *map(np.ndarray.view, columns, [np.uint64, id_type, np.int16, np.int32])
        )

    def take(self, rows: np.ndarray) -> Records:
        return Records(*(column[rows] for column in self))

    def pack(self, role: int, n_buckets: int) -> pa.RecordBatch:
        """Pack one row per bucket, bucketing unresolved records by hash and others by document."""
        hashes = (
            self.keys
            if role == _UNSETTLED
            else xxh64_avalanche(self.docs.astype(np.uint64))
        )
        buckets = (hashes % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))
        order = np.argsort(buckets, kind="stable")
        bounds = run_bounds(buckets[order])
        bucket_ids = buckets[order[bounds[:-1]]].astype(np.int32)
        columns = [binary_array(column[order], bounds) for column in self]
        names = ["bucket", "role", *self._fields]
        return pa.record_batch(
            [bucket_ids, np.full_like(bucket_ids, role), *columns], names
        )


def find_shared_spans(texts: DataFrame, window: int, hash_bits: int = 64) -> DataFrame:
    """Return each text's shared spans: ``start``, ``n_windows``, ``home`` and ``is_reference``.

    ``texts`` must have non-null ``doc_id``, ``text`` and ``version`` columns. ``version`` is a
    ``short`` that distinguishes texts with the same id.
    """
    has_long_ids = bool_or(col("doc_id").try_cast("int").isNull())
    n_bytes, has_long_ids = texts.agg(
        zeroifnull(F.sum(octet_length("text"))), has_long_ids
    ).first()
    n_buckets = max(
        get_shuffle_partitions(texts.sparkSession), n_bytes // SORT_BLOCK_BYTES
    )
    id_type = np.int64 if has_long_ids else np.int32

    def apply_per_bucket(
        packed: DataFrame, compute: Callable, schema: str
    ) -> DataFrame:
        buckets = packed.repartitionById(n_buckets, "bucket").groupBy("bucket")
        return buckets.applyInArrow(
            lambda table: with_memory_release(compute)(table, id_type), schema
        )

    options = {
        "window": window,
        "n_buckets": n_buckets,
        "id_type": id_type,
        "hash_bits": hash_bits,
    }
    by_hash = map_batches(texts, partial(_hash_blocks, **options), _PACKED_SCHEMA)
    by_document = apply_per_bucket(
        by_hash, partial(_resolve_bucket, n_buckets=n_buckets), _PACKED_SCHEMA
    )
    return apply_per_bucket(by_document, _merge_windows_into_spans, _SPANS_SCHEMA)


def find_first_occurrences(
    texts: DataFrame, passages: DataFrame, window: int
) -> DataFrame:
    """Return each ``passage`` in ``passages`` with the smallest ``doc_id`` that contains it.

    A passage is one window with a space after each word. Windows are matched on their exact words.
    A fixed-size hash prefilter avoids building the text of most non-matching windows.
    """

    def compute_slots(block: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        words = split_words(block)
        starts, hashes = _window_hashes(words, window)
        return words, starts, (hashes % _PREFILTER_SLOTS).astype(np.int32)

    def iter_passage_slots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"slot": compute_slots(batch["passage"])[2]})
            for batch in batches
        )

    def prefilter_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for docs in iter_row_blocks(batches, "text"):
            words, starts, slots = compute_slots(docs["text"])
            starts = starts[broadcast_mask.value[slots]]
            sizes = words.starts[starts + window] - words.starts[starts]
            window_texts = binary_array(
                words.data[ranges(words.starts[starts], sizes)], offsets_of(sizes)
            )
            doc_ids = docs["doc_id"].take(words.text_numbers()[starts])
            yield pa.record_batch({"passage": window_texts, "doc_id": doc_ids})

    passages = passages.select("passage").distinct()
    slot_mask = np.zeros(_PREFILTER_SLOTS, bool)
    slot_mask[
        map_batches(passages, iter_passage_slots, "slot int")
        .distinct()
        .toArrow()[0]
        .to_numpy()
    ] = True
    broadcast_mask = texts.sparkSession.sparkContext.broadcast(slot_mask)
    candidates = map_batches(texts, prefilter_windows, "passage binary, doc_id long")
    return (
        candidates.groupBy("passage")
        .agg(F.min("doc_id").alias("doc_id"))
        .join(passages, "passage")
    )


def _hash_blocks(
    batches: Iterator[pa.RecordBatch],
    window: int,
    n_buckets: int,
    id_type: type = np.int64,
    hash_bits: int = 64,
) -> Iterator[pa.RecordBatch]:
    def build_records(docs: pa.RecordBatch) -> Records:
        words = split_words(docs["text"])
        starts, hashes = _window_hashes(words, window)
        rows = words.text_numbers()[starts]
        ids = docs["doc_id"].to_numpy().astype(id_type)
        versions = docs["version"].to_numpy()
        positions = (starts - words.first[rows]).astype(np.int32)
        return Records(
            hashes >> np.uint64(64 - hash_bits), ids[rows], versions[rows], positions
        )

    for docs in iter_row_blocks(batches, "text", SORT_BLOCK_BYTES):
        records = Records(
            *map(
                np.concatenate,
                zip(*map(build_records, iter_row_blocks([docs], "text"))),
            )
        )
        is_unresolved, candidates, references = _resolve_duplicates(records)
        yield records.take(is_unresolved).pack(_UNSETTLED, n_buckets)
        yield candidates.pack(_CANDIDATE, n_buckets)
        yield references.pack(_REFERENCE, n_buckets)


def _window_hashes(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and hash of every window."""
    word_hashes = words.hashes()
    hashes = np.zeros(max(len(word_hashes) - window + 1, 0), np.uint64)
    for offset in range(window):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += word_hashes[offset : offset + len(hashes)]
    starts = ranges(words.first[:-1], np.maximum(words.counts - window + 1, 0))
    return starts, xxh64_avalanche(hashes[starts])


def _resolve_duplicates(records: Records) -> tuple[np.ndarray, Records, Records]:
    """Return a mask of unresolved records, the candidates and their references.

    A record is unresolved if no earlier document in ``records`` has the same hash.
    """
    hash_order = np.argsort(records.keys)
    group_sizes = np.diff(run_bounds(records.keys[hash_order]))
    rows = hash_order[np.repeat(group_sizes > 1, group_sizes)]
    rows = rows[np.lexsort(records.take(rows)[::-1])]
    bounds = run_bounds(records.keys[rows])
    first_rows = np.repeat(rows[bounds[:-1]], np.diff(bounds))
    duplicates = np.flatnonzero(records.docs[rows] > records.docs[first_rows])
    is_unresolved = np.ones(len(hash_order), bool)
    is_unresolved[rows[duplicates]] = False

    def key_by_home(member_rows: np.ndarray, ref_rows: np.ndarray) -> Records:
        segment = (records.places[ref_rows] // HOME_WINDOWS).astype(np.uint64)
        segment ^= records.versions[ref_rows].astype(np.uint64) << np.uint64(32)
        home_keys = xxh64_avalanche(
            xxh64_avalanche(records.docs[ref_rows].astype(np.uint64)) + segment
        )
        return records.take(member_rows)._replace(keys=home_keys)

    # Restore text order so that adjacent records are similar and compress well in the shuffle.
    duplicates = duplicates[np.argsort(rows[duplicates])]
    references = np.unique(first_rows[duplicates])
    return (
        is_unresolved,
        key_by_home(rows[duplicates], first_rows[duplicates]),
        key_by_home(references, references),
    )


def _resolve_bucket(packed: pa.Table, id_type: type, n_buckets: int) -> pa.Table:
    _, candidates, references = _resolve_duplicates(
        Records.unpack(packed, _UNSETTLED, id_type)
    )
    resolved = [
        candidates.pack(_CANDIDATE, n_buckets),
        references.pack(_REFERENCE, n_buckets),
    ]
    resolved = pa.Table.from_batches(resolved)
    already_resolved = packed.filter(pc.field("role") != _UNSETTLED)
    return pa.concat_tables([resolved, already_resolved.cast(resolved.schema)])


def _merge_windows_into_spans(packed: pa.Table, id_type: type) -> pa.Table:
    def build_spans(role: int) -> pa.RecordBatch:
        records = Records.unpack(packed, role, id_type)
        home_keys, doc_ids, versions, positions = records.take(
            np.lexsort(records[::-1])
        )
        run_ids = np.cumsum(np.diff(positions, prepend=0) > 1)
        bounds = run_bounds(home_keys, doc_ids, versions, run_ids)
        first_rows = bounds[:-1]
        last_rows = bounds[1:] - 1
        return pa.record_batch(
            {
                "doc_id": doc_ids[first_rows].astype(np.int64),
                "version": versions[first_rows],
                "home": home_keys[first_rows].view(np.int64),
                "is_reference": np.full(len(first_rows), role == _REFERENCE),
                "start": positions[first_rows],
                "n_windows": positions[last_rows] - positions[first_rows] + 1,
            }
        )

    return pa.Table.from_batches([build_spans(_CANDIDATE), build_spans(_REFERENCE)])
