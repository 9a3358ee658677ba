"""Substring deduplication across documents using suffix automata.

The reference text is split into shards of bounded size, and executors build one suffix automaton
per shard. Each automaton is sent to the tasks that compute matching statistics against it, and the
maximal spans covered by sufficiently long matches are removed.

Matching every document against every shard would be quadratic in the corpus size, so window hashes
first select the reference passages and route each candidate span to a shard. Correctness does not
depend on the hashes: a word is removed only after an automaton confirms the match. A rejected
window is retried against a second automaton, chosen only by the window's words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tablewright.llm.corpus import select_id_and_text, row_hash, eager_shuffle_cleanup
from tablewright.llm.shared_windows import find_first_occurrences, find_shared_spans
from tablewright.llm.suffix_automaton import SuffixAutomaton
from tablewright.llm.tasks import (
    binary_array,
    flat_bytes,
    list_array,
    map_batches,
    map_rows,
    offsets_of,
    ranges,
    with_memory_release,
    iter_row_blocks,
    run_bounds,
)
from tablewright.llm.words import CASE_PRESERVING_TABLE, SPACE, translate
from tablewright.operators.joins import lookup
from tablewright.sources.scratch import (
    materialize,
    materialize_with_metrics,
    delete_materialized,
)

_PASSAGES_SCHEMA = (
    "doc_id long, row_hash long, home long, is_reference boolean, start int, n_words long, "
    "passage binary"
)
_MATCHES_SCHEMA = "doc_id long, row_hash long, start int, end int, rejected binary"
_CLEANED_SCHEMA = (
    "doc_id long, text binary, n_words long, n_removed long, "
    "spans array<struct<start: int, end: int>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    *,
    shard_words: int = 100_000,
    hash_bits: int = 64,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove passages that already appear in an earlier document.

    Returns ``doc_id``, the cleaned ``text``, ``n_words``, ``n_removed`` and ``spans`` for each row.
    A word and its trailing whitespace are removed if it is part of a sequence of ``min_words``
    words that also appears in the original text of a document with a smaller id. ``spans`` lists
    the removed word ranges, end exclusive. Lowering ``hash_bits`` does not change the result; a
    collision only costs one extra scan of the texts.

    Null texts are treated as empty, and long texts are not truncated. Repeats within the same
    document or id are kept, and duplicate rows each produce an output row. Rows with a null id
    cannot be ordered and are left unchanged. Other columns are not read, and an empty input
    produces an empty result.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    all_docs = (
        select_id_and_text(docs, id_column, text_column)
        .select("doc_id", row_hash(), col("text").cast("binary"))
        .withColumn("version", shiftright("row_hash", 48).cast("short"))
    )
    texts = all_docs.where("doc_id IS NOT NULL")
    find_matches = partial(_find_matches, min_words=min_words, shard_words=shard_words)
    with eager_shuffle_cleanup(docs.sparkSession):
        span_struct = struct("home", "is_reference", "start", "n_windows")
        shared_spans = find_shared_spans(texts, min_words, hash_bits).groupBy(
            "doc_id", "version"
        )
        shared_spans = materialize(
            shared_spans.agg(collect_list(span_struct).alias("stretches"))
        )
        joined_docs = lookup(texts, shared_spans, ["doc_id", "version"], "inner")
        first_pass, any_rejected = find_matches(
            map_batches(
                joined_docs,
                partial(_extract_passages, window=min_words),
                _PASSAGES_SCHEMA,
            )
        )
        matches = second_pass = first_pass
        if any_rejected:
            second_pass, _ = find_matches(
                _reroute_rejected_windows(
                    texts, first_pass.where("rejected IS NOT NULL"), min_words
                )
            )
            matches = first_pass.union(second_pass)
        join_keys = ["doc_id", "row_hash"]
        spans_agg = collect_set(struct("start", "end")).alias("found")
        spans = materialize(
            matches.where("rejected IS NULL").groupBy(*join_keys).agg(spans_agg)
        )
    delete_materialized(shared_spans, first_pass, second_pass)
    cleaned = map_batches(
        lookup(all_docs.drop("version"), spans, join_keys),
        _remove_spans,
        _CLEANED_SCHEMA,
    )
    return cleaned.withColumn("text", col("text").cast("string"))


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Extract the passage text for each span in the ``stretches`` column."""
    for docs in iter_row_blocks(batches, "text"):
        data, _, starts, ends, word_offsets = _find_word_boundaries(docs["text"])
        spans, rows = (
            docs["stretches"].flatten(),
            docs["stretches"].value_parent_indices(),
        )
        begin = word_offsets[rows] + spans.field("start").to_numpy()
        # On a version collision (1 in 65,536), a span may come from a longer text with the same id.
        end = np.minimum(
            begin + spans.field("n_windows").to_numpy() + window - 1,
            word_offsets[1:][rows],
        )
        has_full_window = end - begin >= window
        spans, rows = spans.filter(has_full_window), rows.filter(has_full_window)
        begin = begin[has_full_window]
        end = end[has_full_window]
        sizes = ends[end - 1] - starts[begin]
        yield pa.record_batch(
            {
                **{name: docs[name].take(rows) for name in ["doc_id", "row_hash"]},
                **{
                    name: spans.field(name)
                    for name in ["home", "is_reference", "start"]
                },
                "n_words": end - begin,
                "passage": binary_array(
                    data[ranges(starts[begin], sizes)], offsets_of(sizes)
                ),
            }
        )


def _reroute_rejected_windows(
    texts: DataFrame, rejected: DataFrame, window: int
) -> DataFrame:
    """Resubmit ``rejected`` windows as candidates, each co-located with its first occurrence."""
    candidates = rejected.selectExpr(
        "doc_id", "row_hash", "start", "rejected AS passage", "false AS is_reference"
    )
    references = find_first_occurrences(texts, candidates, window).withColumn(
        "is_reference", lit(True)
    )
    passages = candidates.unionByName(references, allowMissingColumns=True)
    return passages.withColumns({"home": xxhash64("passage"), "n_words": lit(window)})


def _find_matches(
    passages: DataFrame, min_words: int, shard_words: int
) -> tuple[DataFrame, bool]:
    """Return the matched spans and rejected windows, and whether any window was rejected."""
    passages, passage_metrics = materialize_with_metrics(
        passages, reference=zeroifnull(F.sum(when(col("is_reference"), col("n_words"))))
    )
    n_shards = passage_metrics["reference"] // shard_words + 1
    sharded = passages.withColumn("shard", pmod("home", lit(n_shards)))
    automata = materialize(_build_automata(sharded.where("is_reference")))
    candidate_batches = _batch_candidates(
        sharded.where("NOT is_reference"), shard_words
    )
    match_inputs = candidate_batches.join(automata, "shard").select(
        "automaton", "candidates"
    )
    matches, match_metrics = materialize_with_metrics(
        map_rows(
            match_inputs,
            partial(_match_candidates, min_words=min_words),
            _MATCHES_SCHEMA,
        ),
        rejected=count("rejected"),
    )
    delete_materialized(passages, automata)
    return matches, match_metrics["rejected"] > 0


def _build_automata(references: DataFrame) -> DataFrame:
    """Build one serialised ``automaton`` per ``shard`` from the reference passages."""

    def build_automaton(shard: pa.Table) -> pa.Table:
        rows = shard.sort_by("doc_id").to_pylist()
        automaton = SuffixAutomaton(
            (row["doc_id"], row["passage"].split()) for row in rows
        )
        return pa.table(
            {"shard": shard["shard"][:1], "automaton": [automaton.to_bytes()]}
        )

    deduplicated = references.groupBy("shard", "passage").agg(
        F.min("doc_id").alias("doc_id")
    )
    shards = deduplicated.groupBy("shard")
    return shards.applyInArrow(
        lambda shard: with_memory_release(build_automaton)(shard),
        "shard long, automaton binary",
    )


def _batch_candidates(candidates: DataFrame, batch_words: int) -> DataFrame:
    """Group each shard's ``candidates`` into rows of about ``batch_words`` words."""
    n_batches = ceil(F.sum("n_words") / batch_words).alias("n_streams")
    batch_counts = materialize(candidates.groupBy("shard").agg(n_batches))
    candidate = struct("doc_id", "row_hash", "start", "passage")
    return (
        lookup(candidates, batch_counts, "shard")
        .groupBy(
            "shard", pmod(xxhash64("row_hash", "start"), "n_streams").alias("stream")
        )
        .agg(collect_set(candidate).alias("candidates"))
    )


def _match_candidates(
    serialised: bytes, candidates: list[dict], min_words: int
) -> Iterator[tuple]:
    automaton = SuffixAutomaton.from_bytes(serialised)
    for doc_id, hash_value, offset, passage in map(dict.values, candidates):
        words = passage.split()
        spans = automaton.repeated_spans(words, doc_id, min_words)
        yield from (
            (doc_id, hash_value, offset + start, offset + end, None)
            for start, end in spans
        )
        if spans != [[0, len(words)]]:
            matched = {
                pos for start, end in spans for pos in range(start, end - min_words + 1)
            }
            for pos in set(range(len(words) - min_words + 1)) - matched:
                yield doc_id, hash_value, offset + pos, None, b" ".join(
                    [*words[pos : pos + min_words], b""]
                )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the words covered by any span in the ``found`` column from each text."""
    for docs in iter_row_blocks(batches, "text"):
        data, offsets, starts, ends, word_offsets = _find_word_boundaries(docs["text"])
        begin, end = (field.to_numpy() for field in docs["found"].flatten().flatten())
        covered = np.zeros(len(starts), bool)
        rows = docs["found"].value_parent_indices().to_numpy()
        covered[ranges(word_offsets[rows] + begin, end - begin)] = True

        word_to_row = np.repeat(np.arange(len(docs)), np.diff(word_offsets))
        bounds = run_bounds(word_to_row, covered)
        begin, end = (
            bound[covered[bounds[:-1]]] for bound in (bounds[:-1], bounds[1:])
        )
        spans = [
            (bound - word_offsets[word_to_row[begin]]).astype(np.int32)
            for bound in (begin, end)
        ]
        span_offsets = np.searchsorted(begin, word_offsets)

        keep_mask = np.ones(len(data), bool)
        sizes = ends[end - 1] - starts[begin]
        keep_mask[ranges(starts[begin], sizes)] = False
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "text": binary_array(
                    data[keep_mask], offsets - offsets_of(sizes)[span_offsets]
                ),
                "n_words": np.diff(word_offsets),
                "n_removed": np.diff(offsets_of(end - begin)[span_offsets]),
                "spans": list_array(
                    pa.StructArray.from_arrays(spans, ["start", "end"]), span_offsets
                ),
            }
        )


def _find_word_boundaries(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the flat bytes, text offsets, word starts and ends, and each text's first word index.

    A word's end offset includes its trailing whitespace.
    """
    data, offsets = flat_bytes(texts)
    is_space = translate(data, CASE_PRESERVING_TABLE) == SPACE
    is_boundary = np.append(True, is_space)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & ~is_space)
    word_offsets = np.searchsorted(starts, offsets)
    ends = np.minimum(
        np.append(starts, len(data))[1:], np.repeat(offsets[1:], np.diff(word_offsets))
    )
    return data, offsets, starts, ends, word_offsets
