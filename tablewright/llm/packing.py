"""Pack documents into training sequences that each match the target mixture of sources.

Each source is a token queue holding its documents in a seeded random order. Queues are scheduled by
deficit round-robin (Shreedhar and Varghese, 1995): on each turn a queue adds its quantum to its
deficit counter, emits that many whole tokens, and carries the fraction into the next round. The
quanta sum to the sequence length, so a sequence is about one round, and no padding is needed.

After ``r`` rounds a queue has accrued ``r`` quanta, which determines its emitted token count and
remaining deficit. Each document's rounds can therefore be computed independently, with the exact
deficits from earlier rounds, and a running sum across all partitions gives each turn its global
offset. Any number of sources is supported, since no per-source data is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    repeat,
    sequence,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tablewright.functions.columns import quoted
from tablewright.llm.corpus import (
    select_id_and_text,
    eager_shuffle_cleanup,
    small_arrow_batches,
)
from tablewright.llm.tasks import (
    binary_array,
    flat_bytes,
    map_batches,
    offsets_of,
    ranges,
    iter_row_blocks,
    run_bounds,
)
from tablewright.llm.token_ids import token_ids
from tablewright.operators.bags import literal_rows
from tablewright.operators.joins import lookup
from tablewright.operators.ordering import OrderedGroups
from tablewright.sources.scratch import (
    materialize,
    materialize_with_metrics,
    delete_materialized,
)

ID_TYPE = np.dtype("<u4")

_NEGLIGIBLE_SHARE = 1e-9

_PIECES_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)


def pack_documents(
    docs: DataFrame,
    *,
    end_id: int,
    sequence_length: int = 4096,
    shares: Mapping[str, float] | None = None,
    min_turn: int = 1,
    seed: int = 0,
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and return one row per packed piece.

    A piece holds ``length`` of the ``doc_tokens`` tokens of ``doc_id``, beginning at ``start``. It
    is located at ``offset`` in ``sequence_id``; ``ids`` are little-endian 32-bit integers. Every
    token is in exactly one piece, and only the last sequence may be partially filled. The result
    does not depend on partitioning.

    ``shares`` maps sources to their target share of each sequence, which is accurate to the token
    even for tiny shares. Unlisted sources split the remainder in proportion to size, so by default
    all queues are exhausted together; empty queues are skipped. If no share remains, unlisted
    sources are scheduled last. Each unlisted source accumulates its deficit until it can emit
    ``min_turn`` tokens; increase this to reduce fragmentation of documents from tiny sources, at
    the cost of a less uniform mixture across sequences.

    A null or empty text yields only ``end_id``, a long text spans multiple sequences, and a null
    source shares the empty string's queue. Null ids and duplicate rows are packed like any others.
    Other columns are not read, and empty input yields an empty result.
    """
    shares = shares or {}
    if (
        any(share <= 0 for share in shares.values())
        or sum(shares.values()) > 1 + _NEGLIGIBLE_SHARE
    ):
        raise ValueError("shares must be positive and add up to at most 1")
    source = col(quoted(source_column)).cast("string").alias("source")
    ids, id_type = token_ids(docs.sparkSession, col("text"), tokenizer_path)
    with small_arrow_batches(docs.sparkSession):
        tokenized_df = materialize(
            select_id_and_text(docs, id_column, text_column, source)
            .select("doc_id", "source", ids.alias("ids"))
            .withColumn("draw", xxhash64(lit(seed), "doc_id", "source", "ids"))
            .withColumn("doc_tokens", expr(f"length(ids) DIV {id_type.itemsize} + 1"))
            .withColumn("row", monotonically_increasing_id())
        )
    queued_df = tokenized_df.selectExpr(
        "row", "draw", "doc_tokens", "coalesce(source, '') AS queue"
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        quanta = _compute_queue_quanta(queued_df, shares, sequence_length, min_turn)
        ordered_queues = OrderedGroups.of(queued_df, "queue", ["draw", "row"])
        doc_spans = ordered_queues.annotate(running_sum={"end": "doc_tokens"}).rows()
        turns_df = _schedule_turns(
            lookup(doc_spans, quanta, "queue", keys_like=queued_df)
        )
        ordered_turns = OrderedGroups.of(
            turns_df.withColumn("all", lit(0)), "all", ["round", "queue", "begin"]
        )
        turn_offsets = materialize(
            ordered_turns.annotate(running_sum={"end": "size"})
            .rows()
            .groupBy("row")
            .agg(sort_array(collect_list(struct("end", "size"))).alias("turns"))
        )
    delete_materialized(ordered_queues.sliced, ordered_turns.sliced)

    scheduled_df = tokenized_df.join(turn_offsets, "row").select(
        "doc_id", "source", "ids", "turns"
    )
    split_docs = partial(
        _split_into_pieces, length=sequence_length, end_id=end_id, id_type=id_type
    )
    return map_batches(scheduled_df, split_docs, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with padded ``ids``, ``n_tokens`` and piece ``offsets``."""
    padding = unhex(
        repeat(lit(np.array(pad_id, ID_TYPE).tobytes().hex()), sequence_length)
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
            F.sum("length").alias("n_tokens"),
        )
        .select(
            "sequence_id",
            concat(concatenated_ids, padding)
            .substr(1, ID_TYPE.itemsize * sequence_length)
            .alias("ids"),
            "n_tokens",
            col("pieces.offset").alias("offsets"),
        )
    )


def _compute_queue_quanta(
    queued_df: DataFrame,
    shares: Mapping[str, float],
    sequence_length: int,
    min_turn: int,
) -> DataFrame:
    """Compute the ``quantum``, tokens ``per_turn`` and ``first_round`` of each ``queue``.

    Unlisted queues get a pseudorandom ``head_start`` as jitter on their first turn, so that queues
    accumulating a deficit do not all emit in the same round.
    """
    shares_df = literal_rows(
        queued_df.sparkSession, "queue string, share double", shares.items()
    )
    queue_sizes = queued_df.groupBy("queue").agg(F.sum("doc_tokens").alias("tokens"))
    queue_sizes, metrics = materialize_with_metrics(
        queue_sizes.join(broadcast(shares_df), "queue", "left"),
        listed_share=zeroifnull(F.sum("share")),
        unlisted_tokens=F.sum(when(isnull("share"), col("tokens"))),
        longest=zeroifnull(F.max(expr("tokens / share"))),
    )
    remaining_share = 1 - metrics["listed_share"]
    first_round = 0
    if not metrics["unlisted_tokens"]:
        sequence_length /= metrics["listed_share"] or 1
    elif remaining_share < _NEGLIGIBLE_SHARE:
        remaining_share = 1
        first_round = int(metrics["longest"] / sequence_length) + 2
    default_share = (
        col("tokens") * float(remaining_share) / (metrics["unlisted_tokens"] or 1)
    )
    quantum = coalesce("share", default_share) * sequence_length
    is_listed = isnotnull("share")
    return queue_sizes.select(
        "queue",
        quantum.alias("quantum"),
        greatest(quantum, when(is_listed, 1).otherwise(max(min_turn, 1))).alias(
            "per_turn"
        ),
        when(is_listed, 0).otherwise(first_round).alias("first_round"),
        expr("if(share IS NULL, pmod(hash(queue), 4096) / 4096, 0) AS head_start"),
    )


def _schedule_turns(doc_spans: DataFrame) -> DataFrame:
    """Return a row per document and turn with its ``round``, queue offset ``begin`` and ``size``."""

    def count_emitted_tokens(n_turns: Column) -> Column:
        """Return the tokens emitted after ``n_turns``: accrued credit less the carried deficit."""
        return floor(n_turns * col("per_turn"))

    start = expr("end - doc_tokens")
    end = col("end")
    turn = col("turn")
    # Extend the range by one turn at each end to allow for rounding in the division.
    turn_range = sequence(
        floor(start / col("per_turn")) - 1, floor(end / col("per_turn")) + 1
    )
    begin = greatest(count_emitted_tokens(turn), start)
    rounds_required = expr("ceil((turn + 1 - head_start) * (per_turn / quantum))")
    turns_df = doc_spans.withColumn("turn", explode(turn_range)).select(
        "row",
        "queue",
        (col("first_round") + rounds_required).alias("round"),
        begin.alias("begin"),
        (least(count_emitted_tokens(turn + 1), end) - begin).alias("size"),
    )
    return turns_df.where("size > 0")


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], length: int, end_id: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    for docs in iter_row_blocks(batches, "ids", 2**22):
        data, offsets = flat_bytes(docs["ids"])
        offsets //= id_type.itemsize
        ids = np.insert(data.view(id_type).astype(ID_TYPE), offsets[1:], end_id)
        offsets += np.arange(len(offsets))
        doc_tokens = np.diff(offsets)
        doc_idx = docs["turns"].value_parent_indices().to_numpy()
        end, size = (field.to_numpy() for field in docs["turns"].flatten().flatten())
        # Merge a document's contiguous turns, which occur when e.g. all other queues are exhausted.
        run_starts = run_bounds(doc_idx, end - np.cumsum(size))[:-1]
        doc_idx = doc_idx[run_starts]
        global_offset = (end - size)[run_starts]
        size = np.add.reduceat(size, run_starts)

        n_sequences = (global_offset + size - 1) // length - global_offset // length + 1
        sequence_id = ranges(global_offset // length, n_sequences)
        doc_idx, global_offset, size = np.repeat(
            [doc_idx, global_offset, size], n_sequences, axis=1
        )
        begin = np.maximum(global_offset, sequence_id * length)
        size = np.minimum(global_offset + size, (sequence_id + 1) * length) - begin
        piece_offsets = offsets_of(size)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_idx),
                "source": docs["source"].take(doc_idx),
                "start": piece_offsets[:-1] - offsets[doc_idx],
                "length": size,
                "doc_tokens": doc_tokens[doc_idx],
                "sequence_id": sequence_id,
                "offset": begin % length,
                "ids": binary_array(ids, piece_offsets),
            }
        )
