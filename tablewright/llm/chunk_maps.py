"""Run a counting transducer over all chunks of its input in parallel.

Each chunk is represented as a map from entry state to exit state and emitted count. The state
space may be too large to enumerate, so each map covers only the chunk's candidate entry states.
Each (entry state, chunk) pair is a *lane*, and execution is vectorized across lanes.

The state depends mostly on recent input, so replaying the last few symbols before a chunk usually
predicts its entry state. If the previous chunk exits in a different state, more candidates are
generated by replaying from each position in that chunk. Lanes are added until every lane has a
successor in the next chunk, so the result is exact despite the speculative execution.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Maps (states, symbols) to (next states, emitted counts). The start state is 0.
TransitionFunction = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

CHUNK_SYMBOLS = 128
LOOKBACK_SYMBOLS = 24


def running_totals(
    transition: TransitionFunction, symbols: np.ndarray, initial_state: int
) -> tuple[np.ndarray, int]:
    """Return the inclusive cumulative count at each symbol and the final state."""
    n_chunks = -(-len(symbols) // CHUNK_SYMBOLS)
    # Pad the last chunk to full length. States and counts produced by the padding are ignored.
    columns = np.resize(symbols, (n_chunks, CHUNK_SYMBOLS)).T.copy()
    last_chunk_size = len(symbols) - (n_chunks - 1) * CHUNK_SYMBOLS

    def predict_lanes(chunks: np.ndarray, lookback: np.ndarray) -> np.ndarray:
        """Replay ``lookback`` symbols before each chunk to get lanes as ``state * n_chunks + chunk``."""
        states = np.zeros(len(chunks), np.int64)
        for distance in range(lookback.max(initial=0), 0, -1):
            active = np.flatnonzero(lookback >= distance)
            states[active], _ = transition(
                states[active], columns[-distance, chunks[active] - 1]
            )
        return states * n_chunks + chunks

    def run_lanes(lanes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each lane's exit state and the count it emits at each symbol."""
        states, chunks = np.divmod(lanes, n_chunks)
        emitted = np.empty((CHUNK_SYMBOLS, len(lanes)), np.int32)
        for offset, column in enumerate(columns):
            states, emitted[offset] = transition(states, column[chunks])
            if offset + 1 == last_chunk_size:
                states_before_padding = states
        return (
            np.where(chunks == n_chunks - 1, states_before_padding, states),
            emitted.T,
        )

    tail_chunks = np.arange(1, n_chunks)
    lanes = np.append(
        initial_state * n_chunks,
        predict_lanes(tail_chunks, np.full(len(tail_chunks), LOOKBACK_SYMBOLS)),
    )
    exit_states, emitted = run_lanes(lanes)
    lookahead = 1
    while True:
        chunks = lanes % n_chunks
        next_lanes = np.where(
            chunks < n_chunks - 1, exit_states * n_chunks + chunks + 1, lanes
        )
        if not len(missing_lanes := np.setdiff1d(next_lanes, lanes)):
            break
        # Mispredictions tend to propagate through repetitive input, so expand more chunks each round.
        chunks_to_expand = np.unique(missing_lanes % n_chunks)
        chunks_to_expand = tail_chunks[
            np.searchsorted(chunks_to_expand, tail_chunks - lookahead, "right")
            < np.searchsorted(chunks_to_expand, tail_chunks, "right")
        ]
        lookbacks = np.tile(np.arange(CHUNK_SYMBOLS), len(chunks_to_expand))
        new_lanes = np.setdiff1d(
            np.append(
                missing_lanes,
                predict_lanes(chunks_to_expand.repeat(CHUNK_SYMBOLS), lookbacks),
            ),
            lanes,
        )
        lanes, exit_states, emitted = map(
            np.concatenate,
            zip((lanes, exit_states, emitted), (new_lanes, *run_lanes(new_lanes))),
        )
        lookahead *= 2

    order = np.argsort(lanes)
    successors = order[np.searchsorted(lanes, next_lanes, sorter=order)]
    lane_path, prefix_sums = _prefix_scan(successors, emitted.sum(axis=1), n_chunks)
    totals = prefix_sums[:, None] + np.cumsum(emitted[lane_path], axis=1)
    return totals.ravel()[: len(symbols)], int(exit_states[lane_path[-1]])


def _prefix_scan(
    successors: np.ndarray, counts: np.ndarray, n_chunks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's lane index and exclusive prefix sum of counts, starting from lane 0.

    Uses pointer jumping: each round applies the maps to all resolved chunks, doubling their number,
    then composes each map with its successor so that it spans twice as many chunks.
    """
    lane_path = np.zeros(1, np.int64)
    prefix_sums = np.zeros(1, np.int64)
    while len(lane_path) < n_chunks:
        lane_path, prefix_sums = np.append(lane_path, successors[lane_path]), np.append(
            prefix_sums, prefix_sums + counts[lane_path]
        )
        successors, counts = successors[successors], counts + counts[successors]
    return lane_path[:n_chunks], prefix_sums[:n_chunks]
