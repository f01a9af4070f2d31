"""Compute log-odds for runs of events from the prefix tree of their codes in each context.

Each run's key packs its context ID in the high bits and its code prefix in the low bits. Sorted by
key, the runs that pass through a node are contiguous, so the node's count is the difference of two
prefix sums. Only branching nodes are visited, and there are far fewer of them than decisions.
"""

from itertools import pairwise

import numpy as np

from jobtide.llm.flat_arrays import sizes_to_offsets
from jobtide.llm.word_arrays import is_run_start

_PRIOR = 0.4

# Predictors are stored as log-odds quantized to steps of 1/16, so they fit in one byte.
LOG_ODDS_SCALE = 16
# Bytes per row of log-odds, and target number of keys per batch.
ROW, _KEYS = 56, 2**13


def to_log_odds(
    branch_counts: np.ndarray, sibling_counts: np.ndarray | int
) -> np.ndarray:
    """Compute a branch's smoothed, quantized log-odds from its count and its sibling's count."""
    odds = (_PRIOR + branch_counts) / (_PRIOR + sibling_counts)
    return np.rint(LOG_ODDS_SCALE * np.log(odds)).clip(-127, 127).astype(np.int8)


# Log-odds by count for a branch whose sibling was never taken. Larger counts use the last entry.
_DETERMINISTIC_LOG_ODDS = to_log_odds(np.arange(2**11), 0)


def key_depth(num_contexts: int) -> int:
    """Return how many code bits fit in a key with the context ID and stay exact in a double."""
    return min(64 - num_contexts.bit_length(), 52)


def build_run_keys(
    context_ids: np.ndarray, code_bits: np.ndarray, depth: int
) -> np.ndarray:
    """Pack each run's context ID and the top ``depth`` of its 64 code bits into a key."""
    return context_ids.view(np.uint64) << depth | code_bits >> 64 - depth


def compute_path_log_odds(
    keys: np.ndarray, cum_counts: np.ndarray, mask: np.ndarray, depth: int
) -> list:
    """Return batches of ``ROW``-byte rows, one row per key selected by ``mask``.

    Each row starts with the log-odds of the key's decisions. Keys must be unique and sorted in
    ascending order. ``cum_counts`` holds the prefix sums of their training counts.
    """
    context_starts = np.flatnonzero(is_run_start(keys >> depth))
    batches = pairwise(
        [*context_starts[is_run_start(context_starts // _KEYS)].tolist(), len(keys)]
    )
    return [
        _rows(keys[lo:hi], cum_counts[lo : hi + 1], mask[lo:hi], depth)
        for lo, hi in batches
    ]


def _rows(
    keys: np.ndarray, cum_counts: np.ndarray, mask: np.ndarray, depth: int
) -> np.ndarray:
    """Build the log-odds rows for one batch using a 2D XOR difference array.

    A branch updates a range of keys from one bit position onward, so only the corners are written.
    """
    split_depths = np.full(len(keys) + 1, -1)
    differing_bits = np.minimum(keys[1:] ^ keys[:-1], 2**depth)
    split_depths[1:-1] = depth - np.frexp(differing_bits.view(np.int64))[1]
    row_offsets = 8 * sizes_to_offsets(mask)
    lanes = np.zeros((ROW // 8, row_offsets[-1] // 8 + 1), np.uint64)
    diff_array, column_offsets = lanes.view(np.int8).ravel(), np.arange(ROW)
    column_offsets = column_offsets // 8 * lanes[0].nbytes + column_offsets % 8

    def update_ranges(
        starts: np.ndarray, ends: np.ndarray, columns: np.ndarray, *deltas: np.ndarray
    ) -> None:
        nonempty = np.flatnonzero(starts < ends)
        starts = starts[nonempty]
        ends = ends[nonempty]
        columns = columns[nonempty]
        for shift, delta in enumerate(deltas):
            offsets = column_offsets[shift:][columns]
            delta = delta[nonempty]
            diff_array[starts + offsets] ^= delta
            diff_array[ends + offsets] ^= delta

    bounds = np.flatnonzero(split_depths < 0)
    update_ranges(
        row_offsets[bounds[:-1]],
        row_offsets[bounds[1:]],
        np.zeros_like(bounds),
        _lookup_deterministic_log_odds(np.diff(cum_counts[bounds])),
    )
    node_starts, splits, node_ends = _find_branch_ranges(keys, split_depths, depth)
    split_sums = cum_counts[splits]
    split_offsets = row_offsets[splits]
    split_depths = split_depths[splits]
    left_counts = split_sums - cum_counts[node_starts]
    right_counts = cum_counts[node_ends] - split_sums
    log_odds = to_log_odds(left_counts, right_counts)
    parent_log_odds = _lookup_deterministic_log_odds(left_counts + right_counts)
    # All runs in a branch share the same decisions until the next split.
    update_ranges(
        row_offsets[node_starts],
        split_offsets,
        split_depths,
        parent_log_odds ^ log_odds,
        log_odds ^ _lookup_deterministic_log_odds(left_counts),
    )
    update_ranges(
        split_offsets,
        row_offsets[node_ends],
        split_depths,
        parent_log_odds ^ -log_odds,
        -log_odds ^ _lookup_deterministic_log_odds(right_counts),
    )
    return _prefix_xor(lanes[:, :-1])


def _find_branch_ranges(
    keys: np.ndarray, split_depths: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Return the start, split and end indices of the keys under each branching node.

    ``split_depths`` holds the bit position at which each key diverges from the previous key.
    """
    splits = np.flatnonzero(split_depths >= 0)
    node_depths = split_depths[splits]
    suffix_masks = (1 << depth - node_depths).view(np.uint64) - 1
    starts = splits - 1
    ends = splits + 1
    max_keys = keys[splits] | suffix_masks
    to_search = np.flatnonzero(split_depths[starts] > node_depths)
    starts[to_search] = np.searchsorted(keys, (max_keys ^ suffix_masks)[to_search])
    to_search = np.flatnonzero(split_depths[ends] > node_depths)
    ends[to_search] = np.searchsorted(keys, max_keys[to_search], side="right")
    return starts, splits, ends


def _prefix_xor(lanes: np.ndarray) -> np.ndarray:
    """Compute the bytewise 2D prefix XOR, eight bytes at a time, and return the flattened rows."""
    lanes = np.bitwise_xor.accumulate(lanes, axis=1)
    carry = 0
    for lane in lanes:
        lane ^= carry
        for shift in (8, 16, 32):
            lane ^= lane << shift
        carry = lane >> 56
    return lanes.T.ravel().view(np.int8)


def _lookup_deterministic_log_odds(counts: np.ndarray) -> np.ndarray:
    return _DETERMINISTIC_LOG_ODDS.take(counts, mode="clip")
