"""Vectorized hashing of words and word windows for processing Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_PIECE_BYTES = 2 * 2**20

# Two arbitrary odd multipliers, which give two independent hashes of a range.
BASE = 0x9E3779B97F4A7C15
OTHER_BASE = 0xD1342543DE82EF95


def chunk_bounds(
    texts: pa.Array, piece_bytes: int = _PIECE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return row ranges of about ``piece_bytes`` each, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    chunk_ids = (np.cumsum(sizes) - sizes) // piece_bytes
    return pairwise([*np.flatnonzero(is_run_start(chunk_ids)).tolist(), len(texts)])


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    piece_bytes: int = _PIECE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches so that task memory scales with the longest text, not the input size."""
    for batch in batches:
        for start, end in chunk_bounds(batch[column], piece_bytes):
            yield batch[start:end]


class HashedWords:
    """The words of several texts as one flat array of 64-bit hashes.

    Text ``i`` has ``counts[i]`` words, starting at ``hashes[starts[i]]``.
    """

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = pc.dictionary_encode(word_lists.flatten())
        vocab = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        offsets = word_lists.offsets.to_numpy().astype(np.int64)
        self.hashes = vocab_hashes[encoded.indices.to_numpy()]
        self.starts = offsets[:-1]
        self.counts = np.diff(offsets)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.starts, positions, side="right") - 1

    def window_hashes(self, length: int, base: int = BASE) -> np.ndarray:
        """Hash every window of ``length`` words, including windows that cross text boundaries."""
        count = max(0, len(self.hashes) - length + 1)
        return make_range_hasher(self.hashes, base)(slice(count), slice(length, None))


def make_range_hasher(
    values: np.ndarray, base: int = BASE
) -> Callable[..., np.ndarray]:
    """Return a function of ``(starts, ends)`` that hashes each range of ``values`` in O(1)."""
    powers = np.cumprod(np.full(len(values) + 1, base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(values), pow(base, -1, 2**64), np.uint64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * inverse_powers, out=prefix_sums[1:])
    return lambda starts, ends: (prefix_sums[ends] - prefix_sums[starts]) * powers[ends]


def minimisers(
    hashes: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Locate the minimum in each window of ``width`` hashes, given ascending window ``starts``.

    The minimiser depends only on a window's content, and adjacent windows usually share it. For
    each run of such windows, returns the minimiser's position and the first and last window start.
    """
    packed = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed = np.minimum(packed[:-step], packed[step:])
        current_width += step
    positions = (packed[starts] & 0xFFFFFFFF).astype(np.int64)
    is_start = is_run_start(positions) | is_run_start(starts - np.arange(len(starts)))
    return positions[is_start], starts[is_start], starts[np.roll(is_start, -1)]


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return ``counts[i]`` consecutive integers from each ``starts[i]``, skipping counts below 1."""
    counts = np.maximum(counts, 0)
    indices = np.repeat(starts - (np.cumsum(counts) - counts), counts)
    indices += np.arange(len(indices))
    return indices


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def build_keyed_batch(
    batch: pa.RecordBatch, rows: np.ndarray | None = None, **columns
) -> pa.RecordBatch:
    """Build a batch from the document keys of ``rows`` (all by default) followed by ``columns``."""
    key = batch.select(["doc_id", "text_hash"])
    key = key if rows is None else key.take(rows)
    return pa.record_batch({**dict(zip(key.column_names, key.columns)), **columns})
