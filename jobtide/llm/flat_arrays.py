"""Factorize, sort and copy flat arrays with few branches and cache misses."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

from jobtide.llm.word_arrays import BASE, OTHER_BASE, is_run_start, expand_ranges

# Process this many values at a time so that the working set fits in the CPU cache.
_BLOCK_ROWS = 2**14
_SLOT_BITS = 19
_PREFIX_BYTE_MASKS = (np.tri(17, 16, -1, np.uint8) * 255).view(np.uint64)


class RangeCopier:
    """Gather many short ranges from an array using fixed-width copies.

    Copying a fixed-width window is several times faster than copying each range's exact length.
    Any excess values are overwritten by the next range.
    """

    def __init__(self, values: np.ndarray, window_bytes: int):
        self._dtype = values.dtype
        self._width = window_bytes // values.itemsize
        self._strips = _strips(
            np.append(values, np.zeros(self._width, values.dtype)), self._width
        )

    def take(
        self, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ranges and their offsets."""
        return self._joined(
            lambda block: self._strips[starts[block].astype(np.intp)], starts, sizes
        )

    def lookup(self, offsets: np.ndarray) -> Callable:
        """Return a ``take`` by range ID, for repeated access to the ranges in ``offsets``."""
        first_windows, sizes = self._strips[offsets[:-1]], np.diff(offsets)
        sizes = sizes.astype(np.min_scalar_type(sizes.max()))

        def take(range_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            def get_first_windows(block: slice) -> np.ndarray:
                return first_windows.take(range_ids[block], mode="clip")

            return self._joined(
                get_first_windows,
                offsets,
                sizes.take(range_ids, mode="clip"),
                range_ids,
            )

        return take

    def _joined(
        self,
        get_first_windows: Callable,
        starts: np.ndarray,
        sizes: np.ndarray,
        range_ids: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Copy each range's first window, then fill longer ranges backward from their ends."""
        offsets = sizes_to_offsets(sizes)
        width = self._width
        output = np.empty(offsets[-1] + width, self._dtype)
        windows = _strips(output, width)
        for block in blocks(len(sizes), _BLOCK_ROWS // 4):
            windows[offsets[block]] = get_first_windows(block)
        long_idx = np.flatnonzero(sizes > width)
        counts = (sizes[long_idx].astype(np.intp) - 1) // width
        long_idx = np.repeat(long_idx, counts)
        window_offsets = sizes[long_idx] - width * expand_ranges(1, counts)
        starts = starts[long_idx if range_ids is None else range_ids[long_idx]]
        windows[offsets[long_idx] + window_offsets] = self._strips[
            starts + window_offsets
        ]
        return output[:-width], offsets


class SortedDistinct:
    """Sort and deduplicate an array, exposing the result as ``distinct``."""

    def __init__(self, values: np.ndarray):
        sorted_values, self._order = stable_sort_with_indices(values)
        self._is_new = is_run_start(sorted_values)
        self.distinct = sorted_values.compress(self._is_new)

    def places(self) -> np.ndarray:
        """Return the index of each input value in ``distinct``."""
        return restore_order(np.cumsum(self._is_new) - 1, self._order)

    def times(self) -> np.ndarray:
        """Return the occurrence count of each distinct value."""
        return np.diff(np.flatnonzero(self._is_new), append=len(self._is_new))


def blocks(count: int, size: int = _BLOCK_ROWS) -> Iterator[slice]:
    """Yield slices covering ``count`` values, or one empty slice if ``count`` is 0."""
    return (
        slice(start, min(start + size, count))
        for start in range(0, max(count, 1), size)
    )


def map_blocks(step: Callable, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Apply ``step`` to the columns one block of rows at a time and concatenate each output."""
    parts = (
        step(*(column[block] for column in columns))
        for block in blocks(len(columns[0]))
    )
    return tuple(map(np.concatenate, zip(*parts)))


def batch_by_bytes(
    parts: Iterable[pa.RecordBatch | np.ndarray], size: int
) -> Iterator[list]:
    """Group consecutive parts into lists of about ``size`` bytes."""
    batch, batch_bytes = [], 0
    for part in parts:
        batch.append(part)
        batch_bytes += part.nbytes
        if batch_bytes >= size:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def factorize(
    values: np.ndarray, multiplier: int = OTHER_BASE
) -> tuple[np.ndarray, np.ndarray]:
    """Return one input index per distinct value, and each input's ID among the distinct values.

    Most values get a hash table slot, with frequent values tending to be inserted first. Collisions
    are rehashed with another multiplier, or resolved by sorting if there are many.
    """
    bits = min(len(values).bit_length() + 1, _SLOT_BITS)
    hash_table = np.full(2**bits, -1, np.int32)
    uniques = np.empty(2**bits, np.uint64)
    ids = np.empty(len(values), np.int32)
    unique_idx = []
    collisions = []
    count = 0
    for block in blocks(len(values), 2 * _BLOCK_ROWS):
        keys = values[block]
        slots = keys * np.uint64(multiplier)
        slots >>= 64 - bits
        block_ids = hash_table.take(slots.view(np.intp), mode="clip", out=ids[block])
        misses = np.flatnonzero(
            (uniques.take(block_ids, mode="clip") != keys) | (block_ids < 0)
        )
        keys = keys[misses]
        slots = slots.view(np.intp)[misses]
        insertable = np.flatnonzero(block_ids[misses] < 0)
        hash_table[slots[insertable]] = insertable
        inserted = insertable.compress(hash_table[slots[insertable]] == insertable)
        hash_table[slots[inserted]] = np.arange(count, count + len(inserted))
        uniques[count : count + len(inserted)] = keys[inserted]
        count += len(inserted)
        block_ids[misses] = stored_ids = hash_table[slots]
        unique_idx.append(block.start + misses[inserted])
        collisions.append(
            block.start + misses.compress(uniques.take(stored_ids, mode="clip") != keys)
        )

    collisions = np.concatenate(collisions)
    if len(collisions) > len(values) // 2:
        distinct, fallback_ids = unique_with_inverse(values[collisions])
        fallback_unique_idx = np.empty(len(distinct), np.intp)
        fallback_unique_idx[fallback_ids] = np.arange(len(collisions))
    elif len(collisions):
        fallback_unique_idx, fallback_ids = factorize(
            values[collisions], multiplier * BASE % 2**64
        )
    else:
        fallback_unique_idx = fallback_ids = collisions
    ids[collisions] = count + fallback_ids
    return np.concatenate([*unique_idx, collisions[fallback_unique_idx]]), ids


def hash_byte_ranges(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range in ``offsets``. Ranges must not end in a 0 byte."""
    windows = _strips(np.append(data, np.zeros(16, np.uint8)), 16)
    sizes = np.diff(offsets)
    hashes = np.empty(len(sizes), np.uint64)
    for block in blocks(len(sizes)):
        halves = windows[offsets[block]].view(np.uint64).reshape(-1, 2)
        halves &= _PREFIX_BYTE_MASKS.take(sizes[block], axis=0, mode="clip")
        np.bitwise_xor(halves[:, 0], mix_hash64(halves[:, 1]), out=hashes[block])
    long_idx = np.flatnonzero(sizes > 16)
    blobs = pack_binary(
        *RangeCopier(data, 32).take(offsets[long_idx], sizes[long_idx])
    ).to_numpy(zero_copy_only=False)
    hashes[long_idx] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, blobs), np.uint64, len(long_idx)
    )
    return hashes


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Mix each 64-bit value so that every output bit depends on every input bit."""
    for multiplier in (BASE, OTHER_BASE):
        values = (values ^ values >> 32) * np.uint64(multiplier)
    return values ^ values >> 32


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the index of each input value among them."""
    uniques = SortedDistinct(values)
    return uniques.distinct, uniques.places()


def unique_with_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts. Sorts ``values`` in place."""
    values.sort()
    starts = np.flatnonzero(is_run_start(values))
    return values[starts], np.diff(starts, append=len(values))


def stable_sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted values and their stable ``argsort`` indices.

    Sorting values with their indices packed into the low bits is much faster than ``argsort``. If
    packing truncates the values, a cheap second sort corrects the nearly sorted result.
    """
    spare_bits = 64 - int(values.max(initial=1)).bit_length()
    index_bits = len(values).bit_length()
    index_mask = np.uint64(2**index_bits - 1)
    packed = np.arange(len(values), dtype=np.uint64)
    for block in blocks(len(values)):
        packed[block] |= values[block] << spare_bits & ~index_mask
    packed.sort()
    order = (packed & index_mask).view(np.intp)
    if spare_bits >= index_bits:
        packed >>= spare_bits
        return packed, order
    nearly_sorted = values[order]
    refined_order = np.argsort(nearly_sorted, kind="stable")
    return nearly_sorted[refined_order], order[refined_order]


def find_in_sorted(
    sorted_values: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matches in ``values`` and their positions in ``sorted_values``."""
    positions = np.searchsorted(sorted_values, values)
    matches = np.flatnonzero(
        sorted_values.take(positions, mode="clip") == values
        if len(sorted_values)
        else []
    )
    return matches, positions[matches]


def restore_order(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Apply the inverse of the permutation ``order`` to ``values``."""
    restored = np.empty_like(values)
    restored[order] = values
    return restored


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to cumulative offsets, starting at 0 and ending at the total size."""
    offsets = np.empty(len(sizes) + 1, np.intp)
    offsets[0] = 0
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each range in ``offsets`` into one binary value, which Spark moves in a single copy."""
    buffers = [
        None,
        *map(pa.py_buffer, ((offsets * values.itemsize).astype(np.int32), values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Return the contents of a binary column as one flat array of ``dtype``."""
    if isinstance(column, pa.ChunkedArray):
        parts = [unpack_binary(chunk, dtype) for chunk in column.chunks]
        return (
            parts[0]
            if len(parts) == 1
            else np.concatenate([np.empty(0, dtype), *parts])
        )
    if not len(column):
        return np.empty(0, dtype)
    _, offsets, values = column.buffers()
    offsets = np.frombuffer(
        offsets, np.int32 if column.type == pa.binary() else np.int64
    )
    start, end = offsets[[column.offset, column.offset + len(column)]]
    return np.frombuffer(values[start:end] if end > start else b"", dtype)


def _strips(values: np.ndarray, width: int) -> np.ndarray:
    """Return a sliding window view in which each item holds ``width`` consecutive values."""
    size = values.itemsize
    return np.ndarray(len(values) - width + 1, f"V{width * size}", values, strides=size)
