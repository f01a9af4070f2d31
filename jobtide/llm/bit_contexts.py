"""Encode texts as binary decisions and compute the contexts used to predict each decision."""

import heapq
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobtide.llm.flat_arrays import (
    RangeCopier,
    blocks,
    sizes_to_offsets,
    hash_byte_ranges,
    factorize,
)
from jobtide.llm.word_arrays import BASE, OTHER_BASE, expand_ranges

CONTEXTS = ("two bytes", "four bytes", "word so far", "word so far and the one before")

_SPACE, _END = ord(" "), ord("\n")
_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()
# Flag bit that is unset in both delimiters (space and text terminator).
_TEXT_START_MARKER = 0x80
_WORD_HASH_BUCKETS = 2**12
_SEEDS = np.arange(len(CONTEXTS), dtype=np.uint64) * np.uint64(OTHER_BASE) << 16

# Shorter one- and two-word contexts are too frequent for all their continuations to share a stripe.
_WORD_HEAD_BYTES, _TWO_WORD_HEAD_BYTES = 3, 5


class ByteStream:
    """Concatenated texts, each followed by a newline terminator.

    Text ``i`` occupies ``sizes[i]`` bytes at offset ``starts[i]``.
    """

    def __init__(self, texts: list[bytes]):
        self.bytes = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        self.sizes = np.array([len(text) + 1 for text in texts])
        self.starts = np.cumsum(self.sizes) - self.sizes

    @classmethod
    def of_words(cls, texts: pa.Array) -> "ByteStream":
        """Build a UTF-8 stream, lowercasing A to Z and trimming and collapsing whitespace."""
        texts = pc.ascii_trim_whitespace(texts).cast(pa.large_binary()).to_pylist()
        stream = cls([text.translate(_NORMALIZATION_TABLE) for text in texts])
        is_space = stream.bytes == _SPACE
        extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1])
        stream.bytes = np.delete(stream.bytes, extra_spaces)
        stream.starts -= np.searchsorted(extra_spaces, stream.starts)
        stream.sizes = np.diff(stream.starts, append=len(stream.bytes))
        return stream

    @property
    def pairs(self) -> np.ndarray:
        """Packed (previous, current) byte pairs. A text's first byte follows the terminator."""
        return byte_pairs(self.bytes)

    @cached_property
    def words(self) -> "Vocabulary":
        """The distinct words and their positions in the stream."""
        return Vocabulary(self.bytes)

    def windows(self) -> np.ndarray:
        """Pack each byte with the previous four (low bits) and the padding length (high bits)."""
        padded = np.append(np.zeros(7, np.uint8), self.bytes)
        windows = np.ndarray(len(self.bytes), "<u8", padded, strides=1) >> 24
        prefix_sizes = np.minimum(np.diff(self.starts, append=len(self.bytes)), 4)
        indices = expand_ranges(self.starts, prefix_sizes)
        pad_sizes = (np.repeat(self.starts + 4, prefix_sizes) - indices).view(np.uint64)
        windows[indices] = (
            windows[indices] >> 8 * pad_sizes << 8 * pad_sizes | pad_sizes << 40
        )
        windows[self.starts] |= _END << 24
        return windows

    def events(self) -> np.ndarray:
        """Return one event per byte for each of the ``CONTEXTS``.

        An event is a 48-bit context hash followed by a 16-bit byte pair. Contexts never span texts.
        """
        vocab = self.words
        sizes = np.diff(self.words.bounds)
        word_ids = np.repeat(vocab.numbers, sizes)
        prev_ids = np.repeat(vocab.before, sizes)
        offsets = expand_ranges(np.zeros_like(sizes), sizes)
        word_events = vocab.events(word_ids, offsets), vocab.events(
            word_ids, offsets, prev_ids
        )
        return np.stack([*window_events(self.windows()), *word_events])

    def run_starts(self) -> tuple[int, int]:
        """Return the one- and two-word context lengths, in bytes, at which an event run starts."""
        return _WORD_HEAD_BYTES, _TWO_WORD_HEAD_BYTES


class Vocabulary:
    """The distinct words of a stream, each including its trailing space or terminator.

    Word ``i`` occupies ``sizes[i]`` bytes at offset ``starts[i]`` in ``bytes``. A word gets a
    separate ID when it starts a text. For each occurrence in the stream, ``bounds`` holds its
    offsets, ``numbers`` its word ID and ``before`` the previous word's ID. The last ID is an empty
    sentinel word that precedes each text.
    """

    def __init__(self, stream: np.ndarray):
        self.bounds = np.flatnonzero(np.append(True, is_word_end(stream)))
        first_words = np.searchsorted(
            self.bounds, np.flatnonzero(np.roll(stream, 1) == _END)
        )
        flagged_stream = stream.copy()
        flagged_stream[self.bounds[first_words + 1] - 1] |= _TEXT_START_MARKER
        unique_indices, self.numbers = factorize(
            hash_byte_ranges(flagged_stream, self.bounds)
        )
        self.count, self.before = len(unique_indices), np.roll(self.numbers, 1)
        self.before[first_words] = self.count

        word_starts = self.bounds[unique_indices]
        sizes = self.bounds[unique_indices + 1] - word_starts
        self.bytes, self.starts = RangeCopier(stream, 16).take(word_starts, sizes)
        self.sizes = np.append(sizes, 0)
        heads = (
            _SEEDS[2]
            | stream[word_starts - 1].astype(np.uint64) << 8
            | stream[word_starts]
        )
        self._events = np.empty(len(self.bytes), np.uint64)
        last_events = np.empty(self.count, np.uint64)
        for batch in blocks(self.count, _WORD_HASH_BUCKETS):
            span = slice(self.starts[batch.start], self.starts[batch.stop])
            self._events[span] = expand_run_events(
                heads[batch], self.bytes[span], sizes[batch]
            )
            last_events[batch] = self._events[self.starts[1:][batch] - 1]

        # The hash is linear in its seed, so the previous word only offsets this word's hashes.
        self._powers = np.full(self.sizes.max() + 1, BASE, np.uint64)
        self._powers[0] = 1
        np.cumprod(self._powers, out=self._powers)
        word_hashes = np.full(self.count + 1, _SEEDS[2])
        word_hashes[:-1] = (
            (last_events >> 16) + (last_events & 0xFF) + 1 << 16
        ) * np.uint64(BASE)
        self._shifts = (
            word_hashes + np.diff(_SEEDS[2:]) * self._powers[self.sizes] - _SEEDS[2]
        )

    def events(
        self, word_ids: np.ndarray, places: np.ndarray, before: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the events at byte offsets ``places`` within the given words.

        The context is the word prefix, plus the previous word if ``before`` is given.
        """
        events = self._events[self.starts[word_ids] + places]
        if before is not None:
            events += self._shifts[before] * self._powers[places]
        return events

    def codes(self, codebook: "BitCodes") -> tuple[np.ndarray, np.ndarray]:
        """Return the first 64 bits of each word's code and its remaining length at each byte."""
        bits = np.empty(self.count, np.uint64)
        remaining = np.empty(len(self.bytes), np.int32)
        for batch in blocks(self.count, _WORD_HASH_BUCKETS):
            offsets = self.starts[batch.start : batch.stop + 1]
            span = slice(offsets[0], offsets[-1])
            offsets = offsets - offsets[0]
            pairs = self._events[span].view(np.intp) & 0xFFFF
            bits[batch], remaining[span] = codebook.joined(pairs, offsets)
        return bits, remaining


class BitCodes:
    """Huffman codes conditioned on the previous byte, to reduce the decisions needed per text.

    A decision is encoded as ``2 * node_id + branch``. The most frequently visited tree nodes have
    the lowest IDs.
    """

    def __init__(self, lengths: np.ndarray, decisions: np.ndarray):
        self.lengths, self.decisions = lengths, decisions
        self._starts = np.cumsum(lengths) - lengths

    @classmethod
    def fit(cls, pair_counts: np.ndarray) -> "BitCodes":
        """Build the codes from the counts of all 65,536 byte pairs."""
        rows = [tuple(row) for row in pair_counts.reshape(256, 256).tolist()]
        trees = {row: _huffman_paths(row) for row in set(rows)}
        paths = [path for row in rows for path in trees[row]]
        return cls(np.array([len(path) for path in paths]), np.concatenate(paths))

    @cached_property
    def bits(self) -> np.ndarray:
        """The code of each byte pair, left-aligned in a 64-bit integer."""
        depths = expand_ranges(np.zeros_like(self.lengths), self.lengths).view(
            np.uint64
        )
        return np.add.reduceat(
            self.decisions.astype(np.uint64) << 63 >> depths, self._starts
        )

    def joined(
        self, pairs: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate the codes within each segment delimited by ``offsets``.

        Return each segment's first 64 bits and the number of decisions remaining at each pair.
        """
        bit_offsets = sizes_to_offsets(self.lengths.take(pairs, mode="clip"))
        bounds = bit_offsets[offsets]
        starts, ends = (
            np.stack([bounds[:-1], bounds[1:]], axis=1)
            .repeat(np.diff(offsets), axis=0)
            .T
        )
        bits = self.bits.take(pairs, mode="clip")
        bits >>= (bit_offsets[:-1] - starts).view(np.uint64)
        return (
            np.diff(sizes_to_offsets(bits.view(np.intp))[offsets]).view(np.uint64),
            ends - bit_offsets[:-1],
        )

    def spell(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode each pair's second byte, returning the code lengths and flattened decisions."""
        lengths = self.lengths.take(pairs)
        return lengths, self.decisions.take(
            expand_ranges(self._starts.take(pairs), lengths)
        )


def is_word_end(spelt: np.ndarray) -> np.ndarray:
    """Return a mask of the word delimiters (spaces and terminators) in a byte array."""
    return (spelt == _SPACE) | (spelt == _END)


def window_events(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the events for two-byte and four-byte contexts from ``ByteStream.windows``."""
    events = (windows >> 16 & 0xFF00) | (windows >> 32 & 0xFF)
    events_by_order = []
    for lag in range(1, 5):
        terms = ((windows >> 32 - 8 * lag & 0xFF) + 1) * (windows >> 40 <= 4 - lag)
        events = events + terms * np.uint64((BASE**lag << 16) % 2**64)
        events_by_order.append(events)
    return events_by_order[1] + _SEEDS[0], events_by_order[3] + _SEEDS[1]


def expand_run_events(
    heads: np.ndarray, spelt: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Expand each run's initial event in ``heads`` into one event per byte.

    ``spelt`` holds the concatenated runs of ``sizes`` bytes. Each byte extends its run's context.
    """
    sums, powers, inverse_powers = _running_sums(spelt)
    starts = np.cumsum(sizes) - sizes
    sums -= np.repeat(
        sums.take(starts) - (heads >> 16 << 16) * inverse_powers.take(starts), sizes
    )
    sums *= powers
    sums |= byte_pairs(spelt)
    sums[starts] = heads
    return sums


def byte_pairs(spelt: np.ndarray) -> np.ndarray:
    """Pack each byte as ``previous << 8 | current``, wrapping around for the first byte."""
    return np.roll(spelt, 1).astype(np.uint16) << 8 | spelt


def _running_sums(spelt: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return weighted exclusive prefix sums (in the upper 48 bits) and the ``_powers`` tables."""
    powers, inverse_powers = (
        table[: len(spelt)] for table in _powers((len(spelt) >> 21) + 1)
    )
    sums = np.zeros(len(spelt) + 1, np.uint64)
    np.multiply(spelt + np.uint32(1) << 16, inverse_powers, out=sums[1:])
    return np.cumsum(sums, out=sums)[:-1], powers, inverse_powers


@lru_cache(maxsize=1)
def _powers(blocks: int) -> list[np.ndarray]:
    """Precompute ``blocks * 2**21`` powers of the hash base and its inverse, modulo ``2**64``."""

    def build_power_table(base: int) -> np.ndarray:
        low_powers = np.cumprod(np.full(1024, base, np.uint64))
        high_powers = np.cumprod(np.full(2048 * blocks, low_powers[-1]))
        return np.outer(high_powers, low_powers).ravel()

    return [build_power_table(pow(BASE, exponent, 2**64)) for exponent in (1, -1)]


def _huffman_paths(counts: tuple[int, ...]) -> list[np.ndarray]:
    paths = [[] for _ in counts]
    heap = sorted((count + 1, [byte]) for byte, count in enumerate(counts))
    while len(heap) > 1:
        (left_weight, left), (right_weight, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        for branch, symbols in enumerate((left, right)):
            for byte in symbols:
                paths[byte].append(2 * len(heap) + branch)
        heapq.heappush(heap, (left_weight + right_weight, left + right))
    return [np.array(path[::-1], np.intp) for path in paths]
