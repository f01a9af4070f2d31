"""Compact encoding of context events for storage and shuffles.

Within a word, each context extends the previous one by one byte. A run of events can therefore be
encoded as its first event (``head``) and the remaining bytes of the word (``tail``), which costs
one byte per additional event instead of eight. All runs containing a given context start with the
same head context, so partitioning by head colocates that context's events in one stripe.

When only its bit decisions are needed, a run also has a ``code``: the first 56 decisions in the
high bits and the total decision count in the low byte, or 0 if it must be recomputed. Short runs
then omit their tails.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobtide.llm.bit_contexts import (
    BitCodes,
    ByteStream,
    Vocabulary,
    byte_pairs,
    expand_run_events,
    is_word_end,
    window_events,
)
from jobtide.llm.flat_arrays import (
    RangeCopier,
    SortedDistinct,
    blocks,
    sizes_to_offsets,
    hash_byte_ranges,
    map_blocks,
    factorize,
    pack_binary,
    restore_order,
    mix_hash64,
    stable_sort_with_indices,
    unique_with_counts,
    unpack_binary,
)
from jobtide.llm.word_arrays import is_run_start, expand_ranges

PACKED_RUNS_SCHEMA = "stripe long, marks binary, heads binary, tails binary"
# Runs with more bit decisions than this store both a tail and a code.
SHORT_RUN_BITS = 46

# Sentinel tail for single-event runs. Other tails stop at a word end, and words have no whitespace.
_NO_TAIL = ord("\t")
# Parquet is read thousands of rows at a time, so rows have to be small.
_RUNS_PER_ROW = 256
_ENCODE_BATCH_RUNS = 2**11
# A run's mark byte holds a "same head as the previous run" flag and its count, capped at _MANY.
_SAME_HEAD, _MANY = 0x80, 0x7F


class DistinctRuns:
    """A stream's distinct runs, sorted by head and starting at the given context lengths.

    Runs are derived from the distinct windows, words and word pairs, which avoids hashing every
    occurrence of a context. Mapping runs back to stream positions requires ``located=True``.
    """

    def __init__(
        self, stream: ByteStream, run_starts: Sequence[int], located: bool = False
    ):
        self._words = words = stream.words
        windows = stream.windows()
        if located:
            unique_idx, self._windows = factorize(windows)
            windows = windows[unique_idx]
        else:
            windows, self._window_times = unique_with_counts(windows)
        order2, order4 = map_blocks(window_events, windows)
        # A 4-byte context determines its 2-byte context, so factorize only one per distinct window.
        unique_idx, self._twos_of_fours = factorize(order2)

        bits = words.count.bit_length()
        self._pairs = SortedDistinct(
            (words.before.astype(np.intp) << bits | words.numbers).view(np.uint64)
        )
        pairs = self._pairs.distinct.view(np.intp)
        self._by_word = (
            _WordRuns(words, run_starts[0], np.arange(words.count)),
            _WordRuns(words, run_starts[1], pairs & 2**bits - 1, pairs >> bits),
        )
        heads = [order2[unique_idx], order4, *(runs.heads for runs in self._by_word)]
        self._kinds = np.cumsum([len(part) for part in heads])[:-1]
        self._heads, self._order = stable_sort_with_indices(np.concatenate(heads))

    def along_stream(
        self, log_odds: np.ndarray, codes: BitCodes, splits: Sequence[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield per-decision log-odds in stream order, in chunks delimited by ``splits``.

        Splits must fall on word starts. Each chunk has one integer per bit decision, packing one
        byte per context type, and is yielded with the decision offsets of its stream bytes.
        """
        order2, order4, *word_spans = self._answer_spans(codes)
        log_odds = log_odds.view(np.uint8)
        copier = RangeCopier(log_odds, 48)
        order2, _ = copier.take(*order2.take(self._twos_of_fours, axis=0).T)
        order4, offsets = copier.take(*order4.T)
        window_lookup = RangeCopier(_combine_halves(order2, order4), 16).lookup(offsets)
        words, (unigrams, bigrams) = self._words, self._by_word
        unigram_odds, spans = unigrams.in_halves(log_odds, copier, word_spans[0])
        unigram_odds, offsets = unigram_odds.take(*spans.reshape(-1, 2).T)
        unigram_lookup = RangeCopier(unigram_odds, 64).lookup(offsets[::2])
        copier, spans = bigrams.in_halves(log_odds, copier, word_spans[1])
        bigram_ids = self._pairs.places()
        word_splits = np.searchsorted(words.bounds, splits)
        for (start, end), (first, last) in zip(pairwise(splits), pairwise(word_splits)):
            chunk_spans = spans.take(
                bigram_ids[first:last], axis=0, mode="clip"
            ).reshape(-1, 2)
            bigram_odds, _ = copier.take(
                *chunk_spans.compress(chunk_spans[:, 1] > 0, axis=0).T
            )
            word_odds = _combine_halves(
                unigram_lookup(words.numbers[first:last])[0], bigram_odds
            )
            byte_odds, decision_offsets = window_lookup(self._windows[start:end])
            yield _combine_halves(byte_odds, word_odds), decision_offsets

    def table(self) -> pa.Table:
        """Return the ``head`` and ``tail`` of each run."""
        spans = self._ordered([runs.tails for runs in self._by_word])
        return pa.table(
            {"head": self._heads, "tail": _pack_tails(self._words.bytes, *spans.T)}
        )

    def coded(self, codes: BitCodes) -> pa.Table:
        """Return ``table()`` with a ``code`` column, omitting the tails of short runs."""
        bits, remaining_bits = self._words.codes(codes)
        word_code_lengths = remaining_bits[self._words.starts[:-1]]

        def encode_block(word_ids: np.ndarray, tails: np.ndarray) -> list[np.ndarray]:
            lengths = remaining_bits[tails[:, 0] - np.intp(1)]
            word_lengths = word_code_lengths[word_ids]
            prefix_lengths = (word_lengths - lengths).astype(np.uint64)
            return [
                _pack_code(bits[word_ids] << prefix_lengths, lengths)
                * (word_lengths <= 64)
            ]

        # Runs with tails have more than one decision, so 1 is a safe sentinel for single events.
        run_codes = [
            map_blocks(encode_block, runs.words, runs.tails)[0]
            for runs in self._by_word
        ]
        run_codes = self._ordered(run_codes, 1)
        singleton_idx = np.flatnonzero(run_codes == 1)
        pairs = self._heads[singleton_idx].view(np.intp) & 0xFFFF
        long_idx = np.flatnonzero(_is_long_code(run_codes))
        run_codes[singleton_idx] = _pack_code(codes.bits[pairs], codes.lengths[pairs])
        spans = self._ordered([runs.tails for runs in self._by_word], 0, long_idx)
        tails = _pack_sparse_tails(
            len(run_codes), long_idx, self._words.bytes, *spans.T
        )
        return pa.table({"head": self._heads, "tail": tails, "code": run_codes})

    def counted(self) -> pa.Table:
        """Return ``table()`` with each run's occurrence count in a ``times`` column."""
        window_counts, (unigrams, bigrams) = self._window_times, self._by_word
        counts = [
            np.bincount(self._twos_of_fours, window_counts).astype(np.int64),
            window_counts,
            unigrams.times(np.bincount(self._words.numbers)),
            bigrams.times(self._pairs.times()),
        ]
        return self.table().append_column(
            "times", pa.array(np.concatenate(counts)[self._order])
        )

    def _answer_spans(self, codes: BitCodes) -> list[np.ndarray]:
        """Return each run's span in the flat decision array, grouped by context type."""
        _, remaining_bits = self._words.codes(codes)
        lengths = codes.lengths[self._heads.view(np.intp) & 0xFFFF]
        lengths += self._ordered(
            [
                remaining_bits.take(runs.tails[:, 0], mode="clip")
                for runs in self._by_word
            ]
        )
        spans = _spans_to_int64(_spans(sizes_to_offsets(lengths)[:-1], lengths))
        return np.split(
            restore_order(spans, self._order).view(np.int32).reshape(-1, 2), self._kinds
        )

    def _ordered(
        self,
        word_values: list[np.ndarray],
        fill_value: int = 0,
        indices: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Align values of runs with tails to the sorted runs, using ``fill_value`` for the rest."""
        values = np.full(
            (len(self._heads), *word_values[0].shape[1:]),
            fill_value,
            word_values[0].dtype,
        )
        for part, start in zip(word_values, self._kinds[1:]):
            values[start : start + len(part)] = part
        return values.take(self._order[indices], axis=0, mode="clip")


class _WordRuns:
    """Event runs for a set of words. ``heads`` lists runs with tails, then single-event runs.

    The context is the current word's prefix, plus the previous word if ``before`` is given.
    Single-event runs cover the start of a word, which many words have in common.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        run_start: int,
        word_ids: np.ndarray,
        before: np.ndarray | None = None,
    ):
        def get_events(indices: np.ndarray, positions: np.ndarray) -> np.ndarray:
            prev_ids = None if before is None else before[indices]
            return vocabulary.events(word_ids[indices], positions, prev_ids)

        def split_words(block: slice) -> tuple[np.ndarray, ...]:
            starts = vocabulary.starts[word_ids[block]]
            sizes = vocabulary.starts[1:][word_ids[block]] - starts
            prev_sizes = 0 if before is None else vocabulary.sizes[before[block]]
            prefix_sizes = np.clip(run_start - prev_sizes, 0, sizes)
            prefix_sizes += prefix_sizes == sizes - 1
            tail_idx = np.flatnonzero(prefix_sizes < sizes)
            prefix_idx = np.flatnonzero(prefix_sizes > 0)
            tails = _spans(starts + prefix_sizes + 1, sizes - prefix_sizes - 1).take(
                tail_idx, axis=0, mode="clip"
            )
            positions = prefix_sizes[tail_idx]
            counts = prefix_sizes[prefix_idx]
            tail_idx = block.start + tail_idx
            prefix_idx = block.start + prefix_idx
            # A prefix's last event identifies its bytes; its first shows whether it starts a text.
            keys = get_events(prefix_idx, counts - 1) + mix_hash64(
                get_events(prefix_idx, np.zeros_like(counts))
            )
            return (
                get_events(tail_idx, positions),
                tails,
                tail_idx,
                keys,
                counts,
                prefix_idx,
            )

        columns = map(np.concatenate, zip(*map(split_words, blocks(len(word_ids)))))
        heads, self.tails, self._tailed, keys, counts, self._opened = columns
        unique_idx, self._openings = factorize(keys)
        self._counts = counts[unique_idx]
        singletons = get_events(
            self._opened[unique_idx].repeat(self._counts),
            expand_ranges(0, self._counts),
        )
        unique_idx, self._lone = factorize(singletons)
        self.heads, self.words = (
            np.append(heads, singletons[unique_idx]),
            word_ids[self._tailed],
        )

    def times(self, word_counts: np.ndarray) -> np.ndarray:
        """Compute each run's occurrence count from the word counts."""
        prefix_counts = np.bincount(self._openings, word_counts[self._opened])
        singleton_counts = np.bincount(self._lone, prefix_counts.repeat(self._counts))
        return np.append(word_counts[self._tailed], singleton_counts.astype(np.int64))

    def in_halves(
        self, log_odds: np.ndarray, copier: RangeCopier, spans: np.ndarray
    ) -> tuple[RangeCopier, np.ndarray]:
        """Return a log-odds copier and each word's prefix and suffix spans, given the run spans."""
        suffix_spans, singleton_spans = np.split(spans, [len(self.tails)])
        prefix_odds, offsets = copier.take(*singleton_spans[self._lone].T)
        offsets = len(log_odds) + offsets[sizes_to_offsets(self._counts)]
        num_words = max(self._tailed.max(initial=0), self._opened.max(initial=0)) + 1
        word_spans = np.zeros((num_words, 2), np.int64)
        word_spans[:, 0][self._opened] = _spans_to_int64(
            _spans(offsets[:-1], np.diff(offsets))
        )[self._openings]
        word_spans[:, 1][self._tailed] = _spans_to_int64(suffix_spans)
        return RangeCopier(np.append(log_odds, prefix_odds), 48), word_spans.view(
            np.int32
        )


def encode_runs(runs: pa.Table, codes: BitCodes) -> tuple[np.ndarray, np.ndarray]:
    """Return the first 56 bits of each run's code, left-aligned, and the full code length."""
    if "code" in runs.column_names:
        bits = runs["code"].to_numpy().copy()
        lengths = bits.view(np.intp) & 0xFF
        missing = np.flatnonzero(bits == 0)
        if len(missing):
            bits[missing], lengths[missing] = encode_runs(
                runs.drop("code").take(missing), codes
            )
        return bits, lengths
    heads = runs["head"].to_numpy().view(np.intp) & 0xFFFF
    tails = unpack_binary(runs["tail"], np.uint8)
    offsets = sizes_to_offsets(pc.binary_length(runs["tail"]).to_numpy())
    bits = codes.bits[heads]
    lengths = codes.lengths[heads]
    for block in blocks(len(heads), _ENCODE_BATCH_RUNS):
        block_offsets = offsets[block.start : block.stop + 1]
        data = tails[block_offsets[0] : block_offsets[-1]]
        block_offsets = block_offsets - block_offsets[0]
        pairs = byte_pairs(data).astype(np.intp)
        first_bytes = data[block_offsets[:-1]]
        pairs[block_offsets[:-1]] = (heads[block] & 0xFF) << 8 | first_bytes
        tail_bits, remaining_bits = codes.joined(pairs, block_offsets)
        bits[block] |= (tail_bits >> lengths[block].view(np.uint64)) * (
            first_bytes != _NO_TAIL
        )
        lengths[block] += remaining_bits[block_offsets[:-1]] * (first_bytes != _NO_TAIL)
    return bits, lengths


def with_codes(runs: pa.Table, codes: BitCodes) -> pa.Table:
    """Add ``code`` to counted runs, omit short tails, and sort by code within each context."""
    (bits, lengths), heads = encode_runs(runs, codes), runs["head"].to_numpy()
    context_ids = np.cumsum(is_run_start(heads >> 8)).view(np.uint64)
    context_bits = int(context_ids[-1]).bit_length()
    _, order = stable_sort_with_indices(
        context_ids << 64 - context_bits | bits >> context_bits
    )
    run_codes = _pack_code(bits, lengths)[order]
    sizes = pc.binary_length(runs["tail"]).to_numpy()
    long_idx = np.flatnonzero(_is_long_code(run_codes))
    spans = sizes_to_offsets(sizes)[order[long_idx]], sizes[order[long_idx]]
    tails = _pack_sparse_tails(
        len(run_codes), long_idx, unpack_binary(runs["tail"], np.uint8), *spans
    )
    counts = runs["times"].to_numpy()[order]
    return pa.table(
        {"head": heads[order], "tail": tails, "times": counts, "code": run_codes}
    )


def expand_runs(runs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all events and the number of events in each run."""
    heads = runs["head"].to_numpy()
    tails = unpack_binary(runs["tail"], np.uint8)
    sizes = pc.binary_length(runs["tail"]).to_numpy().astype(np.intp)
    sizes += tails.take(np.cumsum(sizes) - 1) != _NO_TAIL
    in_tail = np.ones(sizes.sum(), bool)
    in_tail[np.cumsum(sizes) - sizes] = False
    run_bytes = np.repeat(heads.astype(np.uint8), sizes)
    run_bytes[in_tail] = tails[tails != _NO_TAIL]
    return expand_run_events(heads, run_bytes, sizes), sizes


def sum_run_counts(runs: pa.Table) -> pa.Table:
    """Sum ``times`` for each distinct run and sort the result by head."""
    heads = runs["head"].to_numpy()
    tails = unpack_binary(runs["tail"], np.uint8)
    offsets = sizes_to_offsets(pc.binary_length(runs["tail"]).to_numpy())
    hashes = hash_byte_ranges(tails, offsets)
    for block in blocks(len(heads)):
        hashes[block] += mix_hash64(~heads[block])
    unique_idx, run_ids = factorize(hashes)
    counts = np.bincount(run_ids, runs["times"].to_numpy()).astype(np.int64)
    spans = _spans(offsets[unique_idx], offsets[unique_idx + 1] - offsets[unique_idx])
    heads, order = stable_sort_with_indices(heads[unique_idx])
    tails = _pack_tails(tails, *spans.take(order, axis=0, mode="clip").T)
    return pa.table({"head": heads, "tail": tails, "times": counts[order]})


def pack_runs_by_stripe(runs: pa.Table, num_stripes: int) -> pa.RecordBatch:
    """Pack runs sorted by head into one ``PACKED_RUNS_SCHEMA`` row per stripe.

    Counted runs, which are persisted, keep their ``times`` and may use several rows per stripe.
    """
    heads = runs["head"].to_numpy()
    stripe = ((heads >> 32) * np.uint64(num_stripes) >> 32).astype(np.int64)
    is_start = is_run_start(stripe)
    is_start[::_RUNS_PER_ROW] |= "times" in runs.column_names
    offsets = np.append(np.flatnonzero(is_start), len(heads))
    tail_offsets = sizes_to_offsets(pc.binary_length(runs["tail"]).to_numpy()).take(
        offsets
    )
    is_start |= is_run_start(heads)
    marks = ~is_start * np.uint8(_SAME_HEAD)
    optional_columns = {}
    if "times" in runs.column_names:
        counts = runs["times"].to_numpy()
        marks |= np.minimum(counts, _MANY).astype(np.uint8)
        optional_columns["times"] = _pack_selected(counts, counts >= _MANY, offsets)
    if "code" in runs.column_names:
        optional_columns["codes"] = pack_binary(runs["code"].to_numpy(), offsets)
    columns = {
        "stripe": stripe[offsets[:-1]],
        "marks": pack_binary(marks, offsets),
        "heads": _pack_selected(heads, is_start, offsets),
        "tails": pack_binary(unpack_binary(runs["tail"], np.uint8), tail_offsets),
        **optional_columns,
    }
    return pa.record_batch(columns)


def unpack_runs(batches: list[pa.RecordBatch]) -> pa.Table:
    """Unpack batches produced by ``pack_runs_by_stripe`` into a table of runs."""
    packed = pa.Table.from_batches(batches)
    marks = unpack_binary(packed["marks"], np.uint8)
    tails = unpack_binary(packed["tails"], np.uint8)
    offsets = np.flatnonzero(np.append(True, is_word_end(tails) | (tails == _NO_TAIL)))
    heads = unpack_binary(packed["heads"], np.uint64)[np.cumsum(marks < _SAME_HEAD) - 1]
    runs = {"head": heads, "tail": pack_binary(tails, offsets)}
    if not packed["times"].null_count:
        runs["times"] = (marks & _MANY).astype(np.int64)
        runs["times"][marks & _MANY == _MANY] = unpack_binary(packed["times"], np.int64)
    if "codes" in packed.column_names:
        runs["code"] = unpack_binary(packed["codes"], np.uint64)
    return pa.table(runs)


def _pack_code(bits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return (bits >> 8 << 8 | lengths.astype(np.uint8)) * (lengths <= 0xFF)


def _is_long_code(run_codes: np.ndarray) -> np.ndarray:
    return (run_codes & 0xFF > SHORT_RUN_BITS) | (run_codes == 0)


def _pack_tails(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    tails, offsets = RangeCopier(data, 16).take(starts, np.maximum(sizes, 1))
    tails[offsets[np.flatnonzero(sizes == 0)]] = _NO_TAIL
    return pack_binary(tails, offsets)


def _pack_sparse_tails(
    num_runs: int,
    indices: np.ndarray,
    data: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> pa.Array:
    """Pack tails for the runs at ``indices``, filling the other runs with ``_NO_TAIL``."""
    all_sizes = np.ones(num_runs, np.intp)
    all_sizes[indices] = sizes
    offsets = sizes_to_offsets(all_sizes)
    tails = np.full(offsets[-1], _NO_TAIL, np.uint8)
    tails[expand_ranges(offsets[indices], sizes)], _ = RangeCopier(data, 16).take(
        starts, sizes
    )
    return pack_binary(tails, offsets)


def _pack_selected(
    values: np.ndarray, selected: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    selected = np.flatnonzero(selected)
    return pack_binary(values[selected], np.searchsorted(selected, offsets))


def _spans(starts: Sequence[int], sizes: np.ndarray | int) -> np.ndarray:
    """Interleave starts and sizes so that each pair can be read in one memory access."""
    spans = np.empty((len(starts), 2), np.int32)
    spans[:, 0], spans[:, 1] = starts, sizes
    return spans


def _spans_to_int64(spans: np.ndarray) -> np.ndarray:
    return spans.view(np.int64).ravel()


def _combine_halves(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    combined = high.astype(f"u{2 * high.itemsize}")
    combined *= 256**high.itemsize
    combined |= low
    return combined
