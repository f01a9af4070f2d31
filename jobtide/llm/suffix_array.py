"""Substring deduplication with a sparse suffix array.

1. In each window of ``min_words`` words, the seed with the smallest hash is the minimiser. Only
   suffixes that start at a minimiser are indexed, and equal passages select the same suffixes.
2. Suffixes whose seed occurs in no other document are dropped. The rest are range-partitioned and
   sorted by their words, which spreads a frequent seed over many tasks and avoids skew.
3. Adjacent suffixes are compared to the right, and each match is extended to the left until it
   reaches ``min_words``. Matches that cross a sorted block's boundary are resolved by a small join.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.binding import let
from jobtide.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    hint_shuffle_join,
    select_keyed_texts,
    words,
)
from jobtide.llm.spans import remove_spans, find_cross_document_duplicates, merge_spans
from jobtide.llm.word_arrays import (
    BASE,
    HashedWords,
    build_keyed_batch,
    minimisers,
    split_batches,
    expand_ranges,
)
from jobtide.sources.storage import Store, materialize, scratch_tables

_SEED_SCHEMA = f"{DOC_KEY_SCHEMA}, seed long, place int, first int, last int"
_MATCH_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, end int, unsettled long"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, seed_words: int = 16
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur under a smaller ``doc_id``.

    Adds ``removed_spans``, ``n_words``, ``n_removed`` and ``kept_text``. Words are compared without
    normalization. Shorter seeds index fewer suffixes but produce more chance matches; the result
    is the same.

    Nothing is removed from null, empty or short texts. Rows with the same id are not deduplicated
    against each other, and rows with a null id are excluded from matching.

    Long texts are not truncated. Other columns are preserved unless an output column has the same
    name. Empty input returns no rows.
    """
    if not 1 <= seed_words <= min_words:
        raise ValueError("seed_words must lie between 1 and min_words")
    texts = select_keyed_texts(docs).filter(F.col("doc_id").isNotNull())
    with scratch_tables(docs.sparkSession) as store:
        seeds = _find_shared_seeds(texts, min_words, seed_words, store)
        suffixes = _build_suffixes(
            store(texts.join(hint_shuffle_join(seeds), list(DOC_KEY))), min_words
        )
        sorted_suffixes = suffixes.repartitionByRange(
            "suffix", "doc_id"
        ).sortWithinPartitions("suffix")
        compare = partial(_compare_neighbours, min_words=min_words)
        matches = store(sorted_suffixes.mapInArrow(compare, _MATCH_SCHEMA))

        boundary_matches = find_cross_document_duplicates(
            matches.filter("unsettled IS NOT NULL"), "unsettled"
        )
        boundary_duplicates = boundary_matches.filter("doc_id > first_doc_id").select(
            matches.columns
        )
        spans = merge_spans(
            matches.filter("unsettled IS NULL").union(boundary_duplicates)
        )
        return remove_spans(docs, materialize(spans))


def _find_shared_seeds(
    texts: DataFrame, min_words: int, seed_words: int, store: Store
) -> DataFrame:
    select_seeds = partial(_minimiser_seeds, min_words=min_words, seed_words=seed_words)
    with scratch_tables(texts.sparkSession) as store_temp:
        seeds = find_cross_document_duplicates(
            store_temp(texts.mapInArrow(select_seeds, _SEED_SCHEMA)), "seed"
        )
        positions = F.collect_set(F.struct("place", "first", "last"))
        return store(seeds.groupBy(*DOC_KEY).agg(positions.alias("seeds")))


def _minimiser_seeds(
    batches: Iterator[pa.RecordBatch], min_words: int, seed_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each minimiser's position and the starts of its ``first`` and ``last`` windows."""
    for chunk in split_batches(batches):
        hashed = HashedWords(chunk["text"])
        seeds = hashed.window_hashes(seed_words)
        window_starts = expand_ranges(hashed.starts, hashed.counts - min_words + 1)
        runs = minimisers(seeds, window_starts, min_words - seed_words + 1)
        rows = hashed.text_at(runs[0])
        positions, first, last = (
            (offsets - hashed.starts[rows]).astype(np.int32) for offsets in runs
        )
        seed = seeds[runs[0]].view(np.int64)
        yield build_keyed_batch(
            chunk, rows, seed=seed, place=positions, first=first, last=last
        )


def _build_suffixes(seeded_texts: DataFrame, min_words: int) -> DataFrame:
    """Build each suffix up to the end of its last window, with the words ``before`` it reversed."""

    def join_words(tokens: Column) -> Column:
        # The trailing space keeps suffixes with the same whole-word prefix adjacent when sorted.
        return F.concat(F.array_join(tokens, " "), F.lit(" "))

    def build_suffix(tokens: Column, seed: Column) -> Column:
        position = seed["place"]
        first = seed["first"]
        last = seed["last"]
        right = F.slice(tokens, position + 1, last + min_words - position)
        left = F.reverse(F.slice(tokens, first + 1, position - first))
        return F.struct(
            position.alias("place"),
            join_words(right).alias("suffix"),
            join_words(left).alias("before"),
        )

    suffixes = let(
        words(),
        lambda tokens: F.transform("seeds", lambda seed: build_suffix(tokens, seed)),
    )
    return seeded_texts.select(*DOC_KEY, F.inline(suffixes))


def _compare_neighbours(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each sorted block's duplicate spans and hashes of its unresolved boundary windows."""
    powers = np.cumprod(np.full(min_words, BASE, np.uint64))
    for block in split_batches(batches, "suffix"):
        doc_id = block["doc_id"].to_numpy()
        positions = block["place"].to_numpy()
        right = _SuffixContext(block["suffix"], min_words)
        left = _SuffixContext(block["before"], min_words)
        is_duplicate = np.zeros((len(block), min_words), np.int8)
        for n_left in range(left.counts.max() + 1):
            n_right = min_words - n_left
            rows = np.flatnonzero((left.counts >= n_left) & (right.counts >= n_right))
            run_ids = right.runs(n_right)
            window_ids = run_ids[rows] * (len(block) + 1) + left.runs(n_left)[rows]
            is_later = doc_id[rows] > _min_per_group(doc_id[rows], window_ids)
            is_duplicate[rows[is_later], n_left] = 1

            boundary_rows = rows[~is_later & np.isin(run_ids[rows], run_ids[[0, -1]])]
            window = np.hstack(
                [
                    np.fliplr(left.words[boundary_rows, :n_left]),
                    right.words[boundary_rows, :n_right],
                ]
            )
            boundary_hashes = (window @ powers).view(np.int64)
            start = positions[boundary_rows] - n_left
            end = positions[boundary_rows] + n_right
            yield build_keyed_batch(
                block, boundary_rows, start=start, end=end, unsettled=boundary_hashes
            )

        transitions = np.diff(is_duplicate, prepend=0, append=0)
        (rows, run_starts), (_, run_ends) = np.nonzero(transitions == 1), np.nonzero(
            transitions == -1
        )
        yield build_keyed_batch(
            block,
            rows,
            start=(positions[rows] - run_ends + 1).astype(np.int32),
            end=(positions[rows] - run_starts + min_words).astype(np.int32),
            unsettled=pa.nulls(len(rows), pa.int64()),
        )


class _SuffixContext:
    """Left or right context words of a block's suffixes, with their longest common prefix array."""

    def __init__(self, texts: pa.Array, max_words: int):
        hashed = HashedWords(texts)
        self.counts = hashed.counts
        self.words = np.zeros((len(texts), max_words), np.uint64)
        self.words[np.arange(max_words) < hashed.counts[:, None]] = hashed.hashes
        self._order = pc.sort_indices(texts).to_numpy()
        matches_previous = self.words[self._order[1:]] == self.words[self._order[:-1]]
        self._shared = np.append(
            0, np.logical_and.accumulate(matches_previous, axis=1).sum(axis=1)
        )

    def runs(self, length: int) -> np.ndarray:
        """Return a run id per row, shared by rows whose first ``length`` words are equal."""
        run_ids = np.empty(len(self._order), np.int64)
        run_ids[self._order] = np.cumsum(self._shared < length)
        return run_ids


def _min_per_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    _, group_ids = np.unique(groups, return_inverse=True)
    minimums = np.full(len(values), np.iinfo(np.int64).max)
    np.minimum.at(minimums, group_ids, values)
    return minimums[group_ids]
