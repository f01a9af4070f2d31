"""Cross-document substring deduplication by iterative window doubling.

A window can only be duplicated if its sub-windows are. The search therefore starts with short
windows and roughly doubles the length of those shared by multiple documents: 13, 25, then 50 words.
Each level scans only the previous level's candidate spans, and the search stops when none remain.

Each level represents a longer window by its minimiser, or "witness": the sub-window with the
smallest hash. Identical windows have the same witness, so no duplicates are missed and only about a
seventh of the windows are shuffled. If an earlier document contains a witness's entire span, all
full-length windows in that span are marked for removal at once. The final level, which compares
every window, then only has to process the boundaries of duplicate passages.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    hint_shuffle_join,
    select_keyed_texts,
)
from jobtide.llm.spans import remove_spans, find_cross_document_duplicates, merge_spans
from jobtide.llm.word_arrays import (
    OTHER_BASE,
    HashedWords,
    build_keyed_batch,
    minimisers,
    split_batches,
    make_range_hasher,
    expand_ranges,
)
from jobtide.sources.storage import materialize, scratch_tables

_SPAN_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, end int"
_WITNESS_SCHEMA = f"{DOC_KEY_SCHEMA}, hash long, span_hash long, start int, end int"


def remove_repeated_windows(
    docs: DataFrame, window: int = 50, shortest: int = 8
) -> DataFrame:
    """Remove every ``window``-word sequence also found in a document with a smaller ``doc_id``.

    Adds ``removed_spans``, ``n_words``, ``n_removed`` and ``kept_text``. Words are compared by hash
    without normalisation, and duplicates are detected on the original input. ``shortest`` is the
    minimum window length for the preliminary levels and only affects performance.

    Null, empty and short texts have no words removed. Rows with the same id are not deduplicated
    against each other, and rows with a null id are excluded from matching.

    Long texts are not truncated. Other columns are preserved unless an output column has the same
    name. Empty input returns an empty DataFrame.
    """
    lengths = level_lengths(window, shortest)
    candidate_docs = select_keyed_texts(docs).filter(F.col("doc_id").isNotNull())
    with scratch_tables(docs.sparkSession) as store:
        duplicate_spans = docs.sparkSession.createDataFrame([], _SPAN_SCHEMA).limit(0)
        for length, next_length in zip(lengths, [*lengths[1:], window]):
            generate_witnesses = partial(
                _generate_witnesses,
                length=length,
                longer=next_length,
                settles=next_length == window,
            )
            with scratch_tables(docs.sparkSession) as store_for_level:
                witnesses = store_for_level(
                    candidate_docs.mapInArrow(generate_witnesses, _WITNESS_SCHEMA)
                )
                if length == window:
                    duplicate_spans = duplicate_spans.union(
                        store(
                            _select_duplicate_spans(_flag_later_occurrences(witnesses))
                        )
                    )
                    break
                if next_length == window:
                    flagged_witnesses = store_for_level(
                        _flag_later_occurrences(witnesses)
                    )
                    duplicate_spans = duplicate_spans.union(
                        store(_select_duplicate_spans(flagged_witnesses))
                    )
                    witnesses = flagged_witnesses.filter("NOT is_later")
                candidate_spans = store(_shared_spans(witnesses, window)).filter(
                    F.size("spans") > 0
                )
            if candidate_spans.isEmpty():
                break
            candidate_docs = store(
                candidate_docs.drop("spans").join(
                    hint_shuffle_join(candidate_spans), list(DOC_KEY)
                )
            )
        return remove_spans(docs, materialize(merge_spans(duplicate_spans)))


def level_lengths(window: int, shortest: int) -> list[int]:
    """Return ascending window lengths, found by repeatedly halving ``window`` and rounding up."""
    if window < 1 or shortest < 2:
        raise ValueError("window must be at least 1 and shortest at least 2")
    half = (window + 1) // 2
    return [*level_lengths(half, shortest), window] if half >= shortest else [window]


def _flag_later_occurrences(witnesses: DataFrame) -> DataFrame:
    with_first_doc_id = find_cross_document_duplicates(
        witnesses, "hash", "span_hash", how="left"
    )
    return with_first_doc_id.withColumn(
        "is_later", (F.col("doc_id") > F.col("first_doc_id")).eqNullSafe(True)
    )


def _select_duplicate_spans(flagged_witnesses: DataFrame) -> DataFrame:
    return flagged_witnesses.filter("is_later").select(*DOC_KEY, "start", "end")


def _shared_spans(witnesses: DataFrame, window: int) -> DataFrame:
    """Merge shared witnesses' spans per document, keeping those of at least ``window`` words."""
    filtered_spans = F.filter(
        "spans", lambda span: span["end"] - span["start"] >= window
    )
    return merge_spans(find_cross_document_duplicates(witnesses, "hash")).withColumn(
        "spans", filtered_spans
    )


def _generate_witnesses(
    batches: Iterator[pa.RecordBatch], length: int, longer: int, settles: bool
) -> Iterator[pa.RecordBatch]:
    """Yield batches of ``length``-word witnesses with the spans of the windows they represent."""
    for piece in split_batches(batches):
        words = HashedWords(piece["text"])
        hashes = words.window_hashes(length)
        span_starts, span_lengths = _get_candidate_spans(piece, words)
        window_starts = expand_ranges(span_starts, span_lengths - longer + 1)
        positions, first_start, last_start = minimisers(
            hashes, window_starts, longer - length + 1
        )
        span_hashes = np.zeros(len(positions), np.uint64)
        if settles:
            span_hashes = make_range_hasher(words.hashes, OTHER_BASE)(
                first_start, last_start + longer
            )
        row_indices = words.text_at(positions)
        yield build_keyed_batch(
            piece,
            row_indices,
            hash=hashes[positions].view(np.int64),
            span_hash=span_hashes.view(np.int64),
            start=(first_start - words.starts[row_indices]).astype(np.int32),
            end=(last_start + longer - words.starts[row_indices]).astype(np.int32),
        )


def _get_candidate_spans(
    piece: pa.RecordBatch, words: HashedWords
) -> tuple[np.ndarray, np.ndarray]:
    if "spans" not in piece.column_names:
        return words.starts, words.counts
    row_indices = pc.list_parent_indices(piece["spans"]).to_numpy()
    start, end = (
        field.to_numpy().astype(np.int64)
        for field in piece["spans"].flatten().flatten()
    )
    return words.starts[row_indices] + start, end - start
