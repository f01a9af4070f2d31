"""Tests for both substring deduplication algorithms against a brute-force reference."""

import random
from functools import partial
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from jobtide.llm import substring_doubling
from jobtide.llm.substring_doubling import level_lengths, remove_repeated_windows
from jobtide.llm.suffix_array import remove_repeated_passages
from jobtide.llm.word_arrays import minimisers
from jobtide.session import settings
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    edge_case_rows,
    make_docs_df,
    edited,
    reference_tokenize,
    generate_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

PARAMETRIZE_REMOVERS = pytest.mark.parametrize(
    "remove", [remove_repeated_windows, remove_repeated_passages]
)


def reference_remove_repeats(rows, window: int) -> list[tuple]:
    tokenized_docs = [(doc_id, reference_tokenize(text)) for doc_id, text in rows]
    min_doc_ids = {}

    def iter_windows(doc_id, words):
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        return ((start, " ".join(words[start : start + window])) for start in starts)

    for doc_id, words in tokenized_docs:
        for _, passage in iter_windows(doc_id, words):
            min_doc_ids[passage] = min(doc_id, min_doc_ids.get(passage, doc_id))
    results = []
    for doc_id, words in tokenized_docs:
        repeat_starts = [
            start
            for start, passage in iter_windows(doc_id, words)
            if min_doc_ids[passage] < doc_id
        ]
        removed_positions = {
            start + offset for start in repeat_starts for offset in range(window)
        }
        kept_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), kept_text))
    return results


def collect_normalized_rows(result_df) -> list[tuple]:
    rows = collect_sorted_rows(result_df, "doc_id", "n_words", "n_removed", "kept_text")
    return [(*counts, " ".join(reference_tokenize(text))) for *counts, text in rows]


@PARAMETRIZE_REMOVERS
def test_repeated_passages_are_kept_only_in_lowest_doc_id(spark, remove):
    rows = edge_case_rows()
    for n in range(40):
        passage = generate_text(f"passage {n % 4}", (49, 50, 51, 130)[n % 4])
        rows.append(
            (100 - n, f"{generate_text(n, n)} {passage} {generate_text(-n, 30)}")
        )
    rows += [
        (200 + seed, edited(generate_words("copied", 300), seed, seed % 4))
        for seed in range(12)
    ]
    result_df = remove(with_clashing_columns(make_docs_df(spark, rows)))
    assert_same_rows(
        collect_normalized_rows(result_df), reference_remove_repeats(rows, 50)
    )
    assert_clashing_columns_preserved(result_df)


@pytest.mark.parametrize(
    "remove",
    [
        partial(remove_repeated_windows, window=13, shortest=2),
        partial(remove_repeated_passages, min_words=13, seed_words=3),
    ],
)
def test_overlapping_repeats_match_reference_across_small_arrow_batches(spark, remove):
    rng = random.Random(3)
    rows = [
        (n, " ".join(rng.choices(["a", "a!"], k=rng.randrange(90)))) for n in range(80)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert_same_rows(
            collect_normalized_rows(remove(make_docs_df(spark, rows))),
            reference_remove_repeats(rows, 13),
        )


def test_kept_text_preserves_whitespace(spark):
    rows = [(1, "b c d"), (2, " A\n\nb  c\td e \n b c d")]
    result = (
        remove_repeated_windows(make_docs_df(spark, rows), window=3)
        .filter("doc_id = 2")
        .first()
    )
    assert (result.kept_text, result.removed_spans) == (" A\n\ne \n ", [(1, 4), (5, 8)])


@PARAMETRIZE_REMOVERS
def test_empty_input_returns_no_rows(spark, remove):
    assert collect_normalized_rows(remove(make_docs_df(spark, []))) == []


def test_doubling_stops_at_first_level_without_shared_spans(spark, monkeypatch):
    shared_spans_spy = Mock(wraps=substring_doubling._shared_spans)
    monkeypatch.setattr(substring_doubling, "_shared_spans", shared_spans_spy)
    remove_repeated_windows(
        make_docs_df(spark, [(n, generate_text(n, 200)) for n in range(5)])
    )
    assert (level_lengths(50, 8), shared_spans_spy.call_count) == ([13, 25, 50], 1)


@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 9))
def test_minimisers_select_leftmost_minimum_hash_per_window(values, width):
    starts = np.arange(max(0, len(values) - width + 1))
    positions, first, last = minimisers(
        np.array(values, np.uint64) << 32, starts, width
    )
    expected = [start + np.argmin(values[start : start + width]) for start in starts]
    assert np.repeat(positions, last - first + 1).tolist() == expected
