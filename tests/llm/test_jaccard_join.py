"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from jobtide.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from jobtide.llm.prefix_tree import PrefixTree
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    edge_case_rows,
    make_docs_df,
    edited,
    ascii_lower,
    reference_tokenize,
    generate_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    reference_connected_components,
    collect_sorted_rows,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def reference_jaccard_join(rows, shingle_words: int, threshold: str) -> list[tuple]:
    def build_shingles(words):
        starts = range(max(len(words) - shingle_words + 1, 1)) if words else ()
        return {tuple(words[start : start + shingle_words]) for start in starts}

    shingle_sets = [
        build_shingles(reference_tokenize(ascii_lower(text))) for _, text in rows
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and overlap >= Fraction(threshold) * (len(a) + len(b) - overlap)
    ]
    return [
        (
            rows[i][0],
            len(shingle_sets[i]),
            min(
                (rows[j][0] for j in component if rows[j][0] is not None), default=None
            ),
            sum(i in edge for edge in edges),
        )
        for component in reference_connected_components(range(len(rows)), edges)
        for i in component
    ]


def make_near_duplicates() -> list[tuple]:
    texts = [edited(generate_words("large", 120), seed, seed % 5) for seed in range(70)]
    texts += [
        edited(generate_words(seed // 3, 700), seed, 4 * (seed % 4)).upper()
        for seed in range(18)
    ]
    chain_words = generate_words("chain", 200)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 6)]
    texts += [
        f"{generate_text('footer', 40)} {generate_text(seed, seed)}"
        for seed in range(25)
    ]
    texts += ["one two", "One  two", "one two three", "ÉTÉ", "été"]
    random.Random(5).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block_sets", [512, 6])
def test_components_and_link_counts_match_brute_force(spark, block_sets):
    rows = make_near_duplicates() + edge_case_rows()
    docs_df = with_clashing_columns(make_docs_df(spark, rows))
    result_df = cluster_near_duplicates(
        docs_df, 4, 0.85, count_links=True, block_sets=block_sets
    )
    assert_same_rows(
        collect_sorted_rows(result_df, *RESULT_COLUMNS),
        reference_jaccard_join(rows, 4, "0.85"),
    )
    assert_clashing_columns_preserved(result_df)


def test_skipping_already_connected_pairs_preserves_components(spark):
    rows = make_near_duplicates()
    result_df = cluster_near_duplicates(make_docs_df(spark, rows), block_sets=3)
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS[:3]) == sorted(
        row[:3] for row in reference_jaccard_join(rows, 5, "0.8")
    )


@pytest.mark.parametrize("threshold", ["0.5", "1"])
def test_threshold_is_inclusive_for_small_sets(spark, threshold):
    rng = random.Random(8)
    rows = [(n, " ".join(rng.choices("abcdefghijklmnop", k=n % 7))) for n in range(120)]
    result_df = cluster_near_duplicates(
        make_docs_df(spark, rows), 1, float(threshold), True, block_sets=4
    )
    assert_same_rows(
        collect_sorted_rows(result_df, *RESULT_COLUMNS),
        reference_jaccard_join(rows, 1, threshold),
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (3, text),
        (3, text),
        (3, text + " more"),
        (4, text),
        (None, text),
        (3, other_text),
    ]
    rows += [
        (None, "alone"),
        (None, "alone"),
        (None, "also alone"),
        (7, None),
        (8, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(make_docs_df(spark, rows))
    )
    actual = [
        (n, t and t.removesuffix(" more"))
        for n, t in collect_sorted_rows(deduplicated_df, "doc_id", "text")
    ]
    expected = [
        (None, "alone"),
        (None, "also alone"),
        (3, text),
        (3, other_text),
        (7, None),
        (8, None),
    ]
    assert_same_rows(actual, expected)
    assert_clashing_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            cluster_near_duplicates(make_docs_df(spark, []), count_links=True)
        )
        == []
    )


SETS_STRATEGY = st.lists(
    st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=12
)


@given(
    SETS_STRATEGY,
    SETS_STRATEGY,
    st.integers(0, 2),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
def test_prefix_tree_pruning_preserves_all_similar_pairs(
    indexed_sets, probe_sets, num_unindexed, threshold
):
    def to_arrays_and_sizes(sets, extra_size=0):
        return [np.array(sorted(s)) for s in sets], np.array(
            [len(s) + extra_size for s in sets]
        )

    matches = PrefixTree(*to_arrays_and_sizes(indexed_sets, num_unindexed)).similar(
        *to_arrays_and_sizes(probe_sets), threshold
    )
    assert sorted((i, j) for i, probe_indices in matches for j in probe_indices) == [
        (i, j)
        for i, a in enumerate(indexed_sets)
        for j, b in enumerate(probe_sets)
        if len(a & b) >= threshold * (len(a | b) + num_unindexed)
    ]
