"""Test the generic operators against brute-force reference implementations."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobtide.operators import quantiles, scans
from jobtide.operators.additive_effects import fit_effects, with_fitted
from jobtide.operators.components import connected_components
from jobtide.operators.frames import null_safe_join
from jobtide.operators.near_keys import with_typo_group
from jobtide.operators.ranking import first_per_key, last_per_key
from jobtide.operators.series import span_counts
from tests.support import (
    assert_same_rows,
    make_df,
    group_by_label,
    reference_connected_components,
    collect_sorted_rows,
)


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_df(spark, [(None, 1), ("", 2), ("a", 3)], "key STRING, x INT")
    right_df = make_df(spark, [(None, 7), ("a", 8)], "key STRING, y INT")
    joined_df = null_safe_join(left_df, right_df, ["key"], "left")
    assert collect_sorted_rows(joined_df) == [(None, 1, 7), ("", 2, None), ("a", 3, 8)]


def test_first_and_last_per_key_keep_whole_rows_and_sort_nulls_first(spark):
    df = make_df(
        spark, [("a", None, "x"), ("a", -5, None)], "key STRING, time INT, note STRING"
    )
    assert collect_sorted_rows(last_per_key(df, ["key"], ["time"])) == [("a", -5, None)]
    assert collect_sorted_rows(first_per_key(df, ["key"], ["time"])) == [
        ("a", None, "x")
    ]


@pytest.mark.parametrize("hot_rows", [0, 100, 10_000])
def test_running_aggregates_are_independent_of_hot_key_splitting(spark, hot_rows):
    rng = random.Random(5)
    keys = ["hot"] * 10 + [None, *"abcdefg"]
    timestamps = rng.sample(range(-900, 900), 600)
    rows = [(rng.choice(keys), time, rng.randrange(9)) for time in timestamps]
    df = make_df(spark, rows, "key STRING, time INT, value INT")
    value_col = F.col("value")
    result_df = scans.with_running_aggregates(
        df,
        ["key"],
        "time",
        scans.blocks_for_hot_keys(df, "key", F.shiftright("time", 5), hot_rows),
        earlier_sum=scans.sum_before(value_col),
        later_sum=scans.sum_after(value_col),
        previous=scans.max_before(F.col("time")),
        following=scans.min_after(F.col("time")),
    )
    expected = []
    for key, time, value in rows:
        before = {t: v for k, t, v in rows if k == key and t < time}
        after = {t: v for k, t, v in rows if k == key and t > time}
        adjacent_times = max(before, default=None), min(after, default=None)
        expected.append(
            (
                key,
                time,
                value,
                sum(before.values()),
                sum(after.values()),
                *adjacent_times,
            )
        )
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_only_hot_keys_are_split_unless_hot_key_limit_is_exceeded(spark):
    df = spark.range(3000).select(F.least("id", F.lit(1500)).alias("key"))
    for hot_rows, expected_split_rows in ((1, 1500), (0, 3000), (1500, 0)):
        block_col = scans.blocks_for_hot_keys(df, "key", F.lit(1), hot_rows)
        assert df.filter(block_col.isNotNull()).count() == expected_split_rows


def test_quantiles_are_exact(spark):
    rng = random.Random(6)
    groups = {
        "wide": [rng.uniform(-1, 1) * 10 ** rng.randrange(12) for _ in range(700)],
        "ties": [float(rng.randrange(4)) for _ in range(100)],
        "pair": [1.0, 2.0],
        None: [5.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = make_df(spark, rows, "key STRING, value DOUBLE")
    probabilities = [0, 0.1, 0.5, 0.9, 1]
    probabilities_by_name = {
        f"q{i}": probability for i, probability in enumerate(probabilities)
    }
    assert_same_rows(
        collect_sorted_rows(
            quantiles.exact_quantiles(df, ["key"], "value", probabilities_by_name)
        ),
        [
            (key, len(v), *np.quantile(v, probabilities).tolist())
            for key, v in groups.items()
        ],
    )
    ranked_df = quantiles.ranked_values(df, ["key"], "value")
    assert_same_rows(
        collect_sorted_rows(
            ranked_df.groupBy("key").agg(quantiles.nearest_rank("value", 95))
        ),
        [
            (key, sorted(v)[math.ceil(95 * len(v) / 100) - 1])
            for key, v in groups.items()
        ],
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(7)
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1300)]
    edges += [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(200)]
    ignored_edges = [(5, 5), (9000, 9000), (None, 3), (1, 0)]
    labels_df = connected_components(
        make_df(spark, edges + ignored_edges, "one INT, other INT")
    )
    assert group_by_label(
        collect_sorted_rows(labels_df)
    ) == reference_connected_components(itertools.chain(*edges), edges)


def test_connected_components_on_empty_graph(spark):
    assert (
        collect_sorted_rows(
            connected_components(make_df(spark, [], "one INT, other INT"))
        )
        == []
    )


def test_typo_groups_match_brute_force_pairwise_comparison(spark):
    def is_one_edit_apart(a: str, b: str) -> bool:
        shorter, longer = sorted((a, b), key=len)
        if len(shorter) == len(longer):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    rng = random.Random(8)
    keys = {"".join(rng.choices("abc ", k=rng.randint(4, 7))) for _ in range(300)}
    keys |= {
        "",
        "x",
        "y",
        "zw",
        "wz",
        "q" * 2000 + "1",
        "q" * 2000 + "2",
        "q" * 2000 + "345",
    }
    for position, length, replacement in itertools.product(
        (0, 127, 128), (128, 129, 257), ("", "x", "xy")
    ):
        long_key = "".join(rng.choices("abc", k=length))
        keys |= {long_key, long_key[:position] + replacement + long_key[position + 1 :]}
    edges = [
        pair for pair in itertools.combinations(keys, 2) if is_one_edit_apart(*pair)
    ]
    grouped_df = with_typo_group(
        make_df(spark, [(key,) for key in keys], "key STRING"), "key"
    )
    assert group_by_label(
        collect_sorted_rows(grouped_df)
    ) == reference_connected_components(keys, edges)


def test_span_counts_handle_spans_wider_than_one_bitset(spark):
    rng, spans = random.Random(9), []
    for _ in range(150):
        start = rng.randrange(150)
        length = rng.choice([-1, 0, 5, 61, 62, 130])
        key, name = rng.choice(["a", None]), rng.choice([None, *"uvwxyz"])
        spans.append((key, name, start, start + length))
    exploded_rows = [
        (key, step, name) for key, name, a, b in spans for step in range(a, b + 1)
    ]
    distinct_counts = Counter(
        (key, step) for key, step, name in set(exploded_rows) if name
    )
    expected = [
        (*group, count, distinct_counts[group])
        for group, count in Counter(r[:2] for r in exploded_rows).items()
    ]
    df = make_df(spark, spans, "key STRING, name STRING, first INT, last INT")
    assert_same_rows(collect_sorted_rows(span_counts(df, "key", ["name"])), expected)


@pytest.mark.parametrize(("firms", "places"), [(60, 2), (2, 2), (3, 1_200)])
def test_additive_effects_converge_to_weighted_least_squares(spark, firms, places):
    rng = random.Random(10)
    factors = ["firm", "place", "trade"]
    cells = {
        (f"f{rng.randrange(firms)}", f"p{n % places}", rng.choice("abc"))
        for n in range(2 * firms + 2 * places + 8)
    }
    rows = [
        (*cell, rng.choice([1, 2, 500]), rng.gauss(16, 1)) for cell in sorted(cells)
    ]
    rows.append(("alone", "far", "rare", 1, 3.0))
    df = make_df(
        spark,
        rows,
        "firm STRING, place STRING, trade STRING, weight LONG, value DOUBLE",
    )
    effects = fit_effects(df, "firm", factors[1:])

    levels = sorted({(i, row[i]) for row in rows for i in range(3)})
    design = np.array(
        [[row[i] == level for i, level in levels] for row in rows], dtype=float
    )
    sqrt_weights = np.sqrt([row[3] for row in rows])
    values = np.array([row[4] for row in rows])
    reference_fit = (
        design
        @ np.linalg.lstsq(
            design * sqrt_weights[:, None], values * sqrt_weights, rcond=None
        )[0]
    )
    expected = [(*row, fitted) for row, fitted in zip(rows, reference_fit.tolist())]
    assert_same_rows(
        collect_sorted_rows(with_fitted(df, effects, factors)), expected, tolerance=1e-8
    )
