"""Tests for temperature-based source weights and for sampling sources by those weights."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobtide.llm.mixing import MixTarget, mix_sources, source_weights
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    edge_case_rows,
    make_docs_df,
    reference_tokenize,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows

SOURCE_SIZES = {"web": 900_000, "books": 90_000, "code": 9_000, None: 1_000}
SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def compute_weights(spark, target: MixTarget, sizes=SOURCE_SIZES) -> dict:
    sources_df = make_df(spark, sizes.items(), "source STRING, source_tokens BIGINT")
    return dict(
        collect_sorted_rows(
            source_weights(sources_df, target), "source", "source_weight"
        )
    )


def test_weights_are_temperature_scaled_to_target_entropy(spark):
    weights = compute_weights(spark, MixTarget(entropy=0.8, max_epochs=1000))
    assert sum(weights.values()) == pytest.approx(1)
    assert -sum(w * math.log(w, 4) for w in weights.values()) == pytest.approx(
        0.8, abs=1e-6
    )
    assert weights["web"] / weights["books"] == pytest.approx(
        weights["books"] / weights["code"]
    )


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    weights = compute_weights(
        spark, MixTarget(entropy=1, max_epochs=3, token_budget=500_000)
    )
    assert 3 - 1e-5 < weights[None] * 500_000 / SOURCE_SIZES[None] <= 3


def test_keeps_natural_weights_when_target_entropy_is_already_met(spark):
    natural_weights = {
        source: size / sum(SOURCE_SIZES.values())
        for source, size in SOURCE_SIZES.items()
    }
    assert compute_weights(spark, MixTarget(entropy=0.1)) == pytest.approx(
        natural_weights
    )
    assert compute_weights(spark, MixTarget(), {"only": 5}) == {"only": 1}


def test_infeasible_token_budget_raises(spark):
    with pytest.raises(ValueError, match="cannot fill"):
        compute_weights(spark, MixTarget(max_epochs=2, token_budget=2_000_001))


def test_each_source_fills_its_quota_with_full_epochs_first(spark):
    sources = ["web"] * 900 + ["books"] * 80 + [None] * 20
    rows = [
        (n, generate_text(n, 5 + n % 20), source) for n, source in enumerate(sources)
    ]
    docs_df = make_docs_df(spark, rows, SCHEMA)
    target = MixTarget(0.9, max_epochs=9, token_budget=12_000)
    columns = "source", "mix_position", "doc_id", "epoch", "n_tokens", "source_weight"
    mixed_rows = mix_sources(docs_df, target).select(*columns).collect()
    for source in set(sources):
        samples = sorted(
            (row for row in mixed_rows if row.source == source),
            key=lambda r: r.mix_position,
        )
        quota = samples[0].source_weight * 12_000
        cumulative_tokens = 0
        for sample in samples:
            assert sample.mix_position == pytest.approx(
                (cumulative_tokens + sample.n_tokens / 2) / quota
            )
            cumulative_tokens += sample.n_tokens
        assert abs(cumulative_tokens - quota) <= 12
        counts_by_doc = Counter(sample.doc_id for sample in samples)
        counts = [
            counts_by_doc[n]
            for n, doc_source in enumerate(sources)
            if doc_source == source
        ]
        assert max(counts) - min(counts) <= 1 and max(counts) == samples[-1].epoch + 1

    rare_source_rows = sorted(
        (row for row in mixed_rows if row.source is None),
        key=lambda row: row.mix_position,
    )
    assert [row.doc_id for row in rare_source_rows[:20]] != [
        row.doc_id for row in rare_source_rows[20:40]
    ]
    assert_same_rows(
        collect_sorted_rows(mix_sources(docs_df.repartition(7), target), *columns),
        mixed_rows,
    )
    other_seed_rows = collect_sorted_rows(
        mix_sources(docs_df, target, seed=1), "doc_id"
    )
    assert other_seed_rows != sorted((row.doc_id,) for row in mixed_rows)


def test_natural_mix_returns_every_row_with_tokens(spark):
    rows = [(*row, [None, "a"][n % 2]) for n, row in enumerate(edge_case_rows())] * 2
    mixed_df = mix_sources(
        with_clashing_columns(make_docs_df(spark, rows, SCHEMA)), MixTarget(entropy=0)
    )
    expected = [row for row in rows if reference_tokenize(row[1])]
    assert_same_rows(
        collect_sorted_rows(mixed_df, "doc_id", "text", "source"), expected
    )
    assert_clashing_columns_preserved(mixed_df)


def test_empty_input_or_null_token_counts_return_no_rows(spark):
    assert collect_sorted_rows(mix_sources(make_docs_df(spark, [], SCHEMA))) == []
    assert (
        collect_sorted_rows(
            mix_sources(
                make_docs_df(spark, [(1, "a", "b")], SCHEMA), tokens=F.lit(None)
            )
        )
        == []
    )
