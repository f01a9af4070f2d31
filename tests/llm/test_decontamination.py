"""Tests for detecting benchmark contamination in documents. The questions are synthetic."""

import pytest

from jobtide.llm.decontamination import flag_contamination
from jobtide.llm.queries import read_table
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    edge_case_rows,
    make_docs_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows

TEMPLATE = (
    "{a} walks {x} {unit} to meet {b}, and then {c} walks {y} {other_unit} more with {d}. "
    "How far did {e} walk in all?"
)
NUMBERS = " ".join(map(str, range(20)))


def make_question(a="Tom", b="Mira", unit="miles", x=3, y=4, **overrides) -> str:
    defaults = {
        "a": a,
        "b": b,
        "c": a,
        "d": b,
        "e": a,
        "unit": unit,
        "other_unit": unit,
    }
    return TEMPLATE.format(**defaults | overrides, x=x, y=y)


def make_benchmark_df(spark, items):
    return make_df(spark, items, "item_id BIGINT, text STRING")


@pytest.mark.parametrize("max_broadcast_windows", [10_000, 0])
def test_flags_reparameterised_copies_without_false_positives(
    spark, max_broadcast_windows
):
    passage = generate_text("item", 40)
    items = [
        (1, make_question()),
        (1, make_question()),
        (2, passage),
        (3, NUMBERS),
        (4, None),
        (5, "Why?"),
    ]
    items.append((None, generate_text("no id", 20)))
    cases = [
        (make_question(), [1], False),
        (make_question().upper(), [1], False),
        (make_question().title(), [1], False),
        (make_question().lower().replace(",", " ;").replace(" ", "\n"), [1], False),
        (make_question("Åsa", "Chidi", "km", "1,250.5", "twelve"), [1], True),
        (make_question("Mira", "Tom", x=9, y=9), [1], True),
        (make_question("Ann", "Bo", c="Cy", d="Di", e="Ed"), None, False),
        (make_question("Ann", "Ann"), None, False),
        (make_question("Ann", "Bo", "km", other_unit="hours"), None, False),
        (make_question().replace("walks", "drives"), [1], False),
        (
            "Tom drives 3 miles to see Mira, and later Tom runs 4 miles home. Why?",
            [5],
            False,
        ),
        (f"{passage} {make_question()}", [1, 2], False),
        (" ".join(passage.split()[5:18]), [2], False),
        (" ".join(passage.split()[5:17]), None, False),
        (NUMBERS, [3], False),
        (NUMBERS[::-1], None, False),
        ("Why?", [5], False),
        (generate_text("no id", 20), [], False),
    ]
    rows = [
        (n, f"{generate_text(n, 30)} zz {case[0]} zz") for n, case in enumerate(cases)
    ]
    docs_df = with_clashing_columns(
        make_docs_df(spark, rows + rows[:1] + edge_case_rows())
    )
    flagged_df = flag_contamination(
        docs_df,
        make_benchmark_df(spark, items),
        max_broadcast_windows=max_broadcast_windows,
    )
    expected = [
        (n, ids is not None, ids or [], reparameterised)
        for n, (_, ids, reparameterised) in enumerate(cases)
    ]
    expected += expected[:1] + [
        (doc_id, False, [], False) for doc_id, _ in edge_case_rows()
    ]
    actual = collect_sorted_rows(
        flagged_df, "doc_id", "contaminated", "item_ids", "reparameterised"
    )
    assert_same_rows(actual, expected)
    assert_clashing_columns_preserved(flagged_df)


@pytest.mark.parametrize("max_broadcast_windows", [10_000, 0])
def test_items_shorter_than_window_require_full_match(spark, max_broadcast_windows):
    items = [
        (1, "How far did Tom walk on Monday?"),
        (2, "Add 3 miles"),
        (3, "?!"),
        (4, NUMBERS),
    ]
    cases = [
        ("How far did Tom walk on Monday?", [1], 7),
        (
            f"{generate_text(1, 30)} HOW FAR, did tom\nwalk on monday {generate_text(2, 30)}",
            [1],
            7,
        ),
        ("How far did Tom walk on", [], 0),
        ("add 3 miles", [2], 3),
        ("Add 4 miles", [], 0),
        (f"{NUMBERS} Add 3 miles", [2, 4], 20),
        ("?!", [], 0),
    ]
    docs_df = make_docs_df(spark, [(n, case[0]) for n, case in enumerate(cases)])
    flagged_df = flag_contamination(
        docs_df,
        make_benchmark_df(spark, items),
        max_broadcast_windows=max_broadcast_windows,
    )
    actual = collect_sorted_rows(
        flagged_df, "doc_id", "item_ids", "matched_words", "reparameterised"
    )
    assert_same_rows(
        actual,
        [
            (n, ids, matched_words, False)
            for n, (_, ids, matched_words) in enumerate(cases)
        ],
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    docs_df, benchmark_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "benchmark")
    )
    uppercase_items = [
        (item_id, text.upper()) for item_id, text in collect_sorted_rows(benchmark_df)
    ]
    actual = collect_sorted_rows(
        flag_contamination(docs_df, benchmark_df), "text", "item_ids"
    )
    assert all(
        ids
        == [
            item_id
            for item_id, item_text in uppercase_items
            if item_text in text.upper()
        ]
        for text, ids in actual
    )
    assert any(ids for _, ids in actual)


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, make_question())]
    assert (
        collect_sorted_rows(
            flag_contamination(make_docs_df(spark, []), make_benchmark_df(spark, rows))
        )
        == []
    )
    flagged_df = flag_contamination(
        make_docs_df(spark, rows), make_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(flagged_df, "contaminated", "matched_words") == [
        (False, 0)
    ]
