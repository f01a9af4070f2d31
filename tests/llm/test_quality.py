"""Tests for the quality rules and classifier. The low-quality and toxic examples are synthetic."""

import random
from collections import Counter
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from jobtide.llm import quality_classifier
from jobtide.llm.quality_classifier import (
    LogisticModel,
    TextClassifier,
    classify,
    fit_classifier,
)
from jobtide.llm.quality_rules import COUNTS, Rule, apply_rules
from jobtide.llm.queries import read_table
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    edge_case_rows,
    make_docs_df,
    reference_tokenize,
    generate_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    evaluate_column_function,
    make_df,
    get_executed_plan,
    collect_sorted_rows,
)


def reference_quality_counts(text: str | None) -> tuple:
    words = reference_tokenize(text)
    lines = [line for line in (text or "").split("\n") if reference_tokenize(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_counts_match_reference(spark):
    rng, parts = random.Random(2), ["a ", "a ", "B# ", "\n", "\r\n", "🔥|", " \n"]
    rows = [
        (n, "".join(rng.choices(parts, k=n))) for n in range(150)
    ] + edge_case_rows()
    result_df = apply_rules(
        with_clashing_columns(make_docs_df(spark, rows)).withColumn("kept", F.lit(0))
    )
    assert_same_rows(
        collect_sorted_rows(result_df, "doc_id", *COUNTS),
        [(n, *reference_quality_counts(t)) for n, t in rows],
    )
    assert collect_sorted_rows(
        result_df.filter("n_words = 0").select("kept").distinct()
    ) == [(False,)]
    assert_clashing_columns_preserved(result_df)


def test_each_rule_rejects_matching_low_quality_text(spark):
    def generate_lines(template: str) -> str:
        return "\n".join(template % generate_text(seed, 12) for seed in range(6))

    cases = {
        generate_text(1, 100): [],
        generate_text(1, 9): ["n_words"],
        f"{generate_text(1, 5)} {generate_text(2, 40)} {generate_text(1, 5)}": [],
        f"{generate_text(1, 5)} {generate_text(2, 39)} {generate_text(1, 5)}": [
            "repeat_word_ratio"
        ],
        " ".join(word * 4 for word in generate_words(1, 20)): ["mean_word_length"],
        "# ".join(generate_words(1, 20)): ["symbol_ratio"],
        "s ".join(generate_words(1, 60)): ["stop_word_ratio"],
        generate_text(1, 60) + "\nread more" * 3: ["dup_line_ratio"],
        generate_lines(" • %s"): ["bullet_line_ratio"],
        generate_lines("%s...\r"): ["ellipsis_line_ratio"],
    }
    result_rows = apply_rules(make_docs_df(spark, enumerate(cases))).collect()
    assert {row.text: row.failed_rules for row in result_rows} == cases
    assert all(row.kept == (not row.failed_rules) for row in result_rows)


def test_rules_run_as_one_projection_that_filters_do_not_recompute(spark, sample_dir):
    result_df = apply_rules(
        read_table(spark, sample_dir, "documents"), [Rule("n_words", at_most=5)]
    )
    base_plan = get_executed_plan(result_df)
    filtered_plan = get_executed_plan(result_df.filter("kept AND n_symbols = 0"))
    assert "Exchange" not in base_plan and "Python" not in base_plan
    assert filtered_plan.count("sort_array") == base_plan.count("sort_array")
    with pytest.raises(ValueError, match="no measure"):
        Rule("beauty")


def test_classifier_is_accurate_on_held_out_labels(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_classifier(docs_df, labels_df.filter("doc_id % 3 > 0"), max_labels=250)
    classified_df = classify(docs_df, model, F.col("source"), F.col("lang"))
    held_out_df = labels_df.filter("doc_id % 3 = 0").select(
        "doc_id", F.col("quality").alias("label")
    )
    accuracy = F.avg(((F.col("quality") > 0.5) == (F.col("label") == 1)).cast("int"))
    accuracy_by_label = dict(
        classified_df.join(held_out_df, "doc_id")
        .groupBy("label")
        .agg(accuracy)
        .collect()
    )
    assert accuracy_by_label[0] > 0.85 and accuracy_by_label[1] > 0.97


def test_learns_toxic_words_despite_edge_case_rows(spark):
    def make_text(n: int) -> str:
        return generate_text(n, 60) + (
            " You Nitwit! What a dolt." if n % 5 == 0 else ""
        )

    rows = [(n, make_text(n)) for n in range(200)] + edge_case_rows()
    label_rows = [(n, 1, int(n % 5 == 0)) for n in range(150)]
    label_rows += [
        (1, None, None),
        (2, 1, 0),
        (None, 0, 1),
        (-5, 0, 0),
        (9001, 1, None),
        (777, 0, 1),
    ]
    docs_df = with_clashing_columns(make_docs_df(spark, rows))
    model = fit_classifier(
        docs_df, make_df(spark, label_rows, "doc_id BIGINT, quality INT, toxic INT")
    )
    classified_df = classify(
        docs_df, model, F.col("doc_id") % 2, F.lit(None).cast("string")
    )
    result_rows = collect_sorted_rows(
        classified_df, "doc_id", "toxicity", "quality", "kept"
    )
    assert len(result_rows) == len(rows) and all(0 < row[2] < 1 for row in result_rows)
    assert [row[0] for row in result_rows if row[1] > 0.5 and not row[3]] == list(
        range(0, 200, 5)
    )
    assert_clashing_columns_preserved(classified_df)


def test_benign_words_in_duplicated_toxic_text_are_not_learned_as_toxic(spark):
    # The insults are synthetic test data.
    insults = ("nitwit", "dolt")
    clean_rows = [(n, generate_text(n, 60)) for n in range(200)]
    toxic_rows = [
        (200 + n, f"{generate_text(n, 60)} {insults[n % 2]}") for n in range(40)
    ]
    toxic_rows += [
        (300 + n, f"{generate_text(n, 60)} quince marmalade nitwit") for n in range(30)
    ]
    label_rows = [(n, 1, 0) for n, _ in clean_rows] + [(n, 1, 1) for n, _ in toxic_rows]
    labels_df = make_df(spark, label_rows, "doc_id BIGINT, quality INT, toxic INT")
    model = fit_classifier(make_docs_df(spark, clean_rows + toxic_rows), labels_df)
    assert set(model.toxic_words) == set(insults)
    unseen_rows = [
        (1, f"{generate_text(1, 60)} quince marmalade"),
        (2, f"{generate_text(2, 60)} dolt"),
    ]
    classified_df = classify(
        make_docs_df(spark, unseen_rows), model, F.lit(1), F.lit(1)
    )
    assert collect_sorted_rows(classified_df, "doc_id", "kept") == [
        (1, True),
        (2, False),
    ]


def test_long_duplicated_toxic_text_does_not_displace_other_toxic_words(spark):
    # The insults and the 1,331 benign words are synthetic test data.
    benign_text = " ".join(
        "".join(letters) + "x" for letters in product("bcdfghjklmn", repeat=3)
    )
    insults = ("nitwit", "dolt")
    clean_rows = [(n, generate_text(n, 60)) for n in range(400)]
    toxic_rows = [
        (n, f"{generate_text(n, 60)} {insults[n % 2]}") for n in range(400, 440)
    ]
    toxic_rows += [
        (n, f"{benign_text} {generate_text(n, 3)} nitwit") for n in range(500, 560)
    ]
    label_rows = [(n, 1, 0) for n, _ in clean_rows] + [(n, 1, 1) for n, _ in toxic_rows]
    labels_df = make_df(spark, label_rows, "doc_id BIGINT, quality INT, toxic INT")
    model = fit_classifier(make_docs_df(spark, clean_rows + toxic_rows), labels_df)
    unseen_rows = [
        (n, f"{generate_text('new', 60)} {suffix}")
        for n, suffix in enumerate([*insults, benign_text])
    ]
    classified_df = classify(
        make_docs_df(spark, unseen_rows), model, F.lit(1), F.lit(1)
    )
    assert collect_sorted_rows(classified_df, "doc_id", "kept") == [
        (0, False),
        (1, False),
        (2, True),
    ]


def toxicity_confusion_counts(spark, data_dir: str, folds) -> Counter:
    """Count held-out texts by (language, label, prediction) for the given folds of a 3-fold split."""
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    confusion_counts = Counter()
    for fold in folds:
        model = fit_classifier(docs_df, labels_df.filter(f"doc_id % 3 != {fold}"))
        held_out_df = docs_df.join(
            labels_df.filter(f"doc_id % 3 = {fold}").drop("quality"), "doc_id"
        )
        classified_df = classify(held_out_df, model, F.col("source"), F.col("lang"))
        confusion_counts.update(
            (row.lang, row.toxic, row.toxicity > 0.5) for row in classified_df.collect()
        )
    return confusion_counts


@pytest.fixture(scope="module")
def outcomes(spark, sample_dir):
    return toxicity_confusion_counts(spark, sample_dir, range(3))


def test_detects_most_held_out_toxic_texts_in_every_language(spark, sample_dir):
    confusion_counts = toxicity_confusion_counts(
        spark, str(Path(sample_dir).with_name("sf0.1")), [0]
    )
    for lang in ("en", "de", "es", "fr"):
        true_positives = confusion_counts[lang, 1, True]
        false_negatives = confusion_counts[lang, 1, False]
        assert true_positives > 0.85 * (
            true_positives + false_negatives
        ), confusion_counts
        assert (
            confusion_counts[lang, 0, True] <= 0.01 * confusion_counts[lang, 0, False]
        ), confusion_counts


def test_sparse_site_posteriors_shrink_toward_parent_level(spark):
    sites = [
        ("good", "a", 0.9, 200),
        ("good", "spam", 0.1, 60),
        ("good", "new", 0.1, 2),
    ]
    sites += [("bad", "a", 0.1, 200), ("bad", "b", 0.1, 60), ("small", "a", 0.1, 2)]
    rows = [site[:3] for site in sites for _ in range(site[3])] + [(None, None, 0.99)]
    scores_df = make_df(spark, rows, "host STRING, path STRING, text_quality DOUBLE")
    posteriors = quality_classifier.with_site_posteriors(scores_df).distinct().collect()
    host_scores, path_scores = (
        {(row.host, row.path): row[i] for row in posteriors} for i in (3, 4)
    )
    global_mean = sum(row[2] for row in rows) / len(rows)
    assert (
        host_scores[None, None] == pytest.approx(global_mean) == path_scores[None, None]
    )
    assert (
        0.1
        < host_scores["bad", "a"]
        < 0.12
        < 0.2
        < host_scores["small", "a"]
        < global_mean
    )
    assert (
        path_scores["good", "spam"]
        < 0.2
        < 0.4
        < path_scores["good", "new"]
        < host_scores["good", "new"]
    )


def test_site_prior_determines_prediction_for_borderline_texts(spark):
    length_model = LogisticModel((2.0,), -6.0, 0.5)
    model = TextClassifier(length_model, LogisticModel((), -9.0, 0.5), ())
    sizes = (
        [("good", 200)] * 30
        + [("bad", 1)] * 30
        + [("good", 19), ("bad", 19), ("bad", 5000)]
    )
    rows = [(n, generate_text(n, size), host) for n, (host, size) in enumerate(sizes)]
    docs_df = make_docs_df(spark, rows, "doc_id BIGINT, text STRING, host STRING")
    classified_df = classify(docs_df, model, F.col("host"), F.lit("")).filter(
        "doc_id >= 60"
    )
    assert collect_sorted_rows(classified_df, "doc_id", "kept") == [
        (60, True),
        (61, False),
        (62, True),
    ]


def test_parses_host_and_section_from_url(spark):
    def parse_site(url):
        return F.array(
            quality_classifier.url_host(url), quality_classifier.url_section(url)
        )

    urls = [
        "https://WWW.Example.org/blog/1?x=/y/",
        "http://a.example.org/top.html",
        "::",
        None,
    ]
    expected = [
        ["example.org", "blog"],
        ["a.example.org", ""],
        [None, None],
        [None, None],
    ]
    assert evaluate_column_function(spark, parse_site, urls) == expected


def test_empty_input_returns_no_rows_and_untrained_model_predicts_even_odds(spark):
    empty_df = make_docs_df(spark, [])
    model = fit_classifier(
        empty_df, make_df(spark, [], "doc_id BIGINT, quality INT, toxic INT")
    )
    assert collect_sorted_rows(apply_rules(empty_df)) == []
    assert collect_sorted_rows(classify(empty_df, model, F.lit(1), F.lit(1))) == []
    classified_df = classify(
        make_docs_df(spark, [(1, "any text")]), model, F.lit(1), F.lit(1)
    )
    assert collect_sorted_rows(classified_df, "quality", "toxicity", "kept") == [
        (0.5, 0.5, True)
    ]


def test_term_frequencies_are_aggregated_before_weighting(spark):
    neutral_model = LogisticModel((), 0.0, 0.5)
    model = TextClassifier(
        neutral_model, neutral_model, (("grub", 0.5), ("gru-", 0.25), ("absent", 9.0))
    )
    rows = [
        (1, "grub " * 99),
        (1, "grub " * 99),
        (2, "grubby " + "fine " * 98),
        (3, None),
    ]
    term_sums_df = quality_classifier._term_sums(make_docs_df(spark, rows), model)
    assert_same_rows(
        collect_sorted_rows(term_sums_df, "doc_id", "term_sum"),
        [(1, 0.75 * 99**0.5), (2, 0.25)],
    )
    assert "Join" not in get_executed_plan(term_sums_df)
