"""Tests that sketch estimates stay within their error bounds of the exact results."""

from collections import Counter, defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from jobtide.functions.times import DAY_MS, epoch_ms
from jobtide.plans import sketches
from jobtide.plans.cleanse import cleanse
from jobtide.queries import dashboards
from jobtide.queries.period import FIRST_DAY, LAST_DAY
from tests.support import (
    salary_fields,
    make_posting,
    make_postings_df,
    collect_sorted_rows,
)


def assert_close_count(estimate: int, values) -> None:
    exact_count = len(set(values) - {None})
    assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_distinct_counts(spark, sample_dir, sample_postings):
    groups = defaultdict(list)
    columns = "region", "category", "list_id", "company_name"
    for region, category, *row in collect_sorted_rows(sample_postings, *columns):
        for group_key in (("region", region), ("category", category), ("all", None)):
            groups[group_key].append(row)
    result = collect_sorted_rows(dashboards.approx_distinct_counts(spark, sample_dir))
    assert {row[:2]: row[2] for row in result} == {
        key: len(rows) for key, rows in groups.items()
    }
    for dimension, code, _, *estimates in result:
        for estimate, values in zip(estimates, zip(*groups[dimension, code])):
            assert_close_count(estimate, values)


def test_distinct_counts_include_empty_strings_and_exclude_nulls(spark):
    df = make_postings_df(spark, [make_posting(1, company_name="", list_id=None)])
    assert ("all", None, 1, 0, 1) in collect_sorted_rows(sketches.distinct_counts(df))


def test_rolling_employers(spark, sample_dir, sample_postings):
    valid_df = sample_postings.dropna(subset=["company_name", "timestamp_iso"])
    names_by_window = defaultdict(list)
    for region, name, ts in collect_sorted_rows(
        valid_df, "region", "company_name", "timestamp_iso"
    ):
        day = (ts - epoch_ms(FIRST_DAY)) // DAY_MS
        for end_day in range(
            max(day, 0), min(day + 6, (LAST_DAY - FIRST_DAY).days) + 1
        ):
            names_by_window[region, FIRST_DAY + timedelta(days=end_day)].append(name)
    result = collect_sorted_rows(dashboards.approx_rolling_employers(spark, sample_dir))
    assert {row[:2]: row[2] for row in result} == {
        key: len(names) for key, names in names_by_window.items()
    }
    for region, end_date, _, estimate in result:
        assert_close_count(estimate, names_by_window[region, end_date])


def test_salary_quantiles(spark, sample_dir, sample_postings):
    salaries_by_region = defaultdict(list)
    for region, salary in collect_sorted_rows(
        cleanse(sample_postings), "region", "average_salary"
    ):
        salaries_by_region[region].append(salary)
    result = collect_sorted_rows(dashboards.approx_salary_quantiles(spark, sample_dir))
    assert len(result) == 5 * len(salaries_by_region)
    for region, percentile, count, estimate in result:
        assert count == len(salaries_by_region[region])
        assert (
            sum(v < estimate for v in salaries_by_region[region])
            <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            sum(v <= estimate for v in salaries_by_region[region])
            >= (percentile / 100 - 0.005) * count - 1
        )


def test_quantiles_exclude_infinite_salaries(spark):
    df = make_postings_df(
        spark,
        [
            make_posting(1, **salary_fields(float("inf"))),
            make_posting(2, **salary_fields(None)),
        ],
    )
    assert collect_sorted_rows(sketches.salary_quantiles(df, (99,))) == [
        ("12", 99, 1, 0)
    ]


def test_frequent_employers_when_cardinality_exceeds_sketch_capacity(spark):
    total, row_id = 300_000, F.col("id")
    name_col = (
        F.when(row_id >= total * 0.7, "agency")
        .when(row_id % 139 == 0, "just above")
        .when(row_id % 176 == 1, "just below")
        .when(row_id % 50 == 2, "")
        .otherwise(row_id.cast("string"))
    )
    df = spark.range(-5, total).select(
        F.when(row_id >= 0, name_col).alias("company_name")
    )
    exact_counts = Counter(name for (name,) in collect_sorted_rows(df))
    assert (
        exact_counts["just above"]
        > 0.005 * total
        > 0.004 * total
        > exact_counts["just below"]
    )

    result = collect_sorted_rows(sketches.frequent_employers(df))
    assert [name for name, _, _ in result] == ["", "agency", "just above"]
    assert all(
        abs(n - exact_counts[name]) <= 0.001 * total and t == total
        for name, n, t in result
    )
