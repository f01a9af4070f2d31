"""Test each group of reports on a small dataset with hand-computed expected results."""

from datetime import timedelta
from math import inf

from jobtide.functions.times import DAY_MS, HOUR_MS
from jobtide.plans import employers, listings, quality, salaries, titles, trends
from tests.support import (
    START,
    START_MS,
    assert_same_rows,
    salary_fields,
    make_posting,
    make_postings_df,
    collect_sorted_rows,
)

DAY = START.date()


def make_posting_log(spark, *overrides: dict):
    return make_postings_df(
        spark, [make_posting(n, **fields) for n, fields in enumerate(overrides)]
    )


def fields_on_day(day_offset: float, **fields) -> dict:
    return {"timestamp_iso": START_MS + int(day_offset * DAY_MS), **fields}


def test_extreme_salary_does_not_cause_precision_loss_in_market_mean(spark):
    pay_by_employer = {"huge": 2.0**83, "low": 10e6, "high": 20e6}
    postings_df = make_posting_log(
        spark,
        *[
            {"company_name": name, **salary_fields(pay)}
            for name, pay in pay_by_employer.items()
        ],
        {"company_name": "endless", "region": "2", **salary_fields(3e38)},
        {"company_name": "other", "region": "2", **salary_fields(5e6)},
        {"company_name": "alone", "region": "3"},
    )
    market_pay = dict(
        collect_sorted_rows(
            employers.pay_premium(postings_df), "company_name", "mean_market_pay"
        )
    )
    assert market_pay == {
        "huge": 15e6,
        "low": 2.0**82,
        "high": 2.0**82,
        "endless": 5e6,
        "other": inf,
    }


def test_employer_profiles_rankings_and_concentration(spark):
    postings_df = make_posting_log(
        spark,
        fields_on_day(0, company_name="A", list_id="1", **salary_fields(10)),
        fields_on_day(1, company_name="A", list_id="1", **salary_fields(30)),
        fields_on_day(2, company_name="A", min_salary=None),
        fields_on_day(3, company_name="A", region="13", category="7", min_salary=0.0),
        fields_on_day(0, company_name="B", **salary_fields(5)),
    )
    assert collect_sorted_rows(employers.build_profiles(postings_df)) == [
        ("A", 4, 3, 2, "13010", START_MS, START_MS + 3 * DAY_MS, 0.5, 20),
        ("B", 1, 1, 1, "13010", START_MS, START_MS, 1, 5),
    ]
    assert collect_sorted_rows(employers.top_by_region(postings_df, 1)) == [
        ("12", 1, "A", 2, 3),
        ("13", 1, "A", 1, 1),
    ]
    expected_shares = [
        ("12", "13010", 3, 2, 2 / 3, 1.0, 5 / 9),
        ("13", "7", 1, 1, 1.0, 1.0, 1.0),
    ]
    assert_same_rows(
        collect_sorted_rows(employers.concentration(postings_df)), expected_shares
    )


def test_salary_percentiles_outliers_and_range_coverage(spark):
    postings_df = make_posting_log(
        spark,
        salary_fields(2),
        salary_fields(10),
        {"min_salary": 10, "max_salary": 30},
        salary_fields(61),
    )
    assert collect_sorted_rows(salaries.percentiles(postings_df, (25, 50))) == [
        ("12", "13010", 4, 8, 15)
    ]
    assert collect_sorted_rows(salaries.outliers(postings_df), "pay", "side") == [
        (61, "high"),
        (2, "low"),
    ]
    coverage = collect_sorted_rows(
        salaries.range_coverage(postings_df, step=10, steps=2).drop("region")
    )
    assert coverage == [(10, 2, 3, 0.75), (20, 1, 2, 0.5)]


def test_daily_trend_local_hour_heatmap_and_midnight_snapshots(spark):
    postings_df = make_posting_log(
        spark,
        fields_on_day(0),
        fields_on_day(0.75),
        fields_on_day(7),
        fields_on_day(7),
        fields_on_day(7),
    )
    trend_rows = collect_sorted_rows(
        trends.daily_trend(postings_df, DAY, DAY + timedelta(days=7)).drop("region")
    )
    assert [row[1:] for row in (trend_rows[1], trend_rows[7])] == [
        (0, 1, None),
        (3, 3 / 7, 1.5),
    ]
    heatmap_df = (
        trends.weekly_heatmap(postings_df, timedelta(hours=7))
        .filter("postings > 0")
        .drop("category")
    )
    assert collect_sorted_rows(heatmap_df) == [(3, 7, 4, 0.8), (4, 1, 1, 0.2)]
    live_df = trends.live_at_midnight(
        postings_df, DAY, DAY + timedelta(days=3), retention_days=2
    )
    assert [row[2:] for row in collect_sorted_rows(live_df)] == [
        (5, 5, 1),
        (5, 5, 1),
        (3, 3, 1),
    ]


def test_title_search_term_salaries_and_trending_terms(spark):
    postings_df = make_posting_log(
        spark,
        fields_on_day(0, subject="Tài xế TAXI", **salary_fields(10)),
        fields_on_day(0, subject="tai-xe, tài xế", **salary_fields(40)),
        fields_on_day(-7, subject="Tài xế", **salary_fields(100)),
        fields_on_day(-7, subject="xe taxi tai xedap"),
    )
    assert collect_sorted_rows(titles.search(postings_df, ["TÀI XẾ"]), "list_id") == [
        ("0",),
        ("1",),
        ("2",),
    ]
    assert collect_sorted_rows(titles.term_salaries(postings_df, min_listings=3)) == [
        ("tai xe", 3, 50, 40)
    ]
    expected_trending = [("tai xe", 2, 2, 1, 1.5), ("xe tai", 1, 1, 0, 2.0)]
    assert (
        collect_sorted_rows(titles.trending_terms(postings_df, DAY, k=2))
        == expected_trending
    )


def test_daily_quality_issues_and_arrival_lags(spark):
    postings_df = make_posting_log(
        spark,
        fields_on_day(0, company_name=" ", min_salary=float("nan")),
        fields_on_day(1, list_id=None, min_salary=5.0, max_salary=-1.0),
        fields_on_day(-8, region=None),
        {"timestamp_iso": None, **salary_fields(None)},
    )
    issues_df = quality.daily_quality_issues(
        postings_df.union(postings_df.filter("record_no = 2"))
    )
    assert collect_sorted_rows(issues_df) == [(DAY, 5, 1, 1, 1, 2, 1, 1, 1, 1, 1, 1)]
    max_lag_ms = 8 * DAY_MS + HOUR_MS
    assert collect_sorted_rows(quality.arrival_lags(postings_df)) == [
        (DAY, 3, HOUR_MS, max_lag_ms, max_lag_ms, 1)
    ]


def test_survival_curve_right_censors_open_listings(spark):
    posting_days = {
        "ended young": [0],
        "open young": [23],
        "ended old": [0, 3],
        "open old": [10, 29, 31],
    }
    postings_df = make_posting_log(
        spark,
        *[
            fields_on_day(day, list_id=list_id)
            for list_id in posting_days
            for day in posting_days[list_id]
        ],
    )
    survival_df = listings.survival(postings_df, START + timedelta(days=30)).drop(
        "category"
    )
    assert collect_sorted_rows(survival_df) == [
        (7, 4, 1, 1, 0.75),
        (10, 2, 1, 0, 0.375),
        (20, 1, 0, 1, 0.375),
    ]


def test_weekly_pay_growth_excludes_new_employers(spark):
    postings_df = make_posting_log(
        spark,
        fields_on_day(0, company_name="A", **salary_fields(10)),
        fields_on_day(0, company_name="B", **salary_fields(10)),
        fields_on_day(7, company_name="A", **salary_fields(40)),
        fields_on_day(7, company_name="B", **salary_fields(10)),
        fields_on_day(7, company_name="new", **salary_fields(900)),
        fields_on_day(21, company_name="A", **salary_fields(1)),
    )
    growth_rows = collect_sorted_rows(
        salaries.weekly_growth(postings_df, START + timedelta(days=30))
    )
    expected = [(2, 0, None, 100.0), (3, 2, 2.0, 200.0), (1, 0, None, 200.0)]
    assert_same_rows([row[2:] for row in growth_rows], expected)
