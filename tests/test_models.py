"""Test fitted models against brute-force reference implementations or held-out data."""

import json
import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from jobtide.functions import times
from jobtide.models.demand_forecast import forecast_postings
from jobtide.models.job_families import (
    NO_FAMILY,
    pay_quartiles_by_family,
    assign_job_families,
)
from jobtide.models.pay_effects import fit_pay_effects, region_index
from jobtide.models.pay_prediction import predict_pay
from jobtide.models.salary_bands import fit_bands
from jobtide.models.title_category import classify_titles
from jobtide.plans.employers import alias_groups
from jobtide.queries import fits
from jobtide.queries.period import END_OF_TRAINING, FIRST_DAY, LAST_WEEK, NOW
from tests.support import (
    assert_same_rows,
    salary_fields,
    reference_latest_listings,
    make_posting,
    make_postings_df,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def postings(spark, sample_postings):
    """Return the sample postings plus unlabelled listings with null, blank or unseen features."""
    feature_columns = ("subject", "company_name", "region")
    unlabelled_rows = [
        make_posting(
            -1 - n,
            **dict.fromkeys(feature_columns, text),
            category=None,
            min_salary=None,
        )
        for n, text in enumerate([None, "", "zzz unseen", "zzz unseen"])
    ]
    return sample_postings.union(make_postings_df(spark, unlabelled_rows))


def replace_test_labels(postings_df, **labels):
    is_training = F.col("received_at") < times.timestamp_literal(END_OF_TRAINING)
    return postings_df.withColumns(
        {
            name: F.when(is_training, F.col(name)).otherwise(replacement)
            for name, replacement in labels.items()
        }
    )


def reference_pay_bands(salaries: list[float], max_passes: int) -> list[tuple]:
    def group_by_band(assign_band) -> dict[int, list[float]]:
        bands = defaultdict(list)
        for pay in salaries:
            bands[assign_band(pay)].append(pay)
        return bands

    bands = group_by_band(lambda pay: 1 + (pay >= 1e7) + (pay >= 2.5e7))
    for _ in range(max_passes):
        centres = {
            band: statistics.median_low(members) for band, members in bands.items()
        }
        bands = group_by_band(
            lambda pay: min(centres, key=lambda band: (abs(pay - centres[band]), band))
        )
    return [
        (band, len(m), statistics.median_low(m), min(m), max(m))
        for band, m in bands.items()
    ]


@pytest.mark.parametrize("max_passes", [1, 30])
def test_salary_bands_match_brute_force_k_medians(spark, max_passes):
    rng = random.Random(11)
    pay_by_category = {
        "skewed": [1e5 * int(rng.lognormvariate(4.5, 0.6)) for _ in range(300)],
        "no middle": [2e6, 3e6, 9e6, 26e6, 90e6, 91e6],
        "tie": [8e6, 10e6, 12e6, 12e6],
        None: [15e6],
    }
    pairs = [
        (category, pay)
        for category, salaries in pay_by_category.items()
        for pay in [*salaries, None, 0.0]
    ]
    rows = [
        make_posting(n, category=category, **salary_fields(pay))
        for n, (category, pay) in enumerate(pairs)
    ]
    assert_same_rows(
        collect_sorted_rows(
            fit_bands(make_postings_df(spark, rows + rows[:9]), max_passes=max_passes)
        ),
        [
            (c, *band)
            for c, salaries in pay_by_category.items()
            for band in reference_pay_bands(salaries, max_passes)
        ],
    )


def test_pay_effect_residuals_sum_to_zero_per_factor_level(spark, postings, folder):
    factors = ("company_name", "region", "category")
    log_pay_by_cell = defaultdict(list)
    for listing in reference_latest_listings(postings.toArrow().to_pylist()):
        cell = tuple(listing[factor] for factor in factors)
        if listing["pay"] and None not in cell:
            log_pay_by_cell[cell].append(math.log(listing["pay"]))
    result = collect_sorted_rows(fit_pay_effects(postings, f"{folder}/effects"))
    assert_same_rows(
        [row[:5] for row in result],
        [
            (*cell, len(log_pay), math.exp(statistics.fmean(log_pay)))
            for cell, log_pay in log_pay_by_cell.items()
        ],
    )

    effects = {
        row[:2]: row[2]
        for row in collect_sorted_rows(spark.read.parquet(f"{folder}/effects"))
    }
    residuals = Counter()
    for *cell, listing_count, observed, fitted in result:
        total_effect = sum(effects[level] for level in zip(factors, cell))
        assert total_effect == pytest.approx(math.log(fitted))
        residuals.update(
            dict.fromkeys(
                zip(factors, cell), listing_count * math.log(observed / fitted)
            )
        )
    assert max(map(abs, residuals.values())) < 1e-7


def test_region_index_controls_for_employer_mix(spark):
    jobs = [("rich", "city", 40e6)] * 3 + [
        ("rich", "town", 40e6),
        ("poor", "city", 10e6),
    ]
    jobs += [("poor", "town", 10e6)] * 3 + [(None, "town", 1e9), ("poor", "town", None)]
    rows = [
        make_posting(n, company_name=name, region=region, **salary_fields(pay))
        for n, (name, region, pay) in enumerate(jobs)
    ]
    assert_same_rows(
        collect_sorted_rows(region_index(make_postings_df(spark, rows))),
        [("city", 4, math.sqrt(2), 1.0), ("town", 4, math.sqrt(0.5), 1.0)],
    )


def test_alias_groups_merge_typos_transitively(spark):
    names = ["Công ty ABC"] * 2 + [
        "CONG TY  ABC",
        "Cong ty ABD",
        "Cong ty AXD",
        "Cong ty ABD",
    ]
    names += ["Cong ty XYZ", "!!!", None]
    rows = [make_posting(n, company_name=name) for n, name in enumerate(names)]
    merged_aliases = [(name, "Cong ty ABD", 4, 6) for name in set(names[:6])]
    expected = [*merged_aliases, ("Cong ty XYZ", "Cong ty XYZ", 1, 1)]
    assert_same_rows(
        collect_sorted_rows(alias_groups(make_postings_df(spark, rows))), expected
    )


def test_pay_prediction_beats_median_baseline_without_label_leakage(postings):
    model = predict_pay(postings, END_OF_TRAINING)
    rows = collect_sorted_rows(model.rows)
    listings = reference_latest_listings(postings.toArrow().to_pylist())
    training_pay = {
        r["list_id"]: r["pay"]
        for r in listings
        if r["pay"] and r["received_at"] < END_OF_TRAINING
    }
    assert {row[0]: row[1:3] for row in rows} == {
        r["list_id"]: ("test" if r["pay"] else "missing", r["pay"])
        for r in listings
        if r["list_id"] not in training_pay
    }
    assert all(0 < predicted < math.inf for *_, predicted in rows)

    median = statistics.median(training_pay.values())
    test_pairs = [r[2:] for r in rows if r[1] == "test"]
    error = statistics.median(
        abs(math.log(predicted / actual)) for actual, predicted in test_pairs
    )
    baseline = statistics.median(
        abs(math.log(median / actual)) for actual, _ in test_pairs
    )
    assert error < 0.5 * baseline
    assert (model.score, model.baseline_score) == pytest.approx(
        (error, baseline), rel=0.01
    )

    relabelled_df = replace_test_labels(
        postings, max_salary=(F.col("max_salary") * 3).cast("float")
    )
    refit_rows = collect_sorted_rows(
        predict_pay(relabelled_df, END_OF_TRAINING).rows, "list_id", "predicted_pay"
    )
    assert_same_rows(refit_rows, [(row[0], row[3]) for row in rows], tolerance=1e-6)


def test_pay_prediction_handles_one_or_zero_training_rows(spark):
    postings_df = make_postings_df(
        spark, [make_posting(1, **salary_fields(7e6)), make_posting(2, min_salary=None)]
    )
    assert collect_sorted_rows(predict_pay(postings_df, NOW).rows) == [
        ("2", "missing", None, 7e6)
    ]
    untrained_model = predict_pay(postings_df, NOW - timedelta(days=99))
    assert collect_sorted_rows(untrained_model.rows, "predicted_pay") == [(1e7,)] * 2


def test_pay_prediction_trains_on_salaries_far_from_median(spark):
    jobs = [("thợ may", 8e6 + n * 1e5) for n in range(60)] + [("phi công", 1e9)] * 25
    rows = [
        make_posting(n, subject=subject, **salary_fields(pay))
        for n, (subject, pay) in enumerate(jobs)
    ]
    rows.append(make_posting(-1, subject="phi công", min_salary=None))
    ((predicted,),) = collect_sorted_rows(
        predict_pay(make_postings_df(spark, rows), NOW).rows, "predicted_pay"
    )
    assert predicted == pytest.approx(1e9, rel=0.2)


def test_models_include_listings_whose_salary_sum_overflows_float32(spark, folder):
    postings_df = make_postings_df(
        spark,
        [make_posting(1, **salary_fields(3e38)), make_posting(2, min_salary=None)],
    )
    (fitted_row,) = collect_sorted_rows(
        fit_pay_effects(postings_df, f"{folder}/effects"), "listings", "fitted_pay"
    )
    assert fitted_row == pytest.approx((1, 3e38))
    assert collect_sorted_rows(predict_pay(postings_df, NOW).rows, "predicted_pay") == [
        pytest.approx((3e38,))
    ]


def test_title_classifier_beats_majority_baseline_without_label_leakage(
    postings, tmp_path
):
    model = classify_titles(postings, END_OF_TRAINING)
    rows = collect_sorted_rows(model.rows)
    listings = reference_latest_listings(postings.toArrow().to_pylist())
    training_counts = Counter(
        r["category"] for r in listings if r["received_at"] < END_OF_TRAINING
    )
    del training_counts[None]
    assert len(rows) == len(listings) - training_counts.total()
    assert all(
        predicted in training_counts and 0 <= confidence <= 1
        for *_, predicted, confidence in rows
    )

    test_pairs = [row[2:4] for row in rows if row[1] == "test"]
    accuracy = statistics.fmean(actual == predicted for actual, predicted in test_pairs)
    baseline = statistics.fmean(
        actual == max(training_counts, key=training_counts.get)
        for actual, _ in test_pairs
    )
    assert 1 - accuracy < 0.25 * (1 - baseline)
    assert (model.score, model.baseline_score) == pytest.approx((accuracy, baseline))
    model.report(str(tmp_path))
    reported_scores = json.loads((tmp_path / "scores.json").read_text())
    assert (reported_scores["model"], reported_scores["baseline"]) == (
        model.score,
        model.baseline_score,
    )

    relabelled_df = replace_test_labels(
        postings, category=F.concat("category", F.lit("x"))
    )
    refit_rows = collect_sorted_rows(
        classify_titles(relabelled_df, END_OF_TRAINING).rows
    )
    assert [row[3:] for row in refit_rows] == [row[3:] for row in rows]


def test_forecast_beats_seasonal_naive_baseline_without_lookahead(
    spark, sample_dir, sample_postings
):
    rows = collect_sorted_rows(fits.forecast_daily_postings(spark, sample_dir))
    region_dates_df = sample_postings.select(
        "region", times.listing_date(F.col("timestamp_iso"))
    )
    counts = Counter(collect_sorted_rows(region_dates_df.dropna()))
    first_day = LAST_WEEK.date()
    regions = {region for region, day in counts if FIRST_DAY <= day < first_day}
    forecast_days = [first_day + timedelta(days=offset) for offset in range(7)]
    assert [row[:4] for row in rows] == [
        (region, day, counts[region, day], counts[region, day - timedelta(days=7)])
        for region in sorted(regions)
        for day in forecast_days
    ]
    assert all(0 <= row[4] < math.inf for row in rows)
    assert sum(abs(row[4] - row[2]) for row in rows) < sum(
        abs(row[3] - row[2]) for row in rows
    )

    history_df = sample_postings.filter(
        F.col("timestamp_iso") < times.epoch_ms(LAST_WEEK)
    )
    refit_rows = collect_sorted_rows(
        forecast_postings(history_df, FIRST_DAY, first_day - timedelta(days=1))
    )
    assert [row[4] for row in refit_rows] == pytest.approx([row[4] for row in rows])


def test_forecast_is_robust_to_single_day_duplicate_spike(spark, sample_postings):
    duplicates_df = make_postings_df(
        spark, [make_posting(-1, region="9")] * (sample_postings.count() // 2)
    )
    baseline_rows, spike_rows = (
        collect_sorted_rows(forecast_postings(df, FIRST_DAY, LAST_WEEK.date()))
        for df in (sample_postings, sample_postings.union(duplicates_df))
    )
    total_abs_diff = sum(
        abs(before[4] - after[4])
        for before, after in zip(baseline_rows, spike_rows, strict=True)
    )
    assert total_abs_diff < 0.03 * sum(row[4] for row in baseline_rows)


def test_forecast_extrapolates_exponential_growth(spark):
    day_offsets = [day for day in range(21) for _ in range(round(10 * 1.25**day))]
    rows = [
        make_posting(1, timestamp_iso=times.epoch_ms(FIRST_DAY) + d * times.DAY_MS)
        for d in day_offsets
    ]
    forecast_df = forecast_postings(
        make_postings_df(spark, rows), FIRST_DAY, FIRST_DAY + timedelta(20)
    )
    assert collect_sorted_rows(forecast_df)[-1][-1] == pytest.approx(
        10 * 1.25**27, rel=0.1
    )


def test_job_families_recover_occupations_from_noisy_titles(spark):
    occupations = {
        "tài xế xe tải": "1",
        "tài xế taxi": "1",
        "kế toán": "2",
        "kế toán trưởng": "2",
        "nhân viên kho": "3",
        "nhân viên bán hàng": "4",
        "barista": "4",
        "kỹ sư vận hành nhà máy điện gió": "5",
    }
    rng, rows, expected = random.Random(12), [], []
    for n in range(1500):
        occupation = rng.choice(list(occupations))
        prefix = rng.choice(["", "Tuyển", "Cần tuyển", "[Gấp]", "Tìm 5"])
        conditions = rng.choice(
            ["", "ca đêm", "có xe đưa đón", "bán thời gian", "(nam/nữ)"]
        )
        location = rng.choice(["", "tại Quận Một", "tại Huế", "tại Vinh"])
        apply_case = rng.choice([str, str, str, str.upper])
        subject = apply_case(f"{prefix} {occupation} {conditions} {location}")
        pay_fields = salary_fields(1e6 * rng.randint(5, 30))
        rows.append(
            make_posting(
                n, subject=subject, category=occupations[occupation], **pay_fields
            )
        )
        expected.append(occupation)
    rows += [
        make_posting(-1 - n, subject=subject)
        for n, subject in enumerate([None, "🔥", "thợ lặn"])
    ]
    rows.append(
        make_posting(-9, subject="lời dài " * 20_000 + "KE TOAN TRUONG", category=None)
    )
    expected += [NO_FAMILY] * 3 + ["kế toán trưởng"]

    families_df = assign_job_families(make_postings_df(spark, rows))
    assert collect_sorted_rows(
        families_df, "list_id", "job_family", "family_listings"
    ) == sorted(
        (row["list_id"], family, expected.count(family))
        for row, family in zip(rows, expected)
    )

    pay_by_family = defaultdict(list)
    for row, family in zip(rows, expected):
        pay_by_family[family].append((row["min_salary"] + row["max_salary"]) / 2)
    assert_same_rows(
        collect_sorted_rows(pay_quartiles_by_family(make_postings_df(spark, rows))),
        [
            (f, len(p), *statistics.quantiles(p, method="inclusive"))
            for f, p in pay_by_family.items()
        ],
    )
