"""Tests for incrementally merged tables."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from jobtide.plans.incremental import CurrentListings, DailyRollup
from jobtide.plans.maintenance import repair_float_codes
from tests.support import (
    START,
    salary_fields,
    make_posting,
    make_postings_df,
    collect_sorted_rows,
)


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])
def test_merge_keeps_latest_version_regardless_of_batch_order(spark, folder, order):
    late_received_at = START + timedelta(days=9)
    batches = [
        [
            make_posting(
                1,
                list_id="a",
                timestamp_iso=20,
                subject=None,
                received_at=late_received_at,
            ),
            make_posting(2),
        ],
        [
            make_posting(3, list_id="a", timestamp_iso=10, received_at=START),
            make_posting(4, list_id=None),
        ],
    ]
    listings = CurrentListings(spark, folder)
    for step, batch_index in enumerate(order):
        listings.merge(make_postings_df(spark, batches[batch_index]), f"step{step}")
    assert collect_sorted_rows(
        listings.read(), "list_id", "record_no", "subject", "first_received_at"
    ) == [
        ("2", 2, make_posting(2)["subject"], make_posting(2)["received_at"]),
        ("a", 1, None, START),
    ]


def test_failed_merge_leaves_table_unchanged(spark, folder):
    listings = CurrentListings(spark, folder)
    listings.merge(make_postings_df(spark, [make_posting(1)]), "first")
    updates_df = make_postings_df(spark, [make_posting(2, list_id="1")]).repartition(1)
    error_col = F.raise_error("made-up failure").cast("string")
    with pytest.raises(Exception, match="made-up failure"):
        listings.merge(updates_df.withColumn("subject", error_col), "second")
    assert collect_sorted_rows(listings.read(), "record_no") == [(1,)]
    listings.merge(updates_df, "second")
    assert collect_sorted_rows(listings.read(), "record_no") == [(2,)]


def test_rollup_add_is_idempotent(spark, folder):
    rollup = DailyRollup(spark, folder)
    rollup.add(
        make_postings_df(
            spark,
            [make_posting(1, **salary_fields(5)), make_posting(2, timestamp_iso=None)],
        ),
        "old",
    )
    for _ in range(2):
        rollup.add(
            make_postings_df(spark, [make_posting(3, **salary_fields(7))] * 2), "new"
        )
        assert collect_sorted_rows(rollup.read()) == [
            (None, "12", "Entry", 1, 9e6, 0),
            (date(2024, 1, 10), "12", "Entry", 3, 19, 2),
        ]


def test_repair_float_codes_changes_only_code_columns(spark, folder):
    rows = [make_posting(1, region="12.0", ad_id="5.0E9")] * 2 + [
        make_posting(2, subject="12.0")
    ]
    expected = [make_posting(1, ad_id="5000000000")] * 2 + rows[2:]
    report_df = repair_float_codes(make_postings_df(spark, rows), f"{folder}/once")
    assert collect_sorted_rows(report_df) == [(1, "5000000000", "1", "12", "13010", 2)]
    repaired_df = spark.read.parquet(f"{folder}/once")
    assert collect_sorted_rows(repaired_df) == collect_sorted_rows(
        make_postings_df(spark, expected)
    )
    assert collect_sorted_rows(repair_float_codes(repaired_df, f"{folder}/twice")) == []
