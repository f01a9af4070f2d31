"""Tests for physical plan properties that affect scalability."""

import re

from pyspark.sql import functions as F

from jobtide.operators.frames import null_safe_join
from jobtide.plans import dashboard, listings
from jobtide.plans.cleanse import cleanse, cleansed_messages, decode
from jobtide.plans.chunks import csv_records, parse_csv_files
from jobtide.plans.ingest import to_messages
from jobtide.queries import dashboards, market
from jobtide.session import settings
from jobtide.sources.serving_table import ServingTable
from jobtide.sources.tables import CHUNK_FILES, MESSAGES
from jobtide.sources.topics import FolderTopic
from jobtide.streaming.loading import start_serving_load
from jobtide.streaming.runner import await_all
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_posting,
    make_postings_df,
    collect_sorted_rows,
)

UNTRUNCATED_PLAN_CONF = {"spark.sql.maxMetadataStringLength": 10_000}


def test_ingestion_and_cleansing_do_not_shuffle(spark, sample_dir):
    files_df, messages_df = (
        spark.read.parquet(t.path(sample_dir)) for t in (CHUNK_FILES, MESSAGES)
    )
    assert "Exchange" not in get_executed_plan(
        to_messages(csv_records(parse_csv_files(files_df)))
    )
    assert "Exchange" not in get_executed_plan(cleansed_messages(messages_df))


def test_filters_do_not_duplicate_json_parsing(spark, sample_dir):
    decoded_df = decode(spark.read.parquet(MESSAGES.path(sample_dir)))
    filtered_df = decoded_df.filter("region = '12' AND min_salary > 0")
    assert (
        get_executed_plan(filtered_df).count("from_json")
        == get_executed_plan(decoded_df).count("from_json")
        > 0
    )


def test_dimension_and_time_filters_are_pushed_down(spark, sample_dir):
    with settings(spark, UNTRUNCATED_PLAN_CONF):
        filter_plan = get_executed_plan(
            dashboards.filter_by_dimensions(spark, sample_dir)
        )
        trend_plan = get_executed_plan(
            dashboards.daily_posting_trend(spark, sample_dir)
        )
    assert (
        "In(region, [12,13])" in filter_plan
        and "EqualTo(category,13010)" in filter_plan
    )
    assert "GreaterThanOrEqual(timestamp_iso" in trend_plan
    assert "ReadSchema: struct<region:string,timestamp_iso:bigint>" in trend_plan


def test_top_n_queries_apply_partial_limit_before_shuffle(spark, sample_dir):
    for query in (market.top_paid_listings, market.top_employers_by_region):
        assert re.search(
            r"WindowGroupLimit .* 10, Partial",
            get_executed_plan(query(spark, sample_dir)),
        )


def test_join_to_group_aggregate_splits_skewed_partition(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_key = F.when(F.col("id") % 4 == 0, F.col("id")).otherwise(0)
    df = spark.range(100_000, numPartitions=8).withColumn("key", skewed_key)
    with settings(spark, skew_join_conf):
        joined_df = null_safe_join(df, df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 100_000
        assert "skew=true" in get_executed_plan(joined_df)


def test_quantiles_reuse_value_count_exchange(spark, sample_dir):
    terms_df = market.title_term_salaries(spark, sample_dir)
    terms_df.toArrow()
    assert re.search(r"ReusedExchange \[term#\d+, pay#", get_executed_plan(terms_df))


def test_streaming_load_splits_skewed_date_across_files(spark, folder):
    topic = FolderTopic(f"{folder}/topic")
    table = ServingTable.in_folder(spark, f"{folder}/table")
    payload = F.to_json(
        F.struct(F.col("id").alias("list_id"), F.lit(1).alias("timestamp_iso"))
    )
    topic.publish(
        spark.range(40_000, numPartitions=8).select(payload.alias("msg_value"))
    )
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.files.minPartitionNum": 8,
    }
    with settings(spark, small_partition_conf):
        await_all(start_serving_load(topic, table))
    assert len(table.read().inputFiles()) > 2


def test_version_history_is_independent_of_hot_key_splitting(sample_postings):
    unsplit_df = listings.version_history(sample_postings)
    assert "Join" not in get_executed_plan(unsplit_df)
    assert collect_sorted_rows(
        listings.version_history(sample_postings, hot_rows=4)
    ) == collect_sorted_rows(unsplit_df)


def test_cube_scales_partition_count_without_changing_totals(spark, monkeypatch):
    rows = [make_posting(n, list_id=str(n % 30), region=str(n % 4)) for n in range(100)]
    cleansed_df = cleanse(make_postings_df(spark, rows))
    expected = collect_sorted_rows(dashboard.cube(cleansed_df))
    monkeypatch.setattr(dashboard, "_CUBE_CELLS_PER_TASK", 8)
    cube_df = dashboard.cube(cleansed_df)
    assert re.search(
        r"hashpartitioning\(list_id#\d+, 100\), REPARTITION_BY_NUM",
        get_executed_plan(cube_df),
    )
    assert_same_rows(collect_sorted_rows(cube_df), expected)
    assert collect_sorted_rows(
        cube_df.filter("rolled_up = 7"), "postings", "listings"
    ) == [(100, 30)]
