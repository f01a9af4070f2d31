"""Crawl audit reports: health metrics, listing observations and ad field profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions import open_json
from jobtide.operators.frames import null_safe_join
from jobtide.plans.pages import (
    JOB_CATEGORY,
    ad_text,
    explode_ads,
    in_category,
    list_time_ms,
    parse_pages,
)
from jobtide.sources.storage import materialize


def crawl_health(pages: DataFrame, category: str = JOB_CATEGORY) -> DataFrame:
    """Report each crawl's failed pages, stop page (its first empty page) and ad counts.

    Ads, distinct listings and off-category ads are counted up to the stop page. Later ads are
    counted in ``ads_after_stop``.
    """
    ads = F.col("ads")
    page = F.col("page")
    list_ids = F.col("list_ids")
    ids = F.transform(
        ads, lambda ad: open_json.as_text(open_json.get_member(ad, "list_id"))
    )
    page_stats = materialize(
        parse_pages(pages).select(
            "crawl_id",
            page,
            F.array_size(ads).alias("n_ads"),
            F.array_size(F.filter(ads, lambda ad: ~in_category(ad, category))).alias(
                "n_off"
            ),
            ids.alias("list_ids"),
        )
    )
    stop_pages = page_stats.groupBy("crawl_id").agg(
        F.min(F.when(F.col("n_ads") == 0, page)).alias("stop_page")
    )
    pages_with_stop = null_safe_join(page_stats, stop_pages, ["crawl_id"])
    is_before_stop = F.col("stop_page").isNull() | (page < F.col("stop_page"))
    totals = pages_with_stop.groupBy("crawl_id").agg(
        F.count("*").alias("pages"),
        F.count_if(F.col("n_ads").isNull()).alias("failed_pages"),
        F.min("stop_page").alias("stop_page"),
        F.sum(F.when(is_before_stop, F.col("n_ads"))).alias("ads"),
        F.sum(F.when(is_before_stop, F.col("n_off"))).alias("off_category"),
        F.sum(F.when(~is_before_stop, F.col("n_ads"))).alias("ads_after_stop"),
    )
    listing_counts = (
        pages_with_stop.filter(is_before_stop)
        .select("crawl_id", F.explode(list_ids).alias("list_id"))
        .groupBy("crawl_id")
        .agg(F.count_distinct("list_id").alias("listings"))
    )
    count_cols = ["ads", "listings", "off_category", "ads_after_stop"]
    report = totals.join(listing_counts, "crawl_id", "left").fillna(0, count_cols)
    return report.select("crawl_id", "pages", "failed_pages", "stop_page", *count_cols)


def sightings(pages: DataFrame) -> DataFrame:
    """Report each listing's observation counts and dates, lowest page and distinct list times."""
    list_time = F.nullifzero(list_time_ms(F.col("ad"))).alias("list_time")
    return (
        explode_ads(pages)
        .select(ad_text("list_id"), "crawl_id", "page", "fetched_at", list_time)
        .dropna(subset="list_id")
        .groupBy("list_id")
        .agg(
            F.count("*").alias("sightings"),
            F.count_distinct("crawl_id").alias("crawls"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.min("page").alias("best_page"),
            F.count_distinct("list_time").alias("list_times"),
        )
    )


def field_inventory(pages: DataFrame) -> DataFrame:
    """Profile every ad field: its completeness, JSON types and first and last seen times."""
    field = F.col("field")
    value_type = F.col("kind")
    ad_count = F.col("ads")
    counts = materialize(
        explode_ads(pages)
        .select("fetched_at", F.inline(open_json.profile_fields(F.col("ad"))))
        .groupBy(field, value_type)
        .agg(
            F.count("*").alias("ads"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    total_ads = counts.filter(field.isNull()).agg(F.sum(ad_count)).scalar()
    json_type = F.when(value_type.isin("integer", "decimal"), "number").when(
        value_type != "null", value_type
    )
    field_stats = (
        counts.filter(field.isNotNull())
        .groupBy(field)
        .agg(
            F.sum(F.when(value_type != "null", ad_count).otherwise(0)).alias(
                "filled_ads"
            ),
            F.sum(F.when(value_type == "null", ad_count).otherwise(0)).alias(
                "null_ads"
            ),
            F.array_join(F.sort_array(F.collect_set(json_type)), ",").alias(
                "json_types"
            ),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    absent_ads = (total_ads - F.col("filled_ads") - F.col("null_ads")).alias(
        "absent_ads"
    )
    return field_stats.select(
        field,
        "filled_ads",
        "null_ads",
        absent_ads,
        "json_types",
        "first_seen",
        "last_seen",
    )
