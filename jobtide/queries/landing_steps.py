"""Individual landing steps, for debugging where an ad was dropped or modified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions import open_json
from jobtide.plans import chunks, landing, pages
from jobtide.queries.crawls import LANDING_CONFIG
from jobtide.schemas import POSTING_FIELDS, TIME_FIELD
from jobtide.sources.storage import materialize, new_folder
from jobtide.sources.tables import PAGES

_AD_POSITION_KEYS = ("crawl_id", "page", "position")


def page_skip_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that landing skips, with the reason for each."""
    return pages.skipped_pages(pages.parse_pages(PAGES.read(spark, data_dir)))


def page_stop_at_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid pages before each crawl's first empty page, with in-category ad counts."""
    return landing.pages_before_stop(_page_counts(spark, data_dir))


def page_ads_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid pages into one row per ad, with its JSON and position in the crawl."""
    ads = pages.explode_ads(PAGES.read(spark, data_dir))
    return ads.select(
        *_AD_POSITION_KEYS, open_json.object_as_json(F.col("ad")).alias("ad")
    )


def ads_schema_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all ads into one table of posting columns plus a JSON column with every field."""
    flattened = pages.flatten_ads(
        pages.explode_ads(PAGES.read(spark, data_dir)).select(*_AD_POSITION_KEYS, "ad")
    )
    return flattened.withColumn("fields", F.to_json("fields"))


def category_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the ads on valid pages to the configured category."""
    ads = pages.explode_ads(PAGES.read(spark, data_dir))
    filtered_ads = ads.filter(pages.in_category(F.col("ad"), LANDING_CONFIG.category))
    return filtered_ads.select(
        *_AD_POSITION_KEYS, *map(pages.ad_text, ("ad_id", "list_id", "subject"))
    )


def epoch_ms_to_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's raw listing time and the ISO timestamp assigned to it."""
    ads = landing.with_listing_timestamp(
        pages.explode_ads(PAGES.read(spark, data_dir)), LANDING_CONFIG
    )
    return ads.select(*_AD_POSITION_KEYS, pages.ad_text("list_time"), TIME_FIELD)


def ads_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ads taken from each page before its crawl reaches the ad limit."""
    return landing.page_layout(_page_counts(spark, data_dir), LANDING_CONFIG.budget)


def chunk_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a sequence number and chunk to each landed ad."""
    filtered_pages = materialize(_read_filtered_pages(spark, data_dir))
    layout = landing.page_layout(filtered_pages, LANDING_CONFIG.budget)
    ads = landing.number_ads(filtered_pages, layout, LANDING_CONFIG.chunk_size)
    return ads.select("crawl_id", "ad_no", "page", "chunk", pages.ad_text("ad_id"))


def chunk_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and size of each file that landing would write."""
    return landing.file_sizes(ads_limit(spark, data_dir), LANDING_CONFIG.chunk_size)


def csv_chunk_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the pages, read the CSV files back and return each file's status and record count."""
    outcomes = chunks.file_outcomes(
        chunks.parse_csv_files(_land_and_read_files(spark, data_dir))
    )
    return outcomes.select(landing.landed_crawl_id(), "file_name", "status", "records")


def json_chunk_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the pages, read the JSON files back and return each file's object count."""
    files = chunks.parse_json_files(_land_and_read_files(spark, data_dir))
    object_count = F.array_size("objects").cast("long").alias("objects")
    return files.select(landing.landed_crawl_id(), "file_name", object_count)


def csv_glob_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the pages, scan the output folders for CSV files and return their posting fields."""
    records = chunks.csv_records(
        chunks.parse_csv_files(_land_and_read_files(spark, data_dir))
    )
    posting_cols = [F.col("cells")[name].alias(name) for name in POSTING_FIELDS]
    return records.select(landing.landed_crawl_id(), "file_name", *posting_cols).fillna(
        ""
    )


def _read_filtered_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.filter_ads_by_category(
        pages.parse_pages(PAGES.read(spark, data_dir)), LANDING_CONFIG.category
    )


def _page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(_read_filtered_pages(spark, data_dir).drop("ads"))


def _land_and_read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    report = landing.land_pages(
        PAGES.read(spark, data_dir), new_folder(spark, "landing"), LANDING_CONFIG
    )
    return report.read_back()
