"""Queries over crawled listing pages."""

from pyspark.sql import DataFrame, SparkSession

from jobtide import flow
from jobtide.plans import crawl_audit, dashboard, landing
from jobtide.plans.changed_ads import ChangedAds
from jobtide.plans.maintenance import retention_cutoff_ms
from jobtide.plans.pages import ad_text
from jobtide.queries.period import NOW
from jobtide.schemas import POSTING_FIELDS
from jobtide.sources.storage import new_folder
from jobtide.sources.tables import PAGES

LANDING_CONFIG = landing.Landing(now=NOW)


def land_crawled_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each crawl's ads to CSV and JSON chunks, then read the ads back."""
    report = landing.land_pages(
        PAGES.read(spark, data_dir), new_folder(spark, "landing"), LANDING_CONFIG
    )
    ads = landing.read_landed_ads(report, LANDING_CONFIG.chunk_size)
    fields = [ad_text(name) for name in POSTING_FIELDS if name != "category"]
    return ads.select("crawl_id", "ad_no", "chunk", *fields)


def land_changed_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land only the ads that are new or have changed since they were last crawled."""
    changes = ChangedAds(spark, new_folder(spark, "changed-ads"))
    changes.land(PAGES.read(spark, data_dir), batch="all-crawls")
    return changes.read().drop("ad")


def crawl_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline (files, both topics, serving table) and summarise by region."""
    table = flow.run_pipeline(
        PAGES.read(spark, data_dir), new_folder(spark, "flow"), LANDING_CONFIG
    )
    return dashboard.region_tier_overview(table.read(), retention_cutoff_ms(NOW))


def chunk_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each crawl's chunks with their rows, pages and fields."""
    return landing.chunk_manifest(PAGES.read(spark, data_dir), LANDING_CONFIG)


def ad_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the types, fill rate and lifetime of every field in the crawled ads."""
    return crawl_audit.field_inventory(PAGES.read(spark, data_dir))


def crawl_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each crawl's failed pages, stopping point, and duplicate or miscategorised ads."""
    return crawl_audit.crawl_health(PAGES.read(spark, data_dir))


def listing_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each listing was seen across crawls, its rank and how often it was bumped."""
    return crawl_audit.sightings(PAGES.read(spark, data_dir))
