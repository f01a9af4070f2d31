"""Parse ads from fetched listing pages."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions import open_json
from jobtide.operators.frames import with_expensive_column
from jobtide.schemas import SALARY_FIELDS, TEXT_FIELDS

# The category code that the crawler uses when requesting listing pages.
JOB_CATEGORY = "13010"

FIRST_ERROR_STATUS = 400


def parse_pages(pages: DataFrame, with_arrow: bool = False) -> DataFrame:
    """Replace each page's ``body`` with ``ads``, an array of ``open_json`` objects.

    ``ads`` is null for a failed page (missing status, error status, or a body that is not a JSON
    object) and empty for a valid page with no ads. ``with_arrow`` is faster for jobs that read
    every page, but prevents downstream filters from being pushed down to the scan.
    """
    pages = open_json.mark_json_column(pages, "body") if with_arrow else pages
    ads = open_json.parse_objects_under(F.col("body"), "ads", has_marks=with_arrow)
    is_success = F.col("status") < FIRST_ERROR_STATUS
    return with_expensive_column(pages, "ads", F.when(is_success, ads)).drop("body")


def skipped_pages(parsed: DataFrame) -> DataFrame:
    """Return the pages that failed to fetch or parse, each with a failure ``reason``."""
    reason = (
        F.when(F.col("status").isNull(), "no_response")
        .when(F.col("status") >= FIRST_ERROR_STATUS, "error_status")
        .otherwise("bad_body")
    )
    failed_pages = parsed.filter(F.col("ads").isNull())
    return failed_pages.select("crawl_id", "page", "status", reason.alias("reason"))


def explode_ads(pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per ``ad``, with its zero-based ``position`` on the page."""
    ads = F.posexplode("ads").alias("position", "ad")
    return parse_pages(pages).select("crawl_id", "page", "fetched_at", ads)


def flatten_ads(ads: DataFrame) -> DataFrame:
    """Flatten ``ad`` into string posting columns (null if missing) and a ``fields`` map.

    The map holds every field of the ad, so the schema is the same whichever fields are present.
    """
    posting_columns = [
        ad_text(name) for name in (*TEXT_FIELDS, *SALARY_FIELDS, "list_time")
    ]
    return ads.select(
        "*", *posting_columns, open_json.as_text_map(F.col("ad")).alias("fields")
    ).drop("ad")


def ad_text(name: str) -> Column:
    """Extract a field of the ``ad`` column as verbatim text; null if missing or JSON null."""
    return open_json.as_text(open_json.get_member(F.col("ad"), name)).alias(name)


def list_time_ms(ad: Column) -> Column:
    """Return an ad's listing time in epoch milliseconds, or null if it is not a 64-bit integer."""
    return open_json.as_number(open_json.get_member(ad, "list_time"), "long")


def in_category(ad: Column, category: str) -> Column:
    """Check whether an ad matches the category code, as a string or a number. Never returns null."""
    value = open_json.get_member(ad, "category")
    matches = open_json.as_text(value).eqNullSafe(category)
    if category.isdecimal():
        matches |= open_json.as_number(value, "decimal(38,18)").eqNullSafe(
            Decimal(category)
        )
    return matches
