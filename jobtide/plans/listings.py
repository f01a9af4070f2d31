"""Derive listings from a log of postings.

Every bump, edit and resend adds a record for the listing. The current version is the record with
the latest listing time, with ties broken by the highest record number, so a late-arriving older
version never replaces a newer one.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions import salary, times
from jobtide.functions.text import fold
from jobtide.operators import scans
from jobtide.operators.components import connected_components
from jobtide.operators.frames import null_safe_join, with_expensive_column
from jobtide.operators.ranking import last_per_key
from jobtide.plans.cleanse import fill_salaries
from jobtide.plans.maintenance import RETENTION_DAYS
from jobtide.schemas import SALARY_FIELDS, TIME_FIELD
from jobtide.sources.storage import materialize

VERSION_ORDER = (TIME_FIELD, "record_no")

# Each block spans 2^22 ms (about 70 minutes), so it holds at most ~4 million versions per listing.
_TIME_BLOCK_BITS = 22


def current_listings(postings: DataFrame, *columns: str) -> DataFrame:
    """Return ``list_id`` and ``columns`` (which may include ``pay``) of each current version."""
    required_columns = dict.fromkeys(["list_id", *VERSION_ORDER, *columns])
    versions = (
        postings.dropna(subset="list_id")
        .withColumn("pay", salary.pay())
        .select(*required_columns)
    )
    return last_per_key(versions, ["list_id"], VERSION_ORDER).select(
        "list_id", *columns
    )


def priced_listings(postings: DataFrame, *columns: str) -> DataFrame:
    """Return ``current_listings`` with ``pay``, excluding listings whose current pay is null."""
    return current_listings(postings, *columns, "pay").filter(F.col("pay").isNotNull())


def survival(
    postings: DataFrame, now: datetime, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate for listings by category and age in days.

    A listing is active from its first listing time until ``retention_days`` after its last.
    Listings still active at ``now`` are right-censored at their current age.
    """
    listed_ms = F.col(TIME_FIELD)
    now_ms = times.epoch_ms(now)
    lifetimes = (
        postings.filter(
            F.col("list_id").isNotNull() & times.is_plausible_time(listed_ms, now)
        )
        .groupBy("list_id")
        .agg(
            F.max_by("category", F.struct(*VERSION_ORDER)).alias("category"),
            F.min(listed_ms).alias("start"),
            (F.max(listed_ms) + retention_days * times.DAY_MS).alias("lapse"),
        )
    )
    has_ended = F.col("lapse") < now_ms
    age = F.floor(
        (F.least("lapse", F.lit(now_ms)) - F.col("start")) / times.DAY_MS
    ).cast("int")
    counts_by_age = lifetimes.groupBy("category", age.alias("age_days")).agg(
        F.count_if(has_ended).alias("ended_listings"),
        F.count_if(~has_ended).alias("open_listings"),
    )
    category_window = Window.partitionBy("category")
    ended_count = F.col("ended_listings")
    at_risk = F.sum(ended_count + F.col("open_listings")).over(
        category_window.orderBy(F.desc("age_days"))
    )
    survival_rate = F.product(1 - ended_count / F.col("at_risk")).over(
        category_window.orderBy("age_days")
    )
    return counts_by_age.withColumn("at_risk", at_risk).select(
        "category",
        "age_days",
        "at_risk",
        ended_count,
        "open_listings",
        survival_rate.alias("survival"),
    )


def version_history(
    postings: DataFrame, hot_rows: int = scans.HOT_KEY_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history of each listing's title and salary, with validity periods.

    ``bumps`` counts how often a version was relisted unchanged. To mitigate skew, listings with
    more than ``hot_rows`` records are split across tasks by time.
    """
    tracked_columns = ("subject", *SALARY_FIELDS)
    listed_ms = F.col(TIME_FIELD)
    one = F.lit(1)
    valid_postings = fill_salaries(postings).dropna(subset=["list_id", TIME_FIELD])
    time_block = F.shiftright(listed_ms, _TIME_BLOCK_BITS)
    block = scans.blocks_for_hot_keys(valid_postings, "list_id", time_block, hot_rows)
    states = last_per_key(
        valid_postings.select(
            "list_id", *VERSION_ORDER, F.struct(*tracked_columns).alias("state")
        ),
        ["list_id", TIME_FIELD],
        ["record_no"],
    )
    state_changes = scans.with_running_aggregates(
        states,
        ["list_id"],
        TIME_FIELD,
        block,
        previous=scans.max_before(F.struct(listed_ms, "state")),
        rows_left=scans.sum_after(one),
    ).filter(~F.col("previous.state").eqNullSafe(F.col("state")))
    versions = scans.with_running_aggregates(
        state_changes,
        ["list_id"],
        TIME_FIELD,
        block,
        earlier=scans.sum_before(one),
        next=scans.min_after(F.struct(listed_ms, "rows_left")),
    )
    return versions.select(
        "list_id",
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        "state.*",
        listed_ms.alias("valid_from_ms"),
        F.col("next")[TIME_FIELD].alias("valid_to_ms"),
        (F.col("rows_left") - F.zeroifnull(F.col("next.rows_left") + 1)).alias("bumps"),
    )


def duplicate_vacancies(postings: DataFrame) -> DataFrame:
    """Find groups of current listings with the same region and normalized employer and title."""
    listings = current_listings(
        postings, "ad_id", "company_name", "subject", "region", TIME_FIELD
    )
    listings = with_expensive_column(
        listings, "company_key", fold(F.col("company_name"))
    )
    return (
        with_expensive_column(listings, "title_key", fold(F.col("subject")))
        .groupBy("company_key", "title_key", "region")
        .agg(
            F.count("*").alias("listings"),
            F.count_distinct("ad_id").alias("ads"),
            F.min("list_id").alias("first_list_id"),
            F.max(TIME_FIELD).alias("last_listed_ms"),
        )
        .filter(
            (F.col("listings") > 1)
            & (F.col("company_key") != "")
            & (F.col("title_key") != "")
        )
    )


def repost_chains(postings: DataFrame) -> DataFrame:
    """Assign each listing to a repost chain: its connected component over shared ad IDs.

    Listings that share an ad are linked only to its minimum ``list_id``, rather than pairwise.
    """
    pairs = materialize(
        postings.dropna(subset="list_id").select("list_id", "ad_id").distinct()
    )
    non_null_pairs = pairs.dropna(subset="ad_id")
    ads = non_null_pairs.groupBy("ad_id").agg(
        F.min("list_id").alias("other"), F.count("*").alias("uses")
    )
    edges = null_safe_join(non_null_pairs, ads.filter(F.col("uses") > 1), ["ad_id"])
    labels = connected_components(edges.withColumnRenamed("list_id", "one"))

    # Attribute each ad to a single listing so that chain totals do not double-count it.
    ad_counts = pairs.select("list_id", F.lit(0).alias("ads")).union(
        ads.select("other", F.lit(1))
    )
    members = materialize(
        ad_counts.groupBy("list_id")
        .agg(F.sum("ads").alias("ads"))
        .join(labels.withColumnRenamed("node", "list_id"), "list_id", "left")
        .withColumn("component", F.coalesce("component", "list_id"))
    )
    chains = members.groupBy("component").agg(
        F.min("list_id").alias("chain_id"),
        F.count("*").alias("chain_listings"),
        F.sum("ads").alias("chain_ads"),
    )
    return null_safe_join(members, chains, ["component"]).drop("component", "ads")
