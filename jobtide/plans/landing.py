"""Land fetched pages as numbered chunk files in both CSV and JSON format."""

import logging
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions import chunk_text, open_json, times
from jobtide.operators.frames import with_expensive_column
from jobtide.operators.scans import block_key, with_running_aggregates, sum_before
from jobtide.plans import chunks
from jobtide.plans.pages import (
    JOB_CATEGORY,
    in_category,
    list_time_ms,
    parse_pages,
    skipped_pages,
)
from jobtide.schemas import TIME_FIELD
from jobtide.session import run_concurrently
from jobtide.sources.chunk_folders import ChunkFolder
from jobtide.sources.storage import (
    materialize,
    scratch_tables,
    split_tables,
    write_table,
)

log = logging.getLogger(__name__)

_PAGES_PER_BLOCK = 256


@dataclass(frozen=True)
class Landing:
    """Ad selection and chunking settings. ``now`` is the default for missing listing times."""

    category: str = JOB_CATEGORY
    budget: int = 5_000
    chunk_size: int = 1_000
    zone: str = "UTC"
    now: datetime | None = None

    def __post_init__(self) -> None:
        if self.budget < 1 or self.chunk_size < 1:
            raise ValueError("budget and chunk_size must be positive")


@dataclass(frozen=True)
class LandingReport:
    """Summary of a landing run: the files written, each with ``n_rows``, and the pages skipped."""

    chunk_folder: ChunkFolder
    files: DataFrame
    file_count: int
    ad_count: int
    skipped_pages: DataFrame

    def read_back(self, extension: str | None = None) -> DataFrame:
        """Read the landed files and their content. Raises if any is missing, empty or corrupt.

        If ``extension`` is given, files with other extensions must still exist but are not opened.
        """
        folder = replace(self.chunk_folder, extension=extension)
        files = folder.read()
        if (actual_count := folder.count()) != self.file_count:
            raise OSError(
                f"only {actual_count} of {self.file_count} landed files could be read back"
            )
        return files


def land_pages(
    pages: DataFrame, folder: str, config: Landing = Landing()
) -> LandingReport:
    """Write each crawl's chunks to ``folder/chunks``, with file and skipped-page reports alongside."""
    spark = pages.sparkSession
    chunk_folder = ChunkFolder(spark, f"{folder}/chunks")
    parsed = pack_ads(
        filter_ads_by_category(parse_pages(pages, with_arrow=True), config.category)
    )
    with (
        scratch_tables(spark) as store,
        split_tables(parsed, F.col("n_ads").isNotNull()) as (valid_pages, failed_pages),
    ):
        layout = store(page_layout(valid_pages, config.budget))

        def write_chunks() -> None:
            ads = number_ads(valid_pages, layout, config.chunk_size)
            chunk_folder.write(
                serialize_chunks(
                    with_listing_timestamp(ads, config, F.col("ad.listed_ms"))
                )
            )

        def write_reports() -> LandingReport:
            skip_reasons = skipped_pages(failed_pages.withColumn("ads", F.lit(None)))
            skipped = write_table(skip_reasons, f"{folder}/skipped_pages")
            files = write_table(
                file_sizes(layout, config.chunk_size), f"{folder}/files"
            )
            csv_row_count = F.sum(F.when(chunks.is_chunk_file("csv"), F.col("n_rows")))
            file_count, ad_count = files.agg(
                F.count("*"), F.zeroifnull(csv_row_count)
            ).first()
            return LandingReport(chunk_folder, files, file_count, ad_count, skipped)

        _, report = run_concurrently(spark, write_chunks, write_reports)
    log.info(
        "landed %d ads in %d files under %s", report.ad_count, report.file_count, folder
    )
    return report


def filter_ads_by_category(parsed: DataFrame, category: str) -> DataFrame:
    """Filter each page's ads by category, flagging originally empty pages with ``ends_crawl``."""
    filtered = parsed.withColumns(
        {
            "ends_crawl": F.array_size("ads") == 0,
            "ads": F.filter("ads", lambda ad: in_category(ad, category)),
        }
    )
    return filtered.withColumn("n_ads", F.array_size("ads"))


def pack_ads(filtered_pages: DataFrame) -> DataFrame:
    """Pack each ad into a struct of concatenated ``names`` and ``values``, plus ``listed_ms``.

    Storage and shuffle costs scale with the number of cells, and a map needs two per field.
    """

    def pack_ad(ad: Column) -> Column:
        return F.struct(
            *chunk_text.serialize_members(ad), list_time_ms(ad).alias("listed_ms")
        )

    return filtered_pages.withColumn("ads", F.transform("ads", pack_ad))


def pages_before_stop(filtered_pages: DataFrame) -> DataFrame:
    """Return the valid pages before each crawl's first empty page, with an ``ads_before`` offset.

    Only the per-page counts are sorted, not the ad payloads.
    """
    counts = filtered_pages.select("crawl_id", "page", "n_ads", "ends_crawl").dropna()
    # A non-nullable block lets both passes of the scan reuse this shuffle and a single read.
    block = F.zeroifnull(F.floor(F.col("page") / _PAGES_PER_BLOCK))
    running_totals = with_running_aggregates(
        counts.repartition(block_key(["crawl_id"], block)),
        ["crawl_id"],
        "page",
        block,
        ads_before=sum_before(F.col("n_ads")),
        ends_before=sum_before(F.col("ends_crawl").cast("int")),
    )
    eligible_pages = running_totals.filter(
        (F.col("ends_before") == 0) & ~F.col("ends_crawl")
    )
    return eligible_pages.select("crawl_id", "page", "n_ads", "ads_before")


def page_layout(filtered_pages: DataFrame, budget: int) -> DataFrame:
    """Return the pages that contribute ads within the crawl's budget, with the count in ``taken``."""
    ads_to_take = F.least("n_ads", budget - F.col("ads_before")).alias("taken")
    layout = pages_before_stop(filtered_pages).select(
        "crawl_id", "page", "ads_before", ads_to_take
    )
    return layout.filter(F.col("taken") > 0)


def file_sizes(layout: DataFrame, chunk_size: int) -> DataFrame:
    """Return the name and row count (``n_rows``) of each output file for a page layout."""
    ad_count = F.col("landed")
    chunk_no = F.col("chunk_no")
    return (
        layout.groupBy("crawl_id")
        .agg(F.sum("taken").alias("landed"))
        .withColumn(
            "chunk_no", F.explode(F.sequence(F.lit(1), F.ceil(ad_count / chunk_size)))
        )
        .withColumn("extension", F.explode(F.lit([".csv", ".json"])))
        .select(
            "crawl_id",
            F.concat(chunks.chunk_name(chunk_no), "extension").alias("file_name"),
            F.least(F.lit(chunk_size), ad_count - (chunk_no - 1) * chunk_size).alias(
                "n_rows"
            ),
        )
    )


def number_ads(
    filtered_pages: DataFrame, layout: DataFrame, chunk_size: int, *page_columns: str
) -> DataFrame:
    """Return one row per landed ``ad``, with its ``ad_no``, ``chunk`` and any ``page_columns``."""
    selected_ads = F.slice("ads", 1, F.col("taken").cast("int"))
    ads = filtered_pages.join(layout, ["crawl_id", "page"]).select(
        "crawl_id",
        "page",
        "ads_before",
        *page_columns,
        F.posexplode(selected_ads).alias("position", "ad"),
    )
    ad_no = F.col("ads_before") + F.col("position") + 1
    chunk = chunks.chunk_name(F.ceil(ad_no / chunk_size))
    numbering_columns = ad_no.alias("ad_no"), chunk.alias("chunk")
    return ads.select("crawl_id", "page", *numbering_columns, "ad", *page_columns)


def with_listing_timestamp(
    ads: DataFrame, config: Landing, listed_ms: Column | None = None
) -> DataFrame:
    """Add each ad's listing time as an ISO string. Pass ``listed_ms`` if it is already extracted."""
    listed_ms = list_time_ms(F.col("ad")) if listed_ms is None else listed_ms
    return ads.withColumn(
        TIME_FIELD, times.epoch_ms_to_iso(listed_ms, config.zone, config.now)
    )


def serialize_chunks(timestamped_ads: DataFrame) -> DataFrame:
    """Serialize packed ads into the ``file_name`` and ``text`` of each chunk's CSV and JSON files.

    File columns are the chunk's ad fields in order of first appearance, plus the listing time.
    Missing fields are null. Each group is a single chunk, so the chunk size bounds the group size.
    """
    ads = timestamped_ads.select(
        "crawl_id", "chunk", "ad_no", "ad.names", "ad.values", TIME_FIELD
    )
    schema = f"crawl_id {dict(ads.dtypes)['crawl_id']}, file_name STRING, text STRING"
    return ads.groupBy("crawl_id", "chunk").applyInArrow(
        chunk_text.csv_and_json, schema
    )


def read_landed_ads(report: LandingReport, chunk_size: int) -> DataFrame:
    """Read ads from landed JSON files, restoring their ``crawl_id``, ``ad_no`` and ``chunk``."""
    files = chunks.parse_json_files(report.read_back("json"))
    chunk_no = F.regexp_extract("file_name", r"\d+", 0).cast("long")
    numbered_chunks = files.select(
        landed_crawl_id(),
        chunks.chunk_name_from_file().alias("chunk"),
        ((chunk_no - 1) * chunk_size).alias("ads_before"),
        "objects",
    )
    ads = numbered_chunks.select("*", F.posexplode("objects").alias("position", "ad"))
    ad_no = F.col("ads_before") + F.col("position") + 1
    return ads.select("crawl_id", ad_no.alias("ad_no"), "chunk", "ad")


def landed_crawl_id() -> Column:
    """Extract a landed file's crawl ID from the partition path in ``folder_id``."""
    return (
        F.substring_index("folder_id", "crawl_id=", -1).cast("long").alias("crawl_id")
    )


def chunk_manifest(pages: DataFrame, config: Landing = Landing()) -> DataFrame:
    """List the chunks that landing would write, with their row count, page range and field count."""
    filtered_pages = filter_ads_by_category(parse_pages(pages), config.category)
    ad_schemas = F.transform("ads", F.map_keys)
    # Dictionary-encode the field lists so each page stores and shuffles only the distinct ones.
    encoded = with_expensive_column(
        filtered_pages, "shapes", F.array_distinct(ad_schemas)
    ).withColumn(
        "ads",
        F.transform(
            ad_schemas, lambda schema: F.array_position("shapes", schema).cast("int")
        ),
    )
    encoded = materialize(encoded)
    ads = number_ads(
        encoded, page_layout(encoded, config.budget), config.chunk_size, "shapes"
    )
    field_names = F.flatten(F.collect_set(F.element_at("shapes", F.col("ad"))))
    fields = F.transform(F.array_distinct(field_names), open_json.as_text)
    manifest = ads.groupBy("crawl_id", "chunk").agg(
        F.count("*").alias("n_rows"),
        F.min("page").alias("first_page"),
        F.max("page").alias("last_page"),
        F.size(F.array_union(fields, F.lit([TIME_FIELD])))
        .cast("long")
        .alias("n_fields"),
    )
    # The budget caps the chunks per crawl, which bounds the size of each window partition.
    return manifest.withColumn(
        "n_chunks", F.count("*").over(Window.partitionBy("crawl_id"))
    )
