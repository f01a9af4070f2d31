"""End-to-end pipeline: pages -> chunk files -> raw topic -> cleansed topic -> serving table."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.salary import DEFAULT_TIERS, SalaryTiers
from jobtide.plans.ingest import ingest_files
from jobtide.plans.landing import Landing, land_pages
from jobtide.sources.serving_table import ServingTable
from jobtide.sources.topics import FolderTopic
from jobtide.streaming.cleansing import run_cleansing
from jobtide.streaming.loading import start_serving_load
from jobtide.streaming.monitors import throughput_table
from jobtide.streaming.runner import await_all


def run_pipeline(
    pages: DataFrame,
    folder: str,
    config: Landing = Landing(),
    tiers: SalaryTiers = DEFAULT_TIERS,
) -> ServingTable:
    """Run all stages in a new folder. Each stage reads only the previous stage's output."""
    spark = pages.sparkSession
    raw_topic = FolderTopic(f"{folder}/raw_topic")
    cleansed_topic = FolderTopic(f"{folder}/cleansed_topic")
    table = ServingTable.in_folder(spark, f"{folder}/serving")

    landed = land_pages(pages, f"{folder}/landing", config)
    csv_files = replace(landed.chunk_folder, extension="csv").read()
    outcomes = ingest_files(
        csv_files, raw_topic, config.zone, config.now, longest=config.chunk_size
    )
    # Reconcile counts: ingestion skips invalid files, but the ones just landed must all be valid.
    ingested_count = outcomes.agg(F.zeroifnull(F.sum("records"))).first()[0]
    if ingested_count != landed.ad_count:
        raise OSError(
            f"only {ingested_count} of {landed.ad_count} landed ads could be read back"
        )

    metrics = throughput_table(spark, f"{folder}/throughput")
    run_cleansing(
        spark,
        raw_topic,
        cleansed_topic,
        f"{folder}/progress",
        tiers=tiers,
        report=metrics.upsert,
    )
    await_all(start_serving_load(cleansed_topic, table))
    return table
