"""Pipeline that turns raw documents into sharded training data.

Each stage takes the Spark session, the previous stage's output, and the data directory.
Intermediate results are written to Parquet on shared storage, so losing an executor recomputes at
most part of one stage. Columns other than ``doc_id``, ``text`` and ``source`` pass through
unchanged, regardless of name, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm import decontamination, jaccard_join, mixing, quality_rules, sharding
from jobtide.llm.queries import SHARD_TREE, read_table
from jobtide.operators.frames import repartition_small_input
from jobtide.session import build_session
from jobtide.sources.storage import materialize, scratch_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including those with null or empty text."""
    return (
        quality_rules.apply_rules(_pack_operator_input(docs))
        .filter("kept")
        .select("row.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repeated rows and exact or near duplicates, keeping the lowest ID in each group."""
    return jaccard_join.drop_near_duplicates(
        repartition_small_input(docs), shingle_words=5, threshold=0.8
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by a benchmark item. Null and empty texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    flagged = decontamination.flag_contamination(_pack_operator_input(docs), benchmark)
    return flagged.filter(~F.col("contaminated")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources (including null), sampling documents at most twice and dropping blanks."""
    return mixing.mix_sources(_pack_operator_input(docs, "source")).select("row.*")


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add an ID-based ``shard`` and a unique ``slot``, overwriting columns with those names."""
    return sharding.assign_shards(docs, SHARD_TREE)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = STAGES
    with scratch_tables(spark) as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))


def _pack_operator_input(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select operator inputs plus a ``row`` struct that protects all columns from overwrites."""
    return repartition_small_input(docs).select(
        "doc_id", "text", *extra_cols, F.struct("*").alias("row")
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    sharding.write_shards(
        run(build_session("corpus pipeline"), args.data_dir), args.output
    )
