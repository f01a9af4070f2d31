"""Streaming deduplication of postings, regardless of how often or how late they are resent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobtide.plans.cleanse import fill_salaries
from jobtide.schemas import POSTING_FIELDS
from jobtide.streaming.runner import BatchWriter, start_stream


def start_deduplicating(
    postings: DataFrame,
    write_batch: BatchWriter,
    progress: str,
    *,
    interval: str | None = None,
    expected_bytes: int = 0,
) -> StreamingQuery:
    """Write each distinct posting, with its salaries filled, in the batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a posting to one task, whereas partial
    aggregation combines them before the shuffle. A posting is new if its first and last batch times
    are equal. The first run sizes the state partitions for ``expected_bytes`` of stored postings.
    """
    timestamped_df = fill_salaries(postings).withColumn(
        "batch_time", F.current_timestamp()
    )
    is_new = F.min("batch_time") == F.max("batch_time")
    distinct_df = timestamped_df.groupBy(*POSTING_FIELDS).agg(is_new.alias("is_new"))
    new_postings_df = distinct_df.filter("is_new").drop("is_new")
    return start_stream(
        new_postings_df,
        write_batch,
        progress,
        interval,
        large_state=True,
        expected_bytes=expected_bytes,
    )
