"""Replay a stored table as a stream of micro-batches ordered by a column."""

import time

from pyspark.sql import DataFrame

from jobtide.session import file_stream_options, wide_task_count
from jobtide.sources import storage


def stream_in_order(
    df: DataFrame, order_col: str, folder: str, min_batches: int = 3
) -> DataFrame:
    """Range-partition ``df`` by ``order_col`` into a new folder and stream the files in order.

    Rows with equal values land in the same micro-batch. The default batch size limit is lowered
    as needed to produce ``min_batches`` batches, provided there are enough distinct values.
    """
    spark = df.sparkSession
    partitioned_df = df.repartitionByRange(
        max(wide_task_count(spark), min_batches), order_col
    )
    partitioned_df.write.parquet(folder)

    # File streams read the oldest files first, and Spark names each file by its partition index.
    part_files = [
        name for name in storage.child_names(spark, folder) if name.startswith("part-")
    ]
    part_files.sort(key=lambda name: int(name.split("-")[1]))
    for mtime_seconds, name in enumerate(
        part_files, int(time.time()) - len(part_files)
    ):
        storage.set_modification_time(spark, f"{folder}/{name}", 1000 * mtime_seconds)

    options = file_stream_options(
        spark, {}, storage.size_in_bytes(spark, folder) // min_batches
    )
    return spark.readStream.schema(df.schema).options(**options).parquet(folder)
