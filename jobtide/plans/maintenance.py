"""Maintenance for stored postings: migration, retention, compaction, backfill and repair."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions import times
from jobtide.functions.cells import normalize_float_code, repair_code
from jobtide.functions.salary import DEFAULT_TIERS, SalaryTiers
from jobtide.operators.frames import null_safe_join
from jobtide.operators.ranking import first_per_key
from jobtide.plans.cleanse import cleanse, decode
from jobtide.schemas import CODE_FIELDS, SERVING_SCHEMA, TIME_FIELD
from jobtide.sources.commits import MAX_PARTS
from jobtide.sources.serving_table import ServingTable
from jobtide.sources.storage import materialize, scratch_tables, write_table

RETENTION_DAYS = 7
ROWS_PER_FILE = 50_000


def migrate(
    table: ServingTable, postings: DataFrame, tiers: SalaryTiers = DEFAULT_TIERS
) -> None:
    """Create or replace the table and load the cleansed postings into it."""
    table.recreate()
    table.append(cleanse(postings, tiers))


def retention_cutoff_ms(as_of: datetime, days: int = RETENTION_DAYS) -> int:
    """Return the earliest listing time retained at ``as_of``, in epoch milliseconds."""
    return times.epoch_ms(as_of) - times.duration_ms(timedelta(days=days))


def expire(table: ServingTable, as_of: datetime, days: int = RETENTION_DAYS) -> None:
    """Delete rows whose listing time is null or more than ``days`` before ``as_of``."""
    expire_before(table, retention_cutoff_ms(as_of, days))


def expire_before(table: ServingTable, cutoff_ms: int) -> None:
    """Delete rows whose listing time is null or before ``cutoff_ms``.

    Earlier date partitions are dropped without a scan. Only the cutoff date and the null-date
    partitions, which also hold timestamps beyond the year 9999, may need to be rewritten.
    """
    table.settle()
    is_retained = (F.col(TIME_FIELD) >= cutoff_ms).eqNullSafe(True)
    expired, rewrite_candidates = [], []
    for partition in table.partitions():
        day = partition.listing_date
        if day and times.epoch_ms(day) + times.DAY_MS <= cutoff_ms:
            expired.append(partition)
        elif not day or times.epoch_ms(day) < cutoff_ms:
            rewrite_candidates.append(partition)
    rows = table.read_partitions(rewrite_candidates)
    if rewrite_candidates and not rows.filter(~is_retained).isEmpty():
        table.replace_partitions(expired + rewrite_candidates, rows.filter(is_retained))
    elif expired:
        table.replace_partitions(expired, None)


def merge_small_loads(table: ServingTable, max_per_date: int = MAX_PARTS) -> None:
    """Merge the small loads of each date that has more than ``max_per_date``. Rows are unchanged."""
    if small_partitions := table.small_partitions(max_per_date):
        table.settle()
        rows = table.read_partitions(small_partitions).hint("rebalance", "listing_date")
        table.replace_partitions(small_partitions, rows)


def compact(table: ServingTable, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Rewrite each listing date into the fewest files of at most ``rows_per_file`` rows.

    Dates that are already compacted are skipped. A row's position within its date is its index in
    its file plus the row count of the preceding files. This routes rows to their target file in a
    single shuffle and spreads a skewed date across as many tasks as it has output files.
    """
    table.settle()
    partitions = table.partitions()
    with scratch_tables(table.spark) as store:
        by_file = table.read_partitions(partitions).groupBy(
            "listing_date", _file_path()
        )
        files = store(by_file.agg(F.count("*").alias("postings")))
        min_file_count = F.ceil(F.sum("postings") / rows_per_file)
        is_compacted = (F.count("*") == min_file_count) & (
            F.max("postings") <= rows_per_file
        )
        dates = (
            files.groupBy("listing_date")
            .agg(is_compacted.alias("tidy"))
            .filter(~F.col("tidy"))
        )
        dates_to_compact = {row.listing_date for row in dates.collect()}
        if not dates_to_compact:
            return

        date_window = Window.partitionBy("listing_date").orderBy("file")
        rows_before = F.sum("postings").over(date_window) - F.col("postings")
        partitions = [
            partition
            for partition in partitions
            if partition.listing_date in dates_to_compact
        ]
        rows = (
            table.read_partitions(partitions)
            .select("*", _file_path(), "_metadata.row_index")
            .join(files.select("file", rows_before.alias("rows_before")), "file")
        )
        target_file_index = F.floor(
            (F.col("rows_before") + F.col("row_index")) / rows_per_file
        )
        repartitioned = rows.repartition("listing_date", target_file_index)
        table.replace_partitions(partitions, repartitioned, rows_per_file)


def date_sizes(table: ServingTable) -> DataFrame:
    """Return the posting count, salary sum and data file count for each listing date."""
    return (
        table.read_partitions(table.partitions())
        .groupBy("listing_date")
        .agg(
            F.count("*").alias("postings"),
            F.sum("average_salary").alias("salary_sum"),
            F.count_distinct(_file_path()).alias("files"),
        )
    )


def backfill(
    table: ServingTable, messages: DataFrame, tiers: SalaryTiers = DEFAULT_TIERS
) -> DataFrame:
    """Insert raw messages whose listing ID and time are not in the table, and return the new rows.

    Messages are deduplicated on listing ID and time, keeping the lowest offset. Null or tied
    offsets fall back to the earliest send time, then the smallest payload value.
    """
    version_keys = ["list_id", TIME_FIELD]
    sort_key = F.struct("msg_offset", "sent_at", "msg_value").alias("order")
    incoming = decode(messages.select("msg_offset", "msg_value", sort_key)).dropna(
        subset=version_keys
    )
    existing = table.read().select(*version_keys).distinct()
    missing = first_per_key(
        null_safe_join(incoming, existing, version_keys, "left_anti"),
        version_keys,
        ["order"],
    )
    inserted = materialize(
        cleanse(missing, tiers).select("msg_offset", *SERVING_SCHEMA.names)
    )
    table.append(inserted)
    return inserted


def repair_float_codes(postings: DataFrame, folder: str) -> DataFrame:
    """Write the postings to a new folder, normalizing IDs and codes such as ``12.0`` to ``12``.

    Returns the distinct affected records, with their four codes after repair and the number changed.
    """
    repairs = {name: repair_code(F.col(name)) for name in CODE_FIELDS}
    write_table(postings.withColumns(repairs), folder)
    repair_flags = [
        normalize_float_code(F.col(name)).isNotNull().cast("int")
        for name in CODE_FIELDS
    ]
    return (
        postings.select("record_no", *CODE_FIELDS, sum(repair_flags).alias("repaired"))
        .filter(F.col("repaired") > 0)
        .withColumns(repairs)
        .distinct()
    )


def _file_path() -> Column:
    return F.col("_metadata.file_path").alias("file")
