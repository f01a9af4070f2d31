"""Utilities for the cluster's shared storage, accessed through the Hadoop FileSystem API."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobtide.session import settings, get_unset_defaults

Store = Callable[[DataFrame], DataFrame]

_PROCESS_TOKEN = uuid.uuid4().hex[:16]

_STEP_DEFAULTS = {
    # Shuffle files are unused once a step is materialized, so delete them without waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches use off-heap executor memory, with one copy on each side of the Python boundary.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_BUCKET_DEFAULTS = {
    # Allowing two concurrent writers lets a task with a single bucket write it without sorting.
    "spark.sql.maxConcurrentOutputFileWriters": 2,
    # The number of buckets grows with the data.
    "spark.sql.sources.bucketing.maxBuckets": 2**31 - 1,
}
# Allowing three concurrent writers lets a task write both sides of a split without sorting.
_SPLIT_DEFAULTS = {"spark.sql.maxConcurrentOutputFileWriters": 3}


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="jobtide-"))
    return sc.getCheckpointDir()


def unique_name() -> str:
    """Generate a unique name for a file, batch or run."""
    return uuid.uuid4().hex


def process_scoped_name() -> str:
    """Generate a unique name that marks a directory as owned by this process."""
    return f"{_PROCESS_TOKEN}-{unique_name()[:16]}"


def remove_if_owned(spark: SparkSession, folder: str) -> None:
    """Delete a directory only if this process named it using ``process_scoped_name``."""
    if _PROCESS_TOKEN in folder.rpartition("/")[2]:
        fs, path = _resolve_hadoop_path(spark, folder)
        fs.delete(path, True)


def validate_name(name: str) -> str:
    """Check that a batch or load name is safe to use in a path, and return it."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", name):
        raise ValueError(
            f"{name!r} may hold only letters and digits, and ._- after the first"
        )
    return name


def new_folder(spark: SparkSession, label: str) -> str:
    """Return an unused path under the shared directory."""
    return f"{shared_folder(spark)}/jobtide-{label}-{unique_name()}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size
    statistics. The files are deleted when the application exits.
    """
    spark = rows.sparkSession
    folder = new_folder(spark, "scratch")
    materialized_df = _write_intermediate(rows, folder)
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(path)
    return materialized_df


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes intermediate results, which are deleted on context exit."""
    folder = new_folder(spark, "scratch")
    try:
        yield lambda rows: _write_intermediate(rows, f"{folder}/{unique_name()}")
    finally:
        fs, path = _resolve_hadoop_path(spark, folder)
        fs.delete(path, True)


@contextmanager
def bucketed_table(
    rows: DataFrame, key: str, buckets: int, apart_by: str | None = None
) -> Iterator[DataFrame]:
    """Yield a temporary bucketed table that can be grouped by ``key`` without a shuffle.

    The table is partitioned by ``apart_by``, if given. Each task writes one file per partition and
    bucket it has rows for. Spark reads bucketing metadata only from the catalog, so the table is
    registered there until the context exits.
    """
    spark = rows.sparkSession
    folder = qualify_path(spark, new_folder(spark, "scratch"))
    name = f"jobtide_scratch_{unique_name()}"
    try:
        with settings(
            spark, get_unset_defaults(spark, _STEP_DEFAULTS | _BUCKET_DEFAULTS)
        ):
            writer = rows.write.bucketBy(buckets, key)
            writer.saveAsTable(name, "parquet", partitionBy=apart_by, path=folder)
            bucketed_df = spark.table(name)
        yield bucketed_df
    finally:
        fs, path = _resolve_hadoop_path(spark, folder)
        fs.delete(path, True)
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@contextmanager
def split_tables(
    rows: DataFrame, condition: Column
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield temporary tables of the matching and non-matching rows, written in a single pass.

    Each side is a separate partition, so reading one does not scan the other.
    """
    spark = rows.sparkSession
    flag_col = "meets_condition"
    folder = new_folder(spark, "scratch")
    flagged_df = rows.withColumn(flag_col, condition.eqNullSafe(True))
    try:
        with settings(
            spark, get_unset_defaults(spark, _STEP_DEFAULTS | _SPLIT_DEFAULTS)
        ):
            flagged_df.write.parquet(folder, partitionBy=flag_col)
        df = spark.read.schema(flagged_df.schema).parquet(folder)
        yield df.filter(df[flag_col]).drop(flag_col), df.filter(~df[flag_col]).drop(
            flag_col
        )
    finally:
        fs, path = _resolve_hadoop_path(spark, folder)
        fs.delete(path, True)


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows as Parquet to a directory that must not exist yet, and read them back."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def write_once(rows: DataFrame, folder: str, name: str) -> None:
    """Atomically write rows as Parquet to ``folder/name``, unless it already exists.

    The rows are written to a hidden staging directory that is then renamed, so readers never see
    partial output and retries are idempotent. The rows are computed even if the target exists,
    because a stateful stream needs this to commit its state.
    """
    spark = rows.sparkSession
    fs, target = _resolve_hadoop_path(spark, f"{folder}/{validate_name(name)}")
    staging_dir = f"{folder}/_draft-{unique_name()}"
    rows.write.parquet(staging_dir)
    _, staging_path = _resolve_hadoop_path(spark, staging_dir)
    if fs.exists(target):
        fs.delete(staging_path, True)
    elif not fs.rename(staging_path, target):
        raise OSError(f"could not rename {staging_dir} to {name}")


@contextmanager
def drafted(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden staging directory, renamed to ``folder`` on success and deleted on failure."""
    fs, target = _resolve_hadoop_path(spark, folder)
    staging_dir = (
        f"{qualify_path(spark, folder).rpartition('/')[0]}/_draft-{unique_name()}"
    )
    _, staging_path = _resolve_hadoop_path(spark, staging_dir)
    fs.mkdirs(staging_path)
    try:
        yield staging_dir
        if fs.exists(target) or not fs.rename(staging_path, target):
            raise OSError(f"could not rename {staging_dir} to {folder}")
    finally:
        fs.delete(staging_path, True)


def read_batches(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read Parquet files recursively, returning an empty DataFrame if there are none yet."""
    paths = [folder] if exists(spark, folder) else []
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def require_existing_path(spark: SparkSession, path: str) -> str:
    """Return an input path after checking that it exists, to catch typos."""
    if not exists(spark, path):
        raise FileNotFoundError(f"there is nothing to read at {path}")
    return path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents, unless the path exists."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        fs.mkdirs(path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if the path is not on a mounted file system."""
    scheme, _, local_path = qualify_path(spark, path).partition(":")
    return local_path if scheme == "file" else None


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(path))


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files under a directory."""
    fs, path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def set_modification_time(spark: SparkSession, path: str, epoch_ms: int) -> None:
    """Set a file's modification time. Raise ``OSError`` if the file system ignores the change."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.setTimes(hadoop_path, epoch_ms, -1)
    if fs.getFileStatus(hadoop_path).getModificationTime() != epoch_ms:
        raise OSError(f"the storage of {path} does not let modification times be set")


def remember(spark: SparkSession, path: str, note: str) -> str:
    """Write ``note`` to a metadata file unless it already exists, and return the file's contents."""
    fs, target = _resolve_hadoop_path(spark, path)
    if fs.exists(target):
        return read_metadata(spark, path)
    _, staging_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{unique_name()}"
    )
    stream = fs.create(staging_path)
    try:
        stream.write(note.encode())
    finally:
        stream.close()
    if not fs.rename(staging_path, target):
        return read_metadata(spark, path)
    return note


def read_metadata(spark: SparkSession, path: str) -> str:
    """Read the text of a metadata file written by ``remember``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _write_intermediate(rows: DataFrame, folder: str) -> DataFrame:
    spark = rows.sparkSession
    with settings(spark, get_unset_defaults(spark, _STEP_DEFAULTS)):
        return write_table(rows, folder)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
