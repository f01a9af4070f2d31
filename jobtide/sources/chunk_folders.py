"""Chunk files on disk, as rows of ``folder_id``, ``file_name``, ``modified_at`` and ``content``.

Two layouts are supported. External tools write plain files such as ``run/jobs_001.csv``. Spark
names its own output files, so it writes each chunk as the only file in a partition directory such
as ``crawl_id=7/file_name=jobs_001.csv``. In both, ``folder_id`` is the chunk's parent path.
"""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators.frames import repartition_small_input
from jobtide.session import file_stream_options, small_file_settings
from jobtide.sources import mounted_files, storage

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_FOLDER_AND_NAME_PATTERN = r"\A(.*?)/(?:file_name=([^/]+)/[^/]+|([^/]+))\z"
_READ_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "{jobs_*,part-*}"}
_SKIP_UNREADABLE = {"ignoreMissingFiles": "true", "ignoreCorruptFiles": "true"}
_FAIL_ON_UNREADABLE = dict.fromkeys(_SKIP_UNREADABLE, "false")


@dataclass(frozen=True)
class ChunkFolder:
    """Chunk files found recursively under a path. The file listing is cached on first read.

    Unreadable files raise an error by default. ``skip_unreadable`` is for jobs that reconcile the
    files read against ``uris`` and report the difference. If ``extension`` is set, ``read`` only
    opens files whose path contains it.
    """

    spark: SparkSession
    path: str
    skip_unreadable: bool = False
    extension: str | None = None

    def write(self, files_df: DataFrame) -> None:
        """Write each row's ``text`` as one file, partitioned by ``crawl_id`` and ``file_name``."""
        chunks_df = files_df.select("crawl_id", "file_name", "text")
        is_new = not storage.exists(self.spark, self.path)
        with small_file_settings(self.spark):
            if is_new and storage.get_local_path(self.spark, self.path):
                self._write_mounted(chunks_df)
            else:
                chunks_df.write.partitionBy("crawl_id", "file_name").text(self.path)

    def read(self) -> DataFrame:
        """Return the files with their content. Spark skips zero-byte files."""
        files_df = self._scan
        if self.extension:
            files_df = files_df.filter(
                F.col("_metadata.file_path").contains(f".{self.extension}")
            )
        # Spark packs the largest files into one task, creating a straggler in a single-wave stage.
        return repartition_small_input(_as_chunk_files(files_df), tasks_per_core=1)

    def count(self) -> int:
        """Count non-empty files using Spark's file index, without triggering a job."""
        scan = self._scan._jdf.queryExecution().sparkPlan().collectLeaves().head()
        return scan.selectedPartitions().totalNumberOfFiles()

    def stream(self, max_file_age: str = "36500d") -> DataFrame:
        """Stream existing and new files, skipping unreadable ones. Files must appear atomically.

        Spark tracks every file within ``max_file_age`` of the newest and ignores older ones. Lower
        it for long-running streams, provided no file arrives with an old modification time.
        """
        base_options = {**_READ_OPTIONS, **_SKIP_UNREADABLE, "maxFileAge": max_file_age}
        path = storage.require_existing_path(self.spark, self.path)
        options = file_stream_options(self.spark, base_options)
        files_df = self.spark.readStream.load(
            path, "binaryFile", _BINARY_FILE_SCHEMA, **options
        )
        return _as_chunk_files(files_df)

    def uris(self) -> DataFrame:
        """Return the ``uri`` of every file in Spark's file index, including empty files."""
        jvm = self.spark._jvm
        input_files = self._scan._jdf.inputFiles()
        paths = jvm.scala.Predef.copyArrayToImmutableIndexedSeq(input_files)
        uris = self.spark._jsc.parallelize(
            jvm.scala.jdk.javaapi.CollectionConverters.asJava(paths)
        )
        string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
        jdf = self.spark._jsparkSession.createDataset(uris.rdd(), string_encoder).toDF()
        return DataFrame(jdf, self.spark).toDF("uri")

    def _write_mounted(self, df: DataFrame) -> None:
        with storage.drafted(self.spark, self.path) as tmp_dir:
            write = partial(
                mounted_files.write_chunks, storage.get_local_path(self.spark, tmp_dir)
            )
            df.mapInArrow(write, "file_name STRING").write.save(
                format="noop", mode="append"
            )

    @cached_property
    def _scan(self) -> DataFrame:
        paths = [self.path] if storage.exists(self.spark, self.path) else []
        options = _READ_OPTIONS | (
            _SKIP_UNREADABLE if self.skip_unreadable else _FAIL_ON_UNREADABLE
        )
        with small_file_settings(self.spark):
            return self.spark.read.load(
                paths, "binaryFile", _BINARY_FILE_SCHEMA, **options
            )


def parse_file_uris(uris_df: DataFrame) -> DataFrame:
    """Parse each ``uri`` into ``folder_id``, ``file_name`` and ``path``."""
    decoded_uri = F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))
    paths_df = uris_df.select(
        F.replace(decoded_uri, F.lit(":///"), F.lit(":/")).alias("path")
    )
    return paths_df.select(*_folder_and_name(), "path")


def _as_chunk_files(files_df: DataFrame) -> DataFrame:
    modified_at = F.col("modificationTime").alias("modified_at")
    return files_df.select(*_folder_and_name(), modified_at, "content")


def _folder_and_name() -> tuple[Column, Column]:
    return (
        F.regexp_extract("path", _FOLDER_AND_NAME_PATTERN, 1).alias("folder_id"),
        F.regexp_replace("path", _FOLDER_AND_NAME_PATTERN, "$2$3").alias("file_name"),
    )
