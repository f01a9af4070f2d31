"""The four input tables in a data directory. Each ``<name>.parquet`` is a file or a directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobtide import schemas
from jobtide.operators.frames import repartition_small_input
from jobtide.session import file_stream_options
from jobtide.sources import storage


@dataclass(frozen=True)
class InputTable:
    """A Parquet table with an explicit schema, which avoids a schema inference job."""

    name: str
    schema: StructType
    needs_parsing: bool

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def size_in_bytes(self, spark: SparkSession, data_dir: str) -> int:
        """Return the total size of the table's current files."""
        return storage.size_in_bytes(spark, self.path(data_dir))

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the whole table."""
        df = spark.read.schema(self.schema).parquet(self.path(data_dir))
        return repartition_small_input(df) if self.needs_parsing else df

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Stream existing and new files, oldest first, in micro-batches of bounded size."""
        path = self.path(data_dir)
        reader = spark.readStream.schema(self.schema).options(
            **file_stream_options(spark, {})
        )
        # Partition discovery fails on a single file; recursive lookup disables it.
        return reader.parquet(path, recursiveFileLookup=storage.is_file(spark, path))


PAGES = InputTable("listing_pages", schemas.PAGE_SCHEMA, needs_parsing=True)
CHUNK_FILES = InputTable("chunk_files", schemas.CHUNK_FILE_SCHEMA, needs_parsing=True)
MESSAGES = InputTable("raw_messages", schemas.MESSAGE_SCHEMA, needs_parsing=True)
POSTINGS = InputTable(
    "parsed_postings", schemas.LOGGED_POSTING_SCHEMA, needs_parsing=False
)
