"""Message topics backed by Kafka or by a directory of Parquet files.

Both backends return messages that conform to ``schemas.MESSAGE_SCHEMA``. Publishers must provide
``msg_value``; the other columns are optional.
"""

import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.schemas import MESSAGE_SCHEMA
from jobtide.session import file_stream_options
from jobtide.sources import storage

StartingOffsets = Literal["earliest", "latest"]

_HEADER_TYPE = "struct<key:string,value:binary>"


class Topic(Protocol):
    """The interface that jobs use to read and publish messages."""

    def create(self, spark: SparkSession) -> None:
        """Create the topic so it can be read while empty. Reading a missing topic raises."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages from the beginning without affecting any consumer's checkpoint."""

    def stream(
        self,
        spark: SparkSession,
        checkpoint_dir: str,
        start: StartingOffsets = "earliest",
    ) -> DataFrame:
        """Stream the messages. ``start`` applies only the first time ``checkpoint_dir`` is used."""

    def publish(self, messages: DataFrame, batch_name: str | None = None) -> None:
        """Publish messages, blocking until all of them are stored."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Publishing is idempotent per batch name.

    There is no broker to assign offsets, so ``msg_offset`` is null unless the publisher sets it.
    ``options`` are passed to Spark's file stream source, for example ``maxBytesPerTrigger``.
    Increase ``maxFileAge`` if incoming files can be over a week older than the newest file.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def create(self, spark: SparkSession) -> None:
        storage.make_folder(spark, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return storage.read_batches(
            spark, storage.require_existing_path(spark, self.path), MESSAGE_SCHEMA
        )

    def stream(
        self,
        spark: SparkSession,
        checkpoint_dir: str,
        start: StartingOffsets = "earliest",
    ) -> DataFrame:
        path = storage.require_existing_path(spark, self.path)
        reader = spark.readStream.options(**file_stream_options(spark, self.options))
        messages = reader.schema(MESSAGE_SCHEMA).parquet(path, recursiveFileLookup=True)
        start_ms = {"earliest": 0, "latest": time.time_ns() // 1_000_000}[start]
        start_ms = int(
            storage.remember(spark, f"{checkpoint_dir}/first-position", str(start_ms))
        )
        if not start_ms:
            return messages
        return messages.filter(
            F.unix_millis(F.col("_metadata.file_modification_time")) >= start_ms
        )

    def publish(self, messages: DataFrame, batch_name: str | None = None) -> None:
        dir_name = f"batch-{batch_name or storage.unique_name()}"
        storage.write_once(_conform_to_message_schema(messages), self.path, dir_name)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's Kafka connector must be on the classpath.

    Delivery is at least once, and ``msg_offset`` is per partition. ``options`` are passed to the
    connector, for example security settings or ``maxOffsetsPerTrigger``.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def create(self, spark: SparkSession) -> None:
        """Do nothing: Kafka topics are created by the brokers or their administrators."""

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.read.load(format="kafka", **self.read_options("earliest"))
        )

    def stream(
        self,
        spark: SparkSession,
        checkpoint_dir: str,
        start: StartingOffsets = "earliest",
    ) -> DataFrame:
        return from_kafka(
            spark.readStream.load(format="kafka", **self.read_options(start))
        )

    def publish(self, messages: DataFrame, batch_name: str | None = None) -> None:
        to_kafka(messages).write.save(
            format="kafka", mode="append", **self.write_options()
        )

    def read_options(self, start: StartingOffsets) -> dict[str, str]:
        """Return the connector options for subscribing to the topic."""
        return self._connected(
            subscribe=self.name, startingOffsets=start, includeHeaders="true"
        )

    def write_options(self) -> dict[str, str]:
        """Return the connector options for publishing to the topic."""
        return self._connected(topic=self.name, **{"kafka.acks": "all"})

    def _connected(self, **options: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **options, **self.options}


def open_topic(address: str) -> Topic:
    """Open a topic at ``kafka://host:port/name`` or a directory. ``?option=value`` adds options."""
    location, _, query = address.partition("?")
    url = urlsplit(location)
    options = dict(parse_qsl(query))
    if url.scheme == "kafka":
        return KafkaTopic(url.netloc, url.path.lstrip("/"), options)
    return FolderTopic(location, options)


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, keeping the first value of any duplicate header key."""
    header_keys = F.col("headers.key")
    unique_headers = F.filter(
        "headers",
        lambda header, i: F.array_position(header_keys, header["key"]) == i + 1,
    )
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("sent_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.map_from_entries(unique_headers).cast("map<string,string>").alias("headers"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to records for the Kafka connector.

    The broker assigns new offsets, so any ``msg_offset`` is kept in the ``source_offset`` header.
    """
    offset_header = F.struct(
        F.lit("source_offset"), F.col("msg_offset").cast("string")
    ).cast(_HEADER_TYPE)
    input_headers = F.coalesce(
        F.map_entries("headers").cast(f"array<{_HEADER_TYPE}>"), F.array()
    )
    headers = F.when(F.col("msg_offset").isNull(), input_headers).otherwise(
        F.array_prepend(input_headers, offset_header)
    )
    return _conform_to_message_schema(messages).select(
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        headers.alias("headers"),
    )


def _conform_to_message_schema(messages: DataFrame) -> DataFrame:
    columns = {"sent_at": F.current_timestamp(), "msg_value": F.col("msg_value")}
    columns.update({name: F.col(name) for name in messages.columns})
    return messages.select(
        *[
            columns.get(c.name, F.lit(None)).cast(c.dataType).alias(c.name)
            for c in MESSAGE_SCHEMA
        ]
    )
