"""Message sources and sinks: `kafka://servers/topic`, or a folder used in place of a topic."""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Literal
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.streaming import DataStreamReader

from tunemill.functions.times import from_instant
from tunemill.schemas import DELIVERED_LINE_SCHEMA, MESSAGE_SCHEMA, to_ddl

# By default a file stream silently skips files more than a week older than the newest one.
MAX_FILE_AGE = "36500d"


def parse_kafka_location(location: str) -> tuple[str, str] | None:
    """Return the bootstrap servers and topic of a `kafka://` location, or None for a folder."""
    parts = urlsplit(location)
    return (parts.netloc, parts.path.strip("/")) if parts.scheme == "kafka" else None


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message schema."""
    return records.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        from_instant(col("timestamp")).alias("received_at"),
        col("value").alias("payload"),
    )


def _file_reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    reader = spark.readStream.options(maxFileAge=MAX_FILE_AGE, recursiveFileLookup=True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_parquet_files(
    spark: SparkSession,
    folder: str,
    schema: Mapping[str, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a folder."""
    return _file_reader(spark, files_per_batch).schema(to_ddl(schema)).parquet(folder)


def stream_text_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from a folder's text files as `(uploaded_at, line_text)`."""
    uploaded_at = from_instant(col("_metadata.file_modification_time"))
    lines = _file_reader(spark, files_per_batch).text(folder)
    return lines.select(
        uploaded_at.alias("uploaded_at"), col("value").alias("line_text")
    )


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Convert a text stream to `DELIVERED_LINE_SCHEMA`; delivery time is file modification time.

    Line numbers start at 1 and increase within a file, with a gap at each input split boundary.
    Spark's built-in row numbering is not available in streaming queries.
    """

    def assign_line_numbers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lines_read = Counter()
        for batch in batches:
            for split_key, group in batch.groupby(["file_id", "line_no"]):
                first_line_no = split_key[1] + lines_read[split_key]
                lines_read[split_key] += len(group)
                yield group.assign(
                    line_no=range(first_line_no, first_line_no + len(group))
                )

    lines_by_split = lines.select(
        xxhash64("_metadata.file_path"),
        2 * col("_metadata.file_block_start") + 1,
        from_instant(col("_metadata.file_modification_time")),
        col("value").cast("binary"),
    ).toDF(*DELIVERED_LINE_SCHEMA)
    numbered_lines = lines_by_split.mapInPandas(
        assign_line_numbers, to_ddl(DELIVERED_LINE_SCHEMA | {"line_text": "binary"})
    )
    return numbered_lines.withColumn("line_text", col("line_text").cast("string"))


def stream_delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from a folder's text files as `(file_id, line_no, delivered_at, line_text)`."""
    return _with_line_numbers(_file_reader(spark, None).text(folder))


@dataclass(frozen=True)
class Feed:
    """A source of play messages: a Kafka topic, or a folder of Parquet or `json_lines` files.

    `start` is the starting position for a job without a checkpoint. `batch_limit` caps the size of
    a micro-batch, in messages for Kafka and in files for a folder. Windowed and order-dependent
    jobs exclude late messages, which arrive more than `disorder_seconds` behind a newer one.
    For JSON Lines, each file acts as a partition and its line numbers as offsets.
    """

    location: str
    start: Literal["earliest", "latest"] = "earliest"
    batch_limit: int | None = None
    disorder_seconds: int = 60
    json_lines: bool = False

    def __post_init__(self):
        if self.start not in ("earliest", "latest"):
            raise ValueError(f"start must be earliest or latest, not {self.start!r}")
        if self.disorder_seconds < 1:
            raise ValueError(
                "disorder_seconds must be at least 1, since arrival times can tie"
            )

    def kafka_options(self) -> dict[str, str] | None:
        """Return the options for Spark's Kafka source, or None for a folder."""
        kafka_location = parse_kafka_location(self.location)
        if kafka_location is None:
            return None
        servers, topic = kafka_location
        options = {"kafka.bootstrap.servers": servers, "subscribe": topic}
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.batch_limit)} if self.batch_limit else {}
        )
        return {**options, "startingOffsets": self.start, **rate_limit}

    def read(self, spark: SparkSession) -> DataFrame:
        """Return a stream of `(partition_id, msg_offset, received_at, payload)`."""
        if options := self.kafka_options():
            return from_kafka_records(
                spark.readStream.format("kafka").options(**options).load()
            )
        return self._as_messages(self._read_files(spark, self.batch_limit))

    def _read_files(
        self, spark: SparkSession, files_per_batch: int | None
    ) -> DataFrame:
        if self.json_lines:
            return _file_reader(spark, files_per_batch).text(self.location)
        return stream_parquet_files(
            spark, self.location, MESSAGE_SCHEMA, files_per_batch
        )

    def _as_messages(self, df: DataFrame) -> DataFrame:
        if not self.json_lines:
            return df
        return (
            _with_line_numbers(df)
            .toDF(*MESSAGE_SCHEMA)
            .withColumn("payload", col("payload").cast("binary"))
        )

    def backlog_to_skip(self, spark: SparkSession) -> DataFrame | None:
        """Return a stream that marks existing files as processed on a first run, or None if unneeded.

        Kafka can start from the latest offset natively. A file stream cannot, but an always-false
        filter on file metadata lets it skip the existing files without opening them.
        """
        if self.start == "earliest" or parse_kafka_location(self.location):
            return None
        backlog = self._read_files(spark, files_per_batch=None)
        return self._as_messages(backlog.where(col("_metadata.file_size") < 0))


def kafka_sink_options(destination: str) -> dict[str, str] | None:
    """Return the options for Spark's Kafka sink, or None for a folder."""
    kafka_location = parse_kafka_location(destination)
    if kafka_location is None:
        return None
    servers, topic = kafka_location
    return {
        "kafka.bootstrap.servers": servers,
        "topic": topic,
        "kafka.compression.type": "gzip",
    }


def publish(df: DataFrame, destination: str) -> None:
    """Write each row's `value` as one message to a topic or folder, using gzip compression."""
    if options := kafka_sink_options(destination):
        df.write.format("kafka").options(**options).save()
    else:
        df.write.mode("append").text(destination, compression="gzip")
