"""Tests for Kafka options and record conversion that run without a broker."""

from datetime import datetime

import pytest

from tests.support import assert_rows_equal
from tunemill.schemas import MESSAGE_SCHEMA
from tunemill.sources.feed import Feed, from_kafka_records, kafka_sink_options


def test_parses_kafka_url_into_source_options():
    # The hostnames are placeholders.
    feed = Feed(
        "kafka://one.invalid:9092,two.invalid:9092/plays", "latest", batch_limit=500
    )
    assert feed.kafka_options() == {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "subscribe": "plays",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }
    assert Feed("/data/feed").kafka_options() is None


def test_parses_kafka_url_into_sink_options():
    # The hostname is a placeholder.
    assert kafka_sink_options("kafka://one.invalid:9092/plays") == {
        "kafka.bootstrap.servers": "one.invalid:9092",
        "topic": "plays",
        "kafka.compression.type": "gzip",
    }
    assert kafka_sink_options("/data/topic") is None


def test_converts_kafka_records_to_message_schema(spark):
    records_df = spark.sql(
        "SELECT 3 AS partition, 9L AS offset, timestamp_seconds(60) AS timestamp, x'7B7D' AS value"
    )
    messages_df = from_kafka_records(records_df)
    assert dict(messages_df.dtypes) == MESSAGE_SCHEMA
    assert_rows_equal(messages_df, [(3, 9, datetime(1970, 1, 1, 0, 1), b"{}")])


@pytest.mark.parametrize("options", [{"start": "now"}, {"disorder_seconds": 0}])
def test_rejects_invalid_feed_options(options):
    with pytest.raises(ValueError):
        Feed("/data/feed", **options)
