"""Reads of the stock and company topics, bounded or as unbounded streams.

Offline, a topic is a folder of Parquet files holding decoded records plus their partition
and offset; streaming it replays the files from the earliest one, which is the file-source
equivalent of reading a topic from its earliest offset. A deployment reads the broker with
``fmt="kafka"`` and decodes the framed values (see :mod:`bursa.sources.framed_values`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bursa import schemas
from bursa.sources.tables import stream_location


def read_topic(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    stream: bool = True,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Read a topic table with its declared schema, as a stream (default) or a bounded table.

    ``EVENT_TIME`` is truncated to whole milliseconds, the precision the topic declares.
    """
    if stream:
        reader = spark.readStream.format(fmt).schema(schema).options(**options)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = reader.load(stream_location(path))
    else:
        df = spark.read.format(fmt).schema(schema).options(**options).load(path)
    df = df.select(*schema.fieldNames())
    if "EVENT_TIME" in schema.fieldNames():
        df = df.withColumn("EVENT_TIME", record_time(F.col("EVENT_TIME")))
    return df


def record_time(ts) -> "F.Column":
    """A record timestamp as millisecond wall-clock time without a zone.

    The microseconds past the last whole millisecond are subtracted from the zone-less
    value itself, so the result does not depend on the session time zone.
    """
    wall = ts.cast(T.TimestampNTZType())
    seconds = F.extract(F.lit("SECOND"), wall)
    sub_millis = F.pmod((seconds * 1_000_000).cast("bigint"), F.lit(1000))
    return F.timestamp_add("MICROSECOND", -sub_millis, wall)


def read_stock_topic(spark: SparkSession, path: str, stream: bool = True, **options) -> DataFrame:
    """The stock-bar topic: one row per published bar version."""
    return read_topic(spark, path, schemas.STOCK_TOPIC, stream=stream, **options)


def read_company_topic(spark: SparkSession, path: str, stream: bool = True, **options) -> DataFrame:
    """The company-profile topic: one row per published profile version."""
    return read_topic(spark, path, schemas.COMPANY_TOPIC, stream=stream, **options)


def kafka_options(bootstrap_servers: str, topic: str, starting_offsets: str = "earliest", group_prefix: str | None = None) -> dict:
    """Options for Spark's Kafka source, for deployments that read the broker directly."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    if group_prefix:
        opts["groupIdPrefix"] = group_prefix
    return opts
