"""Jobs over raw framed topic values: decode, quarantine, and the ingest, monitor and join
pipelines fed from raw values instead of decoded topic tables.

This is the deployed path: Spark's Kafka source delivers exactly these columns (``key,
value, topic, partition, offset, timestamp, timestampType``), so pointing the readers at a
broker instead of a folder of Parquet files changes nothing downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bursa import schemas
from bursa.functions.columns import epoch_micros
from bursa.operators.joins import COMPANY_JOIN_COLUMNS, STOCK_JOIN_COLUMNS, join_on_ticker
from bursa.operators.relational import filter_date_equals, filter_date_like
from bursa.operators.split_write import read_part, write_split
from bursa.plans.ingest import BAR_ORDER, bar_collection, bar_upserts
from bursa.session import new_job_folder
from bursa.sources.collections import read_collection, read_keyed_collection
from bursa.sources.framed_values import (
    COMPANY_TOPIC_NAME,
    STOCK_TOPIC_NAME,
    as_topic_records,
    decode_framed,
    decoded_rows,
    quarantined_rows,
)
from bursa.sources.tables import table_path
from bursa.sources.topics import read_stock_topic, read_topic
from bursa.streaming.keyed_table import KeyedTable, key_month_partition
from bursa.streaming.runner import drain, start_stateful, write_append, write_each_batch

STOCK_DECODED_COLUMNS = ["partition", "offset", "EVENT_TIME"] + schemas.STOCK_PAYLOAD.fieldNames()
COMPANY_DECODED_COLUMNS = ["partition", "offset", "EVENT_TIME"] + schemas.COMPANY_PAYLOAD.fieldNames()


def utc_wall_time(instant: Column) -> Column:
    """A broker's record time as a zone-less UTC timestamp, whatever the session's time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01").cast("timestamp_ntz"))


def read_raw_values(spark: SparkSession, path: str | None, stream: bool, fmt: str = "parquet", **options) -> DataFrame:
    """Raw topic records with the Kafka source's columns.

    Offline they come from a folder of Parquet files at ``path``. With ``fmt="kafka"`` they
    come from the broker (``path`` is ignored; pass ``kafka.bootstrap.servers``,
    ``subscribe`` and ``startingOffsets`` as options, see ``sources.topics.kafka_options``),
    and the broker's record time is turned into the same zone-less timestamp.
    """
    if fmt != "kafka":
        return read_topic(spark, path, schemas.RAW_VALUES, stream=stream, fmt=fmt, **options)
    reader = spark.readStream if stream else spark.read
    df = reader.format("kafka").options(**options).load()
    return df.select(
        *[utc_wall_time(F.col("timestamp")).alias("timestamp") if c == "timestamp" else F.col(c) for c in schemas.RAW_VALUES.fieldNames()]
    )


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """The schema registry table (schema id, subject, version, schema text)."""
    return read_collection(spark, path, schemas.SCHEMA_REGISTRY)


def _inputs(spark: SparkSession, tables_dir: str, stream: bool) -> tuple[DataFrame, DataFrame]:
    values = read_raw_values(spark, table_path(tables_dir, "stock_values"), stream=stream)
    registry = read_registry(spark, table_path(tables_dir, "schema_registry"))
    return values, registry


def _decode_to_tables(spark: SparkSession, tables_dir: str, topic: str, payload: T.StructType, work_dir: str) -> DataFrame:
    """Decode one topic's values once, writing decoded rows and the quarantine side by side."""
    values, registry = _inputs(spark, tables_dir, stream=False)
    decoded = decode_framed(values, registry, [topic], payload)
    good, _ = write_split(decoded, F.col("reason").isNotNull(), f"{work_dir}/values")
    return read_part(spark, good, decoded.schema)


def decode_stock_values(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Typed stock rows from the stock-bar topic's decodable values.

    Values that do not decode go to a quarantine table (``<work_dir>/values/_rejected=true``)
    written by the same decoding pass, instead of failing the job.
    """
    work_dir = work_dir or new_job_folder(spark, "decode_stock_values")
    decoded = _decode_to_tables(spark, tables_dir, STOCK_TOPIC_NAME, schemas.STOCK_PAYLOAD, work_dir)
    return decoded_rows(decoded).select(*STOCK_DECODED_COLUMNS)


def decode_company_values(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Typed company rows from the company-profile topic's decodable values, bad ones quarantined."""
    work_dir = work_dir or new_job_folder(spark, "decode_company_values")
    decoded = _decode_to_tables(spark, tables_dir, COMPANY_TOPIC_NAME, schemas.COMPANY_PAYLOAD, work_dir)
    return decoded_rows(decoded).select(*COMPANY_DECODED_COLUMNS)


def quarantine_bad_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-null value of either topic that does not decode, with the first reason."""
    values, registry = _inputs(spark, tables_dir, stream=False)
    decoded = decode_framed(values, registry, [STOCK_TOPIC_NAME, COMPANY_TOPIC_NAME], T.StructType([]))
    return quarantined_rows(decoded)


def _decode_batch(values: DataFrame, registry_path: str) -> DataFrame:
    """Decode a micro-batch of stock values with the registry as it is now."""
    registry = read_registry(values.sparkSession, registry_path)
    return decode_framed(values, registry, [STOCK_TOPIC_NAME], schemas.STOCK_PAYLOAD)


def _split_batch(decoded: DataFrame, quarantine_root: str, batch_id: int) -> DataFrame:
    """Write a micro-batch's bad values to its own quarantine folder; return its good rows.

    The folder is named by batch id and overwritten, so a replayed batch leaves it as it was.
    """
    quarantined_rows(decoded).write.mode("overwrite").parquet(f"{quarantine_root}/batch={batch_id}")
    return as_topic_records(decoded_rows(decoded), schemas.STOCK_PAYLOAD)


def upsert_raw_bars(
    values: DataFrame,
    registry_path: str,
    table: KeyedTable,
    work_dir: str,
    date_text: str | None,
    available_now: bool = True,
    **order: Column,
) -> None:
    """Drain a stream of raw stock values into ``table``; bad values go to ``<work_dir>/quarantine``.

    With ``available_now=False`` it goes on with new values until it is stopped.
    ``order`` computes the table's ordering columns that the records lack.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = _decode_batch(batch, registry_path).persist()
        try:
            good = _split_batch(batch, f"{work_dir}/quarantine", batch_id)
            bars = bar_upserts(good.withColumns(order), date_text, table.order_columns)
            table.merge(bars, batch_id, f"{work_dir}/checkpoint")
        finally:
            batch.unpersist()

    drain(write_each_batch(values, f"{work_dir}/checkpoint", apply, available_now))


def ingest_from_raw_values(
    spark: SparkSession,
    tables_dir: str,
    date_text: str = "2023-06-2",
    work_dir: str | None = None,
) -> DataFrame:
    """Decode raw stock values as they stream, upsert bars matching ``date_text``, read back."""
    work_dir = work_dir or new_job_folder(spark, "ingest_from_raw_values")
    values, _ = _inputs(spark, tables_dir, stream=True)
    collection = read_keyed_collection(spark, table_path(tables_dir, "stock_docs"))
    table = bar_collection(spark, f"{work_dir}/collection").create(collection)
    upsert_raw_bars(values, table_path(tables_dir, "schema_registry"), table, work_dir, date_text)
    return table.read().select("_id", "ticker", "date", "close")


SOURCE_RANK = "source_rank"


def ingest_two_topics_one_collection(
    spark: SparkSession, tables_dir: str, date_text: str = "2023-06", work_dir: str | None = None
) -> DataFrame:
    """Two ingest jobs, the decoded topic's and the raw values', keep one bar collection.

    Offsets of two topics can't be compared, so the table orders records by the rank of their source first: a bar
    of the raw values replaces one of the decoded topic, whichever job runs or resumes last. Each job has its own
    checkpoint under ``work_dir``.
    """
    work_dir = work_dir or new_job_folder(spark, "ingest_two_topics_one_collection")
    collection = read_keyed_collection(spark, table_path(tables_dir, "stock_docs"))
    key = schemas.STOCK_DOCS_KEY
    order = [SOURCE_RANK, *BAR_ORDER]
    table = KeyedTable(spark, f"{work_dir}/collection", key, schemas.STOCK_DOCS.fieldNames(), order, key_month_partition(key)).create(collection)

    topic = read_stock_topic(spark, table_path(tables_dir, "stock_topic"), stream=True)
    bars = bar_upserts(topic, date_text).withColumn(SOURCE_RANK, F.lit(1).cast("long"))
    drain(table.upsert_stream(bars, checkpoint=f"{work_dir}/decoded/checkpoint"))

    values, _ = _inputs(spark, tables_dir, stream=True)
    upsert_raw_bars(values, table_path(tables_dir, "schema_registry"), table, f"{work_dir}/raw", date_text, **{SOURCE_RANK: F.lit(2).cast("long")})
    return table.read()


PUBLISHED = "published"


def ingest_two_topics_at_once(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The ingest jobs of the decoded topic and of the raw values, running at the same time on one bar collection.

    The record that was published last wins its bar, whichever job it comes from. Each job has its own checkpoint
    under ``work_dir`` and goes on from there when started again.
    """
    work_dir = work_dir or new_job_folder(spark, "ingest_two_topics_at_once")
    collection = read_keyed_collection(spark, table_path(tables_dir, "stock_docs"))
    key, order = schemas.STOCK_DOCS_KEY, [PUBLISHED, SOURCE_RANK, *BAR_ORDER]
    open_table = lambda: KeyedTable(
        spark, f"{work_dir}/collection", key, schemas.STOCK_DOCS.fieldNames(), order, key_month_partition(key)
    ).create(collection)
    ranked = lambda rank: {PUBLISHED: epoch_micros(F.col("EVENT_TIME")), SOURCE_RANK: F.lit(rank).cast("long")}

    topic = read_stock_topic(spark, table_path(tables_dir, "stock_topic"), stream=True).withColumns(ranked(1))
    decoded = open_table().upsert_stream(bar_upserts(topic, None, order), checkpoint=f"{work_dir}/decoded/checkpoint")
    try:
        values, _ = _inputs(spark, tables_dir, stream=True)
        upsert_raw_bars(values, table_path(tables_dir, "schema_registry"), open_table(), f"{work_dir}/raw", None, **ranked(2))
        drain(decoded)
    finally:
        decoded.stop()
    return open_table().read()


MONITOR_COLUMNS = ["STOCKID", "DATE", "TICKER", "CLOSE"]


def monitor_from_raw_values(
    spark: SparkSession,
    tables_dir: str,
    date_text: str = "2024-01",
    work_dir: str | None = None,
) -> DataFrame:
    """Decode raw stock values as they stream; emit closes of records dated in January 2024."""
    work_dir = work_dir or new_job_folder(spark, "monitor_from_raw_values")
    values, _ = _inputs(spark, tables_dir, stream=True)
    registry_path = table_path(tables_dir, "schema_registry")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = _decode_batch(batch, registry_path).persist()
        try:
            good = _split_batch(batch, f"{work_dir}/quarantine", batch_id)
            closes = filter_date_like(good, date_text, column="DATE").select(*MONITOR_COLUMNS)
            closes.write.mode("overwrite").parquet(f"{work_dir}/closes/batch={batch_id}")
        finally:
            batch.unpersist()

    drain(write_each_batch(values, f"{work_dir}/checkpoint", apply))
    return spark.read.parquet(f"{work_dir}/closes").select(*MONITOR_COLUMNS)


def join_raw_bars_companies_on_day(
    spark: SparkSession,
    tables_dir: str,
    day: str = "2024-01-11",
    salt_buckets: int = 16,
    work_dir: str | None = None,
) -> DataFrame:
    """Decode both raw topics as streams and join stock records of ``day`` to company records.

    A second stream over the same values lands the values that do not decode in a
    quarantine folder (exactly-once file sink).
    """
    work_dir = work_dir or new_job_folder(spark, "join_raw_bars_companies_on_day")
    values, registry = _inputs(spark, tables_dir, stream=True)
    stock = as_topic_records(
        decoded_rows(decode_framed(values, registry, [STOCK_TOPIC_NAME], schemas.STOCK_PAYLOAD)), schemas.STOCK_PAYLOAD
    )
    company = as_topic_records(
        decoded_rows(decode_framed(values, registry, [COMPANY_TOPIC_NAME], schemas.COMPANY_PAYLOAD)),
        schemas.COMPANY_PAYLOAD,
    )
    joined = join_on_ticker(filter_date_equals(stock, day, column="DATE"), company, salt_buckets=salt_buckets)
    pairs = start_stateful(spark, lambda: write_append(joined, f"{work_dir}/checkpoint", path=f"{work_dir}/pairs"))
    running = [pairs]
    try:
        bad = quarantined_rows(
            decode_framed(values, registry, [STOCK_TOPIC_NAME, COMPANY_TOPIC_NAME], T.StructType([]))
        )
        running.append(write_append(bad, f"{work_dir}/quarantine_checkpoint", path=f"{work_dir}/quarantine"))
        for query in running:
            drain(query)
    finally:
        for query in running:
            query.stop()
    return spark.read.parquet(f"{work_dir}/pairs").select(*STOCK_JOIN_COLUMNS, *COMPANY_JOIN_COLUMNS)
