"""Record-level jobs over the stock topic: timestamps, replays, validation, compaction, archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursa import schemas
from bursa.functions.columns import position_order
from bursa.operators.latest import latest_per_key
from bursa.functions.columns import iso_day_reason
from bursa.operators.quality import drop_replayed_copies
from bursa.operators.split_write import read_part, write_split
from bursa.session import new_job_folder
from bursa.sources.tables import table_path
from bursa.sources.topics import read_stock_topic
from bursa.streaming.runner import drain, write_append

TOPIC_COLUMNS = schemas.STOCK_TOPIC.fieldNames()


def record_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's broker timestamp (millisecond wall-clock, no zone) beside its position."""
    topic = read_stock_topic(spark, table_path(tables_dir, "stock_topic"), stream=False)
    return topic.select(schemas.PARTITION, schemas.OFFSET, "STOCKID", "EVENT_TIME")


def dedupe_replayed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per topic position; producer retries at their own positions stay."""
    topic = read_stock_topic(spark, table_path(tables_dir, "stock_topic"), stream=False)
    return drop_replayed_copies(topic).select(
        schemas.PARTITION, schemas.OFFSET, *[c for c in TOPIC_COLUMNS if c not in (schemas.PARTITION, schemas.OFFSET)]
    )


QUARANTINE_COLUMNS = [schemas.PARTITION, schemas.OFFSET, "STOCKID", "DATE", "reason"]


def quarantine_malformed_bars(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Records without a bar key or with a day not written YYYY-MM-DD, with the reason.

    Valid records are written on unchanged and quarantined ones to their own table, both
    from one scan of the topic; the quarantine table is returned.
    """
    work_dir = work_dir or new_job_folder(spark, "quarantine_malformed_bars")
    topic = read_stock_topic(spark, table_path(tables_dir, "stock_topic"), stream=False)
    tagged = topic.withColumn("reason", iso_day_reason("STOCKID", "DATE"))
    valid_path, quarantine_path = write_split(tagged, F.col("reason").isNotNull(), f"{work_dir}/checked")
    return read_part(spark, quarantine_path, tagged.schema).select(*QUARANTINE_COLUMNS)


def latest_bar_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic compacted to the latest version of every bar (greatest offset, then partition)."""
    topic = read_stock_topic(spark, table_path(tables_dir, "stock_topic"), stream=False)
    return latest_per_key(topic, "STOCKID", position_order(), TOPIC_COLUMNS)


def archive_topic(spark: SparkSession, topic_path: str, work_dir: str, max_files_per_trigger: int | None = None):
    """Start landing the topic into an exactly-once Parquet folder under ``work_dir``."""
    topic = read_stock_topic(spark, topic_path, stream=True, max_files_per_trigger=max_files_per_trigger)
    return write_append(topic, f"{work_dir}/checkpoint", path=f"{work_dir}/archive")


def archive_stock_topic(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Land the stock topic into a Parquet folder, every record once per delivery; read it back."""
    work_dir = work_dir or new_job_folder(spark, "archive_stock_topic")
    drain(archive_topic(spark, table_path(tables_dir, "stock_topic"), work_dir))
    return spark.read.parquet(f"{work_dir}/archive").select(*TOPIC_COLUMNS)


# Reference SQL (DuckDB, tables as views under their names) stating what the jobs return.
RECORD_EVENT_TIME_SQL = """
SELECT kafka_partition, kafka_offset, STOCKID, date_trunc('millisecond', EVENT_TIME) AS EVENT_TIME
FROM stock_topic
"""

DEDUPED_RECORDS_SQL = """
SELECT kafka_partition, kafka_offset, EVENT_TIME, STOCKID, TICKER, "DATE", "OPEN", HIGH, LOW, CLOSE, VOLUME
FROM stock_topic
QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset) = 1
"""

MALFORMED_BARS_SQL = """
SELECT kafka_partition, kafka_offset, STOCKID, "DATE",
       CASE WHEN STOCKID IS NULL THEN 'null_key' ELSE 'bad_date' END AS reason
FROM stock_topic
WHERE STOCKID IS NULL OR "DATE" IS NULL OR NOT regexp_full_match("DATE", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
"""

LATEST_BAR_VERSIONS_SQL = """
SELECT STOCKID, EVENT_TIME, TICKER, "DATE", "OPEN", HIGH, LOW, CLOSE, VOLUME, kafka_partition, kafka_offset
FROM stock_topic WHERE STOCKID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY STOCKID ORDER BY kafka_offset DESC, kafka_partition DESC) = 1
"""

ARCHIVED_TOPIC_SQL = """
SELECT date_trunc('millisecond', EVENT_TIME) AS EVENT_TIME, STOCKID, TICKER, "DATE", "OPEN", HIGH, LOW, CLOSE,
       VOLUME, kafka_partition, kafka_offset
FROM stock_topic
"""
