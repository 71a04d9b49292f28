"""Ingest: stream topic records into keyed tables, latest version per key, then read back.

The bar job follows the original ingest script: read the stock topic from its earliest
offset, keep records whose DATE contains a pattern, rename the columns to the collection's
lower-case names (STOCKID becomes ``_id``), reject null keys, and upsert into the keyed bar
collection so that a later record replaces the whole document. The collection is read back
only after the stream has drained.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursa import schemas
from bursa.operators.relational import align_to_target, filter_date_like, rename_to_collection
from bursa.session import new_job_folder
from bursa.sources.collections import read_keyed_collection
from bursa.sources.tables import table_path
from bursa.sources.topics import read_company_topic, read_stock_topic
from bursa.streaming.keyed_table import KeyedTable, hash_partition, key_month_partition
from bursa.streaming.runner import drain

BAR_ORDER = [schemas.OFFSET, schemas.PARTITION]


def bar_collection(spark: SparkSession, root: str) -> KeyedTable:
    """The keyed bar collection stored under ``root``, partitioned by the day in the key."""
    key = schemas.STOCK_DOCS_KEY
    return KeyedTable(spark, root, key, schemas.STOCK_DOCS.fieldNames(), BAR_ORDER, key_month_partition(key))


def read_bar_collection(spark: SparkSession, path: str) -> DataFrame:
    """The bars at ``path``, each in its latest version: a keyed collection or plain Parquet files."""
    table = bar_collection(spark, path)
    return read_keyed_collection(spark, path) if table.current_version() is None else table.read()


def collection_to_update(spark: SparkSession, path: str, work_dir: str) -> KeyedTable:
    """The keyed bar collection that an ingest job of ``path`` writes.

    A keyed collection is updated in place, and started where ``path`` holds nothing yet.
    Plain Parquet files are left as they are: they seed a keyed collection under ``work_dir``.
    """
    table = bar_collection(spark, path)
    if table.current_version() is None:
        try:
            snapshot = read_keyed_collection(spark, path)
            if not snapshot.isEmpty():
                return bar_collection(spark, f"{work_dir}/collection").create(snapshot)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        # An empty first version marks the folder as a keyed collection before any bar is written.
        table.create(schema=schemas.STOCK_DOCS)
        table.merge(table.read(with_order=True), 0, "create")
    return table.create(schema=schemas.STOCK_DOCS)


def bar_upserts(topic: DataFrame, date_text: str | None, order: Sequence[str] = BAR_ORDER) -> DataFrame:
    """Topic records turned into collection rows with their ``order`` columns, null keys rejected.

    Columns are renamed to lower case and then mapped onto the collection by position, as
    an ``INSERT INTO collection SELECT ...`` does, which is how ``stockid`` becomes ``_id``.
    """
    if date_text is not None:
        topic = filter_date_like(topic, date_text, column="DATE")
    rows = align_to_target(rename_to_collection(topic, keep=order), [*schemas.STOCK_DOCS.fieldNames(), *order])
    return rows.where(F.col("_id").isNotNull())


def upsert_topic_into_collection(
    spark: SparkSession,
    topic: DataFrame,
    collection: DataFrame,
    work_dir: str,
    date_text: str | None,
) -> KeyedTable:
    """Seed a keyed collection under ``work_dir``, drain ``topic`` into it, return the table.

    Restarting with the same ``work_dir`` resumes from the stream checkpoint; the seed is
    written once.
    """
    table = bar_collection(spark, f"{work_dir}/collection").create(collection)
    query = table.upsert_stream(bar_upserts(topic, date_text), checkpoint=f"{work_dir}/checkpoint")
    drain(query)
    return table


def ingest_bars(
    spark: SparkSession,
    topic_path: str,
    collection_path: str,
    work_dir: str,
    date_text: str | None,
    max_files_per_trigger: int | None = None,
) -> KeyedTable:
    """Stream the stock topic at ``topic_path`` into a copy of the collection at ``collection_path``."""
    topic = read_stock_topic(spark, topic_path, stream=True, max_files_per_trigger=max_files_per_trigger)
    collection = read_keyed_collection(spark, collection_path)
    return upsert_topic_into_collection(spark, topic, collection, work_dir, date_text)


def ingest_late_june_bars(spark: SparkSession, tables_dir: str, date_text: str = "2023-06-2", work_dir: str | None = None) -> DataFrame:
    """Upsert topic bars dated 20-29 June 2023 into the collection; read back ``_id, ticker, date, close``."""
    work_dir = work_dir or new_job_folder(spark, "ingest_late_june_bars")
    table = ingest_bars(spark, table_path(tables_dir, "stock_topic"), table_path(tables_dir, "stock_docs"), work_dir, date_text)
    return table.read().select("_id", "ticker", "date", "close")


def ingest_june_bars(spark: SparkSession, tables_dir: str, date_text: str = "2023-06", work_dir: str | None = None) -> DataFrame:
    """Upsert all June 2023 topic bars into the collection; read back all eight columns."""
    work_dir = work_dir or new_job_folder(spark, "ingest_june_bars")
    table = ingest_bars(spark, table_path(tables_dir, "stock_topic"), table_path(tables_dir, "stock_docs"), work_dir, date_text)
    return table.read()


def upsert_all_bars(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Merge the whole stock topic into the collection, whatever the DATE."""
    work_dir = work_dir or new_job_folder(spark, "upsert_all_bars")
    table = ingest_bars(spark, table_path(tables_dir, "stock_topic"), table_path(tables_dir, "stock_docs"), work_dir, None)
    return table.read()


COMPANY_COLUMNS = ["COMPANYID", "TICKER", "NAME", "LOGO", "EVENT_TIME"]


def latest_company_profiles(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Keep the latest profile of every company as a keyed table, upserted as the topic streams."""
    work_dir = work_dir or new_job_folder(spark, "latest_company_profiles")
    topic = read_company_topic(spark, table_path(tables_dir, "company_topic"), stream=True)
    # Profiles number in the thousands (one per listed company and version): a few hash
    # buckets of the key are plenty.
    table = KeyedTable(spark, f"{work_dir}/companies", "COMPANYID", COMPANY_COLUMNS, BAR_ORDER, hash_partition("COMPANYID", 8))
    empty = topic.select(*COMPANY_COLUMNS).schema
    table.create(schema=empty)
    rows = topic.select(*COMPANY_COLUMNS, *BAR_ORDER).where(F.col("COMPANYID").isNotNull())
    drain(table.upsert_stream(rows, checkpoint=f"{work_dir}/checkpoint"))
    return table.read()


# Reference SQL (DuckDB, tables as views under their names) stating what the jobs return.
LATE_JUNE_COLLECTION_SQL = """
WITH candidates AS (
  SELECT * FROM stock_topic WHERE "DATE" LIKE '%2023-06-2%' AND STOCKID IS NOT NULL
), winners AS (
  SELECT * FROM candidates
  QUALIFY row_number() OVER (PARTITION BY STOCKID ORDER BY kafka_offset DESC, kafka_partition DESC) = 1
)
SELECT STOCKID AS _id, TICKER AS ticker, "DATE" AS "date", CLOSE AS close FROM winners
UNION ALL
SELECT _id, ticker, "date", close FROM stock_docs d
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.STOCKID = d._id)
"""

JUNE_COLLECTION_SQL = """
WITH candidates AS (
  SELECT * FROM stock_topic WHERE "DATE" LIKE '%2023-06%' AND STOCKID IS NOT NULL
), winners AS (
  SELECT * FROM candidates
  QUALIFY row_number() OVER (PARTITION BY STOCKID ORDER BY kafka_offset DESC, kafka_partition DESC) = 1
)
SELECT STOCKID AS _id, TICKER AS ticker, "DATE" AS "date", "OPEN" AS "open", HIGH AS high, LOW AS low,
       CLOSE AS close, VOLUME AS volume
FROM winners
UNION ALL
SELECT _id, ticker, "date", "open", high, low, close, volume FROM stock_docs d
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.STOCKID = d._id)
"""

ALL_BARS_COLLECTION_SQL = """
WITH winners AS (
  SELECT * FROM stock_topic WHERE STOCKID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY STOCKID ORDER BY kafka_offset DESC, kafka_partition DESC) = 1
)
SELECT STOCKID AS _id, TICKER AS ticker, "DATE" AS "date", "OPEN" AS "open", HIGH AS high, LOW AS low,
       CLOSE AS close, VOLUME AS volume
FROM winners
UNION ALL
SELECT _id, ticker, "date", "open", high, low, close, volume FROM stock_docs d
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.STOCKID = d._id)
"""

LATEST_COMPANY_PROFILES_SQL = """
SELECT COMPANYID, TICKER, NAME, LOGO, date_trunc('millisecond', EVENT_TIME) AS EVENT_TIME
FROM company_topic WHERE COMPANYID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY COMPANYID ORDER BY kafka_offset DESC, kafka_partition DESC) = 1
"""
