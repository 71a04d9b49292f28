"""Monitor: stream the closing prices of bars whose trading-day text matches a pattern.

Every record counts (bar versions, producer retries and replays each give a row), so the
output is a multiset. The stream is stateless (filter and projection only): no shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursa import schemas
from bursa.operators.relational import filter_date_like
from bursa.session import new_job_folder
from bursa.sources.tables import table_path
from bursa.sources.topics import read_stock_topic
from bursa.streaming.keyed_table import KeyedTable, key_month_partition
from bursa.streaming.runner import drain, write_append

MONITOR_COLUMNS = ["STOCKID", "DATE", "TICKER", "CLOSE"]


# The monitor's query, over the topic named as a view; ``:text`` is the date text sought.
CLOSES_QUERY = "SELECT STOCKID, `DATE`, TICKER, CLOSE FROM {view} WHERE contains(`DATE`, :text)"


def closes_matching(topic: DataFrame, date_text: str) -> DataFrame:
    """``STOCKID, DATE, TICKER, CLOSE`` of records whose DATE contains ``date_text``.

    Written as SQL over a view of the topic, which is only needed until the query is resolved. The filter
    still reaches the Parquet scan. Works on streams and tables alike.
    """
    view = f"stock_topic_{uuid.uuid4().hex[:12]}"
    topic.createOrReplaceTempView(view)
    try:
        return topic.sparkSession.sql(CLOSES_QUERY.format(view=view), args={"text": date_text})
    finally:
        topic.sparkSession.catalog.dropTempView(view)


def monitor_closes(
    spark: SparkSession,
    topic_path: str,
    date_text: str,
    work_dir: str,
    fmt: str = "parquet",
    available_now: bool = True,
):
    """Start the monitor stream into an append sink under ``work_dir`` (``fmt="console"`` prints)."""
    topic = read_stock_topic(spark, topic_path, stream=True)
    path = f"{work_dir}/closes" if fmt == "parquet" else None
    return write_append(closes_matching(topic, date_text), f"{work_dir}/checkpoint", path=path, fmt=fmt, available_now=available_now)


def monitor_january_closes(spark: SparkSession, tables_dir: str, date_text: str = "2024-01", work_dir: str | None = None) -> DataFrame:
    """Closing price of every stock-topic record whose day text contains ``2024-01``."""
    work_dir = work_dir or new_job_folder(spark, "monitor_january_closes")
    drain(monitor_closes(spark, table_path(tables_dir, "stock_topic"), date_text, work_dir))
    return spark.read.parquet(f"{work_dir}/closes").select(*MONITOR_COLUMNS)


def latest_january_closes(spark: SparkSession, tables_dir: str, date_text: str = "2024-01", work_dir: str | None = None) -> DataFrame:
    """Latest closing price of each January 2024 bar, kept current in a keyed table."""
    work_dir = work_dir or new_job_folder(spark, "latest_january_closes")
    topic = read_stock_topic(spark, table_path(tables_dir, "stock_topic"), stream=True)
    order = [schemas.OFFSET, schemas.PARTITION]
    rows = filter_date_like(topic, date_text, column="DATE").select(*MONITOR_COLUMNS, *order).where(F.col("STOCKID").isNotNull())
    table = KeyedTable(spark, f"{work_dir}/closes", "STOCKID", MONITOR_COLUMNS, order, key_month_partition("STOCKID"))
    table.create(schema=topic.select(*MONITOR_COLUMNS).schema)
    drain(table.upsert_stream(rows, checkpoint=f"{work_dir}/checkpoint"))
    return table.read()


# Reference SQL (DuckDB, tables as views under their names) stating what the jobs return.
JANUARY_CLOSES_SQL = """
SELECT STOCKID, "DATE", TICKER, CLOSE FROM stock_topic WHERE "DATE" LIKE '%2024-01%'
"""

LATEST_JANUARY_CLOSES_SQL = """
SELECT STOCKID, "DATE", TICKER, CLOSE FROM stock_topic
WHERE "DATE" LIKE '%2024-01%' AND STOCKID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY STOCKID ORDER BY kafka_offset DESC, kafka_partition DESC) = 1
"""
