"""Explore: preview a collection, and join bars to company profiles.

The joins read both topics as unbounded streams from their earliest offsets. An inner
stream-stream join without a watermark keeps both sides' state for the whole run, which is
what an unbounded join needs; state lives in the RocksDB store (see ``bursa.session``) and
the hot ticker is spread over several tasks by salting (``join_on_ticker``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursa import schemas
from bursa.functions.columns import latest_of
from bursa.operators.joins import COMPANY_JOIN_COLUMNS, STOCK_JOIN_COLUMNS, join_on_ticker, join_with_small_side
from bursa.operators.relational import filter_date_equals, limit_rows, preview_rows
from bursa.session import new_job_folder
from bursa.sources.collections import read_preview_collection
from bursa.sources.tables import table_path
from bursa.sources.topics import read_company_topic, read_stock_topic
from bursa.streaming.runner import drain, start_stateful, write_append

JOIN_COLUMNS = STOCK_JOIN_COLUMNS + COMPANY_JOIN_COLUMNS


def preview_collection(spark: SparkSession, collection_path: str, first: int = 10, second: int = 5):
    """A pandas sample of at most ``second`` rows of the preview collection."""
    return preview_rows(read_preview_collection(spark, collection_path), first, second)


def preview_bar_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The preview sample as a DataFrame: limit 10, then 5, in no defined order. Null prices stay null."""
    rows = read_preview_collection(spark, table_path(tables_dir, "stock_preview"))
    return limit_rows(limit_rows(rows, 10), 5)


def _salts_of_run(spark: SparkSession, work_dir: str, wanted: int) -> int:
    """The number of salts that the join under ``work_dir`` started with, or ``wanted`` for a new one.

    Company records are kept in the join's state once for each salt, so a restart must use the same number.
    """
    path = f"{work_dir}/salt_buckets"
    try:
        return spark.read.schema("buckets int").parquet(path).first()[0]
    except AnalysisException:
        spark.createDataFrame([(wanted,)], "buckets int").write.parquet(path)
        return wanted


def join_topics(
    spark: SparkSession,
    stock_path: str,
    company_path: str,
    work_dir: str,
    day: str | None,
    salt_buckets: int = 16,
    max_files_per_trigger: int | None = None,
    company_snapshot: bool = False,
    state_partitions: int | None = None,
    available_now: bool = True,
):
    """Start the stock-company join into a Parquet sink under ``work_dir``.

    By default both topics stream and the join keeps both sides' state for the whole run.
    With ``company_snapshot=True`` the company topic is read once as a static table
    (stream-static join): no stock state is kept, which suits very long runs, but company
    records published after the snapshot do not join. With ``available_now=False`` the join
    keeps running and takes new records as they come.
    """
    salt_buckets = _salts_of_run(spark, work_dir, salt_buckets)
    stock = read_stock_topic(spark, stock_path, stream=True, max_files_per_trigger=max_files_per_trigger)
    company = read_company_topic(
        spark, company_path, stream=not company_snapshot, max_files_per_trigger=None if company_snapshot else max_files_per_trigger
    )
    if day is not None:
        stock = filter_date_equals(stock, day, column="DATE")
    joined = join_on_ticker(stock, company, salt_buckets=salt_buckets)
    return start_stateful(
        spark,
        lambda: write_append(joined, f"{work_dir}/checkpoint", path=f"{work_dir}/pairs", available_now=available_now),
        state_partitions,
    )


def join_bars_companies_on_day(spark: SparkSession, tables_dir: str, day: str = "2024-01-11", work_dir: str | None = None) -> DataFrame:
    """Stock records of one day paired with every company record of the same ticker."""
    work_dir = work_dir or new_job_folder(spark, "join_bars_companies_on_day")
    drain(join_topics(spark, table_path(tables_dir, "stock_topic"), table_path(tables_dir, "company_topic"), work_dir, day))
    return spark.read.parquet(f"{work_dir}/pairs").select(*JOIN_COLUMNS)


def join_all_bars_companies(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every stock record paired with every company record of the same ticker, no day filter."""
    work_dir = work_dir or new_job_folder(spark, "join_all_bars_companies")
    drain(join_topics(spark, table_path(tables_dir, "stock_topic"), table_path(tables_dir, "company_topic"), work_dir, None))
    return spark.read.parquet(f"{work_dir}/pairs").select(*JOIN_COLUMNS)


PROFILE_COLUMNS = ["COMPANYID", "NAME", "LOGO"]
ENRICHED_COLUMNS = ["STOCKID", "TICKER", "DATE", "CLOSE", schemas.PARTITION, schemas.OFFSET] + PROFILE_COLUMNS


def latest_profile_per_ticker(company: DataFrame) -> DataFrame:
    """One profile per ticker: the record with the greatest EVENT_TIME, offset, partition."""
    order = [F.col("EVENT_TIME"), F.col(schemas.OFFSET), F.col(schemas.PARTITION)]
    latest = (
        company.where(F.col("TICKER").isNotNull())
        .groupBy("TICKER")
        .agg(latest_of(order, PROFILE_COLUMNS).alias("_p"))
    )
    return latest.select("TICKER", *[F.col(f"_p.{c}").alias(c) for c in PROFILE_COLUMNS])


def enrich_bars_with_latest_company(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_broadcast_bytes: int = 64 * 1024 * 1024
) -> DataFrame:
    """Attach the latest company profile of its ticker to every streamed stock record.

    The profile table is a static snapshot with one row per ticker. It is computed once,
    persisted, and broadcast to the stream only when its measured size (logos can be long
    data URIs) is under ``max_broadcast_bytes``; otherwise every micro-batch joins it by shuffle.
    """
    work_dir = work_dir or new_job_folder(spark, "enrich_bars_with_latest_company")
    company = read_company_topic(spark, table_path(tables_dir, "company_topic"), stream=False)
    profiles = latest_profile_per_ticker(company).persist()
    stock = read_stock_topic(spark, table_path(tables_dir, "stock_topic"), stream=True)
    bars = stock.select("STOCKID", "TICKER", "DATE", "CLOSE", schemas.PARTITION, schemas.OFFSET)
    enriched = join_with_small_side(bars, profiles, "TICKER", "inner", max_broadcast_bytes).select(*ENRICHED_COLUMNS)
    try:
        drain(write_append(enriched, f"{work_dir}/checkpoint", path=f"{work_dir}/enriched"))
    finally:
        profiles.unpersist()
    return spark.read.parquet(f"{work_dir}/enriched").select(*ENRICHED_COLUMNS)


# Reference SQL (DuckDB, tables as views under their names) stating what the jobs return.
BARS_COMPANIES_ON_DAY_SQL = """
SELECT s.STOCKID, s.TICKER, s."DATE", s."OPEN", s.HIGH, s.LOW, s.CLOSE, s.VOLUME, c.NAME, c.LOGO
FROM stock_topic s JOIN company_topic c ON s.TICKER = c.TICKER
WHERE s."DATE" = '2024-01-11'
"""

ALL_BARS_COMPANIES_SQL = """
SELECT s.STOCKID, s.TICKER, s."DATE", s."OPEN", s.HIGH, s.LOW, s.CLOSE, s.VOLUME, c.NAME, c.LOGO
FROM stock_topic s JOIN company_topic c ON s.TICKER = c.TICKER
"""

BARS_WITH_LATEST_COMPANY_SQL = """
WITH profiles AS (
  SELECT * FROM company_topic WHERE TICKER IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY TICKER
                             ORDER BY EVENT_TIME DESC, kafka_offset DESC, kafka_partition DESC) = 1
)
SELECT s.STOCKID, s.TICKER, s."DATE", s.CLOSE, s.kafka_partition, s.kafka_offset, p.COMPANYID, p.NAME, p.LOGO
FROM stock_topic s JOIN profiles p ON s.TICKER = p.TICKER
"""
