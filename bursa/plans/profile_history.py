"""Bars and company profiles matched by the time at which they were published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bursa import schemas
from bursa.functions.columns import epoch_micros
from bursa.operators.asof import asof_join
from bursa.operators.joins import join_within
from bursa.session import new_job_folder
from bursa.sources.tables import table_path
from bursa.sources.topics import read_company_topic, read_stock_topic
from bursa.streaming.runner import drain, start_stateful, write_append

POSITION = [schemas.PARTITION, schemas.OFFSET]
DAY_SECONDS = 24 * 60 * 60


def bars_with_profile_at_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stock record with the company profile of its ticker that was valid when it was published.

    Profiles published later change no row.
    """
    stock = read_stock_topic(spark, table_path(tables_dir, "stock_topic"), stream=False)
    company = read_company_topic(spark, table_path(tables_dir, "company_topic"), stream=False)
    profile = [F.col(c) for c in ("COMPANYID", "NAME", "LOGO")] + [F.col("EVENT_TIME").alias("profile_time")]
    rows = stock.select(*POSITION, "STOCKID", "TICKER", "DATE", "CLOSE", "EVENT_TIME")
    return asof_join(rows, company, "TICKER", "EVENT_TIME", [schemas.OFFSET, schemas.PARTITION], profile, record=POSITION)


def updates_after_profiles(stock: DataFrame, company: DataFrame, lateness: str | None = None) -> DataFrame:
    """Stock records published within a day after a company record of the same ticker, one row a pair.

    Works on tables and on streams. ``lateness`` is how far behind the newest record a record of a stream
    may come; the join then forgets records that are a day older than that.
    """
    time = F.timestamp_micros(epoch_micros(F.col("EVENT_TIME"))).alias("_time")
    updates = stock.where("TICKER is not null").select("TICKER", time, *POSITION, "STOCKID", "CLOSE")
    profiles = company.where("TICKER is not null").select(
        "TICKER", time, F.col(schemas.PARTITION).alias("profile_partition"), F.col(schemas.OFFSET).alias("profile_offset"), "COMPANYID", "NAME"
    )
    if lateness:
        updates, profiles = updates.withWatermark("_time", lateness), profiles.withWatermark("_time", lateness)
    delay = F.floor((F.unix_micros("_time") - F.unix_micros("_earlier_time")) / 1000).cast("long")
    return join_within(profiles, updates, "TICKER", DAY_SECONDS).select(
        *POSITION, "STOCKID", "CLOSE", "profile_partition", "profile_offset", "COMPANYID", "NAME", delay.alias("delay_ms")
    )


def may_have_dropped(query: StreamingQuery) -> bool:
    """Whether a drained query left out records that came after their watermark, as far as it can tell.

    A query remembers its latest batches only. If the first one is not among them, what it dropped is unknown.
    """
    progress = query.recentProgress
    return bool(progress) and (progress[0].batchId > 0 or any(s.numRowsDroppedByWatermark for p in progress for s in p.stateOperators))


def updates_after_profile_change(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, lateness: str = "7 days", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Both topics joined as streams: price updates within a day after a profile record of the same ticker.

    Join state ends with ``lateness``. If some records came later still, the retained topics are joined once
    more as tables, so that no pair is missing however late a record was.
    """
    work_dir = work_dir or new_job_folder(spark, "updates_after_profile_change")
    stock_path, company_path = table_path(tables_dir, "stock_topic"), table_path(tables_dir, "company_topic")
    stock = read_stock_topic(spark, stock_path, max_files_per_trigger=max_files_per_trigger)
    company = read_company_topic(spark, company_path, max_files_per_trigger=max_files_per_trigger)
    streamed = updates_after_profiles(stock, company, lateness)
    query = start_stateful(spark, lambda: write_append(streamed, f"{work_dir}/checkpoint", f"{work_dir}/pairs"))
    drain(query)
    if may_have_dropped(query):
        tables = read_stock_topic(spark, stock_path, stream=False), read_company_topic(spark, company_path, stream=False)
        return updates_after_profiles(*tables).distinct()
    return spark.read.schema(streamed.schema).parquet(f"{work_dir}/pairs").distinct()


# Reference SQL (DuckDB, tables as views under their names) stating what the jobs return.
_DISTINCT_TOPICS = """s AS (
  SELECT * FROM stock_topic QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset) = 1
), c AS (
  SELECT * FROM company_topic QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset) = 1
)"""

PROFILE_AT_EVENT_TIME_SQL = f"""
WITH {_DISTINCT_TOPICS}
SELECT s.kafka_partition, s.kafka_offset, s.STOCKID, s.TICKER, s."DATE", s.CLOSE, s.EVENT_TIME, c.COMPANYID, c.NAME, c.LOGO,
       c.EVENT_TIME AS profile_time
FROM s JOIN c ON c.TICKER = s.TICKER AND c.EVENT_TIME <= s.EVENT_TIME
QUALIFY row_number() OVER (PARTITION BY s.kafka_partition, s.kafka_offset
                           ORDER BY c.EVENT_TIME DESC, c.kafka_offset DESC, c.kafka_partition DESC) = 1
"""

UPDATES_AFTER_PROFILE_SQL = f"""
WITH {_DISTINCT_TOPICS}
SELECT s.kafka_partition, s.kafka_offset, s.STOCKID, s.CLOSE, c.kafka_partition AS profile_partition, c.kafka_offset AS profile_offset,
       c.COMPANYID, c.NAME, epoch_us(s.EVENT_TIME - c.EVENT_TIME) // 1000 AS delay_ms
FROM s JOIN c ON c.TICKER = s.TICKER AND s.EVENT_TIME BETWEEN c.EVENT_TIME AND c.EVENT_TIME + INTERVAL 24 HOUR
"""
