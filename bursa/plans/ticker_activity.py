"""When tickers are busy and when they fall silent, from the stock topic as it streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bursa import schemas
from bursa.functions.columns import bar_ticker_and_day
from bursa.session import new_job_folder
from bursa.sources.tables import table_path
from bursa.sources.topics import read_stock_topic
from bursa.streaming.activity import activity_slots, keep_slots, sessions, silences
from bursa.streaming.keyed_table import KeyedTable, hash_partition
from bursa.streaming.runner import drain

BURST_GAP = 30 * 60
SILENCE = 96 * 60 * 60
DAY = 24 * 60 * 60


def _ticker_records(topic: DataFrame) -> DataFrame:
    """Records whose key names a ticker, with that ticker."""
    return topic.where(F.col("STOCKID").contains("_")).withColumn("ticker", bar_ticker_and_day()[0])


def keep_update_slots(
    spark: SparkSession, topic_path: str, work_dir: str, max_files_per_trigger: int | None = None
) -> tuple[KeyedTable, StreamingQuery]:
    """Start counting each ticker's updates per half hour; a replayed record counts once, whenever it comes."""
    topic = read_stock_topic(spark, topic_path, max_files_per_trigger=max_files_per_trigger)
    position = [schemas.PARTITION, schemas.OFFSET]
    records = _ticker_records(topic).select(*position, "ticker", "EVENT_TIME", "CLOSE").dropDuplicates(position)
    price = F.when(~F.isnan("CLOSE"), F.col("CLOSE"))
    totals = [F.count(F.lit(1)).alias("updates"), F.min(price).alias("low"), F.max(price).alias("high")]
    slots = activity_slots(records, "ticker", "EVENT_TIME", BURST_GAP, *totals)
    return keep_slots(spark, slots, f"{work_dir}/slots", f"{work_dir}/checkpoint", 30 * DAY // BURST_GAP)


def bursts(slots: DataFrame) -> DataFrame:
    """Bursts of updates with at most half an hour between neighbours, from the counts per half hour."""
    totals = [F.sum("updates").alias("updates"), F.min("low").alias("low"), F.max("high").alias("high")]
    return sessions(slots, "ticker", BURST_GAP, *totals)


def ticker_update_bursts(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Each ticker's bursts of updates; a late record extends a burst or joins two that were written before."""
    work_dir = work_dir or new_job_folder(spark, "ticker_update_bursts")
    table, query = keep_update_slots(spark, table_path(tables_dir, "stock_topic"), work_dir, max_files_per_trigger)
    drain(query)
    return bursts(table.read())


LOG_KEY = "silence"
LOG_COLUMNS = [LOG_KEY, "ticker", "silent_since", "resumed_at", "withdrawn"]


def log_silences(
    spark: SparkSession, topic_path: str, work_dir: str, max_files_per_trigger: int | None = None
) -> tuple[KeyedTable, StreamingQuery]:
    """Start logging silences of four days or more; returns the log and the running query.

    After every micro-batch the log gets what changed: a silence that has begun, one that has ended, or one
    that a late record has refuted (``withdrawn``). Each silence has one row, also after a restart.
    """
    topic = read_stock_topic(spark, topic_path, max_files_per_trigger=max_files_per_trigger)
    slots = activity_slots(_ticker_records(topic).select("ticker", "EVENT_TIME"), "ticker", "EVENT_TIME", SILENCE)
    empty = spark.createDataFrame([], f"{LOG_KEY} string, ticker string, silent_since timestamp_ntz, resumed_at timestamp_ntz, withdrawn boolean")
    log = KeyedTable(spark, f"{work_dir}/silences", LOG_KEY, LOG_COLUMNS, ["batch"], hash_partition(LOG_KEY, 8)).create(schema=empty.schema)
    checkpoint = f"{work_dir}/checkpoint"

    def report(table: KeyedTable, batch_id: int) -> None:
        key = F.concat_ws(" ", F.col("silent_since").cast("string"), "ticker")
        now = silences(table.read(), "ticker", SILENCE).select(key.alias(LOG_KEY), "ticker", "silent_since", "resumed_at")
        both = now.alias("n").join(log.read().alias("o"), LOG_KEY, "full_outer")
        gone = F.col("n.ticker").isNull()
        fields = [F.when(gone, F.col(f"o.{c}")).otherwise(F.col(f"n.{c}")).alias(c) for c in LOG_COLUMNS[1:4]]
        same = gone.eqNullSafe(F.col("o.withdrawn")) & (gone | F.col("n.resumed_at").eqNullSafe(F.col("o.resumed_at")))
        changes = both.where(~same).select(LOG_KEY, *fields, gone.alias("withdrawn"), F.lit(batch_id).cast("long").alias("batch"))
        log.merge(changes, batch_id, checkpoint)

    return log, keep_slots(spark, slots, f"{work_dir}/slots", checkpoint, 360 * DAY // SILENCE, report)[1]


def ticker_silences(spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log of tickers that published nothing for four days or more, once the topic is read to its end."""
    work_dir = work_dir or new_job_folder(spark, "ticker_silences")
    log, query = log_silences(spark, table_path(tables_dir, "stock_topic"), work_dir, max_files_per_trigger)
    drain(query)
    return log.read().where("not withdrawn").select("ticker", "silent_since", "resumed_at")


# Reference SQL (DuckDB, tables as views under their names) stating what the jobs return.
_RECORDS = """r AS (
  SELECT left(STOCKID, length(STOCKID) - length(split_part(STOCKID, '_', -1)) - 1) AS ticker, EVENT_TIME, CLOSE
  FROM stock_topic WHERE contains(STOCKID, '_')
  QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset) = 1
)"""

UPDATE_BURSTS_SQL = f"""
WITH {_RECORDS}, marked AS (
  SELECT *, CASE WHEN EVENT_TIME - lag(EVENT_TIME) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM r WINDOW w AS (PARTITION BY ticker ORDER BY EVENT_TIME)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY ticker ORDER BY EVENT_TIME) AS burst FROM marked
)
SELECT ticker, min(EVENT_TIME) AS started_at, max(EVENT_TIME) AS ended_at, count(*) AS updates,
       min(CLOSE) FILTER (NOT isnan(CLOSE)) AS low, max(CLOSE) FILTER (NOT isnan(CLOSE)) AS high
FROM numbered GROUP BY ticker, burst
"""

SILENCES_SQL = f"""
WITH {_RECORDS}, paused AS (
  SELECT ticker, EVENT_TIME AS silent_since, lead(EVENT_TIME) OVER (PARTITION BY ticker ORDER BY EVENT_TIME) AS resumed_at,
         max(EVENT_TIME) OVER () AS newest
  FROM r
)
SELECT ticker, silent_since, resumed_at FROM paused WHERE coalesce(resumed_at, newest) - silent_since >= INTERVAL 96 HOUR
"""
