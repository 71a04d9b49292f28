"""Tables made from the stock topic for people who watch it: daily and hourly bars, late versions, and
how far the keyed collection has fallen behind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bursa import schemas
from bursa.functions.columns import position_order
from bursa.operators.joins import join_with_small_side
from bursa.operators.latest import latest_per_key
from bursa.plans.explore import latest_profile_per_ticker
from bursa.session import new_job_folder
from bursa.sources.collections import read_keyed_collection
from bursa.sources.tables import table_path
from bursa.sources.topics import read_company_topic, read_stock_topic
from bursa.streaming.keyed_table import KeyedTable
from bursa.streaming.runner import drain, start_stateful, write_each_batch

POSITION = [schemas.PARTITION, schemas.OFFSET]
PRICES = ["open", "high", "low", "close", "volume"]


def ticker_daily_summary(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The latest version of every bar with its company's latest name and logo, written as a keyed collection.

    Ticker and day come from the bar's key, because the record's own may be null or written otherwise. Bars are
    reduced to one row each before the join, so a busy ticker has only as many rows as days.
    """
    work_dir = work_dir or new_job_folder(spark, "ticker_daily_summary")
    topic = read_stock_topic(spark, table_path(tables_dir, "stock_topic"), stream=False).where(F.col("STOCKID").contains("_"))
    day = F.substring_index("STOCKID", "_", -1)
    ticker = F.substr("STOCKID", F.lit(1), F.length("STOCKID") - F.length(day) - 1)
    bars = latest_per_key(topic, "STOCKID", position_order(), [c.upper() for c in PRICES]).select(
        F.col("STOCKID").alias("_id"), ticker.alias("ticker"), day.alias("date"), *[F.col(c.upper()).alias(c) for c in PRICES]
    )
    company = read_company_topic(spark, table_path(tables_dir, "company_topic"), stream=False)
    profiles = latest_profile_per_ticker(company).select(F.col("TICKER").alias("ticker"), F.col("NAME").alias("name"), F.col("LOGO").alias("logo"))
    profiles = profiles.persist()
    try:
        summary = join_with_small_side(bars, profiles, "ticker").select("_id", "ticker", "date", *PRICES, "name", "logo")
        summary.write.parquet(f"{work_dir}/summary")
    finally:
        profiles.unpersist()
    return spark.read.parquet(f"{work_dir}/summary")


def out_of_step(topic: DataFrame, collection: DataFrame) -> DataFrame:
    """``_id, status, changed`` of bars and documents that differ.

    ``missing`` bars have no document, ``unpublished`` documents have no bar, and ``stale`` documents differ from
    the bar's latest version in the columns that ``changed`` lists.
    """
    fields = [c for c in schemas.STOCK_DOCS.fieldNames() if c != schemas.STOCK_DOCS_KEY]
    latest = latest_per_key(topic, "STOCKID", position_order(), [c.upper() for c in fields])
    latest = latest.select(F.col("STOCKID").alias("_bar"), *[F.col(c.upper()).alias(f"_new_{c}") for c in fields])
    both = latest.join(collection, F.col("_bar") == F.col("_id"), "full_outer")
    changed = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.col(f"_new_{c}")), F.lit(c)) for c in fields])
    status = F.when(F.col("_id").isNull(), "missing").when(F.col("_bar").isNull(), "unpublished").when(changed != "", "stale")
    rows = both.select(F.coalesce("_id", "_bar").alias("_id"), status.alias("status"), changed.alias("changed")).where("status is not null")
    return rows.withColumn("changed", F.when(F.col("status") == "stale", F.col("changed")))


def reconcile_collection_with_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is missing from the bar collection, stale in it, or was never published on the topic."""
    topic = read_stock_topic(spark, table_path(tables_dir, "stock_topic"), stream=False)
    return out_of_step(topic, read_keyed_collection(spark, table_path(tables_dir, "stock_docs")))


def _milliseconds(later: Column, earlier: Column) -> Column:
    """Between two zone-less times; the session's time zone plays no part."""
    return ((later - earlier).cast("interval second").cast("decimal(18,3)") * 1000).cast("long")


def bar_version_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bar: its versions, those that arrived after a newer one, and how far behind the latest of them was."""
    topic = read_stock_topic(spark, table_path(tables_dir, "stock_topic"), stream=False).where("STOCKID is not null")
    versions = topic.select("STOCKID", "EVENT_TIME", *POSITION).distinct()
    before = Window.partitionBy("STOCKID").orderBy(*position_order()).rowsBetween(Window.unboundedPreceding, -1)
    newest = F.max("EVENT_TIME").over(before)
    behind = F.when(newest > F.col("EVENT_TIME"), _milliseconds(newest, F.col("EVENT_TIME")))
    return (
        versions.select("STOCKID", behind.alias("_behind"))
        .groupBy("STOCKID")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count("_behind").alias("late_versions"),
            F.coalesce(F.max("_behind"), F.lit(0)).cast("long").alias("max_behind_ms"),
        )
    )


def _hour_of(time: Column) -> Column:
    """The start of a zone-less time's clock hour."""
    part = lambda name: F.extract(F.lit(name), time)
    return time - F.make_dt_interval(F.lit(0), F.lit(0), part("MINUTE"), part("SECOND"))


HOUR_KEY = "_hour_key"
HOURLY_COLUMNS = ["STOCKID", "hour", "open", "high", "low", "close", "updates"]


def hourly_bars(topic: DataFrame) -> DataFrame:
    """Open, high, low and close of every bar and clock hour, from the closing price of each record.

    Works on a table or a stream. A stream keeps one state row per record position and one per hour, without a
    watermark, because a replay or a late record may come at any time.
    """
    known = topic.where(F.col("STOCKID").isNotNull() & F.col("CLOSE").isNotNull() & ~F.isnan("CLOSE"))
    records = known.select("STOCKID", "EVENT_TIME", "CLOSE", *POSITION).dropDuplicates(POSITION)
    record = F.struct("EVENT_TIME", schemas.OFFSET, schemas.PARTITION, "CLOSE")
    return (
        records.groupBy("STOCKID", _hour_of(F.col("EVENT_TIME")).alias("hour"))
        .agg(
            F.min(record)["CLOSE"].alias("open"),
            F.max("CLOSE").alias("high"),
            F.min("CLOSE").alias("low"),
            F.max(record)["CLOSE"].alias("close"),
            F.count(F.lit(1)).alias("updates"),
        )
    )


def roll_up_hours(
    spark: SparkSession, topic_path: str, work_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True
):
    """Start the hourly roll-up of the topic into a keyed table; returns the table and the running query.

    Each micro-batch hands on the hours that it changed, and they replace what the table held for them.
    """
    topic = read_stock_topic(spark, topic_path, stream=True, max_files_per_trigger=max_files_per_trigger)
    hours = hourly_bars(topic)
    key = F.concat_ws(" ", "STOCKID", F.col("hour").cast("string"))
    hours = hours.select(key.alias(HOUR_KEY), *HOURLY_COLUMNS)
    month = F.regexp_replace(F.regexp_extract(HOUR_KEY, r" (\d{4}-\d{2})-\d{2} \d{2}:\d{2}:\d{2}$", 1), "-", "").cast("long")
    table = KeyedTable(spark, f"{work_dir}/hours", HOUR_KEY, [HOUR_KEY, *HOURLY_COLUMNS], ["batch"], month).create(schema=hours.schema)
    checkpoint = f"{work_dir}/checkpoint"

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.withColumn("batch", F.lit(batch_id).cast("long")), batch_id, checkpoint)

    start = lambda: write_each_batch(hours, checkpoint, apply, available_now, output_mode="update")
    return table, start_stateful(spark, start)


def hourly_price_bars(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Hourly bars of the whole topic, streamed; late records correct hours that were already written."""
    work_dir = work_dir or new_job_folder(spark, "hourly_price_bars")
    table, query = roll_up_hours(spark, table_path(tables_dir, "stock_topic"), work_dir)
    drain(query)
    return table.read().select(*HOURLY_COLUMNS)


# Reference SQL (DuckDB, tables as views under their names) stating what the jobs return.
_LATEST_BARS = """latest AS (
  SELECT * FROM stock_topic WHERE STOCKID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY STOCKID ORDER BY kafka_offset DESC, kafka_partition DESC) = 1
)"""

TICKER_DAILY_SUMMARY_SQL = f"""
WITH {_LATEST_BARS}, profiles AS (
  SELECT * FROM company_topic WHERE TICKER IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY TICKER ORDER BY EVENT_TIME DESC, kafka_offset DESC, kafka_partition DESC) = 1
), bars AS (
  SELECT *, regexp_extract(STOCKID, '^(.*)_([^_]*)$', 1, 's') AS t, regexp_extract(STOCKID, '^(.*)_([^_]*)$', 2, 's') AS d
  FROM latest WHERE contains(STOCKID, '_')
)
SELECT b.STOCKID AS _id, b.t AS ticker, b.d AS "date", b."OPEN" AS "open", b.HIGH AS high, b.LOW AS low, b.CLOSE AS close,
       b.VOLUME AS volume, p.NAME AS name, p.LOGO AS logo
FROM bars b JOIN profiles p ON p.TICKER = b.t
"""

OUT_OF_STEP_SQL = f"""
WITH {_LATEST_BARS}, compared AS (
  SELECT coalesce(d._id, l.STOCKID) AS _id, d._id IS NULL AS no_document, l.STOCKID IS NULL AS no_bar,
         concat_ws(',', CASE WHEN d.ticker IS DISTINCT FROM l.TICKER THEN 'ticker' END,
                   CASE WHEN d."date" IS DISTINCT FROM l."DATE" THEN 'date' END,
                   CASE WHEN d."open" IS DISTINCT FROM l."OPEN" THEN 'open' END,
                   CASE WHEN d.high IS DISTINCT FROM l.HIGH THEN 'high' END,
                   CASE WHEN d.low IS DISTINCT FROM l.LOW THEN 'low' END,
                   CASE WHEN d.close IS DISTINCT FROM l.CLOSE THEN 'close' END,
                   CASE WHEN d.volume IS DISTINCT FROM l.VOLUME THEN 'volume' END) AS changed
  FROM stock_docs d FULL JOIN latest l ON d._id = l.STOCKID
)
SELECT _id, CASE WHEN no_document THEN 'missing' WHEN no_bar THEN 'unpublished' ELSE 'stale' END AS status,
       CASE WHEN NOT no_document AND NOT no_bar THEN changed END AS changed
FROM compared WHERE no_document OR no_bar OR changed <> ''
"""

_RECORDS = """records AS (
  SELECT * FROM stock_topic WHERE STOCKID IS NOT NULL QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset) = 1
)"""

VERSION_LATENESS_SQL = f"""
WITH {_RECORDS}, timed AS (
  SELECT STOCKID, EVENT_TIME, max(EVENT_TIME) OVER (
    PARTITION BY STOCKID ORDER BY kafka_offset, kafka_partition ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM records
)
SELECT STOCKID, count(*) AS versions, count(*) FILTER (newest > EVENT_TIME) AS late_versions,
       coalesce(max(epoch_ms(newest) - epoch_ms(EVENT_TIME)) FILTER (newest > EVENT_TIME), 0) AS max_behind_ms
FROM timed GROUP BY STOCKID
"""

HOURLY_BARS_SQL = f"""
WITH {_RECORDS}
SELECT STOCKID, CAST(date_trunc('hour', EVENT_TIME) AS TIMESTAMP) AS "hour",
       first(CLOSE ORDER BY EVENT_TIME, kafka_offset, kafka_partition) AS "open", max(CLOSE) AS high, min(CLOSE) AS low,
       last(CLOSE ORDER BY EVENT_TIME, kafka_offset, kafka_partition) AS close, count(*) AS updates
FROM records WHERE CLOSE IS NOT NULL AND NOT isnan(CLOSE) GROUP BY ALL
"""
