"""How prices move: within a day, out of the previous day's range, and from day to day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bursa import schemas
from bursa.functions.columns import bar_ticker_and_day, position_order
from bursa.operators.joins import join_with_small_side
from bursa.operators.latest import latest_per_key
from bursa.session import new_job_folder
from bursa.sources.tables import table_path
from bursa.sources.topics import read_stock_topic

POSITION = [schemas.PARTITION, schemas.OFFSET]

#: Items a quantile sketch keeps. Ranks are then off by about 0.2 %, and sketches of fewer values are exact.
SKETCH_SIZE = 2000
PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def keyed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock records whose key has a ticker and a day."""
    topic = read_stock_topic(spark, table_path(tables_dir, "stock_topic"), stream=False).where(F.col("STOCKID").contains("_"))
    ticker, day = bar_ticker_and_day()
    return topic.withColumns({"ticker": ticker, "day": day})


def _is_price(name: str) -> Column:
    return (F.col(name) > 0) & (F.col(name) < float("inf"))


def daily_move_sketches(records: DataFrame) -> DataFrame:
    """``ticker, day, updates, moves``: a sketch of each day's ``CLOSE / OPEN``, by the records' own time.

    Sketches of any days can be merged, so a longer period never needs the records again.
    """
    priced = records.where(_is_price("OPEN") & _is_price("CLOSE"))
    moves = priced.select(*POSITION, "ticker", F.col("EVENT_TIME").cast("date").alias("day"), (F.col("CLOSE") / F.col("OPEN")).alias("move")).distinct()
    return moves.groupBy("ticker", "day").agg(
        F.count(F.lit(1)).alias("updates"), F.expr(f"kll_sketch_agg_double(move, {SKETCH_SIZE})").alias("moves")
    )


def monthly_percentiles(sketches: DataFrame) -> DataFrame:
    """``ticker, month, updates`` and percentiles of the month's moves, from daily sketches alone."""
    months = sketches.groupBy("ticker", F.date_format("day", "yyyy-MM").alias("month")).agg(
        F.sum("updates").alias("updates"), F.expr(f"kll_merge_agg_double(moves, {SKETCH_SIZE})").alias("_moves")
    )
    shares = [F.expr(f"kll_sketch_get_quantile_double(_moves, {share}D)").alias(name) for name, share in PERCENTILES.items()]
    return months.select("ticker", "month", "updates", *shares)


def monthly_move_percentiles(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """How far each ticker's price moves within a day, as monthly percentiles drawn from stored daily sketches."""
    work_dir = work_dir or new_job_folder(spark, "monthly_move_percentiles")
    daily_move_sketches(keyed_records(spark, tables_dir)).write.parquet(f"{work_dir}/daily_moves")
    return monthly_percentiles(spark.read.parquet(f"{work_dir}/daily_moves"))


def updates_outside_previous_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price updates below or above the low-high band of the ticker's latest earlier day that has one.

    Bands are found among one row per bar, so a record meets a single band and no pairs are made.
    """
    records = keyed_records(spark, tables_dir)
    bars = latest_per_key(records, "STOCKID", position_order(), ["LOW", "HIGH"])
    ticker, day = bar_ticker_and_day()
    sound = (F.col("LOW") <= F.col("HIGH")) & ~F.isnan("LOW") & ~F.isnan("HIGH")
    band = F.when(sound, F.struct(day.alias("band_day"), F.col("LOW").alias("band_low"), F.col("HIGH").alias("band_high")))
    earlier = Window.partitionBy("ticker").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    bars = bars.select("STOCKID", ticker.alias("ticker"), day.alias("day"), band.alias("band"))
    previous = bars.select("STOCKID", F.last("band", ignorenulls=True).over(earlier).alias("band")).where("band is not null").select("STOCKID", "band.*")
    previous = previous.persist()
    side = F.when(F.col("CLOSE") < F.col("band_low"), "below").when(F.col("CLOSE") > F.col("band_high"), "above")
    updates = records.where("CLOSE is not null and not isnan(CLOSE)").select(*POSITION, "STOCKID", "CLOSE")
    found = join_with_small_side(updates, previous, "STOCKID").withColumn("side", side).where("side is not null")
    return found.select(*POSITION, "STOCKID", "CLOSE", "band_day", "band_low", "band_high", "side").distinct()


def daily_changes(records: DataFrame) -> DataFrame:
    """``ticker, day, close, previous_close, change`` of each bar with an earlier one, by their latest closes."""
    ticker, day = bar_ticker_and_day()
    bars = latest_per_key(records, "STOCKID", position_order(), ["CLOSE"]).where(_is_price("CLOSE"))
    bars = bars.select(ticker.alias("ticker"), day.alias("day"), F.col("CLOSE").alias("close"))
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("day"))
    changed = bars.withColumn("previous_close", before).where("previous_close is not null")
    return changed.withColumn("change", (F.col("close") - F.col("previous_close")) / F.col("previous_close"))


def daily_top_movers(spark: SparkSession, tables_dir: str, movers: int = 10) -> DataFrame:
    """The tickers whose closing price moved most on each day, rises and falls together.

    A filter on a row number lets Spark keep only each task's own ``movers`` rows of a day before it shuffles.
    """
    place = F.row_number().over(Window.partitionBy("day").orderBy(F.abs("change").desc(), "ticker"))
    ranked = daily_changes(keyed_records(spark, tables_dir)).withColumn("rank", place).where(F.col("rank") <= movers)
    return ranked.select("day", "rank", "ticker", "close", "previous_close", "change")


# Reference SQL (DuckDB, tables as views under their names) stating what the jobs return.
_LATEST_BARS = """latest AS (
  SELECT *, split_part(STOCKID, '_', -1) AS day, left(STOCKID, length(STOCKID) - length(split_part(STOCKID, '_', -1)) - 1) AS t
  FROM stock_topic WHERE contains(STOCKID, '_')
  QUALIFY row_number() OVER (PARTITION BY STOCKID ORDER BY kafka_offset DESC, kafka_partition DESC) = 1
)"""

OUTSIDE_BAND_SQL = f"""
WITH {_LATEST_BARS}, bands AS (
  SELECT * FROM latest WHERE LOW <= HIGH AND NOT isnan(LOW) AND NOT isnan(HIGH)
), previous AS (
  SELECT l.STOCKID, max(b.day) AS band_day, max_by(b.LOW, b.day) AS band_low, max_by(b.HIGH, b.day) AS band_high
  FROM latest l JOIN bands b ON b.t = l.t AND b.day < l.day GROUP BY l.STOCKID
)
SELECT DISTINCT kafka_partition, kafka_offset, s.STOCKID, CLOSE, band_day, band_low, band_high,
       CASE WHEN CLOSE < band_low THEN 'below' ELSE 'above' END AS side
FROM stock_topic s JOIN previous p ON p.STOCKID = s.STOCKID
WHERE NOT isnan(CLOSE) AND (CLOSE < band_low OR CLOSE > band_high)
"""

CHANGES_SQL = f"""{_LATEST_BARS}, closes AS (
  SELECT t AS ticker, day, CLOSE AS close, lag(CLOSE) OVER (PARTITION BY t ORDER BY day) AS previous_close
  FROM latest WHERE CLOSE > 0 AND isfinite(CLOSE)
), changes AS (
  SELECT *, (close - previous_close) / previous_close AS change FROM closes WHERE previous_close IS NOT NULL
)"""

TOP_MOVERS_SQL = f"""
WITH {CHANGES_SQL}
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY abs(change) DESC, ticker) AS INTEGER) AS rank, ticker, close, previous_close, change
FROM changes QUALIFY rank <= 10
"""

# Every move by ticker and month; percentiles are approximate, so they are judged by their ranks among these.
MOVES_SQL = """
SELECT DISTINCT kafka_partition, kafka_offset, left(STOCKID, length(STOCKID) - length(split_part(STOCKID, '_', -1)) - 1) AS ticker,
       strftime(EVENT_TIME, '%Y-%m') AS month, CLOSE / "OPEN" AS move
FROM stock_topic
WHERE contains(STOCKID, '_') AND "OPEN" > 0 AND CLOSE > 0 AND isfinite("OPEN") AND isfinite(CLOSE)
"""
