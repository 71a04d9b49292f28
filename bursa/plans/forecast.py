"""How well the close-price model does on days it has not seen, and forecasts of the next close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bursa.model.features import LABEL, PRICE_COLUMNS
from bursa.model.ticker_slots import fit_ticker_model
from bursa.sources.collections import read_keyed_collection
from bursa.sources.tables import table_path


def _complete_bars(docs: DataFrame, day_pattern: str) -> DataFrame:
    """Bars with a ticker, all prices and a date that starts with a day like ``day_pattern``, as ``day``."""
    return docs.dropna(subset=["ticker", *PRICE_COLUMNS, LABEL]).where(F.col("date").rlike(f"^{day_pattern}")).withColumn("day", F.substring("date", 1, 10))


def price_model_holdout_error(
    spark: SparkSession, tables_dir: str, cut_off: str = "2023-06-30", first_day: str = "2023-06-01"
) -> DataFrame:
    """Fit on bars from ``first_day`` to ``cut_off``; mean absolute and root mean square error on all later bars."""
    docs = read_keyed_collection(spark, table_path(tables_dir, "stock_docs")).where(F.col("date") >= first_day)
    bars = _complete_bars(docs, "[0-9]{4}-[0-9]{2}-[0-9]{2}")
    train = bars.where(F.col("day") <= cut_off).persist()
    try:
        model = fit_ticker_model(train, LABEL)
    finally:
        train.unpersist()
    error = model.prediction() - F.col(LABEL)
    return bars.where(F.col("day") > cut_off).agg(
        F.lit(model.rows).cast("long").alias("training_rows"),
        F.count(F.lit(1)).alias("later_rows"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    )


def next_close_forecast(spark: SparkSession, tables_dir: str, month: str = "2023-06") -> DataFrame:
    """Each ticker's close after its last bar of ``month``, by a model of a bar's prices and the close that followed.

    The collection holds one bar per ticker and day, so a ticker's window holds a month of bars at most.
    """
    docs = read_keyed_collection(spark, table_path(tables_dir, "stock_docs")).where(F.col("date").startswith(f"{month}-"))
    following = F.lead(LABEL).over(Window.partitionBy("ticker").orderBy("day", "_id"))
    bars = _complete_bars(docs, f"{month}-[0-9]{{2}}").withColumn("next_close", following).persist()
    try:
        model = fit_ticker_model(bars.where("next_close is not null"), "next_close")
    finally:
        bars.unpersist()
    return bars.where("next_close is null").select("ticker", "day", "close", model.prediction().alias("forecast"))


# Reference SQL (DuckDB, tables as views under their names) stating what the jobs return. It gives
# every slot a value on every row of ``train`` and correlates directly.
_FIT_SQL = """
slots AS (
  SELECT row_number() OVER (ORDER BY ticker) AS slot, 'ticker' AS source, ticker AS category
  FROM (SELECT DISTINCT ticker FROM train) WHERE ticker < (SELECT max(ticker) FROM train)
  UNION ALL
  SELECT 1000000000 + p, c, NULL FROM (VALUES (0, 'open'), (1, 'high'), (2, 'low')) v(p, c)
), cells AS (
  SELECT slot, source, category, y,
         CASE source WHEN 'ticker' THEN CAST(ticker = category AS DOUBLE) WHEN 'open' THEN "open" WHEN 'high' THEN high ELSE low END AS x
  FROM slots CROSS JOIN train
), stats AS (
  SELECT slot, source, category, avg(x) AS mx, avg(y) AS my, stddev_pop(x) AS sx, stddev_pop(y) AS sy, covar_pop(x, y) AS c
  FROM cells GROUP BY slot, source, category
), scored AS (
  SELECT *, CASE WHEN sx > 0 AND sy > 0 THEN (c / sx / sy) * (c / sx / sy) ELSE 0 END AS r2 FROM stats
), fit AS (
  SELECT *, CASE WHEN sx > 0 AND sy > 0 THEN sign(c) * greatest(abs(c) / sx - 0.24, 0) / (1 + 0.06 / sy) / sx ELSE 0 END AS b
  FROM scored WHERE r2 >= (SELECT max(r2) FROM scored) - 1e-12 ORDER BY slot LIMIT 1
), predicted AS (
  SELECT bars.*, my + b * (CASE source WHEN 'ticker' THEN CAST(ticker = category AS DOUBLE) WHEN 'open' THEN "open"
                                       WHEN 'high' THEN high ELSE low END - mx) AS prediction
  FROM bars CROSS JOIN fit
)"""

_COMPLETE = 'ticker IS NOT NULL AND "open" IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL'

HOLDOUT_ERROR_SQL = f"""
WITH bars AS (
  SELECT *, left("date", 10) AS day FROM stock_docs
  WHERE {_COMPLETE} AND regexp_full_match(left("date", 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
), train AS (
  SELECT ticker, "open", high, low, close AS y FROM bars WHERE day BETWEEN '2023-06-01' AND '2023-06-30'
), {_FIT_SQL}
SELECT (SELECT count(*) FROM train) AS training_rows, count(*) AS later_rows,
       avg(abs(prediction - close)) AS mae, sqrt(avg((prediction - close) * (prediction - close))) AS rmse
FROM predicted WHERE day > '2023-06-30'
"""

NEXT_CLOSE_SQL = f"""
WITH bars AS (
  SELECT *, left("date", 10) AS day, lead(close) OVER (PARTITION BY ticker ORDER BY left("date", 10), _id) AS y
  FROM stock_docs WHERE {_COMPLETE} AND regexp_full_match(left("date", 10), '2023-06-[0-9]{{2}}')
), train AS (
  SELECT ticker, "open", high, low, y FROM bars WHERE y IS NOT NULL
), {_FIT_SQL}
SELECT ticker, day, close, prediction AS forecast FROM predicted WHERE y IS NULL
"""
