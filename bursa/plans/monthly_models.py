"""Close-price models per month: stored and used on later records, and tuned on the months that follow."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bursa import schemas
from bursa.functions.columns import is_real_day, position_order
from bursa.model.features import LABEL, PRICE_COLUMNS
from bursa.model.monthly import best_slots, chosen_value, moments_before, monthly_moments, slope, slot_statistics
from bursa.operators.latest import latest_per_key
from bursa.operators.quality import drop_replayed_copies
from bursa.session import new_job_folder
from bursa.sources.collections import read_keyed_collection
from bursa.sources.tables import table_path
from bursa.sources.topics import read_stock_topic
from bursa.streaming.runner import drain, write_append

MODEL_SCHEMA = "month string, slot int, source string, category string, mean_x double, mean_y double, slope double"


def _by_month(rows: DataFrame) -> DataFrame:
    """``rows`` with lower-case names and the month of their date; those whose date is not a day are left out."""
    lower = rows.select(*[F.col(f"`{c}`").alias(c.lower()) for c in rows.columns])
    return lower.where(is_real_day("date")).withColumn("month", F.substring("date", 1, 7))


def stored_months(spark: SparkSession, path: str) -> DataFrame:
    """The models stored at ``path``; none if nothing is there yet."""
    try:
        return spark.read.schema(MODEL_SCHEMA).parquet(f"{path}/models")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], MODEL_SCHEMA)


def fitted_models(slots: DataFrame, reg: float) -> DataFrame:
    """A row of coefficients per month of ``slots``, in one partition so that they make one file.

    Months are fitted in as many tasks as hold their slots; only the finished rows come together.
    """
    models = best_slots(slots).withColumn("slope", slope(reg))
    return models.select("month", "slot", "source", "category", "mean_x", "mean_y", "slope").repartition(1)


def store_monthly_models(bars: DataFrame, path: str, reg: float = 0.3) -> None:
    """Fit a model for each month of ``bars`` that has none at ``path`` yet, and store it there.

    ``layout`` lists each month's feature slots and ``models`` holds the chosen slot and its coefficients.
    A stored model is never fitted again, so whoever loads it predicts the same.
    """
    spark = bars.sparkSession
    fresh = bars.join(F.broadcast(stored_months(spark, path).select("month")), "month", "left_anti").persist()
    try:
        slots = slot_statistics(monthly_moments(fresh)).persist()
        slots.select("month", "slot", "source", "category").write.mode("append").parquet(f"{path}/layout")
        fitted_models(slots, reg).write.mode("append").parquet(f"{path}/models")
        slots.unpersist()
    finally:
        fresh.unpersist()


def previous_month(month: str) -> Column:
    return F.date_format(F.add_months(F.concat(month, F.lit("-01")).try_cast("date"), -1), "yyyy-MM")


def score_with_stored_monthly_models(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Score each month's records, as they stream, with the stored model of the month before."""
    work_dir = work_dir or new_job_folder(spark, "score_with_stored_monthly_models")
    topic_path = table_path(tables_dir, "stock_topic")
    payload = ["TICKER", "DATE", "OPEN", "HIGH", "LOW", "CLOSE"]
    latest = latest_per_key(read_stock_topic(spark, topic_path, stream=False), "STOCKID", position_order(), payload)
    store_monthly_models(_by_month(latest.dropna(subset=payload)), f"{work_dir}/monthly")

    # One row per month of the calendar.
    models = F.broadcast(stored_months(spark, f"{work_dir}/monthly").withColumnRenamed("month", "model"))
    topic = read_stock_topic(spark, topic_path, max_files_per_trigger=max_files_per_trigger).dropna(subset=["OPEN", "HIGH", "LOW"])
    records = _by_month(topic).withColumn("model", previous_month("month")).join(models, "model")
    prediction = F.col("mean_y") + F.col("slope") * (chosen_value() - F.col("mean_x"))
    scored = records.select(
        schemas.PARTITION, schemas.OFFSET, F.col("stockid").alias("STOCKID"), F.col("close").alias("CLOSE"), "model", prediction.alias("prediction")
    )
    drain(write_append(scored, f"{work_dir}/checkpoint", f"{work_dir}/scored"))
    return drop_replayed_copies(spark.read.schema(scored.schema).parquet(f"{work_dir}/scored"))


def tune_price_model_over_time(spark: SparkSession, tables_dir: str, penalties: Sequence[float] = (0.0, 0.3, 3.0, 30.0, 300.0)) -> DataFrame:
    """Each penalty's error over the months that follow its training period, and which penalty is best.

    Every month but the first is predicted by a model of all earlier months. All of these models, for every
    penalty, come from the same monthly moments, and one more pass over the bars measures their errors.
    """
    docs = read_keyed_collection(spark, table_path(tables_dir, "stock_docs"))
    bars = _by_month(docs.dropna(subset=["ticker", *PRICE_COLUMNS, LABEL])).select("month", "ticker", *PRICE_COLUMNS, LABEL).persist()
    try:
        folds = best_slots(slot_statistics(moments_before(monthly_moments(bars))))
        slopes = [slope(p).alias(f"_slope{i}") for i, p in enumerate(penalties)]
        models = F.broadcast(folds.select("month", "source", "category", "mean_x", "mean_y", *slopes))
        error = lambda i: F.col("mean_y") + F.col(f"_slope{i}") * (chosen_value() - F.col("mean_x")) - F.col(LABEL)
        squares = [F.avg(error(i) * error(i)).alias(f"_mse{i}") for i in range(len(penalties))]
        measured = bars.join(models, "month").agg(F.countDistinct("month").cast("int").alias("folds"), *squares).first()
    finally:
        bars.unpersist()
    errors = [measured[f"_mse{i}"] for i in range(len(penalties))]
    known = [(e, p) for e, p in zip(errors, penalties) if e is not None]
    rows = [(float(p), measured["folds"], None if e is None else e**0.5, bool(known) and (e, p) == min(known)) for e, p in zip(errors, penalties)]
    return spark.createDataFrame(rows, "penalty double, folds int, rmse double, best boolean")


# Reference SQL (DuckDB, tables as views under their names) stating what the jobs return. It gives every slot
# of a period a value on every row of its ``train`` (period, ticker, open, high, low, y) and correlates directly.
_SLOTS_SQL = """
tickers AS (
  SELECT period, ticker, row_number() OVER (PARTITION BY period ORDER BY ticker) AS slot, max(ticker) OVER (PARTITION BY period) AS last
  FROM (SELECT DISTINCT period, ticker FROM train)
), slots AS (
  SELECT period, slot, 'ticker' AS source, ticker AS category FROM tickers WHERE ticker < last
  UNION ALL
  SELECT period, 1000000000 + p, c, NULL FROM (SELECT DISTINCT period FROM train), (VALUES (0, 'open'), (1, 'high'), (2, 'low')) v(p, c)
), stats AS (
  SELECT period, slot, source, category, avg(x) AS mx, avg(y) AS my, stddev_pop(x) AS sx, stddev_pop(y) AS sy, covar_pop(x, y) AS c
  FROM (
    SELECT s.*, y, CASE source WHEN 'ticker' THEN CAST(ticker = category AS DOUBLE) WHEN 'open' THEN "open" WHEN 'high' THEN high ELSE low END AS x
    FROM slots s JOIN train t ON t.period = s.period
  ) GROUP BY ALL
), fit AS (
  SELECT *, CASE WHEN sx > 0 AND sy > 0 THEN (c / sx / sy) * (c / sx / sy) ELSE 0 END AS r2 FROM stats
  QUALIFY r2 >= max(r2) OVER (PARTITION BY period) - 1e-12
), best_slot AS (
  SELECT * FROM fit QUALIFY row_number() OVER (PARTITION BY period ORDER BY slot) = 1
)"""

_VALUE = "CASE source WHEN 'ticker' THEN CASE WHEN t.ticker = category THEN 1 ELSE 0 END WHEN 'open' THEN t.\"open\" WHEN 'high' THEN t.high ELSE t.low END"
_REAL_DAY = "regexp_full_match(left(\"DATE\", 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(left(\"DATE\", 10) AS DATE) IS NOT NULL"

MONTHLY_SCORES_SQL = f"""
WITH train AS (
  SELECT left("DATE", 7) AS period, TICKER AS ticker, "OPEN" AS "open", HIGH AS high, LOW AS low, CLOSE AS y
  FROM (SELECT * FROM stock_topic WHERE STOCKID IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY STOCKID ORDER BY kafka_offset DESC, kafka_partition DESC) = 1)
  WHERE {_REAL_DAY} AND TICKER IS NOT NULL AND "OPEN" IS NOT NULL AND HIGH IS NOT NULL AND LOW IS NOT NULL AND CLOSE IS NOT NULL
), {_SLOTS_SQL}, t AS (
  SELECT DISTINCT kafka_partition, kafka_offset, STOCKID, TICKER AS ticker, "OPEN" AS "open", HIGH AS high, LOW AS low, CLOSE,
         strftime(CAST(left("DATE", 7) || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') AS period
  FROM stock_topic WHERE {_REAL_DAY} AND "OPEN" IS NOT NULL AND HIGH IS NOT NULL AND LOW IS NOT NULL
)
SELECT kafka_partition, kafka_offset, STOCKID, CLOSE, t.period AS model,
       my + CASE WHEN sx > 0 AND sy > 0 THEN sign(c) * greatest(abs(c) / sx - 0.24, 0) / (1 + 0.06 / sy) / sx ELSE 0 END * ({_VALUE} - mx) AS prediction
FROM t JOIN best_slot b ON b.period = t.period
"""

TUNED_PENALTIES_SQL = f"""
WITH bars AS (
  SELECT left("date", 7) AS period, ticker, "open", high, low, close AS y FROM stock_docs
  WHERE {_REAL_DAY} AND ticker IS NOT NULL AND "open" IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
), train AS (
  SELECT m.period, b.* EXCLUDE period FROM (SELECT DISTINCT period FROM bars) m JOIN bars b ON b.period < m.period
), {_SLOTS_SQL}, errors AS (
  SELECT penalty, t.period, t.y - my -
         CASE WHEN sx > 0 AND sy > 0 THEN sign(c) * greatest(abs(c) / sx - 0.8 * penalty, 0) / (1 + 0.2 * penalty / sy) / sx ELSE 0 END * ({_VALUE} - mx) AS e
  FROM bars t JOIN best_slot b ON b.period = t.period, (VALUES (0.0::DOUBLE), (0.3), (3.0), (30.0), (300.0)) p(penalty)
)
SELECT penalty, CAST(count(DISTINCT period) AS INTEGER) AS folds, sqrt(avg(e * e)) AS rmse,
       row_number() OVER (ORDER BY sqrt(avg(e * e)), penalty) = 1 AS best
FROM errors GROUP BY penalty
"""
