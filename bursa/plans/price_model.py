"""Model: fit an elastic-net regression of ``close`` on the best feature slot of the bars in
the keyed collection whose date contains a pattern, then score those bars.

Follows the original training script (index tickers and dates, one-hot encode, assemble with
open/high/low, scale, keep the top feature, fit with penalty 0.3 and L1 share 0.8), with
every step run as Spark aggregations; see :mod:`bursa.model`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bursa import schemas
from bursa.model.features import (
    category_dictionary,
    category_stats,
    layout_of,
    scored_slots,
    slot_layout,
    training_rows,
)
from bursa.model.features import f_test_p_value
from bursa.model.regression import PriceModel, fit_price_model, fit_top_k_model
from bursa.operators.joins import join_with_small_side
from bursa.plans.ingest import ingest_bars
from bursa.session import new_job_folder
from bursa.sources.collections import read_keyed_collection
from bursa.sources.tables import table_path
from bursa.sources.topics import read_stock_topic
from bursa.streaming.runner import drain, write_append

TRAIN_PATTERN = "2023-06"
REG = 0.3
ELASTIC_NET = 0.8


def _train(spark: SparkSession, tables_dir: str, date_text: str) -> DataFrame:
    return training_rows(read_keyed_collection(spark, table_path(tables_dir, "stock_docs")), date_text)


def score_training_rows(train: DataFrame, model: PriceModel) -> DataFrame:
    """``_id, feature, close, prediction`` for each training row."""
    return train.select(
        "_id",
        model.slot.scaled().alias("feature"),
        "close",
        model.prediction().alias("prediction"),
    )


def fit_and_score(train: DataFrame, reg: float = REG, elastic_net: float = ELASTIC_NET) -> DataFrame:
    """Fit on ``train`` (persisted for the fit's few passes) and score the same rows."""
    train = train.persist()
    try:
        model = fit_price_model(train, reg, elastic_net)
    finally:
        train.unpersist()
    return score_training_rows(train, model)


def price_model_june(
    spark: SparkSession,
    tables_dir: str,
    date_text: str = TRAIN_PATTERN,
    reg: float = REG,
    elastic_net: float = ELASTIC_NET,
) -> DataFrame:
    """Fit on June 2023 bars of the collection and score the same bars."""
    return fit_and_score(_train(spark, tables_dir, date_text), reg, elastic_net)


def refresh_and_refit_price_model(
    spark: SparkSession,
    tables_dir: str,
    date_text: str = TRAIN_PATTERN,
    reg: float = REG,
    elastic_net: float = ELASTIC_NET,
    work_dir: str | None = None,
) -> DataFrame:
    """Upsert June 2023 topic bars into the collection, drain, then fit and score on it."""
    work_dir = work_dir or new_job_folder(spark, "refresh_and_refit_price_model")
    table = ingest_bars(spark, table_path(tables_dir, "stock_topic"), table_path(tables_dir, "stock_docs"), work_dir, date_text)
    return fit_and_score(training_rows(table.read(), date_text), reg, elastic_net)


def category_index(spark: SparkSession, tables_dir: str, date_text: str = TRAIN_PATTERN) -> DataFrame:
    """The model's category dictionary: each distinct ticker and date with its index."""
    return category_dictionary(_train(spark, tables_dir, date_text))


WIDTH_SCHEMA = T.StructType(
    [
        T.StructField("rows", T.LongType()),
        T.StructField("ticker_size", T.IntegerType()),
        T.StructField("date_size", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
    ]
)


def feature_vector_widths(spark: SparkSession, tables_dir: str, date_text: str = TRAIN_PATTERN) -> DataFrame:
    """Rows, indicator block widths and the assembled vector's width."""
    layout = slot_layout(_train(spark, tables_dir, date_text))
    return spark.createDataFrame([(layout.rows, layout.ticker_size, layout.date_size, layout.width)], WIDTH_SCHEMA)


def _scores(spark: SparkSession, tables_dir: str, date_text: str) -> tuple[DataFrame, int]:
    train = _train(spark, tables_dir, date_text)
    stats = category_stats(train)
    layout = layout_of(stats)
    scores, _ = scored_slots(train, layout, stats)
    return scores, layout.rows


def feature_f_scores(spark: SparkSession, tables_dir: str, date_text: str = TRAIN_PATTERN) -> DataFrame:
    """Every slot's sample deviation and F statistic against close."""
    scores, _ = _scores(spark, tables_dir, date_text)
    return scores.select("slot", "source", "category", "scale", "f_score")


def select_top_feature_by_pvalue(spark: SparkSession, tables_dir: str, date_text: str = TRAIN_PATTERN) -> DataFrame:
    """The slot with the smallest F-test p-value, ties to the lowest slot."""
    scores, n = _scores(spark, tables_dir, date_text)
    ranked = scores.select("slot", "source", "category", f_test_p_value(F.col("f_score"), n).alias("p_value"))
    return ranked.orderBy(F.col("p_value").asc(), F.col("slot").asc()).limit(1)


COEFFICIENT_SCHEMA = T.StructType(
    [
        T.StructField("slot", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("rows", T.LongType()),
    ]
)


def price_model_coefficients(
    spark: SparkSession,
    tables_dir: str,
    date_text: str = TRAIN_PATTERN,
    reg: float = REG,
    elastic_net: float = ELASTIC_NET,
) -> DataFrame:
    """The fitted model: selected slot, weight on the scaled feature, intercept, rows."""
    train = _train(spark, tables_dir, date_text).persist()
    try:
        m = fit_price_model(train, reg, elastic_net)
    finally:
        train.unpersist()
    row = (m.slot.slot, m.slot.source, m.slot.category, m.weight, m.intercept, m.rows)
    return spark.createDataFrame([row], COEFFICIENT_SCHEMA)


def price_model_top_k_features(
    spark: SparkSession,
    tables_dir: str,
    k: int = 3,
    date_text: str = TRAIN_PATTERN,
    reg: float = REG,
    elastic_net: float = ELASTIC_NET,
) -> DataFrame:
    """Fit MLlib's elastic net on the ``k`` best slots by F and score the training bars."""
    train = _train(spark, tables_dir, date_text).persist()
    try:
        model = fit_top_k_model(train, k, reg, elastic_net)
    finally:
        train.unpersist()
    return model.transform(train).select("_id", "close", "prediction")


SCORED_COLUMNS = [schemas.PARTITION, schemas.OFFSET, "STOCKID", "CLOSE", "prediction"]
TOPIC_FEATURES = {"ticker": "TICKER", "date": "DATE", "open": "OPEN", "high": "HIGH", "low": "LOW"}


def score_topic_with_price_model(
    spark: SparkSession,
    tables_dir: str,
    date_text: str = TRAIN_PATTERN,
    reg: float = REG,
    elastic_net: float = ELASTIC_NET,
    work_dir: str | None = None,
) -> DataFrame:
    """Fit once on the collection, then score matching topic records as they stream.

    Records whose ticker or date was not seen in training are skipped rather than failing:
    they are semi-joined against the category dictionary, which is small and is broadcast
    only after its size is checked.
    """
    work_dir = work_dir or new_job_folder(spark, "score_topic_with_price_model")
    train = _train(spark, tables_dir, date_text).persist()
    model = fit_price_model(train, reg, elastic_net)
    dictionary = category_dictionary(train).persist()
    tickers = dictionary.where(F.col("column") == "ticker").select(F.col("value").alias("TICKER"))
    dates = dictionary.where(F.col("column") == "date").select(F.col("value").alias("DATE"))

    topic = read_stock_topic(spark, table_path(tables_dir, "stock_topic"), stream=True)
    records = topic.where(
        F.col("DATE").contains(date_text) & F.col("OPEN").isNotNull() & F.col("HIGH").isNotNull() & F.col("LOW").isNotNull()
    )
    records = join_with_small_side(records, tickers, "TICKER", "left_semi")
    records = join_with_small_side(records, dates, "DATE", "left_semi")
    scored = records.select(
        schemas.PARTITION, schemas.OFFSET, "STOCKID", "CLOSE", model.prediction(TOPIC_FEATURES).alias("prediction")
    )
    try:
        drain(write_append(scored, f"{work_dir}/checkpoint", path=f"{work_dir}/scored"))
    finally:
        dictionary.unpersist()
        train.unpersist()
    return spark.read.parquet(f"{work_dir}/scored").select(*SCORED_COLUMNS)


# Reference SQL (DuckDB, tables as views under their names) stating what the jobs return.
# It evaluates every slot on every training row (slots x rows) and correlates directly,
# independently of the per-category shortcut the jobs use.
_TRAIN_SQL = """
train AS (
  SELECT _id, ticker, "date", "open", high, low, close FROM {docs}
  WHERE "date" LIKE '%2023-06%' AND ticker IS NOT NULL AND "date" IS NOT NULL AND "open" IS NOT NULL
    AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
)"""

_SLOTS_SQL = """
tickers AS (
  SELECT ticker AS category, row_number() OVER (ORDER BY ticker) - 1 AS idx, count(*) OVER () AS k
  FROM (SELECT DISTINCT ticker FROM train)
), dates AS (
  SELECT "date" AS category, row_number() OVER (ORDER BY "date") - 1 AS idx, count(*) OVER () AS k
  FROM (SELECT DISTINCT "date" FROM train)
), slots AS (
  SELECT idx AS slot, 'ticker' AS source, category FROM tickers WHERE idx < k - 1
  UNION ALL
  SELECT (SELECT max(k) - 1 FROM tickers) + idx, 'date', category FROM dates WHERE idx < k - 1
  UNION ALL
  SELECT (SELECT max(k) - 1 FROM tickers) + (SELECT max(k) - 1 FROM dates) + p, c, NULL
  FROM (VALUES (0, 'open'), (1, 'high'), (2, 'low')) v(p, c)
), cells AS (
  SELECT s.slot, s.source, s.category, t._id, t.close,
         CASE s.source WHEN 'ticker' THEN CAST(t.ticker = s.category AS DOUBLE)
                       WHEN 'date' THEN CAST(t."date" = s.category AS DOUBLE)
                       WHEN 'open' THEN t."open" WHEN 'high' THEN t.high ELSE t.low END AS x
  FROM slots s CROSS JOIN train t
), stats AS (
  SELECT slot, source, category, count(*) AS n, stddev_samp(x) AS scale, var_pop(x) AS vx,
         var_pop(close) AS vy, corr(x, close) AS r, covar_pop(x, close) AS c, avg(x) AS mx,
         avg(close) AS my, stddev_pop(x) AS sx, stddev_pop(close) AS sy
  FROM cells GROUP BY slot, source, category
), scored AS (
  SELECT *, CASE WHEN vx = 0 OR vy = 0 OR r IS NULL THEN 0.0
                 WHEN c * c / (vx * vy) >= 1 - 1e-12 THEN CAST('Infinity' AS DOUBLE)
                 ELSE c * c / (vx * vy) * (n - 2) / (1 - c * c / (vx * vy)) END AS f_score
  FROM stats
), fit AS (
  SELECT *, sign(c) * greatest(abs(c) / sx - 0.24, 0) / (1 + 0.06 / sy) / sx AS b
  FROM (SELECT * FROM scored ORDER BY f_score DESC, slot LIMIT 1)
)"""

_X_SQL = """CASE f.source WHEN 'ticker' THEN CAST({t}.{ticker} = f.category AS DOUBLE)
                     WHEN 'date' THEN CAST({t}."{date}" = f.category AS DOUBLE)
                     WHEN 'open' THEN {t}."{open}" WHEN 'high' THEN {t}.{high} ELSE {t}.{low} END"""
_X_TRAIN = _X_SQL.format(t="t", ticker="ticker", date="date", open="open", high="high", low="low")
_X_TOPIC = _X_SQL.format(t="s", ticker="TICKER", date="DATE", open="OPEN", high="HIGH", low="LOW")

_PREDICTIONS_SELECT = f"""
SELECT t._id, CASE WHEN f.scale > 0 THEN ({_X_TRAIN}) / f.scale ELSE 0.0 END AS feature, t.close,
       f.my + f.b * (({_X_TRAIN}) - f.mx) AS prediction
FROM train t CROSS JOIN fit f
"""

CATEGORY_INDEX_SQL = (
    "WITH" + _TRAIN_SQL.format(docs="stock_docs") + """
SELECT 'ticker' AS "column", ticker AS value, CAST(dense_rank() OVER (ORDER BY ticker) - 1 AS DOUBLE) AS category_index
FROM (SELECT DISTINCT ticker FROM train)
UNION ALL
SELECT 'date', "date", CAST(dense_rank() OVER (ORDER BY "date") - 1 AS DOUBLE)
FROM (SELECT DISTINCT "date" FROM train)
"""
)

FEATURE_WIDTHS_SQL = (
    "WITH" + _TRAIN_SQL.format(docs="stock_docs") + """
SELECT count(*) AS "rows", CAST(count(DISTINCT ticker) - 1 AS INTEGER) AS ticker_size,
       CAST(count(DISTINCT "date") - 1 AS INTEGER) AS date_size,
       CAST(count(DISTINCT ticker) + count(DISTINCT "date") + 1 AS INTEGER) AS width
FROM train
"""
)

F_SCORES_SQL = (
    "WITH" + _TRAIN_SQL.format(docs="stock_docs") + "," + _SLOTS_SQL + """
SELECT CAST(slot AS INTEGER) AS slot, source, category, scale, f_score FROM scored
"""
)

COEFFICIENTS_SQL = (
    "WITH" + _TRAIN_SQL.format(docs="stock_docs") + "," + _SLOTS_SQL + """
SELECT CAST(slot AS INTEGER) AS slot, source, category, b * scale AS weight, my - b * mx AS intercept,
       n AS "rows"
FROM fit
"""
)

JUNE_PREDICTIONS_SQL = "WITH" + _TRAIN_SQL.format(docs="stock_docs") + "," + _SLOTS_SQL + _PREDICTIONS_SELECT

TOPIC_PREDICTIONS_SQL = (
    "WITH" + _TRAIN_SQL.format(docs="stock_docs") + "," + _SLOTS_SQL + f"""
SELECT s.kafka_partition, s.kafka_offset, s.STOCKID, s.CLOSE, f.my + f.b * (({_X_TOPIC}) - f.mx) AS prediction
FROM stock_topic s CROSS JOIN fit f
WHERE s."DATE" LIKE '%2023-06%' AND s."OPEN" IS NOT NULL AND s.HIGH IS NOT NULL AND s.LOW IS NOT NULL
  AND s.TICKER IN (SELECT category FROM tickers) AND s."DATE" IN (SELECT category FROM dates)
"""
)

REFRESHED_PREDICTIONS_SQL = (
    """WITH candidates AS (
  SELECT * FROM stock_topic WHERE "DATE" LIKE '%2023-06%' AND STOCKID IS NOT NULL
), winners AS (
  SELECT * FROM candidates
  QUALIFY row_number() OVER (PARTITION BY STOCKID ORDER BY kafka_offset DESC, kafka_partition DESC) = 1
), refreshed AS (
  SELECT STOCKID AS _id, TICKER AS ticker, "DATE" AS "date", "OPEN" AS "open", HIGH AS high, LOW AS low,
         CLOSE AS close, VOLUME AS volume
  FROM winners
  UNION ALL
  SELECT _id, ticker, "date", "open", high, low, close, volume FROM stock_docs d
  WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.STOCKID = d._id)
),"""
    + _TRAIN_SQL.format(docs="refreshed")
    + ","
    + _SLOTS_SQL
    + _PREDICTIONS_SELECT
)
