"""Feature slots of the close-price model, computed relationally.

The model's feature vector is, in order: one 0/1 indicator per distinct ticker (ascending
code-point order, the last one dropped), likewise per distinct date, then ``open``,
``high`` and ``low``. Each slot is scaled by its sample standard deviation.

Nothing here materialises that vector. An indicator slot's statistics follow from the
count and mean ``close`` of its category, so scoring all slots is one ``groupBy`` per
categorical column (one output row per category) plus one global aggregate for the
prices. Both aggregate partially on the map side, so the cost is one pass over the rows and
a shuffle of one row per category per task, whatever the row count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bursa.functions.columns import date_contains

CATEGORY_COLUMNS = ("ticker", "date")
PRICE_COLUMNS = ("open", "high", "low")
LABEL = "close"
TRAINING_COLUMNS = ("_id",) + CATEGORY_COLUMNS + PRICE_COLUMNS + (LABEL,)


class NoTrainingRows(ValueError):
    """No collection row matched the training filter."""


class TooFewCategories(ValueError):
    """A categorical column has fewer than two distinct values, so it gives no indicator."""


def training_rows(docs: DataFrame, date_text: str = "2023-06") -> DataFrame:
    """Collection rows whose date contains ``date_text`` with every feature and the label set."""
    complete = F.lit(True)
    for c in CATEGORY_COLUMNS + PRICE_COLUMNS + (LABEL,):
        complete = complete & F.col(c).isNotNull()
    return docs.where(date_contains("date", date_text) & complete).select(*TRAINING_COLUMNS)


@dataclass(frozen=True)
class SlotLayout:
    """Widths of the indicator blocks and of the whole vector, and the row count."""

    rows: int
    tickers: int
    dates: int

    @property
    def ticker_size(self) -> int:
        return max(self.tickers - 1, 0)

    @property
    def date_size(self) -> int:
        return max(self.dates - 1, 0)

    @property
    def width(self) -> int:
        return self.ticker_size + self.date_size + len(PRICE_COLUMNS)

    def offset(self, column: str) -> int:
        """Slot number of the first slot of ``column``'s block."""
        if column == "ticker":
            return 0
        if column == "date":
            return self.ticker_size
        return self.ticker_size + self.date_size + PRICE_COLUMNS.index(column)

    def require_categories(self) -> None:
        """Fail, naming the column, when a categorical column has fewer than two values."""
        for column, distinct in (("ticker", self.tickers), ("date", self.dates)):
            if distinct < 2:
                raise TooFewCategories(
                    f"column '{column}' has {distinct} distinct value(s) among the training rows; at least two are needed"
                )


def category_stats(train: DataFrame) -> DataFrame:
    """One row per (source, category): row count, mean label and index within its column.

    Both categorical columns are aggregated in a single pass with grouping sets (partial
    aggregation on the map side); the window that numbers the values runs over this small
    result, partitioned by column, so its size is the dictionary's, not the row count's.
    Spark compares strings by their UTF-8 bytes, which is code-point order.
    """
    grouped = train.groupingSets([["ticker"], ["date"]], "ticker", "date").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("n_cat"), F.avg(LABEL).alias("label_mean")
    )
    stats = grouped.select(
        F.when(F.col("_gid") == 1, F.lit("ticker")).otherwise(F.lit("date")).alias("source"),
        F.when(F.col("_gid") == 1, F.col("ticker")).otherwise(F.col("date")).alias("category"),
        "n_cat",
        "label_mean",
    )
    w = Window.partitionBy("source").orderBy("category")
    return stats.withColumn("category_index", F.row_number().over(w) - 1)


def layout_of(stats: DataFrame) -> SlotLayout:
    """Row count and distinct categories from :func:`category_stats` (a few rows to the driver)."""
    counts = {
        r["source"]: (r["values"], r["rows"])
        for r in stats.groupBy("source").agg(F.count(F.lit(1)).alias("values"), F.sum("n_cat").alias("rows")).collect()
    }
    tickers, rows = counts.get("ticker", (0, 0))
    dates, _ = counts.get("date", (0, 0))
    if not rows:
        raise NoTrainingRows("no rows matched the training filter")
    return SlotLayout(int(rows), int(tickers), int(dates))


def slot_layout(train: DataFrame) -> SlotLayout:
    """Count rows and distinct tickers and dates of the training rows."""
    return layout_of(category_stats(train))


def category_dictionary(train: DataFrame) -> DataFrame:
    """``column, value, category_index``: each distinct value numbered 0, 1, ... in code-point order."""
    return category_stats(train).select(
        F.col("source").alias("column"),
        F.col("category").alias("value"),
        F.col("category_index").cast("double").alias("category_index"),
    )


# A perfect correlation computed in floating point lands within a few ulps of r² = 1; such
# values are taken as exactly 1 (F = +inf) rather than as an enormous finite F.
PERFECT_R2 = 1.0 - 1e-12


def _f_statistic(r2: Column, n: Column | float, constant: Column) -> Column:
    """F = r²(n−2)/(1−r²); 0 for a constant slot or label, +inf when r² reaches 1."""
    return (
        F.when(constant, F.lit(0.0))
        .when(r2 >= PERFECT_R2, F.lit(float("inf")))
        .otherwise(r2 * (F.lit(n) - 2) / (1 - r2))
    )


def f_statistic_value(r2: float, n: int, constant: bool) -> float:
    """The same F as :func:`_f_statistic`, for values already on the driver."""
    if constant:
        return 0.0
    if r2 >= PERFECT_R2:
        return float("inf")
    return r2 * (n - 2) / (1 - r2)


SCORE_SCHEMA = T.StructType(
    [
        T.StructField("slot", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("f_score", T.DoubleType()),
        T.StructField("mean_x", T.DoubleType()),
        T.StructField("cov_xy", T.DoubleType()),
        T.StructField("sd_x", T.DoubleType()),
    ]
)


@dataclass(frozen=True)
class LabelStats:
    """Mean and population deviation of the label over the training rows."""

    mean_y: float
    sd_y: float


def slot_scores(train: DataFrame, layout: SlotLayout, stats: DataFrame | None = None) -> DataFrame:
    """One row per slot: ``slot, source, category, scale, f_score`` and fitting statistics.

    Beside the reported columns it carries ``mean_x`` (slot mean), ``cov_xy`` (population
    covariance with the label) and ``sd_x`` (population deviation) for the regression.
    """
    return scored_slots(train, layout, stats)[0]


def scored_slots(
    train: DataFrame, layout: SlotLayout, stats: DataFrame | None = None
) -> tuple[DataFrame, LabelStats]:
    """The slot score table and the label's statistics (see :func:`slot_scores`).

    ``stats`` is the :func:`category_stats` of ``train`` when the caller already has it.
    """
    n = layout.rows
    g = train.agg(
        F.avg(LABEL).alias("mean_y"),
        F.stddev_pop(LABEL).alias("sd_y"),
        F.var_pop(LABEL).alias("var_y"),
        *[
            e
            for c in PRICE_COLUMNS
            for e in (
                F.avg(c).alias(f"{c}_mean"),
                F.stddev_samp(c).alias(f"{c}_scale"),
                F.stddev_pop(c).alias(f"{c}_sd"),
                F.var_pop(c).alias(f"{c}_var"),
                F.covar_pop(c, LABEL).alias(f"{c}_cov"),
            )
        ],
    )
    g = g.first()
    mean_y, sd_y, var_y = g["mean_y"], g["sd_y"] or 0.0, g["var_y"] or 0.0

    # Indicator slots: with p = n_v / n, the slot has mean p, population variance p(1 − p)
    # and population covariance p(m_v − ȳ) with the label, m_v being the category's mean.
    stats = category_stats(train) if stats is None else stats
    last = F.when(F.col("source") == "ticker", F.lit(layout.tickers - 1)).otherwise(F.lit(layout.dates - 1))
    first_slot = F.when(F.col("source") == "ticker", F.lit(layout.offset("ticker"))).otherwise(F.lit(layout.offset("date")))
    p = F.col("n_cat") / F.lit(float(n))
    var_x = p * (1 - p)
    cov = p * (F.col("label_mean") - F.lit(mean_y))
    r2 = F.when((var_x > 0) & F.lit(var_y > 0), cov * cov / (var_x * F.lit(var_y))).otherwise(F.lit(0.0))
    constant = (var_x <= 0) | F.lit(var_y <= 0.0)
    indicators = stats.where(F.col("category_index") < last).select(
        (first_slot + F.col("category_index")).cast("int").alias("slot"),
        F.col("source"),
        F.col("category"),
        F.sqrt(var_x * F.lit(n / (n - 1.0) if n > 1 else float("nan"))).alias("scale"),
        _f_statistic(r2, float(n), constant).alias("f_score"),
        p.alias("mean_x"),
        cov.alias("cov_xy"),
        F.sqrt(var_x).alias("sd_x"),
    )

    prices = []
    for c in PRICE_COLUMNS:
        sd_x = g[f"{c}_sd"] or 0.0
        var_x_value = g[f"{c}_var"] or 0.0
        # r² from the population covariance and variances; a constant slot or label has no
        # correlation (and Spark's corr would divide by zero under ANSI mode).
        is_constant = var_x_value <= 0.0 or var_y <= 0.0
        r2_value = 0.0 if is_constant else g[f"{c}_cov"] ** 2 / (var_x_value * var_y)
        f_value = f_statistic_value(r2_value, n, is_constant)
        prices.append((layout.offset(c), c, None, g[f"{c}_scale"], f_value, g[f"{c}_mean"], g[f"{c}_cov"], sd_x))
    price_rows = train.sparkSession.createDataFrame(prices, SCORE_SCHEMA)
    return indicators.unionByName(price_rows), LabelStats(mean_y, sd_y)


def f_test_p_value(f_score, n: int):
    """One minus the F(1, n−2) cumulative probability of ``f_score``, in double precision.

    The cumulative probability is the regularized incomplete beta function evaluated by
    commons-math on the JVM (Spark ships it), which is how MLlib's F-test computes it; a
    p-value below about 1e-16 therefore becomes exactly 0, as it does there.
    """
    d = float(n - 2)
    x = f_score / (f_score + F.lit(d))
    cdf = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x,
        F.lit(0.5),
        F.lit(d / 2),
    ).cast("double")
    return (
        F.when(f_score <= 0, F.lit(1.0))
        .when(f_score == float("inf"), F.lit(0.0))
        .otherwise(F.lit(1.0) - cdf)
    )


def slot_value(source: str, category: str | None, columns: dict[str, str] | None = None) -> Column:
    """The unscaled value of a slot on a row (indicator: 1.0 when the category matches)."""
    columns = columns or {}
    name = columns.get(source, source)
    if source in CATEGORY_COLUMNS:
        return F.when(F.col(name) == F.lit(category), F.lit(1.0)).otherwise(F.lit(0.0))
    return F.col(name).cast("double")
