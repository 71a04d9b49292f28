"""Close-price models of many training periods from one pass over the bars.

Each month's bars are reduced to moments: one row for its prices and one per ticker. Moments of several
months add up, so a model of any period costs no further pass. The slots are those of
:mod:`bursa.model.ticker_slots`: an indicator per training ticker (the last one dropped), then open, high, low.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bursa.model.features import LABEL, PRICE_COLUMNS
from bursa.model.ticker_slots import TIE

VALUES = (*PRICE_COLUMNS, LABEL)


@dataclass(frozen=True)
class Moments:
    """``months``: a row per period with sums of its prices; ``tickers``: a row per period and ticker.

    Sums are taken about ``centres``, the means of all bars, so that they keep their digits when subtracted.
    """

    months: DataFrame
    tickers: DataFrame
    centres: dict[str, float]


def monthly_moments(bars: DataFrame) -> Moments:
    """Moments of ``bars`` (month, ticker, open, high, low, close, none null) by month."""
    means = bars.agg(*[F.avg(c).alias(c) for c in VALUES]).first()
    centres = {c: means[c] or 0.0 for c in VALUES}
    off = {c: F.col(c) - F.lit(centres[c]) for c in VALUES}
    sums = [F.count(F.lit(1)).alias("n")]
    for c in VALUES:
        sums += [F.sum(off[c]).alias(f"{c}_sum"), F.sum(off[c] * off[c]).alias(f"{c}_squares"), F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    sums += [F.sum(off[c] * off[LABEL]).alias(f"{c}_products") for c in PRICE_COLUMNS]
    tickers = bars.groupBy("month", "ticker").agg(F.count(F.lit(1)).alias("n"), F.sum(off[LABEL]).alias("sum"))
    return Moments(bars.groupBy("month").agg(*sums), tickers, centres)


def moments_before(moments: Moments) -> Moments:
    """For every month but the first, the moments of all earlier months together."""
    months = [r["month"] for r in moments.months.select("month").orderBy("month").collect()]
    # One row a month: this window holds as many rows as the calendar has months.
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    combine = lambda c: F.min(c) if c.endswith("_min") else F.max(c) if c.endswith("_max") else F.sum(c)
    totals = moments.months.select("month", *[combine(c).over(earlier).alias(c) for c in moments.months.columns if c != "month"])

    so_far = Window.partitionBy("ticker").orderBy("month")
    running = moments.tickers.select(
        "ticker",
        F.sum("n").over(so_far).alias("n"),
        F.sum("sum").over(so_far).alias("sum"),
        F.col("month").alias("_from"),
        F.lead("month").over(so_far).alias("_to"),
    )
    # A ticker's totals hold until its next month with bars.
    later = F.filter(F.array(*[F.lit(m) for m in months]), lambda m: (m > F.col("_from")) & F.coalesce(m <= F.col("_to"), F.lit(True)))
    tickers = running.select(F.explode(later).alias("month"), "ticker", "n", "sum")
    return Moments(totals.where("n is not null"), tickers, moments.centres)


def slot_statistics(moments: Moments) -> DataFrame:
    """Every feature slot of every period: ``month, slot, source, category`` and its moments with the label."""
    mean = lambda c: F.col(f"{c}_sum") / F.col("n")
    deviation = lambda c: F.when(
        F.col(f"{c}_min") < F.col(f"{c}_max"), F.sqrt(F.greatest(F.col(f"{c}_squares") / F.col("n") - mean(c) * mean(c), F.lit(0.0)))
    ).otherwise(0.0)
    label = [mean(LABEL).alias("label_off"), (mean(LABEL) + moments.centres[LABEL]).alias("mean_y"), deviation(LABEL).alias("sd_y")]
    priced = [
        F.struct(
            F.lit(c).alias("source"),
            (mean(c) + moments.centres[c]).alias("mean_x"),
            deviation(c).alias("sd_x"),
            (F.col(f"{c}_products") / F.col("n") - mean(c) * mean(LABEL)).alias("cov"),
        )
        for c in PRICE_COLUMNS
    ]
    months = moments.months.select("month", F.col("n").alias("rows"), *label, F.array(*priced).alias("_prices"))

    order = Window.partitionBy("month").orderBy("ticker")
    widths = moments.tickers.groupBy("month").agg((F.count(F.lit(1)) - 1).cast("int").alias("width"))
    months = months.join(widths, "month").persist()
    share = F.col("n") / F.col("rows")
    indicators = (
        moments.tickers.withColumn("slot", F.row_number().over(order) - 1)
        .join(F.broadcast(months), "month")
        .where(F.col("slot") < F.col("width"))
        .select(
            "month", "slot", F.lit("ticker").alias("source"), F.col("ticker").alias("category"), share.alias("mean_x"),
            F.sqrt(share * (1 - share)).alias("sd_x"), (share * (F.col("sum") / F.col("n") - F.col("label_off"))).alias("cov"), "mean_y", "sd_y",
        )
    )
    prices = months.select("month", "width", "mean_y", "sd_y", F.posexplode("_prices").alias("_at", "_price")).select(
        "month", (F.col("width") + F.col("_at")).alias("slot"), "_price.source", F.lit(None).cast("string").alias("category"),
        "_price.mean_x", "_price.sd_x", "_price.cov", "mean_y", "sd_y",
    )
    varies = (F.col("sd_x") > 0) & (F.col("sd_y") > 0)
    correlation = F.when(varies, F.col("cov") / F.col("sd_x") / F.col("sd_y")).otherwise(0.0)
    return indicators.unionByName(prices).withColumn("r2", correlation * correlation)


def best_slots(slots: DataFrame) -> DataFrame:
    """The slot of each month with the greatest squared correlation, or the lowest one that ties with it."""
    best = slots.groupBy("month").agg(F.max("r2").alias("_best"))
    kept = [F.col(c) for c in slots.columns if c != "month"]
    tied = slots.join(F.broadcast(best), "month").where(F.col("r2") >= F.col("_best") - TIE)
    return tied.groupBy("month").agg(F.min(F.struct(*kept)).alias("_slot")).select("month", "_slot.*")


def slope(reg: float, elastic_net: float = 0.8) -> Column:
    """The elastic net's slope for a row of :func:`best_slots`, by its closed form."""
    shrunk = F.greatest(F.abs("cov") / F.col("sd_x") - F.lit(float(reg * elastic_net)), F.lit(0.0))
    fitted = F.signum("cov") * shrunk / (1 + F.lit(float(reg * (1 - elastic_net))) / F.col("sd_y")) / F.col("sd_x")
    return F.when((F.col("sd_x") > 0) & (F.col("sd_y") > 0), fitted).otherwise(0.0)


def chosen_value(source: str = "source", category: str = "category") -> Column:
    """The value on each row of the slot that the row's own model uses; a null or unseen ticker gives 0."""
    indicator = F.coalesce((F.col("ticker") == F.col(category)).cast("double"), F.lit(0.0))
    value = F.when(F.col(source) == "ticker", indicator)
    for c in PRICE_COLUMNS:
        value = value.when(F.col(source) == c, F.col(c))
    return value
