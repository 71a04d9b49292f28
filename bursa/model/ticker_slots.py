"""A one-slot price model without dates, for bars of days that training has not seen.

The slots are one 0/1 indicator per training ticker (code-point order, the last one dropped), then
open, high and low. The slot with the greatest squared correlation with the label is kept and fitted
with the same elastic net as the close-price model. An indicator's statistics follow from its
ticker's row count and mean label, so no feature vector is built.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bursa.model.features import PRICE_COLUMNS, NoTrainingRows, slot_value
from bursa.model.regression import elastic_net_slope

#: Squared correlations this close are ties, which the lower slot wins.
TIE = 1e-12


@dataclass(frozen=True)
class TickerModel:
    """The kept slot (``category`` is its ticker, if it is an indicator) and the fitted line."""

    source: str
    category: str | None
    mean_x: float
    mean_y: float
    slope: float
    rows: int

    def prediction(self) -> Column:
        return F.lit(self.mean_y) + F.lit(self.slope) * (slot_value(self.source, self.category) - F.lit(self.mean_x))


def _squared_correlation(cov: float, sd_x: float, sd_y: float) -> float:
    return (cov / sd_x / sd_y) ** 2 if sd_x and sd_y else 0.0


def fit_ticker_model(train: DataFrame, label: str, reg: float = 0.3, elastic_net: float = 0.8) -> TickerModel:
    """Fit on ``train`` (ticker, open, high, low and ``label``, none null)."""
    prices = [e for c in PRICE_COLUMNS for e in (F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_sd"), F.covar_pop(c, label).alias(f"{c}_cov"))]
    total = train.agg(
        F.count(F.lit(1)).alias("rows"), F.avg(label).alias("mean"), F.stddev_pop(label).alias("sd"), F.max("ticker").alias("last"), *prices
    ).first()
    if not total["rows"]:
        raise NoTrainingRows("no rows to train on")
    rows, mean_y, sd_y = total["rows"], total["mean"], total["sd"]

    share = F.col("n") / F.lit(float(rows))
    tickers = (
        train.where(F.col("ticker") < total["last"])
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(label).alias("label_mean"))
        .select("ticker", share.alias("mean"), F.sqrt(share * (1 - share)).alias("sd"), (share * (F.col("label_mean") - mean_y)).alias("cov"))
        .withColumn("r2", F.pow(F.col("cov") / F.col("sd") / F.lit(sd_y), F.lit(2.0)) if sd_y else F.lit(0.0))
        .persist()
    )
    try:
        by_price = {c: _squared_correlation(total[f"{c}_cov"], total[f"{c}_sd"], sd_y) for c in PRICE_COLUMNS}
        best = max([tickers.agg(F.max("r2")).first()[0] or 0.0, *by_price.values()])
        found = tickers.where(F.col("r2") >= best - TIE).orderBy("ticker").first()
    finally:
        tickers.unpersist()
    if found:
        source, category, mean_x, sd_x, cov = "ticker", found["ticker"], found["mean"], found["sd"], found["cov"]
    else:
        source, category = next(c for c in PRICE_COLUMNS if by_price[c] >= best - TIE), None
        mean_x, sd_x, cov = (total[f"{source}_{part}"] for part in ("mean", "sd", "cov"))
    return TickerModel(source, category, mean_x, mean_y, elastic_net_slope(cov, sd_x, sd_y, reg, elastic_net), rows)
