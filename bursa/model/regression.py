"""Elastic-net regression of ``close`` on the selected slots, and scoring with it.

With one selected slot the elastic-net problem MLlib solves (features and label
standardized, penalty ``reg·(α·|w| + (1−α)/2·w²)``) has a closed form, so the fit is a
single aggregate over the training rows:

    b = sign(c)·max(|c|/sx − reg·α, 0) / (1 + reg·(1−α)/sy) / sx,   intercept = ȳ − b·x̄

where c is the population covariance of the unscaled slot ``x`` with ``close`` and sx, sy
are population deviations. With several slots, :func:`fit_top_k_model` hands the
scaled slots to MLlib's ``LinearRegression`` with the same penalty.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bursa.model.features import (
    LABEL,
    SlotLayout,
    category_stats,
    f_test_p_value,
    layout_of,
    scored_slots,
    slot_value,
)


@dataclass(frozen=True)
class Slot:
    """A selected feature slot and the statistics the fit needs."""

    slot: int
    source: str
    category: str | None
    scale: float
    f_score: float
    mean_x: float
    cov_xy: float
    sd_x: float

    def value(self, columns: dict[str, str] | None = None) -> Column:
        return slot_value(self.source, self.category, columns)

    def scaled(self, columns: dict[str, str] | None = None) -> Column:
        """The slot divided by its sample deviation (0 for a constant slot)."""
        if not self.scale:
            return F.lit(0.0)
        return self.value(columns) / F.lit(self.scale)


@dataclass(frozen=True)
class PriceModel:
    """A fitted one-slot close-price model."""

    slot: Slot
    weight_raw: float  # per unit of the unscaled slot
    mean_y: float
    rows: int
    layout: SlotLayout

    @property
    def weight(self) -> float:
        """Weight per unit of the scaled feature."""
        return self.weight_raw * (self.slot.scale or 0.0)

    @property
    def intercept(self) -> float:
        return self.mean_y - self.weight_raw * self.slot.mean_x

    def prediction(self, columns: dict[str, str] | None = None) -> Column:
        """ȳ + b·(x − x̄) for the slot value on each row."""
        return F.lit(self.mean_y) + F.lit(self.weight_raw) * (self.slot.value(columns) - F.lit(self.slot.mean_x))


def elastic_net_slope(cov_xy: float, sd_x: float, sd_y: float, reg: float, elastic_net: float) -> float:
    """Closed-form elastic-net slope for one feature, on the feature's original scale."""
    if not sd_x or not sd_y:
        return 0.0
    shrunk = max(abs(cov_xy) / sd_x - reg * elastic_net, 0.0)
    return math.copysign(1.0, cov_xy) * shrunk / (1 + reg * (1 - elastic_net) / sd_y) / sd_x


def _slot_from_row(row) -> Slot:
    return Slot(
        slot=int(row["slot"]),
        source=row["source"],
        category=row["category"],
        scale=row["scale"] or 0.0,
        f_score=row["f_score"],
        mean_x=row["mean_x"],
        cov_xy=row["cov_xy"],
        sd_x=row["sd_x"] or 0.0,
    )


def top_slots(scores: DataFrame, k: int, rank_by: str = "f", rows: int | None = None) -> list[Slot]:
    """The ``k`` best slots, ties to the lower slot (a distributed top-k).

    ``rank_by="f"`` takes the greatest F statistic. ``rank_by="p_value"`` takes the
    smallest F-test p-value, as MLlib's selector does; strong slots then all tie at 0.
    """
    if rank_by == "f":
        key = F.col("f_score").desc()
    elif rank_by == "p_value":
        if rows is None:
            raise ValueError("ranking by p-value needs the row count")
        key = f_test_p_value(F.col("f_score"), rows).asc()
    else:
        raise ValueError(f"rank_by must be 'f' or 'p_value', not {rank_by!r}")
    picked = scores.orderBy(key, F.col("slot").asc()).limit(k).collect()
    return [_slot_from_row(r) for r in picked]


def fit_price_model(train: DataFrame, reg: float = 0.3, elastic_net: float = 0.8, rank_by: str = "f") -> PriceModel:
    """Select the best slot (by F, or by p-value) and fit the one-slot elastic net on ``train``.

    Fails, naming the column, when ticker or date has fewer than two distinct values.
    """
    stats = category_stats(train).persist()
    try:
        layout = layout_of(stats)
        layout.require_categories()
        scores, label = scored_slots(train, layout, stats)
        (best,) = top_slots(scores, 1, rank_by, layout.rows)
    finally:
        stats.unpersist()
    slope = elastic_net_slope(best.cov_xy, best.sd_x, label.sd_y, reg, elastic_net)
    return PriceModel(slot=best, weight_raw=slope, mean_y=label.mean_y, rows=layout.rows, layout=layout)


@dataclass(frozen=True)
class TopKModel:
    """A fitted close-price model on several scaled slots (MLlib ``LinearRegressionModel``)."""

    slots: list[Slot]
    model: object

    def transform(self, df: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
        """Append ``prediction`` to every row of ``df`` (batch or stream)."""
        names = [f"_slot{i}" for i in range(len(self.slots))]
        with_slots = df.select("*", *[s.scaled(columns).alias(n) for s, n in zip(self.slots, names)])
        assembled = VectorAssembler(inputCols=names, outputCol="_features").transform(with_slots)
        return self.model.transform(assembled).drop("_features", *names)


def fit_top_k_model(
    train: DataFrame,
    k: int = 3,
    reg: float = 0.3,
    elastic_net: float = 0.8,
    max_iter: int = 100,
    tol: float = 1e-9,
) -> TopKModel:
    """Fit MLlib's elastic-net ``LinearRegression`` on the ``k`` best slots by F.

    Only the ``k`` selected slots are built (as scalar expressions, then assembled), so the
    cost does not grow with the number of categories.
    """
    stats = category_stats(train).persist()
    try:
        layout = layout_of(stats)
        layout.require_categories()
        slots = top_slots(scored_slots(train, layout, stats)[0], k)
    finally:
        stats.unpersist()
    names = [f"_slot{i}" for i in range(len(slots))]
    data = train.select(F.col(LABEL), *[s.scaled().alias(n) for s, n in zip(slots, names)])
    data = VectorAssembler(inputCols=names, outputCol="_features").transform(data)
    lr = LinearRegression(
        featuresCol="_features",
        labelCol=LABEL,
        regParam=reg,
        elasticNetParam=elastic_net,
        fitIntercept=True,
        standardization=True,
        maxIter=max_iter,
        tol=tol,
    )
    return TopKModel(slots=slots, model=lr.fit(data))
