"""The close-price model's feature steps as MLlib pipeline stages.

This is the stage-by-stage form of the model: index tickers and dates alphabetically,
one-hot encode them (last category dropped), assemble with open/high/low, and scale every
slot by its sample deviation. Its vector has the same slot numbering as
:mod:`bursa.model.features`, which computes the same statistics without building vectors;
this form is for users who want the vectors themselves, or MLlib's own selector.
"""

from __future__ import annotations

import numpy as np

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    UnivariateFeatureSelector,
    VectorAssembler,
    VectorSlicer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasOutputCol
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursa.model.features import PERFECT_R2


def feature_pipeline(handle_invalid: str = "error") -> Pipeline:
    """Index, encode, assemble and scale: ``ticker, date, open, high, low`` -> ``scaledFeatures``."""
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=["ticker", "date"],
                outputCols=["tickerIndex", "dateIndex"],
                stringOrderType="alphabetAsc",
                handleInvalid=handle_invalid,
            ),
            OneHotEncoder(
                inputCols=["tickerIndex", "dateIndex"],
                outputCols=["tickerOneHot", "dateOneHot"],
                dropLast=True,
                handleInvalid=handle_invalid,
            ),
            VectorAssembler(
                inputCols=["tickerOneHot", "dateOneHot", "open", "high", "low"],
                outputCol="vectorAssembly",
                handleInvalid=handle_invalid,
            ),
            StandardScaler(inputCol="vectorAssembly", outputCol="scaledFeatures", withMean=False, withStd=True),
        ]
    )


def vector_width(df: DataFrame, column: str) -> int:
    """Width of a vector column, read from its ML attribute metadata (no data pass)."""
    meta = df.schema[column].metadata.get("ml_attr", {})
    if "num_attrs" in meta:
        return int(meta["num_attrs"])
    attrs = meta.get("attrs", {})
    return sum(len(v) for v in attrs.values())


def stock_selector(label: str = "close", top: int = 1) -> UnivariateFeatureSelector:
    """MLlib's own selector: continuous features and label, ranked by F-test p-value."""
    selector = UnivariateFeatureSelector(
        featuresCol="scaledFeatures", labelCol=label, outputCol="newFeatures", selectionMode="numTopFeatures"
    )
    return selector.setFeatureType("continuous").setLabelType("continuous").setSelectionThreshold(top)


def fit_features(train: DataFrame) -> PipelineModel:
    """Fit the feature pipeline on the training rows."""
    return feature_pipeline().fit(train)


def f_statistics(dataset: DataFrame, features: str, label: str) -> list[float]:
    """F = r²(n−2)/(1−r²) of every vector slot against ``label`` (0 for a constant slot)."""
    y_min = dataset.agg(F.min(label)).first()[0]
    weight = (F.col(label) - F.lit(y_min) + F.lit(1.0)).alias("_w")
    data = dataset.select(features, label, weight)
    row = data.select(
        Summarizer.metrics("mean", "variance", "count").summary(F.col(features)).alias("plain"),
        Summarizer.metrics("mean").summary(F.col(features), F.col("_w")).alias("weighted"),
        F.avg("_w").alias("mean_w"),
        F.var_pop(label).alias("var_y"),
    ).first()
    n = row["plain"]["count"]
    means = row["plain"]["mean"].toArray()
    var_x = row["plain"]["variance"].toArray() * ((n - 1) / n if n > 0 else 0.0)
    cov = row["mean_w"] * (row["weighted"]["mean"].toArray() - means)
    var_y = row["var_y"] or 0.0
    varying = (var_x > 0) & (var_y > 0)
    r2 = np.where(varying, cov * cov / np.where(varying, var_x * var_y, 1.0), 0.0)
    perfect = r2 >= PERFECT_R2
    f = np.where(perfect, np.inf, r2 * (n - 2) / np.where(perfect, 1.0, 1 - r2))
    return np.where(varying, f, 0.0).tolist()


class FRankSelector(Estimator, HasFeaturesCol, HasLabelCol, HasOutputCol):
    """Keep the ``numTopFeatures`` slots with the greatest F statistic against the label.

    MLlib's ``UnivariateFeatureSelector`` ranks by p-value, and strong features all reach a
    p-value of exactly 0, so the lowest slot wins among them. Every slot has the same
    degrees of freedom, so ranking by F gives the same order without that saturation.

    F values come from one ``Summarizer`` pass over the vectors: slot means and variances,
    and slot means weighted by ``w = label − min(label) + 1`` (positive), which give each
    slot's covariance with the label as ``mean(w)·(weighted_mean(x) − mean(x))`` without
    densifying anything per row. A constant slot scores 0; ties go to the lower slot. The
    fitted stage is a ``VectorSlicer``.
    """

    numTopFeatures = Param(
        Params._dummy(), "numTopFeatures", "number of slots to keep", typeConverter=TypeConverters.toInt
    )

    def __init__(self, featuresCol="scaledFeatures", labelCol="close", outputCol="newFeatures", numTopFeatures=1):
        super().__init__()
        self._setDefault(numTopFeatures=1)
        self._set(featuresCol=featuresCol, labelCol=labelCol, outputCol=outputCol, numTopFeatures=numTopFeatures)

    def _fit(self, dataset: DataFrame) -> VectorSlicer:
        scores = f_statistics(dataset, self.getFeaturesCol(), self.getLabelCol())
        k = self.getOrDefault(self.numTopFeatures)
        ranked = sorted(range(len(scores)), key=lambda i: (-scores[i], i))[:k]
        return VectorSlicer(inputCol=self.getFeaturesCol(), outputCol=self.getOutputCol(), indices=sorted(ranked))


def price_pipeline(top: int = 1, reg: float = 0.3, elastic_net: float = 0.8) -> Pipeline:
    """The whole close-price model as one MLlib pipeline: features, F-ranked slots, elastic net."""
    stages = feature_pipeline().getStages()
    stages.append(FRankSelector(numTopFeatures=top))
    stages.append(
        LinearRegression(featuresCol="newFeatures", labelCol="close", regParam=reg, elasticNetParam=elastic_net, tol=1e-9)
    )
    return Pipeline(stages=stages)


def prediction_report(scored: DataFrame) -> DataFrame:
    """``_id, feature, close, prediction`` rows from a fitted pipeline's output."""
    return scored.select(
        "_id", vector_to_array("newFeatures")[0].alias("feature"), "close", F.col("prediction").alias("prediction")
    )
