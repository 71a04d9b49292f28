"""The close-price model: categorical indicators plus prices, F-ranked slot selection and
an elastic-net linear regression of ``close``, fitted with Spark aggregations and MLlib."""

from bursa.model.features import (
    category_dictionary,
    slot_layout,
    slot_scores,
    training_rows,
)
from bursa.model.regression import PriceModel, fit_price_model, fit_top_k_model

__all__ = [
    "PriceModel",
    "category_dictionary",
    "fit_price_model",
    "fit_top_k_model",
    "slot_layout",
    "slot_scores",
    "training_rows",
]
