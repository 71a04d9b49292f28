"""Compaction of a changelog to the latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bursa.functions.columns import latest_of


def latest_per_key(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per non-null ``key`` with ``columns`` of the row having the greatest ``order``.

    Copies of one record tie on ``order`` and are one record. The aggregation is a struct
    ``max`` grouped by key, so the map side collapses each key's versions before the single
    shuffle on ``key``; a key with thousands of versions costs one row per task.
    """
    payload = [c for c in (columns if columns is not None else df.columns) if c != key]
    latest = (
        df.where(F.col(f"`{key}`").isNotNull())
        .groupBy(F.col(f"`{key}`").alias(key))
        .agg(latest_of(order, payload).alias("_latest"))
    )
    return latest.select(F.col(f"`{key}`"), *[F.col(f"_latest.`{c}`").alias(c) for c in payload])
