"""Projections, date filters, named views, positional alignment and row limits."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursa.functions.columns import date_contains
from bursa.schemas import TOPIC_TO_COLLECTION


def project_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pick and order columns; ``None`` keeps all of them (``SELECT *``)."""
    if columns is None:
        return df
    return df.select(*[F.col(f"`{c}`") for c in columns])


def rename_to_collection(df: DataFrame, mapping: Sequence[tuple[str, str]] = TOPIC_TO_COLLECTION, keep: Sequence[str] = ()) -> DataFrame:
    """Rename topic columns to the collection's lower-case names in one ``select``.

    Columns not in ``mapping`` are dropped (``EVENT_TIME`` among them) unless named in
    ``keep``, which carries e.g. the record position needed to order upserts.
    """
    cols = [F.col(f"`{src}`").alias(dst) for src, dst in mapping]
    cols += [F.col(f"`{c}`") for c in keep]
    return df.select(*cols)


def filter_date_like(df: DataFrame, text: str, column: str = "date") -> DataFrame:
    """Keep rows whose date text contains ``text`` (``LIKE '%text%'``, case-sensitive)."""
    return df.where(date_contains(column, text))


def filter_date_equals(df: DataFrame, day: str, column: str = "DATE") -> DataFrame:
    """Keep rows whose date text equals ``day`` exactly."""
    return df.where(F.col(column) == F.lit(day))


def sql_over_view(spark: SparkSession, df: DataFrame, view: str, query: str) -> DataFrame:
    """Name ``df`` as a temporary view and run ``query`` over it, composing SQL and DataFrames."""
    df.createOrReplaceTempView(view)
    return spark.sql(query)


def align_to_target(df: DataFrame, target_columns: Sequence[str]) -> DataFrame:
    """Map columns to a target by position, as ``INSERT INTO t SELECT ...`` does."""
    if len(df.columns) != len(target_columns):
        raise ValueError(
            f"cannot align {len(df.columns)} columns to a target of {len(target_columns)}: {list(target_columns)}"
        )
    return df.toDF(*target_columns)


def limit_rows(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows, in no defined order (works on append streams too)."""
    return df.limit(n)


def preview_rows(df: DataFrame, first: int = 10, second: int = 5) -> pd.DataFrame:
    """A small sample handed to the client as a local pandas table.

    Both limits collapse into one ``CollectLimit``, so at most ``second`` rows leave the
    executors, however large the collection.
    """
    return df.limit(first).limit(second).toPandas()
