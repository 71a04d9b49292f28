"""Bounded reads of document collections through a declared schema.

The schema is always declared, never inferred: undeclared fields are not read and missing
ones come back null. Parquet is the offline format; a deployment passes its store's format
and options (for example ``mongodb`` with ``connection.uri``, ``database``, ``collection``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bursa import schemas


def read_collection(
    spark: SparkSession,
    path: str | None,
    schema: T.StructType,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a collection with a declared schema; only the declared columns are scanned."""
    reader = spark.read.format(fmt).schema(schema).options(**options)
    df = reader.load(path) if path is not None else reader.load()
    return df.select(*schema.fieldNames())


def read_keyed_collection(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """The keyed bar collection (``_id`` plus seven bar fields)."""
    return read_collection(spark, path, schemas.STOCK_DOCS, fmt, **options)


def read_preview_collection(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """The upstream preview collection (``id`` plus six bar fields, no volume)."""
    return read_collection(spark, path, schemas.STOCK_PREVIEW, fmt, **options)
