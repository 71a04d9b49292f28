"""Writing accepted and rejected rows of one pass to their own tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REJECTED = "_rejected"


def write_split(df: DataFrame, rejected: Column, folder: str) -> tuple[str, str]:
    """Write ``df`` once, partitioned into accepted and rejected rows; return both paths.

    One scan of the input fills both tables (``<folder>/_rejected=false`` and ``=true``),
    instead of one scan per table or a cached copy of the whole input.
    """
    df.withColumn(REJECTED, F.coalesce(rejected, F.lit(False))).write.mode("overwrite").partitionBy(REJECTED).parquet(
        folder
    )
    return f"{folder}/{REJECTED}=false", f"{folder}/{REJECTED}=true"


def read_part(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read one side of a split table; an empty side (no files written) reads as no rows."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise
