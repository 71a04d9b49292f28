"""Reading corpus tables, telling rows apart, cutting lineage and totalling in seeded order."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bursa.session import new_job_folder, shared_folder
from bursa.sources.tables import table_path

ROW = "_row"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def on_file(df: DataFrame) -> DataFrame:
    """``df`` itself if it only selects from Parquet files, or else a copy of it in the shared folder."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.child()
    if plan.nodeName() == "LogicalRelation" and plan.simpleString(1).endswith(" parquet"):
        return df
    folder = new_job_folder(df.sparkSession, "rows")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a number per row, so that repeated rows and repeated ids stay apart.

    The number follows from the row's file and its place there. So it is the same in every scan, whichever
    columns are read and however Spark cuts the files. To number a table twice alike, pass it through
    ``on_file`` first. Files are told apart by 63 bits of a hash: among a million files of 100,000 rows,
    two rows share a number with a chance of about one in a hundred.
    """
    df = on_file(df)
    place = df.metadataColumn("_metadata")
    return df.withColumn(ROW, F.shiftrightunsigned(F.xxhash64(place["file_path"]), 1) + place["row_index"])


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that later jobs and lost executors read it there."""
    spark = df.sparkSession
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


def without(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """The columns of ``df`` except those named like a result column, which the result replaces."""
    taken = {n.lower() for n in names}
    return [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]


def running_total(
    df: DataFrame, rows: int, value: str, order: Sequence[str], group: str | None = None, name: str = "before", seed: int = 0
) -> DataFrame:
    """Add ``name``: the total of ``value`` over the rows of the same ``group`` that come earlier.

    The order is a seeded shuffle: by a hash of the ``order`` columns, then by those columns. It doesn't
    depend on how the table is partitioned; a row number, where there is one, only parts equal rows.
    ``rows`` is the number of rows, of which about 20,000 share a hash range. Each range is
    totalled on its own, and only the totals of ranges are accumulated across a group, so a group
    with most of the rows is still spread over many tasks. ``group`` must not be null.
    """
    ranges = max(1, math.ceil(rows / 20_000))
    keys = ["_range"] + ([group] if group else [])
    placed = df.withColumn("_hash", F.xxhash64(F.lit(seed), *order)).withColumn(
        "_range", F.floor((F.shiftrightunsigned("_hash", 33) / F.lit(float(1 << 31))) * ranges).cast("int")
    )
    totals = placed.groupBy(*keys).agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*([group] if group else [F.lit(0)])).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*keys, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    ties = [ROW] if ROW in df.columns and ROW not in order else []
    within = Window.partitionBy(*keys).orderBy("_hash", *order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.join(starts, keys)
        .withColumn(name, F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop("_hash", "_range", "_start")
    )
