"""As-of join: every row with the latest earlier row of another table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def calendar_day(time: Column) -> Column:
    return time.cast("date")


def asof_join(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    time: str,
    order: Sequence[str],
    columns: Sequence[Column],
    record: Sequence[str],
    slice_of: Callable[[Column], Column] = calendar_day,
) -> DataFrame:
    """``rows`` with ``columns`` of the version that was valid at their ``time``.

    That is the version of equal ``key`` with the greatest ``time`` not after the row's own; ``order``
    decides between versions of one time. Rows without one, or with a null key or time, are left out, and
    rows that agree in ``record`` are copies of which one remains.

    No pairs are made: rows and versions are sorted together, and each row takes the last version before
    it. A key's time line is cut into slices by ``slice_of``, which must not fall as time grows, so
    a key with a large share of all rows spreads over many tasks. The version that is valid when a slice
    begins comes from a summary of one row per key and slice.
    """
    timed = F.col(key).isNotNull() & F.col(time).isNotNull()
    line = [F.col(key).alias("_key"), slice_of(F.col(time)).alias("_slice")]
    version = F.struct(F.col(time).alias("_time"), *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *columns)
    changes = versions.where(timed).select(*line, version.alias("_version"))

    last = changes.groupBy("_key", "_slice").agg(F.max("_version").alias("_version"))
    wanted = rows.where(timed).select(*line).distinct().withColumn("_version", F.lit(None).cast(last.schema["_version"].dataType))
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    opening = (
        last.union(wanted)
        .groupBy("_key", "_slice")
        .agg(F.max("_version").alias("_version"))
        .select("_key", "_slice", F.last("_version", ignorenulls=True).over(earlier).alias("_version"))
        .where(F.col("_version").isNotNull())
    )

    queries = rows.where(timed).select(
        *line, F.col(time).alias("_at"), F.struct(*record).alias("_record"), F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("_row")
    )
    events = changes.withColumn("_at", F.col("_version._time")).unionByName(opening.withColumn("_at", F.lit(None).cast("timestamp_ntz")))
    # Opening versions come first (null time), and a version comes before the rows of its own time.
    along = Window.partitionBy("_key", "_slice").orderBy("_at", F.col("_record").asc_nulls_first(), "_version")
    valid = F.last("_version", ignorenulls=True).over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = events.unionByName(queries, allowMissingColumns=True).select(
        "_row", valid.alias("_valid"), F.col("_record").eqNullSafe(F.lag("_record").over(along)).alias("_copy")
    )
    names = changes.select("_version.*").columns[1 + len(order) :]
    return joined.where("_row is not null and _valid is not null and not _copy").select("_row.*", *[f"_valid.`{c}`" for c in names])
