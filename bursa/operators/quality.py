"""Record-level hygiene: replay removal and validation before ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursa.functions.columns import iso_day_reason
from bursa.schemas import OFFSET, PARTITION


def drop_replayed_copies(
    df: DataFrame, position: tuple[str, ...] = (PARTITION, OFFSET), copies_are_identical: bool = True
) -> DataFrame:
    """One row per topic position. Rows sharing a position are copies of one record.

    Producer retries repeat content at new positions and therefore all stay. A replay
    repeats the whole record, position included, so when copies are identical in every
    column a plain ``distinct`` gives the same rows; it runs as a hash aggregate on all
    columns (no sort on either side of the shuffle). With ``copies_are_identical=False``
    one row is kept per position whatever the payload, at the cost of a sort aggregate.
    """
    if copies_are_identical:
        return df.distinct()
    return df.dropDuplicates(list(position))


def split_malformed_bars(df: DataFrame, key: str = "STOCKID", day: str = "DATE") -> tuple[DataFrame, DataFrame]:
    """Split bar records into (valid, quarantined).

    A record is quarantined with the first failing reason: ``null_key`` when the bar key is
    null, ``bad_date`` when the day is not exactly ``YYYY-MM-DD``. Valid records pass on
    unchanged; quarantined ones carry an extra ``reason`` column.
    """
    tagged = df.withColumn("reason", iso_day_reason(key, day))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return valid, quarantined
