"""Column expressions for date matching, record ordering and validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from bursa.schemas import OFFSET, PARTITION


def date_contains(col: str | Column, text: str) -> Column:
    """True where the date text contains ``text`` (case-sensitive; null never matches).

    This is SQL ``LIKE '%text%'``: Catalyst turns it into ``Contains``, which Parquet
    scans evaluate as a pushed-down ``StringContains`` filter.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.contains(text) & c.isNotNull()


# A trading day written as YYYY-MM-DD with ASCII digits; the length check makes it exact.
ISO_DAY_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def iso_day_reason(key: str | Column, day: str | Column) -> Column:
    """First failing check of a bar record: ``null_key``, ``bad_date`` or null when valid."""
    k = F.col(key) if isinstance(key, str) else key
    d = F.col(day) if isinstance(day, str) else day
    return (
        F.when(k.isNull(), F.lit("null_key"))
        .when(d.isNull() | (F.length(d) != 10) | ~d.rlike(ISO_DAY_PATTERN), F.lit("bad_date"))
        .otherwise(F.lit(None).cast("string"))
    )


def position_order(offset: str = OFFSET, partition: str = PARTITION) -> list[Column]:
    """Topic records are ordered by offset, then partition; later is greater."""
    return [F.col(offset), F.col(partition)]


def latest_of(order: Sequence[Column], payload: Sequence[str]) -> Column:
    """Aggregate keeping the payload of the row with the greatest ``order``.

    ``max`` over a struct compares its fields left to right, so the ordering fields decide
    and the payload only breaks exact ties (copies of one record), which keeps the result
    deterministic. Being a plain ``max``, it is aggregated partially on the map side, so a
    key with thousands of versions leaves each task as one row before the shuffle.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(f"`{c}`") for c in payload]
    return F.max(F.struct(*fields))


def bar_ticker_and_day(key: str = "STOCKID") -> tuple[Column, Column]:
    """The two parts of a bar's key, ``TICKER_DAY``, split at its last underscore.

    The key keeps the plain ticker and day where a record's own may be null or written otherwise.
    """
    day = F.substring_index(key, "_", -1)
    return F.substr(key, F.lit(1), F.length(key) - F.length(day) - 1), day


def is_real_day(text: str | Column) -> Column:
    """True where the first ten characters are a day of the calendar, written ``YYYY-MM-DD``."""
    day = F.substring(text, 1, 10)
    return F.coalesce(day.rlike(f"{ISO_DAY_PATTERN}$") & day.try_cast("date").isNotNull(), F.lit(False))


def epoch_micros(wall: Column) -> Column:
    """Microseconds from 1970 to a zone-less time; the session's time zone plays no part."""
    since = wall - F.lit("1970-01-01").cast("timestamp_ntz")
    return (since.cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("long")
