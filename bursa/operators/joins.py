"""Equi-joins of bars to companies, with skew handling and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bursa.schemas import OFFSET, PARTITION

STOCK_JOIN_COLUMNS = ["STOCKID", "TICKER", "DATE", "OPEN", "HIGH", "LOW", "CLOSE", "VOLUME"]
COMPANY_JOIN_COLUMNS = ["NAME", "LOGO"]
#: Records read before they are packed, and the most that one pack holds.
PACKED_ROWS = 100_000
PACK_SIZE = 1000


def packed_by_ticker(stock: DataFrame, read_rows: int = PACKED_ROWS, most: int = PACK_SIZE) -> DataFrame:
    """(TICKER, _salt, _records): neighbouring records of equal non-null ``TICKER`` in one row, in their order.

    ``stock`` has TICKER, _salt and the columns that go into ``_records``; a pack has its first record's salt.
    """
    columns = [c for c in stock.columns if c not in ("TICKER", "_salt")]

    def packs(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        codes = table.column("TICKER").combine_chunks().dictionary_encode().indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        codes, rows = codes[order], table.take(pa.array(order)).combine_chunks().to_batches()[0]
        new = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
        place = np.arange(len(codes)) - np.repeat(new, np.diff(np.append(new, len(codes))))
        first = np.flatnonzero(place % most == 0)
        records = pa.StructArray.from_arrays([rows.column(c) for c in columns], columns)
        lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(codes)), pa.int32()), records)
        at = pa.array(first)
        return pa.RecordBatch.from_arrays([rows.column("TICKER").take(at), rows.column("_salt").take(at), lists], ["TICKER", "_salt", "_records"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= read_rows:
                yield packs(waiting)
                waiting = []
        if waiting:
            yield packs(waiting)

    records = T.ArrayType(T.StructType([stock.schema[c] for c in columns]))
    kinds = T.StructType().add("TICKER", T.StringType()).add("_salt", T.IntegerType()).add("_records", records)
    return stock.where(F.col("TICKER").isNotNull()).mapInArrow(pack, kinds)


def join_on_ticker(
    stock: DataFrame,
    company: DataFrame,
    salt_buckets: int = 16,
    stock_columns: Sequence[str] = STOCK_JOIN_COLUMNS,
    company_columns: Sequence[str] = COMPANY_JOIN_COLUMNS,
) -> DataFrame:
    """Inner join of every stock record with every company record of equal ``TICKER``.

    Works on batch tables and on two streams (no watermark: join state is kept for the
    whole run, as an unbounded join requires). Exact text equality, so null never matches.

    One ticker can carry a large share of all bars, and a hash join sends a key to one
    task. Each stock record therefore gets a salt from its topic position, and the company
    side, which is small (one row per profile version), is replicated once per salt; the
    join key becomes (ticker, salt) and a hot ticker spreads over ``salt_buckets`` tasks.

    Neighbouring stock records of one ticker cross the join as one row and are taken apart
    after it, since a join of streams reads and writes its state once or more for every row.
    """
    salted_stock = packed_by_ticker(
        stock.select(*stock_columns, F.pmod(F.xxhash64(F.col(PARTITION), F.col(OFFSET)), F.lit(salt_buckets)).cast("int").alias("_salt"))
    )
    salted_company = company.select(
        F.col("TICKER").alias("_company_ticker"),
        *[F.col(c) for c in company_columns],
        F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))).alias("_company_salt"),
    ).where(F.col("_company_ticker").isNotNull())
    joined = salted_stock.join(
        salted_company,
        (salted_stock["TICKER"] == salted_company["_company_ticker"])
        & (salted_stock["_salt"] == salted_company["_company_salt"]),
        "inner",
    )
    each = joined.select("TICKER", F.explode("_records").alias("_record"), *[F.col(c) for c in company_columns])
    return each.select(*[F.col("TICKER") if c == "TICKER" else F.col(f"_record.{c}") for c in stock_columns], *[F.col(c) for c in company_columns])


def estimated_size(df: DataFrame) -> tuple[int, int]:
    """Rows and approximate bytes of ``df``, from one aggregate (strings by their UTF-8 length)."""
    widths = []
    for field in df.schema.fields:
        name = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            widths.append(F.coalesce(F.octet_length(name), F.lit(0)))
        else:
            widths.append(F.lit(8))
    row_bytes = sum(widths[1:], widths[0]) if widths else F.lit(0)
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(row_bytes), F.lit(0))).first()
    return int(rows), int(size)


def join_with_small_side(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int = 64 * 1024 * 1024,
    salt_buckets: int = 16,
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when its measured size is small.

    ``small`` is measured first (one aggregate job; callers persist it when it is reused):
    its row count and the summed width of its values, strings by their UTF-8 length. Over
    ``max_broadcast_bytes`` it is a shuffle join that spreads each key of ``big`` over
    ``salt_buckets`` tasks and repeats ``small`` once for each, since one key can hold a large
    share of ``big``. ``how`` is a join that returns rows of ``big``: inner, left, left_semi
    or left_anti.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"join type {how} would repeat unmatched rows of the small side")
    _, size = estimated_size(small)
    if size <= max_broadcast_bytes:
        return big.join(F.broadcast(small), on, how)
    salt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in big.columns]), F.lit(salt_buckets)).cast("int")
    salts = F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
    keys = [on] if isinstance(on, str) else list(on)
    return big.withColumn("_salt", salt).join(small.withColumn("_salt", salts), [*keys, "_salt"], how).drop("_salt")


def join_within(earlier: DataFrame, later: DataFrame, key: str, seconds: int) -> DataFrame:
    """Pairs of equal ``key`` where ``later`` comes 0 to ``seconds`` after ``earlier``, bounds included.

    Both sides have a ``key`` and a TIMESTAMP ``_time``; other columns must have different names. Works on
    tables and on streams. Where both streams have a watermark on ``_time``, a record leaves the join state
    once the watermark shows that no partner can still come.

    Time is cut into buckets of that length. An earlier record stands in its own bucket and the next one,
    so only neighbours in time meet, and a busy key spreads over as many tasks as it has buckets.
    """
    bucket = F.floor(F.unix_micros("_time") / F.lit(seconds * 1_000_000)).cast("long")
    first = earlier.select(
        F.col(key).alias("_earlier_key"),
        F.col("_time").alias("_earlier_time"),
        *[F.col(c) for c in earlier.columns if c not in (key, "_time")],
        F.explode(F.array(bucket, bucket + 1)).alias("_earlier_bucket"),
    )
    second = later.withColumn("_bucket", bucket)
    near = (F.col("_time") >= F.col("_earlier_time")) & (F.col("_time") <= F.col("_earlier_time") + F.expr(f"interval {seconds} seconds"))
    return second.join(first, (F.col(key) == F.col("_earlier_key")) & (F.col("_bucket") == F.col("_earlier_bucket")) & near).drop(
        "_earlier_key", "_earlier_bucket", "_bucket"
    )
