"""Stretches of activity per key: sessions that late records extend or join.

Time is cut into slots as wide as the gap that ends a session, so the records of one slot always belong
together. A stream then only keeps one summary per key and slot, which any record may correct, however late
it comes. Sessions follow from neighbouring slots whenever they are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bursa.functions.columns import epoch_micros
from bursa.streaming.keyed_table import KeyedTable
from bursa.streaming.runner import start_stateful, write_each_batch

SLOT_KEY = "slot_key"


def activity_slots(records: DataFrame, key: str, time: str, gap_seconds: int, *totals: Column) -> DataFrame:
    """One row per ``key`` and slot with records: ``first_at``, ``last_at`` and ``totals``; tables and streams."""
    slot = F.floor(epoch_micros(F.col(time)) / F.lit(gap_seconds * 1_000_000)).cast("long")
    slots = records.groupBy(F.col(key), slot.alias("slot")).agg(F.min(time).alias("first_at"), F.max(time).alias("last_at"), *totals)
    return slots.select(F.concat_ws(" ", "slot", key).alias(SLOT_KEY), "*")


def keep_slots(
    spark: SparkSession,
    slots: DataFrame,
    root: str,
    checkpoint: str,
    slots_per_part: int,
    then: Callable[[KeyedTable, int], None] | None = None,
) -> tuple[KeyedTable, StreamingQuery]:
    """Start keeping streamed ``slots`` in a keyed table at ``root``, partitioned by time.

    Each micro-batch replaces the slots that it changed, then calls ``then(table, batch_id)``, which must
    bear being called again for a batch that is replayed.
    """
    part = F.floor(F.substring_index(SLOT_KEY, " ", 1).cast("long") / slots_per_part).cast("long")
    table = KeyedTable(spark, root, SLOT_KEY, slots.columns, ["batch"], part).create(schema=slots.schema)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.withColumn("batch", F.lit(batch_id).cast("long")), batch_id, checkpoint)
        if then:
            then(table, batch_id)

    return table, start_stateful(spark, lambda: write_each_batch(slots, checkpoint, apply, output_mode="update"))


def sessions(slots: DataFrame, key: str, gap_seconds: int, *totals: Column) -> DataFrame:
    """One row per session: ``started_at``, ``ended_at`` and ``totals`` over its slots.

    A slot starts a session if its first record comes more than ``gap_seconds`` after the key's record before.
    A key has one row per slot here, however many records it had.
    """
    along = Window.partitionBy(key).orderBy("slot")
    pause = epoch_micros(F.col("first_at")) - epoch_micros(F.lag("last_at").over(along))
    starts = slots.withColumn("_starts", F.when(pause <= gap_seconds * 1_000_000, 0).otherwise(1))
    return (
        starts.withColumn("_session", F.sum("_starts").over(along))
        .groupBy(key, "_session")
        .agg(F.min("first_at").alias("started_at"), F.max("last_at").alias("ended_at"), *totals)
        .drop("_session")
    )


def silences(slots: DataFrame, key: str, least_seconds: int) -> DataFrame:
    """``key, silent_since, resumed_at`` of pauses of at least ``least_seconds``.

    A key that has not come back by the newest record of all has a null ``resumed_at``.
    """
    newest = slots.agg(F.max("last_at").alias("_newest"))
    resumed = F.lead("first_at").over(Window.partitionBy(key).orderBy("slot"))
    pauses = slots.select(key, F.col("last_at").alias("silent_since"), resumed.alias("resumed_at")).join(F.broadcast(newest))
    until = F.coalesce("resumed_at", "_newest")
    return pauses.where(epoch_micros(until) - epoch_micros(F.col("silent_since")) >= least_seconds * 1_000_000).drop("_newest")
