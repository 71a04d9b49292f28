"""Starting streaming queries and waiting for them to drain the available input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bursa.session import DEFAULT_CONF

STATE_PARTITIONS = 200
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: A join of streams then keeps one store per state partition instead of four.
JOIN_STATE = "spark.sql.streaming.join.stateFormatVersion"


def _start(writer: DataStreamWriter, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_stateful(spark, start: Callable[[], StreamingQuery], state_partitions: int | None = None) -> StreamingQuery:
    """Start a stateful query with ``state_partitions`` state-store partitions, in RocksDB.

    A stateful query keeps the partition count of its first run for its whole life, so it
    is chosen here, not taken from the session's batch shuffle setting. A job that goes on
    for longer than one run passes a count (``STATE_PARTITIONS`` suits a cluster), since the
    cores it starts with say little about those it will have. Without one, the count is
    twice the cores, which suits a run that ends with its input. The session's settings are
    restored once the query has started; a restarted query keeps those in its checkpoint.
    """
    partitions = state_partitions or 2 * spark.sparkContext.defaultParallelism
    settings = {"spark.sql.shuffle.partitions": str(partitions), STATE_STORE: DEFAULT_CONF[STATE_STORE], JOIN_STATE: "3"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return start()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def drain(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed everything, re-raising its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def write_append(
    stream: DataFrame,
    checkpoint: str,
    path: str | None = None,
    fmt: str = "parquet",
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append a stream's rows to a sink as they arrive.

    The Parquet file sink is exactly-once: its ``_spark_metadata`` log names the files of
    committed batches, so a restart from ``checkpoint`` neither loses nor duplicates rows,
    and a batch read of ``path`` sees only committed files. ``fmt="console"`` prints rows.
    """
    writer = stream.writeStream.format(fmt).outputMode("append")
    if path is not None:
        writer = writer.option("path", path)
    if query_name:
        writer = writer.queryName(query_name)
    return _start(writer, checkpoint, available_now, processing_time)


def write_each_batch(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None],
    available_now: bool = True,
    processing_time: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Hand every micro-batch to ``handler(batch, batch_id)``; handlers must be idempotent per id."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler)
    return _start(writer, checkpoint, available_now, processing_time)
