"""Keep the bar collection in step with the raw stock topic, deletions included.

A record with a null value deletes the bar that its key names. The keyed table keeps a deleted bar as a marked
row, which readers don't see. So an older record of the bar that is replayed later finds a newer one and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bursa import schemas
from bursa.plans.ingest import BAR_ORDER
from bursa.plans.raw_values import read_raw_values, read_registry
from bursa.session import new_job_folder
from bursa.sources.collections import read_keyed_collection
from bursa.sources.framed_values import STOCK_TOPIC_NAME, decode_framed, quarantined_rows
from bursa.sources.tables import table_path
from bursa.streaming.keyed_table import KeyedTable, key_month_partition
from bursa.streaming.runner import drain, write_each_batch

DELETED = "deleted"
#: The document's fields as records name them; the key comes from the record's key.
PAYLOAD = T.StructType([f for f in schemas.STOCK_PAYLOAD if f.name != "STOCKID"])


def mirrored_collection(spark: SparkSession, root: str) -> KeyedTable:
    """The keyed bar collection under ``root`` with a mark for deleted bars."""
    key = schemas.STOCK_DOCS_KEY
    return KeyedTable(spark, root, key, [*schemas.STOCK_DOCS.fieldNames(), DELETED], BAR_ORDER, key_month_partition(key))


def bars_of(table: KeyedTable) -> DataFrame:
    """The bars of a mirrored collection that are not deleted."""
    return table.read().where(~F.col(DELETED)).drop(DELETED)


def _changes(records: DataFrame, deleted: bool) -> DataFrame:
    """Upserts of a mirrored collection from ``key``, position and, unless ``deleted``, the payload's columns."""
    lower = {"_id": F.try_validate_utf8(F.col("key").cast("string")), DELETED: F.lit(deleted)}
    for field in PAYLOAD:
        lower[field.name.lower()] = F.lit(None).cast(field.dataType) if deleted else F.col(field.name)
    position = [F.col("offset").cast("long").alias(schemas.OFFSET), F.col("partition").cast("long").alias(schemas.PARTITION)]
    return records.select(*[lower[c].alias(c) for c in [*schemas.STOCK_DOCS.fieldNames(), DELETED]], *position)


def mirror_bars(values: DataFrame, registry_path: str, table: KeyedTable, work_dir: str, available_now: bool = True) -> None:
    """Apply a stream of raw stock values to ``table``: each bar's latest sound record replaces or deletes it.

    Values that don't decode go to ``<work_dir>/quarantine`` and change nothing. A job that is started again in
    the same ``work_dir`` goes on where it stopped.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        registry = read_registry(batch.sparkSession, registry_path)
        decoded = decode_framed(batch, registry, [STOCK_TOPIC_NAME], PAYLOAD, ("key", "topic", "partition", "offset")).persist()
        try:
            quarantined_rows(decoded).write.mode("overwrite").parquet(f"{work_dir}/quarantine/batch={batch_id}")
            gone = batch.where((F.col("topic") == STOCK_TOPIC_NAME) & F.col("value").isNull())
            changes = _changes(decoded.where("reason is null"), False).union(_changes(gone, True))
            table.merge(changes, batch_id, f"{work_dir}/checkpoint")
        finally:
            decoded.unpersist()

    drain(write_each_batch(values, f"{work_dir}/checkpoint", apply, available_now))


def sync_collection_with_deletions(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The bar collection after all records of the raw stock topic, without the bars that it deletes."""
    work_dir = work_dir or new_job_folder(spark, "sync_collection_with_deletions")
    collection = read_keyed_collection(spark, table_path(tables_dir, "stock_docs")).withColumn(DELETED, F.lit(False))
    table = mirrored_collection(spark, f"{work_dir}/collection").create(collection)
    values = read_raw_values(spark, table_path(tables_dir, "stock_values"), stream=True)
    mirror_bars(values, table_path(tables_dir, "schema_registry"), table, work_dir)
    return bars_of(table)
