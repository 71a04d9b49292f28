"""A keyed table kept current by streaming upserts ("a later record replaces the document").

Storage is plain Parquet written in versions, plus two small logs:

* ``data/<version>-<id>/_part=<p>/``: the rows of partition ``p`` as of ``version``;
* ``_log/<version>``: the partitions that the version rewrote, the writer and the writer's batch,
  put there only after its data is written.

A row's partition comes from an integer expression of the key (for bars, the month of the
day in the key), so a micro-batch of recent bars touches only the partitions of its days.
The first merge reads the seed collection and writes every partition once. A later merge
reduces the batch to its latest row per key (partial aggregation on the map side), reads
only the touched partitions of the previous version, merges them in one shuffle on the key,
writes them as the new version and commits. Untouched partitions are carried over by the
manifest without being read or written. Readers take the newest committed version, so a
reader never sees a half-written version, and a writer never overwrites what it reads.

Every stored row keeps its ordering columns (topic offset and partition) and a merge keeps
the greatest ordering per key. Every merge builds on the newest committed version and writes
to a folder of its own. Several jobs can write the table at the same time: a version's log
folder can be put in place only once, and a job that comes second merges again with what the
first one wrote. A batch that its writer has already committed is skipped when Structured
Streaming replays it. No record is lost or applied twice, whatever order or grouping the
micro-batches come in.

On a store with a native keyed upsert (MongoDB ``replaceOne`` by ``_id``, a Delta
``MERGE``), a deployment writes each reduced batch there instead; the reduction and its
ordering stay the same.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bursa.operators.latest import latest_per_key
from bursa.streaming.runner import write_each_batch

PART = "_part"

# One commit row per version: the partitions it rewrote and the folder holding them.
_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("parts", T.ArrayType(T.LongType())),
        T.StructField("folder", T.StringType()),
        T.StructField("writer", T.StringType()),
        T.StructField("batch", T.LongType()),
    ]
)


def hash_partition(key: str, buckets: int = 64) -> Column:
    """Default partition expression: a hash bucket of the key."""
    return F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(buckets))


def key_month_partition(key: str, buckets: int = 64) -> Column:
    """Partition bars by the month of the trading day their key ends with (``TICKER_YYYY-MM-DD``).

    New bars arrive for recent days, so a micro-batch of a live feed touches one or two
    partitions (e.g. ``202306``). Keys that do not end with a real day go to negative hash
    buckets, so the number of partitions is bounded by the calendar.
    """
    day = F.regexp_extract(F.col(f"`{key}`"), r"_(\d{4}-\d{2}-\d{2})$", 1)
    month = F.when(day.try_cast("date").isNotNull(), F.regexp_replace(F.substring(day, 1, 7), "-", "").try_cast("bigint"))
    return F.coalesce(month, F.lit(-1) - hash_partition(key, buckets))


class KeyedTable:
    """A keyed table of ``columns`` (key first) ordered for upserts by ``order_columns``.

    Each streaming query that writes a table has a ``KeyedTable`` of its own; any number of readers may read it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: str,
        columns: Sequence[str],
        order_columns: Sequence[str],
        partition: Column | None = None,
    ):
        """``partition`` must be an integer expression of the key alone (default: hash buckets)."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.columns = list(columns)
        self.order_columns = list(order_columns)
        self.partition = partition if partition is not None else hash_partition(key)
        if self.columns[0] != key:
            raise ValueError("the key must be the first column")

    # ---------------------------------------------------------------- state
    # The committed state is the newest version and, per partition, the folder of the
    # version that last rewrote it. It is metadata (one entry per partition), kept on the
    # driver as long as no other job commits, and advanced by every commit.

    def _read_log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{self.root}/_log")
        except AnalysisException:
            return None

    def _load(self) -> tuple[int | None, dict[int, str]]:
        log = self._read_log()
        latest = None if log is None else log.agg(F.max("version")).first()[0]
        if latest is None:
            return None, {}
        per_part = (
            log.select("version", "folder", F.explode("parts").alias("part"))
            .groupBy("part")
            .agg(F.max_by("folder", "version").alias("folder"))
            .collect()
        )
        return latest, {int(r["part"]): f"{r['folder']}/{PART}={r['part']}" for r in per_part}

    def _state(self) -> tuple[int | None, dict[int, str]]:
        cached = getattr(self, "_cached", None)
        if cached is None or self._is_taken(0 if cached[0] is None else cached[0] + 1):
            self._cached = self._load()
        return self._cached

    def _log_files(self):
        """The store that holds the log, and a function that makes paths for it."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return hadoop.FileContext.getFileContext(hadoop.Path(self.root).getFileSystem(conf).getUri(), conf), hadoop.Path

    def _is_taken(self, version: int) -> bool:
        store, path = self._log_files()
        return store.util().exists(path(f"{self.root}/_log/{version}"))

    def _commit(self, entry: DataFrame, version: int) -> bool:
        """Put the log entry of ``version`` in place, unless another job was first."""
        staged = f"{self.root}/_staged/{uuid.uuid4().hex}"
        entry.coalesce(1).write.parquet(staged)
        store, path = self._log_files()
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        store.mkdir(path(f"{self.root}/_log"), hadoop.permission.FsPermission.getDirDefault(), True)
        try:
            # A rename without options fails where the target exists.
            store.rename(path(staged), path(f"{self.root}/_log/{version}"), self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0))
        except Py4JJavaError:
            if not self._is_taken(version):
                raise
            return False
        return True

    def _is_committed(self, writer: str, batch: int) -> bool:
        """Whether ``writer`` has committed ``batch``; its batches come in order, so only the last counts."""
        last = getattr(self, "_last_batches", {}).get(writer)
        if last is None:
            log = self._read_log()
            last = None if log is None else log.where(F.col("writer") == writer).agg(F.max("batch")).first()[0]
        return last is not None and batch <= last

    def current_version(self) -> int | None:
        """Newest committed version."""
        self._cached = None
        return self._state()[0]

    # --------------------------------------------------------------- write
    def _write_version(self, rows: DataFrame, parts: list[int] | None, writer: str, batch: int, base: tuple) -> bool:
        """Write ``rows`` as the version after ``base`` and commit; False if another job has taken that version.

        ``parts`` are the partitions they hold; None looks them up in what was written, which
        spares a scan of the rows' source.
        """
        latest, paths = base
        version = 0 if latest is None else latest + 1
        folder = f"{self.root}/data/{version}-{uuid.uuid4().hex[:12]}"
        if parts is None or parts:
            # Rebalancing on the partition lets AQE write about one file per small partition
            # and split a large one into advisory-sized files.
            rows.hint("rebalance", PART).write.partitionBy(PART).parquet(folder)
        if parts is None:
            written = T.StructType([*self._schema().fields, T.StructField(PART, T.LongType())])
            parts = self._parts_of(self.spark.read.schema(written).parquet(folder))
        entry = self.spark.createDataFrame([(version, parts, folder, writer, batch)], _LOG_SCHEMA)
        if not self._commit(entry, version):
            return False
        self._cached = (version, {**paths, **{p: f"{folder}/{PART}={p}" for p in parts}})
        self._last_batches = {**getattr(self, "_last_batches", {}), writer: batch}
        return True

    @staticmethod
    def _parts_of(rows: DataFrame) -> list[int]:
        return sorted(int(r[0]) for r in rows.select(PART).distinct().collect())

    def _stored(self, df: DataFrame) -> DataFrame:
        cols = [F.col(f"`{c}`") for c in self.columns + self.order_columns]
        return df.select(*cols, self.partition.cast("long").alias(PART))

    # -------------------------------------------------------------- create
    def create(self, initial: DataFrame | None = None, schema: T.StructType | None = None) -> "KeyedTable":
        """Seed the table from ``initial``, or empty with ``schema``.

        The seed is not copied: the first merge reads it and writes every partition of the
        first version in one pass (the seed's rows have no ordering and sort before any
        record). Call ``create`` again with the same seed after a restart; once a version
        is committed the table resumes from it and the seed is not read again.
        """
        if initial is None:
            if schema is None:
                raise ValueError("an empty keyed table needs a schema")
            initial = self.spark.createDataFrame([], schema)
        seeded = initial.select(*[F.col(f"`{c}`") for c in self.columns]).where(F.col(f"`{self.key}`").isNotNull())
        for c in self.order_columns:
            seeded = seeded.withColumn(c, F.lit(None).cast("long"))
        self._seed = self._stored(seeded)
        self._stored_schema = self._seed.drop(PART).schema
        if self.current_version() is None:
            # An empty copy keeps the schema for readers of versions that hold no partition.
            self._seed.limit(0).write.mode("overwrite").parquet(f"{self.root}/_schema")
        return self

    # ---------------------------------------------------------------- read
    def _schema(self) -> T.StructType:
        schema = getattr(self, "_stored_schema", None)
        if schema is None:
            schema = self.spark.read.parquet(f"{self.root}/_schema").drop(PART).schema
            self._stored_schema = schema
        return schema

    def _read_parts(self, paths: dict[int, str], parts: list[int] | None = None) -> DataFrame:
        chosen = [paths[p] for p in (parts if parts is not None else sorted(paths)) if p in paths]
        if not chosen:
            return self.spark.createDataFrame([], self._schema())
        return self.spark.read.schema(self._schema()).parquet(*chosen)

    def read(self, with_order: bool = False) -> DataFrame:
        """The table as of its newest committed version."""
        latest, paths = self._load()
        cols = [F.col(f"`{c}`") for c in self.columns + (self.order_columns if with_order else [])]
        if latest is None:
            seed = getattr(self, "_seed", None)
            if seed is None:
                raise RuntimeError(f"keyed table at {self.root} has no committed version")
            return seed.select(*cols)
        return self._read_parts(paths).select(*cols)

    # --------------------------------------------------------------- merge
    def _order(self) -> list:
        # Seeded rows have null ordering; -1 sorts them before every real record.
        return [F.coalesce(F.col(c).cast("long"), F.lit(-1).cast("long")) for c in self.order_columns]

    def merge(self, updates: DataFrame, batch_id: int, writer: str) -> None:
        """Apply ``updates`` (key, columns and ordering columns) unless ``writer`` has committed ``batch_id``."""
        if self._is_committed(writer, batch_id):
            return
        payload = self.columns + self.order_columns
        batch = latest_per_key(updates.select(*[F.col(f"`{c}`") for c in payload]), self.key, self._order(), payload)
        batch = self._stored(batch).persist()
        try:
            while not self._merge_into(self._state(), batch, payload, batch_id, writer):
                pass
        finally:
            batch.unpersist()

    def _merge_into(self, base: tuple, batch: DataFrame, payload: list[str], batch_id: int, writer: str) -> bool:
        """Merge ``batch`` with the version ``base``; False if another job has committed meanwhile."""
        previous, paths = base
        seed = getattr(self, "_seed", None)
        if previous is None:
            if seed is None:
                raise RuntimeError(f"keyed table at {self.root} was not created")
            # First version: the seed and the batch, merged and written in one pass.
            merged = latest_per_key(seed.unionByName(batch), self.key, self._order(), payload + [PART])
            return self._write_version(merged, None, writer, batch_id, base)
        parts = self._parts_of(batch)
        # Later versions: only the partitions the batch touches are read, merged and
        # rewritten. The partition is a function of the key, so keys never move.
        merged = batch
        if parts:
            stored = self._stored(self._read_parts(paths, parts).select(*[F.col(f"`{c}`") for c in payload]))
            merged = latest_per_key(stored.unionByName(batch), self.key, self._order(), payload + [PART])
        return self._write_version(merged, parts, writer, batch_id, base)

    def upsert_stream(
        self,
        stream: DataFrame,
        checkpoint: str,
        available_now: bool = True,
        processing_time: str | None = None,
    ) -> StreamingQuery:
        """Upsert every micro-batch of ``stream``; the checkpoint's path names the writer."""

        def apply(batch: DataFrame, batch_id: int) -> None:
            self.merge(batch, batch_id, checkpoint)

        return write_each_batch(stream, checkpoint, apply, available_now, processing_time)
