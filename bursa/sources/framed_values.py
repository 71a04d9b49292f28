"""Decoding registry-framed Avro values, as a message queue delivers them, into typed rows.

A value is framed as one zero byte, a four-byte big-endian schema id and an Avro binary
body written with that (registered) schema. The frame checks run as built-in Spark
expressions; only the schema id and body of values that pass them go to the vectorized
decoder, a scalar Arrow UDF (Arrow batches, no per-row Python objects). Values are decoded against
their own writer schema and fields are matched to the output by name.

Values are joined to the registry by subject and schema id, so any number of schemas may be
registered. Jobs that keep running decode inside each micro-batch and read the registry
anew there, so a schema registered meanwhile is found.

Tombstones (null values) give neither a row nor a quarantine entry. Every other value that
does not decode is tagged with the first failing check: ``short_frame``, ``bad_magic``,
``unknown_schema`` or ``bad_body``. A schema with types that the decoder lacks makes the
values written with it ``bad_body`` and doesn't touch others.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark import cloudpickle

from bursa import schemas
from bursa.functions import avro_binary
from bursa.functions.avro_binary import Field, decode_records, parse_record_schema
from bursa.operators.joins import join_with_small_side
from bursa.sources.topics import record_time

# The decoder runs in Python workers. Shipping its module by value keeps the tasks
# self-contained even where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(avro_binary)

STOCK_TOPIC_NAME = "market.stock_bars"
COMPANY_TOPIC_NAME = "market.company_profiles"
RAW_METADATA = ["topic", "partition", "offset", "timestamp"]


def subject_of(topic: str) -> str:
    """The registry subject holding a topic's value schemas."""
    return f"{topic}-value"


def registered_schemas(registry: DataFrame, topics: Sequence[str]) -> DataFrame:
    """``_subject, _schema_id, _schema``: the writer schemas of each topic's value subject, one row per id."""
    return (
        registry.where(F.col("subject").isin([subject_of(t) for t in topics]))
        .select(F.col("subject").alias("_subject"), F.col("schema_id").cast("bigint").alias("_schema_id"), F.col("schema").alias("_schema"))
        .dropDuplicates(["_subject", "_schema_id"])
    )


def _schema_id() -> F.Column:
    return F.conv(F.hex(F.substring(F.col("value"), 2, 4)), 16, 10).cast("bigint")


def frame_reason() -> F.Column:
    """First failing frame check of ``value``, or null when the body should be decoded with ``_schema``."""
    return (
        F.when(F.octet_length("value") < 5, F.lit("short_frame"))
        .when(F.substring(F.col("value"), 1, 1) != F.lit(bytes([0])), F.lit("bad_magic"))
        .when(F.col("_schema").isNull(), F.lit("unknown_schema"))
        .otherwise(F.lit(None).cast("string"))
    )


_ARROW_TYPES = {
    T.StringType(): pa.string(),
    T.DoubleType(): pa.float64(),
    T.LongType(): pa.int64(),
    T.IntegerType(): pa.int32(),
    T.BinaryType(): pa.binary(),
    T.FloatType(): pa.float32(),
    T.BooleanType(): pa.bool_(),
}
DECODED_FLAG = "_decoded"


def _fields_of(schema: str) -> list[Field] | None:
    """The fields of a writer schema, or None if the decoder can't read it."""
    try:
        return parse_record_schema(schema)
    except (ValueError, KeyError, TypeError):
        return None


def _body_decoder(target: T.StructType):
    """A scalar Arrow UDF: (writer schema, body) -> struct of the target fields and a decoded flag.

    Rows of one batch are grouped by schema; each group is decoded in one vectorized
    pass and the results are put back in row order. A null body gives a null struct.
    """
    names = target.fieldNames()
    types = [_ARROW_TYPES[f.dataType] for f in target.fields]
    out_type = T.StructType(list(target.fields) + [T.StructField(DECODED_FLAG, T.BooleanType())])

    @F.arrow_udf(out_type)
    def decode(writers: pa.Array, bodies: pa.Array) -> pa.Array:
        n = len(bodies)
        present = ~np.asarray(bodies.is_null())
        encoded = writers.dictionary_encode()
        fields_by_id = [text and _fields_of(text) for text in encoded.dictionary.to_pylist()]
        id_values = np.asarray(encoded.indices.fill_null(-1).to_numpy(zero_copy_only=False), dtype=np.int64)
        groups = [(None, np.nonzero(~present)[0])]
        groups += [(int(sid), np.nonzero(present & (id_values == sid))[0]) for sid in np.unique(id_values[present])]
        columns: list[list[pa.Array]] = [[] for _ in names]
        flags, validity, order = [], [], []
        for sid, rows in groups:
            if rows.size == 0:
                continue
            order.append(rows)
            if sid is None:
                for i, t in enumerate(types):
                    columns[i].append(pa.nulls(rows.size, type=t))
                flags.append(pa.nulls(rows.size, type=pa.bool_()))
                validity.append(np.zeros(rows.size, dtype=bool))
                continue
            fields = fields_by_id[sid]
            if fields is None:
                decoded, ok = {}, np.zeros(rows.size, dtype=bool)
            else:
                decoded, ok = decode_records(bodies.take(pa.array(rows)), fields, names)
            for i, (name, t) in enumerate(zip(names, types)):
                col = decoded.get(name)
                columns[i].append(col.cast(t) if col is not None else pa.nulls(rows.size, type=t))
            flags.append(pa.array(ok))
            validity.append(np.ones(rows.size, dtype=bool))
        if not order:
            return pa.nulls(0, type=pa.struct([pa.field(nm, t) for nm, t in zip(names, types)] + [pa.field(DECODED_FLAG, pa.bool_())]))
        # Undo the grouping: position j of the concatenation holds original row order[j].
        back = np.empty(n, dtype=np.int64)
        back[np.concatenate(order)] = np.arange(n)
        take = pa.array(back)
        arrays = [pa.concat_arrays(parts).take(take) for parts in columns]
        arrays.append(pa.concat_arrays(flags).take(take))
        mask = pa.array(~np.concatenate(validity)[back])
        return pa.StructArray.from_arrays(arrays, names=names + [DECODED_FLAG], mask=mask)

    # Marked non-deterministic so that Catalyst never copies the call into a pushed-down
    # filter: each body is decoded exactly once, however many columns read the result.
    return decode.asNondeterministic()


def decode_framed(
    values: DataFrame,
    registry: DataFrame,
    topics: Sequence[str],
    target: T.StructType,
    passthrough: Sequence[str] = ("topic", "partition", "offset", "timestamp"),
) -> DataFrame:
    """Decode the non-null values of ``topics`` into ``target``'s columns.

    Output: ``passthrough`` columns, the target columns and ``reason`` (null when the value
    decoded). Only the schema and the body of values that pass the frame checks reach
    Python; everything else stays in the JVM. Works on batch tables and streams alike.
    """
    decode = _body_decoder(target)
    chosen = values.where(F.col("topic").isin(list(topics)) & F.col("value").isNotNull())
    keyed = chosen.select(*passthrough, "value", F.concat("topic", F.lit(subject_of(""))).alias("_subject"), _schema_id().alias("_schema_id"))
    known = join_with_small_side(keyed, registered_schemas(registry, topics), ["_subject", "_schema_id"], "left")
    framed = known.select(*passthrough, frame_reason().alias("_frame_reason"), "_schema", F.substr("value", F.lit(6)).alias("_body"))
    sound = lambda name: F.when(F.col("_frame_reason").isNull(), F.col(name))
    with_body = framed.select(*passthrough, "_frame_reason", decode(sound("_schema"), sound("_body")).alias("_d"))
    reason = F.coalesce(
        F.col("_frame_reason"), F.when(~F.col(f"_d.{DECODED_FLAG}"), F.lit("bad_body"))
    ).alias("reason")
    return with_body.select(*passthrough, *[F.col(f"_d.{c}").alias(c) for c in target.fieldNames()], reason)


def decoded_rows(decoded: DataFrame) -> DataFrame:
    """Rows whose value decoded, with the record timestamp as millisecond ``EVENT_TIME``."""
    ok = decoded.where(F.col("reason").isNull()).drop("reason")
    if "timestamp" in ok.columns:
        ok = ok.withColumn("EVENT_TIME", record_time(F.col("timestamp"))).drop("timestamp")
    return ok


def quarantined_rows(decoded: DataFrame) -> DataFrame:
    """``topic, partition, offset, reason`` of values that did not decode."""
    return decoded.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason")


def as_topic_records(rows: DataFrame, payload: T.StructType) -> DataFrame:
    """Decoded rows in the decoded-topic layout: EVENT_TIME, payload, kafka partition/offset."""
    return rows.select(
        "EVENT_TIME",
        *payload.fieldNames(),
        F.col("partition").alias(schemas.PARTITION),
        F.col("offset").alias(schemas.OFFSET),
    )
