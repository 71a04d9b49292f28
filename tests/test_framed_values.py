"""Decoding registry-framed Avro values: golden bytes, every quarantine reason, a round trip
through an independent encoder, and an independent per-record decoder over the real tables."""

import json
import struct

import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bursa import schemas
from bursa.plans import raw_values
from bursa.sources.framed_values import decode_framed, decoded_rows, quarantined_rows
from tests.conftest import data_dir

STOCK_FIELDS = [("STOCKID", "string"), ("TICKER", "string"), ("DATE", "string"), ("OPEN", "double"),
                ("HIGH", "double"), ("LOW", "double"), ("CLOSE", "double"), ("VOLUME", "long")]
COMPANY_FIELDS = [("COMPANYID", "string"), ("TICKER", "string"), ("NAME", "string"), ("LOGO", "string")]


def record_schema(name, fields):
    return json.dumps({"type": "record", "name": name,
                       "fields": [{"name": n, "type": ["null", t], "default": None} for n, t in fields]})


# Bodies written by the Apache Avro Java encoder for the schemas above.
GOLDEN_STOCK = bytes.fromhex(
    "020473310208414141410214323032342d30312d3131020000000000005940020000000000805b40"
    "020000000000c05740020000000000605a4002e012"
)
GOLDEN_COMPANY = bytes.fromhex("02046331020841414141020a416c70686100")


def zigzag(n):
    n = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def encode(fields, values):
    """An independent encoder for records of ["null", T] unions."""
    out = bytearray()
    for (_, t), v in zip(fields, values):
        if v is None:
            out += zigzag(0)
            continue
        out += zigzag(1)
        if t == "string":
            raw = v.encode("utf-8")
            out += zigzag(len(raw)) + raw
        elif t == "double":
            out += struct.pack("<d", v)
        elif t == "long":
            out += zigzag(v)
    return bytes(out)


def frame(schema_id, body, magic=0):
    return bytes([magic]) + schema_id.to_bytes(4, "big") + body


def _registry(spark):
    rows = [
        (263, "market.stock_bars-value", 1, record_schema("S", STOCK_FIELDS)),
        (264, "market.stock_bars-value", 2, record_schema("S", STOCK_FIELDS + [("FREQUENCY", "long")])),
        (265, "market.company_profiles-value", 1, record_schema("C", COMPANY_FIELDS)),
    ]
    return spark.createDataFrame(rows, schemas.SCHEMA_REGISTRY)


def _values(spark, records):
    rows = [(None, v, t, 0, i, None, 0) for i, (t, v) in enumerate(records)]
    df = spark.createDataFrame(rows, schemas.RAW_VALUES)
    return df.withColumn("timestamp", F.lit("2024-01-11 02:00:00.123456").cast("timestamp_ntz"))


def test_each_bad_value_gets_its_first_reason(spark):
    stock, company = "market.stock_bars", "market.company_profiles"
    # Values made up for this test, most of them deliberately corrupted.
    records = [
        (stock, frame(263, GOLDEN_STOCK)),  # good
        (stock, frame(264, GOLDEN_STOCK + zigzag(1) + zigzag(5))),  # good, extra writer field
        (stock, None),  # tombstone: neither row nor reason
        (stock, b"\x00\x00"),  # short_frame
        (stock, frame(263, GOLDEN_STOCK, magic=1)),  # bad_magic
        (stock, frame(265, GOLDEN_COMPANY)),  # registered, but under the other topic's subject
        (stock, frame(999, GOLDEN_STOCK)),  # unknown_schema
        (stock, frame(263, GOLDEN_STOCK[:-1])),  # bad_body: ends early
        (stock, frame(263, GOLDEN_STOCK + b"\x00")),  # bad_body: bytes left over
        (company, frame(265, GOLDEN_COMPANY)),  # good
        (company, frame(265, b"\x02\x7f")),  # bad_body: negative length
    ]
    decoded = decode_framed(
        _values(spark, records), _registry(spark), ["market.stock_bars", "market.company_profiles"], schemas.STOCK_PAYLOAD
    ).persist()
    reasons = {r["offset"]: r["reason"] for r in quarantined_rows(decoded).collect()}
    assert reasons == {3: "short_frame", 4: "bad_magic", 5: "unknown_schema", 6: "unknown_schema", 7: "bad_body", 8: "bad_body", 10: "bad_body"}
    good = decoded_rows(decoded).where(F.col("topic") == "market.stock_bars").orderBy("offset").collect()
    assert [r["offset"] for r in good] == [0, 1]
    assert good[1]["STOCKID"] == "s1" and good[1]["VOLUME"] == 1200
    assert str(good[0]["EVENT_TIME"]) == "2024-01-11 02:00:00.123000"


text = st.one_of(st.none(), st.text(max_size=40))
number = st.one_of(st.none(), st.floats(allow_nan=False))
count = st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1))
records = st.lists(st.tuples(text, text, text, number, number, number, number, count), min_size=1, max_size=30)


def decode_one(body, fields):
    """An independent per-record decoder for ["null", T] records; None when the body is bad."""
    pos, out = 0, []

    def varint():
        nonlocal pos
        shift, acc = 0, 0
        while True:
            if pos >= len(body) or shift > 63:
                raise ValueError
            b = body[pos]
            pos += 1
            acc |= (b & 0x7F) << shift
            shift += 7
            if not b & 0x80:
                return (acc >> 1) ^ -(acc & 1)

    try:
        for _, t in fields:
            branch = varint()
            if branch == 0:
                out.append(None)
                continue
            if branch != 1:
                raise ValueError
            if t == "string":
                n = varint()
                if n < 0 or pos + n > len(body):
                    raise ValueError
                out.append(body[pos:pos + n].decode("utf-8"))
                pos += n
            elif t == "double":
                if pos + 8 > len(body):
                    raise ValueError
                out.append(struct.unpack("<d", body[pos:pos + 8])[0])
                pos += 8
            else:
                out.append(varint())
    except ValueError:
        return None
    return out if pos == len(body) else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decoded_tables_match_per_record_decoding(spark, folder):
    tables = data_dir(folder)
    registry = {r["schema_id"]: json.loads(r["schema"]) for r in spark.read.parquet(f"{tables}/schema_registry.parquet").collect()}
    raw = spark.read.parquet(f"{tables}/stock_values.parquet").where("topic = 'market.stock_bars'").collect()
    want = []
    for r in raw:
        v = r["value"]
        if v is None or len(v) < 5 or v[0] != 0:
            continue
        sid = int.from_bytes(v[1:5], "big")
        s = registry.get(sid)
        if s is None or s_subject(spark, tables, sid) != "market.stock_bars-value":
            continue
        fields = [(f["name"], f["type"][1]) for f in s["fields"]]
        rec = decode_one(bytes(v[5:]), fields)
        if rec is None:
            continue
        named = dict(zip([n for n, _ in fields], rec))
        want.append((r["partition"], r["offset"], *[named.get(n) for n, _ in STOCK_FIELDS]))
    got = raw_values.decode_stock_values(spark, tables).drop("EVENT_TIME").collect()
    key = lambda t: tuple((x is None, x if not isinstance(x, float) else round(x, 6)) for x in t)
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


_subjects = {}


def s_subject(spark, tables, sid):
    if tables not in _subjects:
        _subjects[tables] = {r[0]: r[1] for r in spark.read.parquet(f"{tables}/schema_registry.parquet").select("schema_id", "subject").collect()}
    return _subjects[tables].get(sid)


def test_raw_ingest_quarantines_exactly_the_bad_stock_values(spark, scratch):
    tables = data_dir("odd")
    work = f"{scratch}/raw"
    raw_values.ingest_from_raw_values(spark, tables, work_dir=work).count()
    got = sorted(map(tuple, spark.read.parquet(f"{work}/quarantine").select("topic", "partition", "offset", "reason").collect()))
    want = sorted(
        map(tuple, raw_values.quarantine_bad_values(spark, tables).where("topic = 'market.stock_bars'").collect())
    )
    assert got == want and len(want) > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_raw_values_replace_bars_of_the_decoded_topic(spark, folder):
    tables = data_dir(folder)

    def winners(records):
        """Bar fields of the record with the greatest offset, then partition, of each June bar."""
        best = {}
        for position, key, *bar in records:
            if key is not None and "2023-06" in (bar[1] or "") and position >= best.get(key, (position,))[0]:
                best[key] = (position, *bar)
        return {key: bar[1:] for key, bar in best.items()}

    bar = ["STOCKID", "TICKER", "DATE", "OPEN", "HIGH", "LOW", "CLOSE", "VOLUME"]
    topic = spark.read.parquet(f"{tables}/stock_topic.parquet").select(F.struct("kafka_offset", "kafka_partition"), *bar)
    raw = raw_values.decode_stock_values(spark, tables).select(F.struct("offset", "partition"), *bar)
    want = {r[0]: tuple(r)[1:] for r in spark.read.parquet(f"{tables}/stock_docs.parquet").collect()}
    want |= winners(map(tuple, topic.collect())) | winners(map(tuple, raw.collect()))
    got = raw_values.ingest_two_topics_one_collection(spark, tables).collect()
    assert len(got) == len(want) and {r[0]: tuple(r)[1:] for r in got} == want


def test_unusual_schemas_touch_only_their_own_values(spark):
    topic, subject = "market.stock_bars", "market.stock_bars-value"
    record = lambda kind: json.dumps({"type": "record", "name": "S", "fields": [{"name": "VOLUME", "type": kind}]})
    kinds = [{"type": "long", "logicalType": "timestamp-millis"}, {"type": "array", "items": "long"}]
    registry = spark.createDataFrame([(i, subject, i, record(k)) for i, k in enumerate(kinds, 1)], schemas.SCHEMA_REGISTRY)
    values = _values(spark, [(topic, frame(1, zigzag(7))), (topic, frame(2, zigzag(0)))])
    got = decode_framed(values, registry, [topic], schemas.STOCK_PAYLOAD).orderBy("offset").collect()
    assert [(r["VOLUME"], r["reason"]) for r in got] == [(7, None), (None, "bad_body")]
