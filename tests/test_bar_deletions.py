"""The bar collection follows the raw topic, deletions included. All records here are made up for the tests."""

import pytest

from bursa.plans import raw_values, ticker_peers
from bursa.plans.bar_deletions import DELETED, bars_of, mirror_bars, mirrored_collection, sync_collection_with_deletions
from bursa.schemas import RAW_VALUES, STOCK_DOCS
from tests.conftest import data_dir
from tests.test_framed_values import STOCK_FIELDS, _registry, encode, frame

TOPIC = "market.stock_bars"


def text_of(key):
    try:
        return None if key is None else bytes(key).decode("utf-8")
    except UnicodeDecodeError:
        return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_record_replaces_or_deletes_each_bar(spark, folder):
    tables = data_dir(folder)
    decoded = {(r["partition"], r["offset"]): tuple(r)[4:] for r in raw_values.decode_stock_values(spark, tables).collect()}
    want = {r[0]: tuple(r)[1:] for r in spark.read.parquet(f"{tables}/stock_docs.parquet").collect()}
    records = spark.read.parquet(f"{tables}/stock_values.parquet").where(f"topic = '{TOPIC}'").collect()
    deleted = 0
    for r in sorted(records, key=lambda r: (r["offset"], r["partition"])):
        key, place = text_of(r["key"]), (r["partition"], r["offset"])
        if key is not None and r["value"] is None:
            deleted += want.pop(key, None) is not None
        elif key is not None and place in decoded:
            want[key] = decoded[place]
    got = sync_collection_with_deletions(spark, tables).collect()
    assert len(got) == len(want) and {r[0]: tuple(r)[1:] for r in got} == want


def test_deleted_bars_stay_deleted_across_stops_and_replays(spark, scratch):
    def value(offset, key, close):
        fields = ["other key", "AAAA", "2023-06-20", 1.0, 2.0, 0.5, close, 10]
        body = None if close is None else frame(263, encode(STOCK_FIELDS, fields))
        return (key, body, TOPIC, 0, offset, None, 0)

    registry, folder = f"{scratch}/registry", f"{scratch}/values"
    _registry(spark).write.parquet(registry)
    seed = spark.createDataFrame([("AAAA_1", "AAAA", "1", 1.0, 1.0, 1.0, 1.0, 1), ("AAAA_9", "AAAA", "9", 1.0, 1.0, 1.0, 1.0, 1)], STOCK_DOCS)

    def run(rows):
        spark.createDataFrame(rows, RAW_VALUES).coalesce(1).write.mode("append").parquet(folder)
        table = mirrored_collection(spark, f"{scratch}/bars").create(seed.selectExpr("*", f"false as {DELETED}"))
        mirror_bars(raw_values.read_raw_values(spark, folder, stream=True), registry, table, f"{scratch}/work")
        return sorted((r["_id"], r["close"]) for r in bars_of(table).collect())

    old, gone = value(3, b"AAAA_1", 3.0), value(5, b"AAAA_1", None)
    assert run([old, value(4, b"AAAA_2", 4.0), value(6, b"\xff", None)]) == [("AAAA_1", 3.0), ("AAAA_2", 4.0), ("AAAA_9", 1.0)]
    assert run([gone]) == [("AAAA_2", 4.0), ("AAAA_9", 1.0)]
    assert run([old, value(4, b"AAAA_1", 4.0), value(7, None, None)]) == [("AAAA_2", 4.0), ("AAAA_9", 1.0)]
    assert run([value(8, b"AAAA_1", 8.0), gone]) == [("AAAA_1", 8.0), ("AAAA_2", 4.0), ("AAAA_9", 1.0)]


def test_peers_do_not_depend_on_blocks(spark):
    changes = spark.range(40 * 60).selectExpr(
        "concat('T', id div 60) as ticker", "cast(id % 60 + 10 as string) as day",
        "case when id div 60 < 4 then (id % 60 % 7) / 7D when id div 60 = 4 then 0.1D else sin(id * id) end as change",
    ).where("abs(hash(ticker, day)) % 5 > 0").persist()
    whole, split = (sorted(map(tuple, ticker_peers.peers_by_changes(changes, block_tickers=n).collect())) for n in (400, 6))
    assert [r[:3] + r[4:] for r in whole] == [r[:3] + r[4:] for r in split] and len(whole) == 39 * 5
    assert [r[3] for r in whole] == pytest.approx([r[3] for r in split])
    assert [r[2] for r in whole if r[0] == "T1"][:3] == ["T0", "T2", "T3"]
    assert ticker_peers.peers_by_changes(changes.limit(0)).count() == 0
