"""Ingest and the price model work on one collection, and joins over the broadcast limit keep their rows."""

import pytest

from bursa.__main__ import main
from bursa.operators.joins import join_with_small_side
from bursa.plans import raw_values
from bursa.plans.ingest import collection_to_update, read_bar_collection
from bursa.schemas import STOCK_DOCS, STOCK_TOPIC
from bursa.streaming.keyed_table import KeyedTable
from tests.conftest import data_dir
from tests.test_streams import stock_rows, write_files


def _bar(offset, day, close):
    """A made-up topic record: offset, key, ticker, day, prices and volume."""
    return (offset, f"AAAA_{day}", "AAAA", day, 1.0, 2.0, 0.5, close, 10)


def _closes(spark, path):
    return sorted((r["_id"], r["close"]) for r in read_bar_collection(spark, path).collect())


def test_ingest_updates_a_collection_in_place_across_jobs(spark, scratch):
    bars = f"{scratch}/bars"
    first = write_files(spark, stock_rows([_bar(1, "2023-06-20", 5.0), _bar(2, "2023-06-20", 6.0)]), STOCK_TOPIC, f"{scratch}/first", [1, 1])
    later = write_files(spark, stock_rows([_bar(3, "2023-06-20", 7.0), _bar(4, "2023-06-21", 8.0)]), STOCK_TOPIC, f"{scratch}/later", [2])
    for name, topic in (("one", first), ("two", later), ("two", later)):
        assert main(["--work-dir", f"{scratch}/{name}", "ingest", "--topic", topic, "--collection", bars]) == 0
    assert _closes(spark, bars) == [("AAAA_2023-06-20", 7.0), ("AAAA_2023-06-21", 8.0)]


def test_new_collection_is_keyed_before_its_first_bar(spark, scratch):
    table = collection_to_update(spark, f"{scratch}/bars", f"{scratch}/work")
    assert table.root == f"{scratch}/bars" and table.current_version() == 0
    assert _closes(spark, f"{scratch}/bars") == []
    assert collection_to_update(spark, f"{scratch}/bars", f"{scratch}/work").root == f"{scratch}/bars"


def test_plain_files_seed_a_copy_and_stay_as_they_are(spark, scratch):
    docs = f"{scratch}/docs"
    spark.createDataFrame([("AAAA_2023-06-20", "AAAA", "2023-06-20", 1.0, 1.0, 1.0, 1.0, 1)], STOCK_DOCS).write.parquet(docs)
    topic = write_files(spark, stock_rows([_bar(1, "2023-06-20", 5.0)]), STOCK_TOPIC, f"{scratch}/topic", [1])
    assert main(["--work-dir", f"{scratch}/work", "ingest", "--topic", topic, "--collection", docs]) == 0
    assert _closes(spark, docs) == [("AAAA_2023-06-20", 1.0)]
    assert _closes(spark, f"{scratch}/work/collection") == [("AAAA_2023-06-20", 5.0)]


def test_model_reads_what_ingest_wrote(spark, scratch, capsys):
    tables = data_dir("sf0.001")
    assert main(["--work-dir", f"{scratch}/ingest", "ingest", "--topic", f"{tables}/stock_topic.parquet",
                 "--collection", f"{tables}/stock_docs.parquet", "--pattern", "2023-06"]) == 0
    assert main(["model", "--collection", f"{scratch}/ingest/collection"]) == 0
    assert "weight" in capsys.readouterr().out


def test_broker_needs_a_registry(capsys):
    with pytest.raises(SystemExit):
        main(["ingest", "--broker", "localhost:9092", "--collection", "bars"])
    assert "--registry" in capsys.readouterr().err


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_returns_the_rows_of_a_broadcast_join(spark, how):
    big = spark.createDataFrame([("A", i) for i in range(50)] + [("B", 1), ("B", 1), ("C", 2), (None, 3)], "k string, n int")
    small = spark.createDataFrame([("A", "x"), ("A", "y"), ("B", "z"), ("D", "u"), (None, "v")], "k string, name string")
    rows = lambda limit: sorted(map(str, join_with_small_side(big, small, "k", how, limit).collect()))
    assert rows(0) == rows(1 << 20)


def test_join_types_that_return_rows_of_the_small_side_are_refused(spark):
    one = spark.range(1)
    with pytest.raises(ValueError):
        join_with_small_side(one, one, "id", "full")


def test_jobs_that_commit_at_the_same_time_keep_each_others_rows(spark, scratch, monkeypatch):
    schema = spark.createDataFrame([], "k string, v int").schema
    one, two = (KeyedTable(spark, f"{scratch}/table", "k", ["k", "v"], ["at"]).create(schema=schema) for _ in range(2))
    rows = lambda *r: spark.createDataFrame(list(r), "k string, v int, at long")
    before = [one._state()]
    current = one._state
    monkeypatch.setattr(one, "_state", lambda: before.pop() if before else current())
    two.merge(rows(("a", 1, 1), ("b", 1, 5)), 0, "two")
    one.merge(rows(("b", 2, 4), ("c", 2, 1)), 0, "one")  # starts from the empty table, and again from the other's
    assert not before
    two.merge(rows(("c", 3, 2)), 1, "two")
    one.merge(rows(("a", 9, 9)), 0, "one")  # replayed
    assert sorted(map(tuple, one.read().collect())) == [("a", 1), ("b", 1), ("c", 3)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_two_ingest_jobs_at_once_keep_the_last_published_bars(spark, folder, scratch):
    tables = data_dir(folder)
    fields = ["TICKER", "DATE", "OPEN", "HIGH", "LOW", "CLOSE", "VOLUME"]
    topic = spark.read.parquet(f"{tables}/stock_topic.parquet").select("STOCKID", "EVENT_TIME", "kafka_offset", "kafka_partition", *fields)
    raw = raw_values.decode_stock_values(spark, tables).select("STOCKID", "EVENT_TIME", "offset", "partition", *fields)
    want = {r[0]: ((), tuple(r)[1:]) for r in spark.read.parquet(f"{tables}/stock_docs.parquet").collect()}
    for source, records in enumerate((topic, raw)):
        for key, at, offset, partition, *bar in records.collect():
            place = (at, source, offset, partition)
            if key is not None and place >= want.get(key, ((), None))[0]:
                want[key] = (place, tuple(bar))
    for _ in range(2):  # the second run resumes and changes nothing
        got = raw_values.ingest_two_topics_at_once(spark, tables, f"{scratch}/work").collect()
        assert len(got) == len(want) and {r[0]: tuple(r)[1:] for r in got} == {k: bar for k, (_, bar) in want.items()}
