"""Streams give the batch answer however the topic is split into files and micro-batches,
and a restarted or replayed job neither loses nor reapplies records."""

import datetime
import os
import tempfile

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bursa.operators.joins import join_on_ticker, packed_by_ticker
from bursa.operators.relational import filter_date_equals, filter_date_like
from bursa.plans.explore import join_topics
from bursa.plans.ingest import ingest_bars
from bursa.schemas import COMPANY_TOPIC, STOCK_DOCS, STOCK_TOPIC
from bursa.streaming.runner import drain

# Edge rows made up for these tests: a null ticker, a null date, a clock-suffixed date, a
# text date that is not a prefix match, a volume past 2^31, and two versions of one bar, the
# later with a null close.
STOCK_EDGE = [
    (1, "s1", "AAAA", "2024-01-11", 100.0, 110.0, 95.0, 105.5, 1200),
    (2, "s2", "BBBB", "2024-01-11", 50.0, 52.0, 49.0, 51.0, 3000000000),
    (3, "s3", None, "2024-01-11", 10.0, 10.0, 10.0, 10.0, 0),
    (4, "s4", "AAAA", "2023-06-20", 90.0, 92.0, 88.0, 91.0, 500),
    (5, "s4", "AAAA", "2023-06-20", 90.0, 94.0, 88.0, None, 700),
    (6, "s5", "AAAA", "2023-06-30", 91.0, 93.0, 90.0, 92.0, 400),
    (7, "s6", "AAAA", "on 2023-06-29", 92.0, 95.0, 91.0, 94.0, 300),
    (8, "s7", "AAAA", None, 93.0, 96.0, 92.0, 95.0, 200),
    (9, "s8", "AAAA", "2024-01-11 09:00", 94.0, 97.0, 93.0, 96.0, 100),
]
COMPANY_EDGE = [
    ("c1", "AAAA", "Alpha", None),
    ("c1", "AAAA", "Alpha Tbk", "a.png"),
    ("c2", "CCCC", "Gamma", "c.png"),
    ("c3", None, "No ticker", None),
]


def stock_rows(rows=STOCK_EDGE, partition=0):
    ts = datetime.datetime(2024, 1, 11, 2, 0, 0)
    return [(ts + datetime.timedelta(seconds=seq), *rest, partition, seq) for seq, *rest in rows]


def company_rows():
    ts = datetime.datetime(2023, 5, 1)
    return [(ts + datetime.timedelta(days=i), *r, 0, i) for i, r in enumerate(COMPANY_EDGE)]


def write_files(spark, rows, schema, folder, chunks):
    """Write ``rows`` as one Parquet file per chunk, in order, into ``folder``."""
    os.makedirs(folder, exist_ok=True)
    start = 0
    for i, size in enumerate(chunks):
        part = rows[start : start + size]
        start += size
        if part:
            staging = f"{folder}_staging/{i:04d}"
            spark.createDataFrame(part, schema).coalesce(1).write.parquet(staging)
            (name,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
            os.rename(f"{staging}/{name}", f"{folder}/batch-{i:04d}.parquet")
    return folder


def seqs(df, col="kafka_offset"):
    return sorted(r[0] for r in df.select(col).collect())


def test_date_filters_on_edge_rows(spark):
    topic = spark.createDataFrame(stock_rows(), STOCK_TOPIC)
    assert seqs(filter_date_like(topic, "2024-01", "DATE")) == [1, 2, 3, 9]
    assert seqs(filter_date_equals(topic, "2024-01-11", "DATE")) == [1, 2, 3]
    assert seqs(filter_date_like(topic, "2023-06", "DATE")) == [4, 5, 6, 7]
    assert seqs(filter_date_like(topic, "2023-06-2", "DATE")) == [4, 5, 7]


def test_join_on_edge_rows_multiplies_versions(spark):
    stock = filter_date_equals(spark.createDataFrame(stock_rows(), STOCK_TOPIC), "2024-01-11", "DATE")
    company = spark.createDataFrame(company_rows(), COMPANY_TOPIC)
    out = join_on_ticker(stock, company, salt_buckets=4).toPandas()
    assert sorted(out.STOCKID) == ["s1", "s1"]
    assert sorted(out.NAME) == ["Alpha", "Alpha Tbk"]


def test_neighbouring_records_of_a_ticker_cross_the_join_as_one_row(spark):
    rows = [("AB"[i % 2] if i % 7 else None, i % 3, i, None if i % 5 else f"bar {i}") for i in range(40)]
    stock = spark.createDataFrame(rows, "TICKER string, _salt int, n long, STOCKID string").coalesce(1)
    packs = packed_by_ticker(stock, most=10).collect()
    assert sorted((p["TICKER"], len(p["_records"])) for p in packs) == [("A", 7), ("A", 10), ("B", 7), ("B", 10)]
    got = [(p["TICKER"], r["n"], r["STOCKID"]) for p in packs for r in p["_records"]]
    assert sorted(got, key=lambda r: r[1]) == [(t, n, s) for t, _, n, s in rows if t]


def _ingest(spark, topic_dir, work, docs_dir, pattern="2023-06-2"):
    return ingest_bars(spark, topic_dir, docs_dir, work, pattern, max_files_per_trigger=1).read()


def _docs_dir(spark, scratch):
    path = f"{scratch}/docs"
    spark.createDataFrame([("s4", "AAAA", "2023-06-20", 1.0, 1.0, 1.0, 1.0, 1), ("s9", "ZZZZ", "x", None, None, None, None, None)], STOCK_DOCS).write.parquet(path)
    return path


def test_upsert_edge_rows_later_wins_null_included(spark, scratch):
    topic = write_files(spark, stock_rows(), STOCK_TOPIC, f"{scratch}/topic", [3, 3, 3])
    out = _ingest(spark, topic, f"{scratch}/work", _docs_dir(spark, scratch)).toPandas().set_index("_id")
    assert sorted(out.index) == ["s4", "s6", "s9"]
    assert out.loc["s4", "volume"] == 700 and pd.isna(out.loc["s4", "close"])
    assert out.loc["s6", "date"] == "on 2023-06-29"


def _batch_answer(rows, docs):
    cand = [r for r in rows if r[1] is not None and r[3] is not None and "2023-06-2" in r[3]]
    best = {}
    for seq, sid, *rest in cand:
        if sid not in best or seq > best[sid][0]:
            best[sid] = (seq, sid, *rest)
    out = {d[0]: (d[0], d[4]) for d in docs}
    for sid, (_, _, ticker, date, o, h, lo, c, v) in best.items():
        out[sid] = (sid, c)
    return sorted(out.values(), key=lambda x: x[0])


random_rows = st.lists(
    st.tuples(
        st.sampled_from(["k1", "k2", "k3", None]),
        st.sampled_from(["2023-06-21", "2023-06-29 09:00", "21/06/2023", None]),
        st.one_of(st.none(), st.floats(min_value=1, max_value=1e6, allow_nan=False)),
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=random_rows, cuts=st.lists(st.integers(min_value=1, max_value=8), min_size=1, max_size=5), order=st.randoms())
def test_upsert_is_independent_of_batching_and_order(spark, scratch, data, cuts, order):
    rows = [(i + 1, sid, "T", date, 1.0, 2.0, 0.5, close, 10) for i, (sid, date, close) in enumerate(data)]
    shuffled = list(rows)
    order.shuffle(shuffled)
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    topic = write_files(spark, stock_rows(shuffled), STOCK_TOPIC, f"{run}/topic", cuts + [len(rows)])
    docs = [("k1", "OLD", "d", 1.0, 1.0, 1.0, 7.0, 1)]
    docs_dir = f"{run}/docs"
    spark.createDataFrame(docs, STOCK_DOCS).write.parquet(docs_dir)
    got = sorted((r["_id"], r["close"]) for r in _ingest(spark, topic, f"{run}/work", docs_dir).collect())
    assert got == _batch_answer(rows, [("k1", "OLD", "d", 1.0, 7.0)])


def test_restart_and_replay_leave_the_same_rows(spark, scratch):
    rows = stock_rows()
    topic = f"{scratch}/topic"
    write_files(spark, rows[:4], STOCK_TOPIC, topic, [2, 2])
    docs = _docs_dir(spark, scratch)
    work = f"{scratch}/work"
    _ingest(spark, topic, work, docs)
    # More records arrive, and the first file is delivered again (a replay).
    write_files(spark, rows[4:] + rows[:2], STOCK_TOPIC, f"{scratch}/more", [3, 4])
    for name in sorted(os.listdir(f"{scratch}/more")):
        os.rename(f"{scratch}/more/{name}", f"{topic}/z-{name}")
    again = _ingest(spark, topic, work, docs)
    fresh = _ingest(spark, topic, f"{scratch}/fresh", docs)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, fresh.collect()))
    assert len(again.collect()) == 3


def test_stream_join_equals_batch_join(spark, scratch):
    stock = write_files(spark, stock_rows() + stock_rows(partition=1), STOCK_TOPIC, f"{scratch}/stock", [4, 4, 4, 6])
    company = write_files(spark, company_rows(), COMPANY_TOPIC, f"{scratch}/company", [1, 1, 2])
    drain(join_topics(spark, stock, company, f"{scratch}/join", None, salt_buckets=3, max_files_per_trigger=1))
    got = spark.read.parquet(f"{scratch}/join/pairs").toPandas()
    batch = join_on_ticker(
        spark.createDataFrame(stock_rows() + stock_rows(partition=1), STOCK_TOPIC),
        spark.createDataFrame(company_rows(), COMPANY_TOPIC),
    ).toPandas()
    key = ["STOCKID", "NAME"]
    assert sorted(map(tuple, got[key].fillna("").values)) == sorted(map(tuple, batch[key].fillna("").values))
    assert len(got) == 2 * 2 * 7  # seven AAAA records per partition, two company versions


def test_merge_rewrites_only_the_partitions_it_touches(spark, scratch):
    from bursa.plans.ingest import bar_collection

    docs = spark.createDataFrame(
        [
            ("AAAA_2023-05-02", "AAAA", "2023-05-02", 1.0, 1.0, 1.0, 1.0, 1),
            ("AAAA_2023-06-05", "AAAA", "2023-06-05", 1.0, 1.0, 1.0, 2.0, 1),
            ("odd-key", "AAAA", None, None, None, None, 3.0, None),
        ],
        STOCK_DOCS,
    )
    table = bar_collection(spark, f"{scratch}/bars").create(docs)
    schema = "_id string, ticker string, date string, open double, high double, low double, close double, volume bigint, kafka_offset bigint, kafka_partition int"
    first = spark.createDataFrame([("AAAA_2023-06-05", "AAAA", "2023-06-05", 1.0, 1.0, 1.0, 8.0, 5, 9, 0)], schema)
    table.merge(first, 0, "job")
    update = spark.createDataFrame(
        [("AAAA_2023-06-05", "AAAA", "2023-06-05", 1.0, 1.0, 1.0, 9.0, 5, 10, 0), ("AAAA_2023-06-06", "AAAA", "2023-06-06", 1.0, 1.0, 1.0, 4.0, 5, 11, 0)],
        schema,
    )
    table.merge(update, 1, "job")
    log = {r["version"]: sorted(r["parts"]) for r in spark.read.parquet(f"{scratch}/bars/_log/*").collect()}
    assert len(log[0]) == 3  # the first version writes every partition of the seed
    assert log[1] == [202306]  # later versions rewrite only what they touch
    got = {r["_id"]: r["close"] for r in table.read().collect()}
    assert got == {"AAAA_2023-05-02": 1.0, "AAAA_2023-06-05": 9.0, "AAAA_2023-06-06": 4.0, "odd-key": 3.0}
    # A fresh handle on the same folder (a restarted job) sees the same committed state.
    assert {r["_id"] for r in bar_collection(spark, f"{scratch}/bars").read().collect()} == set(got)
    # A replayed batch is skipped after a restart; another job's first batch builds on what is there.
    again = bar_collection(spark, f"{scratch}/bars").create(docs)
    again.merge(first, 0, "job")
    assert len(spark.read.parquet(f"{scratch}/bars/_log/*").collect()) == 2
    other = spark.createDataFrame([("BBBB_2023-06-06", "BBBB", "2023-06-06", 1.0, 1.0, 1.0, 7.0, 5, 1, 0)], schema)
    again.merge(other, 0, "other job")
    got["BBBB_2023-06-06"] = 7.0
    assert {r["_id"]: r["close"] for r in bar_collection(spark, f"{scratch}/bars").read().collect()} == got


def test_months_are_partitions_only_for_real_days(spark):
    from bursa.streaming.keyed_table import key_month_partition

    keys = ["A_2023-06-05", "A_2023-13-05", "A_7654321", "A_2023-06", "A", "A_2023-06-05_x"]
    got = spark.createDataFrame([(k,) for k in keys], "_id string").select(key_month_partition("_id")).collect()
    assert got[0][0] == 202306 and all(-64 <= r[0] < 0 for r in got[1:])


def test_restarted_join_keeps_its_salts(spark, scratch):
    company = write_files(spark, company_rows(), COMPANY_TOPIC, f"{scratch}/company", [4])
    stock = write_files(spark, stock_rows()[:4], STOCK_TOPIC, f"{scratch}/stock", [4])
    drain(join_topics(spark, stock, company, f"{scratch}/join", None, salt_buckets=2))
    write_files(spark, stock_rows()[4:], STOCK_TOPIC, f"{scratch}/more", [5])
    for name in sorted(os.listdir(f"{scratch}/more")):
        os.rename(f"{scratch}/more/{name}", f"{stock}/z-{name}")
    drain(join_topics(spark, stock, company, f"{scratch}/join", None, salt_buckets=16))
    drain(join_topics(spark, stock, company, f"{scratch}/once", None))
    pairs = lambda run: sorted(map(str, spark.read.parquet(f"{scratch}/{run}/pairs").select("STOCKID", "NAME").collect()))
    assert pairs("join") == pairs("once") and len(pairs("join")) > 4


def test_archive_keeps_every_delivery_once_across_restarts(spark, scratch):
    from bursa.plans.topic_hygiene import archive_topic

    rows = stock_rows()
    topic = write_files(spark, rows[:5], STOCK_TOPIC, f"{scratch}/topic", [2, 3])
    work = f"{scratch}/work"
    drain(archive_topic(spark, topic, work, max_files_per_trigger=1))
    # The job stops; a replayed copy of the first records and new records arrive; it restarts.
    write_files(spark, rows[:2] + rows[5:], STOCK_TOPIC, f"{scratch}/more", [2, 4])
    for name in sorted(os.listdir(f"{scratch}/more")):
        os.rename(f"{scratch}/more/{name}", f"{topic}/z-{name}")
    drain(archive_topic(spark, topic, work, max_files_per_trigger=1))
    drain(archive_topic(spark, topic, work, max_files_per_trigger=1))
    got = sorted(r["kafka_offset"] for r in spark.read.parquet(f"{work}/archive").collect())
    assert got == sorted([seq for seq, *_ in STOCK_EDGE] + [1, 2])


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cuts=st.lists(st.integers(min_value=1, max_value=6), min_size=1, max_size=4), order=st.randoms(), salts=st.integers(1, 5))
def test_stream_join_is_independent_of_batching(spark, cuts, order, salts):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stock_all = stock_rows() + stock_rows(partition=1)
    order.shuffle(stock_all)
    companies = company_rows()
    order.shuffle(companies)
    stock = write_files(spark, stock_all, STOCK_TOPIC, f"{run}/stock", cuts + [len(stock_all)])
    company = write_files(spark, companies, COMPANY_TOPIC, f"{run}/company", [1, 2, 1])
    drain(join_topics(spark, stock, company, f"{run}/join", "2024-01-11", salt_buckets=salts, max_files_per_trigger=1))
    got = sorted(map(tuple, spark.read.parquet(f"{run}/join/pairs").select("STOCKID", "NAME").collect()))
    assert got == [("s1", "Alpha"), ("s1", "Alpha"), ("s1", "Alpha Tbk"), ("s1", "Alpha Tbk")]


def test_stream_static_join_matches_when_companies_precede(spark, scratch):
    stock = write_files(spark, stock_rows(), STOCK_TOPIC, f"{scratch}/stock", [4, 5])
    company = write_files(spark, company_rows(), COMPANY_TOPIC, f"{scratch}/company", [4])
    drain(join_topics(spark, stock, company, f"{scratch}/join", "2024-01-11", salt_buckets=3, max_files_per_trigger=1, company_snapshot=True))
    got = sorted(map(tuple, spark.read.parquet(f"{scratch}/join/pairs").select("STOCKID", "NAME").collect()))
    assert got == [("s1", "Alpha"), ("s1", "Alpha Tbk")]


def test_empty_keyed_table_reads_its_seed_until_the_first_batch(spark, scratch):
    from bursa.streaming.keyed_table import KeyedTable, hash_partition

    schema = "COMPANYID string, NAME string, kafka_offset bigint, kafka_partition int"
    table = KeyedTable(spark, f"{scratch}/t", "COMPANYID", ["COMPANYID", "NAME"], ["kafka_offset", "kafka_partition"], hash_partition("COMPANYID", 4))
    table.create(schema=spark.createDataFrame([], "COMPANYID string, NAME string").schema)
    assert table.read().count() == 0
    table.merge(spark.createDataFrame([("c1", "Alpha", 3, 0), ("c1", "Alpha Tbk", 2, 1), (None, "x", 9, 0)], schema), 0, "job")
    assert [tuple(r) for r in table.read().collect()] == [("c1", "Alpha")]


def test_late_and_replayed_records_correct_hours_already_written(spark, scratch):
    from bursa.plans.bar_reports import HOURLY_COLUMNS, roll_up_hours

    start = datetime.datetime(2024, 1, 11, 2, 0, 0)
    # Made-up prices of one bar: (offset, minutes after two o'clock, close).
    record = lambda offset, minutes, close: (start + datetime.timedelta(minutes=minutes), "A_2024-01-11", "A", None, None, None, None, close, None, 0, offset)
    first, second, next_hour, late = record(1, 10, 5.0), record(2, 59, 7.0), record(3, 60, 9.0), record(4, 1, 3.0)
    rows = [first, second, next_hour, record(5, 70, None), late, first, next_hour]
    topic = write_files(spark, rows, STOCK_TOPIC, f"{scratch}/topic", [2, 2, 3])
    table, query = roll_up_hours(spark, topic, f"{scratch}/work", max_files_per_trigger=1)
    drain(query)
    got = sorted(tuple(r)[1:] for r in table.read().select(*HOURLY_COLUMNS).collect())
    assert got == [(start, 3.0, 7.0, 3.0, 7.0, 3), (start + datetime.timedelta(hours=1), 9.0, 9.0, 9.0, 9.0, 1)]
