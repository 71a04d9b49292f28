"""Jobs that depend on when records were published give one result however late and in whatever batches they come.

All records here are made up for the tests.
"""

import datetime
import os
import random

import pytest

from bursa.plans import profile_history, ticker_activity
from bursa.schemas import COMPANY_TOPIC, STOCK_TOPIC
from bursa.streaming.runner import drain, start_stateful, write_append
from tests.helpers import assert_same_rows, duck
from tests.test_streams import write_files

START = datetime.datetime(2024, 1, 8, 2)
COLUMNS = ["kafka_partition", "kafka_offset"]


def after(hours):
    """Topics carry whole milliseconds."""
    return START + datetime.timedelta(milliseconds=round(hours * 3_600_000))


def stock(offset, hours, ticker="AAAA", close=1.0):
    at = after(hours)
    return (at, f"{ticker}_{at:%Y-%m-%d}", ticker, None, 1.0, 2.0, 0.5, close, 10, 0, offset)


def company(offset, hours, name, ticker="AAAA", partition=0):
    return (after(hours), "c", ticker, name, None, partition, offset)


def topics(spark, folder, stocks, companies, chunks=1):
    """Both topics as folders of files, dealt out in the given order."""
    size = -(-len(stocks) // chunks)
    write_files(spark, stocks, STOCK_TOPIC, f"{folder}/stock_topic.parquet", [size] * chunks)
    write_files(spark, companies, COMPANY_TOPIC, f"{folder}/company_topic.parquet", [len(companies)])
    return folder


def random_topics(seed):
    """Busy and quiet tickers, close times, ties, retries and replays, in random order."""
    rng = random.Random(seed)
    tickers = ["HOTT"] * 6 + ["AAAA", "a_b", " AAAA", None]
    stocks = [stock(i, rng.choice([0, 0.5, 24, 96, 1, 100 * rng.random()]), rng.choice(tickers), rng.choice([1.0, 2.0, None])) for i in range(120)]
    companies = [company(i, rng.choice([0, 24, 90 * rng.random()]), f"n{i}", rng.choice(tickers), i % 2) for i in range(30)]
    stocks += rng.sample(stocks, 10)
    rng.shuffle(stocks)
    return stocks, companies + companies[:3]


SHUFFLED = [
    (profile_history.bars_with_profile_at_event_time, profile_history.PROFILE_AT_EVENT_TIME_SQL, {}),
    (profile_history.updates_after_profile_change, profile_history.UPDATES_AFTER_PROFILE_SQL, {"lateness": "1 hour", "max_files_per_trigger": 1}),
    (ticker_activity.ticker_update_bursts, ticker_activity.UPDATE_BURSTS_SQL, {"max_files_per_trigger": 1}),
    (ticker_activity.ticker_silences, ticker_activity.SILENCES_SQL, {"max_files_per_trigger": 1}),
]


@pytest.mark.parametrize("job,sql,options", SHUFFLED, ids=[c[0].__name__ for c in SHUFFLED])
def test_shuffled_records_in_small_batches_match_sql(spark, scratch, job, sql, options):
    tables = topics(spark, scratch, *random_topics(7), chunks=3)
    con = duck(tables, ["stock_topic", "company_topic"])
    assert_same_rows(job(spark, tables, **options).toPandas(), con.execute(sql).fetchdf())


@pytest.mark.parametrize("job,sql,options", SHUFFLED, ids=[c[0].__name__ for c in SHUFFLED])
def test_empty_topics_give_empty_results(spark, scratch, job, sql, options):
    for name, schema in (("stock_topic", STOCK_TOPIC), ("company_topic", COMPANY_TOPIC)):
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    assert job(spark, scratch, **options).count() == 0


def test_join_state_ends_with_the_watermark(spark, scratch):
    hourly = [stock(i, 12 * i) for i in range(40)]
    tables = topics(spark, scratch, hourly, [company(i, 40 * i, f"n{i}") for i in range(12)], chunks=8)
    read = lambda name, reader: reader(spark, f"{tables}/{name}.parquet", max_files_per_trigger=1)
    pairs = profile_history.updates_after_profiles(
        read("stock_topic", profile_history.read_stock_topic), read("company_topic", profile_history.read_company_topic), "1 hour"
    )
    query = start_stateful(spark, lambda: write_append(pairs, f"{scratch}/checkpoint", f"{scratch}/pairs"))
    drain(query)
    kept = [sum(s.numRowsTotal for s in p.stateOperators) for p in query.recentProgress]
    assert 0 < kept[-1] < max(kept) / 2
    assert not profile_history.may_have_dropped(query)


def bursts(rows):
    hour = lambda at: (at - START).total_seconds() / 3600
    return sorted((r["ticker"], hour(r["started_at"]), hour(r["ended_at"]), r["updates"]) for r in rows.collect())


def test_a_late_record_joins_bursts_that_were_written_before(spark, scratch):
    tables = topics(spark, scratch, [stock(1, 0), stock(2, 0.9), stock(3, 5)], [])
    run = lambda: bursts(ticker_activity.ticker_update_bursts(spark, tables, f"{scratch}/work"))
    assert run() == [("AAAA", 0, 0, 1), ("AAAA", 0.9, 0.9, 1), ("AAAA", 5, 5, 1)]
    write_files(spark, [stock(4, 0.45), stock(3, 5)], STOCK_TOPIC, f"{scratch}/more", [2])
    os.rename(f"{scratch}/more/batch-0000.parquet", f"{tables}/stock_topic.parquet/more.parquet")
    assert run() == [("AAAA", 0, 0.9, 3), ("AAAA", 5, 5, 1)]


def test_silences_are_logged_once_then_ended_or_withdrawn(spark, scratch):
    days = lambda n: START + datetime.timedelta(days=n)
    topic = f"{scratch}/stock_topic.parquet"
    arrivals = [
        [stock(1, 0), stock(2, 0, "BBBB"), stock(3, 24 * 5, "BBBB")],
        [stock(4, 24 * 6)],
        [stock(5, 24 * 3)],
    ]
    logs = []
    for i, rows in enumerate(arrivals):
        write_files(spark, rows, STOCK_TOPIC, f"{scratch}/part{i}", [len(rows)])
        os.makedirs(topic, exist_ok=True)
        os.rename(f"{scratch}/part{i}/batch-0000.parquet", f"{topic}/{i}.parquet")
        log, query = ticker_activity.log_silences(spark, topic, f"{scratch}/work")
        drain(query)
        logs.append(sorted(tuple(r)[1:] for r in log.read().collect()))
    assert logs[0] == [("AAAA", days(0), None, False), ("BBBB", days(0), days(5), False)]
    assert logs[1] == [("AAAA", days(0), days(6), False), ("BBBB", days(0), days(5), False)]
    assert logs[2] == [("AAAA", days(0), days(6), True), ("BBBB", days(0), days(5), False)]
