"""Mergeable percentiles, stored monthly models and tuning. All records here are made up for the tests."""

import datetime

import numpy as np
import pytest

from bursa.plans import monthly_models, price_moves
from bursa.schemas import STOCK_DOCS, STOCK_TOPIC
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duck


def assert_ranks(got, moves, slack=0.01):
    """Every percentile's value has a rank within ``slack`` of its share, and every row counts its moves exactly."""
    groups = {k: g.move.to_numpy() for k, g in moves.groupby(["ticker", "month"])}
    assert set(groups) == set(zip(got.ticker, got.month))
    for row in got.itertuples():
        values = groups[row.ticker, row.month]
        assert row.updates == len(values)
        for name, share in price_moves.PERCENTILES.items():
            value = getattr(row, name)
            assert np.mean(values <= value) >= share - slack and np.mean(values < value) <= share + slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_percentiles_have_the_right_ranks(spark, folder):
    tables = data_dir(folder)
    got = price_moves.monthly_move_percentiles(spark, tables).toPandas()
    assert_ranks(got, duck(tables).execute(price_moves.MOVES_SQL).fetchdf())


def test_merged_sketches_of_many_distinct_moves_have_the_right_ranks(spark):
    rows = spark.range(300_000).selectExpr(
        "0 as kafka_partition", "id as kafka_offset", "'HOTT' as ticker", "1.0D as OPEN", "exp(2 * randn(3)) as CLOSE",
        "timestamp_ntz'2024-01-01 02:00:00' + make_dt_interval(cast(id % 31 as int)) as EVENT_TIME",
    ).persist()
    moves = rows.selectExpr("ticker", "'2024-01' as month", "CLOSE as move").toPandas()
    assert_ranks(price_moves.monthly_percentiles(price_moves.daily_move_sketches(rows)).toPandas(), moves, slack=0.005)


def record(offset, day, ticker, price, close):
    at = datetime.datetime.fromisoformat(f"{day}T02:00:00")
    return (at, f"{ticker}_{day}", ticker, day, price, price + 1, price - 1, close, 1, 0, offset)


def topic_of(spark, folder, rows):
    spark.createDataFrame(rows, STOCK_TOPIC).coalesce(1).write.mode("append").parquet(f"{folder}/stock_topic.parquet")


def test_a_stored_model_is_loaded_and_not_fitted_again(spark, scratch):
    january = [record(i, f"2024-01-{i + 1:02d}", "AB"[i % 2] * 4, 10.0 + i, 20.0 + 2 * i) for i in range(20)]
    february = [record(50, "2024-02-01", "AAAA", 15.0, 31.0)]
    topic_of(spark, scratch, january + february)
    run = lambda: {r["kafka_offset"]: (r["model"], r["prediction"]) for r in monthly_models.score_with_stored_monthly_models(spark, scratch, f"{scratch}/work").collect()}
    first = run()
    assert list(first) == [50] and first[50][0] == "2024-01" and first[50][1] == pytest.approx(30, abs=1)
    # Later bars of January would change its model, and March can only be scored once February has one.
    topic_of(spark, scratch, [record(60, "2024-01-30", "AAAA", 1000.0, 1.0), record(61, "2024-02-02", "BBBB", 15.0, 3.0), record(62, "2024-03-01", "CCCC", 1.0, 1.0)])
    again = run()
    assert again[50] == first[50]
    assert again[61] == first[50]
    assert again[62][0] == "2024-02"
    layout = spark.read.parquet(f"{scratch}/work/monthly/layout").where("month = '2024-01'").orderBy("slot").collect()
    assert [(r["source"], r["category"]) for r in layout] == [("ticker", "AAAA"), ("open", None), ("high", None), ("low", None)]


def test_tuning_takes_the_penalties_as_given(spark):
    tables = data_dir("sf0.001")
    all_five = monthly_models.tune_price_model_over_time(spark, tables).toPandas().set_index("penalty")
    two = monthly_models.tune_price_model_over_time(spark, tables, penalties=[300, 3]).toPandas()
    assert list(two.penalty) == [300, 3] and two.best.sum() == 1
    assert list(two.rmse) == list(all_five.rmse[[300, 3]])


def test_jobs_on_empty_tables(spark, scratch):
    spark.createDataFrame([], STOCK_TOPIC).coalesce(1).write.parquet(f"{scratch}/stock_topic.parquet")
    spark.createDataFrame([], STOCK_DOCS).coalesce(1).write.parquet(f"{scratch}/stock_docs.parquet")
    jobs = [price_moves.monthly_move_percentiles, price_moves.updates_outside_previous_band, price_moves.daily_top_movers]
    assert [job(spark, scratch).count() for job in [*jobs, monthly_models.score_with_stored_monthly_models]] == [0] * 4
    tuned = monthly_models.tune_price_model_over_time(spark, scratch).collect()
    assert [(r["folds"], r["rmse"], r["best"]) for r in tuned] == [(0, None, False)] * 5


def test_bands_skip_days_without_one(spark, scratch):
    bad = record(2, "2024-01-03", "AAAA", 5.0, 5.0)
    bad = (*bad[:5], None, *bad[6:])
    topic_of(spark, scratch, [record(1, "2024-01-02", "AAAA", 10.0, 10.0), bad, record(3, "2024-01-05", "AAAA", 9.0, 8.5), record(4, "2024-01-05", "AAAA", 9.0, 9.0)])
    got = price_moves.updates_outside_previous_band(spark, scratch).toPandas()
    assert_same_rows(got, duck(scratch, ["stock_topic"]).execute(price_moves.OUTSIDE_BAND_SQL).fetchdf())
    assert sorted(zip(got.kafka_offset, got.band_day, got.side)) == [(2, "2024-01-02", "below"), (3, "2024-01-02", "below")]


def test_months_are_fitted_in_many_tasks_and_stored_in_one_file(spark):
    rows = [("2024-01", t, 10.0 + i, 12.0 + i, 9.0, 11.0 + i) for i, t in enumerate("AABBC")]
    bars = spark.createDataFrame(rows, "month string, ticker string, open double, high double, low double, close double")
    models = monthly_models.fitted_models(monthly_models.slot_statistics(monthly_models.monthly_moments(bars)), 0.3)
    plan = models._jdf.queryExecution().executedPlan().toString()
    assert "Exchange SinglePartition, REPARTITION_BY_NUM" in plan and "Coalesce" not in plan
    assert models.rdd.getNumPartitions() == 1 and models.count() == 1
