"""Projections, positional alignment, named views, limits and record hygiene."""

import datetime

import pytest

from bursa.operators.latest import latest_per_key
from bursa.operators.quality import drop_replayed_copies, split_malformed_bars
from bursa.operators.relational import (
    align_to_target,
    limit_rows,
    preview_rows,
    project_columns,
    rename_to_collection,
    sql_over_view,
)
from bursa.functions.columns import position_order
from bursa.plans.explore import preview_bar_collection
from bursa.schemas import STOCK_DOCS, STOCK_TOPIC
from tests.conftest import data_dir

T0 = datetime.datetime(2024, 1, 11, 2, 0)


def topic(spark, rows):
    return spark.createDataFrame(
        [(T0, sid, "AAAA", day, 1.0, 2.0, 0.5, close, 10, part, off) for sid, day, close, part, off in rows], STOCK_TOPIC
    )


def test_rename_and_align_by_position(spark):
    df = topic(spark, [("s1", "2024-01-11", 1.5, 0, 1)])
    renamed = rename_to_collection(df)
    assert renamed.columns == ["stockid"] + STOCK_DOCS.fieldNames()[1:]
    assert align_to_target(renamed, STOCK_DOCS.fieldNames()).first()["_id"] == "s1"
    aligned = align_to_target(project_columns(df, ["STOCKID", "TICKER", "DATE", "OPEN", "HIGH", "LOW", "CLOSE", "VOLUME"]), STOCK_DOCS.fieldNames())
    assert aligned.first()["_id"] == "s1"
    with pytest.raises(ValueError):
        align_to_target(project_columns(df, ["STOCKID"]), STOCK_DOCS.fieldNames())


def test_sql_over_view_composes_with_dataframes(spark):
    df = topic(spark, [("s1", "2024-01-11", 1.5, 0, 1), ("s2", "2023-06-21", 2.5, 0, 2)])
    out = sql_over_view(spark, df, "bars", "SELECT STOCKID FROM bars WHERE `DATE` LIKE '%2023-06-2%'")
    assert [r[0] for r in out.collect()] == ["s2"]


def test_limits_take_rows_from_the_input(spark):
    df = topic(spark, [(f"s{i}", "2024-01-11", float(i), 0, i) for i in range(20)])
    assert limit_rows(df, 7).count() == 7
    sample = preview_rows(df)
    assert len(sample) == 5 and set(sample.STOCKID) <= {f"s{i}" for i in range(20)}
    assert len(preview_rows(df.limit(3))) == 3


def test_preview_rows_come_from_the_collection(spark):
    tables = data_dir("odd")
    got = preview_bar_collection(spark, tables).collect()
    everything = spark.read.parquet(f"{tables}/stock_preview.parquet").select("id", "ticker", "date", "open", "high", "low", "close")
    assert len(got) == min(5, everything.count())
    assert spark.createDataFrame(got, everything.schema).exceptAll(everything).count() == 0


def test_replays_collapse_and_retries_stay(spark):
    rows = [("s1", "2024-01-11", 1.0, 0, 1), ("s1", "2024-01-11", 1.0, 0, 1), ("s1", "2024-01-11", 1.0, 0, 2)]
    assert drop_replayed_copies(topic(spark, rows)).count() == 2


def test_latest_version_uses_offset_not_time(spark):
    df = topic(spark, [("s1", "d", 1.0, 0, 5), ("s1", "d", 2.0, 1, 5), ("s1", "d", 3.0, 0, 4), (None, "d", 9.0, 0, 9)])
    out = latest_per_key(df, "STOCKID", position_order(), ["CLOSE"]).collect()
    assert [(r["STOCKID"], r["CLOSE"]) for r in out] == [("s1", 2.0)]


def test_malformed_bars_reasons(spark):
    rows = [
        (None, "2024-01-11", 1.0, 0, 1),
        ("s2", None, 1.0, 0, 2),
        ("s3", "2024-01-11 09:00", 1.0, 0, 3),
        ("s4", "11/01/2024", 1.0, 0, 4),
        ("s5", "2024-01-11", 1.0, 0, 5),
        ("s6", "2024-01-11\n", 1.0, 0, 6),
        ("s7", "２０２４-01-11", 1.0, 0, 7),
    ]
    valid, bad = split_malformed_bars(topic(spark, rows))
    assert [r["STOCKID"] for r in valid.collect()] == ["s5"]
    assert {r["kafka_offset"]: r["reason"] for r in bad.collect()} == {1: "null_key", 2: "bad_date", 3: "bad_date", 4: "bad_date", 6: "bad_date", 7: "bad_date"}


def test_record_time_truncates_to_milliseconds_in_any_session_zone(spark):
    from pyspark.sql import functions as F

    from bursa.sources.topics import record_time

    # 02:30 on 10 March 2024 does not exist in New York; a zone-less value must keep it.
    df = spark.createDataFrame([(datetime.datetime(2024, 3, 10, 2, 30, 0, 123456),)], "ts timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        (value,) = df.select(record_time(F.col("ts"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert value == datetime.datetime(2024, 3, 10, 2, 30, 0, 123000)


def test_split_write_fills_both_tables_from_one_pass(spark, scratch):
    from pyspark.sql import functions as F

    from bursa.operators.split_write import read_part, write_split

    df = topic(spark, [("s1", "2024-01-11", 1.0, 0, 1), (None, "2024-01-11", 1.0, 0, 2)])
    good, bad = write_split(df, F.col("STOCKID").isNull(), f"{scratch}/split")
    assert [r["kafka_offset"] for r in read_part(spark, good, df.schema).collect()] == [1]
    assert [r["kafka_offset"] for r in read_part(spark, bad, df.schema).collect()] == [2]
    only_good, none = write_split(df.where("STOCKID IS NOT NULL"), F.col("STOCKID").isNull(), f"{scratch}/split2")
    assert read_part(spark, none, df.schema).count() == 0


def test_small_side_is_broadcast_only_under_its_byte_limit(spark, capsys):
    from bursa.operators.joins import estimated_size, join_with_small_side

    big = topic(spark, [("s1", "2024-01-11", 1.0, 0, 1)])
    small = spark.createDataFrame([("AAAA", "x" * 1000)], "TICKER string, LOGO string")
    assert estimated_size(small) == (1, 1004)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        join_with_small_side(big, small, "TICKER", max_broadcast_bytes=10_000).explain()
        assert "BroadcastHashJoin" in capsys.readouterr().out
        over = join_with_small_side(big, small, "TICKER", max_broadcast_bytes=100)
        over.explain()
        assert "BroadcastHashJoin" not in capsys.readouterr().out
        assert over.count() == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
