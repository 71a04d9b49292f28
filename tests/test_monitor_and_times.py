"""Date text is taken literally by the monitor, and broker times don't depend on the session's zone."""

import datetime

import pytest
from pyspark.sql import functions as F

from bursa.plans.monitor import closes_matching
from bursa.plans.raw_values import utc_wall_time


def test_monitor_takes_wildcards_literally_and_leaves_no_view(spark):
    topic = spark.createDataFrame([("a", "2024-01-11", "A", 1.0), ("b", "2024_01%", "A", 2.0), ("c", None, "A", 3.0)], "STOCKID string, DATE string, TICKER string, CLOSE double")
    before = spark.catalog.listTables()
    ids = lambda text: sorted(r["STOCKID"] for r in closes_matching(topic, text).collect())
    assert (ids("2024-01"), ids("2024_01"), ids("%"), ids("")) == (["a"], ["b"], ["b"], ["a", "b"])
    assert spark.catalog.listTables() == before


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Jakarta"])
def test_broker_time_in_zones_with_daylight_saving(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    instants = ["2024-03-10 02:30:00.123456", "2024-11-03 05:30:00", "2024-11-03 06:30:00", "1969-12-31 23:00:00"]
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        texts = spark.createDataFrame([(t,) for t in instants], "t string").coalesce(1)
        got = [r[0] for r in texts.select(utc_wall_time(F.concat("t", F.lit("Z")).cast("timestamp"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [datetime.datetime.fromisoformat(t) for t in instants]
