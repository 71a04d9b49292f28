"""Which tickers move together: the correlation of daily price changes between all tickers.

Tickers are dealt into blocks of a few hundred, and every two blocks are compared in one task as matrices. So a
ticker's changes are sent once for each block, not once for each other ticker.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bursa.plans.price_moves import CHANGES_SQL, daily_changes, keyed_records

PEERS = 5
MIN_DAYS = 30
#: Correlations this close count as equal.
TIE = 1e-9
BLOCK_TICKERS = 400


def _matrix(series: pd.DataFrame, days: np.ndarray) -> np.ndarray:
    """Changes by ticker and day, less the ticker's mean; NaN where a ticker has none."""
    found = np.full((len(series), len(days)), np.nan)
    for row, (own, changes) in enumerate(zip(series["days"], series["changes"])):
        found[row, np.searchsorted(days, own)] = changes - np.mean(changes)
    return found


def correlations(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pearson's correlation of each row of ``a`` with each of ``b``, and their common days.

    It is NaN where either row is constant over those days.
    """
    there_a, there_b = (~np.isnan(a)).astype(float), (~np.isnan(b)).astype(float)
    x, y = np.nan_to_num(a), np.nan_to_num(b)
    n = there_a @ there_b.T
    sum_x, sum_y, square_x, square_y = x @ there_b.T, there_a @ y.T, (x * x) @ there_b.T, there_a @ (y * y).T
    spread_x, spread_y = n * square_x - sum_x**2, n * square_y - sum_y**2
    with np.errstate(all="ignore"):
        found = (n * (x @ y.T) - sum_x * sum_y) / np.sqrt(spread_x * spread_y)
    # Totals lose precision where the common days hardly vary beside the rest, so those pairs are centred on their own.
    flat = (spread_x <= 1e-6 * n * np.square(x).sum(1)[:, None]) | (spread_y <= 1e-6 * n * np.square(y).sum(1))
    for i, j in np.argwhere(flat & (n >= MIN_DAYS)):
        both = (there_a[i] * there_b[j]) > 0
        u, v = a[i, both], b[j, both]
        if np.ptp(u) == 0 or np.ptp(v) == 0:
            found[i, j] = np.nan
        else:
            u, v = u - u.mean(), v - v.mean()
            found[i, j] = (u @ v) / math.sqrt((u @ u) * (v @ v))
    return found, n.astype(int)


def _closest(names: np.ndarray, others: np.ndarray, found: np.ndarray, n: np.ndarray, peers: int, min_days: int) -> pd.DataFrame:
    """Each ticker's best peers of one block, and all that tie with the last of them."""
    rows = []
    for name, values, days in zip(names, found, n):
        sound = np.flatnonzero((days >= min_days) & ~np.isnan(values) & (others != name))
        sound = sound[np.argsort(-values[sound], kind="stable")]
        gaps = np.flatnonzero(-np.diff(values[sound]) > TIE) + 1
        kept = sound[: next((g for g in gaps if g >= peers), len(sound))]
        rows.append(pd.DataFrame({"ticker": name, "peer": others[kept], "correlation": values[kept], "days": days[kept]}))
    return pd.concat(rows)


def peers_by_changes(changes: DataFrame, peers: int = PEERS, min_days: int = MIN_DAYS, block_tickers: int = BLOCK_TICKERS) -> DataFrame:
    """``ticker, rank, peer, correlation, days`` from (ticker, day, change): each ticker's closest ``peers``.

    A pair needs ``min_days`` common days on which neither ticker's changes are constant. Equal correlations
    rank by peer.
    """
    series = changes.groupBy("ticker").agg(F.array_sort(F.collect_list(F.struct("day", "change"))).alias("_s"))
    series = series.where(F.size("_s") >= min_days).select("ticker", F.col("_s.day").alias("days"), F.col("_s.change").alias("changes")).persist()
    blocks = max(1, math.ceil(series.count() / block_tickers))
    own = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")
    dealt = series.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.select("ticker", "days", "changes", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compared(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        low, high = (rows[rows["own"] == k] for k in key)
        days = np.unique(np.concatenate([np.asarray(d, object) for d in rows["days"]]))
        a = _matrix(low, days)
        found, n = correlations(a, a if key[0] == key[1] else _matrix(high, days)) if len(low) and len(high) else (np.zeros((0, 0)), np.zeros((0, 0)))
        names, others = low["ticker"].to_numpy(), high["ticker"].to_numpy()
        none = pd.DataFrame({"ticker": [], "peer": [], "correlation": [], "days": []})
        if not found.size:
            return none
        best = _closest(names, others, found, n, peers, min_days)
        return best if key[0] == key[1] else pd.concat([best, _closest(others, names, found.T, n.T, peers, min_days)])

    pairs = dealt.groupBy("low", "high").applyInPandas(compared, "ticker string, peer string, correlation double, days int")
    falling = Window.partitionBy("ticker").orderBy(F.desc("correlation"))
    gap = F.coalesce(F.lag("correlation").over(falling) - F.col("correlation") > TIE, F.lit(False)).cast("int")
    tied = pairs.withColumn("_gap", gap).withColumn("_level", F.sum("_gap").over(falling))
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy("_level", "peer"))
    return tied.withColumn("rank", rank).where(F.col("rank") <= peers).select("ticker", "rank", "peer", "correlation", "days")


def ticker_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five tickers whose daily price changes move most closely with each ticker's own."""
    return peers_by_changes(daily_changes(keyed_records(spark, tables_dir)))


# Reference SQL (DuckDB, tables as views under their names) stating what the job returns.
TICKER_PEERS_SQL = f"""
WITH {CHANGES_SQL}, pairs AS (
  SELECT a.ticker, b.ticker AS peer, corr(a.change, b.change) AS correlation, CAST(count(*) AS INTEGER) AS days
  FROM changes a JOIN changes b ON a.day = b.day AND a.ticker <> b.ticker
  GROUP BY ALL HAVING count(*) >= 30 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)
), gaps AS (
  SELECT *, coalesce(lag(correlation) OVER falling - correlation > 1e-9, false) AS gap
  FROM pairs WINDOW falling AS (PARTITION BY ticker ORDER BY correlation DESC)
), levels AS (
  SELECT *, sum(CAST(gap AS INTEGER)) OVER (PARTITION BY ticker ORDER BY correlation DESC) AS level FROM gaps
)
SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY level, peer) AS INTEGER) AS rank, peer, correlation, days
FROM levels QUALIFY rank <= 5
"""
