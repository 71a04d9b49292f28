"""Connected components of a link table by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursa.llm.corpus import stored


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node that isn't the smallest of its component; ``links`` has (a, b).

    Each round points the larger neighbours of every node, and then the smaller ones, to its
    smallest neighbour. Paths halve, so the rounds grow with the logarithm of the longest path.
    Links never leave the executors, and a node's smallest neighbour is found by partial
    aggregation, so a hub costs no more than one row for each task.
    """
    star = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node <> root").distinct()
    star = stored(star)
    mark = _mark(star)
    while mark[0]:
        both = star.union(star.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("_least"))
        larger = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("_least").alias("root"))
        larger = larger.where("node <> root").distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("_least"))
        smaller = larger.join(least, "node").select(
            F.explode(F.array(F.struct("node", F.col("_least").alias("root")), F.struct(F.col("root").alias("node"), F.col("_least").alias("root")))).alias("_link")
        )
        star = stored(smaller.select("_link.*").where("node <> root").distinct())
        before, mark = mark, _mark(star)
        if before == mark:
            break
    return star
