"""Sharding by balanced label propagation.

Documents start with evenly spread labels, one for each shard. In each round a group of linked documents
takes the label that most of its members have, among the shards with room for the whole group. Groups that
find their shard filled by others try again. What fits into no shard as a whole, such as a group larger
than a shard, is spread over the room that is left. Unlinked documents then fill every shard to its
exact quota.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bursa.llm.corpus import ROW, numbered, on_file, read_table, running_total, stored, without

SHARDS = 8
#: Groups with more than this part of a shard are placed first, the largest before all others. They are few.
LARGE_PART = 1000
#: Up to this number, the remaining groups are placed one by one instead of in rounds.
FEW_GROUPS = 10_000


def _by_shard(values: list[int]) -> Column:
    return F.array(*[F.lit(v).cast("long") for v in values])


def _settle(groups: list, room: list[int]) -> tuple[list[tuple[str, int]], list[tuple[str, int]]]:
    """Place ``groups`` (link, size, votes) one by one, largest first, and take their sizes from ``room``.

    Gives (link, shard) of those placed and (link, size) of those that no shard has room for.
    """
    placed, left = [], []
    for link, size, votes in sorted(groups, key=lambda g: (-g[1], g[0])):
        fitting = [k for k, free in enumerate(room) if free >= size]
        if fitting:
            shard = max(fitting, key=lambda k: (votes[k], room[k]))
            room[shard] -= size
            placed.append((link, shard))
        else:
            left.append((link, size))
    return placed, left


def _spread(left: list[tuple[str, int]], room: list[int]) -> list[tuple[str, int, int, int]]:
    """(link, shard, first, end): which members of the groups ``left`` go where, in as few shards as possible."""
    parts = []
    for link, size in left:
        first = 0
        while first < size:
            shard = max(range(len(room)), key=lambda k: room[k])
            end = min(size, first + room[shard])
            room[shard] -= end - first
            parts.append((link, shard, first, end))
            first = end
    return parts


def propagate(linked: DataFrame, quotas: list[int], few: int = FEW_GROUPS) -> DataFrame:
    """(_row, doc_id, shard) for the rows of ``linked`` (_row, doc_id, link, shard), whose groups come together within ``quotas``.

    Groups that don't fit anywhere are fewer than the shards: together they find room, but none in one shard.
    """
    spark, room = linked.sparkSession, list(quotas)
    votes = F.array(*[F.count(F.when(F.col("shard") == k, 1)) for k in range(len(quotas))])
    groups = stored(linked.groupBy("link").agg(F.count(F.lit(1)).alias("size"), votes.alias("votes")))
    large = F.col("size") > max(quotas) // LARGE_PART
    placed, left = _settle(groups.where(large).collect(), room)
    groups, rounds = groups.where(~large), []
    while (count := groups.count()) > few:
        fitting = [F.when(F.lit(free) >= F.col("size"), F.struct(F.col("votes")[k].alias("n"), F.lit(k).alias("to"))) for k, free in enumerate(room)]
        groups = groups.withColumn("to", F.array_max(F.array(*fitting))["to"])
        left += [tuple(g) for g in groups.where("to is null").select("link", "size").collect()]
        tried = running_total(groups.where("to is not null"), count, "size", ["link"], "to")
        tried = stored(tried.withColumn("fits", F.col("before") + F.col("size") <= F.get(_by_shard(room), F.col("to"))))
        rounds.append(tried.where("fits").select("link", F.col("to").alias("shard")))
        for shard, taken in tried.where("fits").groupBy("to").agg(F.sum("size")).collect():
            room[shard] -= taken
        groups = tried.where("not fits").select("link", "size", "votes")
    more, rest = _settle(groups.collect(), room)
    parts = spark.createDataFrame(_spread(sorted(left + rest, key=lambda g: (g[1], g[0])), room), "link string, shard int, first long, end long")
    few_links = F.broadcast(spark.createDataFrame(placed + more, "link string, shard int"))
    members = linked.select(ROW, "doc_id", "link")
    found = members.join(few_links, "link").select(ROW, "doc_id", "shard")
    for settled in rounds:
        found = found.union(members.join(settled, "link").select(ROW, "doc_id", "shard"))
    split = members.join(F.broadcast(parts.select("link").distinct()), "link", "left_semi").withColumn("_one", F.lit(1))
    split = running_total(split, sum(quotas), "_one", ["doc_id"], "link", "_at").join(F.broadcast(parts), "link")
    return found.union(split.where("_at >= first and _at < end").select(ROW, "doc_id", "shard"))


def balanced_shards(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(_row, shard, slot) for every row of ``rows`` (_row, doc_id, link); equal ``link`` values are linked.

    Shard sizes differ by one row at most, and slots count from 0 in each shard without gaps.
    """
    count = rows.count()
    quotas = [count // shards + (k < count % shards) for k in range(shards)]
    linked_keys = rows.groupBy("link").count().where("count > 1").select("link")
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), F.lit(shards)).cast("int")
    linked = propagate(stored(rows.join(linked_keys, "link", "left_semi").select(ROW, "doc_id", "link", start.alias("shard"))), quotas)
    kept = stored(running_total(linked.withColumn("_one", F.lit(1)), count, "_one", ["doc_id"], "shard", "slot").select(ROW, "shard", "slot"))
    found = dict(map(tuple, kept.groupBy("shard").count().collect()))
    loads = [found.get(k, 0) for k in range(shards)]
    rest = rows.join(kept, ROW, "left_anti").select(ROW, "doc_id", "link", F.lit(1).alias("_one"))
    rest = running_total(rest, count, "_one", ["doc_id", "link"], name="_at")
    ends = [sum(q - n for q, n in zip(quotas[: k + 1], loads)) for k in range(shards)]
    shard = sum((F.when(F.col("_at") >= end, 1).otherwise(0) for end in ends), F.lit(0)).cast("int")
    starts = _by_shard([n - end for n, end in zip(loads, [0, *ends])])
    filled = rest.withColumn("shard", shard).select(ROW, "shard", (F.col("_at") + F.get(starts, F.col("shard"))).alias("slot"))
    return kept.select(ROW, "shard", F.col("slot").cast("long")).union(filled.select(ROW, "shard", F.col("slot").cast("long")))


def _rows(docs: DataFrame) -> DataFrame:
    """A row's size is its text's UTF-8 bytes plus one. Equal texts are linked, null ones with each other."""
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    link = F.coalesce(F.sha2("text", 256), F.lit("null"))
    size = (F.octet_length(body) + 1).cast("long")
    return stored(numbered(docs.select("doc_id", "text")).select(ROW, "doc_id", size.alias("size"), F.crc32(body).alias("text_crc32"), link.alias("link")))


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(_row, doc_id, size, text_crc32, law, shard, slot, grown_shard) for every row of ``docs`` (doc_id, text).

    The law is ``rows``: shards differ by one row at most. Equal texts share a shard unless none
    has room for all of them, larger groups first. Repeated rows are placed one by one; an empty table gives an empty result.
    """
    rows = _rows(docs)
    return rows.join(balanced_shards(rows.select(ROW, "doc_id", "link"), shards), ROW).select(
        ROW, "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def sharded_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with their ``shard`` and ``slot``, which replace columns of the same name."""
    docs = on_file(docs)
    placed = balanced_shards(_rows(docs).select(ROW, "doc_id", "link"), shards)
    columns = docs.select(*without(docs, ["shard", "slot", ROW]))
    return numbered(columns).join(placed, ROW).drop(ROW)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards of equal row counts that keep equal texts together."""
    return assign_shards(read_table(spark, tables_dir, "documents")).drop(ROW)
