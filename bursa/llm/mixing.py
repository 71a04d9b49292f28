"""Mixing sources to target weights by Sainte-Laguë apportionment of equal-token blocks.

The mix is a sequence of blocks of equal word counts, cut into output shards. Each further block goes
to the source with the highest quotient weight / (2 * blocks held + 1), so every shard gets a whole
number of blocks from each source and the shards together keep the weights. A source's blocks run over
its documents in a seeded shuffle, from the start again where it is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bursa.llm.corpus import ROW, numbered, on_file, read_table, running_total, stored, without

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 32
SHARDS = 8
SEED = 17
RESULT = ["size", "source_size", "target", "taken", "shard_words"]


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``n`` (1, 2, ... by source, null last) and ``target`` words to (source, source_size).

    Targets share the total by weight. None exceeds ``max_repeats`` times its source: sources are
    filled in the order in which they run out, and what they leave is shared among the rest.
    """
    everything = Window.partitionBy(F.lit(0))
    upward = everything.orderBy("_runs_out", "n")
    given = F.coalesce(F.sum("_most").over(upward.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("_weight").over(upward.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.pmod(F.col("n") - 1, F.lit(len(weights))) + 1).cast("int"))
    return (
        sizes.withColumn("n", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("_weight", weight)
        .withColumn("_most", max_repeats * F.col("source_size"))
        .withColumn("_runs_out", F.col("_most") / F.col("_weight"))
        .withColumn("_level", (F.sum("source_size").over(everything) - given) / open_weight)
        .withColumn("_level", F.max(F.when(F.col("_runs_out") > F.col("_level"), F.col("_level"))).over(everything))
        .withColumn("target", F.least(F.col("_most").cast("double"), F.coalesce(F.col("_level") * F.col("_weight"), F.col("_most").cast("double"))))
        .select("source", "source_size", "n", "target")
    )


def apportion(targets: DataFrame, blocks_per_shard: int, shards: int) -> DataFrame:
    """(n, blocks): for each source the blocks it holds after each shard, as an array.

    Rounding the shares of a slightly smaller and a slightly larger mix brackets every source's
    number. Only the blocks between the two, about two for each source, are ranked by quotient.
    """
    everything = Window.partitionBy("shard")
    count = F.count(F.lit(1)).over(everything)
    share = F.col("target") / F.sum("target").over(everything)
    sure = F.floor(F.greatest(F.lit(0.0), F.col("house") - F.col("_count") / 2 - 1) * F.col("_share") + 0.5)
    most = F.floor((F.col("house") + F.col("_count") / 2 + 1) * F.col("_share") + 0.5)
    ranked = (
        targets.where("target > 0")
        .select("n", "target", F.explode(F.sequence(F.lit(1), F.lit(shards))).alias("shard"))
        .withColumn("house", F.col("shard").cast("long") * blocks_per_shard)
        .withColumn("_count", count)
        .withColumn("_share", share)
        .withColumn("_sure", sure)
        .withColumn("_left", F.col("house") - F.sum("_sure").over(everything))
        .withColumn("_block", F.explode_outer(F.when(most > F.col("_sure"), F.sequence(F.col("_sure") + 1, most))))
        .withColumn("_rank", F.row_number().over(everything.orderBy((F.col("_share") / (2 * F.col("_block") - 1)).desc_nulls_last(), "n")))
    )
    won = F.sum(F.when(F.col("_block").isNotNull() & (F.col("_rank") <= F.col("_left")), 1).otherwise(0))
    held = ranked.groupBy("n", "shard").agg((F.max("_sure") + won).cast("long").alias("blocks"))
    return held.groupBy("n").agg(F.transform(F.array_sort(F.collect_list(F.struct("shard", "blocks"))), lambda x: x["blocks"]).alias("blocks"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    shards: int = SHARDS,
    block_words: int = BLOCK_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """(_row, doc_id, size, source_size, target, taken, shard_words) for every row of ``docs`` (doc_id, text, source).

    ``taken`` counts the words that the mix takes from a document, repeats included, and
    ``shard_words`` splits them by output shard. Sources weigh ``weights`` in turn, by code point, with
    null as a source of its own. At most one document of a source is cut. A null or blank text has
    no words and is not taken; an empty table gives an empty result. The same seed gives the same mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = stored(numbered(docs.select("doc_id", "text", "source")).select(ROW, "doc_id", "source", size.alias("size")))
    count, words = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    targets = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats))
    blocks = apportion(targets, max(1, round(words / block_words / shards)), shards)
    ends = F.transform("blocks", lambda b: F.least(b * block_words, max_repeats * F.col("source_size")))
    sources = targets.join(blocks, "n", "left").withColumn("_ends", F.coalesce(ends, F.array_repeat(F.lit(0).cast("long"), shards)))
    placed = rows.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    placed = running_total(placed, count, "size", ["doc_id", "size"], "n", "_at", seed)

    def taken_before(end):
        whole = F.floor(end / F.greatest(F.col("source_size"), F.lit(1)))
        part = end - whole * F.col("source_size") - F.col("_at")
        return whole * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), part))

    before = F.transform(F.concat(F.array(F.lit(0).cast("long")), "_ends"), taken_before)
    by_shard = F.zip_with(F.slice("_before", 2, shards), F.slice("_before", 1, shards), lambda a, b: a - b)
    return placed.withColumn("_before", before).select(
        ROW, "doc_id", "size", "source_size", "target", F.element_at("_before", -1).cast("long").alias("taken"), by_shard.alias("shard_words")
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each document as often as it is taken, with a last copy cut after the words taken of it."""
    docs = on_file(docs)
    taken = mix_sources(docs, **settings).where("taken > 0").select(ROW, F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    copies = numbered(docs).join(taken, ROW).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size")))))
    left = F.col("_taken") - (F.col("_copy") - 1) * F.col("_size")
    cut = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)), F.lit(1), left.cast("int")), "")
    text = F.when(left < F.col("_size"), cut).otherwise(F.col("text"))
    return copies.withColumn("text", text).select(*without(docs, [ROW]))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of the documents' sources by weights 5, 2, 1 takes from each document."""
    return mix_sources(read_table(spark, tables_dir, "documents")).drop(ROW)
