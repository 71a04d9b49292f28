"""Benchmark decontamination: a prefix-filtered join of item windows with document word positions.

Ten consecutive words of an item make a window (a shorter item is one window). A document that holds a
window holds all its shingles, so it is enough to look for the window's rarest one. Where that occurs,
its position tells where the window would have to lie, and the words there are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bursa.llm.corpus import ROW, numbered, on_file, read_table, stored, without
from bursa.llm.text_arrays import Stretches, Texts, slices

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
FILTER_BITS = 24
#: Lower-case letters, digits and everything outside ASCII.
PART_OF_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
PASSAGES = "n_words long, passages array<struct<first int, words array<string>, shingles array<struct<at int, shingle long>>>>"
WINDOWS = "array<struct<words string, length int, shingles array<struct<at int, shingle long>>>>"


def _words(texts: Texts, first: int, last: int) -> list[str]:
    return [texts.data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(texts.starts[first:last], texts.ends[first:last])]


def _word_runs(texts: Texts) -> Stretches:
    return Stretches(texts.stretches().hashes(texts.starts, texts.ends))


def window_column(text: str) -> Column:
    """Every window of an item with its words, its length and its shingles' hashes and offsets."""

    def windows(items: pa.Array) -> pa.Array:
        found = []
        for part in slices(items):
            texts = Texts(part, lower=True, part_of_word=PART_OF_WORD)
            runs = _word_runs(texts)
            for first, end in zip(texts.first_word, texts.first_word[1:]):
                length = min(WINDOW_WORDS, int(end - first))
                size = min(SHINGLE_WORDS, length)
                own = []
                for at in range(first, end - length + 1) if length else ():
                    offsets = np.arange(length - size + 1)
                    hashes = runs.hashes(at + offsets, at + offsets + size).view(np.int64)
                    shingles = [{"at": int(o), "shingle": int(h)} for o, h in zip(offsets, hashes)]
                    own.append({"words": " ".join(_words(texts, at, at + length)), "length": length, "shingles": shingles})
                found.append(own)
        shingle = pa.struct([("at", pa.int32()), ("shingle", pa.int64())])
        return pa.array(found, pa.list_(pa.struct([("words", pa.string()), ("length", pa.int32()), ("shingles", pa.list_(shingle))])))

    return F.arrow_udf(windows, WINDOWS)(F.col(text))


def shingle_filter(shingles: DataFrame) -> np.ndarray:
    """A bit for each possible leading part of a hash, set if a benchmark shingle has it.

    It always takes two megabytes; tasks make one each, and they reach the driver one by one.
    """

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        there = np.zeros(1 << FILTER_BITS, bool)
        for batch in batches:
            there[batch.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(there, bitorder="little").tobytes()])], ["bits"])

    found = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in shingles.select("shingle").mapInArrow(bits, "bits binary").toLocalIterator():
        found |= np.frombuffer(row["bits"], np.uint8)
    return found


def passage_column(text: str, bits: np.ndarray, sizes: list[int]) -> Column:
    """A text's number of words, and the passages around its benchmark shingles with the shingles' positions."""

    def passages_of(batch: pa.Array) -> list[dict]:
        texts = Texts(batch, lower=True, part_of_word=PART_OF_WORD)
        runs = _word_runs(texts)
        count = len(texts.starts)
        change = np.zeros(count + 1, np.int64)
        places, hashes = [], []
        for size in sizes:
            at = np.arange(max(0, count - size + 1))
            at = at[texts.text_of_word[at] == texts.text_of_word[at + size - 1]]
            found = runs.hashes(at, at + size)
            lead = found >> np.uint64(64 - FILTER_BITS)
            there = (bits[lead >> np.uint64(3)] >> (lead & np.uint64(7)).astype(np.uint8)) & 1 == 1
            at, found = at[there], found[there]
            own = texts.text_of_word[at]
            np.add.at(change, np.maximum(at + size - WINDOW_WORDS, texts.first_word[own]), 1)
            np.add.at(change, np.minimum(at + WINDOW_WORDS, texts.first_word[own + 1]), -1)
            places.append(at)
            hashes.append(found.view(np.int64))
        places, hashes = np.concatenate(places), np.concatenate(hashes)
        order = np.argsort(places, kind="stable")
        places, hashes = places[order], hashes[order]
        near = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
        text_start = np.zeros(count + 1, bool)
        text_start[texts.first_word] = True
        begins = np.flatnonzero(near[1:-1] & (~near[:-2] | text_start[:-1]))
        ends = np.flatnonzero(near[1:-1] & (~near[2:] | text_start[1:])) + 1
        found = [{"n_words": int(n), "passages": []} for n in texts.n_words]
        for a, b, i, j in zip(begins, ends, np.searchsorted(places, begins), np.searchsorted(places, ends)):
            own = texts.text_of_word[a]
            start = texts.first_word[own]
            shingles = [{"at": int(p - start), "shingle": int(h)} for p, h in zip(places[i:j], hashes[i:j])]
            found[own]["passages"].append({"first": int(a - start), "words": _words(texts, a, b), "shingles": shingles})
        return found

    shingle = pa.struct([("at", pa.int32()), ("shingle", pa.int64())])
    passage = pa.struct([("first", pa.int32()), ("words", pa.list_(pa.string())), ("shingles", pa.list_(shingle))])
    kind = pa.struct([("n_words", pa.int64()), ("passages", pa.list_(passage))])

    def passages(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], kind), *(pa.array(passages_of(part), kind) for part in slices(texts))])

    return F.arrow_udf(passages, PASSAGES)(F.col(text)).alias("_found")


def benchmark_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(_row, doc_id, n_words, n_hit, n_items, items_sha256, contaminated) for every row of ``docs`` (doc_id, text).

    ``items`` has (item_id, text). ``n_hit`` counts the document's words inside any occurrence of an
    item's window, and ``n_items`` the items with one. Null and blank texts have no words and match
    nothing, on either side; an empty benchmark leaves every document clean.
    """
    windows = stored(items.select(F.col("item_id").cast("string").alias("item_id"), F.explode(window_column("text")).alias("_w")).select("item_id", "_w.*"))
    shingles = windows.select("words", "length", F.explode("shingles").alias("_s")).select("words", "length", "_s.*").distinct()
    sizes = [r[0] for r in windows.select(F.least("length", F.lit(SHINGLE_WORDS))).distinct().collect()] or [SHINGLE_WORDS]
    found = passage_column("text", shingle_filter(shingles), sorted(sizes))
    scanned = stored(numbered(docs.select("doc_id", "text")).select(ROW, "doc_id", found).select(ROW, "doc_id", "_found.*"))
    passages = scanned.select(ROW, F.explode("passages").alias("_p")).select(ROW, "_p.*")
    places = passages.select(ROW, "first", F.size("words").alias("n"), "shingles").select(ROW, "first", "n", F.explode("shingles").alias("_s"))
    places = places.select(ROW, "first", "n", F.col("_s.at").alias("place"), F.col("_s.shingle").alias("shingle"))

    rarity = places.groupBy("shingle").agg(F.count(F.lit(1)).alias("times"))
    rarest = shingles.join(rarity, "shingle").groupBy("words", "length").agg(F.min(F.struct("times", "shingle", "at")).alias("_r"))
    prefixes = rarest.select("words", "length", F.col("_r.shingle").alias("shingle"), F.col("_r.at").alias("at"))
    start = F.col("place") - F.col("at")
    inside = (start >= F.col("first")) & (start + F.col("length") <= F.col("first") + F.col("n"))
    likely = places.join(prefixes, (places["shingle"] == prefixes["shingle"]) & inside)
    likely = likely.select(ROW, "first", F.struct(start.alias("start"), (start + F.col("length")).alias("end"), "words").alias("_w"))
    likely = likely.groupBy(ROW, "first").agg(F.collect_list("_w").alias("_likely"))
    # A passage's words come only now and once, however many windows it may hold.
    same = lambda w: F.array_join(F.slice("words", w["start"] - F.col("first") + 1, w["end"] - w["start"]), " ") == w["words"]
    hits = likely.join(passages.select(ROW, "first", "words"), [ROW, "first"]).select(ROW, F.explode(F.filter("_likely", same)).alias("_w"))
    hits = stored(hits.select(ROW, "_w.*").distinct())

    by_place = Window.partitionBy(ROW).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(by_place), F.lit(0))))
    words = hits.select(ROW, "start", "end").distinct().withColumn("_new", fresh).groupBy(ROW).agg(F.sum("_new").alias("n_hit"))
    found_items = hits.select(ROW, "words").distinct().join(windows.select("words", "item_id").distinct(), "words")
    found_items = found_items.groupBy(ROW).agg(F.array_sort(F.collect_set("item_id")).alias("_items"))
    ids = F.coalesce("_items", F.array().cast("array<string>"))
    return (
        scanned.select(ROW, "doc_id", "n_words")
        .join(words.join(found_items, ROW), ROW, "left")
        .select(
            ROW, "doc_id", "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.size(ids).cast("long").alias("n_items"),
            F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no window of any item. Columns stay as they are."""
    docs = on_file(docs)
    dirty = benchmark_hits(docs, items).where("contaminated").select(ROW)
    return numbered(docs).join(dirty, ROW, "left_anti").select(*without(docs, [ROW]))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and which items it holds."""
    return benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")).drop(ROW)
