"""Collocations: word sequences that occur together far more often than their parts suggest.

All phrases of up to five words are counted in suffix subtrees, after a vertical partitioning of the text. Its
suffixes are grouped by their first words, so that each group fits into a task's memory: a pair of words is
extended by the next word as long as more suffixes begin with it than a group may hold. Each group is sorted on its
own, which lays out its subtree, and a phrase's count is the total of the leaves below it. Words and pairs
that are too rare for any phrase cut suffixes short beforehand.

Everything is counted per language; null counts as ``und``. Null and empty texts have no words. Repeated rows
count each time. Of other columns none matters. An empty table has no phrases. A task holds one text or about
one megabyte of texts at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bursa.llm.corpus import read_table, stored
from bursa.llm.text_arrays import Texts, mixed, slices
from bursa.operators.joins import join_with_small_side

DEPTH = 5
MIN_COUNT = 100
#: Suffixes in a group, about; a task needs some 200 bytes for each.
GROUP_SUFFIXES = 1 << 18
TEXT_BYTES = 1 << 20
MARK_BITS = 26

_PIECE_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_IN_WORD = ~(_PIECE_ENDS | np.isin(np.arange(256), list(b" \t")))
_ORDER = np.uint64(0x9E3779B97F4A7C15)
_CUT = 24
_KEPT = np.uint64((1 << 64) - (1 << _CUT))


class Words:
    """Codes of all words of some texts, and which word continues the phrase of the one before.

    A word's code depends on its language, so words of two languages never meet.
    """

    def __init__(self, texts: pa.Array, langs: pa.Array):
        self.texts = Texts(texts, lower=True, part_of_word=_IN_WORD)
        self.langs = langs.dictionary_encode()
        salts = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in self.langs.dictionary.to_pylist()]
        self.lang_of_word = self.langs.indices.to_numpy()[self.texts.text_of_word]
        found = self.texts.stretches().hashes(self.texts.starts, self.texts.ends)
        self.codes = np.maximum(mixed(found ^ np.array(salts, np.uint64)[self.lang_of_word]), np.uint64(1))
        piece = np.cumsum(_PIECE_ENDS[self.texts.data])[self.texts.starts]
        self.continues = (piece[1:] == piece[:-1]) & (self.texts.text_of_word[1:] == self.texts.text_of_word[:-1])

    def counts(self) -> pa.RecordBatch:
        """``lang, word, count``, and each language's number of words with a null word."""
        codes, first, counts = np.unique(self.codes, return_index=True, return_counts=True)
        data, starts, ends = self.texts.data.tobytes(), self.texts.starts[first].tolist(), self.texts.ends[first].tolist()
        words = pa.array([data[a:b] for a, b in zip(starts, ends)], pa.binary()).cast(pa.string())
        totals = np.bincount(self.lang_of_word, minlength=len(self.langs.dictionary))
        lang = np.concatenate([self.lang_of_word[first], np.arange(len(totals))])
        columns = [self.langs.dictionary.take(pa.array(lang)), pa.concat_arrays([words, pa.nulls(len(totals), pa.string())])]
        return pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate([counts, totals]))], ["lang", "word", "count"])


def extended(prefix: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Codes of phrases that are one word longer.

    They only sort suffixes into groups and tell which may be frequent; phrases are counted by their words. So 40
    bits do, and compress better: phrases that share a code share a group.
    """
    return np.maximum(mixed(prefix * _ORDER + following) & _KEPT, ~_KEPT)


def is_marked(marks: np.ndarray, codes: np.ndarray) -> np.ndarray:
    place = codes >> np.uint64(64 - MARK_BITS)
    return (marks[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0


def marks_of(codes: DataFrame, name: str) -> np.ndarray:
    """A bit for each of 2^26 ranges of codes that holds one of ``codes``: 8 MB, however many there are.

    Codes that share a range with a marked one pass as well; they cost work and change no count.
    """
    place = F.shiftrightunsigned(name, 64 - MARK_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned({name}, {64 - MARK_BITS}) & 63 as int))")
    rows = codes.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marks = np.zeros(1 << (MARK_BITS - 6), np.uint64)
    marks[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return marks


def _shifted(values: np.ndarray, by: int) -> np.ndarray:
    """``values`` of the word ``by`` places later; zero past the end."""
    out = np.zeros_like(values)
    out[: max(len(values) - by, 0)] = values[by:]
    return out


class Suffixes:
    """The beginnings of all suffixes: ``prefixes[d]`` has the code of the first ``d`` words, or 0 beyond the phrase."""

    def __init__(self, words: Words, frequent: np.ndarray, pairs: np.ndarray | None, depth: int):
        self.words = words
        known = is_marked(frequent, words.codes)
        joins = np.zeros(len(known), bool)
        joins[:-1] = words.continues & known[1:] & known[:-1]
        pair = extended(words.codes, _shifted(words.codes, 1))
        if pairs is not None:
            joins &= is_marked(pairs, pair)
        self.prefixes = {1: words.codes, 2: np.where(joins, pair, np.uint64(0))}
        alive = joins
        for d in range(3, depth + 1):
            alive = alive & _shifted(joins, d - 2)
            longer = extended(self.prefixes[d - 1], _shifted(words.codes, d - 1))
            self.prefixes[d] = np.where(alive, longer, np.uint64(0))


def _per_slice(docs: DataFrame, rows_of, schema: str) -> DataFrame:
    """``rows_of(words)``, a record batch, for every slice of the texts."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in slices(batch.column(0), TEXT_BYTES):
                words = Words(texts, batch.column(1).slice(start, len(texts)))
                start += len(texts)
                if len(words.codes):
                    yield rows_of(words)

    return docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")).mapInArrow(scan, schema)


def frequent_words(docs: DataFrame, min_count: int) -> DataFrame:
    """``lang, word, count, code`` of words that occur often enough, and each language's total with a null word."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.filter(batch.column(1).is_valid())
            codes = np.zeros(len(batch), np.uint64)
            codes[batch.column(1).is_valid().to_numpy(zero_copy_only=False)] = Words(known.column(1), known.column(0)).codes
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes.view(np.int64))], [*batch.schema.names, "code"])

    counted = _per_slice(docs, Words.counts, "lang string, word string, count long")
    often = counted.groupBy("lang", "word").agg(F.sum("count").alias("count")).where(F.col("count") >= min_count)
    return stored(often.mapInArrow(coded, "lang string, word string, count long, code long"))


def prefix_counts(docs: DataFrame, depth: int, marks, heavy: dict[int, np.ndarray], min_count: int) -> DataFrame:
    """``prefix, count`` of suffixes by their first ``depth`` words, where the shorter prefixes are all heavy."""

    def count(words: Words) -> pa.RecordBatch:
        prefixes = Suffixes(words, *marks.value, depth).prefixes
        chosen = prefixes[depth] > 0
        for shorter, codes in heavy.items():
            chosen &= np.isin(prefixes[shorter], codes)
        found, counts = np.unique(prefixes[depth][chosen], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["prefix", "count"])

    return _per_slice(docs, count, "prefix long, count long").groupBy("prefix").agg(F.sum("count").alias("count")).where(F.col("count") >= min_count)


def _packed(columns: Sequence[np.ndarray], groups: np.ndarray) -> pa.RecordBatch:
    """Suffixes by group: equal ones once with their number, column after column, which compresses well."""
    order = np.lexsort((*columns[::-1], groups))
    table = np.stack([groups.astype(np.uint64), *columns])[:, order]
    first = np.flatnonzero(np.append(True, (table[:, 1:] != table[:, :-1]).any(0))) if len(order) else order
    rows = np.vstack([table[1:, first], np.diff(np.append(first, len(order))).astype(np.uint64)])
    bounds = np.flatnonzero(np.append(True, np.diff(table[0, first]) > 0)) if len(order) else order
    blobs = [part.tobytes() for part in np.split(rows, bounds[1:], axis=1)] if len(order) else []
    return pa.RecordBatch.from_arrays([pa.array(table[0, first[bounds]].astype(np.int64)), pa.array(blobs, pa.binary())], ["group", "suffixes"])


def grouped_suffixes(docs: DataFrame, marks, heavy: dict[int, np.ndarray], groups: int) -> DataFrame:
    """Every suffix in the group of its shortest prefix that is not heavy; heavy prefixes themselves as short suffixes.

    The columns are the words' codes, then the first and the last length at which a suffix counts, then how many.
    """

    def group(words: Words) -> pa.RecordBatch:
        prefixes = Suffixes(words, *marks.value, DEPTH).prefixes
        codes = [np.where(prefixes[d] > 0, _shifted(words.codes, d - 1), np.uint64(0)) for d in range(1, DEPTH + 1)]
        left, parts = prefixes[2] > 0, []
        for d in range(2, DEPTH + 1):
            is_heavy = left & np.isin(prefixes[d], heavy[d]) if d in heavy else np.zeros(len(left), bool)
            for chosen, last in ((left & ~is_heavy, DEPTH), (is_heavy, d)):
                if chosen.any():
                    kept = [c[chosen] if i < last else np.zeros(chosen.sum(), np.uint64) for i, c in enumerate(codes)]
                    lengths = [np.full(chosen.sum(), n, np.uint64) for n in (d, last)]
                    parts.append([*kept, *lengths, (prefixes[d][chosen] >> np.uint64(_CUT)) % np.uint64(groups)])
            left = is_heavy & (prefixes[d + 1] > 0) if d < DEPTH else left
        *columns, key = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.uint64)] * (DEPTH + 3)
        return _packed(columns, key)

    return _per_slice(docs, group, "group long, suffixes binary")


def subtree_counts(table: pa.Table, min_count: int) -> pa.Table:
    """Phrases of one group of suffixes with their counts: the totals of the leaves below each node."""
    blobs = [np.frombuffer(b.as_buffer(), np.uint64).reshape(DEPTH + 3, -1) for b in table["suffixes"]]
    rows = np.concatenate(blobs, axis=1)
    rows = rows[:, np.lexsort(rows[:DEPTH][::-1])]
    changed, words, counts = np.zeros(rows.shape[1], bool), [], []
    changed[:1] = True
    for depth in range(1, DEPTH + 1):
        changed[1:] |= rows[depth - 1, 1:] != rows[depth - 1, :-1]
        if depth == 1:
            continue
        first = np.flatnonzero(changed)
        counting = (rows[DEPTH] <= depth) & (depth <= rows[DEPTH + 1]) & (rows[depth - 1] > 0)
        totals = np.add.reduceat(np.where(counting, rows[-1], np.uint64(0)), first)
        often = first[totals >= min_count]
        words += rows[:depth, often].T.view(np.int64).tolist()
        counts += totals[totals >= min_count].tolist()
    return pa.table({"codes": pa.array(words, pa.list_(pa.int64())), "count": pa.array(counts, pa.int64())})


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """``lang, words, count`` of every phrase of one to five words that occurs ``min_count`` times or more.

    A language's number of words stands beside it with null ``words``.
    """
    context = docs.sparkSession.sparkContext
    vocabulary = frequent_words(docs, min_count)
    frequent = marks_of(vocabulary.where("word is not null"), "code")
    pairs = stored(prefix_counts(docs, 2, context.broadcast((frequent, None)), {}, min_count))
    marks = context.broadcast((frequent, marks_of(pairs, "prefix")))
    heavy, counted = {}, pairs
    for depth in range(2, DEPTH + 1):
        # At most one prefix for each ``group_suffixes`` words of the corpus.
        found = counted.where(F.col("count") > group_suffixes).select("prefix").toArrow()["prefix"].to_numpy()
        if not len(found):
            break
        heavy[depth] = found.view(np.uint64)
        if depth < DEPTH:
            counted = prefix_counts(docs, depth + 1, marks, heavy, group_suffixes)
    suffixes = pairs.agg(F.sum("count")).first()[0] or 0
    grouped = grouped_suffixes(docs, marks, dict(heavy), 2 * suffixes // group_suffixes + 1)
    counts = grouped.groupBy("group").applyInArrow(lambda table: subtree_counts(table, min_count), "codes array<long>, count long")

    counts = stored(counts)
    spelled = counts.select("codes", "count", F.posexplode("codes").alias("at", "code"))
    spelled = join_with_small_side(spelled, vocabulary.where("word is not null").select("lang", "word", "code"), "code")
    words = F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"])
    phrases = spelled.groupBy("codes", "count").agg(F.first("lang").alias("lang"), words.alias("words"))
    single = vocabulary.select("lang", F.when(F.col("word").isNotNull(), F.array("word")).alias("words"), "count")
    return stored(phrases.select("lang", "words", "count").unionByName(single))


def _within(words: str) -> Column:
    """All shorter phrases of two words or more inside a phrase."""
    return F.expr(f"flatten(transform(sequence(2, size({words}) - 1), n -> transform(sequence(1, size({words}) - n + 1), s -> slice({words}, s, n))))")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, most: int = 2000, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Each language's phrases of two to five words that stand out most, best first.

    A phrase is cut where its parts explain it best: ``l`` and ``r`` count the parts, ``n`` all words, and the score
    is 1000 * a * n / (l * r), rounded down. Phrases that only occur inside a longer one are left out.
    """
    counted = frequent_phrases(docs, min_count, group_suffixes)
    totals = counted.where("words is null").select("lang", F.col("count").alias("n"))
    known = counted.where("words is not null")
    phrases = known.where(F.size("words") > 1).withColumnRenamed("count", "a")

    inside = phrases.where(F.size("words") > 2).select("lang", F.explode(_within("words")).alias("words"), "a")
    inside = inside.groupBy("lang", "words").agg(F.max("a").alias("_longer"))
    kept = phrases.join(inside, ["lang", "words"], "left").where("_longer is null or _longer < a").drop("_longer")

    cuts = kept.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": F.expr("slice(words, 1, cut)"), "right": F.expr("slice(words, cut + 1, size(words))")})
    for part, name in (("left", "l"), ("right", "r")):
        cuts = join_with_small_side(cuts, known.select("lang", F.col("words").alias(part), F.col("count").alias(name)), ["lang", part])
    # Each product stays below 10^38, and the quotient fits into a long.
    exact = "cast(cast(1000 * a as decimal(19, 0)) * cast(n as decimal(19, 0)) as decimal(38, 0)) div cast(cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)) as decimal(38, 0))"
    scored = cuts.join(F.broadcast(totals), "lang").withColumn("score", F.expr(exact))
    best = scored.groupBy("lang", "words", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("cut"))
    best = best.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")

    # Each part of a language keeps its own best first, so that no task sorts a whole language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    first = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= most)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language that stand out most in all documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
