"""Scoring texts with a probabilistic suffix tree learned from the corpus.

The model reads lower-cased words joined by single spaces, byte by byte, with a line break as the end.
Its states are contexts of up to five symbols. A context becomes a state if its next-symbol
distribution diverges from that of the context one symbol shorter by more than its own counts explain, so
a larger corpus gives more states. Distributions are smoothed with those of the longest shorter state, and
every symbol is scored in the longest state that matches.
The product over a word's symbols is smoothed once more, with the frequency of the whole word, which
contexts of a few symbols can't know. A word-frequency score of the same texts comes with it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bursa.llm.corpus import ROW, numbered, read_table, stored
from bursa.llm.text_arrays import Texts, group_totals, mixed, slices

FOLDS = 10
DEPTH = 5
SYMBOL_BITS = 6
#: Nats that a context must save for each next byte seen in it, as a multiple of the logarithm of its count.
#: One half is the Bayesian information criterion, with a free parameter for each of these bytes.
PENALTY = 0.5
#: Taken off every count of a next byte and given to the shorter state's distribution.
DISCOUNT = 0.75
WORD_PRIOR = 0.1
#: Weight of whole-word frequencies beside the spelling by symbols.
WORD_WEIGHT = 0.5
#: Words with at least this share of all tokens, so at most its inverse, are sent to every task.
FREQUENT_SHARE = 2e-6
SPACE, END = 32, 10
WORDS, GRAMS = 0, 1
LOG10_E = math.log10(math.e)


def _symbol_classes() -> np.ndarray:
    """Bytes as context symbols: letters, space, end, comma, full stop, digits, other ASCII, and 32 beyond ASCII."""
    classes = np.full(256, 31, np.int64)
    classes[97:123] = np.arange(26)
    classes[[SPACE, END, 44, 46]] = [26, 27, 28, 29]
    classes[48:58] = 30
    classes[128:] = 32 + (np.arange(128, 256) & 31)
    return classes


CLASSES = _symbol_classes()
#: Stands for all next bytes that were not seen in a context.
UNSEEN = 256


def _suffix_bits(depth: int) -> int:
    return (1 << (SYMBOL_BITS * depth)) - 1


def symbol_stream(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts as the model reads them: contexts, next bytes, where each word begins, and each text's first word.

    A word's stretch ends with the space or end after it. A text without words has one stretch, its end.
    """
    blank = np.flatnonzero(texts.n_words == 0)
    starts = np.insert(texts.starts, texts.first_word[blank], texts.bounds[blank])
    ends = np.insert(texts.ends, texts.first_word[blank], texts.bounds[blank])
    first_stretch = np.concatenate([[0], np.cumsum(np.maximum(texts.n_words, 1))])
    edges = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    source = np.arange(edges[-1]) + np.repeat(starts - edges[:-1], np.diff(edges))
    stream = np.append(texts.data, np.uint8(0))[np.minimum(source, len(texts.data))]
    stream[edges[1:] - 1] = SPACE
    first = edges[first_stretch]
    stream[first[1:] - 1] = END

    symbols = np.concatenate([np.full(DEPTH, CLASSES[END]), CLASSES[stream]])
    contexts = np.zeros(len(stream), np.int64)
    for back in range(DEPTH):
        contexts |= symbols[DEPTH - 1 - back : len(symbols) - 1 - back] << (SYMBOL_BITS * back)
    lengths = np.diff(first)
    for position in range(DEPTH):  # nothing is read from before a text's start
        at = first[:-1][lengths > position] + position
        known = _suffix_bits(position)
        padding = sum(int(CLASSES[END]) << (SYMBOL_BITS * b) for b in range(position, DEPTH))
        contexts[at] = (contexts[at] & known) | padding
    return contexts, stream, edges, first_stretch


def word_keys(texts: Texts) -> np.ndarray:
    return texts.stretches().hashes(texts.starts, texts.ends).view(np.int64)


class Tally:
    """Counts by key, merged whenever they have doubled."""

    def __init__(self, limit: int = 1 << 20):
        self.keys, self.counts, self.limit, self.waiting = np.zeros(0, np.int64), np.zeros(0, np.int64), limit, []

    def add(self, keys: np.ndarray) -> None:
        keys = np.sort(keys)
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        self.waiting.append((keys[first].astype(np.int64), np.diff(np.append(first, len(keys)))))
        if sum(len(k) for k, _ in self.waiting) > self.limit:
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        self.keys, self.counts, self.waiting = keys[first], np.add.reduceat(counts, first) if len(first) else counts, []


def corpus_counts(training: DataFrame) -> DataFrame:
    """(kind, key, times): how often each word, and each context with its next byte, occurs in all training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = [Tally(), Tally()]

        def drained() -> Iterator[pa.RecordBatch]:
            for kind, tally in enumerate(tallies):
                tally.merge()
                kinds = np.full(len(tally.keys), kind, np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (kinds, tally.keys, tally.counts)], ["kind", "key", "times"])
                tallies[kind] = Tally()

        for batch in batches:
            for part in slices(batch.column(0)):
                texts = Texts(part, lower=True)
                contexts, following, _, _ = symbol_stream(texts)
                tallies[WORDS].add(word_keys(texts))
                tallies[GRAMS].add(contexts << 8 | following)
                if max(len(t.keys) for t in tallies) > 1 << 22:
                    yield from drained()
        yield from drained()

    return training.select("text").mapInArrow(count, "kind int, key long, times long").groupBy("kind", "key").agg(F.sum("times").alias("times"))


@dataclass(frozen=True)
class SuffixTree:
    """For each depth the sorted keys (context, next byte) of its states, and their shares.

    A state's share under ``UNSEEN`` is the part of its distribution that it leaves to the shorter state.
    """

    keys: list[np.ndarray]
    shares: list[np.ndarray]

    def log_probabilities(self, contexts: np.ndarray, following: np.ndarray) -> np.ndarray:
        """The log10 probability of each next byte in the longest state that is a suffix of its context.

        Most pairs come up several times in a text, so each is looked up once.
        """
        pairs = contexts << 8 | following
        order = np.argsort(pairs)
        pairs = pairs[order]
        first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])) if len(pairs) else order
        result = np.zeros(len(pairs))
        result[order] = np.repeat(self._looked_up(pairs[first] >> 8, pairs[first] & 255), np.diff(np.append(first, len(pairs))))
        return result

    def _looked_up(self, contexts: np.ndarray, following: np.ndarray) -> np.ndarray:
        found = np.zeros(len(contexts))
        left = np.arange(len(contexts))
        for depth in reversed(range(len(self.keys))):
            keys, shares = self.keys[depth], self.shares[depth]
            if not len(keys) or not len(left):
                continue
            state = (contexts[left] & _suffix_bits(depth)) << 9
            wanted = state | following[left]
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            seen = keys[at] == wanted
            found[left[seen]] += shares[at[seen]]
            left, wanted = left[~seen], state[~seen] | UNSEEN
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            seen = keys[at] == wanted
            found[left[seen]] += shares[at[seen]]
        return found


def learn_tree(grams: DataFrame, penalty: float = PENALTY) -> SuffixTree:
    """Keep all contexts that pass the divergence test. ``grams`` has (key, times) of contexts with their next byte.

    The test weighs a context's gain against its own counts alone, whatever the size of the corpus.
    """
    context, following = F.shiftright("key", 8), F.col("key").bitwiseAND(F.lit(255))
    depths = F.array(*[F.struct(F.lit(d).alias("depth"), context.bitwiseAND(F.lit(_suffix_bits(d))).alias("context")) for d in range(DEPTH + 1)])
    seen = grams.select(F.explode(depths).alias("_d"), following.alias("byte"), "times").select("_d.*", "byte", "times")
    seen = stored(seen.groupBy("depth", "context", "byte").agg(F.sum("times").alias("times")))
    totals = seen.groupBy("depth", "context").agg(F.sum("times").alias("total"))
    shares = stored(seen.join(totals, ["depth", "context"]).withColumn("share", F.col("times") / F.col("total")))
    shorter = shares.select((F.col("depth") + 1).alias("depth"), F.col("context").alias("suffix"), "byte", F.col("share").alias("suffix_share"))
    masks = F.array(*[F.lit(_suffix_bits(d)).cast("long") for d in range(DEPTH)])
    suffix = F.col("context").bitwiseAND(F.element_at(masks, F.col("depth")))
    gains = shares.where("depth > 0").withColumn("suffix", suffix).join(shorter, ["depth", "suffix", "byte"])
    gain = F.sum(F.col("times") * F.log(F.col("share") / F.col("suffix_share")))
    states = gains.groupBy("depth", "context").agg(gain.alias("gain"), (F.count(F.lit(1)) * F.log(F.max("total"))).alias("size"))
    states = states.where(F.col("gain") > penalty * F.col("size")).select("depth", "context")
    kept = shares.join(states, ["depth", "context"], "left_semi").union(shares.where("depth = 0"))
    rows = kept.select("depth", "context", "byte", "times").orderBy("depth", "context", "byte").toArrow()
    depth, context, byte, times = (rows.column(i).to_numpy() for i in range(4))

    root = np.bincount(byte[depth == 0], times[depth == 0], 256) + 0.5
    tree = SuffixTree([np.arange(256)], [np.log10(root / root.sum()).astype(np.float32)])
    for d in range(1, DEPTH + 1):
        here = depth == d
        state, place, kinds = np.unique(context[here], return_inverse=True, return_counts=True)
        total = np.bincount(place, times[here], len(state))
        rest = DISCOUNT * kinds / total
        known = (times[here] - DISCOUNT) / total[place] + rest[place] * 10.0 ** tree.log_probabilities(context[here], byte[here])
        keys = np.concatenate([context[here] << 9 | byte[here], state << 9 | UNSEEN])
        order = np.argsort(keys)
        tree.keys.append(keys[order])
        tree.shares.append(np.log10(np.concatenate([known, rest]))[order].astype(np.float32))
    return tree


def score_texts(docs: DataFrame, training: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """(_row, doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs`` (doc_id, text).

    ``training`` holds the texts to learn from. Tokens are lower-cased words and one end for each text;
    a null or blank text has the end alone. ``base_score`` adds the log10 of each token's smoothed share
    of the training tokens, ``score`` is the model's log10 probability. Without training texts both
    rest on the priors. Frequent words are looked up in the task that reads them, all others by a join.
    """
    counts = stored(corpus_counts(training))
    words = counts.where(F.col("kind") == WORDS).select("key", "times")
    texts = training.count()
    seen, distinct = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count(F.lit(1))).first()
    tokens, vocabulary = seen + texts, distinct + (texts > 0)
    spread = math.log10(tokens + WORD_PRIOR * (vocabulary + 1))
    frequent = words.where(F.col("times") >= max(2, FREQUENT_SHARE * tokens)).orderBy("key").toArrow()
    end_share = math.log10((texts + 1) / (tokens + 2))
    space_share = math.log10((seen + 1) / (tokens + 2))
    spark = docs.sparkSession
    known = spark.sparkContext.broadcast((frequent.column(0).to_numpy(), frequent.column(1).to_numpy()))
    tree = spark.sparkContext.broadcast(learn_tree(counts.where(F.col("kind") == GRAMS), penalty))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, times = known.value
        for batch in batches:
            at = 0
            for part in slices(batch.column(2)):
                here = batch.slice(at, len(part))
                at += len(part)
                texts_here = Texts(part, lower=True)
                contexts, following, edges, first = symbol_stream(texts_here)
                spelled = group_totals(tree.value.log_probabilities(contexts, following), edges)
                word = word_keys(texts_here)
                place = np.minimum(np.searchsorted(keys, word), max(0, len(keys) - 1))
                found = keys[place] == word if len(keys) else np.zeros(len(word), bool)
                logs = np.zeros(len(word))
                logs[found] = np.log10(times[place[found]] + WORD_PRIOR)
                logs[found] -= spread
                last = np.isin(np.arange(len(spelled)) + 1, first)
                has_word = np.repeat(texts_here.n_words > 0, np.diff(first))
                after = np.where(last, end_share, space_share)
                whole = np.full(len(spelled), -np.inf)
                whole[has_word] = np.where(found, logs + after[has_word], -np.inf)
                both = np.logaddexp(whole / LOG10_E + math.log(WORD_WEIGHT), spelled / LOG10_E + math.log(1 - WORD_WEIGHT)) * LOG10_E
                rare = np.flatnonzero(~found)
                both[np.flatnonzero(has_word)[rare]] = 0
                rows, owner = here.column(0).to_numpy(), texts_here.text_of_word[rare]
                n, m = len(part), len(rare)
                per_word = np.stack([spelled[has_word][rare], after[has_word][rare]]).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([rows, rows[owner]])),
                        pa.concat_arrays([here.column(1), pa.nulls(m, here.column(1).type)]),
                        pa.array(np.concatenate([mixed(rows.view(np.uint64)).view(np.int64), word[rare]])),
                        pa.concat_arrays([pa.nulls(n, pa.float32()), pa.array(per_word[0])]),
                        pa.concat_arrays([pa.nulls(n, pa.float32()), pa.array(per_word[1])]),
                        pa.concat_arrays([pa.array(texts_here.n_words + 1), pa.nulls(m, pa.int64())]),
                        pa.concat_arrays([pa.array(group_totals(found, texts_here.first_word) + (texts > 0)), pa.nulls(m, pa.int64())]),
                        pa.concat_arrays([pa.array(group_totals(logs, texts_here.first_word) + math.log10(texts + WORD_PRIOR) - spread), pa.nulls(m, pa.float64())]),
                        pa.concat_arrays([pa.array(group_totals(both, first)), pa.nulls(m, pa.float64())]),
                    ],
                    [ROW, "doc_id", "key", "spelled", "after", "n_tokens", "known", "base", "score"],
                )

    kinds = f"{ROW} long, doc_id {id_type}, key long, spelled float, after float, n_tokens long, known long, base double, score double"
    parts = numbered(docs.select("doc_id", "text")).select(ROW, "doc_id", "text").mapInArrow(score, kinds)
    rare = F.col("spelled").isNotNull()
    word_log = F.log10(F.coalesce("times", F.lit(0)) + WORD_PRIOR) - spread
    whole, spelling = word_log + F.col("after") + math.log10(WORD_WEIGHT), F.col("spelled") + math.log10(1 - WORD_WEIGHT)
    both = F.greatest(whole, spelling) + F.log10(1 + F.pow(F.lit(10.0), -F.abs(whole - spelling)))
    return (
        parts.join(words, "key", "left")
        .groupBy(ROW)
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_tokens").alias("n_tokens"),
            F.sum(F.when(rare, F.col("times").isNotNull().cast("long")).otherwise(F.col("known"))).alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            F.sum(F.when(rare, word_log).otherwise(F.col("base"))).alias("base_score"),
            F.sum(F.when(rare, both).otherwise(F.col("score"))).alias("score"),
        )
    )


def held_out() -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(FOLDS)) == 0


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model that has learned from nine tenths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scores = score_texts(docs, docs.where(~held_out()))
    return scores.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
