"""Quality rules: repetition and length limits, then a hashed n-gram classifier trained on labelled rows.

The classifier is a logistic regression on hashed words, neighbouring word pairs and byte trigrams.
A text's features are shares, so its score is the mean weight of its n-grams and needs no feature
vector. A second regression on rows that the first has not seen turns scores into probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bursa.llm.corpus import read_table, without
from bursa.llm.text_arrays import Stretches, Texts, group_totals, slices
from bursa.session import new_job_folder

BUCKET_BITS = 16
KINDS = 3
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_PROBABILITY = 0.5
#: The classifier is fitted on a sample of about this many labelled rows, chosen by a hash of doc_id.
MAX_TRAINING_ROWS = 8_000
RESULT = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, probability double"


@dataclass(frozen=True)
class QualityModel:
    """Weight of each hashed n-gram, the score's intercept, and the line from score to log-odds."""

    weights: np.ndarray
    intercept: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.offset + self.slope * (scores + self.intercept), -500, 500)))


def hashed_ngrams(texts: Texts, word_hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For words, word pairs and byte trigrams: the bucket of each n-gram, and where each text's begin.

    A pair is hashed by the difference of its words, so all immediate repetitions share a bucket.
    """
    shift = np.uint64(64 - BUCKET_BITS)
    odd = np.uint64(0x9E3779B97F4A7C15)
    words = (word_hashes * odd) >> shift
    pairs = ((word_hashes[1:] - word_hashes[:-1]) * odd) >> shift
    one_text = texts.text_of_word[1:] == texts.text_of_word[:-1]
    data = texts.data.astype(np.uint32)
    trigrams = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    trigrams = (trigrams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
    inside = np.ones(max(0, len(data) - 2), bool)
    for before_end in (1, 2):
        cut = texts.bounds[1:-1] - before_end
        inside[cut[(cut >= 0) & (cut < len(inside))]] = False
    running = lambda kept, bounds: np.concatenate([[0], np.cumsum(kept)])[np.minimum(bounds, len(kept))]
    return [
        (words.astype(np.int64), texts.first_word),
        (pairs[one_text].astype(np.int64), running(one_text, texts.first_word)),
        (trigrams[inside].astype(np.int64), running(inside, texts.bounds)),
    ]


def ngram_scores(ngrams: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray) -> np.ndarray:
    """Per text, the sum over kinds of the mean weight of its n-grams."""
    return sum(group_totals(weights[buckets], first) / np.maximum(np.diff(first), 1) for buckets, first in ngrams)


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of keys that equal an earlier one, and of all keys that occur twice or more."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later = order[1:][same]
    return later, np.union1d(later, order[:-1][same])


def repetition(texts: Texts, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines equal to an earlier line, and words in windows that occur twice or more."""
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.sort(np.concatenate([texts.bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, texts.bounds[1:]]))
    word = np.searchsorted(texts.starts, starts)
    filled = np.flatnonzero(word < np.searchsorted(texts.starts, ends))
    salt = np.uint64(0xA24BAED4963EE407)
    owner = texts.text_of_word[word[filled]]
    later, _ = repeated(texts.stretches().hashes(starts[filled], ends[filled]) + owner.astype(np.uint64) * salt)
    lines = np.bincount(owner[later], minlength=texts.n)

    at = np.arange(max(0, len(word_hashes) - WINDOW_WORDS + 1))
    at = at[texts.text_of_word[at] == texts.text_of_word[at + WINDOW_WORDS - 1]]
    keys = Stretches(word_hashes).hashes(at, at + WINDOW_WORDS) + texts.text_of_word[at].astype(np.uint64) * salt
    _, twice = repeated(keys)
    change = np.zeros(len(word_hashes) + 1, np.int64)
    change[at[twice]] += 1
    change[at[twice] + WINDOW_WORDS] -= 1
    return lines, group_totals(np.cumsum(change[:-1]) > 0, texts.first_word)


def quality_column(text: str, model: QualityModel) -> Column:
    """Rule counts and the classifier's probability of good quality, as one struct column."""

    def measured(batch: pa.Array) -> list[pa.Array]:
        texts = Texts(batch)
        word_hashes = texts.stretches().hashes(texts.starts, texts.ends)
        lines, words = repetition(texts, word_hashes)
        characters = texts.inside & ((texts.data & 0xC0) != 0x80)
        scores = ngram_scores(hashed_ngrams(texts, word_hashes), model.weights)
        counts = [texts.n_words, texts.totals(characters), texts.totals(SYMBOLS[texts.data]), lines, words]
        return [*(pa.array(c.astype(np.int64)) for c in counts), pa.array(model.probability(scores))]

    def measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = [part.split()[0] for part in RESULT.split(", ")]
        empty = pa.array([], pa.string())
        for batch in batches:
            parts = [pa.StructArray.from_arrays(measured(s), names) for s in slices(batch)]
            yield pa.concat_arrays(parts) if parts else pa.StructArray.from_arrays(measured(empty), names)

    return F.arrow_udf(measures, RESULT)(F.col(text)).alias("_quality")


#: A stored vector; type 0 is a sparse one.
VECTOR_PARTS = pa.struct([("type", pa.int8()), ("size", pa.int32()), ("indices", pa.list_(pa.int32())), ("values", pa.list_(pa.float64()))])


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (text, label, fold), each text's n-gram shares as a sparse vector's parts; a few texts at a time."""
    for batch in batches:
        done = 0
        for some in slices(batch.column("text")):
            texts = Texts(some)
            ngrams = hashed_ngrams(texts, texts.stretches().hashes(texts.starts, texts.ends))
            rows = []
            for i in range(texts.n):
                buckets = [b[first[i] : first[i + 1]] for b, first in ngrams]
                shares = np.concatenate([np.full(len(b), 1 / max(1, len(b))) for b in buckets])
                used, where = np.unique(np.concatenate(buckets), return_inverse=True)
                rows.append({"type": 0, "size": 1 << BUCKET_BITS, "indices": used, "values": np.bincount(where, shares, len(used))})
            rest = batch.slice(done, texts.n)
            yield pa.RecordBatch.from_arrays([pa.array(rows, VECTOR_PARTS), rest.column("label"), rest.column("fold")], ["features", "label", "fold"])
            done += texts.n


def _training_rows(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """(features, label, fold) of a bounded sample of labelled documents.

    They are written with the parts of a vector and read back as vectors, which takes no second Python step.
    """
    labels = labels.where("quality is not null and doc_id is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    share = min(1.0, most / max(1, labels.count()))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20))
    sample = labels.where(draw < math.ceil(share * (1 << 20))).dropDuplicates(["doc_id"])

    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(5)).alias("fold")
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label", fold)
    folder = new_job_folder(docs.sparkSession, "training")
    kinds = [T.StructField("label", T.DoubleType()), T.StructField("fold", T.LongType())]
    texts.mapInArrow(_vectors, T.StructType([T.StructField("features", VectorUDT.sqlType()), *kinds])).write.parquet(folder)
    return docs.sparkSession.read.schema(T.StructType([T.StructField("features", VectorUDT()), *kinds])).parquet(folder)


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel | None:
    """Fit on four fifths of the sampled labelled rows and calibrate on the last; None unless both have both labels.

    ``labels`` has (doc_id, quality): 1 for good, 0 for bad. Rows without a label are left out.
    """
    rows = _training_rows(docs, labels, max_rows)
    fit, rest = rows.where("fold > 0"), rows.where("fold = 0")
    if any(part.select("label").distinct().count() < 2 for part in (fit, rest)):
        return None
    first = LogisticRegression(regParam=0.01, maxIter=40).fit(fit)
    weights, intercept = first.coefficients.toArray(), float(first.intercept)
    margin = VectorSlicer(inputCol="rawPrediction", outputCol="margin", indices=[1])
    second = LogisticRegression(featuresCol="margin", regParam=0.001, maxIter=40)
    second = second.fit(margin.transform(first.transform(rest)).select("margin", "label"))
    return QualityModel(weights, intercept, float(second.coefficients[0]), float(second.intercept))


def _judged(docs: DataFrame, model: QualityModel | None, text: str) -> DataFrame:
    """``docs`` with the struct ``_quality`` and the booleans ``_failed`` and ``_kept``."""
    measured = docs.withColumn("_quality", quality_column(text, model or QualityModel(np.zeros(1 << BUCKET_BITS))))
    few = F.col("_quality.n_words") < MIN_WORDS
    repeats = 100 * F.col("_quality.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("_quality.n_words")
    good = F.col("_quality.probability") >= (MIN_PROBABILITY if model else 0.0)
    return measured.withColumn("_failed", few | repeats).withColumn("_kept", ~F.col("_failed") & good)


def judge_quality(docs: DataFrame, model: QualityModel | None, text: str = "text") -> DataFrame:
    """``docs`` with the rule counts, ``probability``, ``base_failed`` and ``kept``.

    A text fails the base rules if it has fewer than 20 words, or if over 30 % of its words lie in
    repeated eight-word windows. What passes is kept if the classifier gives it even odds or better;
    without a model the base rules decide alone. A null text has no words and fails. Result columns
    replace input columns of the same name. Memory grows with the longest text, not with the table.
    """
    names = [part.split()[0] for part in RESULT.split(", ")]
    kept = without(docs, [*names, "base_failed", "kept"])
    return _judged(docs, model, text).select(*kept, "_quality.*", F.col("_failed").alias("base_failed"), F.col("_kept").alias("kept"))


def keep_good(docs: DataFrame, model: QualityModel | None, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps. Columns stay as they are."""
    return _judged(docs, model, text).where("_kept").select(*without(docs, []))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and the verdict for every document, with a classifier trained on the labels table."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_quality_model(docs, read_table(spark, tables_dir, "labels"))
    return judge_quality(docs, model).drop("text")
