"""Token files, whitening and collocations against plain versions. All texts and vectors are made up for the tests."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bursa.llm import phrases, token_files, whitening
from bursa.llm.monotone import MonotoneNumbers, encode

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="TOKENIZER_DIR names no tokenizers")
ODD_TEXTS = ["It's 5 o'clock, isn't it?...", "été, «fin», x", "<|endoftext|> end<|endoftext|>.", "A.B,c ##,x y", "\x00 \x1c \t\n", "", None, "\U0001f600!!a", "word " * 3000]


@pytest.mark.parametrize("n,top", [(1, 0), (700, 3), (700, 10**6), (700, 2**63), (5000, 5000)])
def test_monotone_numbers_come_back_one_by_one_and_together(n, top):
    values = np.sort(np.random.default_rng(n).integers(0, top + 1, n, dtype=np.uint64))
    values[n // 2 :] = values[-1]
    coded = MonotoneNumbers(encode(values))
    assert coded.all().tolist() == values.tolist() == [coded[i] for i in range(len(coded))]


def write_texts(spark, folder, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    with open(TOKENIZER, encoding="utf-8") as file:
        return token_files.write_token_files(docs, folder, file.read(), 1)


@needs_tokenizer
def test_token_files_hold_what_the_tokenizer_gives(spark, scratch):
    rng = random.Random(3)
    rows = [(i * 7 - 20, rng.choice(ODD_TEXTS), "clash") for i in range(40)] + [(None, "no id", ""), (None, None, ""), (2, "twice", ""), (2, "twice", "")]
    rng.shuffle(rows)
    files = write_texts(spark, f"{scratch}/tokens", rows)
    got = [tuple(r) for r in token_files.read_token_files(files).orderBy("start").collect()]
    direct = Tokenizer.from_file(TOKENIZER)
    ids = lambda text: np.array([*direct.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
    assert [r[0] for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    assert [r[1] for r in got] == np.cumsum([0, *(r[2] for r in got)])[:-1].tolist()
    expected = collections.Counter((i, len(ids(t)), zlib.crc32(ids(t))) for i, t, _ in rows)
    assert collections.Counter((r[0], r[2], r[3]) for r in got) == expected

    file = token_files.open_file(files.orderBy("part", "piece").first()["path"])
    at = next(i for i in range(len(file)) if file.doc_id(i) == 2)
    assert file.document(at).tolist() == ids("twice").tolist() and file.doc_id(0) is None


@needs_tokenizer
def test_no_documents_give_no_files(spark, scratch):
    files = write_texts(spark, f"{scratch}/tokens", [])
    assert files.count() == 0 and token_files.read_token_files(files).count() == 0


def test_whitening_matches_a_direct_decomposition(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((300, 60)) * np.linspace(3, 0.5, 60)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)] + [(0, x[0].tolist(), ""), (None, x[1].tolist(), "")]
    bad = [(900, None, ""), (901, [None] * 60, ""), (902, [float("nan")] * 60, ""), (903, [float("inf")] * 60, ""), (904, [1.0], ""), (905, [], "")]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, n string")
    got = whitening.whitened_coordinates(table, 16).toPandas()
    steps = np.floor(np.float32(x).astype(float) * 64)
    values, axes = np.linalg.eigh(np.cov(steps.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    expected = (steps - steps.mean(0)) @ axes[:, :16] / np.sqrt(values[:16])
    found = got[got.vec_id > 0].sort_values(["vec_id", "component"]).whitened.to_numpy().reshape(-1, 16)
    assert np.abs(np.abs(found) - np.abs(expected[1:])).max() < 1e-9
    assert len(got) == 302 * 16 and (got.n == 300).all() and got.identity_error.max() < 1e-9
    assert np.allclose(got.explained[:16], values[:16] / values.sum())
    deviation = np.square(300 * steps - steps.sum(0)).sum(1)
    assert (got[got.vec_id == 5].deviation == deviation[5]).all()


@pytest.mark.parametrize("vectors,components", [([], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [2.0, 4.0], [3.0, 6.0]], 1), ([[0.0, 1.0], [5.0, 2.0], [1.0, 1.0]], 2)])
def test_vectors_that_vary_little_have_fewer_components(spark, vectors, components):
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    assert whitening.whitened_coordinates(table).count() == len(vectors) * components


def counted_directly(rows, min_count, most):
    """Every phrase counted in plain loops, as rows of the result."""
    counts, n, out = collections.defaultdict(collections.Counter), collections.Counter(), []
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, count in counts.items():
        often, longer, best = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}, collections.Counter(), []
        for phrase, a in often.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    longer[phrase[i : i + size]] = max(longer[phrase[i : i + size]], a)
        for phrase, a in often.items():
            if longer[phrase] < a:
                cuts = [(1000 * a * n[lang] // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                best.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("group_suffixes,most", [(1 << 20, 2000), (15, 2000), (1 << 20, 7)])
def test_collocations_match_plain_counts(spark, group_suffixes, most):
    """A small limit on groups makes the common passage's prefixes heavy at every length."""
    rng = random.Random(8)
    words = ["The", "of", "grün", "x1", "über", "and", "cloud", "seven "]
    say = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", "\t ", ", ", "\n"]) for _ in range(n))
    rows = [(i, say(rng.choice([0, 1, 2, 80])) + "one two Three four five six ", rng.choice(["en", "en", None, "und", "de"])) for i in range(150)]
    rows += [(1, None, None), (2, "", "en"), (3, say(5000), "en"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("words", F.lit("clash"))
    got = sorted(map(tuple, phrases.collocations(docs, 5, most, group_suffixes).collect()))
    assert got == counted_directly(rows, 5, most)


def test_no_documents_have_no_collocations(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
