"""Corpus operators against brute-force versions. All texts here, credentials included, are made up for the tests."""

import hashlib
import itertools
import random
import re
import time

import numpy as np
import pytest

from bursa.llm import decontamination, html_extraction, line_templates, mixing, quality, repeated_passages
from bursa.llm import secrets, sharding, simhash_dedup, suffix_tree_lm
from bursa.llm.corpus import numbered, on_file
from bursa.llm.graph import component_roots

WORDS = ["the", "of", "grün", "Tree", "stone,", "river", "x1", "light.", "über", "and", "cloud", "seven"]
DOCS = "doc_id long, text string, source string, size long, slot string"
WHITE = r"[^\x20\x09-\x0D]+"


def made_texts() -> list:
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    passage, long = say(60), say(300)
    texts = [say(n) for n in (1, 3, 4, 25, 40, 90, 120)]
    texts += [long, long, long + " end", say(30) + "\n" + passage + "\n" + say(30), say(20) + " " + passage, say(9000)]
    texts += [None, "", " \t\n ", "a", "line one here\nline one here\n" + say(30), "go " * 50, "\U0001f600 token = abcdef123 " + "ab" * 15]
    return texts + [texts[3]] * 20


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", 1, "clash") for i, t in enumerate(made_texts())]
    rows += [rows[5], (3, "another text under a used number", "s1", 1, "clash")]
    return spark.createDataFrame(rows, DOCS).repartition(3, "doc_id").sortWithinPartitions("doc_id")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


def rows_of(df) -> list:
    return sorted(map(tuple, df.drop("_row").collect()), key=repr)


def test_shards_are_even_gapless_and_keep_equal_texts_together(docs, empty):
    got = sharding.assign_shards(docs, 4).toPandas()
    counts = got.shard.value_counts()
    assert len(got) == docs.count() and counts.max() - counts.min() <= 1
    assert all(sorted(part.slot) == list(range(len(part))) for _, part in got.groupby("shard"))
    split = got.groupby(["text_crc32", "size"]).shard.nunique()
    assert (split > 1).sum() <= 1  # only the group that is larger than a shard
    assert sharding.assign_shards(empty).count() == 0
    assert sharding.sharded_documents(docs, 4).columns == ["doc_id", "text", "source", "size", "shard", "slot"]


def test_copies_stay_together_beside_a_group_larger_than_a_shard(spark):
    texts = ["everywhere"] * 200 + [f"pair {i // 2}" for i in range(240)] + [f"single {i}" for i in range(160)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sharding.sharded_documents(table, 8).toPandas()
    assert (got.shard.value_counts() == 75).all()
    assert (got[got.text.str.startswith("pair")].groupby("text").shard.nunique() == 1).all()
    assert got[got.text == "everywhere"].shard.nunique() < 8


def test_text_that_is_one_long_item(spark):
    rng = random.Random(3)
    text = " ".join(str(rng.randrange(10**6)) for _ in range(100_000))
    words = len(re.findall("[0-9]+", text))
    got = decontamination.benchmark_hits(spark.createDataFrame([(1, text)], "doc_id int, text string"), spark.createDataFrame([("a", text)], "item_id string, text string"))
    assert [(r["n_words"], r["n_hit"], r["n_items"]) for r in got.collect()] == [(words, words, 1)]


def test_row_numbers_do_not_depend_on_how_files_are_cut(spark, tmp_path):
    texts = [f"line {i}\ntoken = value{i:06}" if i % 3 else None for i in range(300)]
    table = spark.createDataFrame([(i // 2, t, f"s{i % 5}", i) for i, t in enumerate(texts)], "doc_id long, text string, source string, _metadata int")
    table.repartition(7).write.parquet(str(tmp_path / "docs"))
    files = spark.read.parquet(str(tmp_path / "docs"))
    whole = {r["_metadata"]: r["_row"] for r in numbered(files).collect()}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    found = secrets.scan_secrets(files)
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
        part = {r["_metadata"]: r["_row"] for r in numbered(files.where("_metadata > 100")).collect()}
        got = found.join(numbered(files.select("text")), "_row").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(set(whole.values())) == 300 and part == {k: v for k, v in whole.items() if k > 100}
    assert len(got) == 300 and all(r["n_assign"] == (r["text"] is not None) for r in got)
    shuffled = on_file(table.fillna("none").repartition(5))
    assert rows_of(numbered(shuffled).select("_row", "text").join(numbered(shuffled.select("text")), ["_row", "text"])) == rows_of(shuffled.select("text"))


def test_groups_settle_in_rounds(spark):
    links = [("large", i % 3) for i in range(4000)] + [(f"pair {i // 2}", i % 3) for i in range(5000)]
    linked = spark.createDataFrame([(i, i, *r) for i, r in enumerate(links)], "_row long, doc_id long, link string, shard int")
    got = sharding.propagate(linked, [3000] * 3, few=0).join(linked.drop("shard", "doc_id"), "_row").toPandas()
    assert len(got) == len(links) and (got.shard.value_counts() == 3000).all()
    assert (got[got.link != "large"].groupby("link").shard.nunique() == 1).all()


def test_blocks_go_to_the_highest_quotients(spark):
    targets = [(1, 53.0), (2, 24.0), (3, 23.0), (4, 0.0), (5, 7.5)]
    got = {r["n"]: r["blocks"] for r in mixing.apportion(spark.createDataFrame(targets, "n int, target double"), 7, 5).collect()}
    held = {n: 0 for n, _ in targets}
    for block in range(35):
        held[max(targets, key=lambda t: (t[1] / (2 * held[t[0]] + 1), -t[0]))[0]] += 1
        if block % 7 == 6:
            assert {n: got[n][block // 7] if n in got else 0 for n in held} == held


def test_mix_meets_targets_and_repeats_exactly(docs, empty):
    got = mixing.mix_sources(docs, block_words=4).toPandas()
    assert (got.taken <= 3 * got["size"]).all() and (got.shard_words.map(sum) == got.taken).all()
    per_source = got.groupby("target").taken.sum()
    assert all(abs(taken - target) <= 40 for target, taken in per_source.items())
    texts = [r["text"] for r in mixing.mixed_documents(docs, block_words=4).collect()]
    assert sum(len(re.findall(WHITE, t)) for t in texts) == got.taken.sum()
    assert rows_of(mixing.mix_sources(docs, block_words=4)) == rows_of(mixing.mix_sources(docs, block_words=4))
    assert mixing.mix_sources(empty).count() == 0 and mixing.mixed_documents(empty).count() == 0


def test_quality_counts(docs, empty):
    def counted(text):
        text = text or ""
        words, seen, lines, inside = re.findall(WHITE, text), set(), 0, set()
        for line in text.split("\n"):
            lines += bool(re.search(WHITE, line)) and line in seen
            seen.add(line)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        for i, window in enumerate(windows):
            if len(windows) < 500 and windows.count(window) > 1:
                inside.update(range(i, i + 8))
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(inside)

    got = quality.judge_quality(docs, None).select("text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "kept").collect()
    for text, *counts, kept in got:
        if len(text or "") < 5000:
            assert tuple(counts) == counted(text)
            assert kept == (counts[0] >= 20 and 100 * counts[4] <= 30 * counts[0])
    assert quality.keep_good(docs, None).columns == docs.columns
    assert quality.judge_quality(empty, None).count() == 0


def test_quality_classifier_on_held_out_rows(spark):
    rng = random.Random(1)
    good = [" ".join(rng.choice(WORDS) for _ in range(40)) for _ in range(150)]
    bad = [" ".join(rng.choice(WORDS).upper() + "!!" for _ in range(40)) for _ in range(150)]
    rows = [(i, t, int(i < 150)) for i, t in enumerate(good + bad)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train_quality_model(table.drop("quality"), table.where("doc_id % 3 > 0").select("doc_id", "quality"))
    judged = quality.judge_quality(table.where("doc_id % 3 = 0"), model)
    assert judged.where("kept != (quality = 1)").count() <= 2
    assert quality.train_quality_model(table, table.where("quality = 1").select("doc_id", "quality")) is None


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(3)
    for _ in range(200):
        n = rng.randint(1, 7)
        scores = [rng.randint(-4, 4) + 0.5 for _ in range(n)]
        edges = [(a, b, rng.choice([0.5, 1, 2])) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]
        given_up = lambda labels: sum(max(0, -s if kept else s) for s, kept in zip(scores, labels))
        cost = lambda labels: given_up(labels) + sum(w for a, b, w in edges if labels[a] != labels[b])
        assert cost(html_extraction.minimum_cut(scores, edges)) == pytest.approx(min(map(cost, itertools.product([0, 1], repeat=n))))


def test_main_text(spark):
    page = (
        "<title>T</title><script>var a='</p>'</script><nav><a href=/>Home</a></nav><div class='cookie-notice'><p>We use cookies to please you, and many more.</div>"
        "<article><h1>A  title</h1><p>One &amp; <b>two</b>\nthree.<p>Short.<div class=ad>Buy this now, it is very good.</div>"
        "<section id=comments><p>I liked this very much, thank you all.</section></article><footer>&copy; us</footer>"
    )
    pages = spark.createDataFrame([(1, page, "old"), (2, None, ""), (3, "", ""), (4, "<<a <p", "")], "page_id int, html string, text string")
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in html_extraction.extract_pages(pages).collect()}
    assert got[1] == ("A title\nOne & two three.\nShort.", 31) and got[2] == got[3] == ("", 0)


@pytest.mark.parametrize(
    "page",
    [
        "<body class='single right-sidebar'><article>{}</article>",
        "<body class=header-fixed><div class='wrap social'><article class='post comments-open'>{}</article></div>",
        "<div class='search-page'><main id=share>{}</main></div>",
        "<div class='page left-sidebar'>{}</div>",
        "<div class=post>{}</div><div id=comments><article class=comment-body><p>I liked this very much, thank you all.</article></div>",
    ],
)
def test_layout_classes_around_an_article_do_not_hide_it(page):
    text = "<h1>A long title of some words</h1><p>The river runs along the old stone wall, and then into the sea."
    beside = "<div class='cookie-notice'><p>We use cookies to please you, and many more.</div>"
    want = "A long title of some words\nThe river runs along the old stone wall, and then into the sea."
    assert html_extraction.main_text(page.format(text) + beside) == want


@pytest.mark.parametrize(
    "page, want",
    [
        ("<body><p>Short.</p><p>Yes</p>", "Short.\nYes"),
        ("plain words alone", "plain words alone"),
        ("<p class=a'>The river's edge is wide.</p>", "The river's edge is wide."),
        ("<article><p>See these:<ul><li><a href=a>One</a><li><a href=b>Two</a><li><a href=c>Three</a></ul></article>", "See these:\nOne\nTwo\nThree"),
        ("<ul><li><a href=/>Home</a><li><a href=/about>About</a></ul><p>The text is here.</p>", "The text is here."),
    ],
)
def test_short_blocks_and_lists_of_links_stay(page, want):
    assert html_extraction.main_text(page) == want


@pytest.mark.parametrize("opened", ["<a ", "<a b=\"", "<script ", "</script ", "<!--", "<a x='\"", "<"])
def test_unclosed_markup_is_read_once(opened):
    before = time.process_time()
    html_extraction.main_text("<p>Text.</p>" + opened * (1_000_000 // len(opened)))
    assert time.process_time() - before < 5


def test_articles_of_made_up_pages_block_by_block():
    rng = random.Random(5)
    words = lambda n: " ".join(rng.choice(["river", "stone", "sea", "old", "wall"]) for _ in range(n))
    around = ["<nav><a href=/>{}</a></nav>", "<aside><p>{}.</p></aside>", "<div class=ad>{}.</div>", "<form><p>{}</p></form>", "<footer>{}</footer>"]
    for _ in range(200):
        blocks = [words(rng.randint(1, 30)) + rng.choice(["", "."]) for _ in range(rng.randint(1, 8))]
        kinds = [rng.choice(["<p>{}</p>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>"]) for _ in blocks]
        beside = [rng.choice(around).format(words(rng.randint(1, 30))) for _ in range(4)]
        article = "".join(kind.format(block) for kind, block in zip(kinds, blocks))
        page = "".join(beside[:2]) + f"<article>{article}</article>" + "".join(beside[2:])
        assert html_extraction.main_text(page) == "\n".join(blocks)


def test_near_duplicates_equal_all_pairs(docs, empty):
    got = simhash_dedup.near_duplicate_groups(docs).toPandas()
    prints = [int(p, 16) for p in got.fingerprint]
    group = list(range(len(prints)))
    for a, b in itertools.combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
            group = [group[a] if g == group[b] else g for g in group]
    assert (got.component_id == got.groupby(np.array(group)).doc_id.transform("min")).all()
    assert simhash_dedup.keep_one_per_group(docs).count() == len(set(group))
    assert simhash_dedup.near_duplicate_groups(empty).count() == 0


def test_groups_with_missing_or_reused_ids_keep_a_row_each(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(WORDS) for _ in range(50)) for _ in range(9)]
    rows = [(None if i < 5 else 7, t) for i, t in enumerate(texts)] + [(None, texts[8]), (9, texts[0])]
    kept = simhash_dedup.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"] for r in kept) == sorted(texts)
    assert {r["text"]: r["doc_id"] for r in kept}[texts[0]] == 9


def test_close_prints_connect_dense_and_sparse_families(spark):
    rng = random.Random(9)
    centre = rng.getrandbits(64)
    near = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for _ in range(300)}
    prints = sorted(near | {rng.getrandbits(64) for _ in range(2000)})
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    roots = component_roots(simhash_dedup.close_prints(spark.createDataFrame(signed, "print long"))).toPandas()
    linked = {p for a, b in itertools.combinations(prints, 2) if (a ^ b).bit_count() <= 4 for p in (a, b)}
    assert len(roots) + roots.root.nunique() == len(linked) and roots.groupby("root").size().max() == len(near) - 1


def test_benchmark_hits(spark, docs, empty):
    texts = made_texts()
    items = [(1, " ".join(texts[11].split()[25:50])), (2, "Tree river"), (10, texts[12][500:900]), (3, None), (4, "!!"), (5, texts[11])]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(lower))
    windows = {}
    for number, text in items:
        words = split(text)
        for at in range(max(0, len(words) - 9) or bool(words)):
            windows.setdefault(tuple(words[at : at + 10]), set()).add(str(number))
    want = []
    for doc_id, text in docs.select("doc_id", "text").collect():
        words, inside, found = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if own := windows.get(tuple(words[at : at + size])):
                    inside.update(range(at, at + size))
                    found |= own
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        want.append((doc_id, len(words), len(inside), len(found), digest, bool(inside)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert rows_of(decontamination.benchmark_hits(docs, benchmark)) == sorted(want, key=repr)
    assert decontamination.benchmark_hits(docs, benchmark.where("item_id < 0")).where("contaminated").count() == 0
    assert decontamination.benchmark_hits(empty, benchmark).count() == 0


def test_secret_spans(spark, empty):
    live, example = "aB3dE5gH7jK9mN1pQ2rS", "zY8xW6vU4tS2rQ1pO3nM"
    texts = [f"\U0001f600 Api_Key: '{'k' * 8}' and token: token = abcdefgh", f"AKIA{'Z' * 16} {'0f' * 12} AKIA12", f"see {live} here", None, ""]
    texts += [f"copy {example} this"] * 3
    rows = [(i, t, f"owner{i}") for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in secrets.scan_secrets(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert got[0]["spans"] == "assign:2:20"  # the second match's value is too short, and it uses up the word after it
    assert got[1]["spans"] == "access:0:20,hex:21:45" and (got[1]["n_access"], got[1]["n_hex"]) == (1, 1)
    assert got[2]["spans"] == "random:4:24" and got[2]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert all(got[i]["spans"] == "" for i in (3, 4, 5, 6, 7))
    assert secrets.scan_secrets(empty).count() == 0


def test_recurring_templates_are_dropped(spark, empty):
    rng = random.Random(2)
    prose = lambda: " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(9))
    texts = [f"{prose()}\nPage {i} of 90 was printed by reader {rng.choice(WORDS)}\n{prose()}" for i in range(40)] + [None, ""]
    got = line_templates.drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").toPandas()
    assert (got.n_dropped[:40] == 1).all() and got.text[0] == "\n".join(texts[0].split("\n")[::2])
    assert got.text[40] is None and got.text[41] == "" and list(got.n_lines[39:]) == [3, 0, 1]
    assert line_templates.drop_recurring_lines(empty).count() == 0


def test_templates_are_found_among_other_lines_of_their_leaf(spark):
    rng = random.Random(8)
    made = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    lines = [f"If you have questions about {made()} contact the support team" for _ in range(60)]
    prose = [" ".join(["If you have", *(made() for _ in range(7))]) for _ in range(600)]
    table = spark.createDataFrame(list(enumerate(lines + prose)), "doc_id int, text string")
    got = line_templates.drop_recurring_lines(table).toPandas().set_index("doc_id").n_dropped
    assert (got[got.index < 60] == 1).all() and (got[got.index >= 60] == 0).all()


def test_short_recurring_lines_are_dropped(spark):
    texts = [f"All rights reserved.\n\n{i}\nword{chr(97 + i)}\nPage {i}" for i in range(12)]
    got = line_templates.drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert {r["text"] for r in got.collect()} == {f"\n{i}\nword{chr(97 + i)}" for i in range(12)}


def test_tree_scores(docs, empty):
    got = suffix_tree_lm.score_texts(docs, docs).toPandas()
    split = lambda t: [*re.findall(WHITE, (t or "").lower()), None]
    tokens = [w for r in docs.collect() for w in split(r["text"])]
    want = {}
    for doc_id, text in docs.select("doc_id", "text").collect():
        share = lambda w: (tokens.count(w) + 0.1) / (len(tokens) + 0.1 * (len(set(tokens)) + 1))
        shares = {w: np.log10(share(w)) for w in set(split(text))}
        want.setdefault(doc_id, []).append(sum(shares[w] for w in split(text)))
    assert sorted(got.base_score) == pytest.approx(sorted(sum(want.values(), [])))
    assert (got.score < 0).all() and got.score.sum() > got.base_score.sum() and (got.n_known == got.n_tokens).all()
    assert suffix_tree_lm.score_texts(empty, docs).count() == 0
    assert suffix_tree_lm.score_texts(docs, empty).count() == docs.count()


def _states(tree):
    return [(d, k >> 9) for d, keys in enumerate(tree.keys) for k in (keys[keys & 511 == suffix_tree_lm.UNSEEN] if d else [0])]


def test_tree_distributions_add_up(docs):
    tree = suffix_tree_lm.learn_tree(suffix_tree_lm.corpus_counts(docs).where("kind = 1"))
    contexts = np.array([c for _, c in _states(tree)], np.int64)
    logs = tree.log_probabilities(np.repeat(contexts, 256), np.tile(np.arange(256), len(contexts))).reshape(-1, 256)
    assert len(contexts) > 10 and np.allclose((10.0**logs).sum(axis=1), 1, atol=1e-4)


def test_tree_keeps_rare_contexts_of_a_large_corpus(spark):
    # Made up: x is followed by y or z evenly, but always by z after q, in 100 of 200 million places.
    x, q, y, z = (ord(c) - 97 for c in "xqyz")
    rows = [(x << 8 | 97 + y, 10**8), (x << 8 | 97 + z, 10**8), ((q << 6 | x) << 8 | 97 + z, 100)]
    tree = suffix_tree_lm.learn_tree(spark.createDataFrame(rows, "key long, times long"))
    assert (2, q << 6 | x) in _states(tree)
    assert tree.log_probabilities(np.array([q << 6 | x]), np.array([97 + z]))[0] > np.log10(0.95)


def test_repeated_passages(docs, empty):
    seen, want = set(), []
    for doc_id, text in sorted(docs.select("doc_id", "text").collect(), key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            gone[at : at + 100] |= data[at : at + 100] in seen
            seen.add(data[at : at + 100])
        runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        want.append((doc_id, len(data), np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), runs))
    got = [(a, b, bytes(c), d, e) for a, b, c, d, e in repeated_passages.remove_repeats(docs).drop("_row").collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_repeated_passages_send_little_text(spark):
    rng = random.Random(8)
    say = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = say(400)
    texts = [say(900) for _ in range(40)] + [say(300) + passage + say(300) for _ in range(3)]
    rows = numbered(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    repeated = repeated_passages.marker_counts(rows).where("times > 1")
    bits = repeated_passages.value_filter(repeated, "marker")
    assert 8 * repeated.count() <= 64 * len(bits) <= max(64, 16 * repeated.count())
    sizes = [len(r.slice) for r in repeated_passages.marked_slices(rows, bits).collect()]
    assert sizes and max(sizes) <= 2 * (repeated_passages.WINDOW - repeated_passages.GRAM)
    listed = rows.where("doc_id >= 41").select("_row")
    cut, whole = (sorted(r.doc_id for r in part.collect()) for part in repeated_passages.parted(rows, listed))
    assert sorted(cut + whole) == list(range(43)) and {41, 42} <= set(cut) and len(whole) > 20
