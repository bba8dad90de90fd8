"""Corpus operators against brute force on small tables; every text here is made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from noticekit.llm import bpe, chat, components, jaccard, leakage, licenses, main_text, nearest, passages, sharding, toxicity

WORD = r"[^\x20\x09-\x0D]+"
FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)] + ["Été", "the", "x-y"]
    new = lambda n: [pick.choice(vocabulary) for _ in range(n)]
    passage, base = new(70), new(120)
    rows = [" ".join(new(pick.randint(1, 150))) for _ in range(30)]
    for _ in range(25):  # near copies of one text
        copy = list(base)
        for _ in range(pick.randint(0, 5)):
            copy[pick.randrange(len(copy))] = "changed"
        rows.append("  ".join(copy))
    rows += [" ".join(new(20) + passage + new(15)) for _ in range(6)]
    short = new(12)
    rows += [" ".join(short), " ".join([*short, "more"]), " ".join(short[1:]), " ".join(short).upper()]
    rows += ["", None, "one", "one", "two words", " \t\n ", rows[3], rows[3], "日本語 " * 60, "a" * 1_500_000 + " end", "same " * 300]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def documents(spark, texts):
    # A column of a name that the operators use inside.
    return spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, starts string").repartition(3)


def shingles(text, size):
    words = re.findall(WORD, (text or "").translate(FOLD))
    size = min(size, max(1, len(words)))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (2, 60)])
def test_similar_documents(documents, texts, size, percent):
    sets = {i: shingles(t, size) for i, t in texts}
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(documents, size, percent).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (5, 5), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_repeated_passages(documents, texts):
    length = 50
    words = {i: re.findall(WORD, t or "") for i, t in texts}
    first = {}
    for i, own in words.items():
        for k in range(len(own) - length + 1):
            first.setdefault(tuple(own[k:k + length]), i)
    expected = {}
    for i, own in words.items():
        gone = {j for k in range(len(own) - length + 1) if first[tuple(own[k:k + length])] < i for j in range(k, k + length)}
        kept = " ".join(w for j, w in enumerate(own) if j not in gone)
        expected[i] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in passages.passage_digests(documents).collect()}
    assert got == expected
    cut = passages.remove_repeated_passages(documents)
    assert cut.columns == documents.columns
    for row in cut.collect():
        assert len(re.findall(WORD, row.text or "")) == expected[row.doc_id][0] - expected[row.doc_id][1]


def test_tokens_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    odd = ["", None, " ", "a  b", "don't  stop\n\n now ", "aaaaaaaaaaaa", "½ Ⅷ ٣٤ 一二", "a\x1cb \x85c\xa0d", "x<|endoftext|> y<|endoftext|>",
           "é 👍🏽\t\tz", "　x ​", "nul\x00 byte", "word " * 5000, "q" * 20000]
    rows = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    vocabulary = bpe.read_vocabulary(path)
    for row in bpe.decode_ids(bpe.encode_texts(rows, vocabulary), vocabulary).collect():
        ids = library.encode(odd[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == (odd[row.doc_id] or "")


def test_nearest_vectors(spark):
    random_rows = np.random.default_rng(3).standard_normal((600, 24)).round(4)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(random_rows)]
    rows += [(600 + i, rows[50][1]) for i in range(9)]  # ties go to the smaller id
    rows += [(700, None), (701, [0.0] * 24), (702, [float("nan")] * 24), (703, [None] * 24), (750, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest.nearest_vectors(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    usable = {i: np.array(v) for i, v in rows if i < 700}
    hits = total = 0
    for query in (i for i in usable if i % 50 == 0):
        cosine = {i: float((v * usable[query]).sum() / np.sqrt((v * v).sum()) / np.sqrt((usable[query] ** 2).sum())) for i, v in usable.items() if i != query}
        best = sorted(cosine, key=lambda i: (-cosine[i], i))[:5]
        hits, total = hits + len(set(best) & set(got[query])), total + 5
    assert got[50] == [600, 601, 602, 603, 604]
    assert 750 not in got and hits / total >= 0.9


def test_licences(spark):
    rows = ["Released under the MIT License; see the Apache License, Version 2.0.", "GNU General Public\nLicense", "mit the license", "", None,
            "Permission is hereby granted, free of charge, to any person", "CC BY", "cc", "apache", "CC BY-NC 4.0 CC BY"]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()}
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels, got[0].labels) == (2, 3, 7, "apache,mit", "apache,apache-2,mit")
    assert (got[1].base_labels, got[2].labels, got[4].n_words, got[3].first_word) == ("gpl", "", 0, None)
    assert (got[5].base_labels, got[5].labels, got[6].base_labels, got[7].n_base) == ("", "mit", "cc-by", 0)
    assert (got[9].n_base, got[9].last_word) == (2, 5)
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_benchmark_leaks(spark):
    question = "A train leaves Paris at 9 and travels 120 km in 2 hours before 9 so how fast does it go"
    items = spark.createDataFrame([(1, question), (2, None), (3, "too short")], "item_id long, text string")
    rows = ["Before that. " + question + " and more", question.replace("9", "7").replace("120", "300").replace("Paris", "Rome"),
            question.replace("at 9", "at 7"), "too short", None, "", "a train leaves the station at noon and that is all there is to say"]
    got = {(r.doc_id, r.item_id): r.changed_values for r in leakage.find_leaks(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), items).collect()}
    # In the third text one value of the question would stand for two.
    assert got == {(0, 1): 0, (1, 1): 3}


TRAIN = "A train leaves New York at 9 and travels 1,000 km in 3.5 hours before it stops so how fast does it go"
LONG = " ".join(f"w{i}x" for i in range(100))


@pytest.mark.parametrize(("question", "text", "changed"), [
    (TRAIN, "Look: " + TRAIN.replace("travels", "then travels"), 0),  # a word more
    (TRAIN, TRAIN.replace("and ", ""), 0),  # a word less
    (TRAIN, TRAIN.replace("1,000", "500").replace("3.5", "4").replace("New York", "Paris"), 3),  # values of other lengths
    (LONG, " ".join(LONG.split()[30:70]), 0)])
def test_leaks_with_shifted_words(spark, question, text, changed):
    assert leaks(spark, question, text) == [changed]


def leaks(spark, question, text):
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    return [r.changed_values for r in leakage.find_leaks(spark.createDataFrame([(1, text)], "doc_id long, text string"), items).collect()]


def test_leaks_where_values_coincide(spark):
    question = "Ann buys 5 apples and 3 pears at the market so how many does she have"
    assert leaks(spark, question, question.replace("5", "4").replace("3", "4")) == [2]


@pytest.mark.parametrize("question", ["Does Anna or Bert or Carl or Dora or Emil know how far Rome is from Bonn", "How old is the moon now"])
def test_leaks_in_any_case(spark, question):
    for text in (question.lower(), question.upper(), f"we asked them How {question}"):
        assert leaks(spark, question, text) == [0]
    assert leaks(spark, question, "the moon is old and how far it is nobody knows") == []


def test_main_text(spark):
    page = ("<html><body><header>Site</header><nav>Menu</nav><div class=promo-box>Buy</div><div><i>Our</i> network</div>"
            "<article><h1>Title &amp; more</h1><p>One <b>tw</b>o<br>three<p>Number {}<div class='comments'>Nice</div></article>"
            "<script>var a='<p>';</script><footer>End</footer></body></html>")
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(8)]
    rows += [(8, None, None), (9, "bad url", "<p>Only &lt;text&gt;"), (10, "http://b.example", "<div>" * 3000 + "deep"), (11, "http://b.example", "")]
    rows += [(20 + i, "http://c.example", f"<div>Our network</div><div>Story {i}</div>") for i in range(8)]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Title & more One two three Number 3"
    assert (got[8], got[9], got[10], got[11]) == ("", "Only <text>", "deep", "")
    assert got[24] == "Story 4"


@pytest.mark.parametrize("page", [
    "<body class='single has-sidebar'><nav>Menu</nav><article>The story</article></body>",
    "<div class='content no-comments'><article>The story</article></div><div id=comments>Nice</div>",
    "<div class='widget'><main>The story</main></div>",
    "<form id=page><div class='sidebar-right'><article>The story</article></div></form>",
    "<body class='social-site'><div class='notice-text'>The story</div><div class=ad>Buy this and that and more</div></body>",
    "<article class='post category-social'>The story</article><aside><article>Another</article></aside>",
    "<article><div class='share-ready'>The story</div><div class='share-box'>Share</div></article>"])
def test_main_text_inside_elements_named_like_asides(page):
    root = main_text.parse(page)
    assert main_text._text(root, main_text._articles(root)) == "The story"


@pytest.mark.parametrize("held_subtrees", [1000, 0])
def test_site_blocks_on_few_pages_of_a_large_host(spark, held_subtrees):
    rows = [(i, "http://a.example/x", f"<div>{'Section menu' if i < 8 else f'Own {i}'}</div><div>Story {i}</div>") for i in range(200)]
    rows += [(300, "http://b.example", "<div>Section menu</div>"), (301, "http://b.example", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages, held_subtrees).collect()}
    assert len(got) == len(rows)
    assert (got[3], got[9], got[300], got[301]) == ("Story 3", "Own 9 Story 9", "Section menu", "")


def test_conversations(spark):
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "more"), ("assistant", None)]
    rows = [(c, t, *turns[t]) for c, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for t in range(n)]
    rows += [(5, 0, "user", "hi"), (5, 1, "assistant", "other"), (5, 1, "assistant", "other"), (None, 0, "user", "lost"), (6, None, None, "")]
    got = {r.conv_id: r for r in chat.render_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {2, 5, 6} and got[2].copies == 2 and got[5].n_turns == 2
    assert got[5].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nother<|im_end|>\n"


def test_shards(spark):
    rows = sharding.shard_documents(spark.range(3000).selectExpr("id doc_id", "if(id % 7 = 0, null, 'é') text")).collect()
    shards = {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 16) and r["size"] == (1 if r.doc_id % 7 == 0 else 3)
    assert set(shards) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in shards.values())
    weighted = sharding.assign_shards(spark.range(8000), ["id"], [1.0, 3.0]).groupBy("shard").count().collect()
    assert 0.7 < {r.shard: r["count"] for r in weighted}[1] / 8000 < 0.8


def test_toxicity_is_learned_from_other_texts(spark):
    pick = random.Random(5)
    plain = lambda: " ".join(pick.choice("the of river stone walks green under paper lamp seven often".split()) for _ in range(40))
    rows = [(i, plain() + (f" zonkel{pick.choice('abcdef')}x " + plain() if i % 4 == 0 else "")) for i in range(800)] + [(800, None), (801, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)], "doc_id long, toxic int")
    held = [r for r in toxicity.held_out_scores(documents, labels).collect() if r.held_out and r.doc_id < 800]
    assert held and sum(r.predicted == int(r.doc_id % 4 == 0) for r in held) / len(held) > 0.95
    grammar = toxicity.ToxicityModel()
    assert [list(grammar.findings(c)) for c in ("you idiot", "not an idiot", "she said you are stupid", "I will kill you", "kill time")] == [
        ["aimed insult"], ["negated insult"], ["reported insult"], ["threat"], []]


def test_toxicity_reads_insults_after_any_mark():
    # Made up for the test: insults behind marks that are no letters, and clauses after a curly apostrophe.
    grammar = toxicity.ToxicityModel(words=frozenset({*toxicity.INSULTS, "дурак"}))
    texts = ["¡idiot!", "so “idiot” it is", "‘moron’", "'moron'", "well—stupid", "a\u00a0loser", "x'y'idiot", "Ты ДУРАК",
             "the idiot’s a’b’c’d. moron. scum", "l'idiot", "éidiot", "", "kill", "he is not\nan idiot"]
    got = grammar.text_findings([text.encode() for text in texts] + [None])
    assert [sum(found.values()) for found in got] == [1, 1, 1, 1, 1, 1, 1, 1, 3, 0, 0, 0, 0, 1, 0]
    assert got[13] == {"insult": 1}


@pytest.mark.parametrize("partitions", [1, 6])
def test_different_texts_all_teach_toxicity(spark, partitions):
    # Made up for the test: short comments, each twice, and long texts that share a passage of a fifth of their words.
    short = [f"comment {i}" for i in range(200)]
    passage = " ".join(f"p{i}" for i in range(20))
    long = [passage + "".join(f" t{i}x{k}" for k in range(80)) for i in range(60)]
    rows = spark.createDataFrame([(t, 0) for t in [*short, *short, *long, "", None]], "text string, toxic int").repartition(partitions)
    kept = [r.text for r in toxicity._without_copies(rows).collect()]
    assert len(kept) == len(set(kept)) and set(short) <= set(kept)
    assert len(set(long) & set(kept)) > 50
