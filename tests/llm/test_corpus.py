"""Languages, shards, packing, mixing, pages, vectors and quotes, over made-up rows."""

import os
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shopstream.llm import byte_gru, language_id, mixing, packing, page_text, quotes, sharding, vector_links
from shopstream.sources.tables import read_table
from tests.conftest import sf_dir


def test_network_gradients_match_differences():
    rng = np.random.default_rng(0)
    p = {name: v.astype(np.float64) for name, v in byte_gru.new_parameters(3, hidden=4).items()}
    windows, labels = rng.integers(0, 5, (4, 6)).astype(np.uint8), np.array([0, 1, 2, 1])

    def loss(q):
        shares = byte_gru.label_positions(q, windows)[:, labels, np.arange(4)]
        return -np.log(shares)[windows.T != 0].mean()

    found = byte_gru._gradients(p, windows, labels)
    for name, at in (("table", (1, 3, 2)), ("recur", (0, 1, 9)), ("out", (3, 1)), ("bias", (2,))):
        up, down = ({**p, name: p[name].copy()} for _ in range(2))
        up[name][at] += 0.01
        down[name][at] -= 0.01
        assert found[name][at] == pytest.approx((loss(up) - loss(down)) / 0.02, rel=0.01, abs=1e-5)


def test_languages_of_held_out_documents(spark):
    docs = read_table(spark, sf_dir("sf0.01"), "documents")
    found = language_id.document_languages(spark, sf_dir("sf0.01")).join(docs.select("doc_id", "lang"), "doc_id")
    rows = found.where("held_out and lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows) > 0


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "12 !", "b"), (3, "", "c"), (4, "word", "d"), (5, "½ ² ①", "e")], "doc_id long, text string, score string")
    model = (["de", "en"], byte_gru.new_parameters(2))
    rows = language_id.predict(docs, *model).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in rows] == [True, True, True, False, True]
    assert {r.lang_pred for r in language_id.predict(docs, [], {}).collect()} == {"und"}
    assert language_id.learn(docs.withColumn("lang", F.lit(None).cast("string"))) == ([], {})


def test_training_sample_is_sieved_by_distinct_texts(spark, monkeypatch):
    # Made-up labels: one text fills most of a language, the other language is rare.
    rows = [("same", "de")] * 3000 + [(f"text {n}", "de") for n in range(2000)] + [("rare", "en"), ("", "en"), (None, "fr")]
    seen = {}
    monkeypatch.setattr(language_id, "TRAINING_DOCUMENTS", 50)
    monkeypatch.setattr(byte_gru, "train", lambda sample, labels, classes, seed: seen.update(rows=sample, labels=labels) or {})
    assert language_id.learn(spark.createDataFrame(rows, "text string, lang string"))[0] == ["de", "en"]
    assert np.bincount(seen["labels"]).tolist() == [50, 1]
    assert len(np.unique(seen["rows"], axis=0)) == 51


@pytest.mark.parametrize("total", [1, 2, 5, 1000])
def test_shuffle_is_a_permutation_with_an_inverse(total):
    places = sharding.permute(np.arange(total), total)
    assert sorted(places) == list(range(total))
    assert (sharding.permute(places, total, inverse=True) == np.arange(total)).all()


def test_shards_are_even_and_computable(spark):
    rows = [(None, None), (7, "é"), (7, "é")] + [(n, "x" * n) for n in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sharding.shard_rows(docs, 7).collect()
    again = {(r.row_number, r.shard, r.slot) for r in sharding.shard_rows(docs.repartition(9), 7).collect()}
    assert again == {(r.row_number, r.shard, r.slot) for r in found}
    slots = [sorted(r.slot for r in found if r.shard == s) for s in range(7)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert all(sharding.row_at(r.shard, r.slot, len(rows), 7) == r.row_number for r in found)
    assert sharding.shard_rows(docs.where("false")).count() == 0


def test_packed_pieces_hold_every_token(spark):
    texts = [None, "", "a", "Hello  world\n\n x \n", "naïve 12,5 <|endoftext|>", "word " * 3000, "x" + "\n" * 1_000_000 + "y"] + [f"text {n} " * n for n in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack(docs, 128).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.piece)
        assert sum(p.length for p in own) == len(ids) and all(p.length == 128 for p in own[1:])
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length]) for p in own)
    used = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == used.get(p.sequence_id, 0)
        used[p.sequence_id] = p.offset + p.length
    assert max(used.values()) <= 128 and len(used) <= 1.05 * sum(used.values()) / 128 + 1
    assert packing.pack(docs.where("false")).count() == 0


def test_mixture_meets_its_targets(spark):
    rows = [(n, "w " * (1 + n % 9), ["a", "b", None][n % 3], ["de", "en"][n % 5 > 1], 0) for n in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, tokens int")
    found = mixing.mix(docs, {"lang": {"de": 0.7, "en": 0.3}}, keep=0.5).toPandas()
    weight = found.tokens * found.probability * found.weight
    assert (weight.groupby(found.lang).sum() / weight.sum()).to_dict() == pytest.approx({"de": 0.7, "en": 0.3})
    assert weight.sum() == pytest.approx(0.5 * found.tokens.sum())
    assert abs(found.drawn.sum() - found.probability.sum()) < 60
    assert mixing.draw_mixture(docs).columns == docs.columns
    assert mixing.mix(docs.where("false")).count() == 0


def test_drawn_documents_meet_the_shares_of_rare_languages(spark):
    rows = [(n, f"w{n} " * (1 + n % 7), "a", "en" if n % 20 == 0 else "de") for n in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    count = lambda df: {r.lang: r.tokens for r in mixing.with_cells(df).groupBy("lang").agg(F.sum("tokens").alias("tokens")).collect()}
    held, drawn = count(docs), count(mixing.draw_mixture(docs))
    tempered = {lang: tokens**mixing.TEMPER for lang, tokens in held.items()}
    for lang in held:
        assert drawn[lang] / sum(drawn.values()) == pytest.approx(tempered[lang] / sum(tempered.values()), rel=0.05)
    assert sum(drawn.values()) == pytest.approx(mixing.KEEP * sum(held.values()), rel=0.03)


def test_main_text_of_pages():
    # A made-up page with everything that isn't the article around it.
    page = """<html><body class="has-sidebar"><header>Shop <a href=x>Home</a></header><div id="menu"><a>One</a><a>Two</a></div>
    <div class="text"><h2>Title &amp; more</h2><p>First, a <b>long</b> paragraph, with  commas, and more.<p>Short.</p>
    <div class="ad">Buy this, now, today.</div><script>var a = "<p>no</p>";</script><p>The last, again, is longer, and ends here.</p></div>
    <div class="comments"><p>I liked it, a lot, really.</p></div><form>Mail <input></form><footer>&copy; us</footer>"""
    want = "Title & more\nFirst, a long paragraph, with commas, and more.\nShort.\nThe last, again, is longer, and ends here."
    assert page_text.main_text(page) == want
    assert [page_text.main_text(p) for p in (None, "", "<p", "<nav>x</nav>", "plain", "1 < 2")] == ["", "", "", "", "plain", "1 < 2"]


def test_tags_of_any_length_leave_no_trace():
    # Made-up pages: cut off inside a tag with many attributes, and attributes that are long, hold ">" or lack a quote.
    many = "".join(f""" a{n}="x > y" b{n}='<p>'""" for n in range(1000))
    pages = [f"<p>One.</p><div{many} c=\"open > ", f"<p>One.<img alt=\"{'a > b ' * 20_000}\"></p>", "<p title=it's>One.</p>", "<p>One.</p><a href='"]
    began = time.monotonic()
    assert [page_text.main_text(page) for page in pages] == ["One."] * 4
    assert time.monotonic() - began < 1


@pytest.mark.parametrize(
    "wrapper",
    ['<div class="content-sidebar-wrap"><main>', '<div class="has-sidebar"><article>', '<div id="search-page">', "<form>",
     '<form id="page"><div class="has-comments"><h1>News</h1>', '<div class="no-ads"><main>'],
)
def test_wrappers_named_like_asides_keep_the_article(wrapper):
    # A made-up page: the article's wrapper has a name that menus and the like have, and comments are longer than it.
    article = "First, a long paragraph, with commas, and more.\nThe last, again, is longer, and ends here."
    comments = "<p>I liked it, a lot, really, and so did all of my friends, who read it twice, or more.</p>" * 4
    body = "".join(f"<p>{line}</p>" for line in article.split("\n"))
    page = f'<body><p>Shop</p>{wrapper}<div class="text">{body}</div><div class="comments">{comments}</div>'
    assert page_text.main_text(page).removeprefix("News\n").removeprefix("Shop\n") == article


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((30, 16))
    rows = [(n, [float(x) for x in base[n % 30] + rng.standard_normal(16) * (n % 7) / 12], n % 2) for n in range(300)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, rows[0][1], rows[0][1], [1.0, 0.0]]
    rows += [(300 + n, value, 0) for n, value in enumerate(odd)] + [(400, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    root, links = {r[0]: r[0] for r in rows}, dict.fromkeys((r[0] for r in rows), 0)
    find = lambda x: x if root[x] == x else find(root[x])
    sound = [r for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1]) and r[2] is not None]
    for i, (a, x, label) in enumerate(sound):
        for b, y, other in sound[:i]:
            if label == other and len(x) == len(y) and np.dot(x, y) >= 0.93 * np.linalg.norm(x) * np.linalg.norm(y):
                links[a], links[b] = links[a] + 1, links[b] + 1
                low, high = sorted((find(a), find(b)))
                root[high] = low
    got = {tuple(r) for r in vector_links.near_duplicate_vectors(table).collect()}
    assert got == {(n, links[n], find(n), find(n) == n) for n in root}


def test_blocks_of_one_label_are_all_compared(spark, monkeypatch):
    rows = [(n, [1.0, n / 1000], 1) for n in range(60)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    monkeypatch.setattr(vector_links, "BLOCK", 9)
    assert {(r.n_links, r.component_id) for r in vector_links.near_duplicate_vectors(table).collect()} == {(59, 0)}


def test_quotes_lead_to_their_originals(spark):
    # Made-up mails: a reply, a reply to that with nested quotes wrapped anew, and one that quotes nobody's words.
    rows = [
        (1, 0, "a", "Where is it?\nI looked\neverywhere."), (1, 1, "b", "In the box.\n> Where is it?"),
        (1, 2, "a", "> In the  box.\n>> Where is it? I looked\n> > everywhere.\nThanks!"), (1, 3, "b", "> never said\nHm"),
        (2, 0, "a", None), (None, None, None, "x"), (1, 1, "b", "In the box.\n> Where is it?"),
    ]
    found = quotes.link_quotes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    got = sorted((r.position, r.turn, r.text, r.parent_turn, r.depth) for r in found if r.conv_id == 1)
    assert [g[1:] for g in got] == [
        (0, "Where is it?\nI looked\neverywhere.", None, 0), (1, "In the box.", 0, 1), (1, "In the box.", 0, 1),
        (2, "Thanks!", 1, 2), (3, "> never said\nHm", None, 0),
    ]
    assert len(found) == len(rows) and [g[0] for g in got] == list(range(5))


def test_own_text_stays_as_written(spark):
    # Made-up chat: code with indentation, and prompts that look like quotes.
    code = "Try  this:\r\n\n    def f(x):\n        return  x\n\n>>> f(1)\n1\n"
    answer = "> Try this:\n>\n\n    if x:\n\n        f(2)\n> from elsewhere\n\n>     return x\n"
    rows = [(1, 0, "a", code), (1, 1, "b", answer)]
    found = quotes.link_quotes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.turn: (r.text, r.parent_turn) for r in found.collect()} == {
        0: (code, None), 1: ("    if x:\n\n        f(2)\n> from elsewhere", 0),
    }


def test_stages_keep_clean_documents_and_their_columns(spark):
    # Two texts share an id, and the columns have names that the stages use themselves.
    texts = [f"text {n} " + " ".join(f"w{n}x{i}" for i in range(30)) for n in range(40)]
    rows = [(n // 2, text, None, "a", n, f"s{n}") for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, tokens long, score string")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
        assert sorted(map(tuple, docs.collect()), key=lambda row: row[4]) == rows
    labelled = docs.withColumn("lang", F.when(F.col("tokens") % 2 == 0, "en"))
    assert {r.lang for r in corpus_pipeline.recognise_language(spark, labelled, "").collect()} == {"en"}
    drawn = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert drawn and {tuple(row) for row in drawn} <= set(rows)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), "").count() == 0


def test_pipeline_packs_what_its_stages_keep(spark):
    docs = read_table(spark, sf_dir("sf0.001"), "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_dir("sf0.001"))
        assert kept.columns == docs.columns
    assert corpus_pipeline.run(spark, sf_dir("sf0.001")).count() > 0
