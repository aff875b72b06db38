"""Corpus operators over tables without rows, with very long texts, and with columns named like their own."""

import pytest
from pyspark.sql import functions as F

from shopstream.llm import (
    exact_dedup, jaccard_join, language_id, mixing, packing, page_text, quotes, repeated_passages, vector_links,
)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    "operator",
    [exact_dedup.drop_duplicates, jaccard_join.near_duplicates, jaccard_join.drop_near_duplicates, language_id.keep_recognised,
     mixing.draw_mixture, packing.pack, repeated_passages.remove_repeats],
    ids=lambda operator: operator.__name__,
)
def test_no_documents_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], DOCUMENTS)).collect() == []


def test_no_messages_pages_or_vectors_give_no_rows(spark):
    messages = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert quotes.link_quotes(messages).collect() == []
    assert page_text.extract_text(spark.createDataFrame([], "page_id long, html string")).collect() == []
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_links.near_duplicate_vectors(vectors).collect() == []


def test_very_long_texts_are_read_to_their_end(spark):
    # Made-up texts: 400,000 words each, which differ in the last one only.
    words = " ".join(f"w{n}" for n in range(400_000))
    docs = spark.createDataFrame([(1, words + " a", "en", "x", 0), (2, words + " b", "en", "x", 0), (3, "c", "en", "x", 0)], DOCUMENTS)
    assert exact_dedup.drop_duplicates(docs).count() == 3
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()}
    assert found == {1: (399_997, 1), 2: (399_997, 1), 3: (1, 3)}
    left = {r.doc_id: (r.text, r.n_removed) for r in repeated_passages.remove_repeats(docs).collect()}
    assert left == {1: ("a", 400_000), 2: ("b", 400_000), 3: ("c", 0)}
    pieces = packing.pack(docs).groupBy("doc_id").agg(F.sum("length").alias("ids"), F.max(F.col("start") + F.col("length")).alias("end"))
    assert all(r.ids == r.end for r in pieces.collect())


def test_long_quotes_and_pages_are_read_to_their_end(spark):
    # Made-up mail and page.
    said = "\n".join(f"line {n}" for n in range(20_000))
    rows = [(1, 0, "a", said), (1, 1, "b", "Yes.\n" + "\n".join(f"> {line}" for line in said.split("\n")))]
    answer = quotes.link_quotes(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).where("turn = 1").first()
    assert (answer.text, answer.parent_turn, answer.quoted_lines) == ("Yes.", 0, 20_000)
    lines = [f"Sentence {n}, with a comma, and an end." for n in range(20_000)]
    page = "<nav>Home</nav><article>" + "".join(f"<p>{line}</p>" for line in lines) + "</article>"
    assert page_text.main_text(page) == "\n".join(lines)


def test_columns_named_like_results_do_no_harm(spark):
    names = ["component_id", "n_shingles", "keep_id", "kept", "hash", "row", "spans", "number", "sequence_id", "n"]
    docs = spark.createDataFrame([(1, "a b c", "en", "x", 0), (2, "a  b c", "en", "x", 0), (3, "d", "de", "y", 0)], DOCUMENTS)
    wide = docs.withColumns({name: F.lit("own") for name in names})
    for operator in (exact_dedup.drop_duplicates, jaccard_join.drop_near_duplicates):
        kept = operator(wide).orderBy("doc_id").collect()
        assert [r.doc_id for r in kept] == [1, 3] and all(r[name] == "own" for r in kept for name in names)
    assert packing.pack(wide).count() == 3 and repeated_passages.remove_repeats(wide).count() == 3


def test_rows_that_share_an_id_lose_their_own_repeats_only(spark):
    # Made-up texts: the first and the last share a passage, the second has the first one's doc_id.
    shared, other = (" ".join(f"{name}{n}" for n in range(40)) for name in "ab")
    rows = [(1, f"x {shared}"), (1, other), (2, f"{shared} y"), (None, shared)]
    left = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text, r.n_removed) for r in left} == {(1, "x", 40), (1, other, 0), (2, "y", 40), (None, shared, 0)}
