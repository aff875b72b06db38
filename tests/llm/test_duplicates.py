"""Exact copies, near copies and repeated passages against brute force, over made-up texts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstream.llm import exact_dedup, jaccard_join, repeated_passages
from shopstream.llm.rows import join_facts
from tests.conftest import sf_dir
from tests.sql_check import assert_same

WORD = re.compile("[^\x20\x09-\x0D]+")


def made_up_texts():
    """Copies, edits, shared passages, periodic text, a very long text, and odd rows."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(900)]
    fresh = lambda n: [rng.choice(words) for _ in range(n)]
    passage, base = fresh(45), fresh(120)
    texts = [" ".join(base), "  ".join(base), "\n".join(base).upper(), None, "", " \t", "one", "one", "One two", "x " * 80, "x " * 34]
    for edits in (1, 1, 2, 2, 3, 4, 6, 9) * 4:
        copy = list(base)
        for at in rng.sample(range(len(copy)), edits):
            copy[at] = rng.choice(words)
        texts.append(" ".join(copy))
    for n in range(40):
        texts.append(" ".join(fresh(30 + n) + (passage if n % 2 else passage[: 20 + n]) + fresh(n)))
    texts.append(" ".join(fresh(6000) + passage + fresh(40) + passage))
    return texts


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(n, text, "x", "y") for n, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n string").repartition(5)


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def components(texts):
    sets = []
    for text in texts:
        words = WORD.findall(lowered(text))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    find = lambda x: x if root[x] == x else find(root[x])
    for i, one in enumerate(sets):
        for j, two in enumerate(sets[:i]):
            if one and two and 100 * len(one & two) >= 80 * len(one | two):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {(i, len(s), find(i)) for i, s in enumerate(sets)}


def without_repeats(texts, window=35):
    all_words = [WORD.findall(text or "") for text in texts]
    times = Counter(tuple(w[i : i + window]) for w in all_words for i in range(len(w) - window + 1))
    out = set()
    for n, words in enumerate(all_words):
        stays = [True] * len(words)
        for i in range(len(words) - window + 1):
            if times[tuple(words[i : i + window])] > 1:
                stays[i : i + window] = [False] * window
        out.add((n, " ".join(w for w, s in zip(words, stays) if s), len(words), stays.count(False)))
    return out


def test_exact_duplicates_match_sql(spark):
    assert_same(exact_dedup.exact_duplicates(spark, sf_dir("sf0.001")), exact_dedup.EXACT_DUPLICATES_SQL, sf_dir("sf0.001"))


def test_exact_duplicates_of_odd_rows(spark, documents):
    repeated = documents.union(documents.where("doc_id = 0"))
    rows = exact_dedup.duplicate_groups(repeated).collect()
    want = {}
    for n, text in enumerate(made_up_texts()):
        want.setdefault(re.sub("[\x20\x09-\x0D]+", " ", text or ""), []).append(n)
    assert len(rows) == repeated.count() and sum(r.kept for r in rows) == len(want)
    for text, ids in want.items():
        assert {(r.keep_id, r.text_sha256) for r in rows if r.doc_id in ids} == {(ids[0], hashlib.sha256(text.encode()).hexdigest())}
    assert exact_dedup.drop_duplicates(repeated).columns == documents.columns
    assert exact_dedup.drop_duplicates(repeated).count() == len(want)


def test_clashing_chunk_hashes_do_not_merge_texts(spark, documents, monkeypatch):
    plain = {tuple(r)[:4] for r in exact_dedup.duplicate_groups(documents).collect()}
    for clashes in ([1, 2], list(range(exact_dedup.MAX_CLASHES + 1))):
        monkeypatch.setattr(exact_dedup, "clashing_hashes", lambda docs: clashes)
        assert {tuple(r)[:4] for r in exact_dedup.duplicate_groups(documents).collect()} == plain


def test_near_duplicates_match_brute_force(documents):
    assert {tuple(r) for r in jaccard_join.near_duplicates(documents).collect()} == components(made_up_texts())


@pytest.mark.parametrize("order", ["by hash", "at random", "common first"])
def test_near_duplicates_in_any_order_of_shingles(spark, monkeypatch, order):
    # Without an order by count many prefixes are equal, and the first of a group may be unlike the others.
    starts = [" ".join(f"w{n}x{i}" for i in range(12)) for n in range(40)]
    texts = [f"{start} {end}" for end in ("x y", "p q", "p r") for start in starts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartitionByRange(12, "doc_id")
    counts = {
        "by hash": np.zeros(jaccard_join.SLOTS, dtype=np.uint8),
        "at random": np.random.default_rng(1).integers(0, 256, jaccard_join.SLOTS).astype(np.uint8),
        "common first": 255 - jaccard_join.shingle_counts(docs),
    }[order]
    monkeypatch.setattr(jaccard_join, "shingle_counts", lambda docs: counts)
    assert {tuple(r) for r in jaccard_join.near_duplicates(docs).collect()} == components(texts)


def test_a_common_opening_does_not_compare_all_pairs(spark, monkeypatch):
    # Spread so thinly that no task sees how common the opening is.
    opening = " ".join(f"o{i}" for i in range(60))
    texts = [f"{opening} " + " ".join(f"d{n}x{i}" for i in range(40)) for n in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartitionByRange(100, "doc_id")
    compared, verify = [], jaccard_join.verified_links
    monkeypatch.setattr(jaccard_join, "verified_links", lambda docs, pairs: compared.append(pairs.count()) or verify(docs, pairs))
    assert {r.component_id for r in jaccard_join.near_duplicates(docs).collect()} == set(range(300))
    assert sum(compared) < 1000


def test_repeated_passages_match_brute_force(documents):
    got = {(r.doc_id, r.text, r.n_words, r.n_removed) for r in repeated_passages.remove_repeats(documents).collect()}
    assert got == without_repeats(made_up_texts())


@pytest.mark.parametrize(
    "operator", [exact_dedup.duplicate_groups, jaccard_join.near_duplicates, repeated_passages.remove_repeats]
)
def test_empty_tables_and_missing_ids(spark, documents, operator):
    assert operator(documents.where("false")).count() == 0
    odd = spark.createDataFrame([(None, "a b c"), (None, None), (1, None)], "doc_id long, text string")
    assert operator(odd).count() == 3


def test_a_key_that_a_third_of_all_rows_share_is_split_among_tasks(spark):
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {name: spark.conf.get(name) for name in small}
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    rows = spark.range(200_000).select(key, "id").repartition(16)
    facts = rows.groupBy("key").agg(F.count("*").alias("copies")).where("copies > 1")
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        joined = join_facts(rows, facts, "key", "left")
        assert sum(row.copies is not None for row in joined.collect()) == 66_667
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
