"""Runs of repeated words against a search of all periods, over made-up texts."""

import random

import numpy as np
import pytest

from shopstream.llm import periodic_runs


def plain_runs(words):
    """Every stretch that keeps a period, for each period from the smallest."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((*stretch, period) for stretch, period in found.items())


def made_up_texts():
    rng = random.Random(3)
    texts = [None, "", " \n", "a", "a " * 23, "a " * 24, "a\t" * 2000, "a b " * 12, "a b " * 11 + "a", "b a a " * 9 + "x", "Ab ab " * 13]
    for _ in range(150):
        words = [rng.choice("abcdefgh"[: rng.randint(1, 8)]) for _ in range(rng.randint(0, 40))]
        for _ in range(rng.randint(1, 4)):
            root = [rng.choice("abcxyz") for _ in range(rng.randint(1, 14))]
            words += (root * 9)[: rng.randint(1, 9 * len(root))] + [rng.choice("abc") for _ in range(rng.randint(0, 9))]
        texts.append(" ".join(words))
    return texts + ["w " * 3 + " ".join(f"w{n}" for n in range(30_000)) + " ".join(f"w{n % 5000}" for n in range(20_000))]


def test_runs_match_a_search_of_all_periods(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(n, text, 1) for n, text in enumerate(texts)], "doc_id long, text string, runs int")
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(docs.union(docs.limit(5)).repartition(3)).collect()}
    assert len(got) == len(texts) and sum(len(r.runs) for r in got.values()) > 150
    for n, text in enumerate(texts[:-1]):
        words = (text or "").split()
        runs = plain_runs(words)
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert [tuple(r) for r in got[n].runs] == runs, text
        assert (got[n].n_words, got[n].text) == (len(words), " ".join(w for at, w in enumerate(words) if at not in dropped))
    assert [tuple(r) for r in got[len(texts) - 1].runs] == [(30_003, 19_999, 5000)]
    assert periodic_runs.collapse_runs(docs.where("false")).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 60])
def test_suffix_tree_finds_common_starts(size):
    codes = np.random.default_rng(size).integers(0, 2, size).tolist()
    common = periodic_runs.CommonStarts(*periodic_runs.SuffixTree(codes).tour())
    for one in range(size):
        for two in range(one):
            want = next((n for n in range(size - one) if codes[one + n] != codes[two + n]), size - one)
            assert common(np.array([one]), np.array([two])) == want


def test_digests_name_the_run_with_most_periods(spark):
    text = "x y " * 15 + "end " + "a b c " * 15 + "end " + "p q r " * 15
    docs = spark.createDataFrame([(1, text), (2, "no runs"), (None, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in periodic_runs.run_digests(periodic_runs.collapse_runs(docs)).collect()}
    assert tuple(rows[1])[1:6] == (3, 0, 30, 2, 15000)
    assert tuple(rows[2])[1:6] == tuple(rows[None])[1:6] == (0, None, None, None, None)
    assert rows[None].runs_sha256 == rows[None].collapsed_sha256 == rows[2].runs_sha256
