"""Connected components against a plain search, in one task and in many."""

import random

import pytest

from shopstream.llm import components


@pytest.mark.parametrize("task_links", [7, 60, 100_000])
def test_components_match_a_plain_search(spark, monkeypatch, task_links):
    monkeypatch.setattr(components, "TASK_LINKS", task_links)
    rng = random.Random(4)
    links = [(n, n + 1) for n in range(100, 160)] + [(200, n) for n in range(201, 260)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)] + [(5, 5), (7, None), (101, 100), (101, 100)]
    rng.shuffle(links)
    root = {}
    find = lambda x: x if root.setdefault(x, x) == x else find(root[x])
    for a, b in links:
        if b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    table = spark.createDataFrame(links, "a long, b long").repartition(5)
    got = components.connected_components(table).collect()
    assert len(got) == len(root) and {(r.node, r.component) for r in got} == {(node, find(node)) for node in root}
    assert components.connected_components(table.where("false")).count() == 0
