"""Vector codes against a plain version in integers, over made-up vectors."""

import math

import numpy as np
import pytest

from shopstream.llm import vector_codes

ODD = [None, [], [None] * 32, [float("nan")] * 32, [float("inf")] * 32, [1.0] * 8]


def plain_codes(rows, size, rounds):
    """Every part against every entry, one by one."""
    sound = [(v, x, label) for v, x, label in rows if x and len(x) == 32 and None not in x and np.isfinite(x).all()]
    sound.sort(key=lambda r: (r[0] is None, r[0], r[1]))
    parts = [[[math.floor(256 * c) for c in x[2 * p : 2 * p + 2]] for p in range(16)] for _, x, _ in sound]
    books = [[part[p] for part in parts[:size]] for p in range(16)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, part: min(range(len(books[p])), key=lambda e: (apart(books[p][e], part), e))
    for _ in range(rounds):
        chosen = [[nearest(p, part[p]) for p in range(16)] for part in parts]
        for p in range(16):
            for e in range(len(books[p])):
                own = [part[p] for part, c in zip(parts, chosen) if c[p] == e]
                books[p][e] = [sum(x) // len(own) for x in zip(*own)] if own else books[p][e]
    out = []
    for (vec_id, _, label), part in zip(sound, parts):
        code = [nearest(p, part[p]) for p in range(16)]
        out.append((vec_id, label, "".join(f"{c:02x}" for c in code), sum(apart(books[p][c], part[p]) for p, c in enumerate(code))))
    labels = {}
    for _, label, _, error in out:
        labels[label] = labels.get(label, 0) + error
    return sorted(((*row, labels[row[1]]) for row in out), key=repr), books


@pytest.mark.parametrize("size", [1, 5, 64])
def test_codes_match_a_plain_version(spark, monkeypatch, size):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((9, 32))
    rows = [(n, (centres[n % 9] + rng.standard_normal(32) * (n % 5) / 9).tolist(), [None, "a", "b"][n % 3]) for n in range(400)]
    rows += [(1000 + n, x, "a") for n, x in enumerate(ODD)] + [(None, rows[3][1], "a"), (7, rows[3][1], None), rows[7], (9, [0.25] * 32, "c")]
    monkeypatch.setattr(vector_codes, "TREE_VECTORS", 90)
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label string, error int").repartition(3)
    codes, books = vector_codes.compress(table, size)
    want, want_books = plain_codes(rows, size, 2)
    assert sorted(map(tuple, codes.collect()), key=repr) == want
    assert books.tolist() == want_books


def test_empty_table_and_huge_components(spark):
    table = spark.createDataFrame([(1, [1e300] * 20, 1), (2, [-1e300] * 20, 1), (3, [0.0] * 20, None)], "vec_id long, embedding array<double>, label int")
    assert vector_codes.compress(table.where("false"))[0].count() == 0
    assert {r.vec_id: r.error for r in vector_codes.compress(table)[0].collect()} == {1: 0, 2: 0, 3: 0}
