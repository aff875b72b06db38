"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.rows import join_facts
from shopstream.session import cut_lineage

#: Links that a task joins on its own before tasks exchange any.
TASK_LINKS = 200_000


def _join_within_tasks(edges: DataFrame, tasks: int) -> DataFrame:
    """Replace each task's links by one link from every node to the smallest node it reaches in that task."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[int, int] = {}

        def top(node: int) -> int:
            while (up := above.setdefault(node, node)) != node:
                above[node] = node = above[up]
            return node

        for batch in batches:
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                a, b = top(a), top(b)
                above[max(a, b)] = min(a, b)
        tops = [(node, end) for node in above if (end := top(node)) != node]
        for at in range(0, len(tops), 100_000):
            nodes, ends = zip(*tops[at : at + 100_000])
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(ends, pa.int64())], names=["a", "b"])

    return edges.select(F.col("a").cast("long"), F.col("b").cast("long")).coalesce(tasks).mapInArrow(join, "a long, b long")


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Give each node of ``links (a, b)`` its component: the smallest node reachable from it.

    Tasks first join the links they hold, which settles a graph of up to
    TASK_LINKS links.  Beyond that, two steps alternate until nothing changes:
    every node hands its larger neighbours to its smallest one, then its
    smaller neighbours too.  The
    table never grows beyond the number of links, long chains shrink by half
    in each turn, and the smallest neighbour is a combined aggregate, so a
    node with very many links is no burden.  Returns ``node, component`` for
    nodes with a link to another node; links with a null end are ignored.
    """
    edges = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    tasks = -(-edges.count() // TASK_LINKS)
    if tasks:
        edges = cut_lineage(_join_within_tasks(edges, tasks))
    seen = _fingerprint(edges) if tasks > 1 else (0,)
    while seen[0]:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        handed = join_facts(both, least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = handed.groupBy("a").agg(F.min("b").alias("m"))
        joined = join_facts(handed, least, "a")
        edges = cut_lineage(
            joined.select("a", F.col("m").alias("b"))
            .union(joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
            .distinct()
        )
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
