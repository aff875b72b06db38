"""Near-duplicate embeddings by rotated binary codes with exact bounds.

After a random rotation, the signs of a unit vector's components are a code
of one bit each.  The code's cosine with its own vector is stored beside it.
A single product of codes with vectors then estimates all cosines without
bias, and the angles give each estimate a bound that always holds.  Pairs
whose bound stays under the threshold are done; only the others are computed
again in double precision.  No pair is missed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.components import connected_components
from shopstream.llm.rows import join_facts
from shopstream.session import cut_lineage
from shopstream.sources.tables import read_table

LEAST_COSINE = 0.93
#: Vectors of a block; two blocks at a time are compared in a task.
BLOCK = 2048
#: Rows of a block that are compared at a time.
STRIP = 256
#: Room for rounding in single precision.
SLACK = 1e-4


def rotation(size: int, seed: int = 0) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    turned, upper = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return turned * np.sign(np.diag(upper))


def binary_codes(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of rotated unit vectors, as unit vectors, and the cosine of each with its vector."""
    codes = np.where(units >= 0, 1.0, -1.0) / np.sqrt(units.shape[1])
    return codes, np.clip((codes * units).sum(axis=1), 0, 1)


def estimated_cosines(codes: np.ndarray, own: np.ndarray, units: np.ndarray) -> np.ndarray:
    """Unbiased estimates of the cosines between coded vectors (rows) and whole ones (columns)."""
    return codes @ units.T / own[:, None]


def linked_pairs(one: np.ndarray, two: np.ndarray, least: float = LEAST_COSINE) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``one`` and ``two``, both of unit vectors, whose cosine is at least ``least``."""
    turn = rotation(one.shape[1])
    codes, own = binary_codes(one @ turn)
    turned = (two @ turn).astype(np.float32)
    # A vector within reach of the coded one is at most that much further from the code.
    furthest = np.cos(np.minimum(np.arccos(own) + np.arccos(least), np.pi)) - SLACK
    limit, short = (furthest / own).astype(np.float32), codes.astype(np.float32)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for at in range(0, len(one), STRIP):
        strip = slice(at, at + STRIP)
        open_pairs = estimated_cosines(short[strip], own[strip].astype(np.float32), turned) >= limit[strip, None] - SLACK
        rows, columns = np.flatnonzero(open_pairs.any(axis=1)), np.flatnonzero(open_pairs.any(axis=0))
        x, y = np.nonzero((one[at + rows] @ two[columns].T >= least) & open_pairs[np.ix_(rows, columns)])
        found.append((at + rows[x], columns[y]))
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def _roots(size: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The least row that links reach from each row."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def compare_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between two blocks of distinct vectors, or within one: a count and one linked vector for each that has any."""
    rows = rows.sort_values("set_id", ignore_index=True)
    units = np.stack(rows["embedding"]).astype(np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    low, high = (np.flatnonzero(rows["block"] == rows[side].iloc[0]) for side in ("low", "high"))
    x, y = linked_pairs(units[low], units[high])
    x, y = low[x], high[y]
    if rows["low"].iloc[0] == rows["high"].iloc[0]:
        x, y = x[x != y], y[x != y]
        links = np.bincount(x, rows["copies"].to_numpy()[y], len(rows))
    else:
        links = np.bincount(np.concatenate([x, y]), rows["copies"].to_numpy()[np.concatenate([y, x])], len(rows))
    ids = rows["set_id"].to_numpy()
    out = pd.DataFrame({"set_id": ids, "links": links.astype(np.int64), "root": ids[_roots(len(rows), x, y)]})
    return out[out["links"] > 0]


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Link vectors of equal label whose cosine is at least LEAST_COSINE.

    Reads ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    Equal vectors are compared once.  Returns vec_id, n_links (other vectors
    linked directly), component_id (the smallest vec_id that links reach) and
    kept (whether that is the vector itself).  Vectors without a label, of
    length zero, null, or with a null or non-finite component have no links,
    nor have vectors of different dimensions.
    """
    value = F.col("embedding")
    usable = F.coalesce(
        F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0), F.lit(False)
    )
    sound = vectors.where(usable & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    kind = ["label", "embedding"]
    sets = cut_lineage(sound.groupBy(*kind).agg(F.min("vec_id").alias("set_id"), F.count("*").alias("copies")))
    members = sound.join(sets, kind).select("vec_id", "set_id", "copies")

    group = ["label", "dimensions"]
    sized = sets.withColumn("dimensions", F.size("embedding"))
    blocks = sized.groupBy(*group).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = join_facts(sized, blocks, group).withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks")
    found = cut_lineage(
        dealt.groupBy(*group, "low", "high").applyInPandas(compare_blocks, "set_id long, links long, root long")
    )
    parts = connected_components(found.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("set_id").agg(F.sum("links").alias("links"))
    judged = members.join(counts, "set_id", "left").join(parts, F.col("set_id") == F.col("node"), "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "set_id").alias("component_id"),
    )
    alone = vectors.where(~(usable & F.col("label").isNotNull() & F.col("vec_id").isNotNull())).select(
        F.col("vec_id").cast("long"), F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id")
    )
    return judged.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and component of every vector of the ``embeddings`` table."""
    return near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))
