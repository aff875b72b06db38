"""Compress vectors to codes: each part of a vector names the nearest entry of that part's codebook.

Codebooks are fitted by Lloyd's algorithm with two trees.  One holds the
vectors' parts, the other the entries.  Pairs of nodes are compared by the
boxes around them: an entry node that is surely further away than another
one is out.  Where one entry is left for a node of parts, the node's sums are
added to that entry as a whole; only parts in uncertain leaves are measured
one by one.  All components are integers, so results don't depend on the
order in which anything is added.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.rows import join_facts
from shopstream.session import cut_lineage
from shopstream.sources.tables import read_table

PARTS = 16
#: Entries of a codebook; two hexadecimal digits name up to 256.
ENTRIES = 64
ROUNDS = 2
#: Steps of a component between one whole number and the next.
SCALE = 256
#: Components count as this many steps at most, so that squared distances fit 64 bits.
FURTHEST = 1 << 21
#: Vectors of one tree, and parts in a leaf of it.
TREE_VECTORS = 4096
LEAF = 16


@dataclass
class Forest:
    """One balanced binary tree for each part position; all have the same shape.

    ``points`` are the parts in the order of the leaves (position, place,
    component), ``rows`` tells which row each came from, and ``leaf`` is the
    number of parts in a leaf.  Below node n lie nodes 2n and 2n + 1.
    """

    points: np.ndarray
    rows: np.ndarray
    leaf: int

    @classmethod
    def grow(cls, points: np.ndarray, leaf: int) -> Forest:
        """Halve the parts again and again where they spread most; the last row is repeated to fill all leaves."""
        trees, size, width = points.shape
        depth = (-(-size // leaf) - 1).bit_length()
        rows = np.broadcast_to(np.minimum(np.arange(leaf << depth), size - 1), (trees, leaf << depth))
        points = points[:, rows[0]]
        for level in range(depth):
            nodes, places = points.reshape(trees << level, -1, width), rows.reshape(trees << level, -1)
            widest = np.ptp(nodes, axis=1).argmax(axis=1)
            spread = np.take_along_axis(nodes, widest[:, None, None], axis=2)[:, :, 0]
            order = np.argpartition(spread, nodes.shape[1] // 2, axis=1)
            points, rows = np.take_along_axis(nodes, order[:, :, None], axis=1), np.take_along_axis(places, order, axis=1)
        return cls(points.reshape(trees, -1, width), rows.reshape(trees, -1), leaf)

    @cached_property
    def leaves(self) -> np.ndarray:
        return self.points.reshape(-1, self.leaf, self.points.shape[2])

    @cached_property
    def boxes(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Least and greatest components of every node, by level from the roots."""
        levels = [(self.leaves.min(axis=1), self.leaves.max(axis=1))]
        while len(levels[0][0]) > len(self.points):
            low, high = levels[0]
            levels.insert(0, (np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2])))
        return levels

    @cached_property
    def counted(self) -> np.ndarray:
        """For each place of a leaf 1 and the part's components, or only zeros where the last row is repeated."""
        last = self.rows == self.rows.max()
        real = ~last | (np.cumsum(last, axis=1) == 1)
        ones = np.ones((*self.rows.shape, 1), dtype=np.int64)
        return (np.concatenate([ones, self.points], axis=2) * real[:, :, None]).reshape(len(self.leaves), self.leaf, -1)

    @cached_property
    def sums(self) -> list[np.ndarray]:
        """Number and sum of the parts in every node, by level from the roots."""
        levels = [self.counted.sum(axis=1)]
        while len(levels[0]) > len(self.points):
            levels.insert(0, levels[0][::2] + levels[0][1::2])
        return levels


@dataclass
class Assignment:
    """Nearest entries: of whole nodes (level, nodes, entry of each), and of each part in the leaves that stayed open."""

    whole: list[tuple[int, np.ndarray, np.ndarray]]
    leaves: np.ndarray
    entries: np.ndarray


def _starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, dtype=int)


def assign(parts: Forest, entries: Forest) -> Assignment:
    """Find the nearest entry of every part, walking down both trees at once; the lower entry wins a tie."""
    node = other = np.arange(len(parts.points))
    deepest, finest = len(parts.boxes) - 1, len(entries.boxes) - 1
    whole = []
    for step in range(max(deepest, finest) + 1):
        if 0 < step <= finest:
            node, other = np.repeat(node, 2), (2 * other[:, None] + [0, 1]).ravel()
        if 0 < step <= deepest:
            node, other = np.concatenate([2 * node, 2 * node + 1]), np.concatenate([other, other])
        order = np.argsort(node, kind="stable")
        node, other = node[order], other[order]
        level = min(step, deepest)
        (low, high), (near, far) = parts.boxes[level], entries.boxes[min(step, finest)]
        low, high, near, far = low[node], high[node], near[other], far[other]
        least = (np.maximum(np.maximum(near - high, low - far), 0) ** 2).sum(axis=1)
        most = (np.maximum(far - low, high - near) ** 2).sum(axis=1)
        if len(node):
            first = _starts(node)
            times = np.diff(np.append(first, len(node)))
            bound = np.repeat(np.minimum.reduceat(most, first), times)
            open_pairs = least <= bound
            if step >= finest:
                # Of the box's corners one is nearest to the entry against its rival; if that one is nearer to the rival, all are.
                places = np.where(most == bound, np.arange(len(node)), len(node))
                rival = near[np.repeat(np.minimum.reduceat(places, first), times)]
                corner = np.where(near > rival, high, low)
                open_pairs &= ((corner - near) ** 2).sum(axis=1) <= ((corner - rival) ** 2).sum(axis=1)
            node, other = node[open_pairs], other[open_pairs]
        if step >= finest:
            first = _starts(node)
            times = np.diff(np.append(first, len(node)))
            alone = np.repeat(times == 1, times)
            whole.append((level, node[alone], entries.rows.ravel()[other[alone]]))
            node, other = node[~alone], other[~alone]
    distance = np.zeros((len(node), parts.leaf), dtype=np.int64)
    for component in range(parts.points.shape[2]):
        distance += (parts.leaves[node, :, component] - entries.leaves[other, :, component]) ** 2
    ranked = distance * 256 + entries.rows.ravel()[other][:, None]
    first = _starts(node)
    best = np.minimum.reduceat(ranked, first, axis=0) % 256 if len(first) else ranked
    return Assignment(whole, node[first], best)


def entry_sums(parts: Forest, entries: Forest) -> np.ndarray:
    """Number and sum of the parts nearest to each entry: position, entry, 1 + component."""
    found = assign(parts, entries)
    size = int(entries.rows.max()) + 1
    out = np.zeros((len(parts.points) * size, parts.counted.shape[2]), dtype=np.int64)
    for level, nodes, nearest in found.whole:
        np.add.at(out, (nodes >> level) * size + nearest, parts.sums[level][nodes])
    position = found.leaves >> (len(parts.boxes) - 1)
    np.add.at(out, position[:, None] * size + found.entries, parts.counted[found.leaves])
    return out.reshape(len(parts.points), size, -1)


def codes_and_errors(parts: Forest, entries: Forest) -> tuple[np.ndarray, np.ndarray]:
    """For each row the nearest entry at every position, and the squared distances to these added up."""
    found = assign(parts, entries)
    nearest = np.zeros(parts.rows.shape, dtype=np.int64)
    for level, nodes, entry in found.whole:
        nearest.reshape(len(parts.points) << level, -1)[nodes] = entry[:, None]
    nearest.reshape(-1, parts.leaf)[found.leaves] = found.entries
    table = np.empty((len(entries.points), int(entries.rows.max()) + 1, entries.points.shape[2]), dtype=np.int64)
    np.put_along_axis(table, entries.rows[:, :, None], entries.points, axis=1)
    distance = ((parts.points - np.take_along_axis(table, nearest[:, :, None], axis=1)) ** 2).sum(axis=2)
    size = int(parts.rows.max()) + 1
    codes, errors = np.zeros((size, len(parts.points)), dtype=np.uint8), np.zeros((len(parts.points), size), dtype=np.int64)
    codes[parts.rows, np.arange(len(parts.points))[:, None]] = nearest
    np.put_along_axis(errors, parts.rows, distance, axis=1)
    return codes, errors.sum(axis=0)


def steps(vectors: np.ndarray) -> np.ndarray:
    """Whole steps of the components, rounded down, by part position, row and component; zeros fill the last parts up."""
    scaled = np.clip(np.floor(vectors.astype(np.float64) * SCALE), -FURTHEST, FURTHEST).astype(np.int64)
    scaled = np.pad(scaled, ((0, 0), (0, -scaled.shape[1] % PARTS)))
    return np.ascontiguousarray(scaled.reshape(len(scaled), PARTS, scaled.shape[1] // PARTS).transpose(1, 0, 2))


def grown_trees(vectors: DataFrame, dimension: int) -> DataFrame:
    """Trees over the parts of up to TREE_VECTORS vectors each, with the vectors' ids and labels."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TREE_VECTORS):
                part = batch.slice(at, TREE_VECTORS)
                values = part.column(2).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)
                tree = Forest.grow(steps(values), LEAF)
                lists = [pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column(c)) for c in (0, 1)]
                stored = [pa.array([a.astype(np.int32).tobytes()], pa.binary()) for a in (tree.rows, tree.points)]
                yield pa.RecordBatch.from_arrays([*lists, *stored], names=["vec_ids", "labels", "rows", "points"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("vec_id", "label", F.col("embedding").cast("array<double>")).mapInArrow(
        grow, f"vec_ids array<long>, labels array<{label}>, rows binary, points binary"
    )


def _stored(batch: pa.RecordBatch) -> Iterator[Forest]:
    for rows, points in zip(batch.column("rows"), batch.column("points")):
        rows = np.frombuffer(rows.as_py(), dtype=np.int32).reshape(PARTS, -1).astype(np.int64)
        yield Forest(np.frombuffer(points.as_py(), dtype=np.int32).reshape(*rows.shape, -1).astype(np.int64), rows, LEAF)


def moved_entries(trees: DataFrame, entries: np.ndarray) -> np.ndarray:
    """One round: put each entry in the middle of the parts nearest to it, rounded down; unused entries stay."""
    shape = (*entries.shape[:2], entries.shape[2] + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = Forest.grow(entries, 1), np.zeros(shape, dtype=np.int64)
        for batch in batches:
            for tree in _stored(batch):
                total += entry_sums(tree, known)
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel()[places])], names=["place", "total"])

    found = trees.select("rows", "points").mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    total = np.zeros(shape, dtype=np.int64)
    for row in found.collect():  # as many rows as the codebooks have numbers
        total.ravel()[row.place] = row.total
    count = total[:, :, :1]
    return np.where(count > 0, total[:, :, 1:] // np.maximum(count, 1), entries)


def coded(trees: DataFrame, entries: np.ndarray) -> DataFrame:
    """The code and error of every vector, with its label."""
    label = trees.schema["labels"].dataType.elementType.simpleString()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Forest.grow(entries, 1) if entries.size else None
        for batch in batches:
            for at, tree in enumerate(_stored(batch)):
                codes, errors = codes_and_errors(tree, known)
                own = batch.slice(at, 1)
                columns = [own.column(0).flatten(), own.column(1).flatten(), pa.array([c.tobytes().hex() for c in codes]), pa.array(errors)]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "code", "error"])

    return trees.mapInArrow(code, f"vec_id long, label {label}, code string, error long")


def compress(vectors: DataFrame, size: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Fit codebooks to all vectors and code each of them.

    Reads ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    Components become whole steps of 1 / SCALE, rounded down.  Codebooks start
    from the ``size`` (256 at most) vectors with the smallest vec_ids, ties by
    components, or from all if there are fewer.  Returns one row per vector
    (vec_id, label, code, error, label_error) and the codebooks (position,
    entry, component).  Vectors are left out if they are null or empty, hold a
    null or non-finite component, or have another dimension than most.
    Repeated rows each count.  ``label_error`` adds up the errors of one
    label, null labels together; it is null if the sum exceeds 64 bits.
    """
    value = F.col("embedding")
    sound = vectors.where(F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(value) > 0))
    common = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dimension = common.n if common else PARTS
    sound = sound.where(F.size("embedding") == dimension)
    first = sound.select("vec_id", "embedding").orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(size).collect()
    entries = steps(np.array([row.embedding for row in first], dtype=np.float64).reshape(-1, dimension))
    trees = cut_lineage(grown_trees(sound, dimension))
    for _ in range(rounds if first else 0):
        entries = moved_entries(trees, entries)
    found = cut_lineage(coded(trees, entries))
    errors = found.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return join_facts(found, errors, F.col("label").eqNullSafe(F.col("of"))).drop("of"), entries


def compressed_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes and errors of the whole ``embeddings`` table, with a digest of the codebooks."""
    codes, entries = compress(read_table(spark, sf_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, entries.ravel().tolist())).encode()).hexdigest()
    return codes.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
