"""Near-duplicate documents: all pairs whose word shingles overlap by 80 %.

A prefix join: under one order of all shingles, rare ones first, two sets
that overlap enough share a shingle in their first few.  Documents with the
same number of shingles and the same prefix form one group, and only groups
meet in the join.  What it finds is verified on whole texts.

Copies come in thousands, so the pairs themselves are never all listed.  At
first each group is compared with one other per shingle, the one where the
shingle comes earliest; after that only pairs that aren't connected yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.components import connected_components
from shopstream.llm.rows import in_small_batches, join_facts, survivors
from shopstream.llm.words import hash_words, mix, rolling, slices
from shopstream.session import cut_lineage
from shopstream.sources.tables import read_table

SHINGLE_WORDS = 5
#: Overlap that links two documents, in hundredths of their union.
LINK_PERCENT = 80
#: Slots that count shingles by the first bits of their hash (one byte each to every task), and slots added up together.
SLOTS = 1 << 21
BLOCK_SLOTS = 1 << 12
SLOT_SHIFT = np.uint64(64 - SLOTS.bit_length() + 1)
#: Counts are told apart by this part of a binary digit.
SIXTHS = 6
#: Pairs whose shingles a task holds at a time.
PAIRS_AT_ONCE = 64
#: Documents that are named to all tasks at most, so that only their rows are shuffled; with more, all rows are.
BROADCAST_IDS = 1_000_000


def _shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """The distinct shingle hashes of each text that has words, in ascending order."""
    for first, data, offsets in slices(texts):
        hashes, rows, _, _ = hash_words(data, offsets, lower=True)
        runs = rolling(hashes, SHINGLE_WORDS)
        for row, (start, end) in enumerate(zip(rows[:-1].tolist(), rows[1:].tolist())):
            if end - start >= SHINGLE_WORDS:
                yield first + row, np.unique(runs[start : end - SHINGLE_WORDS + 1])
            elif end > start:
                yield first + row, rolling(hashes[start:end], end - start, salt=end - start << 8)


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """In how many documents the shingles of each hash slot occur, in SIXTHS of binary digits.

    Each task counts all its documents in one table of fixed size, and the
    tables are added up block by block.  Shingles that share a slot count
    together, which can only make the order worse, never a result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for _, shingles in _shingle_sets(batch.column(0)):
                table[shingles >> SLOT_SHIFT] += 1
        yield from _blocks({at: part for at, part in enumerate(table.reshape(-1, BLOCK_SLOTS)) if part.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = np.frombuffer(part.as_buffer(), dtype=np.int64)
                blocks[at] = blocks[at] + part if at in blocks else part
        yield from _blocks(blocks)

    schema = "block int, counts binary"
    blocks = in_small_batches(docs).select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema)
    table = np.zeros((SLOTS // BLOCK_SLOTS, BLOCK_SLOTS), dtype=np.uint8)
    for row in blocks.toLocalIterator():
        table[row.block] = SIXTHS * np.log2(np.frombuffer(row.counts, dtype=np.int64) + 1.0)
    return table.ravel()


def _blocks(blocks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for at, part in blocks.items():
        yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([part.tobytes()], pa.binary())], names=["block", "counts"])


def _digest(shingles: np.ndarray) -> str:
    """128 bits that name a set of shingles."""
    mixed = mix(shingles ^ np.uint64(len(shingles)))
    return f"{int(np.bitwise_xor.reduce(mix(shingles))):016x}{int(mixed.sum()):016x}"


def shingle_prefixes(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """Each document's shingle count and its first shingles in the common order, with digests of these and of all.

    Of n shingles, the prefix has as many as a linked document can lack, and
    one more.
    """
    known = docs.sparkSession.sparkContext.broadcast(counts)

    def prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = known.value
        for batch in batches:
            ids = batch.column(0)
            rows, sizes, wholes, heads = [], [], [], []
            for row, shingles in _shingle_sets(batch.column(1)):
                n = len(shingles)
                head = n - -(-n * LINK_PERCENT // 100) + 1
                wholes.append(_digest(shingles))
                shingles = shingles[np.argsort(counts[shingles >> SLOT_SHIFT], kind="stable")]
                rows.append(row)
                sizes.append(n)
                heads.append(shingles[:head])
            ends = np.cumsum([0, *map(len, heads)]).astype(np.int32)
            flat = np.concatenate([*heads, np.zeros(0, dtype=np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array(rows, pa.int64())), pa.array(sizes, pa.int64()), pa.array(wholes, pa.string()),
                    pa.array(map(_digest, heads), pa.string()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                ],
                names=["doc_id", "n", "whole", "head", "prefix"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(
        prefix, "doc_id long, n long, whole string, head string, prefix array<long>"
    )


def verified_links(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the distinct ``pairs (a, b)`` of doc_ids whose whole texts overlap enough."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, PAIRS_AT_ONCE):
                batch = whole.slice(at, PAIRS_AT_ONCE)
                one, two = (dict(_shingle_sets(batch.column(c))) for c in (2, 3))
                keep = []
                for row in one.keys() & two.keys():
                    both = len(np.intersect1d(one[row], two[row], assume_unique=True))
                    if 100 * both >= LINK_PERCENT * (len(one[row]) + len(two[row]) - both):
                        keep.append(row)
                yield batch.select(["a", "b"]).take(pa.array(sorted(keep), pa.int64()))

    pairs = cut_lineage(pairs)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    ids = cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    if ids.count() <= BROADCAST_IDS:
        texts = texts.join(F.broadcast(ids), "id", "left_semi")
    first, second = (texts.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(judge, "a long, b long")


def _close_in_size(n: str, m: str) -> Column:
    return (F.col(n) * 100 >= F.col(m) * LINK_PERCENT) & (F.col(m) * 100 >= F.col(n) * LINK_PERCENT)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Give each document the component it belongs to when similar documents are linked.

    Reads ``doc_id`` and ``text``; other columns are ignored.  A document's
    set holds its distinct 5-word shingles, lower-case in A-Z; one with
    fewer words has its whole sequence as its only shingle.  Returns doc_id,
    n_shingles and component_id, the smallest doc_id that links reach.
    Documents without words are linked with nothing.  Rows without a doc_id
    have no component; repeated rows each give a row.
    """
    prefixes = cut_lineage(shingle_prefixes(docs, shingle_counts(docs)))
    names = prefixes.select("doc_id", "n", "whole", "head")
    members = names
    for key, first_id in (("whole", "set_id"), ("head", "group_id")):
        shared_key = names.groupBy("n", key).agg(F.min("doc_id").alias(first_id), F.count("*").alias("rows")).where("rows > 1")
        members = join_facts(members, shared_key.drop("rows"), ["n", key], "left").withColumn(first_id, F.coalesce(first_id, "doc_id"))
    members = cut_lineage(members.select("doc_id", "n", "set_id", "group_id"))
    grouped = members.where("doc_id = set_id").select("doc_id", "n", "group_id").distinct()

    first = members.where("doc_id = group_id").select("doc_id")
    if first.count() <= BROADCAST_IDS:
        first = F.broadcast(first)
    shingles = prefixes.join(first, "doc_id", "left_semi").select(
        F.col("doc_id").alias("group_id"), "n", F.posexplode("prefix").alias("place", "shingle")
    )
    shared = shingles.groupBy("shingle").agg(F.min_by("group_id", "place").alias("hub"), F.count("*").alias("groups"))
    shared = join_facts(shingles, shared.where("groups > 1"), "shingle")
    shared = cut_lineage(shared.select("shingle", "group_id", "place", "hub"))

    hubs = shared.where("group_id <> hub").groupBy("group_id", "hub").count()
    best = hubs.groupBy("group_id").agg(F.max_by("hub", "count").alias("hub"))
    inside = grouped.where("doc_id <> group_id").select(F.col("doc_id").alias("a"), F.col("group_id").alias("b"))
    links = cut_lineage(verified_links(docs, inside.union(best.select("group_id", "hub")).distinct()))
    parts = cut_lineage(connected_components(links))

    # Pairs that aren't connected yet, by document: members of a group may differ beyond the prefix.
    part_of = grouped.join(parts, grouped["doc_id"] == parts["node"], "left").select(
        "doc_id", "n", "group_id", F.coalesce("component", "doc_id").alias("part")
    )
    # A group's own id stands for the start of its prefix, which no other group may share but all its members do.
    apart = part_of.groupBy("group_id").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    starts = apart.select(F.col("group_id").alias("shingle"), "group_id", F.lit(0).alias("place"))
    keys = shared.select("shingle", "group_id", "place").union(starts)
    open_rows = keys.join(part_of, "group_id").select("shingle", "place", "n", "doc_id", "part")
    split = open_rows.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    open_rows = cut_lineage(join_facts(open_rows, split.select("shingle"), "shingle"))
    other = open_rows.select("shingle", *(F.col(c).alias(f"{c}2") for c in ("place", "n", "doc_id", "part")))
    room = F.least(F.col("n") - F.col("place"), F.col("n2") - F.col("place2"))
    enough = room * (100 + LINK_PERCENT) >= (F.col("n") + F.col("n2")) * LINK_PERCENT
    left = open_rows.join(other, "shingle").where((F.col("part") < F.col("part2")) & _close_in_size("n", "n2") & enough)
    more = verified_links(docs, left.select(F.col("doc_id").alias("a"), F.col("doc_id2").alias("b")).distinct())
    parts = connected_components(links.union(more))

    whole = members.join(parts, members["set_id"] == parts["node"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "set_id").alias("component_id")
    )
    ids = docs.select(F.col("doc_id").cast("long"))
    return ids.join(whole.distinct(), "doc_id", "left").select(
        "doc_id", F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each component, the one with the smallest doc_id, with the columns of ``docs``."""
    return survivors(docs, near_duplicates(docs).where("doc_id <=> component_id"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate component of every document of the ``documents`` table."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
