"""Best-fit packing of tokenised documents into fixed-length training sequences.

Linear grouping: large pieces, sorted by length, fall into groups of equal
count; within a group every length counts as the longest one.  That leaves
few sizes, so good fillings can be found for many sequences at once.  Then
the real pieces take the places of their groups, and small pieces go where
they fit best.  All planning works on counts per length (at most as many as
a sequence has tokens), whatever the number of documents.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.rows import in_small_batches, number_rows
from shopstream.llm.tokens import token_ids
from shopstream.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
#: Groups of equal count that the large pieces fall into.
GROUPS = 128
#: Pieces under this share of a sequence count as small.
SMALL_SHARE = 1 / 16

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokens: int = SEQUENCE_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """Tokenise whole texts and cut those longer than a sequence.

    A document's ids end with END_OF_TEXT; null text counts as empty.  All
    pieces but the first have exactly ``tokens`` ids.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*token_ids(text.as_py() or "", vocabulary), END_OF_TEXT], dtype="<u4")
                ends = range(len(ids) % tokens or tokens, len(ids) + 1, tokens)
                for piece, end in enumerate(ends):
                    start = max(0, end - tokens)
                    rows.append((doc_id, piece, start if piece else 0, end - start, zlib.crc32(ids[start:end])))
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def _best_filling(room: int, sizes: list[int], left: list[int]) -> dict[int, int]:
    """Which groups, and how many of each, fill ``room`` best; larger pieces first among equals."""
    reached = [1]
    for size, count in zip(sizes, left):
        now = reached[-1]
        for _ in range(min(count, room // size)):
            now |= (now << size) & ((1 << (room + 1)) - 1)
        reached.append(now)
    rest, used = reached[-1].bit_length() - 1, {}
    for group in range(len(sizes) - 1, -1, -1):
        while not reached[group] >> rest & 1:
            rest -= sizes[group]
            used[group] = used.get(group, 0) + 1
    return used


def fill_large(counts: dict[int, int], tokens: int, groups: int = GROUPS) -> tuple[list[tuple[int, int, int]], int]:
    """Plan the sequences of large pieces, numbered in descending order of length.

    Returns runs (first piece, first sequence, sequences): the pieces from
    one run's first to the next run's first go to its sequences in turn.
    Also returns the number of sequences.
    """
    lengths = sorted(counts, reverse=True)
    ends = np.cumsum([counts[length] for length in lengths]) if lengths else np.zeros(1, dtype=int)
    total = int(ends[-1])
    bounds = sorted({round(total * g / groups) for g in range(groups + 1)})
    sizes = [lengths[int(np.searchsorted(ends, first, side="right"))] for first in bounds[:-1]]
    left = [b - a for a, b in zip(bounds, bounds[1:])]
    runs, sequences = [], 0
    for group in range(len(sizes)):
        while left[group]:
            left[group] -= 1
            used = _best_filling(tokens - sizes[group], sizes, left)
            left[group] += 1
            used[group] = used.get(group, 0) + 1
            times = min(left[g] // n for g, n in used.items())
            for g, n in used.items():
                runs.append((bounds[g + 1] - left[g], sequences, times))
                left[g] -= n * times
            sequences += times
    return sorted(runs), sequences


def fill_small(counts: dict[int, int], room: dict[int, int], tokens: int) -> tuple[list[tuple[int, int, int]], int]:
    """Plan where small pieces go, numbered in descending order of length: to the least room that holds them.

    ``room`` counts the sequences by free tokens; these are numbered in
    ascending order of it.  Runs as in ``fill_large``.
    """
    free, sequences = [], 0  # (free tokens, first sequence, sequences), ascending
    for size in sorted(room):
        free.append((size, sequences, room[size]))
        sequences += room[size]
    runs, piece = [], 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect.bisect_left(free, (length, -1, -1))
            if at == len(free):
                new = -(-left // (tokens // length))
                free.append((tokens, sequences, new))
                sequences += new
            size, first, many = free.pop(at)
            take = min(left, many)
            runs.append((piece, first, take))
            if many > take:
                free.insert(at, (size, first + take, many - take))
            if size > length:
                bisect.insort(free, (size - length, first, take))
            piece, left = piece + take, left - take
    return runs, sequences


def _placed(pieces: DataFrame, runs: list[tuple[int, int, int]]) -> DataFrame:
    """Look up each numbered piece's sequence in the runs of a plan."""
    first, sequence, many = np.array(runs or [(0, 0, 1)], dtype=np.int64).T

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        run = np.searchsorted(first, number, side="right") - 1
        return pd.Series(sequence[run] + (number - first[run]) % many[run])

    return pieces.withColumn("sequence_id", place("number"))


def pack(docs: DataFrame, tokens: int = SEQUENCE_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """Pack all documents into few sequences of at most ``tokens`` tokens.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and
    offset (the piece's place in its sequence, without gaps).  Null or empty
    text gives one piece with only END_OF_TEXT; repeated rows are packed
    each; an empty table gives no rows.
    """
    pieces = token_pieces(docs, tokens, vocabulary)
    numbered, _ = number_rows(pieces, F.desc("length"), F.xxhash64("doc_id", "piece", "ids_crc32"), name="number")
    counts = {row.length: row["count"] for row in numbered.groupBy("length").count().collect()}
    small = max(1, int(tokens * SMALL_SHARE))
    large_counts = {length: n for length, n in counts.items() if length > small}
    runs, _ = fill_large(large_counts, tokens)
    large = _placed(numbered.where(F.col("length") > small), runs)
    sequences, _ = number_rows(
        large.groupBy("sequence_id").agg(F.sum("length").alias("used")), F.desc("used"), "sequence_id", name="rank"
    )
    room = {tokens - row.used: row["count"] for row in sequences.groupBy("used").count().collect()}
    runs, _ = fill_small({length: n for length, n in counts.items() if length <= small}, room, tokens)
    skipped = sum(large_counts.values())
    rest = _placed(numbered.where(F.col("length") <= small).withColumn("number", F.col("number") - skipped), runs)
    ranked = large.join(sequences.select("sequence_id", "rank"), "sequence_id").withColumn("sequence_id", F.col("rank"))
    both = ranked.drop("rank").unionByName(rest)
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "number").rowsBetween(Window.unboundedPreceding, -1)
    return both.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id",
        F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place every document of the ``documents`` table in sequences of 1024 tokens."""
    return pack(read_table(spark, sf_dir, "documents"))
