"""Remove long passages that occur more than once in a corpus.

Seed and extend.  Of every window of words one short run of words, its seed,
is chosen by hash, so equal windows have equal seeds.  Neighbouring windows
with the same seed form a stretch: the seed extended both ways.  Stretches
meet only where their seeds are equal.  Equal stretches are repeats from end
to end; where just part of a stretch is repeated, its windows are compared
one by one.  Counting equal stretches, instead of pairing them, keeps the
work in proportion to the text however often a passage occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.rows import join_facts
from shopstream.llm.words import hash_words, powers, rolling, slices
from shopstream.session import cut_lineage
from shopstream.sources.tables import read_table

#: Words of the shortest passage that counts as repeated.
WINDOW_WORDS = 35
#: Words of a seed.
SEED_WORDS = 12

_WEIGHT = 0x2545F4914F6CDD1D


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


def _stretches(hashes: np.ndarray, rows: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """Stretches of all texts of a slice: row, start (first word in the text), windows, seed, digest, repeats.

    ``repeats`` tells whether the seed occurs twice within the stretch, which may then repeat itself.
    """
    seeds = rolling(hashes, SEED_WORDS)
    per_window = window - SEED_WORDS + 1
    least = _sliding_min(seeds, per_window)
    sizes = np.maximum(np.diff(rows) - window + 1, 0)
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(row)) + np.repeat(rows[:-1] - (np.cumsum(sizes) - sizes), sizes)
    chosen = least[at]
    new = np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1])]) if len(at) else np.zeros(0, dtype=bool)
    first = np.flatnonzero(new)
    windows = np.diff(np.concatenate([first, [len(at)]]))
    row, start, seed = row[first], at[first], chosen[first]
    length = windows + per_window - 1
    before = np.cumsum(length) - length
    places = np.arange(length.sum()) + np.repeat(start - before, length)
    times = np.add.reduceat(seeds[places] == np.repeat(seed, length), before) if len(first) else length
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(seeds * powers(_WEIGHT, len(seeds)))])
    digest = (sums[start + length] - sums[start]) * powers(pow(_WEIGHT, -1, 2**64), len(seeds) + 1)[start]
    return {
        "row": row, "start": start - rows[row], "windows": windows, "seed": seed,
        "digest": digest ^ (windows.astype(np.uint64) << np.uint64(48)), "repeats": (times > 1).astype(np.int64),
    }


def stretches(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Every stretch of the whole texts; texts shorter than a window have none."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, data, offsets in slices(batch.column(1)):
                hashes, rows, _, _ = hash_words(data, offsets, lower=False)
                if len(hashes) < window:
                    continue
                found = _stretches(hashes, rows, window)
                columns = {"doc_id": ids[first + found.pop("row")], **found}
                yield pa.RecordBatch.from_pydict({name: pa.array(c.view(np.int64)) for name, c in columns.items()})

    return docs.mapInArrow(cut, "doc_id long, start long, windows long, seed long, digest long, repeats long")


def _single_windows(texts: DataFrame, window: int) -> DataFrame:
    """The windows of the stretches in column ``parts``, each with a digest of its words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = batch.column(0), batch.column(2)
            busy = np.flatnonzero(parts.is_valid().to_numpy(zero_copy_only=False))
            out: list[tuple[np.ndarray, ...]] = []
            for first, data, offsets in slices(batch.column(1).take(pa.array(busy))):
                hashes, rows, _, _ = hash_words(data, offsets, lower=False)
                digests = rolling(hashes, window).view(np.int64)
                for row in range(len(offsets) - 1):
                    place = int(busy[first + row])
                    for part in parts[place].as_py():
                        start = np.arange(part["start"], part["start"] + part["windows"])
                        same = [np.full(len(start), x) for x in (ids[place].as_py(), part["seed"], part["settled"])]
                        out.append((same[0], start, same[1], digests[rows[row] + start], same[2]))
            if out:
                names = ["doc_id", "start", "seed", "digest", "settled"]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=names)

    return texts.mapInArrow(cut, "doc_id long, start long, seed long, digest long, settled long")


def _without(texts: DataFrame) -> DataFrame:
    """Drop the words of the spans in column ``spans``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, words, removed = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                all_words = (text.as_py() or "").encode(errors="replace").split()
                stays = np.ones(len(all_words), dtype=bool)
                for span in spans.as_py() or ():
                    stays[span["start"] : span["end"]] = False
                words.append(len(all_words))
                removed.append(len(all_words) - int(stays.sum()))
                kept.append(b" ".join(compress(all_words, stays.tolist()) if removed[-1] else all_words).decode())
            columns = [batch.column(0), pa.array(kept, pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "n_words", "n_removed"])

    return texts.mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word that lies in a passage of ``window`` words which also starts elsewhere.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Words are runs
    of characters other than ASCII white space, compared as they are.  All
    copies go, the first included; a passage may also repeat within one
    document.  Returns doc_id, text (the words that stay, joined by one
    space), n_words and n_removed.  Null and empty texts have no words.  Rows
    without a doc_id keep all their words; rows that share one are documents
    of their own.  ``window`` is SEED_WORDS at least.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    if texts.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return _remove_by_id(texts, window)
    rows = cut_lineage(texts.withColumn("row", F.monotonically_increasing_id()))
    left = _remove_by_id(rows.select(F.when(F.col("doc_id").isNotNull(), F.col("row")).alias("doc_id"), "text"), window)
    ids = rows.where("doc_id is not null").select("row", F.col("doc_id").alias("id"))
    return left.join(ids, F.col("doc_id") == F.col("row"), "left").select(F.col("id").alias("doc_id"), "text", "n_words", "n_removed")


def _remove_by_id(texts: DataFrame, window: int) -> DataFrame:
    """Remove repeated passages from ``texts (doc_id, text)``, where no doc_id but null occurs twice."""
    found = stretches(texts.where("doc_id is not null"), window)
    seeds = found.groupBy("seed").agg(
        F.count("*").alias("times"), F.max("repeats").alias("own"), (F.min("digest") != F.max("digest")).alias("mixed")
    )
    hits = cut_lineage(join_facts(found, seeds.where("times > 1 or own = 1").drop("times"), "seed"))

    whole = hits.groupBy("seed", "digest").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start")).alias("first"))
    judged = cut_lineage(join_facts(hits, whole, ["seed", "digest"]))
    spans = judged.where("copies > 1").select("doc_id", "start", (F.col("start") + F.col("windows") - 1 + window).alias("end"))

    # One stretch stands for all equal ones when windows are compared; those are settled already.
    open_parts = judged.where("(mixed or own = 1) and first.doc_id = doc_id and first.start = start")
    part = F.struct("start", "windows", "seed", (F.col("copies") > 1).cast("long").alias("settled"))
    parts = open_parts.groupBy("doc_id").agg(F.collect_list(part).alias("parts"))
    # Not materialised: within one query, texts are shuffled by doc_id once for both joins.
    single = _single_windows(texts.join(parts, "doc_id", "left"), window)
    again = single.groupBy("seed", "digest").agg((F.count("*") + F.sum("settled")).alias("times")).where("times > 1")
    more = single.where("settled = 0").join(again, ["seed", "digest"]).select("doc_id", "start", (F.col("start") + window).alias("end"))

    marked = spans.union(more).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return _without(texts.join(marked, "doc_id", "left"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word counts and digest of each document of the ``documents`` table after repeated passages are gone."""
    left = remove_repeats(read_table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
