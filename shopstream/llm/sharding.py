"""Reproducible shuffle of a corpus into shards of equal row counts.

A Feistel network is a permutation of numbers that needs no table: from a
document's row number it gives the place in the shuffled corpus, and from a
place the row number.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.rows import number_rows
from shopstream.sources.tables import read_table

SHARDS = 24
SEED = 42
ROUNDS = 4


def _mix(half: np.ndarray, key: int) -> np.ndarray:
    """A well-spread 64-bit value of each number and the key."""
    x = half ^ np.uint64(key)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def permute(numbers: np.ndarray, total: int, seed: int = SEED, inverse: bool = False) -> np.ndarray:
    """Map the numbers under ``total`` one to one onto themselves in shuffled order.

    The network permutes the next even power of two; a number that leaves
    the range walks on along its cycle until it is back, which takes under
    four turns on average.
    """
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = [int(k) for k in np.random.default_rng(seed).integers(1, 2**63, ROUNDS)]
    out = np.array(numbers, dtype=np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        if inverse:
            for key in reversed(keys):
                left, right = right ^ (_mix(left, key) & mask), left
        else:
            for key in keys:
                left, right = right, left ^ (_mix(right, key) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= np.uint64(total)]
    return out.astype(np.int64)


def shard_rows(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Shuffle all rows and deal them to shards whose row counts differ by one at most.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Rows are
    numbered by doc_id (ties by text, then in any order), so the same table
    and seed give the same shards however it is stored.  Returns doc_id,
    size (UTF-8 bytes of the text, none for null, plus 8), text_crc32,
    row_number, shard and slot (from 0 without gaps in each shard).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    numbered, total = number_rows(rows, "doc_id", "text_hash")

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), total, seed))

    return numbered.withColumn("place", place("row_number")).select(
        "doc_id", "size", "text_crc32", "row_number",
        (F.col("place") % shards).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).alias("slot"),
    )


def row_at(shard: int, slot: int, total: int, shards: int = SHARDS, seed: int = SEED) -> int:
    """The row number that lies at a shard's slot."""
    return int(permute(np.array([slot * shards + shard]), total, seed, inverse=True)[0])


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal the whole ``documents`` table into 24 shards by row count."""
    none = F.lit(None).cast("int")
    return shard_rows(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", none.alias("grown_shard")
    )
