"""Helpers on rows that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.session import cut_lineage

#: White space as the corpus operators read it: space, tab, line breaks, vertical tab, form feed.
SPACES = r"[\x20\x09-\x0D]+"
#: Runs of white space other than a single space; to make these single spaces is the same, with far fewer matches.
WIDE_SPACES = r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*"

#: Documents that are named to all tasks at most when rows are picked by doc_id; with more, texts are shuffled.
BROADCAST_IDS = 1_000_000

#: Bytes of rows that a task hands to Python at a time.
BATCH_BYTES = "8m"


def in_small_batches(df: DataFrame) -> DataFrame:
    """Let the session hand rows to Python in batches of BATCH_BYTES, so that long texts don't pile up in memory."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df


def number_rows(df: DataFrame, *order: str | Column, name: str = "row_number") -> tuple[DataFrame, int]:
    """Number all rows from 0 without gaps in the order of ``order``; also give the row count.

    Rows are dealt by range and sorted within each partition, so no task
    sees more than its share.  The rows are materialised before that, as
    finding the ranges reads them once more, and after it, as a recomputed
    split could fall elsewhere.  Only one
    count per partition reaches the driver.  Put a column with distinct
    values last in ``order`` if many rows tie on the others.
    """
    ordered = cut_lineage(cut_lineage(df).repartitionByRange(*order).sortWithinPartitions(*order))
    counts = {p: n for p, n in ordered.groupBy(F.spark_partition_id()).count().collect()}
    starts, total = [], 0
    for part in range(max(counts, default=0) + 1):
        starts.append(total)
        total += counts.get(part, 0)
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return ordered.withColumn(name, F.get(F.lit(starts), F.spark_partition_id()).cast("long") + within), total


def join_facts(rows: DataFrame, facts: DataFrame, on: str | list[str] | Column, how: str = "inner") -> DataFrame:
    """Join one row of facts per key to rows of which a large share may have the same key.

    Spark divides an oversized partition among tasks only if both sides of a
    join come straight from a shuffle.  Facts are aggregates, so they are
    materialised first.
    """
    return rows.join(cut_lineage(facts), on, how)


def survivors(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id occurs in ``kept``, one row for each doc_id and text, columns unchanged.

    Rows that share a doc_id but not their text are judged together: all stay if one of them does.
    Rows without a doc_id can't be told apart by it: they all stay if ``kept`` has a null, else they all go.
    """
    ids = cut_lineage(kept.select(F.col("doc_id").alias("__kept_id")).distinct())
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    found = docs.join(ids, docs["doc_id"].eqNullSafe(ids["__kept_id"]), "left_semi")
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return found
    alone = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    own = found.withColumns({"__alone": alone, "__text": F.sha2("text", 256)})
    return own.dropDuplicates(["doc_id", "__text", "__alone"]).drop("__text", "__alone")
