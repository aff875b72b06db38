"""Exact duplicates by content-defined chunk recipes.

A text is cut where its own characters say so, so equal texts give equal
chunks.  Each distinct chunk crosses the network once, to verify that its
64-bit hash names no other chunk; from then on a document is the ordered
list of its chunk identifiers, and only these short lists are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.rows import WIDE_SPACES, join_facts, survivors
from shopstream.session import cut_lineage
from shopstream.sources.tables import read_table

#: Characters of a chunk at least and at most.
CHUNK_MIN, CHUNK_MAX = 1024, 8192
#: Hashes shared by different chunks that are told apart one by one; with more, every chunk goes by its digest.
MAX_CLASHES = 1000

#: A chunk ends after a space that follows two characters under 256 whose code leaves 4 when divided by 8.
_MARK = "".join(f"\\x{{{code:x}}}" for code in range(0x21, 0x100) if code % 8 == 4)
_CHUNK = f"(?s).{{{CHUNK_MIN},{CHUNK_MAX - 3}}}?[{_MARK}]{{2}} |.{{1,{CHUNK_MAX}}}"


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WIDE_SPACES, " ")


def chunks(text: Column) -> Column:
    """Cut a text into content-defined chunks; joined together they give the text again."""
    return F.regexp_extract_all(text, F.lit(_CHUNK), F.lit(0))


def clashing_hashes(docs: DataFrame) -> list[int]:
    """64-bit hashes that two different chunks of the corpus share, at most MAX_CLASHES + 1 of them."""
    chunk = docs.select(F.explode(chunks(normalised(F.col("text")))).alias("chunk"))
    distinct = chunk.select(F.xxhash64("chunk").alias("hash"), "chunk").distinct()
    return [row.hash for row in distinct.groupBy("hash").count().where("count > 1").limit(MAX_CLASHES + 1).collect()]


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group the documents whose texts are equal up to white space.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per row of ``docs``: doc_id, keep_id (the smallest doc_id of the
    group), group_size, kept, text_sha256 (of the normalised text) and
    n_chunks.  Null and empty texts are one group.  Of rows that repeat the
    smallest doc_id one is kept; a null doc_id is kept only when no other
    row of its group has one.  An empty table gives an empty result.
    """
    clashes = clashing_hashes(docs)

    def identifier(chunk: Column) -> Column:
        if len(clashes) > MAX_CLASHES:
            return F.sha2(chunk, 256)
        short = F.hex(F.xxhash64(chunk))
        return F.when(F.xxhash64(chunk).isin(clashes), F.sha2(chunk, 256)).otherwise(short) if clashes else short

    text = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    recipes = cut_lineage(
        text.select(
            "doc_id", F.sha2("text", 256).alias("text_sha256"), F.transform(chunks(F.col("text")), identifier).alias("recipe")
        )
    ).withColumn("row", F.monotonically_increasing_id())
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    groups = recipes.groupBy("recipe").agg(first, F.count("*").alias("group_size")).where("group_size > 1")
    return join_facts(recipes, groups, "recipe", "left").select(
        "doc_id",
        F.coalesce("first.doc_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("row") == F.col("first.row"), F.lit(True)).alias("kept"),
        "text_sha256",
        F.size("recipe").alias("n_chunks"),
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of equal texts, with the columns of ``docs``."""
    return survivors(docs, duplicate_groups(docs).where("kept"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document the one of equal text that stays, over the whole ``documents`` table."""
    return duplicate_groups(read_table(spark, sf_dir, "documents")).drop("n_chunks")


#: What exact_duplicates returns.
EXACT_DUPLICATES_SQL = r"""
WITH t AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, sha256(text) AS text_sha256
FROM t WINDOW w AS (PARTITION BY text)
"""
