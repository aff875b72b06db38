"""Rebuild conversations from messages that quote one another.

A reply repeats what it answers behind ``>`` marks, one more for each turn
that lies further back.  All lines of one depth form a passage.  What a
message says itself is the original; quotes of it are found by hash, as a
whole passage if lines were wrapped anew, else line by line if some were cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.rows import WIDE_SPACES, join_facts, number_rows
from shopstream.session import cut_lineage

#: The marks at the start of a quoted line.
MARKS = r"^(?:[ \t]*>)+"
#: Where a line ends, behind its line break.
LINE_ENDS = r"(?<=\n)|(?<=\r)(?!\n)"


def quoted_lines(text: Column) -> Column:
    """Depth and text of each line, white space as single spaces, and the line as written, with its line break."""
    marked = F.transform(
        F.split(F.coalesce(text, F.lit("")), LINE_ENDS),
        lambda line: F.struct(line.alias("written"), F.regexp_extract(line, MARKS, 0).alias("marks")),
    )
    return F.transform(
        marked,
        lambda line: F.struct(
            F.length(F.translate(line["marks"], " \t", "")).alias("depth"),
            F.trim(
                F.regexp_replace(F.substr(line["written"], F.length(line["marks"]) + 1), WIDE_SPACES, " ")
            ).alias("text"),
            line["written"].alias("written"),
        ),
    )


def _passages(lines: Column) -> Column:
    """Each line with its place if it is quoted, and the whole text of each depth without a place, in lower case."""
    worded = F.filter(lines, lambda line: line["text"] != "")
    depths = F.array_distinct(F.transform(worded, lambda line: line["depth"]))

    def passage(depth: Column, text: Column, place: Column) -> Column:
        return F.struct(depth.alias("depth"), F.lower(text).alias("text"), place.cast("int").alias("place"))

    def whole(depth: Column) -> Column:
        own = F.filter(lines, lambda line: (line["depth"] == depth) & (line["text"] != ""))
        return passage(depth, F.array_join(F.transform(own, lambda line: line["text"]), " "), F.lit(None))

    single = F.transform(lines, lambda line, at: passage(line["depth"], line["text"], F.when(line["depth"] > 0, at)))
    return F.array_distinct(F.concat(F.filter(single, lambda line: line["text"] != ""), F.transform(depths, whole)))


def _is_found_quote(line: Column, place: Column) -> Column:
    """Whether a line is quoted from an original; one without words goes with the others of its depth."""
    found = (
        F.array_contains("found_depths", line["depth"])
        | F.array_contains("found_places", place)
        | ((line["text"] == "") & F.array_contains("touched_depths", line["depth"]))
    )
    return (line["depth"] > 0) & F.coalesce(found, F.lit(False))


def link_quotes(messages: DataFrame) -> DataFrame:
    """Find what each message answers, take the quotes out of it, and put replies after their originals.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  A passage's original is the first turn of the conversation that
    says it unquoted.  A message answers the latest original, earlier than
    itself, among its passages of depth 1.  Returns one row per row:
    conv_id, turn, role, text (as written, without the quotes whose original
    was found and the empty lines they leave at its ends), parent_turn (null
    if it answers none), quoted_lines (all lines behind marks), depth (of its deepest quote with an earlier
    original, else 0) and position (from 0 in each conversation, by turn, so
    a reply comes after what it answers).  Null text counts as empty; rows
    without conv_id or turn have no parent; repeated rows each have a position.
    """
    # Texts are written once with an id for each row; after that only keys and hashes move, until texts meet their links.
    texts = messages.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("row"))
    rows = cut_lineage(texts)
    key = ["hash", "check"]

    # Lines are split once for both sides of the join.
    lines = rows.where("conv_id is not null").withColumn("lines", quoted_lines(F.col("text")))
    single = lines.select("row", "conv_id", "turn", F.explode(_passages(F.col("lines"))).alias("passage"))
    hashes = F.xxhash64("conv_id", "passage.text").alias("hash"), F.crc32("passage.text").alias("check")
    passages = cut_lineage(single.select("row", "turn", "passage.depth", "passage.place", *hashes))
    originals = passages.where("depth = 0").groupBy(*key).agg(F.min("turn").alias("origin"))
    found = join_facts(passages.where("depth > 0"), originals, key).where("origin < turn")
    links = found.groupBy("row").agg(
        F.max(F.when(F.col("depth") == 1, F.col("origin"))).alias("parent_turn"), F.max("depth").alias("depth"),
        F.collect_set("place").alias("found_places"), F.collect_set("depth").alias("touched_depths"),
        F.collect_set(F.when(F.col("place").isNull(), F.col("depth"))).alias("found_depths"),
    )
    keys = rows.select("row", "conv_id", "turn", F.xxhash64("role", "text").alias("mark"))
    numbered, _ = number_rows(keys, "conv_id", "turn", "mark", "row", name="number")
    first = numbered.groupBy(F.col("conv_id").alias("conv")).agg(F.min("number").alias("first"))
    placed = join_facts(numbered, first, F.col("conv_id").eqNullSafe(F.col("conv")))
    facts = placed.select("row", (F.col("number") - F.col("first")).alias("position")).join(links, "row", "left")
    own = F.filter("lines", lambda line, place: ~_is_found_quote(line, place))
    text = F.array_join(F.transform(own, lambda line: line["written"]), "")
    behind_marks = F.filter("lines", lambda line: (line["depth"] > 0) & (line["text"] != ""))
    return (
        rows.join(facts, "row")
        .withColumn("lines", quoted_lines(F.col("text")))
        .select(
            "conv_id", "turn", "role",
            F.when(F.col("found_places").isNull(), text).otherwise(F.btrim(text, F.lit("\r\n"))).alias("text"),
            "parent_turn",
            F.size(behind_marks).alias("quoted_lines"),
            F.coalesce("depth", F.lit(0)).alias("depth"),
            "position",
        )
    )
