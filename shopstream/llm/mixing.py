"""Mix sources to target weights by raking.

Each document belongs to a cell: its source, language and topic.  Iterative
proportional fitting scales the cells' token counts in turn to the target
shares of the sources, of the languages and of the topics, until all three
hold at once.  Documents are then drawn with their cell's probability, or
repeated where a cell has fewer tokens than it should give.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.session import cut_lineage
from shopstream.sources.tables import read_table

MARGINS = ("source", "lang", "topic")
#: Turns over all margins; each turn cuts what is off by a large factor.
TURNS = 8
#: Default targets are the natural shares to this power, which lifts what is rare.
TEMPER = 0.8
#: Share of all tokens to keep, before cells that are short of documents.
KEEP = 0.8
#: Cells that are sent to all tasks at most; with more, documents are shuffled to their cells.
BROADCAST_CELLS = 100_000
#: A text belongs to the first topic of which it holds a marker, as written here.
TOPICS = {
    "legal": ("icense", "icence", "opyright", "arranty"),
    "code": (";\n", "{\n", "import ", "return "),
    "web": ("http://", "https://", "www."),
}
OTHER_TOPIC = "general"


def topic(text: Column, topics: dict[str, tuple[str, ...]] | None = None) -> Column:
    """Name the topic of a text by the markers it contains."""
    held = {
        name: reduce(Column.__or__, (F.contains(text, F.lit(marker)) for marker in markers))
        for name, markers in (topics or TOPICS).items()
    }
    return F.coalesce(*(F.when(found, F.lit(name)) for name, found in held.items()), F.lit(OTHER_TOPIC))


def with_cells(docs: DataFrame, topics: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Add ``topic`` and ``tokens`` (words between white space) of whole texts."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    return docs.withColumns({"topic": topic(F.col("text"), topics), "tokens": words})


def rake(cells: DataFrame, targets: dict[str, dict[str, float]] | None = None, turns: int = TURNS) -> DataFrame:
    """Add ``raked`` to cells (source, lang, topic, tokens): their tokens after fitting to the targets.

    ``targets`` gives shares by margin and value; values left out get 0.
    Margins left out get tempered natural shares.  The total stays the same,
    unless targets ask for values that no cell has.  Null is a value of its own.
    """
    targets = targets or {}
    held = {m: F.sum("tokens").over(Window.partitionBy(m)) for m in MARGINS}
    cells = cells.withColumns({f"{m}_held": held[m] for m in MARGINS})
    parts = {m: F.sum(F.col("tokens") * F.pow(f"{m}_held", F.lit(TEMPER - 1))).alias(m) for m in MARGINS}
    sums = cells.where("tokens > 0").agg(F.sum("tokens").alias("tokens"), *parts.values()).first()
    total = float(sums.tokens or 0)
    cells = cells.withColumn("raked", F.col("tokens").cast("double"))
    for _ in range(turns):
        for m in MARGINS:
            if m in targets:
                shares = F.create_map(*(F.lit(x) for pair in targets[m].items() for x in pair))
                share = F.coalesce(shares[F.col(m)], F.lit(0.0)) / sum(targets[m].values())
            else:
                share = F.pow(f"{m}_held", F.lit(TEMPER)) / F.lit(float(sums[m] or 1))
            now = F.sum("raked").over(Window.partitionBy(m))
            cells = cells.withColumn("raked", F.when(now > 0, F.col("raked") * share * total / now).otherwise(0.0))
    return cells.drop(*(f"{m}_held" for m in MARGINS))


def _draw(seed: int) -> Column:
    """A number from 0 to below 1 for each document."""
    return F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))


def mix(
    docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, keep: float = KEEP, seed: int = 0,
    topics: dict[str, tuple[str, ...]] | None = None,
) -> DataFrame:
    """Decide for each document whether it is drawn, so that the tokens meet the target shares.

    Needs ``doc_id``, ``text``, ``source`` and ``lang``.  Adds topic, tokens,
    probability, drawn and weight to the columns of ``docs`` (replacing any of
    these names).  A cell that would need more tokens than it has is kept
    whole, and its weight above 1 says how often to repeat its documents; other
    documents have weight 1.  The draw depends on doc_id, text and seed alone.
    Empty texts have no tokens and follow their cell.
    """
    rows = with_cells(docs.drop("topic", "tokens", "probability", "drawn", "weight"), topics)
    cells = cut_lineage(rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")))
    rates = cut_lineage(
        rake(cells, targets).select(
            *(F.col(m).alias(f"__{m}") for m in MARGINS),
            F.when(F.col("tokens") > 0, F.col("raked") * keep / F.col("tokens")).otherwise(keep).alias("__rate"),
        )
    )
    if rates.count() <= BROADCAST_CELLS:
        rates = F.broadcast(rates)
    same = [F.col(m).eqNullSafe(F.col(f"__{m}")) for m in MARGINS]
    return (
        rows.join(rates, same)
        .withColumn("probability", F.least("__rate", F.lit(1.0)))
        .withColumn("drawn", _draw(seed) < F.col("probability"))
        .withColumn("weight", F.greatest("__rate", F.lit(1.0)))
        .drop("__rate", *(f"__{m}" for m in MARGINS))
    )


def draw_mixture(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents drawn for the mixture, each as often as its weight says, with the columns of ``docs``.

    A weight of 1.4 gives one row, and a second one for 40 % of the documents.
    All columns keep their values, whatever their names.
    """
    times = F.ceil(F.col("weight") - _draw(seed)).cast("int")
    rows = docs.select("doc_id", "text", "source", "lang", F.struct(*docs.columns).alias("__row"))
    return mix(rows, seed=seed).where("drawn").select("__row", F.explode(F.sequence(F.lit(1), times))).select("__row.*")


def document_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a mixture from the whole ``documents`` table with tempered shares of source, language and topic."""
    return mix(read_table(spark, sf_dir, "documents")).select(
        "doc_id", *MARGINS, "tokens", "probability", "drawn", "weight"
    )
