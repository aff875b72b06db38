"""Event-count summaries and the dashboard views built on them.

Counts are plain ``groupBy().count()`` aggregations: Spark combines them
map-side (partial aggregation), so a hot key such as the NULL category or
one crawler user costs one partial row per task, not a skewed shuffle.
NULL is a group like any other and counts every row, repeats included.

The summaries are small (one row per distinct key), so ranking them uses
``orderBy().limit()`` (a map-side top-k) or a window over the aggregated
rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUMMARY_NAMES = ("cat_l1", "brand", "event_type")


def events_by(clean: DataFrame, key: str) -> DataFrame:
    """Rows per distinct value of ``key`` (NULL a group), as (key, events)."""
    return clean.groupBy(key).agg(F.count(F.lit(1)).alias("events"))


def events_by_category(clean: DataFrame) -> DataFrame:
    """Events per top-level category, NULL kept apart from the empty string."""
    return events_by(clean, "cat_l1")


def events_by_brand(clean: DataFrame) -> DataFrame:
    """Events per cleaned brand; case and padding make separate groups."""
    return events_by(clean, "brand")


def events_by_type(clean: DataFrame) -> DataFrame:
    """Events per event type exactly as recorded."""
    return events_by(clean, "event_type")


def stacked_summaries(clean: DataFrame, names=SUMMARY_NAMES, by: tuple[str, ...] = ()) -> DataFrame:
    """All requested summaries in one pass, as (summary, key, events), for each group of the columns ``by``.

    Each clean row is unpivoted into one (summary, key) pair per summary and
    counted in a single aggregation, so the table is scanned once and
    shuffled once however many summaries are asked for.
    """
    pairs = F.array(*[F.struct(F.lit(n).alias("summary"), F.col(n).cast("string").alias("key")) for n in names])
    return (
        clean.select(*by, F.inline(pairs))
        .groupBy(*by, "summary", "key")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def event_type_share(by_type: DataFrame) -> DataFrame:
    """Each event type's fraction of all events, as the type chart shows it."""
    total = F.sum("events").over(Window.partitionBy())
    return by_type.select("event_type", "events", (F.col("events") / total).cast("double").alias("share"))


def _ranked(summary: DataFrame, key: str, name: str) -> DataFrame:
    return summary.select(F.lit(name).alias("summary"), F.col(key).cast("string").alias("key"), "events")


def stack(by_category: DataFrame, by_brand: DataFrame) -> DataFrame:
    """Separate category and brand summaries as one (summary, key, events) table."""
    return _ranked(by_category, "cat_l1", "cat_l1").unionByName(_ranked(by_brand, "brand", "brand"))


def _by_events():
    # Total order: most events first, ties broken by key with NULL last.
    return [F.desc("events"), F.asc_nulls_last("key")]


def rank_summaries(stacked: DataFrame) -> DataFrame:
    """Rank each summary of a stacked (summary, key, events) table by events.

    Ranks run 1..n within each summary without gaps; ties are broken by key
    so the order is total and repeatable.  The window only sees aggregated
    rows, one per distinct key.
    """
    w = Window.partitionBy("summary").orderBy(*_by_events())
    return stacked.select("summary", F.row_number().over(w).alias("rank"), "key", "events")


def sort_by_events(by_category: DataFrame, by_brand: DataFrame) -> DataFrame:
    """Rank the category and brand summaries by events, most first."""
    return rank_summaries(stack(by_category, by_brand))


def top_of_summaries(stacked: DataFrame, names=("cat_l1", "brand"), k: int = 10) -> DataFrame:
    """The ``k`` groups with most events of each named summary, ranked 1..k.

    A rank filter on the per-summary window lets Spark keep only the first
    ``k`` rows of each summary in every partition before the window's
    shuffle (a window group limit), over one aggregation of the input.
    """
    wanted = stacked.where(F.col("summary").isin(list(names)))
    return rank_summaries(wanted).where(F.col("rank") <= F.lit(k))


def top_summary_rows(by_category: DataFrame, by_brand: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` categories and top ``k`` brands by events."""
    return top_of_summaries(stack(by_category, by_brand), ("cat_l1", "brand"), k)


def event_type_preview(by_type: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` rows of the type summary in a stable order (type, NULL last)."""
    order = [F.asc_nulls_last("event_type")]
    first = by_type.orderBy(*order).limit(n)
    return first.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "event_type", "events")


def daily_event_counts(clean: DataFrame) -> DataFrame:
    """Events per calendar date and event type, matching the date partitions."""
    return clean.groupBy("date", "event_type").agg(F.count(F.lit(1)).alias("events"))


def ingest_validation_counts(raw: DataFrame, clean_cols: dict) -> DataFrame:
    """Data-quality counts of one raw export in a single pass.

    ``clean_cols`` maps each checked raw field to its clean expression.  A
    field is *missing* when the raw text is NULL and *bad* when the text is
    present but cleaning could not parse it.
    """
    checks = [
        ("time", "event_time", "event_ts"),
        ("product", "product_id", "product_id"),
        ("price", "price", "price"),
        ("user", "user_id", "user_id"),
        ("category_id", "category_id", "category_id_long"),
    ]
    projected = raw.select(
        *[F.col(r).isNull().alias(f"null_{n}") for n, r, _ in checks],
        *[(F.col(r).isNotNull() & clean_cols[c].isNull()).alias(f"bad_{n}") for n, r, c in checks],
        clean_cols["date"].alias("date"),
    )
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.col(f"null_{n}")).alias(f"null_{n}") for n, _, _ in checks]
    aggs += [F.count_if(F.col(f"bad_{n}")).alias(f"bad_{n}") for n, _, _ in checks]
    aggs += [F.countDistinct("date").alias("dates")]
    return projected.agg(*aggs)


def hourly_event_counts(clean: DataFrame) -> DataFrame:
    """Events per UTC hour and event type of rows with a parsed time."""
    timed = clean.where(F.col("event_ts").isNotNull())
    return timed.groupBy(F.date_trunc("hour", "event_ts").alias("hour_start"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )


def category_tree(clean: DataFrame) -> DataFrame:
    """Events, purchases and different users in total (level 0) and for each group of one, two and three category levels.

    Columns deeper than the level are null; a missing category is a group of
    its own on its level.  Rows are first counted per category and user, so
    the levels are built from these counts and no user is counted twice.
    """
    levels = ["cat_l1", "cat_l2", "cat_l3"]
    bought = F.count_if(F.col("event_type") == "purchase").alias("purchases")
    counts = clean.groupBy(*levels, "user_id").agg(F.count("*").alias("events"), bought)
    each = counts.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(len(levels)))))
    keys = [F.when(F.col("level") > n, F.col(name)).alias(name) for n, name in enumerate(levels)]
    users = each.groupBy("level", *keys, "user_id").agg(F.sum("events").alias("events"), F.sum("purchases").alias("purchases"))
    # The total has its row even without events.
    total = clean.sparkSession.range(1).select(
        F.lit(0).alias("level"), *(F.lit(None).cast("string").alias(name) for name in levels),
        F.lit(None).cast("long").alias("user_id"), F.lit(0).cast("long").alias("events"), F.lit(0).cast("long").alias("purchases"),
    )
    return users.union(total).groupBy("level", *levels).agg(
        F.sum("events").alias("events"), F.sum("purchases").alias("purchases"), F.count("user_id").alias("visitors")
    )
