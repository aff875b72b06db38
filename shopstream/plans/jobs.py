"""The batch jobs: ingest, train-and-recommend, the summary report and re-delivery.

Jobs take explicit locations (any Hadoop-compatible URI) and pin the session
to UTC.  They parse the raw export once, write the clean table, and compute
everything else from what was written, so no stage re-reads CSV text.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.functions.cleaning import clean_events
from shopstream.operators import ratings as RT
from shopstream.operators import recommender as M
from shopstream.operators import stored_recs as R
from shopstream.operators import summaries as S
from shopstream.operators.stored_sketches import store_days
from shopstream.schemas import MODEL_LIST
from shopstream.session import cut_lineage, path_exists, use_utc
from shopstream.sources.csv_events import read_event_csv, read_with_fallback
from shopstream.sources.event_table import date_versions, read_clean_events, replace_dates, write_clean_events
from shopstream.sources.recs_files import read_rec_files, write_recs_json
from shopstream.sources.summaries_io import read_summary_csv, write_summary_csv

log = logging.getLogger(__name__)

# Folder name of each summary under the summaries location, by key column.
SUMMARY_FOLDERS = {"cat_l1": "agg_by_cat", "brand": "agg_by_brand", "event_type": "agg_by_type"}


def summary_path(root: str, key: str) -> str:
    """Folder of one summary under the summaries location."""
    return f"{root.rstrip('/')}/{SUMMARY_FOLDERS[key]}"


def write_summaries(clean: DataFrame, summaries_root: str) -> None:
    """Write the three event-count summaries, each as one headed CSV file.

    All three come from one scan and one aggregation of the clean table; the
    aggregated rows (one per distinct key) are kept for the three writes.
    """
    _write_stacked(S.stacked_summaries(clean), summaries_root)


def _write_stacked(stacked: DataFrame, summaries_root: str) -> None:
    stacked = stacked.persist()
    try:
        for key in S.SUMMARY_NAMES:
            one = stacked.where(F.col("summary") == key).select(F.col("key").alias(key), "events")
            order = None if key == "event_type" else [F.desc("events"), F.asc_nulls_last(key)]
            write_summary_csv(one, summary_path(summaries_root, key), order)
    finally:
        stacked.unpersist()


def ingest_clean_job(
    spark: SparkSession, source: str, fallback: str | None, table_path: str, summaries_root: str
) -> DataFrame:
    """Clean the raw export into the date-partitioned table and write the summaries.

    The source is headed CSV read with the nine-string schema; the fallback
    is used only when the source is missing or unreachable.  A rerun replaces
    the table and the summaries.  Returns the written table, read back.
    """
    use_utc(spark)
    write_clean_events(clean_events(read_raw_export(spark, source, fallback)), table_path)
    written = read_clean_events(spark, table_path)
    write_summaries(written, summaries_root)
    return written


def refresh_summaries(spark: SparkSession, table_path: str, counts_path: str, summaries_root: str) -> list[str | None]:
    """Bring the written summaries up to date after any change of the event table.

    Counts are stored per date in ``counts_path``, with the version of the
    date's files that they come from.  Only dates whose version changed are
    counted again, so it doesn't matter which job or stream changed them, and
    a refresh that was stopped is simply repeated.  Returns these dates.
    """
    use_utc(spark)
    versions = date_versions(spark, table_path)
    known: dict[str | None, str] = {}
    if path_exists(spark, counts_path):
        rows = spark.read.parquet(counts_path).select(F.col("date").cast("string"), "version").distinct().collect()
        known = {row.date: row.version for row in rows}
    changed = [date for date, version in versions.items() if known.get(date) != version]
    if changed:
        marks = spark.createDataFrame([(date, versions[date]) for date in changed], "day string, version string")
        dates = F.col("date").isin([dt.date.fromisoformat(date) for date in changed if date])
        events = read_clean_events(spark, table_path).where(dates | F.col("date").isNull() if None in changed else dates)
        counts = S.stacked_summaries(events, by=("date",))
        store_days(counts.join(F.broadcast(marks), F.col("date").cast("string").eqNullSafe(F.col("day"))).drop("day"), counts_path)
    total = spark.read.parquet(counts_path).groupBy("summary", "key").agg(F.sum("events").alias("events"))
    _write_stacked(total, summaries_root)
    return changed


def ingest_landing(spark: SparkSession, landing_path: str, table_path: str) -> DataFrame:
    """Ingest every landed CSV file into the clean table; returns it read back."""
    use_utc(spark)
    write_clean_events(clean_events(read_event_csv(spark, landing_path)), table_path)
    return read_clean_events(spark, table_path)


def ingest_redelivery(spark: SparkSession, delivery: DataFrame, table_path: str) -> DataFrame:
    """Merge a corrected re-export (nine raw strings) into the clean table.

    Exactly the dates the delivery carries are replaced; rerunning the same
    delivery gives the same table.  Returns the merged table read back.
    """
    use_utc(spark)
    replace_dates(clean_events(delivery), table_path)
    return read_clean_events(spark, table_path)


@dataclass(frozen=True)
class TrainReport:
    rmse: float | None
    scored_pairs: int
    recommendations_path: str


def read_raw_export(spark: SparkSession, source: str, fallback: str | None = None) -> DataFrame:
    """The raw export as nine strings, from ``source`` or, if missing, ``fallback``."""
    if fallback is None:
        return read_event_csv(spark, source)
    raw, _ = read_with_fallback(spark, source, fallback)
    return raw


def train_recommend_job(
    spark: SparkSession, source: str, fallback: str | None, recs_path: str, **kwargs
) -> TrainReport:
    """Read and clean the raw export, then :func:`train_and_recommend`."""
    use_utc(spark)
    return train_and_recommend(spark, read_raw_export(spark, source, fallback), recs_path, **kwargs)


def train_recommend_from_table(spark: SparkSession, table_path: str, recs_path: str, **kwargs) -> TrainReport:
    """Train from the clean event table the ingest wrote, reading only the two id columns."""
    use_utc(spark)
    return fit_and_recommend(spark, read_clean_events(spark, table_path), recs_path, **kwargs)


def train_and_recommend(spark: SparkSession, raw: DataFrame, recs_path: str, **kwargs) -> TrainReport:
    """Clean a raw export, then :func:`fit_and_recommend`."""
    use_utc(spark)
    return fit_and_recommend(spark, clean_events(raw), recs_path, **kwargs)


def fit_and_recommend(
    spark: SparkSession,
    clean: DataFrame,
    recs_path: str,
    settings: M.AlsSettings = M.AlsSettings(),
    k: int = 10,
    test_fraction: float = 0.1,
) -> TrainReport:
    """Fit ALS on per-user product counts, report hold-out RMSE, write top-k lists.

    The split ratings are checkpointed to the shared checkpoint folder, so
    fitting and scoring read one materialised table instead of re-cleaning
    the export, and a lost executor does not send the job back to the raw
    text.
    """
    ratings = RT.training_ratings(clean)
    split = cut_lineage(RT.train_test_split(ratings, test_fraction, settings.seed))
    train = split.where(~F.col("is_test")).drop("is_test")
    model = M.fit_als(train, settings)
    row = M.rmse(M.predict(model, split.where(F.col("is_test")))).first()
    log.info("hold-out RMSE %s over %d scored pairs", row["rmse"], row["n"])
    write_recs_json(M.recommend_top_k(model, k), recs_path)
    return TrainReport(row["rmse"], row["n"], recs_path)


def read_model_recs(spark: SparkSession, recs_path: str) -> DataFrame:
    """Recommendation files written by the train job, typed as the model emits them."""
    schema = f"user_id int, recommendations {MODEL_LIST.simpleString()}"
    return spark.read.schema(schema).json(recs_path)


def summary_report(spark: SparkSession, summaries_root: str, k: int = 10) -> DataFrame:
    """The dashboard summary tables from the written summary folders.

    Top ``k`` categories and brands by events (rank 1..k), the first ``k``
    event types in key order, and each shown type's share of all type
    events.  A missing folder contributes no rows.
    """
    by_cat = read_summary_csv(spark, summary_path(summaries_root, "cat_l1"), "cat_l1")
    by_brand = read_summary_csv(spark, summary_path(summaries_root, "brand"), "brand")
    by_type = read_summary_csv(spark, summary_path(summaries_root, "event_type"), "event_type")
    top = S.top_summary_rows(by_cat, by_brand, k).withColumn("share", F.lit(None).cast("double"))
    order = [F.asc_nulls_last("event_type")]
    first = S.event_type_share(by_type).orderBy(*order).limit(k)
    types = first.select(
        F.lit("event_type").alias("summary"),
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        F.col("event_type").alias("key"),
        "events",
        "share",
    )
    return top.unionByName(types)


def load_stored_recommendations(
    spark: SparkSession, recs_path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Current list per user from stored files; damaged lines go to a quarantine.

    Only ``*.json`` files are read.  Rejected lines are written (file name,
    line number, text) to ``quarantine_path`` as Parquet when it is given.
    Each line is parsed once for both.
    """
    parsed = cut_lineage(R.parse_stored_lines(read_rec_files(spark, recs_path)))
    if quarantine_path is not None:
        R.quarantine(parsed).write.mode("overwrite").parquet(quarantine_path)
    return R.last_recs_per_user(parsed)


def lookup_report(spark: SparkSession, recs_path: str, lookups: DataFrame, k: int = 10) -> DataFrame:
    """Each recommendation-page lookup resolved against the stored files.

    One row per item among the first ``k`` of the requested user's current
    list, labelled for display; lookups that match no stored user give no
    rows.
    """
    lists = R.last_recs_per_user(R.parse_stored_lines(read_rec_files(spark, recs_path)))
    return R.user_recommendation_report(lists, lookups, k)
