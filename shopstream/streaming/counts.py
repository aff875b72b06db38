"""Running event counts kept as streaming state.

The counts are stateful streaming aggregations: Spark keeps each group's
running total in the state store under the query's checkpoint, together
with the progress of the source, so a restart resumes from the last
committed micro-batch without counting a row twice.

Output is in update mode: each micro-batch emits only the groups it changed,
with their new totals, and :func:`versioned_sink` writes them to a folder of
their own (``batch=<id>``).  Rewriting a replayed batch replaces that folder
with the same rows, so the sink is idempotent; :func:`read_running_counts`
takes each group's total from its latest batch.  Nothing ever rewrites the
full state, however many groups there are; :func:`snapshot_running_counts`
periodically writes the current totals to a new folder so that readers start
from it and only add the batches written since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.cleaning import clean_events
from shopstream.operators.ratings import narrow_id
from shopstream.operators.summaries import stacked_summaries
from shopstream.schemas import RAW_EVENT_SCHEMA
from shopstream.session import use_utc
from shopstream.streaming.ingest import landing_stream

BATCH_COLUMN = "batch"

# State store that keeps large keyed state on executor disk (snapshotted to the
# checkpoint) instead of in executor memory.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"


def use_disk_state(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session names another provider.

    Per-pair running counts hold one state row per (user, product) ever
    seen, far more than fits in executor memory at scale.  A query that
    restarts from an existing checkpoint keeps the provider it started with.
    """
    if spark.conf.get(STATE_STORE_CONF, None) is None:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)


def raw_parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of nine-string raw rows under ``path``, as a stream."""
    reader = spark.readStream.schema(RAW_EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def versioned_sink(out_path: str):
    """A foreachBatch writer storing each micro-batch's updated groups apart."""

    def write(updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(f"{out_path}/{BATCH_COLUMN}={batch_id}")

    return write


def read_running_counts(
    spark: SparkSession, out_path: str, keys: list[str], value: str = "events", snapshot_path: str | None = None
) -> DataFrame:
    """The current total of every group: its value in the latest batch that changed it.

    With ``snapshot_path`` (written by :func:`snapshot_running_counts`), only
    the batch folders newer than the snapshot are read (partition pruning on
    the batch number), so reading does not grow with the stream's history.
    """
    updates = _with_previous(spark, out_path, snapshot_path)
    return updates.groupBy(*keys).agg(F.max_by(value, BATCH_COLUMN).alias(value))


def snapshot_running_counts(
    spark: SparkSession, out_path: str, keys: list[str], snapshot_path: str,
    value: str = "events", previous_snapshot: str | None = None,
) -> None:
    """Write every group's current total, tagged with its batch, to a new snapshot folder.

    Later reads start from the snapshot and only add newer batches.
    """
    current = (
        _with_previous(spark, out_path, snapshot_path=previous_snapshot)
        .groupBy(*keys)
        .agg(F.max_by(F.struct(value, BATCH_COLUMN), BATCH_COLUMN).alias("last"))
        .select(*keys, "last.*")
    )
    current.write.mode("overwrite").parquet(snapshot_path)


def _with_previous(spark: SparkSession, out_path: str, snapshot_path: str | None) -> DataFrame:
    updates = spark.read.parquet(out_path)
    if snapshot_path is None:
        return updates
    snap = spark.read.parquet(snapshot_path)
    last = snap.agg(F.max(BATCH_COLUMN)).first()[0]
    if last is None:
        return updates
    return updates.where(F.col(BATCH_COLUMN) > F.lit(last)).unionByName(snap.select(*updates.columns))


def start_updates(updates: DataFrame, out_path: str, checkpoint_path: str, processing_time: str | None) -> StreamingQuery:
    """Write what each micro-batch changes to its own folder; without ``processing_time``, stop when all input is read."""
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(versioned_sink(out_path))
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def summary_count_stream(raw: DataFrame) -> DataFrame:
    """Running (summary, key, events) over a raw event stream, every row counted once."""
    return stacked_summaries(clean_events(raw))


def start_summary_counts(
    spark: SparkSession, raw_path: str, out_path: str, checkpoint_path: str,
    processing_time: str | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start running category, brand and type counts over new raw Parquet files."""
    use_utc(spark)
    raw = raw_parquet_stream(spark, raw_path, max_files_per_trigger)
    return start_updates(summary_count_stream(raw), out_path, checkpoint_path, processing_time)


def read_summary_counts(spark: SparkSession, out_path: str, snapshot_path: str | None = None) -> DataFrame:
    """Current running (summary, key, events) totals."""
    return read_running_counts(spark, out_path, ["summary", "key"], snapshot_path=snapshot_path).select("summary", "key", "events")


def interaction_count_stream(raw: DataFrame) -> DataFrame:
    """Running per-(user, product) counts of rows with both ids, as 32-bit ids.

    A non-NULL id outside 32 bits fails the query, as in the batch ratings.
    """
    clean = clean_events(raw).where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    ids = clean.select(narrow_id("user_id").alias("user_id"), narrow_id("product_id").alias("product_id"))
    return ids.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("events"))


def start_interaction_counts(
    spark: SparkSession, raw_path: str, out_path: str, checkpoint_path: str,
    processing_time: str | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start running per-pair counts over new raw Parquet files."""
    use_utc(spark)
    use_disk_state(spark)
    raw = raw_parquet_stream(spark, raw_path, max_files_per_trigger)
    return start_updates(interaction_count_stream(raw), out_path, checkpoint_path, processing_time)


def read_interaction_ratings(spark: SparkSession, out_path: str, snapshot_path: str | None = None) -> DataFrame:
    """Current pair counts as training ratings (user_id, product_id, rating)."""
    counts = read_running_counts(spark, out_path, ["user_id", "product_id"], snapshot_path=snapshot_path)
    return counts.select("user_id", "product_id", F.col("events").cast("double").alias("rating"))


def hourly_type_count_stream(clean: DataFrame, lateness: str | None = None) -> DataFrame:
    """Running counts per UTC hour window and event type of timed rows.

    Without ``lateness`` every late row updates its own window however late
    it is, and state holds every window seen.  With ``lateness`` (e.g.
    ``"1 day"``) a watermark bounds the state: windows older than the
    allowance are finalised and dropped from state, and rows arriving later
    than that are ignored.
    """
    timed = clean.where(F.col("event_ts").isNotNull())
    if lateness:
        timed = timed.withWatermark("event_ts", lateness)
    counts = timed.groupBy(F.window("event_ts", "1 hour").alias("w"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )
    return counts.select(F.col("w.start").alias("window_start"), "event_type", "events")


def start_hourly_type_counts(
    spark: SparkSession, landing_path: str, out_path: str, checkpoint_path: str,
    lateness: str | None = None, processing_time: str | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start hourly event-type counts over new landed CSV files."""
    use_utc(spark)
    clean = clean_events(landing_stream(spark, landing_path, max_files_per_trigger))
    return start_updates(hourly_type_count_stream(clean, lateness), out_path, checkpoint_path, processing_time)


def read_hourly_type_counts(spark: SparkSession, out_path: str, snapshot_path: str | None = None) -> DataFrame:
    """Current (window_start, event_type, events) totals."""
    return read_running_counts(spark, out_path, ["window_start", "event_type"], snapshot_path=snapshot_path).select(
        "window_start", "event_type", "events"
    )
