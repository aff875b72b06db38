"""Streaming ingest and running counts across restarts and replayed batches."""

import os

from shopstream.functions.cleaning import clean_events
from shopstream.operators.summaries import stacked_summaries
from shopstream.schemas import RAW_FIELDS
from shopstream.sources.tables import read_table
from shopstream.streaming import counts as C
from tests.conftest import sf_dir


def _local(path):
    return path.replace("file:", "")


def _land(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(",".join(RAW_FIELDS) + "\n")
        for r in rows:
            fh.write(",".join("" if v is None else v for v in r) + "\n")


def _drop_last_commit(ckpt):
    # Simulates a stop after the output was written but before progress was recorded.
    commits = os.path.join(_local(ckpt), "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _rows(day, n):
    # Made-up landed events on one day.
    return [(f"2026-03-{day:02d} 10:00:{i % 60:02d} UTC", "view", str(1000 + i), "2230000000000000000",
             "toys.plush", "acme", "1.50", str(510000000 + i % 3), "s") for i in range(n)]


def test_running_summary_counts_survive_replay(spark, scratch):
    raw = read_table(spark, sf_dir("sf0.001"), "raw_events")
    first, second = raw.randomSplit([0.5, 0.5], seed=7)
    src, out, ckpt = f"{scratch}/raw", f"{scratch}/out", f"{scratch}/ckpt"
    first.repartition(2).write.parquet(src)
    C.start_summary_counts(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    _drop_last_commit(ckpt)
    second.repartition(2).write.mode("append").parquet(src)
    C.start_summary_counts(spark, src, out, ckpt).awaitTermination()
    got = C.read_summary_counts(spark, out)
    want = stacked_summaries(clean_events(raw))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_hourly_counts_update_late_windows(spark, scratch):
    landing, out, ckpt = _local(f"{scratch}/landing"), f"{scratch}/out", f"{scratch}/ckpt"
    _land(landing, "a.csv", _rows(5, 12))
    C.start_hourly_type_counts(spark, landing, out, ckpt).awaitTermination()
    _land(landing, "b.csv", _rows(1, 5) + _rows(5, 3))
    C.start_hourly_type_counts(spark, landing, out, ckpt).awaitTermination()
    got = {(str(r.window_start), r.event_type): r.events for r in C.read_hourly_type_counts(spark, out).collect()}
    assert got == {("2026-03-05 10:00:00", "view"): 15, ("2026-03-01 10:00:00", "view"): 5}


def test_snapshot_reads_only_newer_batches(spark, scratch, capsys):
    raw = read_table(spark, sf_dir("sf0.001"), "raw_events")
    first, second = raw.randomSplit([0.5, 0.5], seed=11)
    src, out, ckpt = f"{scratch}/raw", f"{scratch}/out", f"{scratch}/ckpt"
    first.repartition(2).write.parquet(src)
    C.start_summary_counts(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    keys = ["summary", "key"]
    C.snapshot_running_counts(spark, out, keys, f"{scratch}/snap1")
    second.repartition(2).write.mode("append").parquet(src)
    C.start_summary_counts(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    got = C.read_running_counts(spark, out, keys, snapshot_path=f"{scratch}/snap1").select(*keys, "events")
    want = stacked_summaries(clean_events(raw))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    C.snapshot_running_counts(spark, out, keys, f"{scratch}/snap2", previous_snapshot=f"{scratch}/snap1")
    again = C.read_running_counts(spark, out, keys, snapshot_path=f"{scratch}/snap2").select(*keys, "events")
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0
    newer = C.read_summary_counts(spark, out, f"{scratch}/snap2")
    assert newer.exceptAll(want).count() == 0 and want.exceptAll(newer).count() == 0
    newer.explain("formatted")
    assert "PartitionFilters: [isnotnull(batch" in capsys.readouterr().out
