"""Sources and sinks: round trips, missing locations, partitions and line numbers."""

import contextlib
import io
import os

import pytest

from shopstream.functions.cleaning import clean_events
from shopstream.operators import stored_recs as R
from shopstream.sources.recs_files import read_rec_files, write_recs_json

# Made-up summary keys with the dirt exported brands carry.
ODD_KEYS = [None, "", "  pad  ", "a,b", 'q"uote', "tab\there", "ünïcödé", "UPPER", "x" * 144]


def _local(path):
    return path.replace("file:", "")


def test_recs_json_round_trip(spark, scratch):
    # Made-up stored lists with NULL and NaN ratings, an empty list and text ids.
    rows = [
        ("7", [(1, float("nan")), (2, None), (3, 0.5)]),
        ("0510", []),
        ('q"x', [(9, 1e-5), (9, 2.5)]),
    ]
    recs = spark.createDataFrame(rows, "user_id string, recommendations array<struct<product_id:bigint,rating:double>>")
    write_recs_json(recs, f"{scratch}/recs")
    assert all(f.endswith(".json") for f in os.listdir(_local(f"{scratch}/recs")) if f.startswith("part-"))
    back = R.last_recs_per_user(R.parse_stored_lines(read_rec_files(spark, f"{scratch}/recs")))
    got = {r.user_id: [(i.product_id, i.rating) for i in r.recommendations] for r in back.collect()}
    assert set(got) == {"7", "0510", 'q"x'}
    pid, rating = got["7"][0]
    assert pid == 1 and rating != rating
    assert got["7"][1:] == [(2, None), (3, 0.5)]
    assert got["0510"] == [] and got['q"x'] == [(9, 1e-5), (9, 2.5)]


def test_rec_file_line_numbers_survive_split_reads(spark, scratch):
    root = _local(f"{scratch}/lines")
    os.makedirs(f"{root}/sub")
    texts = {f"{root}/a.json": [f"line {i}" if i % 7 else "" for i in range(1, 3001)],
             f"{root}/sub/b.json": ["x", "", "y"]}
    for path, lines in texts.items():
        with open(path, "w") as fh:
            fh.write("\n".join(lines) + "\n")
    with open(f"{root}/sub/c.json.bak", "w") as fh:
        fh.write("ignored\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_rec_files(spark, root).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {(_local(r.file_name), r.line_no): r.line for r in rows}
    want = {(p, i + 1): t for p, lines in texts.items() for i, t in enumerate(lines)}
    assert got == want
