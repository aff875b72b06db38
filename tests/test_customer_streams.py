"""Carts and visits from a stream with late and repeated rows and restarts, against plain loops."""

import contextlib
import datetime as dt
import io
import random

from shopstream.schemas import RAW_EVENT_SCHEMA
from shopstream.streaming import customers as S

START = dt.datetime(2026, 3, 1)


def made_up_events():
    """Events of a few users over some days, in any order, with repeats and rows that lack a value."""
    rng = random.Random(6)
    rows = []
    for _ in range(900):
        at = START + dt.timedelta(minutes=rng.choice([0, 0, 30, 31, 5]) + 60 * rng.randrange(120))
        kind = rng.choices(["view", "cart", "purchase", "Cart", None], [6, 4, 1, 1, 1])[0]
        rows.append((at, kind, rng.choice([1, 2, 3, None]), rng.choice([*range(12), None])))
    return rows + rows[:60] + [(None, "cart", 1, 1)]


def as_raw(rows):
    text = lambda value: None if value is None else str(value)
    return [(at and f"{at} UTC", kind, text(product), None, None, None, None, text(user), None) for at, kind, product, user in rows]


def run_in_parts(spark, scratch, start):
    rows = as_raw(made_up_events())
    for part in (rows[::2], rows[1::2], []):
        if part:
            spark.createDataFrame(part, RAW_EVENT_SCHEMA).repartition(2).write.mode("append").parquet(f"{scratch}/raw")
        start(spark, f"{scratch}/raw", f"{scratch}/out", f"{scratch}/checkpoint", max_files_per_trigger=1).awaitTermination()
    return f"{scratch}/out"


def test_abandoned_carts(spark, scratch):
    rows = [row for row in made_up_events() if row[0] and row[3] is not None]
    latest, day = max(row[0] for row in rows), dt.timedelta(days=1)
    want = {
        (user, product, at) for at, kind, product, user in rows
        if kind == "cart" and product and at + day <= latest
        and not any(k == "purchase" and u == user and at <= t <= at + day for t, k, _, u in rows)
    }
    found = S.read_abandoned_carts(spark, run_in_parts(spark, scratch, S.start_abandoned_carts)).collect()
    assert want and len(found) == len(want) and {tuple(row) for row in found} == want


def test_carts_are_followed_without_python_and_decided_to_the_second(spark, scratch):
    day, second, old = dt.timedelta(days=1), dt.timedelta(seconds=1), dt.datetime(1969, 12, 30, 23, 59, 59)
    # Made-up events: time, type, product, user.
    rows = [
        (START, "cart", 1, 1), (START, "cart", 1, 1), (START, "purchase", None, 1),
        (START, "cart", 1, 2), (START + day, "purchase", 1, 2),
        (START, "cart", 1, 3), (START + day + second, "purchase", 1, 3),
        (START, "cart", 1, 4), (START - second, "purchase", 1, 4),
        (old, "cart", 2, 5), (old, "cart", None, 5), (old + day, "purchase", 2, 5), (old, "cart", 2, 6), (START, None, 2, 6),
        (START + second, "cart", 2, 7), (START + 2 * second, "cart", 2, 7), (START + day + second, "view", None, 8),
    ]
    spark.createDataFrame(as_raw(rows), RAW_EVENT_SCHEMA).write.parquet(f"{scratch}/raw")
    stream = S.start_abandoned_carts(spark, f"{scratch}/raw", f"{scratch}/out", f"{scratch}/checkpoint")
    stream.awaitTermination()
    found = sorted(tuple(row) for row in S.read_abandoned_carts(spark, f"{scratch}/out").collect())
    assert found == [(3, 1, START), (4, 1, START), (6, 2, old), (7, 2, START + second)]
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        stream.explain()
    assert "StateStoreSave" in plan.getvalue() and "Arrow" not in plan.getvalue() and "Python" not in plan.getvalue()


def test_visits(spark, scratch):
    want = []
    for at, _, product, user in sorted((row for row in made_up_events() if row[0] and row[3] is not None), key=lambda row: (row[3], row[0])):
        if not want or want[-1][0] != user or at - want[-1][2] > dt.timedelta(minutes=30):
            want.append([user, at, at, 0, set()])
        want[-1][2] = at
        want[-1][3] += 1
        want[-1][4] |= {product} - {None}
    found = S.read_visits(spark, run_in_parts(spark, scratch, S.start_visits)).collect()
    assert sorted(tuple(row) for row in found) == [(*visit[:4], len(visit[4])) for visit in want]


def test_a_late_row_changes_its_half_hour_alone(spark, scratch):
    at = [START + dt.timedelta(minutes=m) for m in (1, 61, 31)]
    for moment in at:
        rows = as_raw([(moment, "view", 7, 1)])
        spark.createDataFrame(rows, RAW_EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/raw")
        S.start_visits(spark, f"{scratch}/raw", f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    assert [row["count"] for row in spark.read.parquet(f"{scratch}/out").groupBy("batch").count().collect()] == [1, 1, 1]
    assert [tuple(row) for row in S.read_visits(spark, f"{scratch}/out").collect()] == [(1, at[0], at[1], 3, 1)]
