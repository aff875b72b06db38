"""Strict parsing of stored recommendation lines (JSON Lines).

A stored line is accepted only when it is exactly one JSON object whose
``user_id`` is a JSON integer or string, whose ``recommendations`` is a list,
and whose every item is an object holding both a ``product_id`` and a
``rating`` key.  Spark's ``from_json`` ignores text after the first object
and coerces mismatched types, and ``parse_json`` rejects the ``NaN`` ratings
that stored files contain, so lines are checked by Python's ``json`` parser
inside ``mapInArrow`` tasks that build Arrow arrays directly (NaN ratings
stay NaN, distinct from NULL); all grouping and ordering stays in Spark.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstream.schemas import STORED_LIST

# Arrow type of the parsed items; the same shape as STORED_LIST.
_ITEMS = pa.list_(pa.struct([("product_id", pa.int64()), ("rating", pa.float64())]))
PARSED_COLUMNS = f"accepted boolean, user_id string, recommendations {STORED_LIST.simpleString()}"

_INT64 = (-(2**63), 2**63 - 1)


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def _as_float(v: int) -> float:
    # Beyond the range of a double, as for 1e400.
    try:
        return float(v)
    except OverflowError:
        return math.inf if v > 0 else -math.inf


def _whole_text(v: str) -> str | None:
    # An escape may name half a character, which no text can hold.
    try:
        v.encode()
    except UnicodeEncodeError:
        return None
    return v


def _item(v) -> dict:
    # One stored item; a field of the wrong JSON type reads as NULL.
    if not isinstance(v, dict):
        return {"product_id": None, "rating": None}
    pid, rating = v.get("product_id"), v.get("rating")
    pid = pid if _is_int(pid) and _INT64[0] <= pid <= _INT64[1] else None
    if _is_int(rating):
        rating = _as_float(rating)
    elif not isinstance(rating, float):
        rating = None
    return {"product_id": pid, "rating": rating}


def parse_line(text: str | None) -> dict:
    """Parse one stored line into (accepted, user_id, recommendations)."""
    try:
        obj = json.loads(text)
    except (TypeError, ValueError, RecursionError):
        return {"accepted": False, "user_id": None, "recommendations": None}
    if not isinstance(obj, dict):
        return {"accepted": False, "user_id": None, "recommendations": None}
    uid = obj.get("user_id")
    user_id = str(uid) if _is_int(uid) else _whole_text(uid) if isinstance(uid, str) else None
    items = obj.get("recommendations")
    recs = [_item(v) for v in items] if isinstance(items, list) else None
    accepted = (
        user_id is not None
        and recs is not None
        and all(isinstance(v, dict) and "product_id" in v and "rating" in v for v in items)
    )
    return {"accepted": accepted, "user_id": user_id, "recommendations": recs}


def parse_batches(batches: Iterator[pa.RecordBatch], text_column: str = "line") -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: append (accepted, user_id, recommendations) to each batch."""
    for batch in batches:
        parsed = [parse_line(v) for v in batch.column(text_column).to_pylist()]
        accepted = pa.array([p["accepted"] for p in parsed], pa.bool_())
        users = pa.array([p["user_id"] for p in parsed], pa.string())
        items = pa.array([p["recommendations"] for p in parsed], _ITEMS)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, accepted, users, items],
            names=[*batch.schema.names, "accepted", "user_id", "recommendations"],
        )


def is_blank(line: Column | str) -> Column:
    """True for an empty or all-white-space line, which stored files skip."""
    c = F.col(line) if isinstance(line, str) else line
    return c.rlike(r"^\s*$")
