"""Cleaning functions against independent Python implementations on random dirty text."""

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation

from pyspark.sql import functions as F

from shopstream.functions import cleaning as C

WS = " \t"


def dirty_ids(rng, n):
    # Made-up id texts: padding, signs, decimals, exponents, letters, huge values.
    pieces = ["", "0", "7", "12", "510000123", "9223372036854775807", "9223372036854775808", "99999999999999999999"]
    out = []
    for _ in range(n):
        core = rng.choice(pieces) or str(rng.randrange(10**9))
        if rng.random() < 0.3:
            core = rng.choice("+-") + core
        if rng.random() < 0.3:
            core += "." + "".join(rng.choice("0123456789") for _ in range(rng.randrange(3)))
        if rng.random() < 0.1:
            core += rng.choice(["e7", "E+2", "x", "n/a", ",5"])
        if rng.random() < 0.3:
            core = rng.choice(WS) * rng.randrange(3) + core + rng.choice(WS) * rng.randrange(3)
        out.append(core if rng.random() > 0.05 else None)
    return out


def python_id(text):
    if text is None:
        return None
    m = re.fullmatch(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+)(?:\.[0-9]*)?[ \t\n\x0b\f\r]*", text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**63) <= v < 2**63 else None


def dirty_decimals(rng, n):
    # Made-up category id texts: plain, scientific, fractional, signed, junk.
    out = []
    for _ in range(n):
        kind = rng.randrange(6)
        if kind == 0:
            out.append(str(rng.randrange(10**19)))
        elif kind == 1:
            out.append(f"{rng.randrange(1, 10)}.{rng.randrange(10**5)}E+{rng.randrange(0, 40)}")
        elif kind == 2:
            out.append(f"{rng.choice(['', '-'])}{rng.randrange(100)}.{rng.choice(['5', '49', '51', '0'])}")
        elif kind == 3:
            out.append("0" * rng.randrange(4) + str(rng.randrange(1000)))
        elif kind == 4:
            out.append(rng.choice(["abc", "", "1e", "--1", "1.2.3", None]))
        else:
            out.append(f"{rng.randrange(10)}e-{rng.randrange(3)}")
    return out


def python_decimal(text):
    if text is None:
        return None
    try:
        d = Decimal(text.strip())
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    v = d.quantize(Decimal(1), rounding=ROUND_HALF_UP, context=Context(prec=200))
    digits = str(abs(int(v)))
    return None if len(digits) > 38 else str(int(v))


def dirty_times(rng, n):
    # Made-up event time texts with the dirt kinds of the export.
    out = []
    for _ in range(n):
        y, mo, d = rng.choice([2024, 2026, 1970]), rng.randrange(1, 14), rng.randrange(1, 33)
        h, mi, s = rng.randrange(0, 25), rng.randrange(0, 61), rng.randrange(0, 61)
        kind = rng.randrange(6)
        if kind == 0:
            out.append(f"{y}-{mo}-{d} {h}:{mi}:{s} UTC")
        elif kind == 1:
            out.append(f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}Z")
        elif kind == 2:
            out.append(f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d} utc")
        elif kind == 3:
            out.append(f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}")
        else:
            out.append(f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d} UTC")
    return out + [None, "not-a-time", " UTC", "2026-03-01 00:00:00 UTC UTC"]


def python_time(text):
    if text is None:
        return None
    if text.endswith(" UTC"):
        text = text[:-4]
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _run(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v string")
    return {r.i: r.out for r in df.select("i", expr(F.col("v")).alias("out")).collect()}


def test_parse_id_matches_python(spark):
    values = dirty_ids(random.Random(1), 3000)
    got = _run(spark, values, C.parse_id)
    assert all(got[i] == python_id(v) for i, v in enumerate(values))


def test_canonical_category_id_matches_decimal(spark):
    values = dirty_decimals(random.Random(2), 3000)
    got = _run(spark, values, C.canonical_category_id)
    bad = [(v, got[i], python_decimal(v)) for i, v in enumerate(values) if got[i] != python_decimal(v)]
    assert not bad, bad[:5]


def test_parse_event_time_matches_strptime(spark):
    values = dirty_times(random.Random(3), 3000)
    got = _run(spark, values, C.parse_event_time)
    bad = [(v, got[i], python_time(v)) for i, v in enumerate(values) if got[i] != python_time(v)]
    assert not bad, bad[:5]


def test_brand_and_levels_match_python(spark):
    rng = random.Random(4)
    # Made-up brand and category texts built from a small alphabet with dots and spaces.
    values = ["".join(rng.choice("ab. \t") for _ in range(rng.randrange(7))) for _ in range(2000)] + [None]
    brands = _run(spark, values, C.blank_brand_to_null)
    assert all(brands[i] == (None if v is None or v.strip(" ") == "" else v) for i, v in enumerate(values))
    for level in (1, 2, 3):
        got = _run(spark, values, lambda c, lv=level: C.category_level(c, lv))
        for i, v in enumerate(values):
            parts = None if v is None else v.split(".")
            assert got[i] == (None if parts is None or len(parts) < level else parts[level - 1])
