"""Column functions that type the nine raw event strings.

Every function is a built-in Spark expression, so cleaning runs inside
whole-stage code generation and gives the same result whatever the ANSI
setting: invalid text becomes NULL through ``try_*`` functions and regular
expression guards instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.schemas import CLEAN_COLUMNS

# Event time layout once the zone suffix is gone (yyyy-MM-dd HH:mm:ss): four-
# digit year and two-digit month, day, hour, minute and second.
UTC_SUFFIX = " UTC"
EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# An id: optional white space and sign, digits, an optional decimal part that
# is truncated, optional white space.  Group 1 is the signed integer part.
ID_SHAPE = r"^[ \t\n\x0B\f\r]*([+-]?[0-9]+)(?:[.][0-9]*)?[ \t\n\x0B\f\r]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_brand_to_null(brand: Column | str) -> Column:
    """NULL for an empty or all-space (U+0020) brand, else the text untouched.

    Tabs and no-break spaces are not blank, and kept brands are neither
    trimmed nor case-folded, so brand groups stay exactly as exported.
    """
    b = _col(brand)
    return F.when(F.btrim(b, F.lit(" ")) != F.lit(""), b)


def strip_utc_suffix(event_time: Column | str) -> Column:
    """Remove one trailing ' UTC' (exact case, at the very end); other text passes unchanged."""
    t = _col(event_time)
    return F.when(t.endswith(UTC_SUFFIX), F.substr(t, F.lit(1), F.length(t) - len(UTC_SUFFIX))).otherwise(t)


def parse_event_time(event_time: Column | str) -> Column:
    """Parse raw event time text as a UTC wall time, NULL when malformed.

    The text must have exactly the fixed-width layout after one ' UTC' is
    stripped; unpadded fields, a 'T' separator, a lower-case zone or an
    impossible calendar date give NULL.  The session zone must be UTC
    (see :func:`shopstream.session.use_utc`).

    Once the shape check has passed, the text is exactly
    ``yyyy-MM-dd HH:mm:ss``, which Spark's built-in string-to-timestamp cast
    reads (several times faster than a pattern-based parse); an impossible
    date or time makes the cast NULL.
    """
    stripped = strip_utc_suffix(event_time)
    return F.when(stripped.rlike(EVENT_TIME_SHAPE), stripped.try_cast("timestamp"))


def parse_price(price: Column | str) -> Column:
    """Price text as a double; NULL for text that is not a number.

    Scientific notation and surrounding spaces are accepted, a comma decimal
    is not, and zero or negative prices are kept.
    """
    return _col(price).try_cast("double")


def parse_id(text: Column | str) -> Column:
    """Id text as a 64-bit integer, truncating a decimal part.

    '12345678.0' gives 12345678 and ' 42 ' gives 42; text of any other shape
    ('n/a', '1.0E7') or a value beyond 64 bits gives NULL.
    """
    return F.regexp_extract(_col(text), ID_SHAPE, 1).try_cast("long")


def canonical_category_id(category_id: Column | str) -> Column:
    """Category id text as plain integer digits, without passing through a float.

    Decimal and scientific text is read exactly as a decimal, rounded half
    away from zero, and written without leading zeros; NULL when the text is
    not a number or the value needs more than 38 digits.
    """
    return _col(category_id).try_cast("decimal(38,0)").cast("string")


def event_date(event_ts: Column | str) -> Column:
    """Calendar date of the event in the session zone (UTC)."""
    return F.to_date(_col(event_ts))


def event_hour(event_ts: Column | str) -> Column:
    """Hour of day 0-23 of the event in the session zone (UTC)."""
    return F.hour(_col(event_ts))


def category_level(category_code: Column | str, level: int) -> Column:
    """Segment ``level`` (1-based) of the dotted category path.

    Empty segments stay empty strings and a level beyond the last segment is
    NULL.
    """
    return F.get(F.split(_col(category_code), "[.]", -1), level - 1)


def category_levels(category_code: Column | str, depth: int = 3) -> list[Column]:
    """The first ``depth`` category levels, named cat_l1 .. cat_l<depth>."""
    return [category_level(category_code, i).alias(f"cat_l{i}") for i in range(1, depth + 1)]


def clean_expressions() -> dict[str, Column]:
    """Each clean column's expression over the nine raw strings, in table order."""
    ts = parse_event_time("event_time")
    levels = {f"cat_l{i}": category_level("category_code", i) for i in (1, 2, 3)}
    return {
        "event_ts": ts,
        "event_type": F.col("event_type"),
        "product_id": parse_id("product_id"),
        "category_id": F.col("category_id"),
        "category_id_long": canonical_category_id("category_id"),
        "category_code": F.col("category_code"),
        **levels,
        "brand": blank_brand_to_null("brand"),
        "price": parse_price("price"),
        "user_id": parse_id("user_id"),
        "user_session": F.col("user_session"),
        "date": event_date(ts),
        "hour": event_hour(ts),
    }


def clean_columns() -> list[Column]:
    """The fifteen clean columns, aliased, in table order."""
    return [expr.alias(name) for name, expr in clean_expressions().items()]


def clean_events(raw: DataFrame) -> DataFrame:
    """Type each raw event row into the clean event columns.

    One projection: no row is dropped, merged or reordered, so repeated
    export rows stay repeated.  Extra input columns are not carried.
    """
    out = raw.select(*clean_columns())
    assert out.columns == CLEAN_COLUMNS
    return out
