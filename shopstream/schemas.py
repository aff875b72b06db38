"""Schemas of the raw export, the clean event table and recommendation lists."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine fields of the raw event export, in CSV column order.
RAW_FIELDS = [
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
]

RAW_EVENT_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in RAW_FIELDS])
RAW_EVENT_DDL = ", ".join(f"{name} string" for name in RAW_FIELDS)

# The clean event table, in stored column order.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("event_ts", T.TimestampType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("product_id", T.LongType(), True),
        T.StructField("category_id", T.StringType(), True),
        T.StructField("category_id_long", T.StringType(), True),
        T.StructField("category_code", T.StringType(), True),
        T.StructField("cat_l1", T.StringType(), True),
        T.StructField("cat_l2", T.StringType(), True),
        T.StructField("cat_l3", T.StringType(), True),
        T.StructField("brand", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("user_session", T.StringType(), True),
        T.StructField("date", T.DateType(), True),
        T.StructField("hour", T.IntegerType(), True),
    ]
)
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

# A stored recommendation item as read back from JSON Lines files.
STORED_ITEM = T.StructType(
    [T.StructField("product_id", T.LongType(), True), T.StructField("rating", T.DoubleType(), True)]
)
STORED_LIST = T.ArrayType(STORED_ITEM, True)

# A recommendation item as the ALS model produces it.
MODEL_ITEM = T.StructType(
    [T.StructField("product_id", T.IntegerType(), True), T.StructField("rating", T.FloatType(), True)]
)
MODEL_LIST = T.ArrayType(MODEL_ITEM, True)
