"""Reading the warehouse tables this package works on.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:
``raw_events`` (the event export as nine strings), ``event_csv_lines``
(landed CSV files, one row per line), ``redelivered_events`` (a corrected
re-export of some days), ``rec_lines`` (stored recommendation files, one row
per line) and ``user_lookups`` (users asked for on the recommendation page).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of one table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder; filters and projections push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))
