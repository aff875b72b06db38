"""Landed CSV lines and re-deliveries: SQL statements and a brute-force CSV parse."""

import csv

import pytest

from shopstream.plans import landing as L
from shopstream.schemas import RAW_FIELDS
from shopstream.sources.tables import read_table
from tests.conftest import sf_dir
from tests.sql_check import assert_same


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (L.landing_file_report, L.LANDING_FILE_REPORT_SQL),
        (L.redelivery_date_report, L.REDELIVERY_DATE_REPORT_SQL),
        (L.csv_event_scan, L.CSV_EVENT_SCAN_SQL),
    ],
    ids=["landing_file_report", "redelivery_date_report", "csv_event_scan"],
)
def test_matches_sql(spark, sf, query, sql):
    assert_same(query(spark, sf_dir(sf)), sql, sf_dir(sf))


def brute_force_scan(lines):
    out = {}
    for file_name, line_no, line in lines:
        if line_no == 1 or line == "":
            continue
        fields = next(csv.reader([line]))
        fields = (fields + [None] * 9)[:9]
        out[(file_name, line_no)] = tuple(f if f not in ("", None) else None for f in fields)
    return out


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_csv_event_scan_matches_python_csv(spark, sf):
    lines = read_table(spark, sf_dir(sf), "event_csv_lines").collect()
    want = brute_force_scan([(r.file_name, r.line_no, r.line) for r in lines])
    got = {(r.file_name, r.line_no): tuple(r[c] for c in RAW_FIELDS) for r in L.csv_event_scan(spark, sf_dir(sf)).collect()}
    assert got == want
