"""Address rules against SQL and against plain string tests, over made-up addresses."""

import pytest

from shopstream.llm import url_rules
from tests.conftest import sf_dir
from tests.sql_check import assert_same

RULES = [("com", "", "block"), ("a.com", "/x", "allow"), ("B.a.com", "/", "block"), ("a.com", "/x/y/", "block"), ("a.com", "/x/y/", "allow"), (None, "/", "block")]
URLS = [
    None, "", "a.com/x", "http://A.com", "http://a.com/xyz?q=/x/y/", "http://a.com/x/y/z#f", "ftp://c.b.a.com/x/y/", "x://y://com/x",
    "https://aa.com/x", "http://com./x", "http:///x", "http://b.a.com?/x", "http://" + "a." * 20_000 + "com/" + "x/" * 20_000, "http://a.com\n/x",
]


def expected(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
    fitting = [
        (len(h + p), len(h), v == "block", h.lower() + p, v)
        for h, p, v in rules if h and ("." + host).endswith("." + h.lower()) and path.startswith(p)
    ]
    return (host, path, *(max(fitting)[3:] if fitting else (None, "allow")))


@pytest.mark.parametrize("broadcast", [0, 100])
def test_longest_rule_decides(spark, monkeypatch, broadcast):
    monkeypatch.setattr(url_rules, "BROADCAST_RULES", broadcast)
    rows = [(n, url, "x", "y") for n, url in enumerate(URLS)] + [(None, URLS[5], "x", "y"), (5, URLS[5], "x", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, verdict string")
    rules = spark.createDataFrame([(*rule, 1) for rule in RULES], "host string, path string, verdict string, page_id int")
    got = sorted(map(tuple, url_rules.judge_urls(pages, rules).collect()), key=repr)
    assert got == sorted(((n, *expected(url, RULES)) for n, url, *_ in rows), key=repr)
    assert url_rules.judge_urls(pages.where("false"), rules).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.where("false"), "block").collect()} == {"block"}


def test_page_verdicts_match_sql(spark):
    assert assert_same(url_rules.page_verdicts(spark, sf_dir("sf0.01")), url_rules.PAGE_VERDICTS_SQL, sf_dir("sf0.01"))
