"""Stored recommendation queries agree with their SQL statement."""

import pytest

from shopstream.functions.recs import parse_line
from shopstream.plans import stored_recs as P
from tests.conftest import sf_dir
from tests.sql_check import assert_same

CASES = [
    (P.json_recs_scan, P.JSON_RECS_SCAN_SQL),
    (P.reject_malformed_recs, P.REJECT_MALFORMED_RECS_SQL),
    (P.last_recs_per_user, P.LAST_RECS_PER_USER_SQL),
    (P.sample_users, P.SAMPLE_USERS_SQL),
    (P.flatten_recs, P.FLATTEN_RECS_SQL),
    (P.label_recs, P.LABEL_RECS_SQL),
    (P.top_recs_per_user, P.TOP_RECS_PER_USER_SQL),
    (P.recommendation_view, P.RECOMMENDATION_VIEW_SQL),
    (P.recs_have_scores, P.RECS_HAVE_SCORES_SQL),
    (P.user_recs_lookup, P.USER_RECS_LOOKUP_SQL),
    (P.user_recommendation_report, P.USER_RECOMMENDATION_REPORT_SQL),
    (P.recs_quarantine, P.RECS_QUARANTINE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf, query, sql):
    assert_same(query(spark, sf_dir(sf)), sql, sf_dir(sf))


# Damaged lines made up for the test, one per rule.
LINES = {
    '{"user_id":7,"recommendations":[{"product_id":1,"rating":0.5}]}': (True, "7", [(1, 0.5)]),
    '{"user_id":"007","recommendations":[]}': (True, "007", []),
    '{"user_id":9,"recommendations":[{"product_id":1,"rating":0.5}]': (False, None, None),
    '{"user_id":10}': (False, "10", None),
    '{"user_id":11,"recommendations":[{"product_id":1,"rating":0.5},{"product_id":2}]}': (
        False,
        "11",
        [(1, 0.5), (2, None)],
    ),
    '{"user_id":12,"recommendations":[{"product_id":1,"rating":null}]}': (True, "12", [(1, None)]),
    '{"user_id":true,"recommendations":[]}': (False, None, []),
    '{"user_id":1.5,"recommendations":[]}': (False, None, []),
    '{"user_id":14,"recommendations":[]} x': (False, None, None),
    '[1,2]': (False, None, None),
    '{"user_id":16,"recommendations":[{"product_id":"3","rating":"0.1"}]}': (True, "16", [(None, None)]),
    '{"user_id":17,"recommendations":[5]}': (False, "17", [(None, None)]),
}


@pytest.mark.parametrize("line", list(LINES))
def test_parse_line_rules(line):
    accepted, user, items = LINES[line]
    got = parse_line(line)
    assert got["accepted"] is accepted
    assert got["user_id"] == user
    if items is None:
        assert got["recommendations"] is None
    else:
        assert [(i["product_id"], i["rating"]) for i in got["recommendations"]] == items


def test_nan_rating_is_kept():
    got = parse_line('{"user_id":13,"recommendations":[{"product_id":1,"rating":NaN}]}')
    assert got["accepted"] and got["recommendations"][0]["rating"] != got["recommendations"][0]["rating"]
