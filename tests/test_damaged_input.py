import math
import os
import random

from shopstream.functions.cleaning import parse_event_time
from shopstream.operators.stored_recs import parse_stored_lines
from shopstream.plans import jobs


def test_every_damaged_stored_line_gives_one_row(spark):
    # Deliberately corrupted copies of a stored line, and two that once stopped the parser.
    whole = '{"user_id":510000123,"recommendations":[{"product_id":12345678,"rating":0.81},{"product_id":7,"rating":NaN}]}'
    rng = random.Random(4)
    lines = [whole, whole.replace("0.81", "9" * 400), whole.replace("510000123", '"\\ud800"'), whole.replace("0.81", "9" * 5000)]
    for _ in range(300):
        at, end = sorted(rng.choices(range(len(whole)), k=2))
        lines.append(whole[:at] + "".join(rng.choices('{}[]",:\\0u9 é', k=rng.randrange(4))) + whole[end:])
    rows = spark.createDataFrame([("a.json", n, line) for n, line in enumerate(lines)], "file_name string, line_no long, line string")
    parsed = {r.line_no: r for r in parse_stored_lines(rows).collect()}
    assert len(parsed) == sum(bool(line.strip()) for line in lines)
    assert parsed[0].accepted and parsed[1].accepted and not parsed[2].accepted
    assert parsed[1].recommendations[0].rating == math.inf


def test_time_with_a_line_break_is_malformed(spark):
    rows = spark.createDataFrame([("2026-04-01 10:00:00\n",), ("2026-04-01 10:00:00",)], "t string")
    assert [r[0] is None for r in rows.select(parse_event_time("t")).collect()] == [True, False]


def test_damaged_lines_go_to_the_quarantine(spark, scratch):
    # Made-up stored lines: two lists of one user, a cut one and a blank one.
    lines = ['{"user_id":1,"recommendations":[]}', '{"user_id":1,"recom', "", '{"user_id":1,"recommendations":[{"product_id":2,"rating":1}]}']
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.option("extension", "json").text(scratch + "/recs")
    import glob
    import os

    for path in glob.glob(scratch + "/recs/part-*.txt"):
        os.rename(path, path[:-4] + ".json")
    lists = jobs.load_stored_recommendations(spark, scratch + "/recs", scratch + "/bad").collect()
    assert [(r.user_id, [tuple(i) for i in r.recommendations]) for r in lists] == [("1", [(2, 1.0)])]
    assert [(r.line_no, r.line) for r in spark.read.parquet(scratch + "/bad").collect()] == [(2, lines[1])]
