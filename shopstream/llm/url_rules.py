"""Allow and block web pages by rules on their addresses.

A rule names a host and the start of a path; it fits the host and all its
subdomains.  Each address is expanded into the expressions that could be
rules: the ends of its host joined with the starts of its path.  Expressions
and rules meet on a short prefix of their digests; the whole digests then
confirm the match, and of all rules that fit an address the longest decides.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.rows import join_facts
from shopstream.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
#: Host, start of the path, verdict.
RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]
#: Hexadecimal digits of the digest that rules and expressions are joined on.
PREFIX_DIGITS = 8
#: Rules that are sent to every task at most (about 100 bytes each); with more, rules and expressions are shuffled.
BROADCAST_RULES = 500_000


def _lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both are empty if it is null or has no ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    rest = F.regexp_extract(F.coalesce(rest, F.lit("")), r"\A[^?#]*", 0)
    host = F.substring_index(rest, "/", 1)
    return _lower(host), F.substr(rest, F.length(host) + 1)


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def _expressions(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """The ends of a host with the starts of a path that have the labels and characters of some rule."""
    fitting = [
        F.when(
            (_labels(host) >= labels) & (F.length(path) >= characters),
            F.concat(F.substring_index(host, ".", -labels), F.left(path, F.lit(characters))),
        )
        for labels, characters in shapes
    ]
    return F.array_compact(F.array(*fitting))


def judge_urls(pages: DataFrame, rules: DataFrame, unlisted: str = ALLOW) -> DataFrame:
    """Give each page the verdict of the longest rule that fits its address, or ``unlisted`` if none does.

    Reads ``page_id`` and ``url`` of ``pages``, and ``host``, ``path`` and
    ``verdict`` of ``rules``; other columns are ignored.  A rule's path starts
    with ``/`` or is empty; rules with a null are left out.  Rules of equal
    length rank by host length, and BLOCK goes before ALLOW.  Returns one row
    per row of ``pages``: page_id, host, path, rule (host and path of the
    deciding rule, else null) and verdict.  A null address, or one without
    ``://``, has an empty host and path, so that no rule fits it.
    """
    expression = F.concat(_lower(F.col("host")), F.col("path"))
    digest = F.sha2("expression", 256)
    listed = rules.where("host <> '' and path is not null and verdict is not null").select(
        expression.alias("expression"), _labels(F.col("host")).alias("labels"), F.length("path").alias("characters"),
        F.struct(F.length(expression).alias("length"), F.length("host").alias("host"), (F.col("verdict") == BLOCK).alias("block"),
                 expression.alias("rule"), "verdict").alias("rank"),
    )
    shapes = sorted((row.labels, row.characters) for row in listed.select("labels", "characters").distinct().collect())
    best = listed.groupBy(digest.alias("digest")).agg(F.max("rank").alias("rank"))
    best = best.withColumn("prefix", F.left("digest", F.lit(PREFIX_DIGITS)))
    if rules.count() <= BROADCAST_RULES:
        best = F.broadcast(best)

    host, path = host_and_path(F.col("url"))
    places = pages.select("page_id", host.alias("host"), path.alias("path"))
    # Each address is judged once, however many pages have it.
    expanded = places.select("host", "path").distinct().withColumn(
        "expression", F.explode(_expressions(F.col("host"), F.col("path"), shapes))
    )
    expanded = expanded.select("host", "path", digest.alias("full")).withColumn("prefix", F.left("full", F.lit(PREFIX_DIGITS)))
    fitting = expanded.join(best, "prefix").where("full = digest")
    judged = fitting.groupBy("host", "path").agg(F.max("rank").alias("rank"))
    return join_facts(places, judged, ["host", "path"], "left").select(
        "page_id", "host", "path", "rank.rule", F.coalesce("rank.verdict", F.lit(unlisted)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages of the ``pages`` table the rules above allow and block."""
    return judge_urls(read_table(spark, sf_dir, "pages"), spark.createDataFrame(RULES, "host string, path string, verdict string"))


#: What page_verdicts returns.
PAGE_VERDICTS_SQL = rf"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, RULES))}),
p AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '^(?s:.*?)://([^/?#]*)([^?#]*)', ['host', 'path']) AS found FROM pages
),
u AS (SELECT page_id, translate(found.host, '{ascii_uppercase}', '{ascii_lowercase}') AS host, found.path AS path FROM p)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, '{ALLOW}') AS verdict
FROM u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC NULLS LAST) = 1
"""
