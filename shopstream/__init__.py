"""Shop clickstream analytics and product recommendation on Spark.

The package turns a raw shop event export into a typed, date-partitioned
event table, counts activity by category, brand and event type, trains an
implicit-feedback ALS recommender on per-user product interactions, and
serves stored top-k recommendation lists.  Every operator is a DataFrame or
Column function; jobs in :mod:`shopstream.plans` compose them and the
:mod:`shopstream.streaming` module runs the same logic incrementally.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
