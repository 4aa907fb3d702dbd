"""ridgeline: DataFrame jobs for text, comment, page-view, weather, access-log,
graph, purchase, stream and model analytics on Apache Spark.

Every job is a function from DataFrames to a DataFrame, so Catalyst sees the
whole plan: filters and column pruning reach the Parquet scan, aggregations run
partially before their shuffle, and only writes, graph rounds, model fits and
stream runs start Spark jobs by themselves.
"""

__version__ = "0.1.0"
