"""tablescope: make sense of a large, unfamiliar table with Spark.

Every operator is a function over DataFrames whose work runs on Spark:
profiling, cleaning, outliers, features, segment rankings, monthly trends,
hypothesis tests, chart datasets and a staged end-to-end analysis.
"""

__version__ = "0.1.0"
