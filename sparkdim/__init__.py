"""sparkdim: dimensional data modelling on Spark.

Builds cumulative history tables, type-2 slowly changing dimensions,
deduplicated fact tables, activity date lists, bitmaps and monthly metric
arrays, and property graphs from raw tables, with one-pass backfills and
incremental steps. Every operator is a function from DataFrames to a
DataFrame built from Spark's own expressions.
"""

__version__ = "0.1.0"
