"""climark: a Spark-native engine for daily weather-station observations.

Typed daily rows are cleaned by fixed, auditable rules, summarised per
station and year, profiled for data quality and aggregated into the
datasets behind a climate dashboard.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark's own expressions, so
Catalyst can prune columns, push filters into the Parquet scan and fuse the
steps around as few shuffles as possible.
"""

__version__ = "0.1.0"
