"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Smallest id reachable from each id in ``edges`` (a, b), as id and component.

    Every round links all neighbours of a node to the smallest of them, first upwards and
    then downwards, until nothing changes; the number of rounds grows with the logarithm
    of the longest path.  Each round is written to ``folder`` on shared storage.
    """
    spark = edges.sparkSession

    def stored(table: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        table.write.parquet(f"{folder}/{name}")
        table = spark.read.parquet(f"{folder}/{name}")
        return table, tuple(table.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    pairs = edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct()
    links, state = stored(pairs, "edges-0")
    number, before = 0, None
    while state != before:
        number, before = number + 1, state
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
        up = both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        lowest = up.groupBy("high").agg(F.min("low").alias("least"))
        down = up.join(lowest, "high").where("low > least").select("low", "least")
        links, state = stored(down.union(lowest.select("high", "least")).toDF("high", "low").distinct(), f"edges-{number}")
    return links.toDF("id", "component")
