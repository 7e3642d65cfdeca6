"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give every id of ``links`` (columns a, b) the smallest id it can reach: id, component_id.

    Every round hangs each id's neighbours under the smallest id known to it, first the larger
    neighbours and then the smaller ones, until all hang directly under their smallest id.  An id
    with very many neighbours is only ever aggregated by minimum, never gathered.
    """
    stars = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    known = None
    while True:
        mark = stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark == known or not mark[0]:
            return stars.select(F.col("high").alias("id"), F.col("low").alias("component_id")).union(
                stars.select("low", "low").distinct())
        known = mark
        both = stars.union(stars.select("low", "high")).toDF("id", "other")
        least = both.groupBy("id").agg(F.min("other").alias("least")).withColumn("least", F.least("id", "least"))
        larger = (both.where("other > id").join(least, "id")
                  .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        hung = larger.join(least, "high")
        stars = stored(hung.where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
                       .union(hung.select("high", "least")).distinct(), "links")
