"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """For links between two columns of ids, each linked id (``node``) with the least id it reaches (``component``).

    Alternates two steps until nothing changes: an id's larger neighbours move
    to its least neighbour, then its smaller ones do. The number of links
    never grows, and long chains shrink by a constant share each time. Every
    round's links are written to the shared folder, so plans stay short and
    lost executors cost one round at most. Links to oneself and null ends are
    ignored.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where(f"hi <> lo AND {a} IS NOT NULL AND {b} IS NOT NULL")
    links, before = stored(links.distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("component")).union(
                links.select("lo", "lo").distinct())
        before = state
        near = links.union(links.select("lo", "hi")).toDF("id", "other").groupBy("id").agg(F.min("other").alias("least"))
        large = links.join(near, F.col("lo") == F.col("id")).select("hi", F.least("lo", "least").alias("lo")).distinct()
        least = large.groupBy(F.col("hi").alias("id")).agg(F.min("lo").alias("least"))
        small = large.join(least, F.col("hi") == F.col("id")).select(
            F.when(F.col("lo") == F.col("least"), F.col("hi")).otherwise(F.col("lo")).alias("hi"), F.col("least").alias("lo"))
        links = stored(small.distinct(), "links")
