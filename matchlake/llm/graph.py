"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (a, b): the smallest node it is connected to, as (node, root).

    Two steps alternate until nothing changes. The first hangs every larger
    neighbour of a node on the smallest one, the second hangs a node's smaller
    neighbours on the smallest, so that trees flatten in a logarithmic number
    of rounds. Both only need each node's smallest neighbour, an aggregate
    with a map-side combine; the links of a hot node are never gathered. Each
    round is stored, which cuts the lineage.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = small.select("b", "m").where("b != m").union(least.select("a", "m")).toDF("a", "b").distinct()
        links = stored(small, "links")
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = found
