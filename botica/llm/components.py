"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botica.llm.tables import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every id that a link names; component is the smallest id reachable.

    Alternates two rewritings of the links until nothing changes. The first
    ties every larger neighbour of an id to the smallest one around it, the
    second ties an id's smaller neighbours to the smallest of them. Both keep the
    components, and the links end as one star per component around its
    smallest id. An id's neighbours are only aggregated and joined, never
    gathered, so an id with a large share of all links is no problem. There is
    no cap on rounds; their number grows with the logarithm of the longest path.
    Links with a null end are left out; a link from an id to itself
    names a component of one.
    """
    given = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    edges = stored(
        given.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links"
    )
    alone = edges.where("u = v").select("u")
    edges, before = edges.where("u > v"), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")
        edges = stored(
            small.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct(), "links"
        )
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node")).unionByName(alone.select(F.col("u").alias("node"))).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.join(edges.select(F.col("u").alias("node")), "node", "left_anti").select(
            "node", F.col("node").alias("component")
        )
    )
