"""Connected components of a graph stored as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.llm.frames import stored


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """``edges`` (u, v) with ``m``, the smallest of u and its neighbours v."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def components(edges: DataFrame) -> DataFrame:
    """Smallest member of each node's component: ``node``, ``root``, for all nodes with an edge.

    ``edges`` has two columns of one orderable type.  Alternates large-star and
    small-star steps, which turn every component into a star around its
    smallest node in a number of passes that grows with the logarithm of its
    size.  Each pass is stored, so a lost executor never repeats earlier ones.
    Loops and repeated edges are ignored; an empty input gives an empty result.
    """
    a, b = edges.columns
    edges = stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .where("u != v").distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        large = (_smallest_neighbour(both).where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        stars = _smallest_neighbour(large)
        small = (stars.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(stars.select("u", F.col("m").alias("v"))).where("u != v").distinct())
        edges = stored(small, "edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
            .union(edges.select("v", "v").distinct()))
