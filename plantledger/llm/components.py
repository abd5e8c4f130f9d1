"""Connected components of a graph given as an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantledger.session import materialize


def _towards_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the least of them (the node itself included).

    Minima are aggregated before the shuffle and joined back, so a node with very many
    neighbours is no task of its own.
    """
    least = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    near = edges.where("v > u" if larger_only else "v < u").join(least, "u")
    out = near.select(F.col("v").alias("a"), F.col("m").alias("b"))
    if not larger_only:
        out = out.union(near.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return out.where("a != b").distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(``node``, ``component``) for every linked node but the smallest of its component, which names it.

    The stars settle after a number of rounds that grows with the logarithm of the
    longest chain. Each round is written to the shared checkpoint folder. Links with a
    null end and links of a node to itself are ignored.
    """
    spark = edges.sparkSession
    links = edges.selectExpr(f"greatest({a}, {b}) AS a", f"least({a}, {b}) AS b").where("a != b").distinct()
    stars = materialize(links, spark, "component-links")
    before = None
    while True:
        both = stars.selectExpr("a AS u", "b AS v").union(stars.selectExpr("b AS u", "a AS v"))
        large = _towards_least(both, larger_only=True)
        small = _towards_least(large.selectExpr("greatest(a, b) AS u", "least(a, b) AS v"), larger_only=False)
        stars = materialize(small, spark, "component-stars")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.selectExpr("a AS node", "b AS component")
        before = now
