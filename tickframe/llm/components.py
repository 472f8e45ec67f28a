"""Connected components of a large undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.session import store


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, for edges ``(a, b)``.

    Alternates two steps that hang nodes onto their smallest neighbour until every
    component is a star. Each step is a minimum per node, combined before the
    shuffle, and a join that Spark can split where a node has very many edges.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = store(links, "links"), None
    while True:
        both = links.union(links.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").select(F.explode(F.array(
            F.struct("a", "root"), F.struct(F.col("b").alias("a"), "root"))).alias("e")).select(
                F.col("e.a").alias("a"), F.col("e.root").alias("b"))
        links = store(smaller.where("a <> b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(roots.select("root", "root").distinct())
