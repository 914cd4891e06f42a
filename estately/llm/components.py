"""Connected components of a link table, computed by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estately.session import checkpoint_dir


def saved(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's shared checkpoint folder."""
    checkpoint_dir(spark)
    return df.checkpoint()


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
    return row["n"], row["x"]


def connected_components(spark: SparkSession, links: DataFrame, left: str, right: str) -> DataFrame:
    """Per linked node its component: the smallest node that links lead to.

    Large-star and small-star steps alternate until nothing changes. Each turns a node's
    links towards its smallest neighbour, so the number of links never grows and no task
    or driver holds a component. Nulls and self-links connect nothing.
    Returns ``node`` and ``component`` for every node with a link to another node.
    """
    edges = saved(spark, links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
                  .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("a") != F.col("b"))).distinct())
    before = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = (both.where(F.col("b") > F.col("a")).join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a")
                 .select(F.explode(F.array(F.struct(F.col("a").alias("a"), F.col("m").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                 .select("e.*").where(F.col("a") != F.col("b")).distinct())
        edges = saved(spark, small)
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))
