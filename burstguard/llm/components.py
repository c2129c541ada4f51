"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstguard.llm.scratch import Scratch
from burstguard.session import scratch_path


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back.

    This ends its lineage: what follows reads files that outlive any executor.
    """
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


SHARES = 16  # a node's edges are dealt to so many join keys, as a hub may have a large part of all edges


def _with_least_neighbour(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with m, the smallest of u and all its v."""
    share = F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)).cast("array<bigint>")).alias("share")
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", "m", share)
    dealt = edges.withColumn("share", F.pmod(F.xxhash64("v"), F.lit(SHARES)))
    return dealt.join(least, ["u", "share"]).select("u", "v", F.least("u", "m").alias("m"))


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Component of each node in ``edges`` (u, v): columns node and component.

    The component's name is its smallest node.  Edges may repeat, point either way or be
    loops; nodes without an edge don't appear.  A large-star step links the larger
    neighbours of each node to its least neighbour, a small-star step the others; they
    alternate until nothing changes.  Each works by sums and joins on single edges, and a
    hub's edges are spread over several join keys, so no task gathers a node's neighbours.
    """
    with Scratch(spark) as scratch:
        once = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct()
        now, seen = scratch.keep(once, "edges"), None
        while True:
            both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
            large = _with_least_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            falling = large.where("u > v").distinct()
            small = _with_least_neighbour(falling)
            linked = small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(small.select("u", F.col("m").alias("v")))
            now = scratch.keep(linked.where("u > v").distinct(), "edges")
            state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
            if state == seen:
                break
            seen = state
        leaves = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        return stored(spark, leaves.unionByName(now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()), "components")
