"""Connected components of links between integer nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.session import new_run_dir

# Links that one task writes, once there are more than the task slots need.
_TASK_LINKS = 2_000_000


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; component is its smallest reachable node.

    `links` has two integer columns; order, repeats and self-links don't matter.
    Each pass connects the neighbours of a node to the smallest of them, first
    the larger ones and then the smaller ones, until only stars are left. That
    takes about log(path length) passes. Each one is written below the shared
    folder, so the plan stays short and a lost executor repeats little.
    """
    run = new_run_dir(spark, "components")
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    slots, seen, turn = spark.sparkContext.defaultParallelism, None, 0
    while True:
        edges.write.parquet(f"{run}/{turn}")
        edges = spark.read.parquet(f"{run}/{turn}")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")) \
                .union(edges.select("v", "v").distinct())
        seen, turn = state, turn + 1
        # Larger neighbours of each node go to the smallest node next to it (or to itself).
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        up = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Smaller neighbours, and the node itself, go to the smallest one.
        least = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        # Passes hardly add links, so their number tells how many tasks the next table is worth.
        edges = down.union(least.select("u", F.col("m").alias("v"))).distinct() \
            .coalesce(max(slots, state[0] // _TASK_LINKS))
