"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.session import new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, as columns node and component.

    ``links`` has the columns a and b, both nodes. Each round points every node at
    the neighbour that comes first in a fixed random order, or at itself, and goes
    on with the graph of the nodes pointed at. That takes about log(nodes) rounds
    for any shape, and no round gathers a node's neighbours: minima are taken in
    every task before the shuffle. Each round is saved, so a lost executor costs
    one round at most.
    """
    spark, folder = links.sparkSession, new_work_dir(links.sparkSession, "components")
    spark_read, rounds = spark.read.parquet, 0

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}-{rounds}")
        return spark_read(f"{folder}/{name}-{rounds}")

    def first(a: str, b: str):
        return F.min(F.least(*(F.struct(F.xxhash64(c).alias("order"), F.col(c).alias("node")) for c in (a, b))))

    left = saved(links.where("a <> b").select("a", "b").distinct(), "links")
    pointed: DataFrame | None = None
    while not left.isEmpty():
        rounds += 1
        ends = left.union(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        to = saved(ends.groupBy("a").agg(first("a", "b").alias("to")).select(F.col("a").alias("node"), "to.node")
                   .toDF("node", "to"), "pointers")
        left = saved(left.join(to.toDF("a", "a_to"), "a").join(to.toDF("b", "b_to"), "b").where("a_to <> b_to")
                     .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(),
                     "links")
        if pointed is None:
            pointed = to
        else:
            pointed = saved(pointed.join(to.toDF("to", "next"), "to", "left")
                            .select("node", F.coalesce("next", "to").alias("to")), "roots")
    if pointed is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    lowest = pointed.groupBy("to").agg(F.min("node").alias("component"))
    return pointed.join(lowest, "to").select("node", "component")
