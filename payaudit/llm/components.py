"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payaudit.sources.workspace import new_work_folder


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every linked node.

    Every round gives each node the smallest component among its neighbours'
    and then that component's own one, so that the rounds needed grow with the
    logarithm of the longest chain. Rounds are written to the shared folder:
    a lost executor repeats one round at most. Repeated links and links of a
    node to itself do no harm; nulls link nothing.
    """
    spark = links.sparkSession
    folder = new_work_folder(spark, "components")
    known = links.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()
    known.union(known.select("b", "a")).distinct().write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    first = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    first.withColumn("component", F.least("node", "component")).write.parquet(f"{folder}/0")

    done = 0
    while True:
        now = spark.read.parquet(f"{folder}/{done}").select("node", "component")
        near = (
            links.join(now, links["b"] == now["node"])
            .groupBy(F.col("a").alias("near_node"))
            .agg(F.min("component").alias("near"))
        )
        joined = now.join(near, F.col("node") == F.col("near_node")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component")
        )
        step = f"{folder}/{done + 1}-near"
        joined.write.parquet(step)
        joined = spark.read.parquet(step)
        parents = joined.select(F.col("node").alias("parent"), F.col("component").alias("next"))
        joined.join(parents, F.col("component") == F.col("parent")).select(
            "node", F.col("next").alias("component"), (F.col("next") != F.col("old")).alias("changed")
        ).write.parquet(f"{folder}/{done + 1}")
        done += 1
        latest = spark.read.parquet(f"{folder}/{done}")
        if latest.filter("changed").isEmpty():
            return latest.select("node", "component")
