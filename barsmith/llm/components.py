"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.session import run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link: ``(node, label)``.

    ``links`` has columns ``a`` and ``b`` of one sortable type. In each turn a node
    takes the least label among its neighbours and then that node's own label, so
    long chains shorten fast. Every turn is written and read back, and nothing but
    the number of changed labels reaches the driver.
    """
    spark, path = links.sparkSession, run_dir(links.sparkSession, "components")
    links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().write.parquet(f"{path}/links")
    both = spark.read.parquet(f"{path}/links")
    both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("label")).write.parquet(f"{path}/0")
    turn = 0
    while True:
        labels = spark.read.parquet(f"{path}/{turn}")
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        best = labels.join(near, labels.node == near.a).select("node", "label", F.least("label", "near").alias("best"))
        onward = labels.select(F.col("node").alias("best"), F.col("label").alias("further"))
        turn += 1
        best.join(onward, "best").select("node", F.least("best", "further").alias("label"), (F.least("best", "further") < F.col("label")).alias("changed")).write.parquet(f"{path}/{turn}")
        labels = spark.read.parquet(f"{path}/{turn}")
        if labels.where("changed").isEmpty():
            return labels.select("node", "label")
