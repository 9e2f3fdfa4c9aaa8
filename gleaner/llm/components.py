"""Connected components of a table of links, without collecting any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELS = "id long, component long"


def connected_components(links: DataFrame, work_dir: str) -> DataFrame:
    """Smallest id reachable from every linked id: id, component.

    ``links`` has the long columns a and b. In each round a node takes the
    smallest label among its neighbours, passes it on to the node its own label
    names, and then skips to the label of its label, so the number of rounds
    grows with the logarithm of the longest path. Labels of a round are written
    below ``work_dir``. Nulls and links of a node with itself are ignored.
    """
    spark = links.sparkSession
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both.where("a != b").distinct().write.parquet(f"{work_dir}/edges")
    edges = spark.read.schema("a long, b long").parquet(f"{work_dir}/edges")
    labels = edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("least"))
    labels = labels.select("id", F.least("id", "least").alias("component"))
    step = 0
    while True:
        labels.write.parquet(f"{work_dir}/labels-{step}")
        labels = spark.read.schema(LABELS).parquet(f"{work_dir}/labels-{step}")
        # Links between different labels are what is left to do.
        open_links = (
            edges.join(labels.toDF("a", "own"), "a").join(labels.toDF("b", "other"), "b").where("other < own").select("a", "own", "other")
        )
        open_links.write.parquet(f"{work_dir}/open-{step}")
        open_links = spark.read.schema("a long, own long, other long").parquet(f"{work_dir}/open-{step}")
        if open_links.isEmpty():
            return labels
        offers = labels.unionByName(open_links.select(F.col("a").alias("id"), F.col("other").alias("component")))
        offers = offers.unionByName(open_links.select(F.col("own").alias("id"), F.col("other").alias("component")))
        offers.groupBy("id").agg(F.min("component").alias("component")).write.parquet(f"{work_dir}/hooked-{step}")
        hooked = spark.read.schema(LABELS).parquet(f"{work_dir}/hooked-{step}")
        labels = hooked.join(hooked.toDF("component", "further"), "component").select("id", F.col("further").alias("component"))
        step += 1
