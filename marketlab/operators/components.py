"""Connected components of links, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlab.session import new_output_dir


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with.

    Every step links each node and its larger neighbours with the smallest node among
    its neighbours, then does the same for its smaller ones, until all links of a
    component lead straight to its smallest node.  The links after each step are written
    below the checkpoint folder.  Links with a null end are left out, and nodes that
    only link to themselves are not returned.
    """
    spark = links.sparkSession
    folder, step = new_output_dir(spark, "components"), 0
    edges = links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("to")) \
        .where(f"{left} is not null and {right} is not null and {left} != {right}").distinct()
    while True:
        edges.write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        several = edges.groupBy("node").count().where("count > 1")
        onward = edges.select(F.col("to").alias("node")).join(edges, "node", "left_semi")
        if several.isEmpty() and onward.isEmpty():
            return edges.select("node", F.col("to").alias("component")) \
                .union(edges.select("to", "to").distinct())
        both = edges.union(edges.select("to", "node"))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        large = both.where("to > node").join(least, "node") \
            .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        smallest = large.groupBy("node").agg(F.min("to").alias("least"))
        edges = large.join(smallest, "node") \
            .select(F.explode(F.array(F.struct("node", F.col("least").alias("to")),
                                      F.struct(F.col("to").alias("node"), F.col("least").alias("to"))))
                    .alias("link")).select("link.*").where("node != to").distinct()
        step += 1
