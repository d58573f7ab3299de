"""Networks with numbers for actors.

Iterative jobs move every link again and again, so each actor gets a number in place of its long id.
Numbers follow the order of ids by code point: the smallest number belongs to the smallest id.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quiltgraph.session import new_output_dir
from quiltgraph.sources.tables import write_and_reload, write_table

# A row's number by Spark is that of its partition, and its place there in so many bits.
_PLACE_BITS = 33


def stored(df: DataFrame) -> DataFrame:
    """Write a step's table, so that the next step starts from it."""
    path = write_table(df, new_output_dir(df.sparkSession, "network_step"))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(nodes: DataFrame) -> DataFrame:
    """``(node, id)``: the distinct nodes with the numbers 0, 1, 2 and so on."""
    rows = write_and_reload(nodes.sparkSession, nodes.select("node").distinct().orderBy("node").select(
        "node", F.monotonically_increasing_id().alias("at")), "numbered_nodes")
    rows = rows.select("node", F.shiftright("at", _PLACE_BITS).alias("part"),
                       F.col("at").bitwiseAND((1 << _PLACE_BITS) - 1).alias("place"))
    parts = rows.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    return rows.join(F.broadcast(starts), "part").select("node", (F.col("start") + F.col("place")).alias("id"))


def numbered_links(graph: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(source, target, weight)`` of a multilayer graph with numbers for actors, and ``(node, id)``.

    The layers of the graph are summed.
    """
    letters = write_and_reload(graph.sparkSession, graph.groupBy("source", "target").agg(
        F.sum("weight").alias("weight")), "summed_graph")
    names = write_and_reload(graph.sparkSession, numbered(
        letters.select(F.explode(F.array("source", "target")).alias("node"))), "actor_numbers")
    for end in ("source", "target"):
        letters = letters.join(names.toDF(end, f"{end}_id"), end).drop(end)
    return letters.select(F.col("source_id").alias("source"), F.col("target_id").alias("target"), "weight"), names


def dealt_by(links: DataFrame, end: str) -> DataFrame:
    """Links kept by one end, so that joins on it move only the other table; unpersist them after use."""
    n = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return links.repartition(n, end).sortWithinPartitions(end).persist(StorageLevel.MEMORY_AND_DISK)
