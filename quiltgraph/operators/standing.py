"""PageRank of correspondents: letters from well-connected writers count for more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiltgraph.operators.numbering import dealt_by, numbered_links, stored


def actor_pagerank(graph: DataFrame, damping: float = 0.85, tolerance: float = 2e-4,
                   steps_per_round: int = 6, max_rounds: int = 40) -> DataFrame:
    """``(node, rank)`` over the graph with its layers summed; ranks sum to 1.

    A writer passes its rank on in proportion to its letters, and the rank of those who write none is
    spread evenly. That solution equals the one in which their rank is lost, scaled to a sum of 1,
    so each step is one join and one grouped sum. Actors have numbers and links stay where they are, so a
    step moves one rank for each link. The table is stored once a round, and the rounds end when the
    rank still to come, judged by what the latest step added, is about ``tolerance`` of each node's own.
    """
    letters, names = numbered_links(graph)
    sent = letters.groupBy("source").agg(F.sum("weight").alias("out"))
    shares = dealt_by(letters.join(sent, "source").select(
        "source", "target", (F.lit(damping) * F.col("weight") / F.col("out")).alias("share")), "source")
    own = names.select("id", F.lit(1.0).alias("rank"))

    def step(state: DataFrame) -> DataFrame:
        received = shares.join(state.select(F.col("id").alias("source"), "rank"), "source").select(
            F.col("target").alias("id"), (F.col("share") * F.col("rank")).alias("rank"))
        return own.unionByName(received).groupBy("id").agg(F.sum("rank").alias("rank"))

    state = own
    for _ in range(max_rounds):
        for _ in range(steps_per_round - 1):
            state = step(state)
        earlier = stored(state)
        state = stored(step(earlier).join(earlier.withColumnRenamed("rank", "earlier"), "id"))
        total, latest = state.agg(F.sum("rank"), F.max(1 - F.col("earlier") / F.col("rank"))).first()
        if total is None or latest * damping / (1 - damping) <= tolerance:
            shares.unpersist()
            return names.join(state, "id").select("node", (F.col("rank") / F.lit(total)).alias("rank"))
    raise RuntimeError("ranks did not converge")
