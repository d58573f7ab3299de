"""How closely knit the network is: triangles per source, and the dense core of all sources.

Links are undirected: two different actors are linked when a letter goes either way between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quiltgraph.operators.numbering import dealt_by, numbered_links, stored
from quiltgraph.session import checkpoint_dir


def undirected_links(graph: DataFrame, *keys: str) -> DataFrame:
    """Distinct ``(*keys, u, v)`` with u < v; letters to oneself make no link."""
    return (graph.filter("source != target")
            .select(*keys, F.least("source", "target").alias("u"), F.greatest("source", "target").alias("v"))
            .distinct())


def layer_clustering(graph: DataFrame) -> DataFrame:
    """Per layer, and for all layers together (layer null): links, triples, triangles, clustering.

    ``clustering`` is the share of all pairs of an actor's neighbours that are linked themselves.

    Every link points to the end with more neighbours. A triangle then starts at one actor only, and
    even a hub points to few others: no more than the square root of twice the links. So the pairs
    that are looked up stay far fewer than a hub's pairs of neighbours.
    """
    checkpoint_dir(graph.sparkSession)
    every = graph.select("source", "target", F.explode(F.array("layer", F.lit(None))).alias("layer"))
    links = undirected_links(every.withColumn("layer", F.struct("layer")), "layer").checkpoint()
    ends = links.select("layer", F.explode(F.array("u", "v")).alias("node"))
    degrees = ends.groupBy("layer", "node").agg(F.count(F.lit(1)).alias("degree")).checkpoint()
    ranked = links
    for end in ("u", "v"):
        ranked = ranked.join(degrees.select("layer", F.col("node").alias(end),
                                            F.struct("degree", "node").alias(f"rank_{end}")), ["layer", end])
    arrows = ranked.select("layer", F.least("rank_u", "rank_v")["node"].alias("low"),
                           F.greatest("rank_u", "rank_v").alias("high")).checkpoint()
    corners = (arrows.withColumnRenamed("high", "one")
               .join(arrows.withColumnRenamed("high", "two"), ["layer", "low"]).filter("one < two")
               .select("layer", F.col("one.node").alias("low"), F.col("two.node").alias("end")))
    closed = corners.join(arrows.select("layer", "low", F.col("high.node").alias("end")),
                          ["layer", "low", "end"])
    counts = [
        every.select(F.struct("layer").alias("layer")).distinct().select("layer", *_counts()),
        degrees.groupBy("layer").agg(
            F.shiftright(F.sum("degree"), 1).alias("links"),
            F.sum(F.shiftright(F.col("degree") * (F.col("degree") - 1), 1)).alias("triples"),
            F.lit(0).cast("long").alias("triangles")),
        closed.groupBy("layer").agg(F.count(F.lit(1)).alias("triangles")).select(
            "layer", *_counts("triangles"))]
    total = counts[0].unionByName(counts[1]).unionByName(counts[2]).groupBy("layer").agg(
        *[F.sum(c).alias(c) for c in ("links", "triples", "triangles")])
    return total.select("layer.layer", "links", "triples", "triangles",
                        F.try_divide(3 * F.col("triangles"), F.col("triples")).alias("clustering"))


def _counts(*known: str) -> list:
    return [(F.col(c) if c in known else F.lit(0).cast("long")).alias(c)
            for c in ("links", "triples", "triangles")]


def actor_coreness(graph: DataFrame, steps_per_round: int = 3, max_rounds: int = 500) -> DataFrame:
    """``(node, neighbours, coreness)`` for every actor of the network.

    Coreness is the largest k for which an actor belongs to a set in which all have k neighbours.

    Each actor starts from its number of neighbours and keeps lowering it to the largest k for which
    k neighbours stand at k or more. Values only ever fall, so they are exact once their sum stays the
    same. Neighbours are counted per value: a hub is a few counts and no list of its neighbours. Links
    stay where they are; a step only moves a number for each of them.
    """
    letters, names = numbered_links(graph)
    links = undirected_links(letters)
    ways = dealt_by(links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v"))), "v")
    linked = stored(ways.groupBy(F.col("v").alias("id")).agg(F.count(F.lit(1)).alias("neighbours")))
    state, total = linked.withColumnRenamed("neighbours", "k"), None
    downwards = Window.partitionBy("u").orderBy(F.desc("k"))
    for _ in range(max_rounds):
        for _ in range(steps_per_round):
            state = (ways.join(state.withColumnRenamed("id", "v"), "v").select("u", "k").repartition("u")
                     .groupBy("u", "k").agg(F.count(F.lit(1)).alias("n"))
                     .select("u", F.least("k", F.sum("n").over(downwards)).alias("k"))
                     .groupBy(F.col("u").alias("id")).agg(F.max("k").alias("k")))
        state = stored(state)
        before, total = total, state.agg(F.sum("k")).first()[0]
        if total == before:
            break
    else:
        raise RuntimeError("coreness did not converge")
    ways.unpersist()
    return names.join(linked, "id", "left").join(state, "id", "left").select(
        "node", F.coalesce("neighbours", F.lit(0).cast("long")).alias("neighbours"),
        F.coalesce("k", F.lit(0).cast("long")).alias("coreness"))
