"""How much an actor's neighbourhood grows when the sources are combined.

An actor's *primary* layer is the one giving it the most distinct neighbours in one direction
(recipients of a sender, or senders of a recipient). Neighbours stay rows throughout: a hub's
neighbourhood is never gathered into one list. Growth curves add an actor's layers largest
first; since Spark has no distinct count over a window, each neighbour is counted once at the
first rank that reaches it, and a running sum over ranks gives the curve.

``graph`` is the table of :func:`quiltgraph.operators.graph.multilayer_edges`: a hub's letters are
already one row for each correspondent and layer when they meet its other rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quiltgraph.sources.tables import small_tasks

DIRECTIONS = {"out": ("source", "target", "sender"), "in": ("target", "source", "receiver")}
GROWTH_COLUMNS = ["actor", "source_rank", "prop", "num_correspondences", "type"]


def _neighbours(graph: DataFrame, direction: str, actors: DataFrame | None) -> DataFrame:
    """Distinct (actor, layer, neighbour), one for each edge of the multilayer graph.

    An actor's rows lie in one of many small tasks, so that what follows needs no other shuffle.
    """
    me, other, _ = DIRECTIONS[direction]
    tasks = small_tasks(graph)
    rows = graph.select(F.col(me).alias("actor"), "layer", F.col(other).alias("nb")).repartition(tasks, "actor")
    if actors is not None:
        chosen = actors.select(F.col("node").alias("actor")).repartition(tasks, "actor")
        rows = rows.join(chosen, "actor", "left_semi")
    return rows


def _layer_sizes(nb: DataFrame) -> DataFrame:
    return nb.groupBy("actor", "layer").agg(F.count(F.lit(1)).alias("n_layer"))


def growth(graph: DataFrame, direction: str = "out",
           actors: DataFrame | None = None) -> DataFrame:
    """One row per actor: number of layers, all distinct neighbours, and growth over primary.

    ``actors`` (a ``node`` column) restricts the result, as a semi join applied before the
    neighbour aggregation.
    """
    nb = _neighbours(graph, direction, actors)
    per_actor = (_layer_sizes(nb).groupBy("actor")
                 .agg(F.max("n_layer").alias("primary"), F.count(F.lit(1)).alias("source_rank")))
    total = nb.select("actor", "nb").distinct().groupBy("actor") \
        .agg(F.count(F.lit(1)).alias("num_correspondences"))
    j = per_actor.join(total, "actor")
    return j.select("actor", "source_rank",
                    (F.col("num_correspondences") / F.col("primary")).alias("prop"),
                    "num_correspondences", F.lit(DIRECTIONS[direction][2]).alias("type"))


def growth_curve(graph: DataFrame, direction: str = "out",
                 actors: DataFrame | None = None) -> DataFrame:
    """One row per (actor, k): distinct neighbours in its k largest layers, and that over the first.

    Layers rank by their own size (ties by layer name), not by what they add; every rank keeps
    its row even when the layer adds nobody.
    """
    nb = _neighbours(graph, direction, actors)
    sizes = _layer_sizes(nb)
    by_size = Window.partitionBy("actor").orderBy(F.desc("n_layer"), F.asc("layer"))
    ranks = sizes.select("actor", "layer", "n_layer", F.row_number().over(by_size).alias("rank"))
    first_rank = (nb.join(ranks.select("actor", "layer", "rank"), ["actor", "layer"])
                  .groupBy("actor", "nb").agg(F.min("rank").alias("rank")))
    added = first_rank.groupBy("actor", "rank").agg(F.count(F.lit(1)).alias("added"))
    curve = ranks.join(added, ["actor", "rank"], "left")
    upto = Window.partitionBy("actor").orderBy("rank").rowsBetween(Window.unboundedPreceding,
                                                                   Window.currentRow)
    first_size = Window.partitionBy("actor").orderBy("rank").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    cum = F.sum(F.coalesce(F.col("added"), F.lit(0))).over(upto)
    top = F.first("n_layer").over(first_size)
    return curve.select("actor", F.col("rank").cast("bigint").alias("source_rank"),
                        (cum / top).alias("prop"), cum.cast("bigint").alias("num_correspondences"),
                        F.lit(DIRECTIONS[direction][2]).alias("type"))


def both_directions(graph: DataFrame, actors: DataFrame | None = None) -> DataFrame:
    """Growth rows of senders and of recipients together."""
    return growth(graph, "out", actors).unionByName(growth(graph, "in", actors))


def actors_by_layer_count(growth_rows: DataFrame) -> DataFrame:
    """Actors per (number of layers, direction), ascending."""
    return (growth_rows.groupBy("source_rank", "type").agg(F.count(F.lit(1)).alias("actors"))
            .orderBy("source_rank", "type"))


def growth_quantiles(growth_rows: DataFrame) -> DataFrame:
    """Exact quartiles of growth per (layers, direction), dropping single-layer actors.

    Linear interpolation between the two nearest order statistics. Spark keeps one count per
    distinct ``prop`` value per group (partially aggregated on the map side), not the rows.
    """
    q = F.percentile(F.col("prop"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    g = (growth_rows.filter(F.col("source_rank") != 1).groupBy("source_rank", "type")
         .agg(F.count(F.lit(1)).alias("n"), q.alias("q")))
    return g.select("source_rank", "type", "n", F.col("q")[0].alias("p25"),
                    F.col("q")[1].alias("median"), F.col("q")[2].alias("p75"))


def approx_growth_quantiles(growth_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (rank error at most ``1/accuracy`` of n) in bounded memory."""
    q = F.percentile_approx(F.col("prop"), [0.25, 0.5, 0.75], accuracy)
    g = (growth_rows.filter(F.col("source_rank") > 1).groupBy("source_rank", "type")
         .agg(F.count(F.lit(1)).alias("n"), q.alias("q")))
    return g.select("source_rank", "type", "n", F.col("q")[0].alias("p25"),
                    F.col("q")[1].alias("median"), F.col("q")[2].alias("p75"))
