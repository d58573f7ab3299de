"""How much the sources overlap: shared correspondent pairs and letters, shared actors.

Pairs of layers come from grouping by the shared item (a correspondent pair, or a node row)
and expanding the item's layer list, which is bounded by the number of layers. No join pairs up
rows of the big tables, and dense layer-by-layer grids are built by exploding a rank sequence
and equi-joining the small layer tables, never by a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quiltgraph.functions.text import split_list
from quiltgraph.operators.quality import node_layer_counts


def _layer_pairs(items: Column) -> Column:
    """All (a, b) with a < b from a sorted array of distinct ``struct(layer, n)``."""
    return F.flatten(F.transform(
        items, lambda x, i: F.transform(F.slice(items, i + 2, F.array_size(items)),
                                        lambda y: F.struct(x.alias("a"), y.alias("b")))))


def pair_counts(edges_clean: DataFrame, layer_col: str = "short_sources") -> DataFrame:
    """Rows per (layer, correspondent pair); null endpoints are values of their own."""
    return (edges_clean.groupBy(F.col(layer_col).alias("layer"), "source", "target")
            .agg(F.count(F.lit(1)).alias("n")))


def _per_pair_layers(counts: DataFrame) -> DataFrame:
    """Per correspondent pair: its layers with row counts (sorted), and the smallest count."""
    return (counts.groupBy("source", "target")
            .agg(F.sort_array(F.collect_list(F.struct("layer", "n"))).alias("items"),
                 F.min("n").alias("bound"))
            .filter(F.array_size("items") >= 2))


def shared_pairs(edges_clean: DataFrame, layer_col: str = "short_sources",
                 counts: DataFrame | None = None) -> DataFrame:
    """Distinct directed correspondent pairs held by both layers; diagonal: per layer.

    ``counts`` is a stored table of :func:`pair_counts`, when there is one.
    """
    counts = pair_counts(edges_clean, layer_col) if counts is None else counts
    per_pair = _per_pair_layers(counts)
    off = (per_pair.select(F.explode(_layer_pairs(F.col("items"))).alias("p"))
           .groupBy(F.col("p.a.layer").alias("layer_a"), F.col("p.b.layer").alias("layer_b"))
           .agg(F.count(F.lit(1)).alias("weight")))
    diag = counts.groupBy("layer").agg(F.count(F.lit(1)).alias("weight")) \
        .select(F.col("layer").alias("layer_a"), F.col("layer").alias("layer_b"), "weight")
    return off.unionByName(diag)


def shared_edges(edges_clean: DataFrame, layer_col: str = "short_sources",
                 bound: str = "all", counts: DataFrame | None = None) -> DataFrame:
    """Estimated letters in both layers; diagonal: distinct letters per layer.

    Per shared correspondent pair the estimate is the smallest row count among all layers
    holding it (``bound="all"``) or among the two layers only (``bound="pair"``).
    """
    counts = pair_counts(edges_clean, layer_col) if counts is None else counts
    per_pair = _per_pair_layers(counts)
    expanded = per_pair.select("bound", F.explode(_layer_pairs(F.col("items"))).alias("p"))
    w = F.col("bound") if bound == "all" else F.least(F.col("p.a.n"), F.col("p.b.n"))
    off = (expanded.groupBy(F.col("p.a.layer").alias("layer_a"), F.col("p.b.layer").alias("layer_b"))
           .agg(F.sum(w).cast("bigint").alias("weight")))
    diag = (edges_clean.groupBy(F.col(layer_col).alias("layer"))
            .agg(F.count_distinct("evt").alias("weight"))
            .select(F.col("layer").alias("layer_a"), F.col("layer").alias("layer_b"), "weight"))
    return off.unionByName(diag)


def overlap_total(shared: DataFrame) -> DataFrame:
    """Sum of the off-diagonal weights, 0 when there are none."""
    return (shared.filter(F.col("layer_a") != F.col("layer_b"))
            .agg(F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("total")))


def report_layer_order(summary: DataFrame) -> DataFrame:
    """Short labels in the order of the layer summary, first occurrence only, ranked 1, 2, ...

    ``summary`` has ``layer``, ``short_label`` and ``letters``; the order is letters
    descending, then layer. The table has one row per layer.
    """
    first = (summary.groupBy("short_label")
             .agg(F.min(F.struct((-F.col("letters")).alias("neg"), F.col("layer"))).alias("pos")))
    order = Window.orderBy(F.col("pos.neg"), F.col("pos.layer"))
    return first.select(F.row_number().over(order).alias("rank"), F.col("short_label").alias("label"))


def lower_triangle(order: DataFrame, weights: DataFrame, measure: str) -> DataFrame:
    """Dense lower triangle (with diagonal) of a symmetric weight table in a given layer order.

    ``order`` is ``(rank, label)``; ``weights`` is ``(layer_a, layer_b, weight)`` with
    ``layer_a <= layer_b``. Cells without a weight are 0.
    """
    rows = order.select(F.col("rank").alias("row_rank"), F.col("label").alias("row_layer"),
                        F.explode(F.sequence(F.lit(1), F.col("rank"))).alias("col_rank"))
    cols = order.select(F.col("rank").alias("col_rank"), F.col("label").alias("col_layer"))
    grid = rows.join(cols, "col_rank")
    a, b = F.least("row_layer", "col_layer"), F.greatest("row_layer", "col_layer")
    keyed = grid.withColumn("layer_a", a).withColumn("layer_b", b)
    j = keyed.join(weights, ["layer_a", "layer_b"], "left")
    return j.select(F.lit(measure).alias("measure"), F.col("row_rank").cast("int"),
                    F.col("col_rank").cast("int"), "row_layer", "col_layer",
                    F.coalesce(F.col("weight"), F.lit(0)).cast("bigint").alias("weight"))


# --- overlap of node source lists ---------------------------------------------------------

def layer_membership(nodes_raw: DataFrame) -> DataFrame:
    """Per label in node source lists: rows listing it, and rows listing only it."""
    return node_layer_counts(nodes_raw).select(
        "layer", F.col("members").cast("bigint"), F.col("unique").cast("bigint"))


def layer_similarity(nodes_raw: DataFrame) -> DataFrame:
    """Per pair of labels listed together: shared rows, Jaccard similarity and distance."""
    lst = F.sort_array(F.array_distinct(split_list(F.col("sources"))))
    labels = nodes_raw.select(lst.alias("labels")).filter(F.array_size("labels") >= 2)
    pairs = F.flatten(F.transform(
        F.col("labels"), lambda x, i: F.transform(
            F.slice(F.col("labels"), i + 2, F.array_size(F.col("labels"))),
            lambda y: F.struct(x.alias("a"), y.alias("b")))))
    shared = (labels.select(F.explode(pairs).alias("p"))
              .groupBy(F.col("p.a").alias("layer_a"), F.col("p.b").alias("layer_b"))
              .agg(F.count(F.lit(1)).alias("weight")))
    members = layer_membership(nodes_raw)
    ma = members.select(F.col("layer").alias("layer_a"), F.col("members").alias("m_a"))
    mb = members.select(F.col("layer").alias("layer_b"), F.col("members").alias("m_b"))
    j = shared.join(ma, "layer_a").join(mb, "layer_b")
    union = F.col("m_a") + F.col("m_b") - F.col("weight")
    return j.select("layer_a", "layer_b", "weight",
                    (F.col("weight") / union).alias("jaccard"),
                    ((F.col("m_a") + F.col("m_b") - 2 * F.col("weight")) / union)
                    .alias("jaccard_distance"))


def _label_grid(members: DataFrame, order_cols) -> DataFrame:
    """Every ordered pair of labels, diagonal included, with both ranks, via a rank sequence."""
    ranked = members.select("layer", "members", "unique",
                            F.row_number().over(Window.orderBy(*order_cols)).alias("rank"),
                            F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))).alias("n_labels"))
    left = ranked.select("layer", "members", "unique", "rank",
                         F.explode(F.sequence(F.lit(1), F.col("n_labels"))).alias("other_rank"))
    right = ranked.select(F.col("rank").alias("other_rank"), F.col("layer").alias("other"))
    return left.join(right, "other_rank")


def _symmetric_weights(sim: DataFrame) -> DataFrame:
    return sim.select(F.col("layer_a").alias("layer"), F.col("layer_b").alias("other"), "weight") \
        .unionByName(sim.select(F.col("layer_b").alias("layer"), F.col("layer_a").alias("other"),
                                "weight"))


def layer_containment(nodes_raw: DataFrame) -> DataFrame:
    """For every ordered pair of labels: the share of the first's rows that also list the second."""
    members = layer_membership(nodes_raw)
    grid = _label_grid(members, [F.col("layer")])
    w = _symmetric_weights(layer_similarity(nodes_raw))
    j = grid.join(w, ["layer", "other"], "left")
    share = F.when(F.col("layer") == F.col("other"), F.lit(0.0)).otherwise(
        F.coalesce(F.col("weight") / F.col("members"), F.lit(0.0)))
    return j.select("layer", "other", share.alias("share"))


def layer_flow_matrix(nodes_raw: DataFrame) -> DataFrame:
    """Symmetric shared-row matrix with exclusive rows on the diagonal, labels ranked by size."""
    members = layer_membership(nodes_raw)
    grid = _label_grid(members, [F.desc("members"), F.asc("layer")])
    w = _symmetric_weights(layer_similarity(nodes_raw))
    j = grid.join(w, ["layer", "other"], "left")
    weight = F.when(F.col("layer") == F.col("other"), F.col("unique")).otherwise(
        F.coalesce(F.col("weight"), F.lit(0)))
    return j.select("layer", "other", F.col("rank").cast("int"),
                    F.col("other_rank").cast("int"), weight.cast("bigint").alias("weight"))
