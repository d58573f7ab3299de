"""The weighted directed multilayer graph of letters and its node measures.

The graph is a table ``(source, target, layer, weight)``; every measure is one hop, so each is
a grouped aggregate over the two endpoint "arms" of the edges. Partial aggregation collapses a
hub's many rows on the map side before the shuffle, so a sender holding a large share of all
letters does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiltgraph.params import HIGH_DEGREE


def multilayer_edges(edges_clean: DataFrame) -> DataFrame:
    """One edge per (sender, recipient, layer), weighted by its letter rows.

    Rows with a null endpoint are dropped; repeated rows count; self-letters are self-loops.
    """
    return (edges_clean.filter(F.col("source").isNotNull() & F.col("target").isNotNull())
            .groupBy("source", "target", F.col("datasource").alias("layer"))
            .agg(F.count(F.lit(1)).alias("weight")))


def edge_arms(graph: DataFrame) -> DataFrame:
    """Each graph edge as two rows, one per endpoint: ``(node, layer, w_in, w_out)``."""
    none = F.lit(0).cast("bigint")
    arms = F.array(
        F.struct(F.col("source").alias("node"), "layer", none.alias("w_in"), F.col("weight").alias("w_out")),
        F.struct(F.col("target").alias("node"), "layer", F.col("weight").alias("w_in"), none.alias("w_out")))
    return graph.select(F.inline(arms))


def node_degrees(graph: DataFrame) -> DataFrame:
    """Weighted in, out and total degree, and unweighted degree (a self-loop counts twice)."""
    return (edge_arms(graph).groupBy("node")
            .agg(F.sum("w_in").alias("w_in"), F.sum("w_out").alias("w_out"),
                 F.count(F.lit(1)).alias("degree"))
            .select("node", "w_in", "w_out", (F.col("w_in") + F.col("w_out")).alias("w_degree"),
                    "degree"))


def multilayer_nodes(graph: DataFrame) -> DataFrame:
    """Nodes whose letters, sent or received, span two or more layers."""
    per_node = (edge_arms(graph).select("node", "layer").distinct()
                .groupBy("node").agg(F.count(F.lit(1)).alias("n_layers")))
    return per_node.filter(F.col("n_layers") >= 2)


def share_row(degrees: DataFrame, member: "F.Column", part_name: str,
              whole_name: str = "nodes") -> DataFrame:
    """One row over all graph nodes: how many satisfy ``member``, how many there are, the share."""
    stats = degrees.agg(F.count_if(member).alias(part_name), F.count(F.lit(1)).alias(whole_name))
    return stats.select(part_name, whole_name,
                        F.try_divide(F.col(part_name), F.col(whole_name)).cast("double")
                        .alias("share"))


def multilayer_share(degrees: DataFrame, multilayer: DataFrame) -> DataFrame:
    """Multilayer nodes, all graph nodes, and the multilayer share."""
    flagged = degrees.join(multilayer.select("node", F.lit(True).alias("_ml")), "node", "left")
    return share_row(flagged, F.col("_ml").isNotNull(), "multilayer")


def high_degree_share(degrees: DataFrame, threshold: int = HIGH_DEGREE) -> DataFrame:
    """High-degree nodes, all graph nodes, and the high-degree share."""
    return share_row(degrees, F.col("w_degree") >= threshold, "high")


def one_way_nodes(multilayer: DataFrame, degrees: DataFrame) -> DataFrame:
    """Among multilayer nodes, how many only send (no letter in) and only receive."""
    j = multilayer.select("node").join(degrees, "node", "inner")
    stats = j.agg(F.count(F.lit(1)).alias("total"),
                  F.count_if(F.col("w_in") == 0).alias("senders"),
                  F.count_if(F.col("w_out") == 0).alias("receivers"))
    rows = F.array(
        F.struct(F.lit("sender").alias("role"), F.col("senders").alias("n"),
                 F.try_divide(F.col("senders"), F.col("total")).cast("double").alias("share")),
        F.struct(F.lit("receiver").alias("role"), F.col("receivers").alias("n"),
                 F.try_divide(F.col("receivers"), F.col("total")).cast("double").alias("share")))
    return stats.select(F.inline(rows))


def high_degree_nodes(degrees: DataFrame, threshold: int = HIGH_DEGREE) -> DataFrame:
    """Nodes with weighted degree at least ``threshold``, highest first, ties by node."""
    return (degrees.filter(F.col("w_degree") >= threshold).select("node", "w_degree")
            .orderBy(F.desc("w_degree"), F.asc("node")))


def split_multilayer_by_degree(multilayer: DataFrame, degrees: DataFrame,
                               threshold: int = HIGH_DEGREE) -> DataFrame:
    """Each multilayer node with its band: ``high`` at or above the threshold, else ``low``."""
    return (multilayer.select("node").join(degrees.select("node", "w_degree"), "node", "left")
            .select("node", F.when(F.col("w_degree") >= threshold, "high").otherwise("low")
                    .alias("band")))


def degree_bands(bands: DataFrame) -> DataFrame:
    """Exactly two rows, ``high`` and ``low``: nodes per band and the band's share."""
    stats = bands.agg(F.count(F.lit(1)).alias("total"),
                      F.count_if(F.col("band") == "high").alias("high"),
                      F.count_if(F.col("band") == "low").alias("low"))
    rows = F.array(*[
        F.struct(F.lit(b).alias("band"), F.col(b).alias("n"),
                 F.try_divide(F.col(b), F.col("total")).cast("double").alias("share"))
        for b in ("high", "low")])
    return stats.select(F.inline(rows))


def degree_distribution(degrees: DataFrame, nodeset: DataFrame | None = None) -> DataFrame:
    """Nodes per unweighted degree, optionally restricted to a node set (a semi join)."""
    d = degrees
    if nodeset is not None:
        d = d.join(nodeset.select("node"), "node", "left_semi")
    return d.groupBy("degree").agg(F.count(F.lit(1)).alias("n_nodes"))
