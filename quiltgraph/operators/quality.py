"""Completeness and precision profiles of the edge and node snapshots.

Each report is one grouped aggregate (partial aggregation on the map side, one shuffle on the
grouping key) in place of a loop over layers or columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quiltgraph.functions.text import split_list
from quiltgraph.operators.clean import layer_lookup
from quiltgraph.params import (COHORT_DEGREES, COHORT_FIELDS, EDGE_FIELDS, MISSING,
                               NODE_FIELDS)


def _unpivot_shares(wide: DataFrame, keys: list[str], total: str, fields, prefix: str) -> DataFrame:
    """Turn per-field non-null counts into one row per field with its share of ``total``."""
    entries = F.array(*[F.struct(F.lit(f).alias("field"),
                                 F.try_divide(F.col(f"{prefix}{f}"), F.col(total)).alias("share"))
                        for f in fields])
    return wide.select(*keys, total, F.inline(entries))


def node_layer_members(nodes_raw: DataFrame) -> DataFrame:
    """One row per (node row, distinct label in its ``sources`` list), with the list's size.

    Labels are split on ``;`` exactly, never merged or trimmed. Null lists give no row.
    """
    lst = split_list(F.col("sources"))
    return (nodes_raw.select(F.array_size(lst).alias("n_labels"),
                             F.explode(F.array_distinct(lst)).alias("layer")))


def node_layer_counts(nodes_raw: DataFrame) -> DataFrame:
    """Per label: ``members`` rows listing it and ``unique`` rows listing only it."""
    return (node_layer_members(nodes_raw).groupBy("layer")
            .agg(F.count(F.lit(1)).alias("members"),
                 F.count_if(F.col("n_labels") == 1).alias("unique")))


def layer_summary(edges_clean: DataFrame, nodes_raw: DataFrame) -> DataFrame:
    """Per merged edge layer: short label, distinct letters, node rows listing the layer.

    Ordered by letters descending, then layer; this is the layer order of the other reports.
    """
    letters = (edges_clean.groupBy(F.col("datasource").alias("layer"),
                                   F.col("short_sources").alias("short_label"))
               .agg(F.count_distinct("evt").alias("letters")))
    actors = node_layer_counts(nodes_raw).select("layer", F.col("members").alias("actors"))
    return (letters.join(actors, "layer", "left")
            .select("layer", "short_label", "letters",
                    F.coalesce(F.col("actors"), F.lit(0)).cast("bigint").alias("actors"))
            .orderBy(F.desc("letters"), F.asc("layer")))


def edge_completeness(edges_clean: DataFrame, fields=EDGE_FIELDS) -> DataFrame:
    """Per short label and field: share of rows (with a letter id) whose field is filled."""
    wide = (edges_clean.groupBy(F.col("short_sources").alias("layer"))
            .agg(F.count("evt").alias("n_edges"),
                 *[F.count(F.col(f)).alias(f"nn_{f}")
                   for f in fields]))
    return _unpivot_shares(wide, ["layer"], "n_edges", fields, "nn_")


def date_precision(edges_clean: DataFrame, with_missing: bool = False) -> DataFrame:
    """Share of each date precision class within each short label.

    Without ``with_missing`` rows with no class are left out; with it they count as MISSING.
    """
    kind = F.col("date_type")
    base = edges_clean
    if with_missing:
        kind = F.coalesce(kind, F.lit(MISSING))
    else:
        base = base.filter(kind.isNotNull())
    counts = base.groupBy(F.col("short_sources").alias("layer"), kind.alias("date_type")).count()
    per_layer = Window.partitionBy("layer")
    return counts.select("layer", "date_type", F.col("count").alias("n"),
                         (F.col("count") / F.sum("count").over(per_layer)).alias("share"))


def node_completeness(nodes_clean: DataFrame, degrees=COHORT_DEGREES, fields=NODE_FIELDS,
                      required: dict[str, str] | None = None) -> DataFrame:
    """Filled share per field for all rows and for cohorts of rising stored degree.

    ``required`` names columns and the value that each cohort's rows must have (persons, unless
    given).
    One pass with conditional counts for every (cohort, field); empty cohorts keep their rows
    with a null share.
    """
    chosen = F.lit(True)
    for column, value in ({"type": "Person"} if required is None else required).items():
        chosen = chosen & (F.col(column) == value)
    cohorts = [(0, F.lit(True))] + [(t, (F.col("degree") >= t) & chosen) for t in degrees]
    aggs = []
    for i, (_, cond) in enumerate(cohorts):
        aggs.append(F.count_if(cond).alias(f"n_{i}"))
        for f in fields:
            aggs.append(F.count_if(cond & F.col(f).isNotNull()).alias(f"c_{i}_{f}"))
    wide = nodes_clean.agg(*aggs)
    rows = []
    for i, (t, _) in enumerate(cohorts):
        for f in fields:
            rows.append(F.struct(F.lit(t).cast("bigint").alias("min_degree"),
                                 F.col(f"n_{i}").alias("n_nodes"), F.lit(f).alias("field"),
                                 F.try_divide(F.col(f"c_{i}_{f}"), F.col(f"n_{i}")).alias("share")))
    return wide.select(F.inline(F.array(*rows)))


def cohort_completeness(nodes_clean: DataFrame, by: str = "gender", values=("Female", "Male"),
                        required: dict[str, str] | None = None, degrees=(0, *COHORT_DEGREES),
                        fields=COHORT_FIELDS) -> DataFrame:
    """Filled share per field for cohorts of rising stored degree, per value of the column ``by``.

    ``required`` names columns and the value that each must have (persons, unless given). Every
    cohort has its rows; an empty one has a null share.
    """
    chosen = F.col(by).isin(*values)
    for column, value in (required or {"type": "Person"}).items():
        chosen = chosen & (F.col(column) == value)
    levels = F.array(*[F.lit(t).cast("bigint") for t in degrees])
    reached = F.filter(levels, lambda t: F.col("degree") >= t)
    counts = (nodes_clean.filter(chosen).select(by, F.explode(reached).alias("min_degree"), *fields)
              .groupBy(by, "min_degree")
              .agg(F.count(F.lit(1)).alias("n_nodes"), *[F.count(F.col(f)).alias(f"nn_{f}")
                                                         for f in fields]))
    grid = (nodes_clean.sparkSession.range(1)
            .select(F.explode(F.array(*[F.lit(v) for v in values])).alias(by))
            .select(by, F.explode(levels).alias("min_degree")))
    wide = grid.join(counts, [by, "min_degree"], "left").fillna(0, ["n_nodes"])
    return _unpivot_shares(wide, [by, "min_degree"], "n_nodes", fields, "nn_").select(
        by, "min_degree", "field", "n_nodes", "share")


def layer_letters_by_year(edges_merged: DataFrame) -> DataFrame:
    """Distinct letters per layer and estimated year, and how many layers have that year.

    Rows without a year count as a year of their own.
    """
    counts = edges_merged.groupBy(F.col("datasource").alias("layer"), "year").agg(
        F.count_distinct("evt").alias("letters"))
    return counts.withColumn("n_layers", F.count(F.lit(1)).over(Window.partitionBy("year")))


def exclusive_nodes(layers: DataFrame, nodes_raw: DataFrame) -> DataFrame:
    """Per edge layer: node rows listing only it, node rows listing it, and their ratio."""
    counts = node_layer_counts(nodes_raw)
    return (layers.select("layer").join(counts, "layer", "left")
            .select("layer",
                    F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique_nodes"),
                    F.coalesce(F.col("members"), F.lit(0)).cast("bigint").alias("number_of_nodes"))
            .withColumn("prop", F.try_divide(F.col("unique_nodes"), F.col("number_of_nodes"))
                        .cast("double")))


def degree_by_layer_count(nodes_clean: DataFrame) -> DataFrame:
    """Mean stored in-, out- and total degree by the number of sources listed, ascending."""
    return (nodes_clean.filter(F.col("len_sources").isNotNull())
            .groupBy("len_sources")
            .agg(F.avg("in_degree").alias("in_degree"), F.avg("out_degree").alias("out_degree"),
                 F.avg("degree").alias("degree"), F.count(F.lit(1)).alias("num_people"))
            .orderBy("len_sources"))


def stored_vs_observed_degree(nodes_raw: DataFrame, node_degrees: DataFrame) -> DataFrame:
    """Stored letter counts of each actor beside the counts observed in the edges."""
    stored = nodes_raw.select(
        "person",
        F.coalesce(F.col("out_degree"), F.lit(0)).cast("bigint").alias("stored_out"),
        F.coalesce(F.col("in_degree"), F.lit(0)).cast("bigint").alias("stored_in")).distinct()
    obs = node_degrees.select(F.col("node").alias("person"), F.col("w_out").alias("observed_out"),
                              F.col("w_in").alias("observed_in"))
    j = stored.join(obs, "person", "left")
    o_out = F.coalesce(F.col("observed_out"), F.lit(0)).cast("bigint")
    o_in = F.coalesce(F.col("observed_in"), F.lit(0)).cast("bigint")
    return j.select("person", "stored_out", "stored_in", o_out.alias("observed_out"),
                    o_in.alias("observed_in"), (o_out - F.col("stored_out")).alias("out_gap"),
                    (o_in - F.col("stored_in")).alias("in_gap"))


def membership_mismatch(nodes_raw: DataFrame, edges_merged: DataFrame,
                        source_labels: DataFrame) -> DataFrame:
    """Per actor: layers listed on its node rows versus layers of its letters, and both gaps.

    Node labels are merged like edge layers before comparing. Lists are sorted and never null.
    """
    lk = layer_lookup(source_labels).select(F.col("datasource").alias("_raw"),
                                            F.col("merged").alias("_merged"))
    node_labels = nodes_raw.select("person", F.explode_outer(split_list(F.col("sources"))).alias("_raw"))
    node_side = (node_labels.join(lk, "_raw", "left")
                 .select("person", F.coalesce("_merged", "_raw").alias("layer"),
                         F.lit(True).alias("on_node"), F.lit(False).alias("on_edge")))
    ends = edges_merged.select(F.col("source").alias("person"), F.col("datasource").alias("layer")) \
        .unionByName(edges_merged.select(F.col("target").alias("person"),
                                         F.col("datasource").alias("layer")))
    edge_side = (ends.filter(F.col("person").isNotNull()).distinct()
                 .select("person", "layer", F.lit(False).alias("on_node"), F.lit(True).alias("on_edge")))
    flags = (node_side.unionByName(edge_side).groupBy("person", "layer")
             .agg(F.max("on_node").alias("on_node"), F.max("on_edge").alias("on_edge")))

    def listed(cond):
        return F.sort_array(F.collect_list(F.when(cond & F.col("layer").isNotNull(), F.col("layer"))))

    return flags.groupBy("person").agg(
        listed(F.col("on_node")).alias("node_layers"),
        listed(F.col("on_edge")).alias("edge_layers"),
        listed(F.col("on_node") & ~F.col("on_edge")).alias("only_nodes"),
        listed(F.col("on_edge") & ~F.col("on_node")).alias("only_edges"))
