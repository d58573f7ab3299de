"""The entry jobs: check one edge and node snapshot and write a full set of reports.

Nothing is written when a check fails. Tables that several reports need are written first, so date
rules and joins with the lookup run once and each report's lineage starts at a stored table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiltgraph.operators import clean, duplicates, graph, growth, overlap, quality, validate
from quiltgraph.params import DAY, YEAR
from quiltgraph.plans import inputs
from quiltgraph.plans.reports import CLEAN_EDGE_COLUMNS, CLEAN_NODE_COLUMNS, overlap_matrix_of
from quiltgraph.session import new_output_dir
from quiltgraph.sources.tables import in_small_tasks, write_and_reload, write_table


class ReportSet:
    """Reports written one by one under a folder, each as its own table."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.out_dir, self.names = spark, out_dir, []

    def put(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report and return the written table."""
        write_table(df, os.path.join(self.out_dir, name))
        self.names.append(name)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.out_dir, name))

    def summary(self) -> DataFrame:
        """One row per written report with its rows."""
        return self.spark.createDataFrame([(n, self.read(n).count()) for n in self.names],
                                          "report string, rows bigint")


def require_valid(edges: DataFrame, nodes: DataFrame, source_labels: DataFrame) -> None:
    """Stop before anything is written when a check of either snapshot fails."""
    validate.require_passed(validate.validate_edges(edges, source_labels), "edge snapshot")
    validate.require_passed(validate.validate_nodes(nodes), "node snapshot")


def write_quality_reports(spark: SparkSession, edges: DataFrame, nodes: DataFrame,
                          source_labels: DataFrame, out_dir: str) -> DataFrame:
    """Write both cleaned snapshots and every quality and duplicate report under ``out_dir``."""
    require_valid(edges, nodes, source_labels)
    out = ReportSet(spark, out_dir)
    edges_clean = out.put("clean_edge_snapshot",
                          clean.clean_edges(edges, source_labels).select(*CLEAN_EDGE_COLUMNS))
    nodes_clean = out.put("clean_node_snapshot",
                          clean.clean_nodes(nodes).select(*CLEAN_NODE_COLUMNS))
    layers = edges_clean.select(F.col("datasource").alias("layer")).distinct()
    out.put("layer_summary", quality.layer_summary(edges_clean, nodes))
    out.put("edge_completeness", quality.edge_completeness(edges_clean))
    out.put("date_precision", quality.date_precision(edges_clean))
    out.put("node_completeness", quality.node_completeness(nodes_clean))
    out.put("exclusive_nodes", quality.exclusive_nodes(layers, nodes))
    out.put("find_duplicates_day", duplicates.find_duplicates(edges_clean, DAY, with_places=True))
    out.put("find_duplicates_year", duplicates.find_duplicates(edges_clean, YEAR))
    out.put("duplicate_pairs", duplicates.duplicate_pairs(edges_clean))
    out.put("duplicate_total", duplicates.duplicate_total(edges_clean))
    return out.summary()


def write_connectivity_reports(spark: SparkSession, edges: DataFrame, nodes: DataFrame,
                               source_labels: DataFrame, out_dir: str) -> DataFrame:
    """Write every report on overlap, connections and network growth under ``out_dir``."""
    require_valid(edges, nodes, source_labels)
    out = ReportSet(spark, out_dir)
    labelled = write_and_reload(spark, clean.label_layers(edges, source_labels).select(
        "evt", "source", "target", "datasource", "short_sources"), "labelled_edges")
    out.put("shared_pairs", overlap.shared_pairs(labelled))
    shared = out.put("shared_edges", overlap.shared_edges(labelled))
    out.put("overlap_total", overlap.overlap_total(shared))
    out.put("overlap_matrix", overlap_matrix_of(spark, labelled, nodes))
    out.put("layer_membership", overlap.layer_membership(nodes))
    out.put("layer_similarity", overlap.layer_similarity(nodes))
    out.put("layer_flow_matrix", overlap.layer_flow_matrix(nodes))
    out.put("degree_by_layer_count", quality.degree_by_layer_count(clean.clean_nodes(nodes)))
    letters = out.put("multilayer_edges", graph.multilayer_edges(
        in_small_tasks(labelled, "source", "target")))
    degrees = out.put("node_degrees", graph.node_degrees(letters))
    connecting = out.put("multilayer_nodes", graph.multilayer_nodes(letters))
    out.put("one_way_nodes", graph.one_way_nodes(connecting, degrees))
    out.put("high_degree_nodes", graph.high_degree_nodes(degrees))
    bands = out.put("split_multilayer_by_degree",
                    graph.split_multilayer_by_degree(connecting, degrees))
    out.put("degree_distribution", graph.degree_distribution(degrees))
    out.put("actors_by_layer_count",
            growth.actors_by_layer_count(growth.both_directions(letters, connecting)))
    high = bands.filter(F.col("band") == "high").select("node")
    out.put("growth_quantiles", growth.growth_quantiles(growth.both_directions(letters, high)))
    return out.summary()


def _snapshots(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (inputs.edges(spark, data_dir, required=()), inputs.nodes(spark, data_dir, required=()),
            inputs.source_labels(spark, data_dir))


def quality_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the snapshots of ``data_dir`` and write the quality reports to a fresh folder."""
    return write_quality_reports(spark, *_snapshots(spark, data_dir),
                                 new_output_dir(spark, "quality_report"))


def connectivity_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the overlap, connection and growth reports of ``data_dir`` to a fresh folder."""
    return write_connectivity_reports(spark, *_snapshots(spark, data_dir),
                                      new_output_dir(spark, "connectivity_report"))
