"""Readers for the tables of one data folder, and the cleaned views every report starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quiltgraph.operators import clean, graph
from quiltgraph.sources.tables import in_small_tasks, read_table


def edges(spark: SparkSession, data_dir: str, required=("evt", "datasource")) -> DataFrame:
    """The raw edge snapshot (``letter_rows``)."""
    return read_table(spark, data_dir, "letter_rows", required)


def nodes(spark: SparkSession, data_dir: str, required=("person", "sources")) -> DataFrame:
    """The raw node snapshot (``actor_rows``)."""
    return read_table(spark, data_dir, "actor_rows", required)


def source_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source-label lookup: English label, short label, parent of a sub-collection."""
    return read_table(spark, data_dir, "source_labels",
                      required=["datasource", "short_label", "merge_into"])


def triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue graph as triples ``(s, p, o, lang, datatype)``."""
    return read_table(spark, data_dir, "graph_triples", required=["s", "p", "o", "lang", "datatype"])


def result_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved query-result documents, one row per fetch."""
    return read_table(spark, data_dir, "result_docs",
                      required=["doc_id", "request_key", "query_name", "fetched_at", "status", "body"])


def pair_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated verdicts on pairs of letters."""
    return read_table(spark, data_dir, "pair_reviews",
                      required=["review_id", "evt_a", "evt_b", "verdict", "reviewed_at"])


def clean_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_edges(edges(spark, data_dir), source_labels(spark, data_dir))


def labelled_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned edges without the date rules: merged layers, short labels, nulled sentinels.

    Reports that never read dates start here, so they skip the date rules entirely.
    """
    return clean.label_layers(clean.null_sentinels(edges(spark, data_dir)),
                              source_labels(spark, data_dir))


def merged_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.merge_layers(edges(spark, data_dir), source_labels(spark, data_dir))


def clean_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_nodes(nodes(spark, data_dir))


def multilayer_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letters per sender, recipient and layer; a pair's letters are dealt to one of many small tasks."""
    letters = in_small_tasks(edges(spark, data_dir), "source", "target")
    return graph.multilayer_edges(clean.label_layers(
        letters.select("source", "target", "datasource"), source_labels(spark, data_dir)))
