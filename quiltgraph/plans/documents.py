"""Jobs over saved query-result documents: decoding, letter batches, current tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quiltgraph.plans import inputs
from quiltgraph.session import new_output_dir
from quiltgraph.sources import documents
from quiltgraph.sources.tables import write_and_reload, write_table
from quiltgraph.streaming.refresh import refresh_in_increments


def decode_result_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every valid document into variable bindings; write the quarantine of the rest."""
    docs = inputs.result_docs(spark, data_dir)
    write_table(documents.quarantine(docs), new_output_dir(spark, "quarantine"))
    return documents.decode(docs)


def union_letter_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid per-source letter documents as one all-string edge table."""
    return documents.letter_batches(inputs.result_docs(spark, data_dir))


def harvest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letters that each request gained, lost or changed since its previous different result."""
    return documents.harvest_changes(inputs.result_docs(spark, data_dir))


def refresh_edges_from_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current edge table after applying the documents in arrival increments."""
    docs = inputs.result_docs(spark, data_dir)
    return refresh_in_increments(spark, docs, new_output_dir(spark, "edge_refresh"))


def nodes_from_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A typed actor table from the newest valid actor documents; written as a table."""
    return write_and_reload(spark, documents.nodes_from_documents(inputs.result_docs(spark, data_dir)),
                            "nodes_from_docs")
