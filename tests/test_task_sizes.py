"""Tasks stay small and steps move little, however large the tables are."""

import os
import re

import pytest
from pyspark.sql import functions as F

from quiltgraph.operators import communities, components, growth, merging
from quiltgraph.params import DAY, NODE_COLUMNS
from quiltgraph.plans import pipeline, reports
from quiltgraph.streaming.documents import DOC_SCHEMA, stream_fetch_monitor, stream_layer_letter_counts


@pytest.fixture(scope="module")
def many_letters(spark, tmp_path_factory):
    """A data folder with 1,300,000 letters, which need six tasks."""
    folder = str(tmp_path_factory.mktemp("letters"))
    n = F.col("id")
    spark.range(1_300_000).select(
        n.cast("string").alias("evt"), (n % 1000).cast("string").alias("source"),
        (n % 997).cast("string").alias("target"), F.when(n % 2 == 0, "A").otherwise("B").alias("datasource"),
        F.lit("fi;sv").alias("language"),
        *[F.lit("").alias(c) for c in ("date", "fonds", "year", "sending_place", "target_place")]).write.parquet(os.path.join(folder, "letter_rows.parquet"))
    spark.createDataFrame([("A", "a", None), ("B", "b", None)],
                          "datasource string, short_label string, merge_into string"
                          ).write.parquet(os.path.join(folder, "source_labels.parquet"))
    return folder


@pytest.mark.parametrize("report", ["node_degrees", "multilayer_nodes", "degree_distribution", "high_degree_nodes",
                                    "high_degree_share"])
def test_letters_are_dealt_to_small_tasks(spark, many_letters, capsys, report):
    getattr(reports, report)(spark, many_letters).explain()
    assert "hashpartitioning(source#" in (plan := capsys.readouterr().out) and ", 6), REPARTITION_BY_NUM" in plan


@pytest.mark.parametrize("report", ["approx_growth_quantiles", "language_network_growth"])
def test_growth_starts_from_small_tasks(spark, many_letters, report):
    assert len(set(getattr(reports, report)(spark, many_letters).inputFiles())) == 6


def test_growth_keeps_actors_in_small_tasks(spark, many_letters, capsys):
    graph = spark.read.parquet(f"{many_letters}/letter_rows.parquet").withColumnRenamed("datasource", "layer")
    growth.growth(graph, "out", graph.select(F.col("source").alias("node"))).explain()
    dealt = re.findall(r"Exchange (?:hash|range|Single|Round)\w+\(?(\w*).*?(\w+), \[plan_id", capsys.readouterr().out)
    assert dealt and {by for by, _ in dealt} <= {"actor", "source"}
    assert {origin for _, origin in dealt} == {"REPARTITION_BY_NUM"}


def test_connectivity_reports_deal_letters_to_small_tasks(spark, many_letters, tmp_path):
    people = spark.createDataFrame([("1", "A", 1, 1, 1)], "person string, sources string, out_degree bigint, "
                                   "in_degree bigint, num_correspondences bigint")
    people = people.select("*", *[F.lit("").alias(c) for c in NODE_COLUMNS if c not in people.columns])
    pipeline.write_connectivity_reports(
        spark, spark.read.parquet(f"{many_letters}/letter_rows.parquet"), people,
        spark.read.parquet(f"{many_letters}/source_labels.parquet"), str(tmp_path / "out"))
    assert len(spark.read.parquet(str(tmp_path / "out/multilayer_edges")).inputFiles()) == 6


@pytest.mark.parametrize("report", ["actor_components", "components_per_layer", "component_merge_by_combining"])
def test_components_move_numbers(spark, monkeypatch, report):
    moved, stored = [], components.stored
    monkeypatch.setattr(components, "stored", lambda df: moved.append(dict(df.dtypes)) or stored(df))
    graph = spark.createDataFrame([("b", "a", "A", 1), ("c", "b", "B", 1), ("d", "d", "A", 1)],
                                  "source string, target string, layer string, weight bigint")
    assert getattr(components, report)(graph).count() > 0
    rounds = [t for t in moved if "hi" in t]
    assert len(rounds) > 1 and all(t == {"hi": "bigint", "lo": "bigint"} for t in rounds)


def test_components_keep_links_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "small_tasks", lambda df, rows=0: 7)
    links = spark.range(1, 1000).select(F.col("id").alias("u"), (F.col("id") - F.col("id") % 10).alias("v"))
    written, stored = [], components.stored
    monkeypatch.setattr(components, "stored", lambda df: written.append(stored(df)) or written[-1])
    found = components.connected_components(links, links.select(F.explode(F.array("u", "v")).alias("node")))
    assert found.filter("component != node - node % 10 or size != 10").count() == 0
    assert {len(edges.inputFiles()) for edges in written} == {7}


def test_actors_are_linked_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "small_tasks", lambda df, rows=0: 7)
    graph = spark.range(1, 1000).selectExpr("string(id) source", "string(id % 10) target", "'A' layer", "1L weight")
    written, stored = [], components.stored
    monkeypatch.setattr(components, "stored", lambda df: written.append(stored(df)) or written[-1])
    assert components.actor_components(graph).select("component", "size").distinct().count() == 10
    assert {len(edges.inputFiles()) for edges in written if "hi" in edges.columns} == {7}


@pytest.mark.parametrize("report", ["duplicate_clusters", "merged_letters", "source_enrichment"])
def test_cleaned_letters_are_read_once(spark, tmp_path, report):
    columns = ["evt", "datasource", "date", "date_type", "source", "target", "fonds", "year", "sending_place",
               "target_place", "language"]
    rows = [(e, d, "01-01-1850", DAY, "s", "t", None, "1850", "X", "Y", "fi") for e, d in ("1A", "2B")]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)).write.parquet(str(tmp_path / "letters"))
    letters = spark.read.parquet(str(tmp_path / "letters"))
    assert not set(letters.inputFiles()) & set(getattr(merging, report)(letters).inputFiles())


def test_communities_move_numbers(spark, monkeypatch):
    moved, kept = [], communities.kept
    monkeypatch.setattr(communities, "kept", lambda df, **c: moved.extend(df.dtypes) or kept(df, **c))
    graph = spark.createDataFrame([("b", "a", "A", 1), ("c", "d", "A", 1)],
                                  "source string, target string, layer string, weight bigint")
    found = {r.node: r.community for r in communities.correspondence_communities(graph).collect()}
    assert found == {"a": "a", "b": "a", "c": "c", "d": "c"}
    assert moved and "string" not in {kind for _, kind in moved}


@pytest.mark.parametrize("stream", [stream_fetch_monitor, stream_layer_letter_counts])
def test_waiting_files_are_one_batch(spark, tmp_path, stream):
    body = ('{"results": {"bindings": [{"evt": {"type": "uri", "value": "e"}, '
            '"datasource": {"type": "literal", "value": "A"}}]}}')
    docs = spark.range(3).selectExpr("id doc_id", "'r' request_key", "'letters_by_source' query_name", "'s' source_iri",
                                     "timestamp'2024-01-01 00:00:00' fetched_at", "200 status", f"'{body}' body")
    docs.to(spark.createDataFrame([], DOC_SCHEMA).schema).repartition(3, "doc_id").write.option(
        "maxRecordsPerFile", 1).parquet(str(tmp_path / "docs"))
    log = str(tmp_path / "log")
    assert stream(spark, str(tmp_path / "docs"), log, str(tmp_path / "checkpoint")).count() == 1
    # A batch without files may follow, when the watermark moves.
    assert spark.read.parquet(log).filter("_batch_id > 0").count() == 0
