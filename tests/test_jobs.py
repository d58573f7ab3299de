"""Whole jobs: report sets, a stream that is stopped and resumed, the matcher, and smaller reports."""

import json
import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quiltgraph.operators import components, duplicates, growth, matcher, quality, rankings
from quiltgraph.params import DAY, YEAR
from quiltgraph.plans import inputs, pipeline, reports
from quiltgraph.sources.documents import nodes_from_documents
from quiltgraph.streaming.documents import DOC_SCHEMA, stream_decode, stream_layer_letter_counts

LETTERS = ("evt string, source string, target string, datasource string, fonds string, language string, "
           "date string, date_type string, sending_place string, target_place string")


def letter(evt, source, target, layer, date="04-03-1850", kind=DAY, place=None):
    return evt, source, target, layer, None, None, date, kind, place, None


@pytest.mark.parametrize("job,same", [
    (pipeline.quality_report_run, ["layer_summary", "node_completeness", "duplicate_pairs"]),
    (pipeline.connectivity_report_run, ["overlap_matrix", "multilayer_nodes", "degree_distribution"])])
def test_report_sets_hold_the_single_reports(spark, sf001, job, same):
    rows = {r.report: r.rows for r in job(spark, sf001).collect()}
    assert len(rows) >= 11
    for name in same:
        assert rows[name] == getattr(reports, name)(spark, sf001).count()


def arrival(folder, spark, first, last):
    """Made-up documents ``first`` to ``last``, each with one letter of its own and one of all."""
    rows = []
    for i in range(first, last + 1):
        found = [{"evt": {"type": "uri", "value": v}, "datasource": {"type": "literal", "value": "S"}}
                 for v in (f"e{i}", "every")]
        body = "{cut" if i % 4 == 0 else json.dumps({"head": {"vars": []}, "results": {"bindings": found}})
        rows.append((i, f"r{i}", "letters_by_source", None, datetime(2024, 1, 1, i), 200, body))
    spark.createDataFrame(rows, DOC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_resumed_streams_take_each_document_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    arrived, out, log = (os.path.join(root, x) for x in ("arrived", "out", "log"))
    for first, last, letters in ((1, 5, 5), (6, 9, 8), (10, 9, 8)):  # the last run finds nothing new
        if first <= last:
            arrival(arrived, spark, first, last)
        decoded, refused = stream_decode(spark, arrived, out, os.path.join(root, "decode"))
        counts = stream_layer_letter_counts(spark, arrived, log, os.path.join(root, "count"))
        good = [i for i in range(1, last + 1) if i % 4]
        got = sorted(r.doc_id for r in spark.read.parquet(decoded).filter("var = 'evt'").collect())
        assert got == sorted(good * 2)
        assert {r.doc_id for r in spark.read.parquet(refused).collect()} == set(range(1, last + 1)) - set(good)
        assert [tuple(r) for r in counts.collect()] == [("S", letters)]


def test_matcher_learns_from_reviewed_letters_only(spark):
    rows, reviews = [], []
    for i in range(120):  # made-up pairs: the same letter in two layers, or two years apart
        same = i % 2 == 0
        rows += [letter(f"a{i}", f"s{i}", "t", "A"),
                 letter(f"b{i}", f"s{i}", "t", "B", *(() if same else ("04-03-1852",)))]
        reviews.append((i, f"b{i}", f"a{i}", "same" if same else "different", datetime(2024, 1, 1)))
    reviews += [(500, "a0", "b0", "different", datetime(2023, 1, 1)), (501, "a1", "a2", "unsure", datetime(2024, 1, 1))]
    alone = [letter(f"x{i}", "s0", "t", "A") for i in range(50)]
    table = "review_id long, evt_a string, evt_b string, verdict string, reviewed_at timestamp"
    judged = spark.createDataFrame(reviews, table)
    labelled = matcher.labelled_pairs(spark.createDataFrame(rows + alone, LETTERS), judged)
    without = matcher.labelled_pairs(spark.createDataFrame(rows, LETTERS), judged)
    assert sorted(labelled.collect()) == sorted(without.collect()) and labelled.count() == 120
    scores = matcher.cross_fitted_scores(labelled, n_folds=3).collect()
    assert len(scores) == 120 and all((r.score > 0.5) == (r.label == 1) for r in scores)
    report = matcher.fold_report(labelled, n_folds=3).collect()
    assert sum(r.test_pairs for r in report) == 120 and all(r.auc == 1 for r in report)


def test_fits_start_from_stored_features(spark, sf001, monkeypatch):
    monkeypatch.setattr(matcher, "cross_fitted_scores", lambda labelled: labelled)
    labelled = reports.score_duplicate_candidates(spark, sf001)
    assert set(matcher.FEATURES) < set(labelled.columns)
    assert not any("letter_rows" in file for file in labelled.inputFiles())


def test_scores_on_held_out_reviews(spark, sf01):
    rows = reports.score_duplicate_candidates(spark, sf01).select("label", "score").collect()
    ranked = sorted(rows, key=lambda r: r.score)
    positive = sum(r.label for r in rows)
    places = sum(i for i, r in enumerate(ranked, 1) if r.label)
    assert (places - positive * (positive + 1) / 2) / (positive * (len(rows) - positive)) >= 0.85


def test_rule_precision(spark):
    edges = spark.createDataFrame([
        letter("a", "s", "t", "A"), letter("b", "s", "t", "B"), letter("c", "s", "t", "B"),
        letter("d", "s", "t", "A", "1850", YEAR), letter("e", "s", "t", "B", "1850", YEAR)], LETTERS)
    day = datetime(2024, 1, 1)
    reviews = spark.createDataFrame(
        [(1, "a", "b", "same", day), (2, "c", "a", "different", day), (3, "d", "e", "same", day)],
        "review_id long, evt_a string, evt_b string, verdict string, reviewed_at timestamp")
    got = {r.precision: tuple(r)[1:] for r in duplicates.duplicate_rule_precision(edges, reviews).collect()}
    # reviewed, really the same, predicted, rightly so; then precision and recall
    assert got == {"day": (3, 2, 2, 1, 0.5, 0.5), "year": (3, 2, 1, 1, 1.0, 0.5)}


def test_layers_of_actors_and_years(spark):
    labels = spark.createDataFrame([("A", "a", None), ("A (Word files)", "a", "A"), ("B", "b", None)],
                                   "datasource string, short_label string, merge_into string")
    nodes = spark.createDataFrame([("p", "A (Word files);B"), ("q", None)], "person string, sources string")
    edges = spark.createDataFrame([("e1", "p", "q", "A", "1850"), ("e1", "p", "q", "A", "1850"),
                                   ("e2", "p", None, "B", "1850"), ("e3", "q", "q", "B", None)],
                                  "evt string, source string, target string, datasource string, year string")
    got = {r.person: tuple(r)[1:] for r in quality.membership_mismatch(nodes, edges, labels).collect()}
    assert got == {"p": (["A", "B"], ["A", "B"], [], []), "q": ([], ["A", "B"], [], ["A", "B"])}
    years = {(r.layer, r.year): (r.letters, r.n_layers) for r in quality.layer_letters_by_year(edges).collect()}
    assert years == {("A", "1850"): (1, 2), ("B", "1850"): (1, 2), ("B", None): (1, 1)}
    assert {r.layer: round(r.letters) for r in rankings.approx_distinct_letters(edges).collect()} == {"A": 1, "B": 2}


def test_fragments_that_combining_joins(spark):
    links = spark.createDataFrame([("a", "b", "A", 1), ("c", "d", "A", 1), ("b", "c", "B", 1), ("x", "y", "B", 1)],
                                  "source string, target string, layer string, weight long")
    got = {tuple(r) for r in components.component_merge_by_combining(links).collect()}
    assert got == {("a", 4, 2, 3), ("x", 2, 1, 1)}


def test_approximate_quartiles(spark, sf01):
    graph = inputs.multilayer_graph(spark, sf01)
    nodes = graph.select(F.col("source").alias("node")).distinct()
    rows = growth.both_directions(graph, nodes)
    exact = {(r.source_rank, r.type): r for r in growth.growth_quantiles(rows).collect()}
    for r in growth.approx_growth_quantiles(rows).collect():
        # With few rows the approximation returns a stored value next to the interpolated one.
        assert r.p25 <= r.median <= r.p75 and r.n == exact[r.source_rank, r.type].n
        if r.n > 500:
            assert abs(r.median - exact[r.source_rank, r.type].median) < 0.02


def test_nodes_from_newest_documents(spark):
    def doc(i, request, query, **cells):
        binding = {k: {"type": "literal", "value": v} for k, v in cells.items()}
        body = json.dumps({"head": {"vars": []}, "results": {"bindings": [binding]}})
        return i, request, query, None, datetime(2024, 1, 1, i), 200, body

    docs = spark.createDataFrame([
        doc(1, "bio", "actor_info", person="p", label="Old name", birthyear="1801"),
        doc(2, "bio", "actor_info", person="p", label="New name", birthyear="1802.0", occupations="poet;priest"),
        doc(3, "profile", "provided_actor_info", person="p", out_degree="7", sources="A;B"),
        doc(4, "other", "provided_actor_info", person="nobody", out_degree="1")], DOC_SCHEMA)
    row, = nodes_from_documents(docs).collect()
    assert (row.label, row.birthyear, row.occupations) == ("New name", 1802, ["poet", "priest"])
    assert (row.out_degree, row.sources, row.gender) == (7, ["A", "B"], None)
