"""Snapshot checks, unknown layers, cohorts, layers of any column, and ranks, on made-up rows."""

import numpy as np
import pytest

from quiltgraph.operators import clean, graph, quality, standing, validate
from quiltgraph.params import EdgeRoles
from quiltgraph.plans.pipeline import require_valid
from quiltgraph.plans.reports import layer_growth


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([("A", "a", None), ("A (Word files)", "a", "A")],
                                 "datasource string, short_label string, merge_into string")


def letters(spark, *layers):
    return spark.createDataFrame([(f"e{i}", "s", "t", x, "1850") for i, x in enumerate(layers)],
                                 "evt string, source string, target string, datasource string, date string")


def test_unknown_layer_fails_every_report(spark, labels):
    known = clean.label_layers(letters(spark, "A", "A (Word files)"), labels)
    assert [tuple(r) for r in graph.multilayer_edges(known).collect()] == [("s", "t", "A", 2)]
    unknown = clean.label_layers(letters(spark, "A", "B"), labels)
    for report in (unknown.count, graph.multilayer_edges(unknown).collect):
        with pytest.raises(Exception, match="layer without a short label: B"):
            report()


def test_checks_count_missing_columns_and_stop(spark, labels):
    nodes = spark.createDataFrame([("p", "A", -1)], "person string, sources string, out_degree long")
    edges = letters(spark, "A")
    found = {r.check: (r.failing, r.passed) for r in validate.validate_nodes(nodes.drop("sources")).collect()}
    assert found["missing_columns"] == (1, False) and found["negative_count"] == (1, False)
    with pytest.raises(validate.SnapshotCheckError, match="negative_count"):
        require_valid(edges, nodes, labels)
    with pytest.raises(validate.SnapshotCheckError, match="missing_columns"):
        require_valid(edges.drop("date"), nodes, labels)
    require_valid(edges, nodes.drop("out_degree"), labels)


def test_cohorts(spark):
    rows = [("Female", "Person", 7, 1800), ("Female", "Person", 0, None), ("Male", "Group", 9, 1)]
    nodes = spark.createDataFrame(rows, "gender string, type string, degree long, birthyear long")
    got = {(r.gender, r.min_degree): (r.n_nodes, r.share) for r in quality.cohort_completeness(
        nodes, degrees=(0, 5, 10), fields=("birthyear",)).collect()}
    assert got == {("Female", 0): (2, 0.5), ("Female", 5): (1, 1.0), ("Female", 10): (0, None),
                   ("Male", 0): (0, None), ("Male", 5): (0, None), ("Male", 10): (0, None)}


def test_growth_over_other_columns(spark):
    rows = [(1, "x", "y", "fi"), (2, "x", "z", "fi"), (3, "x", "w", "sv"), (3, "x", "w", "sv"), (4, "y", "x", "fi")]
    mail = spark.createDataFrame(rows, "id long, sent_by string, sent_to string, tongue string")
    got = {(r.actor, r.type): (r.source_rank, r.prop) for r in layer_growth(
        spark, mail, EdgeRoles("id", "sent_by", "sent_to", "tongue")).collect()}
    assert got == {("x", "sender"): (2, 1.5), ("x", "receiver"): (1, 1.0)}


def test_ranks_equal_the_exact_solution(spark):
    rng = np.random.default_rng(3)
    w = np.triu(rng.integers(0, 3, (12, 12)) * (rng.random((12, 12)) < 0.3), 0)
    w[5, 2] = 4
    w[3, 3] = 2
    rows = [(f"n{i:02}", f"n{j:02}", layer, int(w[i, j])) for i, j in zip(*np.nonzero(w)) for layer in "AB"]
    got = {r.node: r.rank for r in standing.actor_pagerank(
        spark.createDataFrame(rows, "source string, target string, layer string, weight long")).collect()}
    used = sorted({int(x[1:]) for r in rows for x in r[:2]})
    w = w[np.ix_(used, used)].astype(float)
    n, out = len(used), w.sum(1)
    step = np.where(out[:, None] > 0, w / np.maximum(out, 1)[:, None], 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * step.T, np.full(n, 0.15 / n))
    assert np.allclose([got[f"n{i:02}"] for i in used], want, rtol=1e-3, atol=0)
    assert abs(sum(got.values()) - 1) < 1e-9
