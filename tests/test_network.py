"""A small hand-worked network: duplicates, overlap, graph measures, growth and components."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quiltgraph.operators import clean, components, duplicates, graph, growth, overlap, quality
from quiltgraph.params import DAY, MISSING, OTHER, RANGE, YEAR, EdgeRoles

COLS = ("evt string, source string, target string, datasource string, date string, "
        "date_type string, short_sources string, sending_place string, target_place string")

# Cleaned edges of a made-up network: three layers A, B, C and actors a to e.
ROWS = [
    ("e1", "a", "b", "A", "04-03-1850", DAY),
    ("e2", "a", "b", "B", "04-03-1850", DAY),
    ("e3", "a", "b", "A", "04-03-1850", DAY),
    ("e4", "a", "b", "B", "1851", YEAR),
    ("e5", "a", "b", "C", "1851", YEAR),
    ("e6", "a", "c", "A", "1850-1860", "YYYY-YYYY"),
    ("e7", "a", "d", "B", None, None),
    ("e8", "b", "a", "A", "s.a.", "OTHER"),
    ("e9", "c", "c", "A", "1852", YEAR),
    ("e10", "e", "a", "C", "05-03-1850", DAY),
    ("e11", "e", "a", "C", "05-03-1850", DAY),
]


@pytest.fixture(scope="module")
def edges(spark):
    rows = [(evt, s, t, ds, d, dt, ds, None, None) for evt, s, t, ds, d, dt in ROWS]
    return spark.createDataFrame(rows, COLS)


def _dict(df, key, value):
    return {tuple(r[k] for k in key) if isinstance(key, tuple) else r[key]: r[value]
            for r in df.collect()}


def test_duplicate_groups(edges):
    day = duplicates.find_duplicates(edges, DAY).collect()
    assert [(r["date"], r["source"], r["target"], r["layers"]) for r in day] == [
        ("04-03-1850", "a", "b", ["A", "A", "B"])]
    same = duplicates.find_duplicates(edges, DAY, same_sources=True)
    assert sorted(r["layers"] for r in same.collect()) == [["A", "A", "B"], ["C", "C"]]
    year = duplicates.find_duplicates(edges, YEAR).collect()
    assert [(r["date"], r["layers"]) for r in year] == [("1851", ["B", "C"])]


def test_duplicate_groups_list_further_columns(edges):
    day = duplicates.find_duplicates(edges, DAY, extra=("evt", "date_type")).collect()
    assert [(r["layers"], r["evt"], r["date_type"]) for r in day] == [
        (["A", "A", "B"], ["e1", "e3", "e2"], [DAY] * 3)]


def test_duplicates_in_a_table_with_other_names(spark):
    rows = [("m1", "x", "y", "P", "4.3.1850"), ("m2", "x", "y", "Q", "1850-03-04"),
            ("m3", "x", "y", "Q", "5.3.1850")]
    table = spark.createDataFrame(rows, "id string, von string, an string, archive string, sent string")
    named = clean.with_roles(table, EdgeRoles("id", "von", "an", "archive", date="sent"))
    found = duplicates.find_duplicates(clean.dated_edges(named), DAY, extra=("evt",)).collect()
    assert [(r["source"], r["layers"], r["evt"]) for r in found] == [("x", ["P", "Q"], ["m1", "m2"])]


def test_date_precision(edges):
    third = pytest.approx(1 / 3)
    want = {("A", DAY): 0.4, ("A", RANGE): 0.2, ("A", OTHER): 0.2, ("A", YEAR): 0.2,
            ("B", DAY): 0.5, ("B", YEAR): 0.5, ("C", DAY): pytest.approx(2 / 3), ("C", YEAR): third}
    assert _dict(quality.date_precision(edges), ("layer", "date_type"), "share") == want
    want |= {("B", k): third for k in (DAY, YEAR, MISSING)}
    assert _dict(quality.date_precision(edges, with_missing=True), ("layer", "date_type"),
                 "share") == want


def test_node_completeness_of_any_cohort(spark):
    nodes = spark.createDataFrame(
        [(1, "Person", "Female", "x"), (5, "Person", "Male", None), (7, "Group", None, "y")],
        "degree long, type string, gender string, place string")
    def shares(**options):
        found = quality.node_completeness(nodes, degrees=(2,), fields=["place"], **options)
        return {r["min_degree"]: (r["n_nodes"], r["share"]) for r in found.collect()}
    assert shares() == {0: (3, pytest.approx(2 / 3)), 2: (1, 0.0)}
    assert shares(required={}) == {0: (3, pytest.approx(2 / 3)), 2: (2, 0.5)}
    assert shares(required={"gender": "Female"})[2] == (0, None)


def test_duplicate_pairs_sum_to_total(edges):
    pairs = duplicates.duplicate_pairs(edges)
    day = _dict(pairs.filter(F.col("precision") == "day"), ("layer_a", "layer_b"), "n_pairs")
    assert day == {("A", "A"): 1, ("A", "B"): 2}
    total = _dict(duplicates.duplicate_total(edges), "precision", "pairs")
    assert total == {"day": 3, "year": 1}


def test_overlap(edges):
    sp = _dict(overlap.shared_pairs(edges), ("layer_a", "layer_b"), "weight")
    assert sp == {("A", "B"): 1, ("A", "C"): 1, ("B", "C"): 1, ("A", "A"): 4, ("B", "B"): 2,
                  ("C", "C"): 2}
    se = _dict(overlap.shared_edges(edges), ("layer_a", "layer_b"), "weight")
    assert se == {("A", "B"): 1, ("A", "C"): 1, ("B", "C"): 1, ("A", "A"): 5, ("B", "B"): 3,
                  ("C", "C"): 3}
    pb = _dict(overlap.shared_edges(edges, bound="pair"), ("layer_a", "layer_b"), "weight")
    assert pb[("A", "B")] == 2
    assert overlap.overlap_total(overlap.shared_edges(edges)).first()["total"] == 3


def test_overlap_matrix(spark, edges):
    summary = spark.createDataFrame(
        [("Archive A", "A", 5), ("Archive A (Word files)", "A", 1), ("Archive B", "B", 3),
         ("Archive C", "C", 4), ("Archive D", "D", 2)], "layer string, short_label string, letters long")
    cells = overlap.lower_triangle(overlap.report_layer_order(summary), overlap.shared_pairs(edges), "pairs")
    rows = [tuple(r) for r in cells.orderBy("row_rank", "col_rank").collect()]
    assert rows == [("pairs", 1, 1, "A", "A", 4),
                    ("pairs", 2, 1, "C", "A", 1), ("pairs", 2, 2, "C", "C", 2),
                    ("pairs", 3, 1, "B", "A", 1), ("pairs", 3, 2, "B", "C", 1), ("pairs", 3, 3, "B", "B", 2),
                    *[("pairs", 4, i + 1, "D", label, 0) for i, label in enumerate("ACBD")]]


def test_growth_quantiles(spark):
    props = [(2, "sender", p) for p in (4.0, 1.0, 2.0, 1.5)] + [(3, "receiver", 3.0), (1, "sender", 1.0)]
    rows = spark.createDataFrame(props, "source_rank long, type string, prop double")
    exact = sorted(map(tuple, growth.growth_quantiles(rows).collect()))
    assert exact == [(2, "sender", 4, 1.375, 1.75, 2.5), (3, "receiver", 1, 3.0, 3.0, 3.0)]
    near = sorted(map(tuple, growth.approx_growth_quantiles(rows).collect()))
    assert near == [(2, "sender", 4, 1.0, 1.5, 2.0), (3, "receiver", 1, 3.0, 3.0, 3.0)]


def test_graph_measures(edges):
    g = graph.multilayer_edges(edges)
    assert g.count() == 8 and g.agg(F.sum("weight")).first()[0] == 11
    deg = graph.node_degrees(g)
    got = {r["node"]: (r["w_degree"], r["degree"]) for r in deg.collect()}
    assert got == {"a": (10, 7), "b": (6, 4), "c": (3, 3), "d": (1, 1), "e": (2, 1)}
    ml = graph.multilayer_nodes(g)
    assert sorted(r["node"] for r in ml.collect()) == ["a", "b"]
    share = graph.multilayer_share(deg, ml).first()
    assert (share["multilayer"], share["nodes"], share["share"]) == (2, 5, 0.4)
    bands = _dict(graph.split_multilayer_by_degree(ml, deg), "node", "band")
    assert bands == {"a": "high", "b": "low"}


def test_growth(edges):
    g = graph.multilayer_edges(edges)
    ml = graph.multilayer_nodes(g)
    out = {r["actor"]: (r["source_rank"], r["prop"], r["num_correspondences"])
           for r in growth.growth(g, "out", ml).collect()}
    assert out == {"a": (3, 1.5, 3), "b": (1, 1.0, 1)}
    inn = {r["actor"]: (r["source_rank"], r["prop"], r["num_correspondences"])
           for r in growth.growth(g, "in", ml).collect()}
    assert inn == {"a": (2, 2.0, 2), "b": (3, 1.0, 1)}
    curve = growth.growth_curve(g, "out", ml).filter(F.col("actor") == "a")
    assert [r["num_correspondences"] for r in curve.orderBy("source_rank").collect()] == [2, 3, 3]
    curve_in = growth.growth_curve(g, "in", ml)
    by_actor = defaultdict(list)
    for r in curve_in.orderBy("actor", "source_rank").collect():
        by_actor[r["actor"]].append(r["num_correspondences"])
    assert by_actor == {"a": [1, 2], "b": [1, 1, 1]}


def _union_find_components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in pairs:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    return {n: (min(ms), len(ms)) for ms in members.values() for n in ms}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_union_find(spark, data_root, folder):
    from quiltgraph.plans import inputs
    g = inputs.multilayer_graph(spark, os.path.join(data_root, folder))
    rows = g.collect()
    nodes = {r["source"] for r in rows} | {r["target"] for r in rows}
    want = _union_find_components([(r["source"], r["target"]) for r in rows], nodes)
    got = {r["node"]: (r["component"], r["size"]) for r in components.actor_components(g).collect()}
    assert got == want
    per_layer = components.components_per_layer(g).collect()
    layers = defaultdict(list)
    for r in rows:
        layers[r["layer"]].append((r["source"], r["target"]))
    for r in per_layer:
        links = layers[r["layer"]] if r["layer"] is not None else [
            (x["source"], x["target"]) for x in rows]
        ns = {u for u, _ in links} | {v for _, v in links}
        comp = _union_find_components(links, ns)
        sizes = defaultdict(int)
        for c, _ in comp.values():
            sizes[c] += 1
        assert (r["nodes"], r["components"], r["largest"]) == (len(ns), len(sizes), max(sizes.values()))


def test_components_survive_repartition(spark, sf01):
    from quiltgraph.plans import inputs
    g = inputs.multilayer_graph(spark, sf01)
    a = sorted(components.actor_components(g).collect())
    b = sorted(components.actor_components(g.repartition(7)).collect())
    assert a == b

