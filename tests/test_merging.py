"""Clusters, merged letters and comparisons of sources, on made-up letters with known answers."""

import pytest

from quiltgraph.operators import merging

EDGES = ("evt string, date string, date_type string, datasource string, fonds string, year string, "
         "source string, target string, sending_place string, target_place string, language string")
DAY, YEAR = "YYYY.MM.DD", "YYYY"


def row(evt, date, layer, source="a", target="b", year="1850", place=None, language=None, kind=None):
    kind = kind or (DAY if date and len(date) == 10 else YEAR)
    return evt, date, kind, layer, None, year, source, target, place, None, language


@pytest.fixture(scope="module")
def edges(spark):
    rows = [
        row("e1", "04-03-1850", "L1", place="Turku;Åbo;;> Missing value", language="fi"),
        row("e2", "04-03-1850", "L2", place="Åbo", language="sv"),
        row("e2", "1851", "L2"), row("e3", "1851", "L3", place="Vaasa"),
        row("e4", "04-03-1850", "L1", source=None), row("e5", "04-03-1850", "L2", source=None),
        row("e6", "05-03-1850", "L1"), row("e6", "05-03-1850", "L2"),
        row("e7", "1860", "L1", source="c", year=None), row("e1", "undated", "L9", kind="OTHER"),
    ]
    return spark.createDataFrame(rows + rows[:3], EDGES)


def test_clusters_chain_over_both_precisions(edges):
    got = {tuple(r) for r in merging.duplicate_clusters(edges).collect()}
    assert got == {("e1", "e1", 3, 4), ("e2", "e1", 3, 4), ("e3", "e1", 3, 4),
                   ("e4", "e4", 2, 2), ("e5", "e4", 2, 2)}


def test_merged_letters_gather_all_records(edges):
    got = {r.letter: r for r in merging.merged_letters(edges).collect()}
    assert sorted(got) == ["e1", "e3", "e4", "e5", "e6", "e7"]
    first = got["e1"]
    assert first.evts == ["e1", "e2"] and first.layers == ["L1", "L2", "L9"]
    assert first.dates == ["04-03-1850", "1851", "undated"]
    assert first.sending_places == ["Turku", "Åbo"] and first.languages == ["fi", "sv"]
    assert got["e7"].years == [] and got["e7"].languages == []


def test_enrichment_counts_what_others_add(edges):
    got = {(r.layer, r.field): (r.letters, r.own, r.gained)
           for r in merging.source_enrichment(edges).collect()}
    assert len(got) == 4 * 4
    assert got["L9", "language"] == (1, 0, 1)
    assert got["L2", "sending_place"] == (3, 1, 0)
    assert got["L1", "year"] == (4, 3, 0)


def test_conflicts_need_two_layers_without_a_common_piece(edges):
    got = [tuple(r) for r in merging.duplicate_conflicts(edges).collect()]
    assert got == [("04-03-1850", "a", "b", "language", ["fi", "sv"], ["L1", "L2"])]


def test_dates_agree_by_precision(edges):
    got = {(r.layer_a, r.layer_b, r.precision): (r.comparable, r.agreeing)
           for r in merging.source_date_agreement(edges).collect()}
    assert got == {("L1", "L2", "day"): (1, 1), ("L1", "L2", "month"): (1, 1),
                   ("L1", "L2", "year"): (1, 1), ("L1", "L3", "year"): (1, 0),
                   ("L2", "L3", "year"): (1, 1)}


def test_empty_table(spark):
    none = spark.createDataFrame([], EDGES)
    for report in (merging.duplicate_clusters, merging.merged_letters, merging.source_enrichment,
                   merging.duplicate_conflicts, merging.source_date_agreement):
        assert report(none).collect() == []


def test_clusters_are_found_once(edges, monkeypatch):
    kept, stored = [], merging.stored
    monkeypatch.setattr(merging, "stored", lambda df: kept.append(df.columns) or stored(df))
    assert merging.duplicate_clusters(edges).count() == 5
    assert ["evt", "cluster", "n_letters"] in kept
