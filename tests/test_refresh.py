"""The incremental edge table and the reading of catalogue triples, on small made-up inputs."""

import json
import os
import tempfile
from datetime import datetime

import pytest
from quiltgraph.operators.rankings import approx_top_senders
from quiltgraph.streaming.refresh import EdgeRefresher, refresh_in_increments

DOCS = ("doc_id bigint, request_key string, query_name string, fetched_at timestamp, status int, "
        "body string")


def doc(i, request, minute, letters, status=200, body=None):
    rows = [{"evt": {"type": "uri", "value": x}} for x in letters]
    body = body or json.dumps({"head": {"vars": ["evt"]}, "results": {"bindings": rows}})
    return i, request, "letters_by_source", datetime(2024, 1, 1, 0, minute), status, body


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([
        doc(1, "a", 1, ["a1", "a2"]), doc(2, "b", 9, ["b9"]), doc(3, "a", 3, ["a3"]),
        doc(4, "a", 4, [], body="{cut"), doc(5, "b", 2, ["b2"]), doc(6, "c", 1, [], 500, "<html>"),
        doc(7, "c", 2, ["c1", "c2"]), doc(8, "a", 8, ["a8"]), doc(9, "b", 9, ["b9 again"])], DOCS)


def fresh():
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table")


def letters(table):
    return sorted((r.request_key, r.doc_id, r.evt) for r in table.collect())


WANT = [("a", 8, "a8"), ("b", 9, "b9 again"), ("c", 7, "c1"), ("c", 7, "c2")]


def test_restart_with_more_documents_loses_none(spark, docs):
    root = fresh()
    first = refresh_in_increments(spark, docs.filter("doc_id <= 4"), root, 2)
    assert letters(first) == [("a", 3, "a3"), ("b", 2, "b9")]
    assert letters(refresh_in_increments(spark, docs, root, 3)) == WANT
    assert letters(refresh_in_increments(spark, docs, root, 5)) == WANT
    found = {r.doc_id: r.reason for r in EdgeRefresher(spark, root).quarantined().collect()}
    assert found == {4: "unparsable JSON", 6: "error status"}


def test_any_split_gives_the_same_table(spark, docs):
    assert letters(refresh_in_increments(spark, docs, fresh(), 1)) == WANT
    assert letters(refresh_in_increments(spark, docs, fresh(), 9)) == WANT


def test_read_errors_are_not_an_empty_table(spark):
    root = fresh()
    os.makedirs(os.path.join(root, "_commits"))
    with open(os.path.join(root, "_commits", "part-0.parquet"), "w") as f:
        f.write("damaged for this test")
    with pytest.raises(Exception, match="(?i)parquet"):
        EdgeRefresher(spark, root).last_batch_id()


def test_heavy_senders_within_the_error(spark):
    rows = [(f"s{i % 7}" if i % 2 else f"rare{i}",) for i in range(40_000)] + [(None,)] * 9
    got = {r.sender: r.letters for r in approx_top_senders(
        spark.createDataFrame(rows, "source string")).collect()}
    assert len(got) <= 20
    for i in range(7):
        exact = sum(r == (f"s{i}",) for r in rows)
        assert abs(got[f"s{i}"] - exact) <= 0.005 * 40_000
