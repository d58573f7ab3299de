"""Result documents: validity, decoding and changes between harvests, on made-up bodies."""

import json
from datetime import datetime

from quiltgraph.sources import documents
from quiltgraph.streaming.documents import fetch_monitor, layer_letter_counts

DOCS = ("doc_id bigint, request_key string, query_name string, fetched_at timestamp, status int, "
        "body string")


def results(*bindings):
    return json.dumps({"head": {"vars": []}, "results": {"bindings": list(bindings)}})


def cell(value, **members):
    return {"type": "literal", "value": value, **members}


def docs(spark, bodies, status=200):
    return spark.createDataFrame(
        [(i, f"r{i % 2}", "letters_by_source", datetime(2024, 1, 1, 0, i), status, body)
         for i, body in enumerate(bodies)], DOCS)


def test_reasons(spark):
    good = results({"evt": cell("x")})
    cases = [
        (good, None), (results(), None), (good + " \n", None), ('{"results": {"bindings": []}, ' + good[1:], None),
        (good[:-1], "unparsable JSON"), (good + " trailing", "unparsable JSON"),
        (good + good, "unparsable JSON"), ("", "unparsable JSON"), ("<html>", "unparsable JSON"),
        (good + "}", "unparsable JSON"), ("[1]", "wrong shape"), ("{}", "wrong shape"),
        ('{"results": {"bindings": {}}}', "wrong shape"), ('{"results": {"bindings": ["x"]}}', "wrong shape"),
        ('{"results": {"bindings": [null]}}', "wrong shape"), ("null", "wrong shape")]
    got = documents.with_validity(docs(spark, [c[0] for c in cases])).orderBy("doc_id").collect()
    assert [(r.body, r.reason) for r in got] == cases
    assert {r.reason for r in documents.quarantine(docs(spark, [good], 503)).collect()} == {"error status"}


def test_decoding_keeps_text(spark):
    text = ' a;\u0001 "q" \\ é {"value": "no"} '
    body = results({"evt": cell(text, datatype="xsd:string"), "n": cell("5", **{"xml:lang": "fi"})}, {})
    again = '{"results": {"bindings": [{"evt": {"value": "old"}, "evt": {"value": "new"}}]}}'
    got = [tuple(r)[4:] for r in documents.decode(docs(spark, [body, again])).orderBy("doc_id", "var").collect()]
    assert got == [(0, "evt", "literal", text, "xsd:string", None), (0, "n", "literal", "5", None, "fi"),
                   (0, "evt", None, "new", None, None)]


def test_decimals_stay_as_written(spark):
    body = results({"evt": cell("e"), "year": cell("10.50", datatype="xsd:decimal")})
    assert documents.letter_batches(docs(spark, [body])).first().year == "10.50"


def test_changes_since_the_previous_different_result(spark):
    a, b, c = ({"evt": cell(x), "date": cell("1850")} for x in "abc")
    new_b = {"evt": cell("b"), "date": cell("1851")}
    # Requests alternate: r0 has documents 0, 2, 4 and 6; r1 has only equal ones.
    same = results(a)
    bodies = [results(c), same, results(a, b), same, results(new_b, c, c), same, results(new_b, c, c)]
    got = {tuple(r) for r in documents.harvest_changes(docs(spark, bodies)).collect()}
    assert got == {("r0", "a", "removed", 2, 6), ("r0", "b", "changed", 2, 6), ("r0", "c", "added", 2, 6)}


def test_monitor_and_counts(spark):
    two = results({"evt": cell("x"), "datasource": cell("S (Word files)")}, {"datasource": cell("T")})
    table = docs(spark, [two, "<html>", two])
    row = fetch_monitor(table).first()
    assert (row.docs, row.failed, row.bindings) == (3, 1, 4)
    assert {tuple(r) for r in layer_letter_counts(table).collect()} == {("S", 1), ("T", 0)}
