"""Typing of literals by their datatype, with values worked out by hand."""

from datetime import date

from pyspark.sql import functions as F

from quiltgraph.functions.literals import typed_columns

TYPED = [
    ("42", "xsd:integer", "o_long", 42),
    ("many", "xsd:integer", None, None),
    ("1.50", "xsd:decimal", "o_double", 1.5),
    ("1850-03-04", "xsd:date", "o_date", date(1850, 3, 4)),
    ("1850-02-30", "xsd:date", None, None),
    ("1850-03-04T10:00:00", "xsd:dateTime", "o_date", date(1850, 3, 4)),
    ("1850-03-04T10:00", "xsd:dateTime", "o_date", date(1850, 3, 28)),
    ("1850-13-04T10:00", "xsd:dateTime", None, None),
    ("a; b", "xsd:string", "o_list", ["a", " b"]),
    ("1850", "xsd:gYear", "o_text", "1850"),
    ("a\u0001b", None, "o_text", "a?b"),
    (None, "xsd:integer", None, None),
]


def test_one_typed_column_is_filled(spark):
    rows = [(i, text, kind) for i, (text, kind, *_) in enumerate(TYPED)]
    table = spark.createDataFrame(rows, "i int, o string, datatype string")
    columns = typed_columns(F.col("o"), F.col("datatype"))
    for r in table.select("i", *[c.alias(name) for name, c in columns.items()]).collect():
        filled = {name: r[name] for name in columns if r[name] is not None}
        name, value = TYPED[r["i"]][2:]
        assert filled == ({name: value} if name else {}), TYPED[r["i"]]
