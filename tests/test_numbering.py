"""Numbers for actors: dense, in the order of ids, and back again."""

import random

from quiltgraph.operators.numbering import numbered, numbered_links


def test_numbers_follow_the_order_of_ids(spark):
    ids = [f"p{i}" for i in range(300)] + ["", "Z", "å", "ö", "\U0001F600"]
    rows = random.Random(4).sample(ids, len(ids)) + ids[:50]
    found = {r.node: r.id for r in numbered(spark.createDataFrame([(x,) for x in rows], "node string")).collect()}
    assert found == {x: i for i, x in enumerate(sorted(ids))}


def test_links_keep_their_ends_and_letters(spark):
    rows = [("b", "a", "X", 2), ("b", "a", "Y", 3), ("a", "a", "X", 1), ("c", "b", "Y", 4)]
    links, names = numbered_links(spark.createDataFrame(rows, "source string, target string, layer string, weight long"))
    assert sorted(tuple(r) for r in names.select("node", "id").collect()) == [("a", 0), ("b", 1), ("c", 2)]
    assert sorted(tuple(r) for r in links.collect()) == [(0, 0, 1), (1, 0, 5), (2, 1, 4)]
