"""Matching actors, timing, coverage and cohesion against plain versions on random small tables."""

import datetime
import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from quiltgraph.operators import cohesion, communities, coverage, graph, timing

EDGES = "evt string, source string, target string, datasource string, date string, date_type string, short_sources string"
NODES = "person string, label string, birthyear long, deathyear long, links string"
DAY = "YYYY.MM.DD"


@pytest.fixture(scope="module")
def letters():
    """Made-up letters of 12 actors in 4 layers, with close dates, odd rows and repeats."""
    rng = random.Random(11)
    rows = []
    for i in range(900):
        layer = rng.choice("ABCD")
        day = datetime.date(1850, 12, 20) + datetime.timedelta(rng.randrange(60))
        source = None if rng.random() < 0.03 else f"p{rng.randrange(12) ** 2 // 11:02}"
        rows.append((f"e{i % 850}", source, f"p{rng.randrange(12):02}", layer, day.strftime("%d-%m-%Y"), DAY,
                     "X" if layer in "AB" else layer))
    rows += [("y1", "p01", "p02", "A", "1851", "YYYY", "X"), ("y2", "q", "q", "E", None, None, "E")]
    return rows + rows[:40]


@pytest.fixture(scope="module")
def edges(spark, letters):
    return spark.createDataFrame(letters, EDGES)


def dated(letters):
    return [(e, s, t, ds, datetime.datetime.strptime(d, "%d-%m-%Y").date(), short)
            for e, s, t, ds, d, kind, short in letters if kind == DAY and s and t]


def test_near_dates(edges, letters):
    want = {}
    for a, b in itertools.combinations(set(dated(letters)), 2):
        days = abs((a[4] - b[4]).days)
        if a[1:3] == b[1:3] and a[3] != b[3] and a[0] != b[0] and 1 <= days <= 7:
            pair = tuple(sorted((a[0], b[0])))
            want[pair] = min(days, want.get(pair, 99))
    got = timing.near_date_duplicates(edges).collect()
    assert len(got) == len(want) > 100
    assert {(r.evt_a, r.evt_b): r.days for r in got} == want


def test_replies(edges, letters):
    known = {(s, t, d) for _, s, t, _, d, _ in dated(letters) if s != t}
    want = set()
    for s, t, d in known:
        reply = min((d2 for s2, t2, d2 in known if (s2, t2) == (t, s) and d2 > d), default=None)
        want.add((s, t, d, reply, (reply - d).days if reply else None))
    got = [tuple(r) for r in timing.reply_chains(edges).collect()]
    assert len(got) == len(want) and set(got) == want


def test_unseen_letters(edges, letters):
    holders = defaultdict(set)
    for _, s, t, _, d, short in dated(letters):
        holders[d, s, t].add(short)
    want = {}
    for sender in {s for _, s, _ in holders} | {None}:
        n = Counter(len(h) for (_, s, _), h in holders.items() if sender in (s, None))
        all_, unseen = sum(n.values()), n[1] * (n[1] - 1) / (2 * (n[2] + 1))
        want[sender] = (all_, n[1], n[2], unseen, pytest.approx(all_ / (all_ + unseen)))
    got = {r[0]: tuple(r)[1:] for r in coverage.unseen_letters(edges).collect()}
    assert got == want


def test_order_of_sources(edges, letters):
    members = defaultdict(set)
    for _, s, t, layer, *_ in letters:
        if s and t:
            members[layer] |= {s, t}
    members = {"Z": {"p01"}, **members}
    more = edges.limit(1).selectExpr("'z' evt", "'p01' source", "'p01' target", "'Z' datasource",
                                     "date", "date_type", "short_sources")
    seen, want = set(), []
    while members:
        best = min(members, key=lambda x: (-len(members[x] - seen), x))
        new = len(members[best] - seen)
        seen |= members.pop(best)
        want.append((len(want) + 1, best, new, len(seen)))
    got = coverage.source_cover(graph.multilayer_edges(edges.unionByName(more))).collect()
    assert [tuple(r)[:4] for r in got] == want and got[-1].share == 1.0


def neighbours(pairs):
    out = defaultdict(set)
    for s, t in pairs:
        out[s].add(t)
        out[t].add(s)
    return {n: others - {n} for n, others in out.items()}


def sparse_graph(spark, n, links, seed):
    rng = random.Random(seed)
    rows = [(f"n{int(n * rng.random() ** 2)}", f"n{rng.randrange(n)}", rng.choice("AB"), 1) for _ in range(links)]
    rows += [("hub", f"n{i}", "A", 1) for i in range(n)] + [("self", "self", "C", 3)]
    return rows, spark.createDataFrame(rows, "source string, target string, layer string, weight long")


def test_clustering(spark):
    rows, network = sparse_graph(spark, 60, 300, 1)
    want = {}
    for layer in ("A", "B", "C", None):
        near = neighbours([(s, t) for s, t, ly, _ in rows if layer in (ly, None)])
        links = sum(map(len, near.values())) // 2
        triples = sum(len(x) * (len(x) - 1) // 2 for x in near.values())
        triangles = sum(len(near[a] & near[b]) for a in near for b in near[a] if a < b) // 3
        want[layer] = (links, triples, triangles, 3 * triangles / triples if triples else None)
    got = {r[0]: tuple(r)[1:] for r in cohesion.layer_clustering(network).collect()}
    assert got == want


def test_coreness(spark):
    rows, network = sparse_graph(spark, 80, 260, 2)
    near = neighbours([(s, t) for s, t, *_ in rows])
    want = {}
    left = {n: set(x) for n, x in near.items()}
    k = 0
    while left:
        node = min(left, key=lambda n: len(left[n]))
        k = max(k, len(left[node]))
        want[node] = (len(near[node]), k)
        for other in left.pop(node):
            left[other].discard(node)
    got = {r[0]: tuple(r)[1:] for r in cohesion.actor_coreness(network).collect()}
    assert got == want


def plain_matches(rows, limit):
    people = defaultdict(lambda: (set(), set(), set(), set()))
    for person, label, born, died, links in rows:
        names, births, deaths, urls = people[person]
        name = " ".join((label or "").lower().split())
        if name:
            names.add(frozenset(name[i:i + 3] for i in range(max(len(name) - 2, 1))))
        births |= {born} - {None}
        deaths |= {died} - {None}
        urls |= set((links or "").split(";")) - {""}
    out = set()
    for a, b in itertools.combinations(sorted(people), 2):
        x, y = people[a], people[b]
        similarity = max((len(n & m) / len(n | m) for n in x[0] for m in y[0]), default=None)
        equal = [bool(x[i] & y[i]) for i in (1, 2)]
        clash = [bool(x[i] and y[i] and not x[i] & y[i]) for i in (1, 2)]
        if x[3] & y[3] or ((similarity or 0) >= limit and any(equal) and not any(clash)):
            out.add((a, b, len(x[3] & y[3]), similarity))
    return out


def test_communities(spark):
    rng = random.Random(8)
    rows = []
    for _ in range(700):  # Six made-up circles of 15 actors, with one letter in ten between circles.
        circle = rng.randrange(6)
        other = rng.randrange(6) if rng.random() < 0.1 else circle
        rows.append((f"c{circle}-{rng.randrange(15):02}", f"c{other}-{rng.randrange(15):02}", rng.choice("AB"), 1))
    rows += [("self", "self", "A", 4), ("far", "away", "B", 1)]
    network = spark.createDataFrame(rows, "source string, target string, layer string, weight long")
    got = {r.node: (r.community, r["size"]) for r in communities.correspondence_communities(network).collect()}
    groups = defaultdict(set)
    for node, (community, _) in got.items():
        groups[community].add(node)
    assert got == {n: (min(groups[c]), len(groups[c])) for n, (c, _) in got.items()}
    assert groups["self"] == {"self"} and groups["away"] == {"away", "far"}
    circles = [max(Counter(n[:2] for n in g).values()) / len(g) 
               for g in groups.values() if len(g) > 2]
    assert 6 <= len(circles) <= 8 and min(circles) > 0.8
    near = neighbours([(s, t) for s, t, *_ in rows])
    for first, members in groups.items():
        reached, todo = {first}, [first]
        while todo:
            new = near[todo.pop()] & members - reached
            reached |= new
            todo += new
        assert reached == members
