"""Importance resampling against a plain version of its definition."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

from quiltgraph.llm.resampling import BLOCK_WORDS, rank_by_importance, resample, run_buckets

DOCS = "doc_id long, text string, _short string, weight string"


def plain_runs(text, buckets):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(found[i:i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1)]
    return len(found), [crc32(r.encode()) % buckets for r in runs]


def plain_ranks(docs, target, percent, min_words, buckets):
    scanned = [(i, *plain_runs(t, buckets)) for i, t in docs]
    corpus = Counter(b for _, _, runs in scanned for b in runs)
    wanted = Counter(b for t in target for b in plain_runs(t, buckets)[1])
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    rows = []
    for i, n, runs in scanned:
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets)
                                                / ((corpus[b] + 1) * (t_all + buckets)))) for b in runs)
        h = int(sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((i, n, len(runs), weight, weight + noise))
    long = sorted((r for r in rows if r[1] >= min_words),
                  key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    ranks = {id(r): k + 1 for k, r in enumerate(long[:percent * len(long) // 100])}
    return sorted((r + (ranks.get(id(r)),) for r in rows), key=str)


def test_runs_of_odd_and_long_texts():
    rng = random.Random(1)
    letters = "aB1é日 \t\n.,-_' 🙂\x00"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(500)]
    for text in [*texts, "", " ", "one", "One two", "x " * (BLOCK_WORDS + 2), "y" * 100_000]:
        n, runs = run_buckets(text.encode(), 10_000)
        expected = plain_runs(text, 10_000)
        assert n == expected[0] and Counter(runs.tolist()) == Counter(expected[1])


def test_ranks_as_defined(spark):
    rng = random.Random(2)
    docs = [(i, " ".join(f"W{rng.randrange(60)}" for _ in range(rng.randrange(40)))) for i in range(300)]
    docs += [(None, docs[4][1] + " more" * 20), (7, docs[7][1]), (301, None), (302, ""), (303, "?!")]
    target = [" ".join(f"w{rng.randrange(9)}" for _ in range(30)) for _ in range(5)] + [None]
    frame = spark.createDataFrame([(*d, "mine", "too") for d in docs], DOCS)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = rank_by_importance(frame, wanted, percent=10, min_words=15, buckets=500).collect()
    assert sorted(map(tuple, got), key=str) == plain_ranks(docs, target, 10, 15, 500)
    drawn = resample(frame, wanted, percent=10, min_words=15, buckets=500)
    assert drawn.columns == frame.columns
    assert {r.doc_id for r in drawn.collect()} == {r.doc_id for r in got if r["rank"]} - {None}


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    some = spark.createDataFrame([(1, "a b c", None, None)], DOCS)
    assert rank_by_importance(none, some).collect() == []
    assert [r["rank"] for r in rank_by_importance(some, none).collect()] == [None]
