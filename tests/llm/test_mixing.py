from collections import Counter, defaultdict

from quiltgraph.llm.mixing import mix_sources, mixed_rows, targets

SCHEMA = "doc_id long, text string, source string, target string"


def corpus(spark):
    rows = [(i, "w " * (1 + i * 7 % 90), "big" if i % 3 else f"s{i % 7}", "mine")
            for i in range(3000)]
    rows += [(9001, None, "s1", None), (9002, " ", None, None), (9003, "a b", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_targets_by_hand():
    assert targets({"a": 100, "b": 100, "c": 100}, (3, 1, 2), 1.5, 2) == {
        "a": 200.0, "b": 250 / 3, "c": 500 / 3}
    assert targets({None: 4, "a": 0}, (3, 1, 2), 1.5, 2) == {"a": 0.0, None: 6.0}
    assert targets({}, (1,), 1.5, 2) == {}


def test_sources_meet_their_targets(spark):
    docs = corpus(spark)
    got = mix_sources(docs).collect()
    assert Counter(r.doc_id for r in got) == Counter(r.doc_id for r in docs.collect())
    taken, target, shards = defaultdict(int), {}, defaultdict(int)
    for r in got:
        assert r.size == len((r.text or "").split()) and r.taken == r.size * len(r.shards)
        assert r.taken <= 2 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        for s in r.shards:
            shards[s] += r.size
    for s, words in taken.items():
        assert abs(words - target[s]) <= 0.01 * target[s] + 2
    assert sorted(shards) == list(range(8))
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mix_sources(docs.repartition(7)).collect()), key=str)


def test_mixed_rows_repeat_documents(spark):
    mixed = mix_sources(corpus(spark))
    copies = Counter(r.doc_id for r in mixed_rows(mixed, ["doc_id", "text"]).collect())
    assert copies == Counter({r.doc_id: len(r.shards) for r in mixed.collect() if r.shards})


def test_mixed_rows_come_shard_after_shard(spark):
    docs = corpus(spark).orderBy("source").collect()
    mixed = mix_sources(spark.createDataFrame(docs, SCHEMA))
    sizes, shards = Counter(), {}
    for r in mixed.collect():
        sizes.update(r.shards)
        shards[r.doc_id] = r.shards
    rows = iter(mixed_rows(mixed, ["doc_id"]).collect())
    for shard in range(8):
        assert all(shard in shards[next(rows).doc_id] for _ in range(sizes[shard]))
    assert next(rows, None) is None


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
