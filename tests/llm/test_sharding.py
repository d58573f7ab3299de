import zlib
from collections import defaultdict

from quiltgraph.llm.sharding import shard_by_bytes, with_sort_key

SCHEMA = "doc_id long, text string, shard string"


def run(spark, rows, **options):
    return shard_by_bytes(with_sort_key(spark.createDataFrame(rows, SCHEMA)), **options).collect()


def test_even_bytes_and_gapless_slots(spark):
    rows = [(i, f"text {i} " + "x" * (i * 37 % 400), "old") for i in range(2000)]
    rows += [(5000 + i, "one text that fills a third of the table" * 5, None) for i in range(1000)]
    got = run(spark, rows)
    assert sorted((r.doc_id, r.text) for r in got) == sorted((a, b) for a, b, _ in rows)
    size, slots = defaultdict(int), defaultdict(list)
    for r in got:
        assert r.size == len(r.text.encode()) + 1
        assert r.text_crc32 == zlib.crc32(r.text.encode())
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert sorted(size) == list(range(8))
    mean = sum(size.values()) / 8
    assert max(abs(s - mean) for s in size.values()) <= 0.021 * mean
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_copies_share_a_shard_where_that_costs_no_balance(spark):
    rows = [(i, f"text number {i // 3}", None) for i in range(6000)]
    shards = defaultdict(set)
    for r in run(spark, rows):
        shards[r.text].add(r.shard)
    assert all(len(s) == 1 for s in shards.values())


def test_odd_rows(spark):
    assert run(spark, []) == []
    rows = [(1, None, None), (1, None, None), (None, "", None), (2, "é" * 100_000, None)]
    got = run(spark, rows, n_shards=3)
    assert sorted(r.size for r in got) == [1, 1, 1, 200_001]
    assert len({(r.shard, r.slot) for r in got}) == 4
