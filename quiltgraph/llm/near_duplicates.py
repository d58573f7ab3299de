"""Group near-duplicate texts with SuperMinHash, banding, verification and union-find.

A text is the set of its 5-word shingles. SuperMinHash ranks the signature's slots anew for every
shingle: all slots of one shingle get different values, which makes estimates less noisy than
independent hashes, and a text's signature is complete after the first few ranks. Texts that agree
on a band of slots are compared on their full sets.

Pairing all texts of a band would square the size of a group of copies. So each text is first
compared with the few leaders of its bands: the texts that share bands with most others, and so lie
in the middle of their group. In a small band that covers every pair. A larger band whose texts are
still in several components is then counted out in blocks: one matrix product gives the exact
overlap of a block's sets, and only links that join components leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quiltgraph.llm.common import releasing, stored
from quiltgraph.llm.hashing import ODD, mix, word_hashes
from quiltgraph.operators.components import connected_components

SHINGLE = 5
#: Two texts of similarity 0.75 share no band with a probability of 5 in a million.
BANDS, ROWS = 32, 4
SLOTS = BANDS * ROWS
#: Texts of each band that all others are compared with, and texts in a block.
LEADERS, BLOCK = 4, 1000
#: Rows of a block's overlaps that are judged at once.
STRIP = 200
VALUE_BITS = np.uint64(56)
DRAW = ODD[8] * np.arange(1, SLOTS + 1, dtype=np.uint64)


def shingles(text: str | None) -> np.ndarray:
    """Hashes of the distinct 5-word shingles, sorted; of all words, if there are fewer."""
    words = word_hashes(text or "")
    n = min(SHINGLE, len(words))
    if not n:
        return words
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total += words[i:len(words) - n + 1 + i] * ODD[i + 1]
    return np.unique(mix(total))


def signature(items: np.ndarray) -> np.ndarray:
    """SuperMinHash of a set of hashes.

    In round j every item draws a value of rank j for the j-th slot of its own random order of the
    slots. Later rounds can only bring higher values, so they end once all slots are filled.
    """
    slots = np.full(SLOTS, np.uint64(2**64 - 1))
    order, each = None, np.arange(len(items))
    for j in range(SLOTS):
        draw = mix(items + DRAW[j])
        other = j + ((draw >> np.uint64(40)) % np.uint64(SLOTS - j)).astype(np.int64)
        if j == 0:
            slot = first = other
        else:
            if order is None:  # the order of each item, with the swap of the first round done
                order = np.tile(np.arange(SLOTS, dtype=np.int16), (len(items), 1))
                order[each, first] = 0
            slot = order[each, other]
            order[each, other] = order[:, j]
        value = (np.uint64(j) << VALUE_BITS) | (mix(draw) >> np.uint64(8))
        np.minimum.at(slots, slot, value)
        if slots.max() < np.uint64(j + 1) << VALUE_BITS:
            break
    return slots


def band_hashes(slots: np.ndarray) -> np.ndarray:
    rows = slots.reshape(BANDS, ROWS) * ODD[10:10 + ROWS]
    return mix(rows.sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * ODD[20])


@releasing
def _sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Set size, an identity of the set, and the band hashes of each text."""
    shape = pa.struct([("n", pa.int64()), ("node", pa.int64()), ("bands", pa.list_(pa.int64()))])
    for texts in batches:
        out = []
        for text in texts:
            items = shingles(text.as_py())
            if len(items):
                node = mix(items * ODD[30]).sum(dtype=np.uint64)
                out.append((len(items), node.astype(np.int64), band_hashes(
                    signature(items)).view(np.int64)))
            else:
                out.append((0, None, None))
        yield pa.StructArray.from_arrays(
            [pa.array([x[i] for x in out], f.type) for i, f in enumerate(shape)],
            fields=list(shape))


@releasing
def _sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([shingles(t.as_py()).view(np.int64) for t in texts], pa.list_(pa.int64()))


def spanning_links(links: DataFrame) -> DataFrame:
    """Fewer links with the same components: union-find within each batch of ``(u, v)``."""
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parent: dict[int, int] = {}

            def find(x: int) -> int:
                while (up := parent.setdefault(x, x)) != x:
                    parent[x] = x = parent[up]
                return x

            for u, v in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                a, b = find(u), find(v)
                parent[max(a, b)] = min(a, b)
            roots = [(x, find(x)) for x in list(parent)]
            pairs = [(x, r) for x, r in roots if x != r]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["u", "v"])

    return links.select("u", "v").mapInArrow(contract, "u long, v long")


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node."""
    links = stored(spanning_links(links), "links")
    nodes = links.select(F.col("u").alias("node")).union(links.select("v"))
    return stored(connected_components(links, nodes).select("node", "component"), "components")


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(u, v)`` whose full sets have at least ``percent`` / 100 in common."""
    of_u = sets.select(F.col("node").alias("u"), F.col("items").alias("items_u"))
    of_v = sets.select(F.col("node").alias("v"), F.col("items").alias("items_v"))
    both = F.size(F.array_intersect("items_u", "items_v"))
    union = F.size("items_u") + F.size("items_v") - both
    return (pairs.join(of_u, "u").join(of_v, "v").filter(100 * both >= percent * union)
            .select("u", "v"))


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets, counted exactly."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = np.cumsum(times > 1) - 1  # what only one set has is in no intersection
    common = times[column] > 1
    owner, column = owner[common], often[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total, width = np.zeros((len(sets), len(sets)), np.float32), 2048
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        total += has @ has.T
    np.fill_diagonal(total, [len(x) for x in sets])
    return total.astype(np.int32)


def link_block(block: pa.Table, percent: int) -> pa.Table:
    """Links that join different components among the texts of one block."""
    sets = [np.asarray(x.values) for x in block["items"]]
    nodes, sizes = block["node"].to_pylist(), np.array([len(x) for x in sets])
    both = overlaps(sets)
    root = {p: p for p in block["part"].to_pylist()}

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    parts, out = np.unique(np.asarray(block["part"]), return_inverse=True)[1], []
    of = block["part"].to_pylist()
    for top in range(0, len(sets), STRIP):  # few rows at a time, to keep the matrices small
        some = slice(top, top + STRIP)
        linked = 100 * both[some] >= percent * (sizes[some, None] + sizes - both[some])
        linked &= parts[some, None] != parts
        for i, j in np.argwhere(np.triu(linked, top + 1)).tolist():
            a, b = find(of[top + i]), find(of[j])
            if a != b:
                root[a] = b
                out.append((nodes[top + i], nodes[j]))
    return pa.table({k: pa.array([p[i] for p in out], pa.int64()) for i, k in enumerate("uv")})


def links_in_large_bands(bands: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(u, v)`` between components that share a band of ``(band, node, part, size)``.

    The texts of a band are dealt into blocks by a hash, and every two blocks meet in one task.
    """
    n_blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("node"), n_blocks).cast("int")
    dealt = (bands.withColumn("mine", mine)
             .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
             .select("band", "node", "part", F.least("mine", "other").alias("i"),
                     F.greatest("mine", "other").alias("j")))
    return (dealt.join(sets, "node").groupBy("band", "i", "j")
            .applyInArrow(lambda block: link_block(block, percent), "u long, v long"))


def group_texts(docs: DataFrame, percent: int = 75, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``(id_col, n_shingles, component_id)`` for every row of ``docs``.

    Texts are linked when their sets of shingles have a Jaccard similarity of ``percent`` / 100 or
    more. ``component_id`` is the smallest id that links lead to. A null, empty or blank text has
    no shingles and stands alone, as does a row without an id. Rows that repeat an id are judged by
    their own texts.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketch = F.arrow_udf(_sketch, "n long, node long, bands array<long>")
    sketched = stored(texts.select("id", sketch("text").alias("s")).select("id", "s.*"),
                      "sketches")
    # Texts with equal sets are one node from here on.
    nodes = stored(sketched.filter("n > 0 and id is not null").groupBy("node")
                   .agg(F.min(F.struct("id", "n", "bands")).alias("r")).select("node", "r.*"),
                   "distinct-sets")
    banded = nodes.select("node", F.explode("bands").alias("band"))
    sizes = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    shared = stored(banded.join(sizes, "band"), "shared-bands")
    central = shared.groupBy("node").agg(F.sum("size").alias("central"))
    first = Window.partitionBy("band").orderBy(F.desc("central"), "node")
    leaders = (shared.select("band", "node").join(central, "node")
               .withColumn("place", F.row_number().over(first)).filter(F.col("place") <= LEADERS)
               .select("band", F.col("node").alias("leader")))
    pairs = (shared.join(leaders, "band").filter("node != leader")
             .select(F.least("node", "leader").alias("u"), F.greatest("node", "leader").alias("v"))
             .distinct())
    full = F.arrow_udf(_sets, "array<long>")
    members = nodes.join(central.select("node"), "node").select("node", "id", "n")
    # The size tells which row is meant where one id has several texts.
    sets = (stored(texts.join(members, "id").select("node", "n", full("text").alias("items")),
                   "shingle-sets").filter(F.size("items") == F.col("n"))
            .select("node", "items"))
    links = stored(similar(pairs, sets, percent), "links-to-leaders")
    placed = (shared.filter(F.col("size") > LEADERS + 1)
              .join(components(links), "node", "left")
              .withColumn("part", F.coalesce("component", "node")).drop("component"))
    mixed = (placed.groupBy("band").agg(F.min("part").alias("a"), F.max("part").alias("b"))
             .filter("a < b").select("band"))
    final = components(links.union(links_in_large_bands(
        placed.join(mixed, "band"), sets, percent)))
    grouped = nodes.select("node", "id").join(final, "node", "left").select(
        "node", "id", F.coalesce("component", "node").alias("part"))
    least = grouped.groupBy("part").agg(F.min("id").alias("component_id"))
    of_node = grouped.join(least, "part").select("node", "component_id")
    return (sketched.join(of_node, "node", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.coalesce("component_id", "id")).otherwise(F.col("id"))
                    .alias("component_id")))
