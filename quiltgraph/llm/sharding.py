"""Cut a table into shards of near equal bytes by a histogram sort.

Rows are ordered by one whole number (``sort_key``): the checksum of the text, then a hash of the
row's id. Copies of a text are neighbours in that order, and even a text that fills a third of the
table spreads over many keys. The cuts between shards are found by counting: a round sums the
exact bytes below candidate keys in every partition, keeps the cell that holds each cut, and the
next round divides just those cells. Rounds end when every cut lies within the tolerance. The rows
then move once, to their sorted place.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiltgraph.llm.common import numbered, stored, text_bytes

KEY_BITS = 63
#: Bits of the key that each round resolves. The first three cover the text's checksum, so cuts
#: between different texts are tried before a text's own copies are divided.
ROUND_BITS = (11, 11, 10, 11, 10, 10)


def with_sort_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1), ``text_crc32`` and ``sort_key``.

    A null text counts as one without bytes: size 1, checksum 0. Columns of ``docs`` with these
    names are replaced.
    """
    crc = F.coalesce(F.crc32(F.col(text_col).cast("binary")), F.lit(0)).cast("long")
    spread = F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 33)
    return (docs.withColumn("size", text_bytes(F.col(text_col)) + 1)
            .withColumn("text_crc32", crc)
            .withColumn("sort_key", F.shiftleft(F.col("text_crc32"), 31).bitwiseOR(spread)))


def find_cuts(keyed: DataFrame, n_shards: int, tolerance: float) -> list[int]:
    """The ``n_shards - 1`` smallest keys of shards 1, 2, ...

    Each cut has close to its even share of bytes before it: off by ``tolerance`` of a shard at
    most, or as close as whole rows allow. A round sends at most 2,048 sums for each cut to the
    driver, however large the table is.
    """
    cells = {0: 0}  # cell of the last round that holds a cut: bytes before the cell
    cuts: dict[int, int] = {}
    pending: dict[int, int] = {}
    total, shift = None, KEY_BITS
    for bits in ROUND_BITS:
        cell = F.shiftright("sort_key", shift)
        rows = keyed if total is None else keyed.filter(cell.isin(sorted(cells)))
        shift -= bits
        sums = dict(rows.groupBy(F.shiftright("sort_key", shift).alias("part"))
                    .agg(F.sum("size").alias("bytes")).collect())
        if total is None:
            total = sum(sums.values())
            pending = {i: 0 for i in range(1, n_shards)}
        inside: dict[int, list[tuple[int, int]]] = {}
        for part in sorted(sums):
            inside.setdefault(part >> bits, []).append((part, sums[part]))
        edges = {}
        for parent, before in cells.items():
            edge = [(parent << bits, before)]
            for part, size in inside.get(parent, []):
                edge[-1] = (part, edge[-1][1])
                edge.append((part + 1, edge[-1][1] + size))
            edges[parent] = edge
        next_cells: dict[int, int] = {}
        for i, parent in list(pending.items()):
            goal, edge = total * i / n_shards, edges[parent]
            key, below = min(edge, key=lambda e: abs(e[1] - goal))
            cuts[i] = key << shift
            if abs(below - goal) <= tolerance * total / n_shards:
                del pending[i]
                continue
            at = max(0, bisect_right([b for _, b in edge], goal) - 1)
            pending[i] = edge[at][0]
            next_cells[edge[at][0]] = edge[at][1]
        cells = next_cells
        if not pending:
            break
    return [cuts[i] for i in range(1, n_shards)]


def shard_by_bytes(keyed: DataFrame, n_shards: int = 8, tolerance: float = 0.01) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards - 1``) and ``slot`` (0, 1, ... within the shard).

    ``keyed`` comes from :func:`with_sort_key` and keeps all its columns; pass only those wanted
    in the shards. Repeated rows each get a slot of their own. An empty table gives an empty one.
    """
    keyed = stored(keyed, "sort-keys")
    cuts = find_cuts(keyed, n_shards, tolerance)
    shard = sum((F.when(F.col("sort_key") >= c, 1).otherwise(0) for c in cuts), F.lit(0))
    return numbered(keyed.withColumn("shard", shard.cast("int")), "shard", ["sort_key"], "slot",
                    "shards")
