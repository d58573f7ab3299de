"""Mix sources to target weights, exactly in words.

Every source is dealt into blocks by a hash of the document ids. Only the blocks' sizes travel to
the driver. There, each source takes the blocks that its target needs: whole passes over the
source, then blocks in random order that fit into what is left. A splitting tree deals the drawn
blocks out to the output shards: each node divides the quota of every source between its two
halves with a multivariate hypergeometric draw, so each shard is a fair sample of the whole mix.
Within a source, shards take disjoint stretches of the permuted blocks. Texts are shuffled only when
the mixed rows themselves are asked for.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiltgraph.llm.common import words

#: Blocks of each source; the driver receives this many sums a source at most.
BLOCKS = 512


def targets(sizes: dict[str | None, int], weights: tuple[float, ...], share: float,
            most: float) -> dict[str | None, float]:
    """Words that each source gives to the mix.

    Sources in code point order, null last, weigh ``weights`` in turn and share ``share`` times
    the sum of all sizes. A target stops at ``most`` times its source's size; what is over goes to
    the others by weight until no target is above its limit.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    rest, open_, out = share * sum(sizes.values()), set(names), {}
    while open_:
        unit = rest / sum(weight[s] for s in open_)
        over = [s for s in names if s in open_ and unit * weight[s] > most * sizes[s]]
        if not over:
            return out | {s: unit * weight[s] for s in open_}
        for s in over:
            out[s] = float(most * sizes[s])
            rest -= out[s]
            open_.remove(s)
    return out


def draw_blocks(blocks: dict[int, int], target: float, rng: np.random.Generator) -> list[int]:
    """Blocks whose sizes add up to about ``target``; a block comes once in each pass."""
    total = sum(blocks.values())
    if not total:
        return []
    passes = int(target // total)
    order = sorted(blocks)
    drawn = [b for _ in range(passes) for b in rng.permutation(order).tolist()]
    rest, left_out = target - passes * total, None
    for b in rng.permutation(order).tolist():
        if blocks[b] <= rest:
            drawn.append(b)
            rest -= blocks[b]
        elif left_out is None or blocks[b] < blocks[left_out]:
            left_out = b
    if left_out is not None and blocks[left_out] < 2 * rest:
        drawn.append(left_out)
    return drawn


def split_quotas(quotas: np.ndarray, n_shards: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Deal each source's number of blocks out to ``n_shards`` shards of equally many blocks."""
    if n_shards == 1:
        return [quotas]
    left = n_shards // 2
    mine = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // n_shards,
                                           method="marginals")
    return (split_quotas(mine, left, rng)
            + split_quotas(quotas - mine, n_shards - left, rng))


def block_of(id_col: str, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col("size")), F.lit(BLOCKS)).cast("int")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                most: float = 2, n_shards: int = 8, seed: int = 7, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Add to every document its part in the mix; one row for each row of ``docs``.

    New columns: ``size`` (words; 0 for a null text), ``source_size``, ``target`` (both of its
    source), ``shards`` (the output shards that take the document, one entry for each copy) and
    ``taken`` (``size`` times the copies). No document comes more than ``most`` times, rounded up.
    Documents without words belong to blocks like any other. The same rows and seed give the same
    mix. Columns of ``docs`` with these names are replaced. The driver holds ``BLOCKS`` sums for
    each source, so sources should number thousands at most.
    """
    sized = (docs.withColumn("size", F.size(words(F.col(text_col))).cast("long"))
             .withColumn("_block", block_of(id_col, seed)))
    sums: dict[str | None, dict[int, int]] = {}
    for source, block, n in sized.groupBy(source_col, "_block").agg(F.sum("size")).collect():
        sums.setdefault(source, {})[block] = n
    sizes = {s: sum(b.values()) for s, b in sums.items()}
    target = targets(sizes, weights, share, most)
    names = sorted(sums, key=lambda s: (s is None, s or ""))
    rng = np.random.default_rng(seed)
    drawn = [draw_blocks(sums[s], target[s], rng) for s in names]
    plan: dict[tuple[int, int], list[int]] = {(i, b): [] for i, s in enumerate(names)
                                              for b in sums[s]}
    taken = np.zeros(len(names), dtype=np.int64)
    quotas = np.array([len(d) for d in drawn], dtype=np.int64)
    for shard, quota in enumerate(split_quotas(quotas, n_shards, rng) if names else []):
        for i, n in enumerate(quota.tolist()):
            for b in drawn[i][taken[i]:taken[i] + n]:
                plan[i, b].append(shard)
            taken[i] += n
    rows = [(names[i], b, sizes[names[i]], float(target[names[i]]), shards)
            for (i, b), shards in plan.items()]
    table = docs.sparkSession.createDataFrame(
        rows, "_of string, _number int, source_size long, target double, shards array<int>")
    kept = [c for c in sized.columns if c not in ("source_size", "target", "shards", "taken")]
    return (sized.select(*[F.col(f"`{c}`") for c in kept])
            .join(F.broadcast(table), F.col(source_col).eqNullSafe(F.col("_of"))
                  & (F.col("_block") == F.col("_number")))
            .withColumn("taken", F.col("size") * F.size("shards"))
            .drop("_block", "_of", "_number"))


def mixed_rows(mixed: DataFrame, columns: list[str], seed: int = 7,
               id_col: str = "doc_id") -> DataFrame:
    """The mix itself: a row for each copy that a shard takes, shard after shard.

    Rows of a shard are in random order. Partitions are stretches of the whole order, so written
    files hold one shard after the other. ``mixed`` comes from :func:`mix_sources`; the result has
    ``columns`` of it.
    """
    order = ["_shard", F.xxhash64(F.lit(seed), F.col(id_col))]
    copies = mixed.withColumn("_shard", F.explode("shards"))
    return copies.repartitionByRange(*order).sortWithinPartitions(*order).select(*columns)
