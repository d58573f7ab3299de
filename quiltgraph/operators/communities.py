"""Groups of actors who mostly write to each other, by modularity optimisation.

The Louvain method, with all actors moving in parallel: each looks at the communities of those it
exchanges letters with and joins the one that raises modularity most. Communities then become the
nodes of a smaller graph, and the same happens again, until no more of them merge. A last round moves
single actors between the final communities, and splits communities that have fallen apart, which
can only raise modularity.

Every step is a few joins and grouped sums over links and members. If all actors moved at once, two
could swap places for ever. So actors always may join a larger community, but only half of them, drawn
anew in each step, may join a smaller one.

Actors have numbers in place of their long ids until the end, in the same order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quiltgraph.operators.components import connected_components
from quiltgraph.operators.numbering import dealt_by, numbered_links, stored
from quiltgraph.session import new_output_dir

#: Steps of the last round, in which single actors move.
MAX_STEPS = 40


def kept(df: DataFrame, **counts: Column) -> tuple[DataFrame, dict]:
    """Store ``df`` for the next step, and measure it on the way.

    The steps are many and short. A checkpoint would compute each twice, and counting would take a
    job of its own.
    """
    seen = Observation()
    path = new_output_dir(df.sparkSession, "communities")
    df.observe(seen, F.count(F.lit(1)).alias("rows"),
               *[c.alias(n) for n, c in counts.items()]).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), seen.get


def draws(node: Column) -> Column:
    """Whether a node is drawn in each step of :func:`settle`, as the bits of a whole number."""
    bits = [F.shiftleft((F.pmod(F.xxhash64(node, F.lit(step)), F.lit(2)) == 0).cast("bigint"), step)
            for step in range(MAX_STEPS)]
    return reduce(Column.bitwiseOR, bits)


def letter_links(graph: DataFrame) -> DataFrame:
    """``(u, v, w)``: letters between two different actors, each link once from either end."""
    pairs = graph.filter("source != target").groupBy(
        F.least("source", "target").alias("u"), F.greatest("source", "target").alias("v")).agg(
        F.sum("weight").cast("double").alias("w"))
    return pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v"), "w"))


def best_moves(links: DataFrame, members: DataFrame, total: float) -> DataFrame:
    """``members`` with ``best``, the community in which each node serves modularity most.

    ``members`` has ``(node, community, k, draws)``, k being the letters at a node's ends; ``total`` is
    the number of all letters. Each link tells one end about the other's community, so links move once
    in a step when they are kept by ``v``. ``wants`` tells whether a move to ``best`` raises modularity, and ``up``
    whether that community is larger than the node's own (ties by name).
    """
    sizes = members.groupBy("community").agg(F.sum("k").alias("all_k"))
    placed = members.select("node", "community").join(sizes, "community")
    around = links.join(placed.withColumnRenamed("node", "v"), "v").select(
        F.col("u").alias("node"), "community", "all_k", "w")
    at_home = placed.select("node", "community", "all_k", F.lit(0.0).alias("w"))
    options = (around.unionByName(at_home).repartition("node")
               .groupBy("node", "community", "all_k").agg(F.sum("w").alias("w"))
               .join(members.select("node", F.col("community").alias("home"), "k", "draws"), "node"))
    stays = F.col("community") == F.col("home")
    others = F.col("all_k") - F.when(stays, F.col("k")).otherwise(0.0)
    value = F.col("w") - F.col("k") * others / (2 * total)
    option = F.struct(value.alias("value"), "community", "all_k")
    found = options.groupBy("node", "home", "k", "draws").agg(
        F.max(option).alias("best"), F.max(F.when(stays, option)).alias("own"))
    return found.select(
        "node", F.col("home").alias("community"), "k", "draws", F.col("best.community").alias("best"),
        (F.col("best.value") > F.col("own.value") + 1e-9).alias("wants"),
        (F.struct("best.all_k", "best.community") > F.struct("own.all_k", "own.community")).alias("up"))


def settle(links: DataFrame, members: DataFrame, total: float, still: float, max_steps: int) -> DataFrame:
    """Move nodes until at most ``still`` of all would move, or ``max_steps`` are over."""
    links = dealt_by(links, "v")
    for step in range(max_steps):
        drawn = F.shiftright("draws", step).bitwiseAND(1) == 1
        moves = F.col("wants") & (F.col("up") | drawn)
        moved, seen = kept(best_moves(links, members, total).select(
            "node", F.when(moves, F.col("best")).otherwise(F.col("community")).alias("community"),
            "k", "draws", "wants"), wanting=F.count_if("wants"))
        if seen["wanting"] <= still * seen["rows"]:
            # These few were counted in the table before this step, so that is the one to keep.
            break
        members = moved.drop("wants")
    links.unpersist()
    return members


def merged_graph(links: DataFrame, members: DataFrame, drawn: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Communities as the nodes of a smaller graph, each in a community of its own, and their number.

    ``drawn`` has the ``draws`` of every single actor; a community has those of the actor it is named after.
    """
    home = members.select("node", "community")
    ends, _ = kept(links.join(home.toDF("u", "cu"), "u").join(home.toDF("v", "cv"), "v")
                   .filter("cu != cv").groupBy(F.col("cu").alias("u"), F.col("cv").alias("v"))
                   .agg(F.sum("w").alias("w")))
    nodes, seen = kept(members.groupBy(F.col("community").alias("node")).agg(F.sum("k").alias("k"))
                       .join(drawn, "node").select("node", F.col("node").alias("community"), "k", "draws"))
    return ends, nodes, seen["rows"]


def split_apart(links: DataFrame, members: DataFrame) -> DataFrame:
    """Make every connected part of a community a community, named after its smallest node."""
    home = members.select("node", "community")
    inside = stored(links.filter("u < v").join(home.toDF("u", "cu"), "u").join(home.toDF("v", "cv"), "v")
                    .filter("cu = cv").select("u", "v"))
    parts = connected_components(inside, home.select("node"))
    return members.drop("community").join(parts.select("node", F.col("component").alias("community")), "node")


def correspondence_communities(graph: DataFrame, max_levels: int = 10) -> DataFrame:
    """``(node, community, size)``: the community of every actor of the multilayer graph.

    Layers are summed and the direction of letters is ignored. ``community`` is the smallest node id
    in it. Communities are connected through their own members, and hardly any actor could raise
    modularity by moving alone. Results are the same in every run over the same rows.
    """
    letters, names = numbered_links(graph)
    letters, _ = kept(letters)
    drawn, _ = kept(names.select(F.col("id").alias("node"), draws(F.col("node")).alias("draws")))
    links, _ = kept(letter_links(letters))
    ends = letters.select(F.explode(F.array("source", "target")).alias("node"), "weight")
    members, seen = kept(ends.groupBy("node").agg(F.sum("weight").cast("double").alias("k")).join(drawn, "node").select(
        "node", F.col("node").alias("community"), "k", "draws"), all_k=F.sum("k"))
    n, total = seen["rows"], (seen["all_k"] or 0.0) / 2
    level_links, level = links, members
    for _ in range(max_levels):
        level = settle(level_links, level, total, still=0.1, max_steps=4)
        joined = level.select(F.col("node").alias("community"), F.col("community").alias("next"))
        members, _ = kept(members.join(joined, "community").select(
            "node", F.col("next").alias("community"), "k", "draws"))
        before = n
        level_links, level, n = merged_graph(level_links, level, drawn)
        if n > 0.9 * before or n == 0:
            break
    # Levels need not be settled to the end, since single actors move once more after them.
    members, _ = kept(split_apart(links, settle(links, members, total, still=0.007, max_steps=MAX_STEPS)))
    sizes = members.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    sizes = sizes.join(names.toDF("name", "community"), "community")
    return (members.join(sizes, "community").join(names.toDF("own_name", "node"), "node")
            .select(F.col("own_name").alias("node"), F.col("name").alias("community"), "size"))
