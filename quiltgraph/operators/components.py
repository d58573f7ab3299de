"""Connected components of the correspondence network, combined and per source.

The algorithm alternates the *large-star* and *small-star* steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), which converge in O(log^2 n) rounds
to a forest of stars, each centred on its component's smallest node. Each step is one grouped
minimum and one join over the edge table, so no node's neighbourhood is ever gathered in one
place. Each round is stored, so a lost executor recomputes at most one round.

The rounds move every link again and again, so nodes with long ids get numbers first. Several graphs
(``keys``) are solved at once: a node has a number of its own in each graph.

Joins look up a table with one row per node or component. It is the one that is held in memory, so the
many rows of a large component pass by without being sorted. Tables are dealt to as many tasks as their size
needs, so that this table stays small in each.

Node ids compare as Spark strings, which is code point order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiltgraph.operators.numbering import stored
from quiltgraph.sources.tables import small_tasks

NUMBERS = ("tinyint", "smallint", "int", "bigint")


def _dealt(edges: DataFrame, tasks: int) -> DataFrame:
    """The distinct edges, dealt by their upper node."""
    return edges.repartition(tasks, "hi").distinct()


def _min_lower(edges: DataFrame) -> DataFrame:
    """Per node ``hi``: the smallest neighbour below it."""
    return edges.groupBy("hi").agg(F.min("lo").alias("m"))


def _large_star(edges: DataFrame, tasks: int) -> DataFrame:
    """Link each node to the smallest node of the neighbourhood of each smaller neighbour."""
    below = _min_lower(edges.repartition(tasks, "hi")).withColumnRenamed("hi", "lo").hint("shuffle_hash")
    return _dealt(edges.join(below, "lo", "left").select("hi", F.coalesce("m", "lo").alias("lo")), tasks)


def _small_star(edges: DataFrame, tasks: int) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    known = edges.join(_min_lower(edges).hint("shuffle_hash"), "hi")
    # A node has one edge to its smallest neighbour: that one stays, the others move to their lower ends.
    upper = F.when(F.col("lo") == F.col("m"), F.col("hi")).otherwise(F.col("lo"))
    return _dealt(known.select(upper.alias("hi"), F.col("m").alias("lo")), tasks)


def _is_star_forest(edges: DataFrame) -> bool:
    """True when no node is both a leaf and a centre and every leaf has one centre."""
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("hi").alias("node"), F.lit(1).alias("as_hi"), F.lit(0).alias("as_lo")),
        F.struct(F.col("lo").alias("node"), F.lit(0).alias("as_hi"), F.lit(1).alias("as_lo")))))
    bad = (ends.groupBy("node").agg(F.sum("as_hi").alias("h"), F.sum("as_lo").alias("l"))
           .filter((F.col("h") > 1) | ((F.col("h") > 0) & (F.col("l") > 0))))
    return bad.limit(1).count() == 0


def smallest_connected(links: DataFrame, tasks: int, max_rounds: int = 100) -> DataFrame:
    """``(node, centre)``: the smallest node connected to each node that is not the smallest itself.

    Each step deals its edges to so many ``tasks``.
    """
    edges = stored(_dealt(links.filter(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("hi"), F.least("u", "v").alias("lo")), tasks))
    for _ in range(max_rounds):
        edges = stored(_small_star(_large_star(edges, tasks), tasks))
        if _is_star_forest(edges):
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("centre"))
    raise RuntimeError("connected components did not converge")


def _by_number(links: DataFrame, names: DataFrame, tasks: int) -> DataFrame:
    """Links with the numbers of their ends in place of names."""
    for end in ("u", "v"):
        named = names.select(F.col("name").alias(end), F.col("id").alias(f"{end}_id"))
        named = named.repartition(tasks, end).hint("shuffle_hash")
        links = links.repartition(tasks, end).join(named, end).drop(end)
    return links.select(F.col("u_id").alias("u"), F.col("v_id").alias("v"))


def connected_components(links: DataFrame, nodes: DataFrame, keys: list[str] | None = None,
                         max_rounds: int = 100) -> DataFrame:
    """Component of every node: the smallest node id connected to it, and the component size.

    ``links`` has ``(*keys, u, v)`` undirected links (self-links are ignored); ``nodes`` has
    ``(*keys, node)`` and lists every node, including those without links. Returns
    ``(*keys, node, component, size)``. Both are read more than once, so pass stored tables.
    """
    keys = list(keys or [])
    link_tasks = small_tasks(links, rows=500_000)
    if not keys and dict(nodes.dtypes)["node"] in NUMBERS:
        names = nodes.select("node").distinct().withColumn("id", F.col("node"))
        leaf = smallest_connected(links, link_tasks, max_rounds).withColumnRenamed("node", "id")
    else:
        def name(node: str) -> Column:
            # Structs compare field by field with null equal to null, so a graph's key may be null.
            return F.struct(*keys, F.col(node).alias("node"))

        tasks = small_tasks(nodes)
        names = stored(nodes.select(name("node").alias("name")).repartition(tasks, "name").distinct()
                       .withColumn("id", F.monotonically_increasing_id()))
        linked = links.filter(F.col("u") != F.col("v")).select(name("u").alias("u"), name("v").alias("v"))
        leaf = smallest_connected(_by_number(linked, names, tasks), link_tasks, max_rounds)
        leaf = leaf.withColumnRenamed("node", "id").repartition(tasks, "id")
        names = names.select("name.*", "id").repartition(tasks, "id")
    found = names.join(leaf.hint("shuffle_hash"), "id", "left").select(
        *keys, "node", F.coalesce("centre", "id").alias("centre"))
    parts = found.groupBy("centre").agg(F.min("node").alias("component"), F.count(F.lit(1)).alias("size"))
    return found.join(parts.hint("shuffle_hash"), "centre").select(*keys, "node", "component", "size")


def actor_components(graph: DataFrame) -> DataFrame:
    """Components of the combined network: ``(node, component, size)``."""
    graph = stored(graph.select("source", "target"))
    return connected_components(graph.toDF("u", "v"),
                                graph.select(F.explode(F.array("source", "target")).alias("node")))


def all_components(graph: DataFrame) -> DataFrame:
    """Components of every layer's own graph and of the combined graph (layer null), in one run."""
    graph = stored(graph.select("layer", "source", "target"))
    links = graph.select(F.explode(F.array("layer", F.lit(None))).alias("layer"),
                         F.col("source").alias("u"), F.col("target").alias("v"))
    return connected_components(links, links.select("layer", F.explode(F.array("u", "v")).alias("node")),
                                keys=["layer"])


def components_per_layer(graph: DataFrame) -> DataFrame:
    """Per layer (and for the combined graph, layer null): nodes, components, largest component."""
    cc = all_components(graph)
    return cc.groupBy("layer").agg(F.count(F.lit(1)).alias("nodes"),
                                   F.count_distinct("component").alias("components"),
                                   F.max("size").alias("largest"))


def component_merge_by_combining(graph: DataFrame) -> DataFrame:
    """Per combined component: its size, the layers it spans and the layer fragments it joins."""
    cc = all_components(graph)
    combined = cc.filter(F.col("layer").isNull()).select("node", F.col("component").alias("cc"),
                                                         F.col("size").alias("nodes"))
    per_layer = cc.filter(F.col("layer").isNotNull()).select("layer", "node",
                                                             F.col("component").alias("lc"))
    j = per_layer.join(combined, "node")
    frag = j.groupBy("cc").agg(F.count_distinct("layer").alias("layers"),
                               F.count_distinct("layer", "lc").alias("layer_components"))
    sizes = combined.select("cc", "nodes").distinct()
    return sizes.join(frag, "cc", "left").select(
        F.col("cc").alias("component"), "nodes",
        F.coalesce(F.col("layers"), F.lit(0)).cast("bigint").alias("layers"),
        F.coalesce(F.col("layer_components"), F.lit(0)).cast("bigint").alias("layer_components"))
