"""What a set of sources covers: the best order to combine them, and the letters that none holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiltgraph.operators.graph import edge_arms
from quiltgraph.params import DAY
from quiltgraph.session import checkpoint_dir

COVER_COLUMNS = "step long, layer string, new_actors long, covered long, share double"


def source_cover(graph: DataFrame) -> DataFrame:
    """Layers in the order in which each adds the most actors not yet covered; ties by name.

    Returns ``(step, layer, new_actors, covered, share)``. Counts are exact: actors with the same
    set of layers are counted together once, and every step works on these few sets. Only one row
    per layer reaches the driver.
    """
    spark = graph.sparkSession
    checkpoint_dir(spark)
    sets = (edge_arms(graph).groupBy("node").agg(F.sort_array(F.collect_set("layer")).alias("layers"))
            .groupBy("layers").agg(F.count(F.lit(1)).alias("actors")).checkpoint())
    left = {r["layer"] for r in sets.select(F.explode("layers").alias("layer")).distinct().collect()}
    total = sets.agg(F.coalesce(F.sum("actors"), F.lit(0))).first()[0]
    rows, covered, taken = [], 0, []
    while left:
        new = (sets.filter(~F.arrays_overlap("layers", F.array(*map(F.lit, taken)).cast("array<string>")))
               .select(F.explode("layers").alias("layer"), "actors")
               .groupBy("layer").agg(F.sum("actors").alias("actors"))
               .orderBy(F.desc("actors"), "layer").first()) if covered < total else None
        layer, added = (new["layer"], new["actors"]) if new else (min(left), 0)
        covered += added
        taken.append(layer)
        left.remove(layer)
        rows.append((len(taken), layer, added, covered, covered / total))
    return spark.createDataFrame(rows, COVER_COLUMNS)


def unseen_letters(edges_clean: DataFrame) -> DataFrame:
    """Per sender, an estimate of the letters that no source holds.

    A letter is a day, a sender and a recipient, held by the sources of its rows. Where few letters
    are in two sources and many in one only, many more must be in none: the bias-corrected estimate
    of Chao is a lower bound. Returns ``(sender, letters, once, twice, unseen, seen_share)`` and a row
    with sender null for all senders together; no rows for a table without such letters.
    """
    held = (edges_clean.filter((F.col("date_type") == DAY) & F.col("source").isNotNull()
                               & F.col("target").isNotNull())
            .groupBy("date", "source", "target")
            .agg(F.count_distinct("short_sources").alias("holders")))
    counts = held.rollup(F.col("source").alias("sender")).agg(
        F.count(F.lit(1)).alias("letters"), F.count_if(F.col("holders") == 1).alias("once"),
        F.count_if(F.col("holders") == 2).alias("twice"))
    once = F.col("once").cast("double")
    unseen = once * (once - 1) / (2 * (F.col("twice") + 1))
    return counts.withColumn("unseen", unseen).filter("letters > 0").withColumn(
        "seen_share", F.col("letters") / (F.col("letters") + F.col("unseen")))
