"""Records of one letter brought together: clusters, merged letters, and where sources disagree.

Letters are linked when they lie in one candidate group, and links chain. Each letter is linked
to the smallest letter of its group instead of to every other one, so a group of ``n`` letters
gives ``n - 1`` links. Cleaned letters are stored first, as several steps read them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiltgraph.operators.clean import stated_pieces
from quiltgraph.operators.components import connected_components
from quiltgraph.operators.duplicates import GROUP_KEY, precision_rows
from quiltgraph.operators.numbering import stored
from quiltgraph.params import DAY, YEAR

LIST_COLUMNS = {"sending_places": "sending_place", "target_places": "target_place",
                "languages": "language"}
VALUE_COLUMNS = {"evts": "evt", "layers": "datasource", "dates": "date", "senders": "source",
                 "recipients": "target", "fonds": "fonds", "years": "year"}
ENRICHED_FIELDS = ("year", "language", "sending_place", "target_place")


def letter_clusters(group_rows: DataFrame) -> DataFrame:
    """``(evt, cluster, n_letters)`` of the letters that share a group with another letter.

    ``group_rows`` has a group id ``_gid`` and a letter ``evt``; the cluster is its smallest letter.
    """
    members = stored(group_rows.select("_gid", "evt").distinct())
    smallest = members.groupBy(F.col("_gid").alias("_group")).agg(F.min("evt").alias("v"))
    links = stored(members.join(smallest, members["_gid"] == smallest["_group"])
                   .filter(F.col("evt") != F.col("v")).select(F.col("evt").alias("u"), "v"))
    ends = links.select(F.explode(F.array("u", "v")).alias("node"))
    return connected_components(links, ends).select(
        F.col("node").alias("evt"), F.col("component").alias("cluster"),
        F.col("size").alias("n_letters"))


def duplicate_clusters(edges_clean: DataFrame) -> DataFrame:
    """One row per letter linked to another at day or year precision, with its cluster.

    ``n_layers`` counts the layers of all rows of the cluster's letters, dated or not.
    """
    edges_clean = stored(edges_clean.select("evt", "datasource", "date_type", *GROUP_KEY))
    clusters = stored(letter_clusters(precision_rows(edges_clean)))
    held = edges_clean.select("evt", "datasource").distinct().join(clusters, "evt")
    layers = held.groupBy("cluster").agg(F.count_distinct("datasource").alias("n_layers"))
    return clusters.join(layers, "cluster").select("evt", "cluster", "n_letters", "n_layers")


def with_merged_letter(edges_clean: DataFrame) -> DataFrame:
    """Adds ``letter``: the smallest of the letters that a row's letter is the same as.

    Letters are the same when they share sender, recipient and day across layers; rows without a
    sender or recipient link nothing.
    """
    edges_clean = stored(edges_clean)
    known = edges_clean.filter(F.col("source").isNotNull() & F.col("target").isNotNull())
    clusters = letter_clusters(precision_rows(known, ("day",))).select("evt", "cluster")
    return edges_clean.join(clusters, "evt", "left").withColumn(
        "letter", F.coalesce("cluster", "evt")).drop("cluster")


def merged_letters(edges_clean: DataFrame) -> DataFrame:
    """One row per merged letter with the metadata of all its records, as ascending lists."""
    values = [F.array_sort(F.collect_set(column)).alias(name)
              for name, column in VALUE_COLUMNS.items()]
    lists = [F.array_sort(F.array_distinct(F.flatten(F.collect_set(stated_pieces(column)))))
             .alias(name) for name, column in LIST_COLUMNS.items()]
    return with_merged_letter(edges_clean).groupBy("letter").agg(*values, *lists)


def source_enrichment(edges_clean: DataFrame, fields=ENRICHED_FIELDS) -> DataFrame:
    """Per layer and field: merged letters that the layer fills itself, and that only others fill."""
    def stated(field: str) -> Column:
        if field in LIST_COLUMNS.values():
            return F.coalesce(F.array_size(stated_pieces(field)) > 0, F.lit(False))
        return F.col(field).isNotNull()

    rows = with_merged_letter(edges_clean)
    per_layer = rows.groupBy("letter", F.col("datasource").alias("layer")).agg(
        *[F.max(stated(f)).alias(f"own_{f}") for f in fields])
    per_letter = per_layer.groupBy("letter").agg(
        F.collect_list(F.struct("layer", *[f"own_{f}" for f in fields])).alias("items"),
        *[F.max(f"own_{f}").alias(f"any_{f}") for f in fields])
    flat = per_letter.select(*[f"any_{f}" for f in fields], F.inline("items"))
    wide = flat.groupBy("layer").agg(
        F.count(F.lit(1)).alias("letters"),
        *[F.count_if(F.col(f"own_{f}")).alias(f"own_{f}") for f in fields],
        *[F.count_if(F.col(f"any_{f}") & ~F.col(f"own_{f}")).alias(f"gained_{f}") for f in fields])
    per_field = F.array(*[F.struct(F.lit(f).alias("field"), F.col("letters"),
                                   F.col(f"own_{f}").alias("own"), F.col(f"gained_{f}").alias("gained"))
                          for f in fields])
    return wide.select("layer", F.inline(per_field)).withColumn(
        "gain_share", F.col("gained") / F.col("letters"))


def duplicate_conflicts(edges_clean: DataFrame, fields=ENRICHED_FIELDS) -> DataFrame:
    """Candidate groups of one day in which records of two layers share no piece of a field.

    A missing value never conflicts. Equal records of a layer count once before they are compared,
    and the comparison of a group ends at its first conflict.
    """
    stated = F.array(*[F.struct(F.lit(f).alias("field"), F.array_sort(stated_pieces(f)).alias("pieces"))
                       for f in fields])
    rows = (edges_clean.filter(F.col("date_type") == DAY)
            .select(*GROUP_KEY, F.col("datasource").alias("layer"), F.inline(stated))
            .filter(F.array_size("pieces") > 0))
    groups = rows.groupBy(*GROUP_KEY, "field").agg(
        F.collect_set(F.struct("layer", "pieces")).alias("items"))
    items = F.col("items")
    conflict = F.exists(items, lambda x: F.exists(items, lambda y: (x["layer"] < y["layer"])
                                                  & ~F.arrays_overlap(x["pieces"], y["pieces"])))
    return groups.filter(conflict).select(
        *GROUP_KEY, "field",
        F.array_sort(F.array_distinct(F.flatten(F.col("items.pieces")))).alias("pieces"),
        F.array_sort(F.array_distinct(F.col("items.layer"))).alias("layers"))


def source_date_agreement(edges_clean: DataFrame) -> DataFrame:
    """Per pair of layers and precision: groups that both date, and groups whose dates agree.

    A group is a sender, recipient and estimated year. A day such as ``04-03-1850`` also states its
    month and year; two layers agree when they state one value in common.
    """
    date, is_day = F.col("date"), F.col("date_type") == DAY
    values = F.array(
        F.struct(F.lit("day").alias("precision"), F.when(is_day, date).alias("value")),
        F.struct(F.lit("month").alias("precision"), F.when(is_day, F.right(date, F.lit(7))).alias("value")),
        F.struct(F.lit("year").alias("precision"), F.right(date, F.lit(4)).alias("value")))
    key = ["source", "target", "year", "precision"]
    stated = (edges_clean.filter(F.col("date_type").isin(DAY, YEAR) & F.col("source").isNotNull()
                                 & F.col("target").isNotNull() & F.col("year").isNotNull())
              .select("source", "target", "year", F.col("datasource").alias("layer"), F.inline(values))
              .filter(F.col("value").isNotNull()))
    per_layer = stated.groupBy(*key, "layer").agg(F.collect_set("value").alias("values"))
    groups = per_layer.groupBy(*key).agg(
        F.sort_array(F.collect_list(F.struct("layer", "values"))).alias("items"))
    items = F.col("items")
    pairs = F.flatten(F.transform(items, lambda x, i: F.transform(
        F.slice(items, i + 2, F.array_size(items)), lambda y: F.struct(
            x["layer"].alias("layer_a"), y["layer"].alias("layer_b"),
            F.arrays_overlap(x["values"], y["values"]).alias("agree")))))
    return (groups.select("precision", F.inline(pairs)).groupBy("layer_a", "layer_b", "precision")
            .agg(F.count(F.lit(1)).alias("comparable"), F.count_if("agree").alias("agreeing"))
            .withColumn("share", F.col("agreeing") / F.col("comparable")))
