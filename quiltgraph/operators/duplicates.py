"""Letters catalogued more than once: candidate groups, pair counts, agreement with reviews.

A candidate group is a ``(date, source, target)`` key at one date precision, nulls grouping
together. Groups are found with counts first; only kept groups collect their row lists. Record
pairs are never enumerated: per group, rows are counted per layer, and pairs follow from those
counts (``n_a * n_b`` across layers, ``n * (n - 1) / 2`` within one), so the cost grows with the
number of layers, not with the square of a group's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiltgraph.params import DAY, YEAR

GROUP_KEY = ["date", "source", "target"]
PRECISION_CLASS = {"day": DAY, "year": YEAR}


def _group_id() -> Column:
    """A hashable identity of a (date, source, target) key in which null equals null."""
    return F.struct(*[F.col(c) for c in GROUP_KEY])


def candidate_rows(edges_clean: DataFrame, date_class: str = DAY, same_sources: bool = False,
                   extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows of the kept groups, each with its group key (``_gid``) and the group's stats.

    A group is kept with at least two rows and, unless ``same_sources``, two distinct layers.
    """
    rows = edges_clean.filter(F.col("date_type") == date_class).select(
        *GROUP_KEY, "evt", "datasource", *extra, _group_id().alias("_gid"))
    stats = (rows.groupBy(F.col("_gid").alias("_kept"))
             .agg(F.count(F.lit(1)).alias("n_edges"),
                  F.count_distinct("datasource").alias("n_layers")))
    keep = stats.filter(F.col("n_edges") >= 2)
    if not same_sources:
        keep = keep.filter(F.col("n_layers") >= 2)
    # Struct keys compare field by field with null equal to null, so null endpoints group.
    return rows.join(keep, rows["_gid"] == keep["_kept"], "inner").select(
        *GROUP_KEY, "evt", "datasource", *extra, "_gid", "n_edges", "n_layers")


def find_duplicates(edges_clean: DataFrame, date_class: str = DAY, same_sources: bool = False,
                    with_places: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per kept group with its layer list (repeats kept, sorted) and row counts.

    With ``with_places`` the sending and target places are listed too, and the columns ``extra``
    under their own names. All lists have one row order: by layer, then by these columns in turn,
    nulls first.
    """
    lists = {"sending_place": "sending_places", "target_place": "target_places"} if with_places else {}
    lists |= {c: c for c in extra if c not in lists}
    rows = candidate_rows(edges_clean, date_class, same_sources,
                          tuple(c for c in lists if c != "evt"))
    if lists:
        items = F.sort_array(F.collect_list(F.struct("datasource", *lists)))
        g = rows.groupBy(*GROUP_KEY, "n_edges", "n_layers").agg(items.alias("_items"))
        return g.select(*GROUP_KEY, F.col("_items.datasource").alias("layers"), "n_edges",
                        "n_layers", *[F.col(f"_items.{c}").alias(name) for c, name in lists.items()])
    g = rows.groupBy(*GROUP_KEY, "n_edges", "n_layers").agg(
        F.sort_array(F.collect_list("datasource")).alias("layers"))
    return g.select(*GROUP_KEY, "layers", "n_edges", "n_layers")


def _with_precision(edges_clean: DataFrame, precisions) -> DataFrame:
    """Rows dated at one of the precisions, tagged with it."""
    tag = F.when(F.col("date_type") == DAY, F.lit("day")).when(F.col("date_type") == YEAR,
                                                               F.lit("year"))
    return (edges_clean.select("*", tag.alias("precision"))
            .filter(F.col("precision").isin(*precisions)))


def _each_precision(df: DataFrame, precisions) -> DataFrame:
    return df.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(p) for p in precisions])).alias("precision"))


def precision_rows(edges_clean: DataFrame, precisions=("day", "year")) -> DataFrame:
    """Rows of the kept groups of every precision in one pass, tagged with their precision."""
    rows = (_with_precision(edges_clean, precisions)
            .select("precision", *GROUP_KEY, "evt", "datasource",
                    F.struct("precision", *GROUP_KEY).alias("_gid")))
    stats = (rows.groupBy(F.col("_gid").alias("_kept"))
             .agg(F.count(F.lit(1)).alias("n_edges"),
                  F.count_distinct("datasource").alias("n_layers"))
             .filter((F.col("n_edges") >= 2) & (F.col("n_layers") >= 2)))
    return rows.join(stats, rows["_gid"] == stats["_kept"], "inner").drop("_kept")


def group_layers(edges_clean: DataFrame, precisions=("day", "year")) -> DataFrame:
    """Per kept group its rows (``n_edges``) and, in ``items``, its layers with their rows."""
    key = ["precision", *GROUP_KEY]
    counts = (_with_precision(edges_clean, precisions)
              .groupBy(*key, F.col("datasource").alias("layer")).agg(F.count(F.lit(1)).alias("n")))
    return (counts.groupBy(*key)
            .agg(F.sort_array(F.collect_list(F.struct("layer", "n"))).alias("items"),
                 F.sum("n").alias("n_edges"))
            .filter(F.array_size("items") >= 2))


def _pairs_among(n: Column) -> Column:
    """Pairs among ``n`` rows, in whole numbers."""
    return F.shiftright(n * (n - 1), 1)


def duplicate_pairs(edges_clean: DataFrame, precisions=("day", "year")) -> DataFrame:
    """Record pairs within candidate groups, per (precision, layer_a <= layer_b)."""
    items = F.col("items")

    def pair(a: Column, b: Column, pairs: Column) -> Column:
        return F.struct(a["layer"].alias("layer_a"), b["layer"].alias("layer_b"),
                        pairs.alias("pairs"))

    within = F.transform(items, lambda x: pair(x, x, _pairs_among(x["n"])))
    across = F.flatten(F.transform(items, lambda x, i: F.transform(
        F.slice(items, i + 2, F.array_size(items)), lambda y: pair(x, y, x["n"] * y["n"]))))
    pairs = group_layers(edges_clean, precisions).select("precision",
                                                         F.inline(F.concat(within, across)))
    return (pairs.groupBy("precision", "layer_a", "layer_b")
            .agg(F.sum("pairs").alias("n_pairs")).filter(F.col("n_pairs") > 0))


def duplicate_total(edges_clean: DataFrame, precisions=("day", "year")) -> DataFrame:
    """Exactly one row per precision: total candidate pairs, 0 when there is no group."""
    per = group_layers(edges_clean, precisions).groupBy("precision").agg(
        F.sum(_pairs_among(F.col("n_edges"))).alias("pairs"))
    return _each_precision(edges_clean, precisions).join(per, "precision", "left").select(
        "precision", F.coalesce(F.col("pairs"), F.lit(0).cast("bigint")).alias("pairs"))


def latest_verdicts(reviews: DataFrame, drop_unsure: bool = True) -> DataFrame:
    """Per unordered pair of distinct letters, the latest verdict (ties by larger review id)."""
    a, b = F.least("evt_a", "evt_b"), F.greatest("evt_a", "evt_b")
    r = reviews.filter(F.col("evt_a") != F.col("evt_b")).select(
        a.alias("evt_a"), b.alias("evt_b"), "verdict", "reviewed_at", "review_id")
    latest = (r.groupBy("evt_a", "evt_b")
              .agg(F.max_by("verdict", F.struct("reviewed_at", "review_id")).alias("verdict")))
    if drop_unsure:
        latest = latest.filter(F.col("verdict") != "unsure")
    return latest


def duplicate_rule_precision(edges_clean: DataFrame, reviews: DataFrame,
                             precisions=("day", "year")) -> DataFrame:
    """Agreement of the candidate groups with the latest reviewer verdicts, per precision.

    A reviewed pair is predicted when both letters have a row in one kept group. This is
    found by joining each pair's two letters to their groups, never by listing group pairs.
    """
    verdicts = latest_verdicts(reviews)
    m = precision_rows(edges_clean, precisions).select("precision", "_gid", "evt").distinct()
    ma = m.select("precision", F.col("_gid").alias("gid_a"), F.col("evt").alias("evt_a"))
    mb = m.select(F.col("precision").alias("precision_b"), F.col("_gid").alias("gid_b"),
                  F.col("evt").alias("evt_b"))
    hit = (verdicts.select("evt_a", "evt_b").join(ma, "evt_a").join(mb, "evt_b")
           .filter(F.col("gid_a") == F.col("gid_b"))
           .select("precision", "evt_a", "evt_b").distinct().withColumn("predicted", F.lit(True)))
    every = F.explode(F.array(*[F.lit(p) for p in precisions])).alias("precision")
    grid = verdicts.select("*", every)
    j = grid.join(hit, ["precision", "evt_a", "evt_b"], "left")
    same = F.col("verdict") == "same"
    pred = F.coalesce(F.col("predicted"), F.lit(False))
    stats = j.groupBy("precision").agg(
        F.count(F.lit(1)).alias("reviewed"), F.count_if(same).alias("actual"),
        F.count_if(pred).alias("predicted"), F.count_if(pred & same).alias("true_pos"))
    counts = ["reviewed", "actual", "predicted", "true_pos"]
    found = _each_precision(edges_clean, precisions).join(stats, "precision", "left").fillna(0, counts)
    return found.select(
        "precision", *counts,
        F.try_divide(F.col("true_pos"), F.col("predicted")).cast("double").alias("precision_share"),
        F.try_divide(F.col("true_pos"), F.col("actual")).cast("double").alias("recall"))
