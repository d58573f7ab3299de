"""Cleaning of the edge and node snapshots.

All steps are projections (plus one join with the small source-label lookup), so they fuse into
the scan stage under whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiltgraph.functions.dates import with_date_rules
from quiltgraph.functions.text import split_list
from quiltgraph.params import (DEFAULT_LINKS, DEFAULT_SENTINELS, EDGE_COLUMNS, EdgeRoles,
                               LinkFamilies, Sentinels)


class UnlabelledLayerError(RuntimeError):
    """An edge layer has no short label in the source-label lookup."""


def with_roles(edges: DataFrame, roles: EdgeRoles) -> DataFrame:
    """The role columns of any edge table under the names that the reports use.

    One column may play several parts; other columns of the table are left out.
    """
    dates = [] if roles.date is None else [F.col(roles.date).alias("date")]
    usual = EdgeRoles()
    return edges.select(F.col(roles.letter).alias(usual.letter),
                        F.col(roles.sender).alias(usual.sender),
                        F.col(roles.recipient).alias(usual.recipient),
                        F.col(roles.layer).alias(usual.layer), *dates)


def stated_pieces(column: str, sentinels: Sentinels = DEFAULT_SENTINELS) -> Column:
    """The distinct pieces of a ``;`` list, without empty ones and missing-value markers."""
    marker = {"language": sentinels.language, "sending_place": sentinels.place,
              "target_place": sentinels.place}.get(column, "")
    return F.array_distinct(F.filter(split_list(F.col(column)), lambda x: ~x.isin("", marker)))


def layer_lookup(source_labels: DataFrame) -> DataFrame:
    """Per raw source label: the layer it merges into and the short label of that layer.

    ``source_labels`` holds one row per English source label with its short label and, for a
    Word-file sub-collection, the label it merges into. The result has one row per raw label:
    ``(datasource, merged, short_label, labelled)``; ``labelled`` is false when the merged layer
    itself has no row in the lookup. It stays as small as the lookup.
    """
    s = source_labels.select("datasource", "short_label", "merge_into").alias("s")
    p = source_labels.select(F.col("datasource").alias("p_ds"),
                             F.col("short_label").alias("p_short")).alias("p")
    joined = s.join(p, F.col("s.merge_into") == F.col("p.p_ds"), "left")
    merged = F.coalesce(F.col("merge_into"), F.col("datasource"))
    return joined.select(
        F.col("datasource"),
        merged.alias("merged"),
        F.when(F.col("merge_into").isNull(), F.col("short_label"))
         .otherwise(F.col("p_short")).alias("short_label"),
        (F.col("merge_into").isNull() | F.col("p_ds").isNotNull()).alias("labelled"),
    )


def _with_lookup(edges: DataFrame, source_labels: DataFrame) -> DataFrame:
    lk = layer_lookup(source_labels).select(
        F.col("datasource").alias("_lk_ds"), F.col("merged").alias("_lk_merged"),
        F.col("short_label").alias("_lk_short"), F.col("labelled").alias("_lk_labelled"))
    return edges.join(lk, edges["datasource"] == lk["_lk_ds"], "left")


def merge_layers(edges: DataFrame, source_labels: DataFrame) -> DataFrame:
    """Fold Word-file sub-collections into their parent layer; other labels pass unchanged."""
    cols = edges.columns
    j = _with_lookup(edges, source_labels)
    return j.select(*[F.coalesce(F.col("_lk_merged"), F.col("datasource")).alias(c)
                      if c == "datasource" else F.col(c) for c in cols])


def null_sentinels(edges: DataFrame, sentinels: Sentinels = DEFAULT_SENTINELS) -> DataFrame:
    """Replace whole-value missing-value markers by null (exact, case-sensitive comparison)."""
    repl = {
        "language": F.nullif(F.col("language"), F.lit(sentinels.language)),
        "sending_place": F.nullif(F.col("sending_place"), F.lit(sentinels.place)),
        "target_place": F.nullif(F.col("target_place"), F.lit(sentinels.place)),
    }
    return edges.withColumns({k: v for k, v in repl.items() if k in edges.columns})


def _labelled_or_fail(layer: Column) -> Column:
    """True for a layer with a short label; any other fails the job."""
    return F.when(F.col("_lk_short").isNotNull() & F.col("_lk_labelled"), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("layer without a short label: "),
                               F.coalesce(layer, F.lit("<null>")))))


def label_layers(edges: DataFrame, source_labels: DataFrame) -> DataFrame:
    """Merge layers and attach each edge's short label; a layer without one fails the job.

    The check is a filter, since Spark would leave out a checked column that a report never reads.
    """
    cols = edges.columns
    j = _with_lookup(edges, source_labels)
    merged = F.coalesce(F.col("_lk_merged"), F.col("datasource"))
    out = [merged.alias(c) if c == "datasource" else F.col(c) for c in cols]
    return j.filter(_labelled_or_fail(merged)).select(*out, F.col("_lk_short").alias("short_sources"))


def classify_dates(edges: DataFrame) -> DataFrame:
    """Add ``date_type``, the precision class of each raw date."""
    return with_date_rules(edges).drop("_date_text")


def normalize_dates(edges: DataFrame) -> DataFrame:
    """Rewrite ``date`` into its canonical text."""
    cols = edges.columns
    out = with_date_rules(edges, type_col="_date_type")
    return out.select(*[F.col("_date_text").alias(c) if c == "date" else F.col(c) for c in cols])


def dated_edges(edges: DataFrame) -> DataFrame:
    """Edges with canonical dates and their precision class, nothing else changed."""
    return with_date_rules(edges.withColumnRenamed("date", "_raw_date"), raw="_raw_date",
                           text_col="date").drop("_raw_date")


def clean_edges(edges: DataFrame, source_labels: DataFrame,
                sentinels: Sentinels = DEFAULT_SENTINELS) -> DataFrame:
    """The cleaned edge snapshot: merged layers, nulled sentinels, short labels, dates.

    ``date_type`` and the rewritten ``date`` both come from the raw date through one rule
    struct, evaluated once per row.
    """
    labelled = label_layers(null_sentinels(edges, sentinels), source_labels)
    with_rules = with_date_rules(labelled)
    cols = [c for c in EDGE_COLUMNS if c in edges.columns]
    return with_rules.select(
        *[F.col("_date_text").alias("date") if c == "date" else F.col(c) for c in cols],
        "short_sources", "date_type")


def split_lists(nodes: DataFrame) -> DataFrame:
    """Split occupations, links and sources on ``;`` and add their element counts."""
    lists = ["occupations", "links", "sources"]
    out = nodes.withColumns({c: split_list(F.col(c)) for c in lists})
    return out.withColumns({f"len_{c}": F.array_size(F.col(c)) for c in
                            ["occupations", "links", "sources"]})


def total_degree(nodes: DataFrame) -> DataFrame:
    """Fill missing stored counts with 0 and add ``degree`` = in + out."""
    filled = nodes.fillna(0, subset=["out_degree", "in_degree", "num_correspondences"])
    return filled.withColumn("degree", F.col("in_degree") + F.col("out_degree"))


def link_families(nodes: DataFrame, families: LinkFamilies = DEFAULT_LINKS) -> DataFrame:
    """Per family, the links containing its pattern; null rather than an empty list.

    ``links`` must already be a list (see ``split_lists``).
    """
    def containing(pattern: str):
        return lambda x: x.contains(pattern)

    cols = {}
    for name, pattern in families.items():
        picked = F.filter(F.col("links"), containing(pattern))
        cols[name] = F.when(F.array_size(picked) > 0, picked)
    return nodes.withColumns(cols)


def clean_nodes(nodes: DataFrame, sentinels: Sentinels = DEFAULT_SENTINELS,
                families: LinkFamilies = DEFAULT_LINKS) -> DataFrame:
    """The cleaned node snapshot: gender sentinel nulled, lists split, degrees filled, links."""
    out = nodes.withColumn("gender", F.nullif(F.col("gender"), F.lit(sentinels.gender)))
    out = split_lists(out)
    out = total_degree(out)
    return link_families(out, families)
