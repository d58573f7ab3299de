"""Pre-flight checks of the snapshots, as small check tables that a pipeline can act on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiltgraph.operators.clean import layer_lookup

EDGE_REQUIRED = ("evt", "datasource", "source", "target", "date")
NODE_REQUIRED = ("person", "sources")


class SnapshotCheckError(RuntimeError):
    """A snapshot failed a check that stops the analysis."""


def _col_or_null(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def _check_rows(stats: DataFrame, checks: list[tuple[str, str, bool]]) -> DataFrame:
    rows = F.array(*[
        F.struct(F.lit(name).alias("check"), F.col(col).cast("bigint").alias("failing"),
                 (F.lit(True) if always_pass else (F.col(col) == 0)).alias("passed"))
        for name, col, always_pass in checks])
    return stats.select(F.inline(rows))


def validate_edges(edges: DataFrame, source_labels: DataFrame) -> DataFrame:
    """Five checks: missing required columns, null ids, null layers, unlabelled layers, null ends.

    Null endpoints are counted but always pass, since such rows are allowed.
    """
    missing = sum(1 for c in EDGE_REQUIRED if c not in edges.columns)
    lk = layer_lookup(source_labels).select(F.col("datasource").alias("_lk_ds"),
                                            F.col("labelled").alias("_lk_ok"))
    ds = _col_or_null(edges, "datasource")
    base = edges.select(_col_or_null(edges, "evt").alias("_evt"), ds.alias("_ds"),
                        _col_or_null(edges, "source").alias("_src"),
                        _col_or_null(edges, "target").alias("_tgt"))
    j = base.join(lk, base["_ds"] == lk["_lk_ds"], "left")
    stats = j.agg(
        F.lit(missing).alias("missing_columns"),
        F.count_if(F.col("_evt").isNull()).alias("null_evt"),
        F.count_if(F.col("_ds").isNull()).alias("null_datasource"),
        F.count_if(~F.coalesce(F.col("_lk_ok"), F.lit(False))).alias("unlabelled_layer"),
        F.count_if(F.col("_src").isNull() | F.col("_tgt").isNull()).alias("null_endpoint"))
    return _check_rows(stats, [("missing_columns", "missing_columns", False),
                               ("null_evt", "null_evt", False),
                               ("null_datasource", "null_datasource", False),
                               ("unlabelled_layer", "unlabelled_layer", False),
                               ("null_endpoint", "null_endpoint", True)])


def validate_nodes(nodes: DataFrame) -> DataFrame:
    """Four checks: missing required columns, null ids, null source lists, negative counts."""
    missing = sum(1 for c in NODE_REQUIRED if c not in nodes.columns)
    neg = F.lit(False)
    for c in ("out_degree", "in_degree", "num_correspondences"):
        if c in nodes.columns:
            neg = neg | F.coalesce(F.col(c) < 0, F.lit(False))
    stats = nodes.agg(
        F.lit(missing).alias("missing_columns"),
        F.count_if(_col_or_null(nodes, "person").isNull()).alias("null_person"),
        F.count_if(_col_or_null(nodes, "sources").isNull()).alias("null_sources"),
        F.count_if(neg).alias("negative_count"))
    return _check_rows(stats, [("missing_columns", "missing_columns", False),
                               ("null_person", "null_person", False),
                               ("null_sources", "null_sources", False),
                               ("negative_count", "negative_count", False)])


def require_passed(checks: DataFrame, what: str) -> None:
    """Raise when any check failed. The check table has a handful of rows."""
    failed = [r["check"] for r in checks.filter(~F.col("passed")).select("check").collect()]
    if failed:
        raise SnapshotCheckError(f"{what} failed checks: {', '.join(failed)}")
