"""Sender rankings: exact top senders, heavy hitters and estimates of distinct letters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_senders(edges: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` senders with the most rows (repeats counted), ranked, ties by sender."""
    counts = (edges.filter(F.col("source").isNotNull()).groupBy(F.col("source").alias("sender"))
              .agg(F.count(F.lit(1)).alias("letters")))
    top = counts.orderBy(F.desc("letters"), F.asc("sender")).limit(k)
    order = Window.orderBy(F.desc("letters"), F.asc("sender"))
    return top.select(F.row_number().over(order).alias("rank"), "sender", "letters")


def approx_top_senders(edges: DataFrame, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """About the ``k`` senders with the most rows and their estimated counts, in bounded memory.

    Spark's heavy-hitter sketch follows ``tracked`` senders in each task, whatever the table's size;
    its error is a small multiple of ``1 / tracked`` of all rows.
    """
    top = edges.filter(F.col("source").isNotNull()).agg(
        F.expr(f"approx_top_k(source, {k}, {tracked})").alias("top"))
    return top.select(F.inline("top").alias("sender", "letters"))


def approx_distinct_letters(edges_merged: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of distinct letters per merged layer (relative std. error ``rsd``)."""
    return (edges_merged.groupBy(F.col("datasource").alias("layer"))
            .agg(F.approx_count_distinct("evt", rsd).cast("double").alias("letters")))
