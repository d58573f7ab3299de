"""Letters compared by their sending day: near duplicates across sources, and replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quiltgraph.params import DAY


def dated_letters(edges: DataFrame, *columns: str) -> DataFrame:
    """Distinct ``(source, target, sent, *columns)`` of rows with a full date and both actors.

    ``edges`` has canonical dates and their ``date_type``.
    """
    return (edges.filter((F.col("date_type") == DAY) & F.col("source").isNotNull()
                         & F.col("target").isNotNull())
            .select("source", "target", F.to_date("date", "dd-MM-yyyy").alias("sent"), *columns)
            .distinct())


def near_date_duplicates(edges_clean: DataFrame, max_days: int = 7) -> DataFrame:
    """Pairs of letters between the same actors in different layers, 1 to ``max_days`` days apart.

    Returns ``(evt_a, evt_b, days)``, evt_a < evt_b, with the smallest distance of any of their rows.

    Days fall into buckets of ``max_days``, so that the later letter of a pair is in the earlier one's
    bucket or the next. An earlier letter is first told which other layers hold letters there, and
    only meets letters of those: a long correspondence in a single source causes no comparisons.
    """
    if max_days < 1:
        raise ValueError("max_days must be at least 1")
    key = ["source", "target", "bucket", "layer"]
    day = F.unix_date("sent")
    rows = dated_letters(edges_clean, "evt", F.col("datasource").alias("layer")).select(
        "source", "target", "layer", "evt", day.alias("day"),
        F.floor(day / max_days).alias("bucket"))
    layers = rows.groupBy("source", "target", "bucket").agg(F.collect_set("layer").alias("layers"))
    earlier = (rows.withColumn("bucket", F.explode(F.array("bucket", F.col("bucket") + 1)))
               .join(layers, ["source", "target", "bucket"])
               .withColumn("layer", F.explode(F.array_remove("layers", F.col("layer"))))
               .select(*key, F.col("evt").alias("evt_1"), F.col("day").alias("day_1")))
    days = F.col("day") - F.col("day_1")
    return (earlier.join(rows, key).filter(days.between(1, max_days) & (F.col("evt") != F.col("evt_1")))
            .groupBy(F.least("evt", "evt_1").alias("evt_a"), F.greatest("evt", "evt_1").alias("evt_b"))
            .agg(F.min(days).cast("long").alias("days")))


def reply_chains(edges_dated: DataFrame) -> DataFrame:
    """Each dated letter with the next day on which its recipient wrote back.

    Returns ``(source, target, sent, reply, days)``; letters of one day between the same actors are
    one letter, letters to oneself are left out, and a letter back on the same day is no reply.

    Both directions of a correspondence share one window, from its last day backwards. It holds at
    most two rows a day, however many letters the two actors wrote.
    """
    letters = dated_letters(edges_dated).filter("source != target")
    forth = F.col("source") < F.col("target")
    later = (Window.partitionBy(F.least("source", "target"), F.greatest("source", "target"))
             .orderBy(-F.unix_date("sent")).rangeBetween(Window.unboundedPreceding, -1))
    next_forth = F.min(F.when(forth, F.col("sent"))).over(later)
    next_back = F.min(F.when(~forth, F.col("sent"))).over(later)
    return (letters.withColumn("reply", F.when(forth, next_back).otherwise(next_forth))
            .withColumn("days", F.date_diff("reply", "sent").cast("long"))
            .select("source", "target", "sent", "reply", "days"))
