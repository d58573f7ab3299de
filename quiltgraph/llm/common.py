"""Column expressions and the shared-folder tables that the corpus operators have in common."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quiltgraph.session import new_output_dir

#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
GAP = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null, empty or blank text."""
    return F.coalesce(F.array_remove(F.split(text, GAP), ""), F.array().cast("array<string>"))


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text; 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def releasing(work: Callable[[Iterator[pa.Array]], Iterator[pa.Array]]) -> Callable:
    """Let a task's function over batches give back the memory that Arrow keeps for later batches.

    A Python worker waits for its next task for a while, and would hold that memory beside other steps.
    """
    @wraps(work)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
    return run


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new folder beside the checkpoints and read it back.

    Later steps then start from shared storage: nothing before is computed twice, and a lost
    executor costs only the tasks that it was running.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, group: str, order: list[str], column: str, name: str) -> DataFrame:
    """Store ``df`` sorted by ``order`` and add each row's place (0, 1, ...) within its group.

    Groups must be stretches of the order. A stored file holds one piece of the order, so a row's
    place is its place in the file plus the rows of the group in earlier files; no task has to
    number a whole group.
    """
    placed = (stored(df.repartitionByRange(*order).sortWithinPartitions(*order), name)
              .select("*", F.col("_metadata.file_name").alias("_file"),
                      F.col("_metadata.row_index").alias("_row")))
    earlier = Window.partitionBy(group).orderBy("_least", "_file").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (placed.groupBy(group, "_file")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"),
                   F.min(F.struct(*order)).alias("_least"))
              .select(group, "_file", "_first",
                      F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    return (placed.join(starts, [group, "_file"])
            .withColumn(column, F.col("_before") + F.col("_row") - F.col("_first"))
            .drop("_file", "_row", "_first", "_before"))
