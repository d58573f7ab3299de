"""Reading and writing the snapshot tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quiltgraph.session import new_output_dir


class MissingColumnsError(ValueError):
    """A table lacks columns that a job needs."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str,
               required: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Read one Parquet table of a data folder and check that the required columns exist.

    Reading is lazy: Catalyst later prunes the columns a job does not use and pushes its
    filters into the Parquet scan.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{name} lacks required columns {missing}")
    return df


def small_tasks(df: DataFrame, rows: int = 250_000) -> int:
    """Tasks among which a stored table has to be dealt, so that each gets about ``rows`` rows.

    A task's memory then does not grow with the table.
    """
    return max(1, -(-df.count() // rows))


def in_small_tasks(df: DataFrame, *keys: str) -> DataFrame:
    """Deal a stored table out by ``keys`` among small tasks.

    Grouping by these keys and further ones then needs no other shuffle.
    """
    return df.repartition(small_tasks(df), *keys)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a result as Parquet into a folder that must not exist yet, and return the path.

    The write never replaces earlier output: callers pass a fresh folder.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_reload(spark: SparkSession, df: DataFrame, name: str,
                     partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` under a fresh run folder named after ``name`` and return the written table.

    Returning the re-read table makes the result exactly what was stored, and cuts the lineage
    so later reports over it do not recompute the job.
    """
    path = write_table(df, new_output_dir(spark, name), partition_by)
    return spark.read.parquet(path)
