"""Prepare the documents of a data folder for training a language model.

Each stage takes the documents that the one before kept, and returns documents again; the last
one adds their tokens. Further columns of the documents pass through all stages unchanged, whatever
their names; only the last stage replaces columns called ``tokens``, ``n_tokens`` or ``decodes``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiltgraph.llm.byte_pairs import encode_texts
from quiltgraph.llm.common import stored
from quiltgraph.llm.mixing import mix_sources, mixed_rows
from quiltgraph.llm.near_duplicates import group_texts
from quiltgraph.llm.quality_rules import judge_quality
from quiltgraph.llm.queries import surrogate_key, vocabulary
from quiltgraph.llm.surrogates import with_surrogates
from quiltgraph.sources.tables import read_table


#: Columns of documents that the stages read or write.
USED = ("doc_id", "text", "lang", "source", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeping_columns(stage: Stage) -> Stage:
    """Let further columns of the documents pass the stage under names that nothing else uses."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        apart = {c: f"_further_{i}" for i, c in enumerate(docs.columns) if c not in USED}
        out = stage(spark, docs.withColumnsRenamed(apart), data_dir)
        replaced = [new for old, new in apart.items() if old in out.columns]
        return out.drop(*replaced).withColumnsRenamed({new: old for old, new in apart.items()
                                                       if new not in replaced})
    return run_stage


@keeping_columns
def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality"])
    judged = judge_quality(docs, labels, keep=docs.columns)
    return judged.filter("kept").select(*docs.columns)


@keeping_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    others = group_texts(docs).filter("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(
        ["doc_id", "text"])


@keeping_columns
def replace_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with surrogates in place of personal data."""
    new = with_surrogates(docs, surrogate_key(spark))
    return new.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@keeping_columns
def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix of sources: a row for every copy of a document that it takes."""
    return mixed_rows(mix_sources(docs), docs.columns)


@keeping_columns
def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their tokens, and whether these decode to the same text."""
    return (encode_texts(docs, vocabulary(), decoded_col="decoded")
            .withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("long"))
            .withColumn("decodes", F.col("decoded") == F.coalesce("text", F.lit("")))
            .drop("decoded"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("private data", replace_private_data),
    ("source mix", mix_to_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over ``documents``; each result is stored before the next stage."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
