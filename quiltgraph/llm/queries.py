"""Corpus jobs over the tables of one data folder; each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiltgraph.llm.byte_pairs import encode_texts
from quiltgraph.llm.fill_middle import fill_in_middle
from quiltgraph.llm.mixing import mix_sources
from quiltgraph.llm.near_duplicates import group_texts
from quiltgraph.llm.nearest import nearest
from quiltgraph.llm.passages import remove_repeated
from quiltgraph.llm.quality_rules import judge_quality
from quiltgraph.llm.resampling import rank_by_importance
from quiltgraph.llm.sharding import shard_by_bytes, with_sort_key
from quiltgraph.llm.surrogates import with_surrogates
from quiltgraph.llm.token_files import read_token_files, write_token_files
from quiltgraph.llm.toxicity import score_toxicity as with_toxicity
from quiltgraph.llm.url_rules import judge_urls
from quiltgraph.sources.tables import read_table

#: Host, path and verdict of the rules for crawled pages.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in one of 8 shards of near equal bytes."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    keyed = with_sort_key(docs.select("doc_id", "text")).drop("text")
    return shard_by_bytes(keyed, n_shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document gives to a mix of one and a half times the corpus."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "source"])
    return mix_sources(docs.select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", "taken", "shards")


def rate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return judge_quality(read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"]),
                         read_table(spark, data_dir, "labels", ["doc_id", "quality"]))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the rules for crawled pages allow or block each URL."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url"])
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(pages.select("page_id", "url"), rules).drop("url")


def vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Content of a tokenizer's file; ``folder`` defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the text that they decode to."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"]).select("doc_id", "text")
    return encode_texts(docs, vocabulary(), decoded_col="decoded").select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def surrogate_key(spark: SparkSession) -> str:
    """The secret behind surrogates: the setting spark.quiltgraph.surrogate.key."""
    return spark.conf.get("spark.quiltgraph.surrogate.key", "surrogates")


def replace_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates in place of personal data and secrets."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"]).select("doc_id", "text")
    return with_surrogates(docs, surrogate_key(spark))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of all ids is held out from training."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"]).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1,
                          F.lit(False))
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"]).filter(~held_out)
    return with_toxicity(docs, labels).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to; the smallest id of one is kept."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return group_texts(docs).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors to every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    return nearest(vectors, F.col("vec_id") % 100 == 0)


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return remove_repeated(docs).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def draw_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document looks like the benchmark texts, and the twentieth that is drawn."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    target = read_table(spark, data_dir, "benchmark", ["text"])
    return rank_by_importance(docs, target).select("doc_id", "n_features", "weight", "score", "rank")


def fill_middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle example and of the text restored from it."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"]).select("doc_id", "text")
    return fill_in_middle(docs).select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256",
        "restored_sha256")


def token_id_files(spark: SparkSession, data_dir: str, end_id: int = 2) -> DataFrame:
    """Write all documents as files of token ids, and check what the files give back."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    files = write_token_files(docs, vocabulary(), end_id)
    return read_token_files(files, dict(docs.dtypes)["doc_id"]).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
