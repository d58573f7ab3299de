"""Structured Streaming jobs over a folder into which result-document files arrive.

* ``stream_decode``: decodes documents as they arrive into a Parquet sink, with invalid
  documents streamed to a quarantine sink. File sinks with checkpoints give exactly-once output
  across stops and restarts; decoding is stateless, so lateness never drops a document.
* ``stream_fetch_monitor``: documents, failures and bindings per query and UTC hour. A three-day
  watermark on ``fetched_at`` bounds the window state while still counting documents delivered
  up to three days late in their own window.
* ``stream_layer_letter_counts``: distinct letters ever reported per merged source label, as
  streaming de-duplication on (label, letter) followed by a running count.

Aggregating streams emit updates; each update batch is appended to an update log together with
its batch id, and the final value of a key is its latest update (``latest_updates``). A batch
replayed after a failure appends the same rows again, which the final read de-duplicates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quiltgraph.params import WORD_FILES_SUFFIX
from quiltgraph.sources.documents import (LETTER_QUERY, decode, letter_batches, quarantine,
                                          with_validity)

DOC_SCHEMA = ("doc_id bigint, request_key string, query_name string, source_iri string, "
              "fetched_at timestamp, status int, body string")


def read_document_stream(spark: SparkSession, source_dir: str, batch_bytes: int = 1 << 30) -> DataFrame:
    """Documents arriving as Parquet files in ``source_dir``, oldest files first.

    A batch takes all files that have arrived, up to ``batch_bytes`` bytes: its files are parsed side by
    side, and the state is stored once for all of them.
    """
    return (spark.readStream.schema(DOC_SCHEMA).option("maxBytesPerTrigger", batch_bytes)
            .parquet(source_dir))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()


def stream_decode(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_root: str,
                  available_now: bool = True) -> tuple[str, str]:
    """Decode arriving documents into ``out_dir/decoded``, quarantine into ``out_dir/quarantine``."""
    docs = read_document_stream(spark, source_dir)
    decoded_path, quarantine_path = os.path.join(out_dir, "decoded"), os.path.join(out_dir, "quarantine")
    targets = [(decode(docs), decoded_path, "decode"), (quarantine(docs), quarantine_path, "quarantine")]
    for df, path, name in targets:
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", os.path.join(checkpoint_root, name)))
        writer = writer.trigger(availableNow=True) if available_now else writer
        q = writer.start(path)
        if available_now:
            _run(q)
    return decoded_path, quarantine_path


def _update_log_writer(log_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch_id", F.lit(batch_id).cast("bigint")) \
            .write.mode("append").parquet(log_dir)
    return write


def latest_updates(spark: SparkSession, log_dir: str, keys: list[str]) -> DataFrame:
    """The final value of each key in an update log: its row from the latest batch."""
    log = spark.read.parquet(log_dir)
    last = Window.partitionBy(*keys)
    return (log.withColumn("_last", F.max("_batch_id").over(last))
            .filter(F.col("_batch_id") == F.col("_last")).drop("_batch_id", "_last")
            .dropDuplicates())


def fetch_monitor(docs: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Per query and UTC hour: documents, failed documents and bindings of valid documents."""
    return (with_validity(docs.withWatermark("fetched_at", lateness))
            .groupBy("query_name", F.window("fetched_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("docs"),
                 F.count("reason").alias("failed"),
                 F.sum(F.coalesce(F.array_size("bindings"), F.lit(0))).cast("bigint")
                 .alias("bindings"))
            .select("query_name", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "docs", "failed", "bindings"))


def stream_fetch_monitor(spark: SparkSession, source_dir: str, log_dir: str, checkpoint: str,
                         lateness: str = "3 days") -> DataFrame:
    """Run the hourly fetch monitor over all arrived documents and return its final table."""
    q = (fetch_monitor(read_document_stream(spark, source_dir), lateness).writeStream
         .outputMode("update").foreachBatch(_update_log_writer(log_dir))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)
    return latest_updates(spark, log_dir, ["query_name", "window_start"])


def layer_letter_counts(docs: DataFrame) -> DataFrame:
    """Running count of distinct letters per merged source label over letter documents."""
    rows = letter_batches(docs.filter(F.col("query_name") == LETTER_QUERY))
    labelled = rows.filter(F.col("datasource").isNotNull()).select(
        F.replace(F.col("datasource"), F.lit(WORD_FILES_SUFFIX), F.lit("")).alias("datasource"),
        "evt")
    return (labelled.dropDuplicates(["datasource", "evt"]).groupBy("datasource")
            .agg(F.count("evt").alias("letters")))


def stream_layer_letter_counts(spark: SparkSession, source_dir: str, log_dir: str,
                               checkpoint: str) -> DataFrame:
    """Run the distinct-letter counter over all arrived documents and return its final table."""
    q = (layer_letter_counts(read_document_stream(spark, source_dir)).writeStream
         .outputMode("update").foreachBatch(_update_log_writer(log_dir))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)
    return latest_updates(spark, log_dir, ["datasource"])
