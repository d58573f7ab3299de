"""Keeping the edge table current as result documents arrive.

For each request, the current document is its newest valid per-source letter document; its
bindings replace the request's earlier rows. The table is versioned: applying an increment
writes a new version folder and then appends a commit record naming it, so a stop at any point
leaves the last committed version intact, and re-applying an increment whose commit exists is a
no-op. The final table does not depend on how the input was split into increments.

``EdgeRefresher.apply`` fits ``foreachBatch`` of a Structured Streaming query (the batch id is
the increment id); ``refresh_in_increments`` catches up on a backlog in doc_id order.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quiltgraph.params import EDGE_COLUMNS
from quiltgraph.sources.documents import LETTER_QUERY, letter_batches, quarantine, with_validity

EDGE_TABLE_COLUMNS = ["request_key", "doc_id", "binding_no"] + EDGE_COLUMNS
EDGE_SCHEMA = "request_key string, doc_id bigint, binding_no int, " + ", ".join(
    f"{c} string" for c in EDGE_COLUMNS)
COMMIT_SCHEMA = "batch_id bigint, path string, last_doc_id bigint"
QUARANTINE_SCHEMA = ("doc_id bigint, request_key string, query_name string, fetched_at timestamp, "
                     "status int, reason string")
CURRENT_SCHEMA = "request_key string, doc_id bigint, fetched_at timestamp"


class EdgeRefresher:
    """A versioned current-edge table under ``root`` (a folder on shared storage).

    Each increment stores only its own rows; reading joins them with the small table of current
    documents, so nothing that was stored before is written again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.commits = os.path.join(root, "_commits")

    def log(self) -> list[Row]:
        """Commits in order. Only a missing log means that there are none: other errors are raised."""
        try:
            found = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return found.orderBy("batch_id").collect()

    def last_batch_id(self) -> int:
        return max((c["batch_id"] for c in self.log()), default=-1)

    def last_doc_id(self) -> int | None:
        """The greatest doc_id that a committed increment held."""
        return max((c["last_doc_id"] for c in self.log() if c["last_doc_id"] is not None),
                   default=None)

    def current_documents(self) -> DataFrame:
        commits = self.log()
        if not commits:
            return self.spark.createDataFrame([], CURRENT_SCHEMA)
        return self.spark.read.schema(CURRENT_SCHEMA).parquet(
            os.path.join(commits[-1]["path"], "current_docs"))

    def edges(self) -> DataFrame:
        """The current edge table: rows of every request's current document."""
        paths = [os.path.join(c["path"], "edges") for c in self.log()]
        rows = (self.spark.read.schema(EDGE_SCHEMA).parquet(*paths) if paths
                else self.spark.createDataFrame([], EDGE_SCHEMA))
        return rows.join(self.current_documents(), ["request_key", "doc_id"], "left_semi").select(
            *EDGE_TABLE_COLUMNS)

    def quarantined(self) -> DataFrame:
        """Invalid documents of all increments, with the reason they were set aside."""
        paths = [os.path.join(c["path"], "quarantine") for c in self.log()]
        return (self.spark.read.schema(QUARANTINE_SCHEMA).parquet(*paths) if paths
                else self.spark.createDataFrame([], QUARANTINE_SCHEMA))

    def apply(self, increment: DataFrame, batch_id: int) -> None:
        """Fold one increment of documents into the table (idempotent per ``batch_id``)."""
        if batch_id <= self.last_batch_id():
            return
        letters = increment.filter(F.col("query_name") == LETTER_QUERY)
        fresh = (with_validity(letters).filter(F.col("reason").isNull())
                 .select("request_key", "doc_id", "fetched_at"))
        candidates = self.current_documents().unionByName(fresh)
        best = (candidates.groupBy("request_key")
                .agg(F.max(F.struct("fetched_at", "doc_id")).alias("b"))
                .select("request_key", F.col("b.doc_id").alias("doc_id"),
                        F.col("b.fetched_at").alias("fetched_at")))
        added = (letter_batches(letters).join(best.select("request_key", "doc_id"), "doc_id")
                 .select(*EDGE_TABLE_COLUMNS))
        version = os.path.join(self.root, f"v{batch_id:08d}-{uuid.uuid4().hex[:8]}")
        for name, table in (("current_docs", best), ("edges", added),
                            ("quarantine", quarantine(increment))):
            table.write.mode("errorifexists").parquet(os.path.join(version, name))
        last = increment.agg(F.max("doc_id")).first()[0]
        record = self.spark.createDataFrame([(batch_id, version, last)], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(self.commits)


def increment_bounds(docs: DataFrame, n_increments: int) -> list[tuple[int, int]]:
    """Equal-width doc_id ranges ``[lo, hi)`` covering the table, in arrival order."""
    lo, hi = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    if lo is None:
        return []
    step = max(1, -(-(hi - lo + 1) // n_increments))
    return [(a, min(a + step, hi + 1)) for a in range(lo, hi + 1, step)]


def refresh_in_increments(spark: SparkSession, docs: DataFrame, root: str,
                          n_increments: int = 4) -> DataFrame:
    """Apply a backlog of documents in doc_id increments.

    Documents arrive with growing ids. After a stop, work goes on behind the greatest committed id,
    however the rest is then divided.
    """
    table = EdgeRefresher(spark, root)
    done, batch_id = table.last_doc_id(), table.last_batch_id()
    rest = docs if done is None else docs.filter(F.col("doc_id") > done)
    for i, (a, b) in enumerate(increment_bounds(rest, n_increments), batch_id + 1):
        table.apply(rest.filter((F.col("doc_id") >= a) & (F.col("doc_id") < b)), i)
    return table.edges()
