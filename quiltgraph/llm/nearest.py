"""Approximate nearest neighbours by several shifted Hilbert curves.

Each curve orders all vectors by the Hilbert key of a random projection, shifted by a random
offset, so vectors that one curve parts meet on another. Spark sorts every curve by range. A query
is compared with the stretch of each curve around its own place, and the best of all curves are
ranked by their exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quiltgraph.llm.common import numbered
from quiltgraph.llm.hilbert import hilbert_keys

#: Cells are so fine that vectors which differ by a billionth of the data's range still get keys of
#: their own: a curve orders a tight group by place, too, not by id.
CURVES, DIMS, BITS = 16, 10, 32
#: Vectors that fit the curves' ranges, and rows that a task compares queries with at once.
SAMPLE, BLOCK = 2000, 1024


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of an array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if not len(vectors):
        return np.zeros((0, 0))
    return np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), -1)


def usable(vector: Column) -> Column:
    """True for a vector with a length, whose parts are all finite numbers."""
    whole = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(whole & F.exists(vector, lambda x: x != 0), F.lit(False))


def curve_keys(sample: np.ndarray, seed: int) -> Column:
    """Function of a vector column that gives its key on every curve."""
    rng, width = np.random.default_rng(seed), sample.shape[1]
    dims = min(DIMS, width)
    curves = []
    for _ in range(CURVES):
        axes = np.linalg.qr(rng.normal(size=(width, width)))[0][:, :dims]
        at = sample @ axes
        low, span = at.min(0), np.ptp(at, 0) + 1e-12
        curves.append((axes, low - rng.random(dims) * span / 2, 1.5 * span))

    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            points = matrix(vectors)
            columns = []
            for axes, low, span in curves if len(points) else []:
                cells = (np.clip((points @ axes - low) / span, 0, 1 - 1e-9) * 2**BITS).astype(int)
                columns.append([key.tobytes() for key in hilbert_keys(cells, BITS)])
            yield pa.array(list(zip(*columns)), pa.list_(pa.binary()))

    return F.arrow_udf(keys, "array<binary>")


def closest(queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
            k: int) -> Iterator[tuple[int, int, float]]:
    """The ``k`` rows nearest to each query, by distance and then id; never one of its own id.

    Every row as near as the last one that counts is measured exactly, however many these are.
    """
    squares = (rows ** 2).sum(1)
    most = min(len(rows), k + 1)
    for start in range(0, len(queries), 256):
        part = queries[start:start + 256]
        rough = squares - 2 * part @ rows.T
        slack = 1e-9 * (squares.max() + (part ** 2).sum(1))  # far above the error of rounding
        limits = np.partition(rough, most - 1, axis=1)[:, most - 1] + slack
        for query, own, near, limit in zip(part, ids[start:start + 256], rough, limits):
            pick = np.flatnonzero((near <= limit) & (row_ids != own))
            exact = np.sqrt(((rows[pick] - query) ** 2).sum(1))
            for i in np.lexsort((row_ids[pick], exact))[:k]:
                yield own, row_ids[pick[i]], exact[i]


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, window: float = 0.04,
            seed: int = 11, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, id_col, score)``: the ``k`` nearest rows found for each query.

    ``window`` is the share of all rows looked at on either side of a query on every curve, but
    never fewer than ``4 * k`` rows, so small tables are compared as a whole. Data without clusters
    needs a wide one; embeddings with clear clusters do with far less. ``score``
    is the Euclidean distance. Null, empty and zero vectors, those with a null or non-finite part,
    those of another length than most, and rows without an id take no part.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.filter(F.col("id").isNotNull() & usable(F.col("vector")))
    lengths = (rows.groupBy(F.size("vector").alias("length")).count()
               .orderBy(F.desc("count"), "length").take(1))
    length, total = lengths[0] if lengths else (1, 0)
    rows = rows.filter(F.size("vector") == length)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").collect()
    keys = curve_keys(np.array([r.vector for r in sample] or [[0.0]], dtype=float), seed)
    # Of equal vectors, only the k + 1 smallest ids can be among the nearest of any query.
    copies = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    found = (rows.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)
             .drop("copy").withColumn("asks", F.lit(False))
             .unionByName(rows.filter("asks")))
    curves = (found.withColumn("keys", keys("vector"))
              .select("id", "vector", "asks", F.posexplode("keys").alias("curve", "key")))
    order = numbered(curves, "curve", ["curve", "key", "id", "asks"], "place", "curves")
    reach = max(ceil(window * total), 4 * k)
    block = max(1, min(BLOCK, reach))
    placed = order.withColumn("block", F.floor(F.col("place") / block))
    around = F.sequence(F.col("block") - ceil(reach / block), F.col("block") + ceil(reach / block))
    asked = placed.filter("asks").select(
        F.col("curve").alias("of_curve"), F.explode(around).alias("of_block"),
        F.col("id").alias("query_id"), F.col("vector").alias("query"))

    def compare(rows_: pa.Table, queries: pa.Table) -> pa.Table:
        best = closest(matrix(queries["query"]), np.asarray(queries["query_id"]),
                       matrix(rows_["vector"]), np.asarray(rows_["id"]), k
                       ) if len(rows_) and len(queries) else ()
        ids, others, scores = zip(*best) if (best := list(best)) else ((), (), ())
        return pa.table({"query_id": pa.array(ids, pa.int64()), id_col: pa.array(others, pa.int64()),
                         "score": pa.array(scores, pa.float64())})

    pairs = (placed.filter("not asks").select("curve", "block", "id", "vector")
             .groupBy("curve", "block")
             .cogroup(asked.groupBy("of_curve", "of_block"))
             .applyInArrow(compare, f"query_id long, `{id_col}` long, score double"))
    best = Window.partitionBy("query_id").orderBy("score", id_col)
    return (pairs.groupBy("query_id", id_col).agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", id_col, "score"))
