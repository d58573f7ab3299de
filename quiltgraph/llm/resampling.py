"""Draw the documents that look most like a target text collection.

Documents are described by hashed runs of one to three words. A run's gain says how much more
frequent its bucket is in the target than in the corpus; a document's weight is the sum of its gains.
Adding Gumbel noise to the weights and taking the highest sums draws without replacement, in
proportion to the importance that the weights stand for.

Separators collapse to single spaces, so that one scan with overlapping matches finds all runs that
start at each word as stretches of the text, ready for their checksums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice
from operator import methodcaller
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiltgraph.llm.common import numbered, stored

#: A word, and what the runs of two and three words that start with it add to it.
RUNS = regex.compile(rb"(?<![^ ])(?=([^ ]++)((?: [^ ]++)?)((?: [^ ]++)?))")
#: Bytes that belong to words once A-Z are in lower case: digits, a-z and all beyond ASCII.
WORD_BYTES = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
                   for b in range(256))
#: Words whose runs are held at once, so that very long texts need little memory.
BLOCK_WORDS = 50_000


def run_buckets(text: bytes, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words in a UTF-8 text, and the bucket of every run of one to three words."""
    text = b" ".join(text.lower().translate(WORD_BYTES).split())
    found = map(methodcaller("groups"), RUNS.finditer(text, overlapped=True))
    sums: tuple[list, list, list] = ([], [], [])
    while block := list(islice(found, BLOCK_WORDS)):
        crcs = None
        for part, out in zip(zip(*block), sums):
            crcs = list(map(crc32, part, crcs) if crcs else map(crc32, part))
            out.append(np.array(crcs, np.uint32))
    if not sums[0]:
        return 0, np.zeros(0, np.uint16)
    one, two, three = map(np.concatenate, sums)
    # No run of two words starts at the last word, none of three at the last two.
    runs = np.concatenate([one, two[:-1], three[:-2]])
    return len(one), (runs % buckets).astype(np.uint16)


def with_runs(docs: DataFrame, text_col: str, buckets: int) -> DataFrame:
    """Add ``_runs``: the words of each text and the buckets of its runs, two bytes each."""
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            words, runs = [], []
            for text in texts:
                n, found = run_buckets(text.as_buffer().to_pybytes() if text.is_valid else b"", buckets)
                words.append(n)
                runs.append(found.tobytes())
            yield pa.StructArray.from_arrays(
                [pa.array(words, pa.int64()), pa.array(runs, pa.binary())], ["words", "buckets"])

    udf = F.arrow_udf(scan, "words long, buckets binary")
    return docs.withColumn("_runs", udf(F.col(text_col)))


def bucket_counts(scanned: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket.

    Tasks send one row per bucket, so what arrives here has ``buckets`` rows at any scale.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for runs in batch.column(0):
                total += np.bincount(np.frombuffer(runs.as_py() or b"", np.uint16), minlength=buckets)
        yield pa.record_batch({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    rows = (scanned.select("_runs.buckets").mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(buckets, np.int64)
    for row in rows:
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log ratio of smoothed frequencies in target and corpus, rounded down."""
    n, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(corpus.astype(float), target.astype(float))], np.int64)


def gumbel_noise(seed: int, key: Column) -> Column:
    """Thousand times a Gumbel variate, rounded down: the same for a key and seed in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def rank_by_importance(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20,
                       seed: int = 42, buckets: int = 10_000, text_col: str = "text",
                       id_col: str = "doc_id") -> DataFrame:
    """Weight of every document, and the rank of those that are drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn (rounded down). Both
    tables need ``text_col``; whole texts count, a null text has no words. Ties go to the smaller
    id, null ids first; rows with the same id are drawn one by one. ``buckets`` is at most 65,536.
    Returns ``id_col``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` (1, 2, ...;
    null unless drawn), no other columns of ``docs``.
    """
    if not 0 < buckets <= 1 << 16:
        raise ValueError("buckets must be between 1 and 65536")
    scanned = stored(with_runs(docs.select(id_col, text_col), text_col, buckets).drop(text_col),
                     "word-runs")
    gains = bucket_gains(bucket_counts(scanned, buckets),
                         bucket_counts(with_runs(target.select(text_col), text_col, buckets), buckets))

    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([int(gains[np.frombuffer(runs.as_py(), np.uint16)].sum()) for runs in batch],
                           pa.int64())

    weighed = scanned.select(
        id_col, F.col("_runs.words").alias("n_words"),
        F.shiftright(F.octet_length("_runs.buckets"), 1).cast("long").alias("n_features"),
        F.arrow_udf(weigh, "long")(F.col("_runs.buckets")).alias("weight"))
    short = (F.col("n_words") < min_words).alias("_short")
    score = F.col("weight") + gumbel_noise(seed, F.col(id_col))
    scored = stored(weighed.select("*", short, score.alias("score"), (-score).alias("_last")), "weights")
    drawn = scored.filter(~F.col("_short")).count() * percent // 100
    placed = numbered(scored, "_short", ["_short", "_last", id_col], "_place", "weight-order")
    rank = F.when(~F.col("_short") & (F.col("_place") < drawn), F.col("_place") + 1)
    return placed.select(id_col, "n_words", "n_features", "weight", "score", rank.alias("rank"))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The drawn documents with all of their columns; see ``rank_by_importance``.

    Rows that share a drawn id are all kept; rows without an id never are.
    """
    drawn = rank_by_importance(docs, target, id_col=id_col, **options).filter("rank IS NOT NULL")
    return docs.join(drawn.select(id_col), id_col, "left_semi")
