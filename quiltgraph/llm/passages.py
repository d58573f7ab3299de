"""Remove passages that occur in an earlier document, by prefix-free parsing.

A rolling hash cuts every text into overlapping phrases: a phrase holds the neighbouring
``LENGTH``-byte strings that share their smallest ``TRIGGER``-byte hash. Equal strings share that
trigger wherever they stand, and inside a repeated passage whole phrases repeat. So the corpus is a
dictionary of different phrases and a parse, which tells the phrases of each document.

Spark first sorts the parse by trigger and phrase. That settles most of the corpus: a phrase is
new, or an earlier document has all of it. Only where one trigger stands in different phrases, at the
edges of a repeated passage, do parts of phrases matter. Those entries of the dictionary meet by
trigger, and a suffix array puts everything that starts in them in byte order, so equal strings stand
side by side. No phrase ends within ``LENGTH`` bytes of a string's start, so the order of the
dictionary's suffixes is that of the corpus to this depth, and what follows in the parse never counts.

The parse travels as hashes and document ids, a few for every hundred bytes of text, and the
ambiguous phrases as text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quiltgraph.llm.common import stored
from quiltgraph.llm.hashing import BASE, BYTE, ODD, mix

#: Shortest repeated string that is removed, and bytes in a trigger.
LENGTH, TRIGGER = 50, 20
#: Triggers in a string; also the most strings in a phrase, so its two outer strings cover it.
CHOICE = LENGTH - TRIGGER + 1
#: Phrases of one trigger that are compared in one task; if there are more, their strings are dealt out.
CROWD = 1000


def doubling(data: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rolling hashes of all strings of 1, 2, 4, ... bytes, up to ``LENGTH``, each with its factor."""
    levels, n = [(BYTE[data], np.array([BASE]))], 1
    while 2 * n <= LENGTH:
        last, power = levels[-1]
        levels.append((last[:-n] * power + last[n:], power * power))
        n *= 2
    return levels


def hashes(levels: list[tuple[np.ndarray, np.ndarray]], length: int,
           places: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the strings of ``length`` bytes at ``places``, or at all."""
    total, at, count = None, 0, len(levels[0][0]) - length + 1
    for i in range(len(levels) - 1, -1, -1):
        if length >> i & 1:
            level, power = levels[i]
            part = level[at:at + count] if places is None else level[places + at]
            total = part if total is None else total * power + part
            at += 1 << i
    return mix(total)


class Phrases:
    """The phrases of one text: ``[starts[i], ends[i])`` are the places of its strings."""

    def __init__(self, data: np.ndarray):
        self.levels = doubling(data)
        least, n = hashes(self.levels, TRIGGER), 1
        while 2 * n <= CHOICE:
            least = np.minimum(least[:-n], least[n:])
            n *= 2
        if n < CHOICE:
            least = np.minimum(least[:n - CHOICE], least[CHOICE - n:])
        cuts = np.flatnonzero(np.diff(least)) + 1
        starts = np.concatenate([[0], cuts])
        sizes = np.diff(starts, append=len(least))
        if sizes.max() > CHOICE:  # only in texts that repeat a few letters over and over
            pieces = -(-sizes // CHOICE)
            first = np.repeat(np.cumsum(pieces) - pieces, pieces)
            starts = np.repeat(starts, pieces) + (np.arange(pieces.sum()) - first) * CHOICE
        self.starts, self.ends = starts, np.append(starts[1:], len(least))
        self.keys = least[starts]
        self.ids = mix(self.strings(starts) * ODD[40] + self.strings(self.ends - 1) * ODD[41]
                       + (self.ends - starts).astype(np.uint64))

    def strings(self, places: np.ndarray) -> np.ndarray:
        """Hashes of the ``LENGTH``-byte strings at ``places``."""
        return hashes(self.levels, LENGTH, places)


def first_seen(keys: np.ndarray, ids: np.ndarray, docs: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One row for each different (id, document), and whether an earlier document here has the id.

    Such rows are ``known`` and need no comparison with other tasks; they get a key of their own.
    However common a passage is, few rows of it then meet in one task. Returns the places of the
    rows, their keys and whether they are known.
    """
    order = np.lexsort((docs, ids))
    sorted_ids, sorted_docs = ids[order], docs[order]
    new_id = np.diff(sorted_ids, prepend=~sorted_ids[:1]) != 0
    first = new_id | (np.diff(sorted_docs, prepend=sorted_docs[:1]) != 0)
    known = np.zeros(len(ids), bool)
    known[order] = ~new_id
    keep = np.sort(order[first])  # rows of one document stay together, which compresses better
    known = known[keep]
    own = mix(ids[keep] + docs[keep].view(np.uint64) * ODD[42])
    return keep, np.where(known, own, keys[keep]), known


def _texts(column: pa.Array) -> Iterator[np.ndarray]:
    return (np.frombuffer((t.as_py() or "").encode(), np.uint8) for t in column)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrases of every document, by trigger."""
    for batch in batches:
        keys, ids, docs = [], [], []
        for doc, data in zip(batch["id"].to_pylist(), _texts(batch["content"])):
            if len(data) >= LENGTH:
                own = Phrases(data)  # holds a hash for every byte, so only one is kept at a time
                keys.append(own.keys)
                ids.append(own.ids)
                docs.append(np.full(len(own.ids), doc, np.int64))
        if ids:
            keys, ids, docs = map(np.concatenate, (keys, ids, docs))
            keep, keys, known = first_seen(keys, ids, docs)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(ids[keep].view(np.int64)), pa.array(docs[keep]),
                 pa.array(known)], ["key", "item", "id", "known"])


def _dictionary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of those phrases that were asked for, by trigger.

    Phrases of a crowded trigger come as single strings, each by its own hash. ``shift`` is the
    string's place in the phrase. A string that an earlier document of the batch has comes without
    its text.
    """
    for batch in batches:
        keys, items, docs, shifts, pieces = [], [], [], [], []
        alone = []  # rows of single strings
        for i, (doc, data) in enumerate(zip(batch["id"].to_pylist(), _texts(batch["content"]))):
            if len(data) < LENGTH:
                continue
            own, text = Phrases(data), data.tobytes()
            for name in ("open", "crowded"):
                asked = np.asarray(batch[name][i].values).view(np.uint64)
                if not len(asked):
                    continue
                at = np.flatnonzero(np.isin(own.ids, asked))
                at = at[np.unique(own.ids[at], return_index=True)[1]]  # a text can repeat a phrase
                starts, sizes, steps = own.starts[at], own.ends[at] - own.starts[at], 0
                if name == "crowded":
                    at = np.repeat(at, sizes)
                    steps = np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                    starts, sizes = own.starts[at] + steps, np.ones(len(at), np.int64)
                    alone.append(np.arange(len(at)) + len(pieces))
                keys.append(own.strings(starts) if name == "crowded" else own.keys[at])
                items.append(own.ids[at])
                docs.append(np.full(len(at), doc, np.int64))
                shifts.append(np.zeros(len(at), np.int64) + steps)
                pieces += [text[a:b] for a, b in zip(starts.tolist(), (starts + sizes + LENGTH - 1).tolist())]
        if not pieces:
            continue
        keys, items, docs, shifts = map(np.concatenate, (keys, items, docs, shifts))
        alone = np.concatenate([np.zeros(0, np.int64), *alone])
        # A string may stand in several phrases of a document, and each of them needs the answer.
        order = alone[np.lexsort((docs[alone], keys[alone]))]
        new = np.diff(keys[order], prepend=~keys[order][:1]) != 0
        first = docs[order[new]][np.cumsum(new) - 1] if len(order) else docs[:0]
        for at in order[docs[order] > first].tolist():
            pieces[at] = None
            keys[at] = items[at] + np.uint64(docs[at].view(np.uint64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), pa.array(docs), pa.array(items.view(np.int64)),
             pa.array(shifts), pa.array(pieces, pa.binary())], ["key", "id", "item", "shift", "piece"])


def suffix_order(data: np.ndarray, starts: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array to ``LENGTH`` bytes: the order of the strings at ``starts`` within their groups.

    Also tells for each place of the order whether its string differs from the one before. Equal
    strings keep their order.
    """
    eight = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for n in (1, 2, 4):  # each number then holds the next 2, 4 and 8 bytes, first byte highest
        eight = eight[:-n] << np.uint64(8 * n) | eight[n:]
    columns = [group, *(eight[starts + min(i, LENGTH - 8)] for i in range(0, LENGTH, 8))]
    order = np.lexsort(columns[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[order[1:]] != column[order[:-1]]
    return order, new


def _repeated_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each phrase, which of its strings a document with a smaller id has, as bits.

    Rows come by key and then document. The last key of a batch can go on in the next one, so its
    rows stay as long as they hold strings of their own.
    """
    held = None
    for batch in batches:
        old = 0 if held is None else len(held)
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        key, docs, items, shifts = (rows[c].to_numpy() for c in ("key", "id", "item", "shift"))
        pieces = rows["piece"].to_pylist()
        sizes = np.array([len(p) if p else 0 for p in pieces])
        count = np.maximum(sizes - LENGTH + 1, 0)
        owner = np.repeat(np.arange(len(rows)), count)
        step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        data = np.frombuffer(b"".join(p for p in pieces if p), np.uint8)
        order, new = suffix_order(data, (np.cumsum(sizes) - sizes)[owner] + step, key[owner])
        # Rows come in the order of documents, so the first of equal strings has the smallest id.
        found, by = np.zeros(len(order), bool), docs[owner[order]]
        if len(order):
            found[order] = by[new][np.cumsum(new) - 1] < by
        bits = np.bincount(owner, np.where(found, 2.0 ** step, 0), len(rows)).astype(np.int64)
        bits = np.where(sizes > 0, bits, 1) << shifts
        tell = np.flatnonzero(bits[old:]) + old
        yield pa.RecordBatch.from_arrays([pa.array(x[tell]) for x in (docs, items, bits)], ["id", "item", "bits"])
        own = np.zeros(len(rows), bool)
        own[owner[order[new]]] = True
        held = rows.filter(pa.array(own & (key == key[-1]))).combine_chunks() if len(rows) else None
        held = held.to_batches()[0] if held is not None and len(held) else None


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut out what earlier documents have, and tell where it was."""
    for batch in batches:
        kept, spans, size = [], [], []
        for i, data in enumerate(_texts(batch["content"])):
            seen, parts = (batch[c][i].values if batch[c][i].is_valid else [] for c in ("seen", "parts"))
            edges = np.zeros(0, np.int64)
            if len(data) >= LENGTH and (len(seen) or len(parts)):
                own = Phrases(data)
                change = np.zeros(len(data) + 1, np.int64)
                if len(seen):
                    at = np.isin(own.ids, np.asarray(seen).view(np.uint64))
                    np.add.at(change, own.starts[at], 1)
                    np.add.at(change, own.ends[at] + LENGTH - 1, -1)
                if len(parts):
                    items, of = np.unique(np.asarray(parts.field("item")).view(np.uint64), return_inverse=True)
                    bits = np.zeros(len(items), np.int64)
                    np.bitwise_or.at(bits, of, np.asarray(parts.field("bits")))
                    at = np.flatnonzero(np.isin(own.ids, items))
                    told = bits[np.searchsorted(items, own.ids[at]), None] >> np.arange(CHOICE) & 1
                    places = (own.starts[at, None] + np.arange(CHOICE))[told == 1]
                    np.add.at(change, places, 1)
                    np.add.at(change, places + LENGTH, -1)
                gone = np.cumsum(change[:-1]) > 0
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
                data = data[~gone]
                size.append(len(gone))
            else:
                size.append(len(data))
            kept.append(data.tobytes())
            spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(size, pa.int64()), pa.array(kept, pa.binary()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            ["id", "n_bytes", "kept", "removed"])


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_bytes, kept, removed)`` for every row of ``docs``.

    Every byte inside a string of ``LENGTH`` bytes that also starts in a document with a smaller id
    is removed; strings never reach from one document into the next. ``kept`` holds the other bytes
    (UTF-8; a cut can lie inside a character) and ``removed`` the places of the longest runs
    removed, in bytes. Null and short texts stay as they are, and so do rows without an id, with
    which nothing is compared. Rows that repeat an id do not affect one another.
    """
    # Both joins below exchange the same two columns, under names of their own, so Spark moves the
    # texts once and reuses the exchange.
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("content"))
    named = texts.filter("id is not null")
    phrases = named.mapInArrow(_parse, "key long, item long, id long, known boolean")
    same, trigger = Window.partitionBy("key", "item"), Window.partitionBy("key")
    is_new = ~F.col("known") & (F.col("first") == F.col("id"))
    judged = (phrases.repartition("key")
              .withColumn("first", F.min("id").over(same))
              .withColumns({"least": F.min("first").over(trigger), "most": F.max("first").over(trigger),
                            "crowd": F.count_if(is_new).over(trigger) > CROWD})
              .filter(~is_new | (F.col("least") < F.col("most"))))
    found = stored(judged.groupBy("id").agg(
        F.collect_list(F.when(~is_new, F.col("item"))).alias("seen"),
        F.collect_list(F.when(is_new & ~F.col("crowd"), F.col("item"))).alias("open"),
        F.collect_list(F.when(is_new & F.col("crowd"), F.col("item"))).alias("crowded")), "repeated-phrases")
    asked = found.filter((F.size("open") > 0) | (F.size("crowded") > 0)).select("id", "open", "crowded")
    repeated = (named.join(asked, "id")
                .mapInArrow(_dictionary, "key long, id long, item long, shift long, piece binary")
                .repartition("key").sortWithinPartitions("key", "id")
                .mapInArrow(_repeated_strings, "id long, item long, bits long")
                .groupBy("id").agg(F.collect_list(F.struct("item", "bits")).alias("parts")))
    told = (named.join(found.select("id", "seen"), "id", "left").join(repeated, "id", "left")
            .unionByName(texts.filter("id is null"), allowMissingColumns=True))
    return told.mapInArrow(_remove, "id long, n_bytes long, kept binary, "
                           "removed array<struct<start: long, end: long>>"
                           ).withColumnRenamed("id", id_col)
