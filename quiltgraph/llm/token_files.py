"""Write token ids to files that give any token without decoding its neighbours.

The files hold directly addressable codes. An id is split into chunks of 8 bits. The first level
has the lowest chunk of every id, the next level the second chunk of those ids that have one, and so
on. A bitmap per level marks the ids that go on, and a directory counts the marks before every
512th bit: it leads from an id's place in one level to its place in the next. Ids below 65,536 take
a little over two bytes, and each is read from a few known places.

A file starts with an Arrow table of its documents, so readers need nothing else. Files are written
through ``pyarrow.fs``, which knows local and shared folders, HDFS and the common object stores.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quiltgraph.llm.common import stored
from quiltgraph.llm.word_pieces import PieceEncoder, blocks
from quiltgraph.session import new_output_dir

MAGIC = b"DACIDS01"
#: Bits between two entries of a rank directory.
STRIDE = 512
#: Ids after which a task starts a new file, and about as many that are read back at once.
FILE_IDS, READ_IDS = 16 << 20, 1 << 20


def open_path(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    scheme, colon, rest = path.partition(":")
    if colon and scheme == "file":
        path = "/" + rest.lstrip("/")
    elif colon and scheme in ("s3a", "s3n"):
        path = "s3:" + rest
    return pa.fs.FileSystem.from_uri(path)


class Level(NamedTuple):
    """One chunk of each id that reaches this level, and which of those ids go on."""

    chunks: np.ndarray
    goes_on: np.ndarray
    ranks: np.ndarray


def to_levels(ids: np.ndarray) -> list[Level]:
    """Split unsigned 32-bit ids into levels; at least one level, up to four."""
    levels, rest = [], ids
    while not levels or len(rest):
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        padded = np.zeros(-(-len(more) // STRIDE) * STRIDE // 8, np.uint8)
        padded[:len(bits)] = bits
        marks = np.bitwise_count(padded).reshape(-1, STRIDE // 8).sum(1, dtype=np.uint64)
        levels.append(Level((rest & 0xFF).astype(np.uint8), padded,
                            np.concatenate([[0], np.cumsum(marks)]).astype("<u8")))
        rest = rest[more] >> 8
    return levels


def write_ids(path: str, documents: pa.Table, ids: np.ndarray) -> None:
    """Write one file. ``documents`` has a row per document: ``id``, ``start`` and ``length``."""
    levels = to_levels(ids)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, documents.schema) as writer:
        writer.write_table(documents)
    table = sink.getvalue()
    head = np.array([table.size, len(levels), *(len(lv.chunks) for lv in levels)], "<u8")
    system, name = open_path(path)
    with system.open_output_stream(name) as out:
        for part in (MAGIC, head.tobytes(), table, *(a for lv in levels for a in lv)):
            out.write(part if isinstance(part, (bytes, pa.Buffer)) else part.tobytes())


class TokenFile:
    """Random access to the ids of one file; only the bytes that an access needs are read."""

    def __init__(self, path: str):
        system, name = open_path(path)
        self.source = system.open_input_file(name)
        if self.source.read_at(8, 0) != MAGIC:
            raise ValueError(f"{path} is no file of token ids")
        table, depth = (int(n) for n in np.frombuffer(self.source.read_at(16, 8), "<u8"))
        sizes = np.frombuffer(self.source.read_at(8 * depth, 24), "<u8")
        at = 24 + 8 * depth
        self.documents = pa.ipc.open_stream(self.source.read_at(table, at)).read_all()
        at += table
        self.levels = []
        for size in map(int, sizes):
            strides = -(-size // STRIDE)
            bits = at + size
            ranks = bits + strides * STRIDE // 8
            self.levels.append((at, bits, ranks))
            at = ranks + 8 * (strides + 1)
        self.n_ids = int(sizes[0])

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *error) -> None:
        self.source.close()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from place ``start`` up to ``stop``, as unsigned 32-bit integers."""
        if not 0 <= start <= stop <= self.n_ids:
            raise IndexError(f"ids {start} to {stop} of {self.n_ids}")
        out = np.zeros(stop - start, np.uint32)
        places = slice(None)
        for depth, (chunks, bits, ranks) in enumerate(self.levels):
            if start == stop:
                break
            part = np.frombuffer(self.source.read_at(stop - start, chunks + start), np.uint8)
            out[places] |= part.astype(np.uint32) << np.uint32(8 * depth)
            first = start // STRIDE
            marks = np.unpackbits(np.frombuffer(self.source.read_at(
                -(-stop // 8) - first * STRIDE // 8, bits + first * STRIDE // 8), np.uint8),
                bitorder="little")
            before = start - first * STRIDE
            more = marks[before:before + stop - start].astype(bool)
            places = np.arange(len(out))[places][more]
            start = (int.from_bytes(self.source.read_at(8, ranks + 8 * first), "little")
                     + int(np.count_nonzero(marks[:before])))
            stop = start + len(places)
        return out

    def token(self, place: int) -> int:
        """The id at one place."""
        return int(self.ids(place, place + 1)[0])


@lru_cache(maxsize=2)
def piece_encoder(vocabulary: str) -> PieceEncoder:
    """The tokenizer of a vocabulary file's text; a Python worker builds it once."""
    # Other tasks use the other cores.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    return PieceEncoder(encode, [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()])


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int, text_col: str = "text",
                      id_col: str = "doc_id") -> DataFrame:
    """Encode whole texts and write their ids in ascending order of ``id_col``.

    ``vocabulary`` is the content of a tokenizer's JSON file; ``end_id`` follows every document. A
    null text is empty and has only that end. Null ids come first; rows with the same id follow each
    other in order of their texts. Other columns of ``docs`` are not read. Returns one row per file:
    ``file``, ``start`` (ids in all files before it) and ``n_ids``; no rows for an empty table.

    A task that is run again writes new files, and only the files of finished tasks are returned.
    """
    folder = new_output_dir(docs.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_encoder(vocabulary)
        system, place = open_path(folder)
        system.create_dir(place, recursive=True)
        part = TaskContext.get().partitionId()

        def finish(number: int, held: list) -> pa.RecordBatch:
            lengths = np.concatenate([n for _, n, _ in held])
            documents = pa.table({
                "id": pa.chunked_array([i for i, _, _ in held]),
                "start": np.cumsum(lengths) - lengths, "length": lengths})
            path = f"{folder}/{part:07}-{number:05}-{uuid.uuid4().hex}.ids"
            write_ids(path, documents, np.concatenate([ids for _, _, ids in held]))
            return pa.record_batch({"part": [part], "number": [number], "file": [path],
                                    "n_ids": [int(lengths.sum())]})

        number, held, size = 0, [], 0
        for batch in batches:
            at = 0
            for texts in blocks(batch.column(1)):
                ids, starts = pieces.encode_block(texts)
                ids = np.insert(ids, starts[1:], end_id).astype(np.uint32)
                held.append((batch.column(0).slice(at, len(texts)), np.diff(starts) + 1, ids))
                at, size = at + len(texts), size + len(ids)
                if size >= FILE_IDS:
                    yield finish(number, held)
                    number, held, size = number + 1, [], 0
        if held:
            yield finish(number, held)

    ordered = (docs.select(id_col, text_col).repartitionByRange(id_col)
               .sortWithinPartitions(id_col, text_col))
    files = stored(ordered.mapInArrow(write, "part long, number long, file string, n_ids long"),
                   "token-file-list")
    # One row per file: a single task can put even millions of them in order.
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("start"),
                        "n_ids")


def read_token_files(files: DataFrame, id_type: str = "long") -> DataFrame:
    """The documents of the files that ``write_token_files`` returned.

    One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``tokens``, its ids as little-endian unsigned 32-bit integers. ``id_type`` is the type of the ids
    that were written.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with TokenFile(row["file"]) as file:
                    yield from documents_of(file, row["start"])

    # Files are dealt out one by one, as the list itself is tiny.
    spread = files.repartition(max(1, min(files.count(), 100_000)), "file")
    return spread.mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, tokens binary")


def documents_of(file: TokenFile, before: int) -> Iterator[pa.RecordBatch]:
    """The documents of one file, about ``READ_IDS`` ids at a time."""
    names, starts, lengths = (file.documents[c] for c in ("id", "start", "length"))
    starts, lengths = starts.to_numpy(), lengths.to_numpy()
    at = 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(starts + lengths, starts[at] + READ_IDS, "right")))
        ids = file.ids(int(starts[at]), int(starts[stop - 1] + lengths[stop - 1]))
        ends = np.concatenate([[0], np.cumsum(lengths[at:stop])]) * 4
        tokens = pa.Array.from_buffers(pa.binary(), stop - at, [
            None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
        yield pa.record_batch({
            "doc_id": names.slice(at, stop - at).combine_chunks(), "start": before + starts[at:stop],
            "n_tokens": lengths[at:stop], "tokens": tokens})
        at = stop
