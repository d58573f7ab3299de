"""Encode texts with a public byte-level BPE vocabulary, and decode them again.

A word is held as a contiguous array of parts with the merge rank of each part and its neighbour.
The smallest rank is looked for by scanning the array; that boundary is deleted and the ranks
beside it are refreshed, until no pair can merge. This is fastest for the short words that texts
consist of; a queue finds the smallest rank in unusually long ones. A word that comes again is
rarely merged again. Results are the same as those of the library that publishes the vocabulary format.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiltgraph.llm.common import releasing
from quiltgraph.llm.word_pieces import PieceEncoder, blocks

#: Splits a text into words before merging, as the vocabulary was made for.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Stands for a pair that never merges.
NO_RANK = 1 << 60
#: Words with more bytes use a queue instead of scanning.
SCAN_LIMIT = 100


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """Merges, token bytes and special tokens of one vocabulary."""

    def __init__(self, vocabulary: str):
        data = json.loads(vocabulary)
        letters, ids = byte_letters(), data["model"]["vocab"]
        bytes_of = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        self.single = [0] * 256
        for c, b in letters.items():
            self.single[b] = ids[c]
        merges = (m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"])
        # Rank and merged token in one number: the smallest number has the smallest rank.
        self.merge = {(ids[a], ids[b]): rank << 32 | ids[a + b]
                      for rank, (a, b) in enumerate(merges)}
        special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        self.special = special
        bytes_of |= {i: content.encode() for content, i in special.items()}
        self.token_bytes = pa.array([bytes_of.get(i) for i in range(max(bytes_of) + 1)], pa.binary())
        self.special_pattern = regex.compile("|".join(
            regex.escape(t) for t in sorted(special, key=len, reverse=True))) if special else None
        self.pieces = PieceEncoder(lambda words: list(map(self.encode, words)),
                                   [t.encode() for t in special])

    def merge_word(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        parts = [self.single[b] for b in word]
        if len(parts) > SCAN_LIMIT:
            return self._merge_long(parts)
        merge = self.merge
        pairs = [merge.get(p, NO_RANK) for p in zip(parts, parts[1:])]
        while pairs and (best := min(pairs)) != NO_RANK:
            i = pairs.index(best)
            parts[i] = merged = best & 0xFFFFFFFF
            del parts[i + 1], pairs[i]
            if i:
                pairs[i - 1] = merge.get((parts[i - 1], merged), NO_RANK)
            if i < len(pairs):
                pairs[i] = merge.get((merged, parts[i + 1]), NO_RANK)
        return parts

    def _merge_long(self, parts: list[int | None]) -> list[int]:
        n, merge = len(parts), self.merge
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < n and (found := merge.get((parts[i], parts[after[i]]))):
                heapq.heappush(queue, (found, i, parts[i], parts[after[i]]))

        for i in range(n - 1):
            offer(i)
        while queue:
            found, i, left, right = heapq.heappop(queue)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue
            parts[i], parts[j] = found & 0xFFFFFFFF, None
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p is not None]

    def encode_ordinary(self, text: str) -> list[int]:
        """Token ids of a text without special tokens."""
        return [i for word in WORDS.findall(text) for i in self.merge_word(word.encode())]

    def encode(self, text: str) -> list[int]:
        """Token ids of a text."""
        if not self.special_pattern or not self.special_pattern.search(text):
            return self.encode_ordinary(text)
        out, at = [], 0
        for m in self.special_pattern.finditer(text):
            out += [*self.encode_ordinary(text[at:m.start()]), self.special[m[0]]]
            at = m.end()
        return out + self.encode_ordinary(text[at:])

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        ids, starts = self.pieces.encode_block(texts)
        return pa.Array.from_buffers(pa.binary(), len(texts), [
            None, pa.py_buffer((starts * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])

    def decode_texts(self, tokens: pa.Array) -> pa.Array:
        """The text that each row of ids stands for; bytes that are no UTF-8 are replaced."""
        tokens = tokens.fill_null(b"")
        _, offsets, data = tokens.buffers()
        starts = np.frombuffer(offsets, np.int32)[tokens.offset:tokens.offset + len(tokens) + 1]
        ids = np.frombuffer(data or b"", np.uint8)[starts[0]:starts[-1]].view("<u4")
        pieces = self.token_bytes.take(pa.array(ids))
        _, ends, joined = pieces.buffers()
        ends = np.frombuffer(ends, np.int32)[(starts - starts[0]) // 4]
        whole = pa.Array.from_buffers(pa.binary(), len(tokens), [None, pa.py_buffer(ends), joined])
        try:
            return whole.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([b.decode("utf-8", "replace") for b in whole.to_pylist()], pa.string())


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> Codec:
    """The codec of a vocabulary file's text; a Python worker builds it once."""
    return Codec(vocabulary)


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text",
                 decoded_col: str | None = None) -> DataFrame:
    """Add ``tokens``: the ids of each whole text as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the content of a tokenizer's JSON file. A null text counts as empty and gets
    no tokens. With ``decoded_col``, the text that these tokens decode to is added too, in the same
    pass. Columns of these names in ``docs`` are replaced.
    """
    @releasing
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(vocabulary)
        for texts in batches:
            tokens = [own.encode_texts(block) for block in blocks(texts)]
            columns = {"tokens": pa.chunked_array(tokens, pa.binary()).combine_chunks()}
            if decoded_col:
                columns["decoded"] = pa.chunked_array(
                    map(own.decode_texts, tokens), pa.string()).combine_chunks()
            yield pa.StructArray.from_arrays(list(columns.values()), list(columns))

    shape = "tokens binary, decoded string" if decoded_col else "tokens binary"
    new = F.arrow_udf(encode, shape)(F.col(text_col))
    coded = docs.withColumn("_coded", new).withColumn("tokens", F.col("_coded.tokens"))
    if decoded_col:
        coded = coded.withColumn(decoded_col, F.col("_coded.decoded"))
    return coded.drop("_coded")


def decode_tokens(encoded: DataFrame, vocabulary: str, out_col: str = "decoded") -> DataFrame:
    """Add ``out_col``: the text that ``tokens`` stand for; empty for null."""
    @releasing
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(vocabulary)
        for tokens in batches:
            yield own.decode_texts(tokens)

    udf = F.arrow_udf(decode, "string")
    return encoded.withColumn(out_col, udf(F.col("tokens")))
