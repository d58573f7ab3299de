"""Turn documents into fill-in-the-middle examples, and back.

A document is a list of descriptors, each a stretch of a buffer that never changes: the text itself
or a sentinel. Cutting splits a descriptor in two, and an arrangement puts sentinels and parts in
order; no text is copied until the result is written. Reading an example works the same way: its
sentinels mark the parts, and the inverse arrangement puts them back.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks in front of prefix, suffix and middle.
SENTINELS = ("<P>", "<S>", "<M>")
PREFIX, SUFFIX, MIDDLE = range(3)
#: Parts of an example in the order in which each form has them.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: Parts in the order of the original text.
READING_ORDER = (PREFIX, MIDDLE, SUFFIX)


class Piece(NamedTuple):
    """Bytes ``start`` to ``stop`` of a buffer."""

    buffer: bytes | memoryview
    start: int
    stop: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        """Split into what comes before place ``at`` of the buffer, and the rest."""
        return self._replace(stop=at), self._replace(start=at)

    def view(self) -> memoryview:
        return memoryview(self.buffer)[self.start:self.stop]


def arrange(parts: dict[int, Piece], form: str, sentinels: tuple[bytes, ...]) -> list[Piece]:
    """The pieces of an example: each part behind its sentinel."""
    return [piece for part in FORMS[form]
            for piece in (Piece(sentinels[part], 0, len(sentinels[part])), parts[part])]


def restore(output: bytes | memoryview, form: str, sentinels: tuple[bytes, ...]) -> list[Piece]:
    """The pieces of an example that make up its text, in reading order."""
    whole = bytes(output)
    rest = Piece(output, 0, len(whole))
    if form not in FORMS:
        return [rest]
    parts, order = {}, FORMS[form]
    for part, following in zip(order, (*order[1:], None)):
        rest = rest.cut(rest.start + len(sentinels[part]))[1]
        end = rest.stop if following is None else whole.index(sentinels[following], rest.start)
        parts[part], rest = rest.cut(end)
    return [parts[part] for part in READING_ORDER]


def digest(pieces: list[Piece]) -> str:
    """SHA-256 of all pieces in a row."""
    total = sha256()
    for piece in pieces:
        total.update(piece.view())
    return total.hexdigest()


def line_ends(text: memoryview) -> np.ndarray:
    """Where each line ends, its line feed included; the last line may have none."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if len(text) == (ends[-1] if len(ends) else 0) else np.append(ends, len(text))


def characters(piece: Piece) -> int:
    """Code points in a piece of UTF-8 text."""
    return int(np.count_nonzero((np.frombuffer(piece.view(), np.uint8) & 0xC0) != 0x80))


def example(text: memoryview, draw: str, rate: int, spm_rate: int, sentinels: tuple[bytes, ...]
            ) -> tuple[int, str, list[Piece], int | None, int | None]:
    """Lines, form, pieces, and the characters of prefix and middle of one document.

    ``draw`` holds at least 32 random hexadecimal digits, which decide on the cuts and the form.
    """
    ends = line_ends(text)
    n = len(ends)
    one, two, use, form = (int(draw[i:i + 8], 16) for i in range(0, 32, 8))
    whole = Piece(text, 0, len(text))
    plain = bytes(text)
    if not n or use % 100 >= rate or any(s in plain for s in sentinels):
        return n, "plain", [whole], None, None
    first, second = (int(ends[k - 1]) if k else 0 for k in sorted((one % (n + 1), two % (n + 1))))
    prefix, rest = whole.cut(first)
    middle, suffix = rest.cut(second)
    name = "spm" if form % 100 < spm_rate else "psm"
    pieces = arrange({PREFIX: prefix, MIDDLE: middle, SUFFIX: suffix}, name, sentinels)
    return n, name, pieces, characters(prefix), characters(middle)


def _view(text: pa.Scalar) -> memoryview:
    return memoryview(text.as_buffer() if text.is_valid else b"")


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, spm_rate: int = 50,
                   sentinels: tuple[str, str, str] = SENTINELS, text_col: str = "text",
                   id_col: str = "doc_id") -> DataFrame:
    """Cut every text between lines into prefix, middle and suffix, and write it in another order.

    ``rate`` percent of the texts are cut; ``spm_rate`` percent of those start with the suffix (form
    ``spm``), the others with the prefix (``psm``). Seed and id decide, so every run agrees. The rest
    keep their text (``plain``), as do empty ones and those that contain a sentinel; a null text
    counts as empty. Adds ``n_lines``, ``form``, ``output``, its ``output_sha256``, the code points
    ``prefix_chars`` and ``middle_chars`` (null if plain), and ``restored_sha256`` of the text that
    ``output`` and ``form`` give back; columns of these names in ``docs`` are replaced.
    """
    marks = tuple(s.encode() for s in sentinels)

    def convert(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, draws in batches:
            rows = []
            for text, draw in zip(texts, draws):
                n, form, pieces, prefix, middle = example(_view(text), draw.as_py(), rate, spm_rate, marks)
                output = b"".join(p.view() for p in pieces)
                rows.append((n, form, output, digest(pieces), prefix, middle,
                             digest(restore(output, form, marks))))
            columns = zip(*rows) if rows else [[]] * 7
            types = [pa.int64(), *[pa.string()] * 3, *[pa.int64()] * 2, pa.string()]
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["n_lines", "form", "output", "output_sha256", "prefix_chars", "middle_chars",
             "restored_sha256"]
    udf = F.arrow_udf(convert, "n_lines long, form string, output string, output_sha256 string, "
                               "prefix_chars long, middle_chars long, restored_sha256 string")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    made = docs.withColumn("_example", udf(F.col(text_col), F.sha2(key.cast("binary"), 256)))
    return made.withColumns({n: F.col(f"_example.{n}") for n in names}).drop("_example")


def restore_texts(examples: DataFrame, sentinels: tuple[str, str, str] = SENTINELS,
                  out_col: str = "restored") -> DataFrame:
    """Add ``out_col``: the original text of each example, from ``output`` and ``form`` alone.

    A null output gives an empty text.
    """
    marks = tuple(s.encode() for s in sentinels)

    def convert(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for outputs, forms in batches:
            yield pa.array([b"".join(p.view() for p in restore(_view(output), form.as_py(), marks))
                            for output, form in zip(outputs, forms)], pa.string())

    udf = F.arrow_udf(convert, "string")
    return examples.withColumn(out_col, udf(F.col("output"), F.col("form")))
