"""Encode the distinct words of many texts once.

Texts are cut where no token of a byte-level vocabulary can reach across: before the space in front
of a word, and between letters, digits and punctuation. The few distinct pieces are encoded, and the
tokens of whole texts are put together from them in Arrow. A worker remembers the tokens of pieces from
one block of texts to the next, up to a fixed size, so its memory does not grow with the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are encoded together; a longer text forms a block of its own.
BLOCK_BYTES = 4 << 20
#: Distinct pieces handed to the encoder at once.
PIECES = 20_000
#: Bytes of pieces and their tokens that a worker remembers.
REMEMBERED_BYTES = 24 << 20

OTHER, LETTER, DIGIT, MARK, QUOTE, SPACE, BREAK, WIDE = range(8)


def _kinds() -> np.ndarray:
    """The kind of every byte: ASCII by character, WIDE for the lead of a visible two-byte letter."""
    kinds = np.full(256, OTHER, np.uint8)
    for b in range(33, 127):
        kinds[b] = LETTER if chr(b).isalpha() else DIGIT if chr(b).isdigit() else MARK
    kinds[ord("'")], kinds[ord(" ")], kinds[9:14] = QUOTE, SPACE, BREAK
    kinds[0xC3:0xE0] = WIDE
    return kinds


KINDS = _kinds()
#: Kinds with a token boundary between them. What follows a quote may belong to it, as in "it's".
APART = np.zeros((8, 8), bool)
for _left, _right in [(LETTER, DIGIT), (DIGIT, LETTER), (LETTER, MARK), (DIGIT, MARK),
                      (MARK, LETTER), (MARK, DIGIT), (LETTER, QUOTE), (DIGIT, QUOTE)]:
    APART[_left, _right] = True
VISIBLE = np.isin(np.arange(8), [LETTER, DIGIT, MARK, QUOTE, WIDE])


def cuts(data: np.ndarray, starts: np.ndarray, whole: Iterable[bytes] = ()) -> np.ndarray:
    """Offsets at which the UTF-8 bytes of several texts fall into pieces.

    ``starts`` holds where each text starts, and the end of the last. Strings in ``whole``, such as
    special tokens, stay in one piece.
    """
    kinds = KINDS[data]
    kinds[1:][kinds[:-1] == WIDE] = WIDE
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        cut[1:-1] = APART[kinds[:-1], kinds[1:]]
        visible = VISIBLE[kinds]
        # Only a lone white space is the same token wherever it stands.
        lone = visible[:-2] & visible[2:] & (kinds[1:-1] >= SPACE) & (kinds[1:-1] <= BREAK)
        cut[1:-2] |= lone
        cut[2:-1] |= lone & (kinds[1:-1] == BREAK)
    text = data.tobytes() if whole else b""
    for string in whole:
        at = text.find(string)
        while at >= 0:
            cut[at + 1:at + len(string)] = False
            at = text.find(string, at + len(string))
    cut[starts] = True
    return np.flatnonzero(cut)


def blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Split an array of texts into stretches of about ``BLOCK_BYTES``."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False),
                     dtype=np.int64)
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right")))
        yield texts.slice(at, stop - at)
        at = stop


class PieceEncoder:
    """Encodes blocks of texts, and only those of their pieces that it does not remember.

    ``encode`` turns a list of strings into a list of their token ids. Strings in ``whole``, such as
    special tokens, stay in one piece.
    """

    def __init__(self, encode: Callable[[list[str]], list], whole: Iterable[bytes] = ()):
        self.encode, self.whole = encode, list(whole)
        self.pieces, self.ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.uint32()))

    def ids_of(self, pieces: pa.Array) -> pa.Array:
        """A list of token ids for each of the distinct ``pieces``."""
        places = pc.index_in(pieces, value_set=self.pieces)
        unknown = places.is_null()
        new = pieces.filter(unknown)
        ids = pa.concat_arrays([self.ids, *(
            pa.array(self.encode(new.slice(i, PIECES).to_pylist()), self.ids.type)
            for i in range(0, len(new), PIECES))])
        places = places.fill_null(0).to_numpy().copy()
        places[unknown.to_numpy(zero_copy_only=False)] = np.arange(len(self.pieces), len(ids))
        found = ids.take(pa.array(places))
        # Without room for all, the latest block's pieces stay: they include the most frequent ones.
        for kept in ((pa.concat_arrays([self.pieces, new]), ids), (pieces, found),
                     (pieces[:0], found[:0])):
            if sum(x.nbytes for x in kept) <= REMEMBERED_BYTES:
                self.pieces, self.ids = kept
                break
        return found

    def encode_block(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and where each text's ids start (and the last one's end).

        A null text is empty.
        """
        texts = pc.fill_null(texts, "")
        _, offsets, data = texts.buffers()
        starts = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)[starts[0]:starts[-1]]
        starts = starts - starts[0]
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        at = cuts(data, starts, self.whole)
        pieces = pa.StringArray.from_buffers(
            len(at) - 1, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)).dictionary_encode()
        known = self.ids_of(pieces.dictionary)
        lengths = pc.list_value_length(known).to_numpy()[pieces.indices.to_numpy()]
        ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        ids = known.take(pieces.indices).flatten().to_numpy()
        return ids, ends[np.searchsorted(at, starts)]
