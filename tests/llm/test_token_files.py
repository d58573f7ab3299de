"""Files of token ids: random access, order, and the ids of the library."""

import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quiltgraph.llm import token_files, word_pieces
from quiltgraph.llm.queries import vocabulary
from quiltgraph.llm.token_files import TokenFile, read_token_files, write_ids, write_token_files

DOCS = "doc_id long, text string, start string"


def test_any_id_can_be_read(tmp_path):
    rng = np.random.default_rng(0)
    for n in (0, 1, 511, 512, 513, 5000):
        ids = (rng.integers(0, 1 << 32, n) >> rng.integers(0, 32, n)).astype(np.uint32)
        path = f"file:{tmp_path}/{n}.ids"
        write_ids(path, pa.table({"id": [1], "start": [0], "length": [n]}), ids)
        with TokenFile(path) as file:
            assert file.ids(0, n).tolist() == ids.tolist()
            for _ in range(50):
                a, b = sorted(rng.integers(0, n + 1, 2).tolist())
                assert file.ids(a, b).tolist() == ids[a:b].tolist()
            assert all(file.token(i) == ids[i] for i in range(0, n, 37))


def test_files_hold_the_library_s_ids_in_order(spark):
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\n\n", "\t", "a", " the", "'s", "'", "12", "!?", "é", "×", "<|endoftext|>", "<|",
             " ", "　", "Ünï", "日本", "🙂", "\r\n", "y" * 130, " (Word", "it's", "x́"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(3000)]
    texts += [None, "", "Long words, short ones; and 1,000 numbers.\n" * 60_000]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    rows = [*zip(ids, texts), (None, "no id"), (5, "again")]
    docs = spark.createDataFrame([(*r, "mine") for r in rows], DOCS)
    files = write_token_files(docs, vocabulary(), end_id=2)
    got = read_token_files(files).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    place = 0
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    for row, (doc_id, text) in zip(sorted(got, key=lambda r: r.start), rows, strict=True):
        expected = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, place, len(expected))
        assert np.frombuffer(row.tokens, "<u4").tolist() == expected
        place += len(expected)
    assert sum(f.n_ids for f in files.collect()) == place


def test_several_files_and_reads_per_task(monkeypatch, tmp_path):
    ids = np.arange(1000, dtype=np.uint32) * 70
    lengths = np.array([0, 400, 1, 599])
    write_ids(str(tmp_path / "a.ids"), pa.table(
        {"id": ["a", None, "c", "d"], "start": np.cumsum(lengths) - lengths, "length": lengths}), ids)
    monkeypatch.setattr(token_files, "READ_IDS", 300)
    with TokenFile(str(tmp_path / "a.ids")) as file:
        out = [r for b in token_files.documents_of(file, 50) for r in b.to_pylist()]
    assert [(r["doc_id"], r["start"], r["n_tokens"]) for r in out] == [
        ("a", 50, 0), (None, 50, 400), ("c", 450, 1), ("d", 451, 599)]
    assert np.frombuffer(b"".join(r["tokens"] for r in out), "<u4").tolist() == ids.tolist()


def test_empty_table(spark):
    assert read_token_files(write_token_files(spark.createDataFrame([], DOCS), vocabulary(), 2)).collect() == []


def test_known_pieces_are_not_encoded_again(monkeypatch):
    asked = []

    def encode(pieces):
        asked.extend(pieces)
        return [[len(p), ord(p[-1])] for p in pieces]

    def ids(text):
        return encoder.encode_block(pa.array([text, None]))[0].tolist()

    encoder = word_pieces.PieceEncoder(encode)
    first = ids("one two one")
    assert asked == ["one", " two", " one"]
    assert ids("one three two") == first[:2] + [6, ord("e")] + first[2:4]
    assert ids("one two one") == first
    assert asked[3:] == [" three"]
    monkeypatch.setattr(word_pieces, "REMEMBERED_BYTES", 60)
    assert ids("four five") == [4, ord("r"), 5, ord("e")]
    assert encoder.pieces.to_pylist() == ["four", " five"]
    assert ids("six " * 3 + "y" * 100)[-2:] == [101, ord("y")]
    assert encoder.pieces.to_pylist() == []
