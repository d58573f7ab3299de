"""Encoding, surrogates, toxicity, passages, near duplicates and neighbours against plain versions."""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quiltgraph.llm import passages
from quiltgraph.llm.byte_pairs import Codec, decode_tokens, encode_texts
from quiltgraph.llm.common import releasing
from quiltgraph.llm.near_duplicates import group_texts, overlaps
from quiltgraph.llm.nearest import nearest
from quiltgraph.llm.passages import remove_repeated
from quiltgraph.llm.queries import vocabulary
from quiltgraph.llm.surrogates import luhn, replace_private, with_surrogates
from quiltgraph.llm.toxicity import score_toxicity, train

DOCS = "doc_id long, text string, size string, tokens string"
PIECES = [" ", "  ", "\n", "\t", "a", " the", "'s", "12", "!?", "é", "<|endoftext|>", " ",
          "日本", "🙂", "\r\n", "y" * 130]


def words(rng, n, vocabulary_=400):
    return " ".join(f"w{rng.randrange(vocabulary_)}" for _ in range(n))


@pytest.fixture(scope="module")
def copies():
    """Made-up texts: exact and near copies, shared passages, and odd rows."""
    rng = random.Random(4)
    texts = [words(rng, rng.randrange(5, 120)) for _ in range(60)]
    base, shared = words(rng, 150), words(rng, 30)
    for _ in range(40):
        near = base.split()
        for _ in range(rng.randrange(0, 7)):
            near[rng.randrange(150)] = "edited"
        texts.append(" ".join(near))
    texts += [f"{words(rng, 40)}\n{shared}\t{words(rng, 20)}" for _ in range(20)]
    texts += [base.upper(), base, None, "", " \n", "one", "One", "one two", "ab" * 5000, "ab" * 300,
              "ünï " * 40]
    rows = [(i, t, "mine", None) for i, t in enumerate(texts)]
    return rows + [(None, base, None, None), (3, base, None, None), (5, texts[5], None, None)]


def test_tokens_like_the_library():
    own = Codec(vocabulary())
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(0)
    for _ in range(3000):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randrange(14)))
        ids = library.encode(text, add_special_tokens=False).ids
        tokens = own.encode_texts(pa.array([None, text]))
        assert np.frombuffer(tokens[1].as_py(), "<u4").tolist() == ids
        assert own.decode_texts(tokens).to_pylist() == ["", library.decode(ids, skip_special_tokens=False)]


def test_encoding_goes_back_and_forth(spark, copies):
    docs = spark.createDataFrame(copies, DOCS)
    encoded = encode_texts(docs, vocabulary(), decoded_col="size")
    out = decode_tokens(encoded, vocabulary()).collect()
    assert len(out) == len(copies) and all(r.decoded == r.size == (r.text or "") for r in out)
    assert encode_texts(docs.limit(0), vocabulary()).collect() == []


def test_surrogates_keep_kind_format_and_identity(spark):
    # Made-up addresses, numbers and names.
    text = ("Mr John Smith, jo.99@mail9.example.com or JO.99@MAIL9.EXAMPLE.COM, +1 (407) 555-7710,"
            " 97.51.17.173, 4111 1111 1111 1111. Smith's token = \"abe29cfcdae4f03e1e339fca\"")
    new, spans = replace_private(text, b"key")
    got = defaultdict(list)
    for s in spans:
        got[s["kind"]].append(new[s["start"]:s["end"]])
    assert [len(got[k]) for k in ("name", "email", "phone", "ip", "card", "secret")] == [3, 2, 1, 1, 1, 1]
    assert got["name"][1] == got["name"][2] != "Smith"
    assert got["email"][0].upper() == got["email"][1]
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", got["phone"][0])
    card = got["card"][0].replace(" ", "")
    assert luhn(card[:-1]) == int(card[-1])
    for old in ("Smith", "jo.99@", "555-7710", "97.51.17.173", "4111 1111 1111 1111", "abe29cf"):
        assert old not in new
    many = {replace_private(f"+1 (407) 555-{i:04d}", b"key")[0] for i in range(5000)}
    assert len(many) == 5000
    clean = [None, "", "Version 2.0 of 1850-03-04 costs 12.50: see page 7", "x" * 300_000]
    out = with_surrogates(spark.createDataFrame([(t, "old") for t in clean],
                                                "text string, replaced string"), "key").collect()
    assert [r.text for r in out] == clean and all(r.replaced == [] for r in out)


def test_a_phone_number_has_one_surrogate_in_every_notation():
    # Made-up numbers.
    for code, notations in {
            "1": ["+14075557710", "+1 (407) 555-7710", "+1 407 555 7710", "+1-407-555-7710",
                  "(407) 555-7710", "407-555-7710"],
            "49": ["+493055501234", "+49 30 5550 1234"],
            "351": ["+351210555123", "+351 210 555 123"]}.items():
        new = [replace_private(f"Call {n}.", b"key")[0] for n in notations]
        assert len({re.sub(r"\D", "", n).removeprefix(code) for n in new}) == 1
        assert all(re.sub(r"\d", "0", a) == re.sub(r"\d", "0", f"Call {b}.") and a != f"Call {b}."
                   for a, b in zip(new, notations))
        assert all(n.startswith(f"Call +{code}") for n in new if "+" in n)


def test_only_numbers_with_a_check_digit_are_cards():
    # Made-up card numbers, then a time stamp, an order number and one with a wrong check digit.
    for card in ("4111111111111111", "5500-0000-0000-0004", "3400 000000 00009"):
        new, spans = replace_private(f"Paid by {card}.", b"key")
        digits = re.sub(r"\D", "", new)
        assert [s["kind"] for s in spans] == ["card"] and card not in new
        assert digits[0] == card[0] and luhn(digits[:-1]) == int(digits[-1])
    for same in ("1700000000008", "1111111111111117", "4111 1111 1111 1112"):
        assert replace_private(f"Number {same}.", b"key") == (f"Number {same}.", [])


def test_surrogates_for_names_without_a_title():
    # Made-up people.
    key = b"key"
    titled, _ = replace_private("Mrs Mary Johnson wrote.", key)
    plain, spans = replace_private("Mary Johnson wrote. Then Johnson left.", key)
    assert plain.startswith(titled.removeprefix("Mrs ")) and "Johnson" not in plain
    assert [s["kind"] for s in spans] == ["name"] * 3
    text, _ = replace_private("The baker met Anna Maria Baker. Baker Street is near.", key)
    assert "Maria" not in text and text.endswith("Baker Street is near.")
    for same in ("Mary went home.", "Rosemary Johnson", "Mark the box. Paul", "xMary Johnson",
                 "_Mary Johnson"):
        assert replace_private(same, key) == (same, [])


def test_toxicity_in_texts_without_spaces():
    # Made-up texts of 600 letters in one piece; those that count as toxic have a made-up insult late.
    rng = random.Random(8)
    texts = []
    for i in range(600):
        text = "".join(chr(0x4E00 + rng.randrange(300)) for _ in range(600))
        at = rng.randrange(210, 380)
        texts.append(text[:at] + "\u9f98\u9f99\u9f9a\u9f9b" + text[at:] if i % 3 == 0 else text)
    toxic = [int(i % 3 == 0) for i in range(600)]
    scorer = train(texts[:400], toxic[:400])
    right = sum((scorer.score(t) >= 0.5) == y for t, y in zip(texts[400:], toxic[400:]))
    assert right >= 190, right


def test_toxicity_on_texts_held_out(spark):
    rng = random.Random(6)
    rows = []
    for i in range(900):  # made-up texts with a made-up insult, misspelt in those held out
        found = words(rng, rng.randrange(20, 200)).split()
        if i % 3 == 0:
            found[rng.randrange(len(found))] = "grumblefoot" if i < 600 else "grumblefooot"
        rows.append((i, " ".join(found), i % 3 == 0))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, None), (-1, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows[:600]] + [(7, None)], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    assert all(0 <= s <= 1 for s in score.values()) and score[None] < 0.5 > score[-1]
    right = sum((score[i] >= 0.7) == y for i, _, y in rows[600:])
    assert right >= 285
    assert len({r.score for r in score_toxicity(docs, labels.limit(0)).collect()}) == 1


@pytest.mark.parametrize("crowd,batch", [(passages.CROWD, 10_000), (1, 7), (1, 10_000), (passages.CROWD, 3)])
def test_passages_like_a_set_of_all_strings(spark, copies, monkeypatch, crowd, batch):
    monkeypatch.setattr(passages, "CROWD", crowd)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    got = defaultdict(list)
    for r in remove_repeated(spark.createDataFrame(copies, DOCS).repartition(5)).collect():
        got[r.doc_id].append((r.n_bytes, bytes(r.kept), [(s.start, s.end) for s in r.removed]))
    want, seen, by_id = defaultdict(list), set(), defaultdict(list)
    for i, text, *_ in copies:
        by_id[i].append((text or "").encode())
    for i in sorted(by_id, key=lambda x: (x is None, x)):
        strings = set()
        for data in by_id[i]:
            gone = bytearray(len(data))
            for k in range(len(data) - 49):
                strings.add(data[k:k + 50])
                if i is not None and data[k:k + 50] in seen:
                    gone[k:k + 50] = b"\1" * 50
            want[i].append((len(data), bytes(c for c, g in zip(data, gone) if not g),
                            [m.span() for m in re.finditer(b"\1+", bytes(gone))]))
        seen |= strings
    assert {i: sorted(v) for i, v in got.items()} == {i: sorted(v) for i, v in want.items()}
    assert remove_repeated(spark.createDataFrame([], DOCS)).collect() == []
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_suffixes_in_the_order_of_their_bytes():
    rng = random.Random(9)
    data = bytes(rng.choice(b"ab\x00\xff") for _ in range(60)) * 9
    starts, group = np.arange(len(data) - 49), np.arange(len(data) - 49) % 2
    order, new = passages.suffix_order(np.frombuffer(data, np.uint8), starts, group)
    strings = [(g, data[i:i + 50]) for i, g in zip(starts.tolist(), group.tolist())]
    assert order.tolist() == sorted(range(len(strings)), key=strings.__getitem__)
    assert new.tolist() == [not i or strings[order[i]] != strings[order[i - 1]] for i in range(len(order))]


def test_near_duplicates_like_comparing_all(spark, copies):
    rows = [r for r in copies if r[0] is not None and r[0] != 3]
    sets = {}
    for i, text, *_ in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(5, len(found))
        sets[i] = {tuple(found[k:k + n]) for k in range(len(found) - n + 1)} if n else set()
    group = {i: i for i in sets}
    for _ in range(8):
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                    group[a] = group[b] = min(group[a], group[b])
    got = group_texts(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        i: (len(sets[i]), group[i]) for i in sets}
    alone = group_texts(spark.createDataFrame([(None, "a b", None, None), (4, None, None, None)], DOCS))
    assert sorted(map(tuple, alone.collect()), key=str) == [(4, 0, 4), (None, 1, None)]
    assert group_texts(spark.createDataFrame([], DOCS)).collect() == []


def test_overlaps_are_exact():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 30_000, rng.integers(1, 4000))) for _ in range(30)]
    assert overlaps(sets).tolist() == [[len(np.intersect1d(a, b)) for b in sets] for a in sets]


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(2)
    points = (rng.normal(size=(20, 16))[rng.integers(0, 20, 3000)] + rng.normal(size=(3000, 16)) / 3)
    points[100:160] = points[100]  # copies: ties go to the smaller id
    rows = [(i, p.tolist(), "mine") for i, p in enumerate(points)]
    odd = [(9000, None, ""), (9001, [0.0] * 16, ""), (9002, [None] * 16, ""), (9100, [1.0], ""),
           (9003, [float("nan")] * 16, ""), (None, points[0].tolist(), "")]
    schema = "vec_id long, embedding array<double>, score string"
    got = defaultdict(list)
    table = spark.createDataFrame(rows + odd, schema)
    for r in nearest(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 3000, 100))
    hits = 0
    for q, found in got.items():
        distance = np.sqrt(((points - points[q]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(3000), distance)) if i != q][:10]
        assert np.allclose([s for _, s in found], [distance[i] for i, _ in found], atol=1e-12)
        hits += len({i for i, _ in found} & set(order))
    assert hits >= 0.9 * 10 * len(got)
    assert [i for i, _ in got[100]] == list(range(101, 111))
    assert nearest(table.limit(0), F.lit(True)).collect() == []


@pytest.mark.parametrize("spread", [0.001, 0.01])
def test_neighbours_inside_a_large_group_of_near_copies(spark, spread):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(6000, 64))
    group = np.arange(0, 6000, 3)
    points[group] = points[0] + spread * rng.normal(size=(2000, 64))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)],
                                  "vec_id long, embedding array<double>")
    got = defaultdict(set)
    for r in nearest(table, F.col("vec_id") % 60 == 0).collect():
        got[r.query_id].add(r.vec_id)
    hits = 0
    for q in range(0, 6000, 60):
        distance = ((points[group] - points[q]) ** 2).sum(1)
        hits += len(got[q] & set(group[np.argsort(distance)[1:11]].tolist()))
    assert hits >= 0.9 * 10 * 100, hits


def test_thousands_of_equally_near_vectors_rank_by_id(spark):
    corners = np.array(np.meshgrid(*[[1.0, 3.0]] * 12)).reshape(12, -1).T
    order = np.random.default_rng(5).permutation(len(corners))
    rows = [(0, [2.0] * 12)] + [(i + 1, corners[at].tolist()) for i, at in enumerate(order)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest(table, F.col("vec_id") == 0, window=1).orderBy("rank").collect()
    assert [r.vec_id for r in got] == list(range(1, 11))
    assert {r.score for r in got} == {np.sqrt(12)}


@pytest.mark.parametrize("n", [6, 12])
def test_neighbours_in_a_small_table(spark, n):
    points = np.random.default_rng(4).normal(size=(n, 8))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)],
                                  "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in nearest(table, F.lit(True)).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    assert got == {q: np.argsort(((points - points[q]) ** 2).sum(1))[1:11].tolist()
                   for q in range(n)}


def test_finished_tasks_give_memory_back(monkeypatch):
    steps, pool = [], pa.default_memory_pool()

    class Pool:
        def release_unused(self):
            steps.append("released")
            pool.release_unused()

    def work(batches):
        yield from batches
        steps.append("done")

    monkeypatch.setattr(pa, "default_memory_pool", Pool)
    assert list(releasing(work)(iter([1, 2]))) == [1, 2]
    assert steps == ["done", "released"]
