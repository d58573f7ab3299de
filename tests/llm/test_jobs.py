"""The corpus jobs and the pipeline over small tables that the test writes, against plain versions."""

import binascii
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quiltgraph.llm import queries


def prose(rng, n):
    return " ".join(f"word{rng.randrange(3000)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts by id: copies, a shared passage, a very long one, and odd ones."""
    rng = random.Random(12)
    passage = prose(rng, 60)
    out = {i: prose(rng, rng.randrange(60, 200)) for i in range(60)}
    out |= {i: out[i - 60] for i in range(60, 70)}
    out |= {i: f"{prose(rng, 80)}\n{passage}\n{prose(rng, 80)}" for i in range(70, 76)}
    return out | {76: None, 77: "", 78: "short", 79: prose(rng, 300_000)}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", f"site{i % 3}", len(t or ""), f"mine {i}", -i, [i]) for i, t in texts.items()]
    spark.createDataFrame(
        rows + rows[:3], "doc_id long, text string, lang string, source string, n_chars long, "
        "kept string, size long, n_words array<long>").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, i % 2) for i in range(60)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{path}/labels.parquet")
    return path


def sha(data):
    return hashlib.sha256(data).hexdigest()


def test_token_digests(spark, folder, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = {r.doc_id: r for r in queries.encode_documents(spark, folder).collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (got[i].n_tokens, got[i].ids_sha256) == (len(ids), sha(np.array(ids, "<u4").tobytes()))
        assert got[i].decoded_sha256 == sha((text or "").encode())


def test_digests_of_what_is_left_without_repeats(spark, folder, texts):
    seen = set()
    got = {r.doc_id: r for r in queries.remove_repeats(spark, folder).collect()}
    for i, text in texts.items():
        data = (text or "").encode()
        gone, strings = bytearray(len(data)), {data[k:k + 50] for k in range(len(data) - 49)}
        if not strings.isdisjoint(seen):
            for k in range(len(data) - 49):
                if data[k:k + 50] in seen:
                    gone[k:k + 50] = b"\1" * 50
        seen |= strings
        kept = bytes(c for c, g in zip(data, gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed) == (len(data), sum(gone))
        assert got[i].kept_sha256 == sha(kept)


def test_held_out_documents(spark, folder):
    for r in queries.score_toxicity(spark, folder).collect():
        assert r.held_out == (binascii.crc32(str(r.doc_id).encode()) % 3 == 1)
        assert r.predicted == int(r.score >= 0.7) and 0 <= r.score <= 1


def test_groups_of_copies(spark, folder, texts):
    for r in queries.group_near_duplicates(spark, folder).collect():
        assert r.component_id == (r.doc_id - 60 if 60 <= r.doc_id < 70 else r.doc_id)
        assert r.kept == (r.doc_id == r.component_id)


def test_pipeline_keeps_clean_documents_and_further_columns(spark, folder, texts):
    rows = corpus_pipeline.run(spark, folder).collect()
    copies = Counter(r.doc_id for r in rows)
    # Short and empty texts fail the quality rules, and of copies the first one stays.
    assert set(copies) <= set(range(60)) | set(range(70, 76)) | {79}
    assert max(copies.values()) <= 2
    for r in rows:
        assert (r.kept, r.size, r.n_words) == (f"mine {r.doc_id}", -r.doc_id, [r.doc_id])
        assert r.decodes and r.text == texts[r.doc_id] and r.n_tokens == len(r.tokens) // 4


def test_filtering_stages_one_by_one(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.drop_low_quality(spark, docs, folder)
    assert good.columns == docs.columns
    assert {r.doc_id for r in good.collect()} == set(texts) - {76, 77, 78}
    single = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert single.columns == docs.columns
    assert sorted(r.doc_id for r in single.select("doc_id").collect()) == sorted(
        set(texts) - set(range(60, 70)))
