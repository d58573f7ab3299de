"""Fill-in-the-middle examples against a plain version, and back to the text."""

import random
import re
from hashlib import sha256

from quiltgraph.llm.fill_middle import fill_in_middle, restore_texts

DOCS = "doc_id long, text string, form string, restored string"


def plain_example(doc_id, text, rate, spm_rate):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    draw = sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(draw[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or h[2] % 100 >= rate or re.search("<[PSM]>", text):
        return len(lines), "plain", text, None, None
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(p) for p in (lines[:a], lines[a:b], lines[b:]))
    out, form = f"<P>{prefix}<S>{suffix}<M>{middle}", "psm"
    if h[3] % 100 < spm_rate:
        out, form = f"<S>{suffix}<P>{prefix}<M>{middle}", "spm"
    return len(lines), form, out, len(prefix), len(middle)


def test_examples_and_their_texts(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(["\n", "\n", "a", "é", "🙂", " b", "\r", "日本"]) for _ in range(rng.randrange(40)))
             for _ in range(400)]
    texts += [None, "", "\n", "no end", "with <S> inside\nand more", "<P", "line\n" * 400_000, "z" * 3_000_000]
    rows = [(i, t, "mine", "mine") for i, t in enumerate(texts)] + [(None, "a\nb", None, None), (3, "c\n", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    for rate, spm_rate in ((100, 50), (60, 0)):
        got = restore_texts(fill_in_middle(docs, rate=rate, spm_rate=spm_rate)).collect()
        assert len(got) == len(rows)
        for r in got:
            assert (r.n_lines, r.form, r.output, r.prefix_chars, r.middle_chars) == plain_example(
                r.doc_id, r.text, rate, spm_rate)
            assert r.output_sha256 == sha256(r.output.encode()).hexdigest()
            assert r.restored == (r.text or "")
            assert r.restored_sha256 == sha256(r.restored.encode()).hexdigest()
    assert {r.form for r in got} == {"psm", "plain"}


def test_empty_table(spark):
    assert restore_texts(fill_in_middle(spark.createDataFrame([], DOCS))).collect() == []
