import random
import re
from collections import Counter
from math import comb

from pyspark.sql import functions as F

from quiltgraph.llm.quality_rules import binomial_tail, judge_quality, measure

TEXTS = [None, "", " \n\t", "a", "a b", "a b c", "a b c a b c", "x x x x x", "a\nb\na\n\n \n \nb ",
         "# * $ &|<> %%", "a\x0bb\x0cc\x85d\u00a0e", "é è\r\né è\r\n", "a b c d a b c e b c d"]


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1
             for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(again))


def test_measures_like_plain_counting(spark):
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choice(["a ", "b ", "cc ", "\n", "#"]) for _ in range(n))
                     for n in range(0, 400, 7)] + ["long text " * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in measure(docs).collect():
        assert brute(r.text) == (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines,
                                 r.n_repeat_words), r.text


def test_binomial_tail_is_exact(spark):
    cases = [(k, n, p) for n in (1, 7, 60, 900) for p in (0.01, 0.2)
             for k in (0, 1, 3, 100) if k < n * p]
    for p in (0.01, 0.2):
        rows = [(k, n) for k, n, q in cases if q == p]
        df = spark.createDataFrame(rows, "k long, n long")
        for k, n, got in df.select("k", "n", binomial_tail(F.col("k"), F.col("n"), p)).collect():
            want = sum(comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1))
            assert abs(got - want) < 1e-9 * want + 1e-300


def test_rejects_junk_and_spares_good_texts(spark):
    # Made-up prose and junk; one stratum has too few labels to prove any cutoff.
    rng = random.Random(2)

    def prose(mark):
        return " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(900)}{mark}" for _ in range(80))
    docs = [(i, prose("###" if i % 10 == 0 else ""), "few" if i > 3960 else None, "mine")
            for i in range(4000)]
    docs += [(9000, None, None, None), (9001, "short", None, None), (None, prose(""), None, None)]
    labels = [(i, int(i % 10 != 0)) for i in range(0, 4000)] + [(3, None), (None, 1)]
    got = judge_quality(spark.createDataFrame(docs, "doc_id int, text string, lang string, kept string"),
                        spark.createDataFrame(labels, "doc_id int, quality int")).collect()
    assert len(got) == len(docs)
    by_id = {r.doc_id: r for r in got}
    assert all(by_id[i].kept == (i % 10 != 0 or i > 3960) for i in range(4000))
    assert by_id[9000].base_failed and by_id[9001].base_failed and not by_id[9000].kept


def test_rules_in_languages_with_few_labels(spark):
    # Made-up prose in four languages with 300 good labels each, and junk full of symbols.
    rng = random.Random(3)

    def text(i):
        mark = "#" if i % 11 == 0 else ""
        return " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(900)}{mark}" for _ in range(80))
    docs = [(i, text(i), "abcd"[i % 4]) for i in range(1320)]
    labels = [(i, int(i % 11 != 0)) for i in range(1320)]
    got = judge_quality(spark.createDataFrame(docs, "doc_id int, text string, lang string"),
                        spark.createDataFrame(labels, "doc_id int, quality int")).collect()
    assert not [r.doc_id for r in got if r.doc_id % 11 == 0 and r.kept]
    assert sum(r.kept for r in got) >= 0.98 * 1200


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id int, text string, lang string")
    labels = spark.createDataFrame([], "doc_id int, quality int")
    assert judge_quality(docs, labels).collect() == []
    one = spark.createDataFrame([(1, "word%d " * 60 % tuple(range(60)), "en")], docs.schema)
    assert judge_quality(one, labels).first().kept
