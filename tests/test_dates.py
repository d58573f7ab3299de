"""Date rules: hand-worked cases and a brute-force comparison over every date in the tables."""

import os
import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quiltgraph.functions.dates import date_rules, with_date_rules

# Hand-worked (raw date, class, canonical text) cases.
CASES = [
    (None, None, None),
    ("s.a.", "OTHER", "s.a."),
    ("1850", "YYYY", "1850"),
    ("  1850\t", "YYYY", "1850"),
    (" 1850 ", "YYYY", "1850"),
    ("[1850]", "YYYY", "1850"),
    ("1850-[1860]", "YYYY", "1850"),
    ("1850, s.a.", "YYYY", "1850"),
    ("1850, s. a.", "YYYY", "1850"),
    ("1850 – 1860", "YYYY-YYYY", "1850-1860"),
    ("1850, 1860, 1870", "YYYY-YYYY", "1850-1860"),
    ("0850-0860", "YYYY-YYYY", "850-860"),
    ("1850-55", "YYYY-YYYY", "1850-1855"),
    ("1850-55, s.a.", "YYYY-YYYY", "1850-1855"),
    ("1899-01", "YYYY-YYYY", "1899-1801"),
    ("1850-03-04 00:00:00", "YYYY.MM.DD", "04-03-1850"),
    ("1850.3.4", "YYYY.MM.DD", "04-03-1850"),
    ("1850/3/4", "YYYY.MM.DD", "04-03-1850"),
    ("1850\\3\\4", "YYYY.MM.DD", "04-03-1850"),
    ("1850-00-00", "YYYY", "1850"),
    ("1850-02-30", "YYYY", "1850"),
    ("1900-02-29", "YYYY", "1900"),
    ("1904-02-29", "YYYY.MM.DD", "29-02-1904"),
    ("1850-3/4", "YYYY", "1850"),
    ("0000-01-01", "YYYY", "0000"),
    ("4.3.1850", "YYYY.MM.DD", "04-03-1850"),
    ("0.0.1850", "YYYY", "0.0.1850"),
    ("31.4.1828", "YYYY", "31.4.1828"),
    ("1850 3 4", "OTHER", "1850 3 4"),
    ("1850 00:00:00", "OTHER", "1850"),
    ("1850ä1860", "OTHER", "1850ä1860"),
    ("04-03-1850", "OTHER", "04-03-1850"),
    ("", "OTHER", ""),
]


def brute_force(raw):
    """An independent, per-value statement of the rules with Python's Unicode regexes."""
    if raw is None:
        return None, None
    w = raw.strip()
    if not re.search(r"\d", w):
        return "OTHER", w
    if re.fullmatch(r"\d{4}", w):
        return "YYYY", w
    if re.search(r"\[\d{4}\]\Z", w):
        return "YYYY", re.search(r"\d{4}", w).group()
    if re.match(r"\d{4},\s*s[^\n]a[^\n]", w) or re.match(r"\d{4},\s*s[^\n] a[^\n]", w):
        return "YYYY", w[:4]
    m = re.match(r"(\d{4})\s*\W\s*(\d{4})", w)
    if m:
        return "YYYY-YYYY", f"{int(m.group(1))}-{int(m.group(2))}"
    m = re.fullmatch(r"(\d{4})\s*\W\s*(\d{2})(?:,\s*s[^\n]a[^\n])?", w)
    if m:
        return "YYYY-YYYY", f"{int(m.group(1))}-{int(m.group(1)[:2] + m.group(2))}"
    w2 = w.replace(" 00:00:00", "")

    def valid(y, mo, d):
        try:
            return int(y) >= 1 and date(int(y), int(mo), int(d)) is not None
        except ValueError:
            return False

    m = re.fullmatch(r"(\d{4})(\W)(\d{1,2})(\W)(\d{1,2})", w2)
    if m:
        y, s1, mo, s2, d = m.groups()
        if s1 == s2 and s1 in "-./\\" and valid(y, mo, d):
            return "YYYY.MM.DD", f"{int(d):02d}-{int(mo):02d}-{y}"
        if any(c in w2 for c in "-./\\"):
            return "YYYY", w2[:4]
    m = re.fullmatch(r"(\d{1,2})\.(\d{1,2})\.(\d{4})", w2)
    if m:
        d, mo, y = m.groups()
        if valid(y, mo, d):
            return "YYYY.MM.DD", f"{int(d):02d}-{int(mo):02d}-{y}"
        return "YYYY", w2
    return "OTHER", w2


def _apply(spark, values, staged=False):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, raw string")
    if staged:
        out = with_date_rules(df, "raw").select("i", "date_type", F.col("_date_text").alias("date"))
    else:
        out = df.select("i", date_rules(F.col("raw")).alias("r")).select("i", "r.date_type", "r.date")
    by_i = {r["i"]: (r["date_type"], r["date"]) for r in out.collect()}
    return [by_i[i] for i in range(len(values))]


@pytest.mark.parametrize("staged", [False, True])
def test_hand_cases(spark, staged):
    got = _apply(spark, [c[0] for c in CASES], staged)
    for (raw, kind, text), (gk, gt) in zip(CASES, got):
        assert (gk, gt) == (kind, text), raw


def test_brute_force_agrees_on_hand_cases():
    for raw, kind, text in CASES:
        assert brute_force(raw) == (kind, text), raw


@pytest.mark.parametrize("staged", [False, True])
@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_every_stored_date(spark, data_root, folder, staged):
    path = os.path.join(data_root, folder, "letter_rows.parquet")
    values = sorted({v for v in pq.read_table(path, columns=["date"]).column("date").to_pylist()
                     if v is not None})
    got = _apply(spark, values, staged)
    bad = [(v, g, brute_force(v)) for v, g in zip(values, got) if g != brute_force(v)]
    assert not bad, bad[:10]
