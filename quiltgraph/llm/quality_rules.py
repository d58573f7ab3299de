"""Reject low-quality texts by rules whose cutoffs are proven on labelled documents.

A rule rejects a text when one of its measures lies too far above what is usual in the text's
stratum (language). All rules of a stratum share one cutoff on the way from the usual value to 1,
so the cutoff sets form one sequence from mild to strict. A set is accepted only if, on the
labelled good documents, an exact binomial test shows that its rules together reject at most the
allowed share of good documents. The error probability is divided among the strata (Bonferroni);
within one stratum, the first failure ends the search, which needs no further correction. The
usual value is what 95 % of good documents do not exceed, taken from a tenth of them that has no
part in the tests. A stratum with too few labels proves nothing, so there no rule rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quiltgraph.llm.common import GAP, stored, words

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
VERDICT = ["base_failed", "kept", "rejected_by"]
#: Measures that rules compare with a cutoff; all lie between 0 and 1, and high values are bad.
RATES = {
    "symbol_rate": "n_symbols / (n_symbols + n_words)",
    "repeat_rate": "n_repeat_words / n_words",
    "dup_line_rate": "n_dup_lines / (n_dup_lines + n_words / 10)",
    "long_word_rate": "1 - 1 / (1 + word_chars / n_words / 8)",
}
#: Steps from the usual value of a measure to 1; one in USUAL good documents tells what is usual.
STEPS, USUAL = 100, 10


def with_repeat_words(found: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words of ``_words`` in 3-word windows that occur at least twice.

    Each step is a column of its own: an array that a lambda looks into is then built once for
    each text, not once for each element.
    """
    def same(x: Column, j: Column) -> Column:
        return F.coalesce(F.get("_placed", j)["h"] == x["h"], F.lit(False))

    last = F.greatest(F.size("_words") - 2, F.lit(0))
    return (found
            .withColumn("_windows", F.transform(
                F.slice("_words", 1, last),
                lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))))
            .withColumn("_placed", F.when(
                F.size(F.array_distinct("_windows")) < F.size("_windows"),
                F.array_sort(F.transform("_windows",
                                         lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
            .withColumn("_starts", F.array_sort(F.transform(
                F.filter("_placed", lambda x, j: same(x, j - 1) | same(x, j + 1)),
                lambda x: x["i"])))
            .withColumn("n_repeat_words", F.coalesce(F.aggregate(
                "_starts", F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
                lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"),
                                      i.alias("last")),
                lambda a: a["n"]), F.lit(0)).cast("long"))
            .drop("_windows", "_placed", "_starts"))


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures of each whole text as whole numbers (all 0 for a null or blank text).

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the lines with a word that equal an earlier line, and ``n_repeat_words`` the
    words in 3-word windows found more than once. Columns with these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\f\r")) != "")
    values = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.regexp_replace(text, GAP, "")),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
    }
    found = docs.withColumns({"_words": words(F.col(text_col)), "_lines": lines})
    return (with_repeat_words(found).withColumns({k: v.cast("long") for k, v in values.items()})
            .drop("_words", "_lines"))


def log_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series at n + 8, exact to about 1e-11."""
    x = n + F.lit(8.0)
    series = (x * F.log(x) - x + F.log(x * 6.283185307179586) / 2 + 1 / (12 * x)
              - 1 / (360 * x * x * x) + 1 / (1260 * x * x * x * x * x))
    for i in range(1, 9):
        series = series - F.log(n + F.lit(float(i)))
    return series


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Probability of at most ``k`` hits in ``n`` draws with chance ``p``, for ``k`` below n p.

    The terms are summed from the largest, at ``k``, down to where they no longer matter.
    """
    odds = F.lit((1 - p) / p)
    largest = (log_factorial(n) - log_factorial(k) - log_factorial(n - k)
               + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)))
    reach = F.least(k, (F.sqrt(k.cast("double")) * 12 + 60).cast("long"))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))
    total = F.aggregate(
        F.sequence(F.lit(0).cast("long"), reach), start,
        lambda a, i: F.when(i == 0, a).otherwise(F.struct(
            (a["term"] * (k - i + 1) / (n - k + i) * odds).alias("term"),
            (a["sum"] + a["term"] * (k - i + 1) / (n - k + i) * odds).alias("sum"))),
        lambda a: a["sum"])
    return F.exp(largest) * total


def steps_above(name: str) -> Column:
    """Whole steps that a text's rate lies above the usual one in the map ``usual``."""
    usual = F.col("usual")[name]
    return F.floor((F.expr(RATES[name]) - usual) / (1 - usual) * STEPS).cast("int")


def choose_cutoffs(good: DataFrame, allowed: float, error: float) -> DataFrame:
    """``(of, usual, cutoff)`` for each stratum ``of`` in which a cutoff is proven.

    ``good`` has ``_id``, ``_stratum`` and the measures, one row for each labelled good document.
    Rules reject texts that lie ``cutoff`` steps or more above ``usual``. With probability
    ``1 - error``, in every stratum they together reject at most the share ``allowed`` of its good
    documents.
    """
    tells = F.pmod(F.xxhash64(F.lit("usual"), "_id"), F.lit(USUAL)) == 0
    # Cut to three digits, so that a percentile keeps few values in memory and stays below 1.
    usual = good.filter(tells).groupBy(F.col("_stratum").alias("of")).agg(F.create_map(*[
        x for name, rate in RATES.items()
        for x in (F.lit(name), F.percentile(F.floor(F.expr(rate) * 1000) / 1000, 0.95))
    ]).alias("usual"))
    counts = (good.filter(~tells)
              .join(F.broadcast(usual), F.col("_stratum").eqNullSafe(F.col("of")))
              .groupBy("of", F.greatest(F.lit(0), *map(steps_above, RATES)).alias("step"))
              .agg(F.count(F.lit(1)).alias("n")))
    each = Window.partitionBy("of")
    n_tests = usual.agg(F.count(F.lit(1)).alias("tests"))
    # The mildest cutoff above a value rejects what lies above it: only steps where documents lie
    # change the count, so a cutoff just above each such step stands for all up to the next.
    down = each.orderBy(F.desc("step"))
    tested = (counts.withColumn("total", F.sum("n").over(each))
              .withColumn("rejected", F.sum("n").over(down) - F.col("n"))
              .crossJoin(F.broadcast(n_tests))
              .withColumn("proven", F.when(F.col("rejected") >= F.col("total") * allowed, False)
                          .otherwise(binomial_tail(F.col("rejected"), F.col("total"), allowed)
                                     <= F.lit(error) / F.col("tests")))
              .withColumn("failed", F.max((~F.col("proven")).cast("int")).over(down)))
    proven = (tested.filter("failed = 0").groupBy(F.col("of").alias("_of"))
              .agg((F.min("step") + 1).alias("cutoff")))
    return usual.join(proven, F.col("of").eqNullSafe(F.col("_of"))).drop("_of")


def judge_quality(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None,
                  allowed: float = 0.02, error: float = 0.05, id_col: str = "doc_id",
                  text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """Measure every document and decide whether it is kept: one row for each row of ``docs``.

    Returns the columns ``keep`` (``id_col`` alone by default), the measures, ``base_failed``
    (fewer than 50 words, or more than half of them in repeated windows), ``rejected_by`` (the
    rules that reject the text) and ``kept``. ``labels`` has ``(id_col, quality)``; 1 marks a good
    document. The allowed share of rejected good documents holds for all rules together. A null
    stratum is a stratum of its own; a text labelled both ways counts as bad, and so not at all.
    Texts are measured once and stored with the columns asked for.
    """
    keep = keep or [id_col]
    packed = docs.select(F.struct(*keep).alias("_doc"), F.col(id_col).alias("_id"),
                         F.col(text_col).alias("_text"), F.col(stratum_col).alias("_stratum"))
    measured = stored(measure(packed, "_text").drop("_text").withColumn("base_failed", F.expr(
        "n_words < 50 or 100 * n_repeat_words > 50 * n_words")), "text-measures")
    good = (labels.filter("quality is not null").groupBy(F.col(id_col).alias("_id"))
            .agg(F.min("quality").alias("q")).filter("q = 1")
            .join(measured.filter("not base_failed").drop("_doc"), "_id"))
    judged = measured.join(F.broadcast(choose_cutoffs(good, allowed, error)),
                           F.col("_stratum").eqNullSafe(F.col("of")), "left")
    hits = F.array_compact(F.array(*[
        F.when(steps_above(name) >= F.col("cutoff"), F.lit(name)) for name in RATES]))
    return (judged.withColumn("rejected_by", F.when(F.col("base_failed"), F.array().cast(
                "array<string>")).otherwise(hits))
            .withColumn("kept", ~F.col("base_failed") & (F.size("rejected_by") == 0))
            .select(*[F.col("_doc")[c].alias(c) for c in keep if c not in (*MEASURES, *VERDICT)],
                    *MEASURES, *VERDICT))
