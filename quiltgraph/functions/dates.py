"""Precision class and canonical text of free-text sending dates.

Catalogues write the same sending date in many notations (``4.3.1850``, ``1850-03-04 00:00:00``,
``[1850]``, ``1850-55``, ``s.a.``). ``date_rules`` turns the raw text into a precision class and
a canonical text in one pass of built-in expressions, so records from different sources compare
equal and no Python runs per row.

Rules, applied to the text with outer white space removed; the first that matches wins:

1. null                                   -> class null, text null
2. no digit                               -> OTHER, text as is
3. exactly four digits                    -> YYYY, text as is
4. ends with ``[dddd]``                   -> YYYY, the first four-digit run of the text
5. ``dddd,`` spaces, ``s?a?`` or ``s? a?`` -> YYYY, the four digits (``?`` is any character)
6. ``dddd`` spaces, separator, spaces, ``dddd``, anything after
                                          -> YYYY-YYYY, both years as numbers, joined by ``-``
7. ``dddd`` spaces, separator, spaces, ``dd``, optionally ``, s?a?``, nothing after
                                          -> YYYY-YYYY, the end year takes the start's century
   From here on, every `` 00:00:00`` is deleted first.
8. ``dddd W d W d`` (one or two digits), both W the same one of ``- . / \\``, a valid date
                                          -> YYYY.MM.DD, text ``dd-MM-yyyy``
9. the same shape otherwise, containing one of ``- . / \\``
                                          -> YYYY, the first four characters
10. ``d.d.dddd``, a valid date             -> YYYY.MM.DD, text ``dd-MM-yyyy``
11. ``d.d.dddd``, not a valid date         -> YYYY, text unchanged
12. anything else                         -> OTHER, text unchanged

The rewrite is not idempotent (``04-03-1850`` is rule 12), so both outputs are derived from the
raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiltgraph.functions.text import ANY, DIGIT, NON_WORD, WS_CLASS, ascii_digits, strip_unicode
from quiltgraph.params import DAY, OTHER, RANGE, YEAR

D4 = DIGIT + "{4}"
S = WS_CLASS + "*"
SA = f"s{ANY}a{ANY}"
SPACED_SA = f"s{ANY} a{ANY}"

RX_YEAR = f"^{D4}$"
RX_BRACKET = rf"\[{D4}\]$"
RX_SA = f"^{D4},{S}(?:{SA}|{SPACED_SA})"
RX_RANGE4 = f"^({D4}){S}{NON_WORD}{S}({D4})"
RX_RANGE2 = f"^({D4}){S}{NON_WORD}{S}({DIGIT}{{2}})(?:,{S}{SA})?$"
RX_YMD = f"^({D4})({NON_WORD})({DIGIT}{{1,2}})({NON_WORD})({DIGIT}{{1,2}})$"
RX_DMY = rf"^({DIGIT}{{1,2}})\.({DIGIT}{{1,2}})\.({D4})$"
FULL_DATE_SEPARATORS = r"[-./\\]"


def _number_text(digits: Column) -> Column:
    """A run of digits as a number without leading zeros, as text."""
    return ascii_digits(digits).try_cast("int").cast("string")


def _valid_day(year: Column, month: Column, day: Column) -> Column:
    """True when the parts form a real calendar date with year at least 1."""
    y, m, d = ascii_digits(year), ascii_digits(month), ascii_digits(day)
    text = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd").isNotNull() & (y.try_cast("int") >= 1)


def _day_first(year: Column, month: Column, day: Column) -> Column:
    return F.concat_ws("-", F.lpad(ascii_digits(day), 2, "0"), F.lpad(ascii_digits(month), 2, "0"),
                       ascii_digits(year))


def date_rules(raw: Column) -> Column:
    """Struct ``(date_type, date)`` for a raw free-text date column (see the module rules).

    A single expression, convenient on small data; ``with_date_rules`` is the staged form that
    evaluates every regular expression at most once per row.
    """
    w = strip_unicode(raw)
    w2 = F.regexp_replace(w, " 00:00:00", "")
    return _outputs(_rule_index(raw, w, w2), w, w2)


def _rule_index(raw: Column, w: Column, w2: Column) -> Column:
    """Number of the first matching rule (1-12), tested in order and lazily."""
    y, sep1, mo, sep2, dy = [F.regexp_extract(w2, RX_YMD, i) for i in range(1, 6)]
    ymd_valid = ((sep1 == sep2) & sep1.rlike(f"^{FULL_DATE_SEPARATORS}$")
                 & _valid_day(y, mo, dy))
    dd, mm, yy = [F.regexp_extract(w2, RX_DMY, i) for i in range(1, 4)]
    return (F.when(raw.isNull(), 1)
            .when(~w.rlike(DIGIT), 2)
            .when(w.rlike(RX_YEAR), 3)
            .when(w.rlike(RX_BRACKET), 4)
            .when(w.rlike(RX_SA), 5)
            .when(w.rlike(RX_RANGE4), 6)
            .when(w.rlike(RX_RANGE2), 7)
            .when(w2.rlike(RX_YMD) & ymd_valid, 8)
            .when(w2.rlike(RX_YMD) & w2.rlike(FULL_DATE_SEPARATORS), 9)
            .when(w2.rlike(RX_DMY) & _valid_day(yy, mm, dd), 10)
            .when(w2.rlike(RX_DMY), 11)
            .otherwise(12))


def _outputs(rule: Column, w: Column, w2: Column) -> Column:
    """Struct ``(date_type, date)`` for a rule number; extractions run only in their branch."""
    r4_a, r4_b = F.regexp_extract(w, RX_RANGE4, 1), F.regexp_extract(w, RX_RANGE4, 2)
    r2_a, r2_b = F.regexp_extract(w, RX_RANGE2, 1), F.regexp_extract(w, RX_RANGE2, 2)
    end2 = F.concat(F.substring(r2_a, 1, 2), r2_b)
    y, mo, dy = (F.regexp_extract(w2, RX_YMD, i) for i in (1, 3, 5))
    dd, mm, yy = (F.regexp_extract(w2, RX_DMY, i) for i in range(1, 4))
    kind = (F.when(rule == 1, F.lit(None).cast("string"))
            .when(rule.isin(2, 12), F.lit(OTHER))
            .when(rule.isin(3, 4, 5, 9, 11), F.lit(YEAR))
            .when(rule.isin(6, 7), F.lit(RANGE))
            .otherwise(F.lit(DAY)))
    text = (F.when(rule == 1, F.lit(None).cast("string"))
            .when(rule.isin(2, 3), w)
            .when(rule == 4, F.regexp_extract(w, f"({D4})", 1))
            .when(rule == 5, F.substring(w, 1, 4))
            .when(rule == 6, F.concat_ws("-", _number_text(r4_a), _number_text(r4_b)))
            .when(rule == 7, F.concat_ws("-", _number_text(r2_a), _number_text(end2)))
            .when(rule == 8, _day_first(y, mo, dy))
            .when(rule == 9, F.substring(w2, 1, 4))
            .when(rule == 10, _day_first(yy, mm, dd))
            .otherwise(w2))
    return F.struct(kind.alias("date_type"), text.alias("date"))


def with_date_rules(df: DataFrame, raw: str = "date", type_col: str = "date_type",
                    text_col: str = "_date_text") -> DataFrame:
    """Add the precision class and canonical text of ``raw`` as two columns.

    The stripped text, its time-less form and the rule number are separate projections, so
    each is computed once per row; the outputs come from a one-row generator, so a later filter
    on the class is not pushed beneath it and evaluated a second time.
    """
    staged = df.withColumn("_dr_w", strip_unicode(F.col(raw)))
    staged = staged.withColumn("_dr_w2", F.regexp_replace(F.col("_dr_w"), " 00:00:00", ""))
    staged = staged.withColumn("_dr_rule", _rule_index(F.col(raw), F.col("_dr_w"), F.col("_dr_w2")))
    out = _outputs(F.col("_dr_rule"), F.col("_dr_w"), F.col("_dr_w2"))
    generated = staged.select("*", F.inline(F.array(out)).alias(type_col, text_col))
    return generated.drop("_dr_w", "_dr_w2", "_dr_rule")
