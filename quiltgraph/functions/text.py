"""Text expressions shared by the cleaning rules.

Spark's ``trim`` removes only ASCII spaces, and Java's ``\\s`` and ``\\W`` are ASCII unless told
otherwise, so the character classes here are spelled out with Unicode properties. They follow
Python's notion of white space (which also counts the separators U+001C to U+001F) and of word
characters (letters, numbers and the underscore).
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space, as Python's str.isspace() defines it.
WS_CLASS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
# One character that is not a letter, a number or an underscore.
NON_WORD = r"[^\p{L}\p{N}_]"
# One decimal digit of any script.
DIGIT = r"\p{Nd}"
# Any character but a line feed (a regex wildcard in the Python sense).
ANY = r"[^\n]"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, rf"^{WS_CLASS}+|{WS_CLASS}+$", "")


def _digit_table() -> tuple[str, str]:
    """Every decimal digit of every script, with its ASCII value, derived from Unicode data."""
    src, dst = [], []
    for code in range(0x80, sys.maxunicode + 1):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _digit_table()


def ascii_digits(col: Column) -> Column:
    """Rewrite decimal digits of any script as ASCII digits."""
    return F.translate(col, _DIGITS_FROM, _DIGITS_TO)


def split_list(col: Column, sep: str = ";") -> Column:
    """Split a joined list on ``sep`` without trimming; empty pieces stay; null stays null."""
    return F.split(col, "\\" + sep if sep in ".$|()[]{}^?*+\\" else sep, -1)
