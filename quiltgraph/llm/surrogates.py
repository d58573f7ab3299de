"""Replace personal data by surrogates of the same kind, script and format.

A surrogate is made by a keyed permutation of all values of one format: digits become digits,
letters become letters of the same script and case, separators stay. Two different values can
therefore never meet in one surrogate, and a value has the same surrogate in every document and
in every notation, without any table of what was seen. Without the key nobody can go back.
Given names move within a list of their gender and script.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters that replace one another. In names, vowels and consonants keep apart.
VOWELS = ["aeiou", "áàâäéèêëíïîóôöúùûü", "αεηιουω", "аеиоуыэюя"]
CONSONANTS = ["bcdfghjklmnpqrstvwxyz", "çñß", "βγδζθκλμνξπρστφχψ", "бвгджзйклмнпрстфхцчшщ"]
LETTERS = [v + c for v, c in zip(VOWELS, CONSONANTS)]
DIGITS, HEX = "0123456789", "0123456789abcdef"

#: Titles that announce a person's name, with the gender they tell.
TITLES = {"Mr": "m", "Herr": "m", "Herrn": "m", "Señor": "m", "Monsieur": "m", "Господин": "m",
          "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f", "Señora": "f", "Madame": "f",
          "Госпожа": "f"}
#: Common given names by gender and script.
GIVEN = {
    ("m", 0): "James John Robert Michael William David Thomas Charles Daniel Paul Mark Peter "
              "Hans Karl Jean Pierre Luis Carlos Juan Pablo".split(),
    ("f", 0): "Mary Anna Linda Susan Sarah Karen Lisa Nancy Emma Julia Laura Alice "
              "Greta Ursula Marie Claire Carmen Elena Lucia Rosa".split(),
    ("m", 3): "Иван Пётр Алексей Дмитрий Сергей Андрей Николай Михаил Павел Борис".split(),
    ("f", 3): "Анна Мария Елена Ольга Татьяна Наталья Ирина Светлана Вера Нина".split(),
}

PRIVATE = re.compile(r"""
    (?P<secret>(?i:\b(?:token|secret|password|passwd|api[_-]?key)\b)["']?\s{0,3}[=:]\s{0,3}["']?
        (?P<value>[^\s"'<>]{8,}))
  | (?P<email>(?<![\w.+%-])[\w.+%-]++@[\w-]+(?:\.[\w-]+)+)
  | (?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\.?\d))
  | (?P<card>(?<![\d.,-])(?:\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{4}
        |\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19})(?![.,-]?\d))
  | (?P<phone>(?<![\w.,+-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![.,-]?\d)
        |(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d))
  | (?P<id>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))
""", re.X)
KINDS = ("secret", "email", "ip", "card", "phone", "id")
NAME = re.compile(r"\b(" + "|".join(TITLES) + r")\b\.?((?: [^\W\d_]+(?:-[^\W\d_]+)?){1,3})")
#: A given name of GIVEN, or several, and the word after it. Starts with letters, which Python finds
#: fast; whether a word starts there is checked on each match.
LISTED = "(?:" + "|".join(n for names in GIVEN.values() for n in names) + ")"
PERSON = re.compile(rf"{LISTED}(?: {LISTED})* [^\W\d_]{{2,}}(?:-[^\W\d_]+)?")
WORD = re.compile(r"\b[^\W\d_]+(?:-[^\W\d_]+)?\b")
TRIGGER = re.compile(r"[@\d=:]")
#: Country calling codes of one and two digits; all others have three.
CALLING_CODE = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
ROUNDS = 8


def permute(symbols: list[int], sizes: list[int], key: bytes, kind: str) -> list[int]:
    """A keyed one-to-one map among all rows of symbols with ``symbols[i] < sizes[i]``.

    The row is cut into two numbers, and each is shifted in turn by a keyed hash of the other, as
    in a Feistel cipher.
    """
    half = (len(sizes) + 1) // 2
    sides, limits = [0, 0], [1, 1]
    for i, (x, n) in enumerate(zip(symbols, sizes)):
        side = int(i >= half)
        sides[side], limits[side] = sides[side] * n + x, limits[side] * n
    shape = f"{kind} {sizes}".encode()
    width = max(limits).bit_length() // 8 + 9
    for r in range(ROUNDS):
        side = r % 2
        told = b"%d %x " % (r, sides[1 - side]) + shape
        shift = int.from_bytes(hashlib.shake_256(key + told).digest(width), "big")
        sides[side] = (sides[side] + shift) % limits[side]
    out = []
    for i in range(len(sizes) - 1, -1, -1):
        side = int(i >= half)
        sides[side], x = divmod(sides[side], sizes[i])
        out.append(x)
    return out[::-1]


def disguise(value: str, alphabets: list[str], key: bytes, kind: str) -> str:
    """Permute the characters that lie in ``alphabets``; others and upper case stay in place."""
    low = [c.lower() if len(c.lower()) == 1 else c for c in value]
    places = [(i, a) for i, c in enumerate(low) for a in alphabets if c in a]
    if not places:
        return value
    new = permute([a.index(low[i]) for i, a in places], [len(a) for _, a in places], key, kind)
    out = list(value)
    for (i, a), x in zip(places, new):
        c = a[x]
        out[i] = c.upper() if value[i] != low[i] and len(c.upper()) == 1 else c
    return "".join(out)


def luhn(digits: str) -> int:
    """Check digit that belongs after ``digits`` in a card number."""
    doubled = (int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits)))
    return -sum(x // 10 + x % 10 for x in doubled) % 10


def is_card(digits: str) -> bool:
    """True for a payment card's number: its first digit, length and check digit fit."""
    return (digits[0] in "23456" and (len(digits) > 13 or digits[0] == "4")
            and luhn(digits[:-1]) == int(digits[-1]))


@lru_cache(maxsize=100_000)
def surrogate(kind: str, value: str, key: bytes) -> str:
    """The surrogate of one value; kinds are the group names of PRIVATE."""
    if kind == "email":
        user, _, host = value.rpartition("@")
        *names, top = host.split(".")
        names = [disguise(n, [*LETTERS, DIGITS], key, "host") for n in names]
        return disguise(user, [*LETTERS, DIGITS], key, "user") + "@" + ".".join([*names, top])
    if kind == "ip":
        return ".".join(map(str, permute([int(x) for x in value.split(".")], [256] * 4, key, kind)))
    if kind == "secret":
        hexes = set(value.lower()) <= set(HEX)
        if hexes:
            new = disguise(value.lower(), [HEX], key, kind)
            return new.upper() if value.isupper() else new
        return disguise(value, [*LETTERS, DIGITS], key, kind)
    digits = re.sub(r"\D", "", value)
    kept = int(kind == "card")  # the card's network, or the country that a phone number names
    if value.startswith("+"):
        kept = CALLING_CODE.match(digits).end()
    body = digits[kept:-1] if kind == "card" else digits[kept:]
    new = digits[:kept] + "".join(map(str, permute(list(map(int, body)), [10] * len(body), key, kind)))
    if kind == "card":
        new += str(luhn(new))
    turn = iter(new)
    return re.sub(r"\d", lambda _: next(turn), value)


@lru_cache(maxsize=100_000)
def name_surrogate(name: str, gender: str, key: bytes) -> str:
    """A name of the same gender and script for a given name in GIVEN, else one of like letters."""
    for (of, script), names in GIVEN.items():
        if name in names:
            order = sorted(names, key=lambda n: hashlib.sha256(key + n.encode()).digest())
            return order[(order.index(name) + 1) % len(order)]
    listed = {n for names in GIVEN.values() for n in names}
    new = disguise(name, VOWELS + CONSONANTS, key, "name")
    while new in listed:  # taken by a listed name: go on until free, which keeps names distinct
        new = disguise(new, VOWELS + CONSONANTS, key, "name")
    return new


def replace_private(text: str, key: bytes) -> tuple[str, list[dict]]:
    """The text with surrogates, and the kind and place of each in the new text."""
    found = []
    if TRIGGER.search(text):
        for m in PRIVATE.finditer(text):
            kind = next(k for k in KINDS if m[k])
            if kind == "card" and not is_card(re.sub(r"\D", "", m[0])):
                continue
            start, end = m.span("value" if kind == "secret" else kind)
            found.append((start, end, kind, surrogate(kind, text[start:end], key)))
    names = {}
    if any(t in text for t in TITLES):
        for m in NAME.finditer(text):
            for word in m[2].split():
                if not word[0].isupper():
                    break
                names.setdefault(word, TITLES[m[1]])
    people = [m for m in PERSON.finditer(text) if WORD.match(text, m.start())]
    plain = set(WORD.findall(text)) if people else set()
    for m in people:
        full = list(takewhile(lambda w: w[0][0].isupper(), WORD.finditer(text, *m.span())))
        gender = next(of for (of, _), listed in GIVEN.items() if full[0][0] in listed)
        for w in full if len(full) > 1 else ():
            found.append((*w.span(), "name", name_surrogate(w[0], gender, key)))
            if w[0].lower() not in plain:  # else it may be a common word elsewhere
                names.setdefault(w[0], gender)
    if names:  # every mention of a person changes, with or without a title
        for m in WORD.finditer(text):
            if m[0] in names:
                found.append((*m.span(), "name", name_surrogate(m[0], names[m[0]], key)))
    out, at, spans, length = [], 0, [], 0
    for start, end, kind, new in sorted(found):
        if start < at:
            continue
        out += [text[at:start], new]
        length += start - at
        spans.append({"kind": kind, "start": length, "end": length + len(new)})
        length += len(new)
        at = end
    return "".join([*out, text[at:]]), spans


def with_surrogates(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace ``text_col`` by its text with surrogates and add ``replaced``.

    ``replaced`` lists the kind (secret, email, ip, card, phone, id, name), start and end (code
    points of the new text) of every surrogate. Texts without personal data, null and empty ones
    stay as they are with an empty list. ``key`` must be kept secret; the same key gives the same
    surrogates in every run. A column ``replaced`` of ``docs`` is replaced.
    """
    secret = hashlib.sha256(key.encode()).digest()
    shape = pa.struct([("text", pa.string()), ("replaced", pa.list_(pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))])

    def replace(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = ((None, []) if (t := x.as_py()) is None else replace_private(t, secret)
                    for x in texts)
            yield pa.array([{"text": t, "replaced": r} for t, r in rows], shape)

    udf = F.arrow_udf(
        replace, "text string, replaced array<struct<kind: string, start: int, end: int>>")
    return (docs.withColumn("_new", udf(F.col(text_col)))
            .withColumns({text_col: F.col("_new.text"), "replaced": F.col("_new.replaced")})
            .drop("_new"))
