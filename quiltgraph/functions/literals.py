"""Typing of RDF literal values by their datatype, and writing typed values back as text.

Rules per datatype:

* ``xsd:integer``  -> long (null when unparsable)
* ``xsd:decimal``  -> double (null when unparsable)
* ``xsd:date``     -> date, when the text is a valid ``YYYY-MM-DD``
* ``xsd:dateTime`` -> the date of an exact, valid ``YYYY-MM-DDTHH:MM:SS``; otherwise, when the text
  starts with ``DDDD-DD-DD``, day 28 of that year and month (null when that is no date)
* ``xsd:string``   -> a list, split on ``;`` without trimming
* any other datatype -> the text as is
* no datatype      -> the text with every U+0001 replaced by ``?``
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quiltgraph.functions.text import split_list
from quiltgraph.params import DATATYPES

EXACT_DATE = r"^\d{4}-\d{2}-\d{2}$"
EXACT_DATE_TIME = r"^(\d{4}-\d{2}-\d{2})T([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"
VALID_DATE_TIME = (r"^\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
                   r"(Z|[+-]\d{2}:\d{2})?$")
DATE_PREFIX = r"^(\d{4})-(\d{2})-(\d{2})"


def plain_text(o: Column) -> Column:
    """An untyped literal or IRI as text: U+0001 becomes ``?``."""
    return F.translate(o, "\u0001", "?")


def _valid_ymd(text: Column) -> Column:
    d = F.try_to_date(text, "yyyy-MM-dd")
    return F.when(F.substring(text, 1, 4).try_cast("int") >= 1, d)


def as_date(o: Column) -> Column:
    return F.when(o.rlike(EXACT_DATE), _valid_ymd(o))


def as_date_time(o: Column) -> Column:
    exact = F.when(o.rlike(EXACT_DATE_TIME), _valid_ymd(F.regexp_extract(o, EXACT_DATE_TIME, 1)))
    day28 = F.when(o.rlike(DATE_PREFIX), _valid_ymd(F.concat(
        F.regexp_extract(o, DATE_PREFIX, 1), F.lit("-"), F.regexp_extract(o, DATE_PREFIX, 2),
        F.lit("-28"))))
    return F.coalesce(exact, day28)


def valid_date_time(o: Column) -> Column:
    """The date of a valid ``xsd:dateTime``, fractions and zone allowed; null for any other text."""
    return F.when(o.rlike(VALID_DATE_TIME), _valid_ymd(F.substring(o, 1, 10)))


def as_long(o: Column) -> Column:
    return o.try_cast("bigint")


def as_double(o: Column) -> Column:
    return o.try_cast("double")


def typed_columns(o: Column, datatype: Column) -> dict[str, Column]:
    """The five typed columns of a literal; exactly one is filled unless typing fails."""
    dt = DATATYPES
    known = [dt.integer, dt.decimal, dt.date, dt.date_time, dt.string_list]
    return {
        "o_long": F.when(datatype == dt.integer, as_long(o)),
        "o_double": F.when(datatype == dt.decimal, as_double(o)),
        "o_date": F.when(datatype == dt.date, as_date(o))
                   .when(datatype == dt.date_time, as_date_time(o)),
        "o_list": F.when(datatype == dt.string_list, split_list(o)),
        "o_text": F.when(datatype.isNull(), plain_text(o))
                   .when(~datatype.isin(*known), o),
    }


def typed_text(o: Column, datatype: Column) -> Column:
    """A literal typed by its datatype, then written back as text.

    Dates as ``YYYY-MM-DD``, integers in plain decimal, lists joined again by ``;``, other typed
    values verbatim, untyped values with U+0001 replaced; a value that fails to type is null.
    """
    dt = DATATYPES
    c = typed_columns(o, datatype)
    return (F.when(datatype.isNull(), c["o_text"])
            .when(datatype == dt.integer, c["o_long"].cast("string"))
            .when(datatype == dt.decimal, F.when(c["o_double"].isNotNull(), o))
            .when(datatype.isin(dt.date, dt.date_time), F.date_format(c["o_date"], "yyyy-MM-dd"))
            .when(datatype == dt.string_list, F.array_join(c["o_list"], ";"))
            .otherwise(o))
