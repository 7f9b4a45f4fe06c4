"""Strict tests of JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: from_json otherwise takes single-quoted text and NaN.
STRICT = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_one_object(text: Column) -> Column:
    """Whether the text is one object, with nothing but white space around it."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(text.rlike(r"^\s*\{") & alone, F.lit(False))


#: A string, or a number with a fraction or an exponent.
_STRING_OR_FLOAT = (
    r'("[^"\\]*+(?:\\.[^"\\]*+)*+")'
    r"|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++(?:[eE][+-]?[0-9]++)?+|[eE][+-]?[0-9]++))(?![0-9.eE+-]|\s*+:)"
)
#: No valid JSON text holds this character unescaped.
_MARK = "\x01"


def floats_as_text(text: Column) -> Column:
    """JSON text whose floats are marked strings, as the JSON reader would round them to double precision."""
    marked = F.regexp_replace(text, _STRING_OR_FLOAT, f"$1{_MARK}$2{_MARK}")
    quoted = F.regexp_replace(F.replace(marked, F.lit(_MARK * 2), F.lit("")), f"{_MARK}([^{_MARK}]++){_MARK}", r'"\\u0001$1"')
    return F.when(text.contains(_MARK), text).otherwise(quoted)


def floats_restored(text: Column) -> Column:
    """A part of such a text, as read, with its floats as they were written."""
    return F.regexp_replace(F.regexp_replace(text, r'"\\u0001(-?[0-9.eE+-]++)"', "$1"), f"^{_MARK}(?=-?[0-9])", "")
