"""Text clean-up expressions shared by the feed parsers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: Column | str) -> Column:
    """NULL for empty text; any other text, a single space included, stays."""
    x = _col(c)
    return F.when(x != "", x)


def file_name(path: Column | str) -> Column:
    """Last segment of a slash-separated path."""
    return F.substring_index(_col(path), "/", -1)


def phone_digits(c: Column | str) -> Column:
    """Digits of a typed phone number as a bigint; NULL when there are none
    or they overflow. A leading country code stays."""
    digits = F.regexp_replace(_col(c), r"\D", "")
    return F.when(digits != "", digits.try_cast("bigint"))


def strict_integer(c: Column | str, sql_type: str = "int") -> Column:
    """Whole number text, optionally ending in '.0', as ``sql_type``.

    White space, signs other than a leading minus, fractions and overflow
    give NULL.
    """
    x = _col(c)
    return F.when(x.rlike(r"^-?\d+(\.0)?$"),
                  F.replace(x, F.lit(".0"), F.lit("")).try_cast(sql_type))


def digits_only_long(c: Column | str) -> Column:
    """Text of digits only that fits 64 bits, as a bigint; else NULL."""
    x = _col(c)
    return F.when(x.rlike(r"^\d+$"), x.try_cast("bigint"))


def glob_to_regex(glob: str) -> str:
    """Anchored Java regex for a file-name glob: ``*`` is any text (spaces
    included), ``?`` one character, everything else literal."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def matches_glob(name: Column | str, glob: str) -> Column:
    """Case-sensitive whole-name glob match."""
    return _col(name).rlike(glob_to_regex(glob))


def decode_basic_entities(c: Column | str) -> Column:
    """Decode the five basic HTML entities; ``&amp;`` last so that encoded
    entities decode once only."""
    x = _col(c)
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
                         ("&amp;", "&")):
        x = F.replace(x, F.lit(entity), F.lit(char))
    return x
