"""Expressions for parsing delimited text. They return null for invalid input and never raise."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.functions.numbers import finite_or_null

# All characters up to and including U+0020 are padding. Other Unicode whitespace is preserved.
_PADDING_CHARS = "".join(map(chr, range(0x21)))
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def split_literal(text: Column, separator: str, limit: int = -1) -> Column:
    """Split on a literal separator, keeping empty fields. Quotes get no special handling."""
    return F.split(text, re.escape(separator), limit)


def unpad(text: Column) -> Column:
    return F.btrim(text, F.lit(_PADDING_CHARS))


def to_integer(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits with optional sign and padding."""
    return F.when(
        _matches_with_padding(text, _INTEGER_PATTERN), text.try_cast("bigint")
    )


def to_decimal(text: Column) -> Column:
    """Parse a finite double from ASCII digits with optional sign, point, exponent and padding."""
    return F.when(
        _matches_with_padding(text, _DECIMAL_PATTERN),
        finite_or_null(text.try_cast("double")),
    )


def parse_labels(text: Column) -> Column:
    """Parse a ``|``-delimited list of categories or tags into distinct, non-empty labels."""
    return F.array_distinct(
        F.array_remove(F.transform(split_literal(text, "|"), unpad), "")
    )


def _matches_with_padding(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A[\x00-\x20]*+{pattern}[\x00-\x20]*+\z")
