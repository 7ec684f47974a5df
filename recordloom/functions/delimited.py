"""Expressions for splitting and joining delimited lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordloom.functions.text import default_if_null

SEPARATOR = "|"

# Escape sequences for characters that would corrupt a delimited line, plus the null marker. The
# byte order mark is escaped because text readers strip it at the start of a file.
_ESCAPES = {
    "%": "%25",
    SEPARATOR: "%7C",
    "\n": "%0A",
    "\r": "%0D",
    "\ufeff": "%EF%BB%BF",
}
_ESCAPED_NULL = "%N"


def split_fields(line: Column, separator: str = SEPARATOR) -> Column:
    """Split a line into untrimmed fields. An empty line yields an empty array.

    A field fully enclosed in double quotes is unquoted and may contain the separator. Any other
    quote is treated as a literal character.
    """
    if len(separator) != 1 or separator == '"' or separator.isalnum():
        raise ValueError(f"cannot separate fields by {separator!r}")
    sep_pattern = "\\" + separator
    field_pattern = (
        rf'(?:"(?=[^"]*"{sep_pattern}))?+((?<=")[^"]*|[^{sep_pattern}]*)"?{sep_pattern}'
    )
    quoted_split = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(field_pattern), 1
    )
    return (
        F.when(line == "", F.array())
        .when(line.contains('"'), quoted_split)
        .otherwise(F.split(line, sep_pattern))
    )


def join_fields(fields: Sequence[str]) -> Column:
    """Join fields into a delimited line without escaping separators or line breaks."""
    return F.array_join(F.array(*fields), SEPARATOR, null_replacement="")


def join_escaped_fields(fields: Sequence[Column]) -> Column:
    """Escape and join fields into a line that round-trips through :func:`split_escaped_line`.

    Escaping rather than quoting keeps each record on one line, so files stay splittable.
    """

    def escape(value: Column) -> Column:
        for char, escape_seq in _ESCAPES.items():
            value = F.replace(value, F.lit(char), F.lit(escape_seq))
        return default_if_null(value, _ESCAPED_NULL)

    return F.array_join(F.transform(F.array(*fields), escape), SEPARATOR)


def split_escaped_line(line: Column | str) -> Column:
    """Split and unescape a line produced by :func:`join_escaped_fields`."""

    def unescape(field: Column) -> Column:
        value = field
        for char, escape_seq in reversed(_ESCAPES.items()):
            value = F.replace(value, F.lit(escape_seq), F.lit(char))
        return F.when(field != _ESCAPED_NULL, value)

    return F.transform(F.split(line, "\\" + SEPARATOR), unescape)
