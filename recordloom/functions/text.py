"""String cleaning expressions. No accent folding or Unicode normalization is applied."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters to trim: control characters and space (U+0000 to U+0020).
_TRIM_CHARS = "".join(map(chr, range(0x21)))


def trimmed(value: Column | str) -> Column:
    """Trim leading and trailing spaces and control characters."""
    return F.btrim(value, F.lit(_TRIM_CHARS))


def null_if_empty(value: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(value, F.lit(""))


def trim_to_null(value: Column | str) -> Column:
    """Trim the value, returning null if the result is empty."""
    return null_if_empty(trimmed(value))


def comparable(value: Column | str) -> Column:
    """Trim and lowercase for comparison. Blank values become null so they never match."""
    return F.lower(trim_to_null(value))


def default_if_null(value: Column | str, default: str = "") -> Column:
    """Replace null with ``default``, leaving empty strings unchanged."""
    return F.coalesce(value, F.lit(default))


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def byte_length(value: Column | str) -> Column:
    """Return the length in UTF-8 bytes."""
    return F.octet_length(value).cast("bigint")
