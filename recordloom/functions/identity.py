"""Validation and normalization of personal identifiers: birth date, SSN, NPI and ZIP code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordloom.functions.dates import strict_date
from recordloom.functions.text import null_if_empty

# The default that exports use for a missing birth date, and the sentinel dates meaning "unknown".
UNKNOWN_BIRTH_DATE = "2999-01-01"
PLACEHOLDER_BIRTH_DATES = ("1900-01-01", UNKNOWN_BIRTH_DATE)

# The NPI checksum includes the issuer prefix 80840, whose digits add 24 to the Luhn sum.
_NPI_PREFIX_SUM = 24


def exported_birth_date(text: Column | str) -> Column:
    """Return the first ten characters unvalidated, or ``UNKNOWN_BIRTH_DATE`` if null or shorter."""
    return F.when(F.length(text) >= 10, F.substring(text, 1, 10)).otherwise(
        UNKNOWN_BIRTH_DATE
    )


def usable_birth_date(text: Column | str) -> Column:
    """Parse the first ten characters as a date, returning null if invalid or a placeholder."""
    date_str = F.substring(text, 1, 10)
    return F.when(~date_str.isin(*PLACEHOLDER_BIRTH_DATES), strict_date(date_str))


def ssn_status(ssn: Column | str) -> Column:
    """Classify an SSN as ``missing``, ``format``, ``placeholder`` (all digits equal) or ``ok``."""
    digits = _strip_separators(ssn)
    return (
        F.when(digits.isNull() | (digits == ""), "missing")
        .when(~digits.rlike(r"\A\d{9}\z"), "format")
        .when(digits.rlike(r"(\d)\1{8}"), "placeholder")
        .otherwise("ok")
    )


def normalize_ssn(ssn: Column | str) -> Column:
    """Normalize an SSN to nine digits, returning null if missing, malformed or a placeholder."""
    return F.when(ssn_status(ssn) == "ok", _strip_separators(ssn))


def npi_status(npi: Column) -> Column:
    """Classify an NPI as ``missing``, ``format``, ``checksum`` or ``ok``.

    ``format`` means it is not ten digits; ``checksum`` means it fails the Luhn check.
    """
    doubled = F.translate(npi, "0123456789", "0246813579")
    digits = (
        F.substring(doubled if i % 2 else npi, i, 1).try_cast("int")
        for i in range(1, 11)
    )
    return (
        F.when(npi.isNull(), "missing")
        .when(~npi.rlike(r"\A\d{10}\z"), "format")
        .when(sum(digits, _NPI_PREFIX_SUM) % 10 != 0, "checksum")
        .otherwise("ok")
    )


def zip5(postcode: Column | str) -> Column:
    """Extract the leading five-digit ZIP code, or null if there is none."""
    return null_if_empty(F.regexp_extract(postcode, r"\A\d{5}", 0))


def _strip_separators(ssn: Column | str) -> Column:
    return F.translate(ssn, "- ", "")
