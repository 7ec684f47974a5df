"""Test column expressions on edge cases. All SSNs and NPIs are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from recordloom.functions import delimited, identity
from recordloom.functions.dates import strict_date, utc_month
from recordloom.functions.geo import parse_coordinates
from recordloom.functions.text import comparable, decode_utf8, trimmed
from tests.support import utc_timestamp, rows_of


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, cases: dict, input_type: str = "string") -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {input_type}"
        )
        results = rows_of(input_df.select(column_fn(F.col("value"))))
        assert dict(zip(cases, (result for (result,) in results))) == cases

    return assert_cases


def test_trimming_strips_control_characters_but_not_unicode_spaces(check):
    check(
        trimmed,
        {"\x00\t a b\x1a\n": "a b", "\xa0a\x7f": "\xa0a\x7f", " ": "", None: None},
    )
    check(comparable, {" ÅSA ": "åsa", "ΟΔΟΣ": "οδος", "\t": None})


def test_invalid_bytes_become_replacement_characters(check):
    check(decode_utf8, {b"a\xffb": "a�b", b"\xe2\x82": "�", b"": ""}, "binary")


def test_strict_date_parses_only_valid_iso_dates(check):
    invalid = [
        "2023-02-29",
        "2024-2-1",
        "2024-02-01 ",
        "2024-02-01\n",
        "0000-01-01",
        "2024",
    ]
    check(strict_date, {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)})


def test_month_truncation_uses_utc(check):
    cases = {
        utc_timestamp("01-31 23:59"): date(2024, 1, 1),
        utc_timestamp("02-01"): date(2024, 2, 1),
    }
    check(utc_month, cases, "timestamp")


def test_birth_dates(check):
    placeholder_cases = dict.fromkeys(["19800101", "", None], "2999-01-01")
    check(
        identity.exported_birth_date,
        {"not a date at all": "not a date", **placeholder_cases},
    )
    parse_cases = {
        "1980-01-01T00:00": date(1980, 1, 1),
        "1900-01-01": None,
        "2999-01-01": None,
    }
    check(identity.usable_birth_date, parse_cases)


def test_ssn_and_npi_status(check):
    ssns = {
        "900-00 0001": "ok",
        "1" * 9: "placeholder",
        "900000001\n": "format",
        "-": "missing",
    }
    check(identity.ssn_status, ssns)
    npis = {
        "1234567893": "ok",
        "1234567894": "checksum",
        "123456789": "format",
        None: "missing",
    }
    check(identity.npi_status, npis)


def test_parse_coordinates(check):
    valid = {("-90", "180.0"): (-90.0, 180.0), ("0", "1"): (0.0, 1.0)}
    invalid = [
        ("0", "0.0"),
        ("90.1", "1"),
        ("1", "1e1"),
        ("+1", "1"),
        (".5", "1"),
        ("1", None),
    ]
    cases = {**valid, **dict.fromkeys(invalid)}
    check(lambda pair: parse_coordinates(pair[0], pair[1]), cases, "array<string>")


def test_split_fields_unquotes_only_fully_quoted_fields(check):
    cases = {
        "": (),
        "|": ("", ""),
        ' a |"b|c"|""': (" a ", "b|c", ""),
        '5" nail|"a"b|"': ('5" nail', '"a"b', '"'),
    }
    check(delimited.split_fields, cases)
    check(
        lambda line: delimited.split_fields(line, "\t"),
        {'a|b\t"c\td"': ("a|b", "c\td")},
    )


def test_escaped_lines_roundtrip(check):
    pairs = [("a|b", "\r\n"), ("%7C", "%N"), (None, ""), ("\ufeff\\", '"%25')]

    def roundtrip(pair):
        return delimited.split_escaped_line(
            delimited.join_escaped_fields([pair[0], pair[1]])
        )

    check(roundtrip, dict(zip(pairs, pairs)), "array<string>")
