"""Parsing, normalization and grouping helpers for the brute-force reference implementations."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date


def group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def newest(row) -> tuple:
    return row.cell_ts, row.rowkey


def distinct(values) -> list:
    """Return the sorted distinct values, excluding None and empty values."""
    return sorted({value for value in values if value})


def month(timestamp) -> date:
    return date(timestamp.year, timestamp.month, 1)


def trim(text: str | None) -> str:
    return (text or "").strip("".join(map(chr, range(33))))


def normalize_text(text: str | None) -> str:
    return trim(text).lower()


def size(text: str | None) -> int:
    return len((text or "").encode())


def day(text: str | None) -> date | None:
    try:
        return date.fromisoformat(re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text)[0])
    except (TypeError, ValueError):
        return None


def parse_birth_date(text: str | None) -> date | None:
    birth_date = day((text or "")[:10])
    return None if birth_date in (date(1900, 1, 1), date(2999, 1, 1)) else birth_date


def normalize_ssn(text: str | None) -> str | None:
    digits = re.sub("[- ]", "", text or "")
    return digits if re.fullmatch("[0-9]{9}", digits) and len(set(digits)) > 1 else None


def normalize_zip(text: str | None) -> str | None:
    return text[:5] if re.match("[0-9]{5}", text or "") else None


def point(location) -> tuple[float, float] | None:
    raw_coords = location.latitude, location.longitude
    if not all(
        re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", coord or "") for coord in raw_coords
    ):
        return None
    lat, lon = map(float, raw_coords)
    return (lat, lon) if abs(lat) <= 90 and abs(lon) <= 180 and (lat or lon) else None
