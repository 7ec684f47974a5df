"""Expected rows for the party jobs."""

from __future__ import annotations

import math
from datetime import date
from functools import cache
from itertools import combinations, product
from statistics import multimode
from types import SimpleNamespace

from tests.brute_force import Tables
from tests.brute_force.documents import Party
from tests.brute_force.values import (
    parse_birth_date,
    distinct,
    normalize_text,
    group_by,
    newest,
    point,
    normalize_ssn,
    trim,
    normalize_zip,
)


def _get_cell_versions(tables: Tables, name: str) -> dict[str, list[tuple]]:
    """Return a column's distinct ``(cell_ts, text)`` versions for each row key, oldest first."""
    cells = (
        c
        for c in tables.rows("party_cells")
        if (c.col_family, c.col_name) == ("ri", name)
    )
    return {
        key: sorted(
            {(cell.cell_ts, cell.cell_bytes.decode(errors="replace")) for cell in group}
        )
        for key, group in group_by(cells, lambda cell: cell.rowkey).items()
    }


def cell_column_scan(tables: Tables):
    statuses = _get_cell_versions(tables, "status")
    documents = _get_cell_versions(tables, "rawXml")
    for key in {*statuses, *documents}:
        status_ts, status = statuses.get(key, [(None, None)])[-1]
        xml_ts, document = documents.get(key, [(None, None)])[-1]
        yield key, status, document, status_ts, xml_ts


def get_merged_parties(tables: Tables):
    """Apply cell upserts and yield ``(key, status, timestamp, party)`` for non-deleted parties."""

    def get_latest_values(cell_name: str, column: str) -> dict[str, tuple]:
        latest = {
            key: versions[-1]
            for key, versions in _get_cell_versions(tables, cell_name).items()
        }
        for row in tables.rows("party_records"):
            value = getattr(row, column)
            if value is not None and (
                row.rowkey not in latest or latest[row.rowkey][0] < row.cell_ts
            ):
                latest[row.rowkey] = row.cell_ts, value
        return latest

    statuses = get_latest_values("status", "status")
    documents = get_latest_values("rawXml", "raw_xml")
    for key in {*statuses, *documents}:
        status_ts, status = statuses.get(key, (None, None))
        xml_ts, document = documents.get(key, (None, None))
        if status != "Deleted":
            yield key, status, distinct([status_ts, xml_ts])[-1], Party(
                document, SimpleNamespace()
            )


def party_cell_merge(tables: Tables):
    for *row, party in get_merged_parties(tables):
        yield *row, party.readable, party.entity_id, party.first_name, party.last_name, party.ssn


def party_versions(tables: Tables):
    statuses = _get_cell_versions(tables, "status")
    for key, versions in _get_cell_versions(tables, "rawXml").items():
        for version_ts, document in versions:
            party = Party(document, SimpleNamespace())
            status_history = [
                (None, None),
                *(s for s in statuses.get(key, []) if s[0] <= version_ts),
            ]
            if party.readable:
                fields = party.entity_id, party.first_name, party.last_name, party.zip
                yield key, version_ts, *fields, *reversed(status_history[-1])


def party_typed_load(tables: Tables):
    for party in tables.live_parties:
        entity_id, first_name, last_name, state = (
            trim(text) or None
            for text in party.texts("entity_id", "first_name", "last_name", "state")
        )
        birth_date = parse_birth_date(party.birth_date)
        ssn = normalize_ssn(party.ssn)
        zip5 = normalize_zip(party.zip)
        checked_fields = dict(
            entity_id=entity_id,
            birth_date=birth_date,
            ssn=ssn,
            zip=zip5,
            point=point(party),
        )
        issues = [name for name, value in checked_fields.items() if value is None]
        location = state, zip5, *(point(party) or (None, None))
        yield party.rowkey, entity_id, first_name, last_name, birth_date, ssn and ssn[
            5:
        ], *location, issues


def party_qualifier_any_order(tables: Tables):
    fields = (
        "first_name",
        "middle_name",
        "last_name",
        "ssn",
        "address_line_1",
        "city",
        "zip",
    )
    for party in tables.parties:
        extracted = party.qualified(lambda node, name: node.parent.last(f"/{name}"))
        values = tuple(extracted[field] or "" for field in fields)
        yield party.rowkey, *values, values != party.texts(*fields)


def group_parties_by_source_key(tables: Tables) -> dict[tuple, list[Party]]:
    """Group live parties that have an entity ID by source key, oldest first in each group."""
    parties_by_key = {}
    for party in sorted(tables.live_parties, key=newest):
        for key in party.keys if party.entity_id else ():
            parties_by_key.setdefault(key, []).append(party)
    return parties_by_key


def party_crosswalk(tables: Tables):
    for key, group in group_parties_by_source_key(tables).items():
        latest = group[-1]
        yield *key, latest.entity_id, latest.rowkey, len(group), len(
            {p.entity_id for p in group}
        )


def party_ssn_survivorship(tables: Tables):
    newest_first = sorted(tables.live_parties, key=newest, reverse=True)
    for ssn, group in group_by(
        newest_first, lambda party: normalize_ssn(party.ssn)
    ).items():
        names = (
            next(filter(None, (trim(getattr(party, field)) for party in group)), None)
            for field in ("first_name", "middle_name", "last_name")
        )
        birth_date = min(
            multimode(filter(None, (parse_birth_date(p.birth_date) for p in group))),
            default=None,
        )
        addresses = (party.texts("address_line_1", "city", "zip") for party in group)
        address = next((parts for parts in addresses if trim(parts[0])), ("", "", ""))
        if ssn:
            keys = sorted(party.rowkey for party in group)
            yield ssn, keys, *names, birth_date, *(
                trim(text) or None for text in address
            )


def party_households(tables: Tables):
    def normalize_address(party: Party) -> tuple:
        return (
            normalize_zip(party.zip),
            normalize_text(party.address_line_1),
            normalize_text(party.address_line_2),
        )

    for address, group in group_by(tables.live_parties, normalize_address).items():
        _, eldest_rowkey = min(
            (parse_birth_date(party.birth_date) or date.max, party.rowkey)
            for party in group
        )
        if address[0] and address[1]:
            n_entities = len(distinct(party.entity_id for party in group))
            yield *address, len(group), n_entities, distinct(
                normalize_text(p.last_name) for p in group
            ), eldest_rowkey


@cache
def edits(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


def party_duplicate_candidates(tables: Tables):
    named_parties = (
        p for p in tables.live_parties if trim(p.first_name) and trim(p.last_name)
    )
    for birth_date, group in group_by(
        named_parties, lambda party: parse_birth_date(party.birth_date)
    ).items():
        for pair in (
            combinations(sorted(group, key=lambda party: party.rowkey), 2)
            if birth_date
            else ()
        ):
            distance = edits(
                *(
                    f"{normalize_text(p.first_name)} {normalize_text(p.last_name)}"
                    for p in pair
                )
            )
            left_ssn, right_ssn = (normalize_ssn(party.ssn) for party in pair)
            if distance <= 2:
                same_ssn = left_ssn == right_ssn if left_ssn and right_ssn else None
                yield pair[0].rowkey, pair[1].rowkey, birth_date, distance, same_ssn


def party_similar_records(tables: Tables):
    trigram_sets = []
    for party in tables.live_parties:
        parts = [
            normalize_text(text)
            for text in party.texts("first_name", "last_name", "address_line_1")
        ]
        text = " ".join(parts)
        if all(parts):
            trigram_sets.append(
                (party.rowkey, {text[i : i + 3] for i in range(len(text) - 2)})
            )
    for (left_key, a), (right_key, b) in combinations(sorted(trigram_sets), 2):
        if 10 * len(a & b) >= 7 * len(a | b):
            yield left_key, right_key, len(a & b) / len(a | b)


def party_provider_match(tables: Tables):
    def add_match_keys(records) -> list[tuple]:
        return [
            (
                p,
                (
                    normalize_ssn(p.ssn),
                    parse_birth_date(p.birth_date),
                    normalize_text(p.first_name),
                    normalize_text(p.last_name),
                ),
            )
            for p in records
        ]

    pairs = product(
        add_match_keys(tables.live_parties), add_match_keys(tables.providers)
    )
    for (party, party_keys), (provider, provider_keys) in pairs:
        same_ssn, same_dob, same_first, same_last = (
            bool(a) and a == b for a, b in zip(party_keys, provider_keys)
        )
        if same_ssn and (same_dob or same_last):
            yield party.rowkey, provider.entity_id, "ssn"
        elif same_first and same_last and same_dob:
            yield party.rowkey, provider.entity_id, "name_birth"


def party_identity_clusters(tables: Tables):
    clusters: list[tuple[set, set]] = []
    for party in tables.live_parties:
        identifiers = {"ssn": normalize_ssn(party.ssn), "entity": party.entity_id}
        links = {link for link in identifiers.items() if link[1]} | {
            ("key", key) for key in party.keys
        }
        members = {party.rowkey}
        for cluster in [cluster for cluster in clusters if cluster[0] & links]:
            clusters.remove(cluster)
            links, members = links | cluster[0], members | cluster[1]
        clusters.append((links, members))
    return [
        (key, min(members), len(members)) for _, members in clusters for key in members
    ]


def party_merge_survivors(tables: Tables):
    targets = {
        p.entity_id: p.target for p in sorted(tables.parties, key=newest) if p.entity_id
    }
    for entity_id in targets:
        survivor_id, hops = entity_id, 0
        while targets.get(survivor_id) not in (None, "", survivor_id) and hops <= len(
            targets
        ):
            survivor_id, hops = targets[survivor_id], hops + 1
        if hops > len(targets):
            yield entity_id, "loop", None, None
        else:
            outcome = "merged" if survivor_id in targets else "dangling"
            yield entity_id, outcome if hops else "kept", survivor_id, hops


def great_circle_km(a: tuple, b: tuple) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term)))
    )


def party_nearest_practice(tables: Tables):
    practices = {
        (point(r), m.entity_id) for m in tables.providers for r in m.roles if point(r)
    }
    for party in tables.live_parties:
        if party_coords := point(party):
            candidates = [
                (great_circle_km(party_coords, coords), entity_id)
                for coords, entity_id in practices
            ]
            distance, entity_id = min(
                (c for c in candidates if c[0] <= 50), default=(None, None)
            )
            yield party.rowkey, entity_id, distance
