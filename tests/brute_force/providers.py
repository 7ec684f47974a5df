"""Expected rows for the provider and organization jobs."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date
from itertools import groupby, pairwise, permutations
from statistics import multimode
from types import SimpleNamespace

from tests.brute_force import Tables
from tests.brute_force.documents import IDENTITY_FIELDS, PROVIDER, Message
from tests.brute_force.values import (
    day,
    distinct,
    normalize_text,
    group_by,
    month,
    newest,
    trim,
)
from tests.support import utc_timestamp


def provider_incremental_upsert(tables: Tables):
    for entity_id, history in tables.histories.items():
        latest = history[-1]
        first_seen_ts = history[0].cell_ts
        yield entity_id, latest.rowkey, latest.cell_ts, *latest.texts(
            *IDENTITY_FIELDS
        ), len(latest.roles), first_seen_ts


def provider_backfill(tables: Tables):
    for month_start, group in group_by(
        tables.all_messages, lambda m: month(m.cell_ts)
    ).items():
        keys = [message.rowkey for message in group if message.readable]
        counts = (
            len(keys),
            len(group) - len(keys),
            sum(len(message.roles) for message in group),
        )
        yield month_start, *counts, min(keys, default=None), max(keys, default=None)


def provider_history_build(tables: Tables):
    for entity_id, history in tables.histories.items():
        snapshots = {
            m.cell_ts: (*m.texts("first_name", "last_name", "npi_id"), m.organizations)
            for m in history
        }
        change_times = [next(run) for _, run in groupby(snapshots, snapshots.get)]
        for version, (valid_from, valid_to) in enumerate(
            pairwise([*change_times, None]), 1
        ):
            yield entity_id, version, valid_from, valid_to, *snapshots[valid_from]


def provider_snapshot_diff(tables: Tables):
    for entity_id, history in tables.histories.items():
        latest, before_cutoff = history[-1], [
            m for m in history if m.cell_ts < utc_timestamp("07-01")
        ]
        if not before_cutoff:
            yield entity_id, "added", [], latest.organizations, []
            continue
        baseline = before_cutoff[-1]
        changed_fields = [
            field
            for field in IDENTITY_FIELDS
            if latest.texts(field) != baseline.texts(field)
        ]
        added_orgs = [
            org_id
            for org_id in latest.organizations
            if org_id not in baseline.organizations
        ]
        removed_orgs = [
            org_id
            for org_id in baseline.organizations
            if org_id not in latest.organizations
        ]
        if changed_fields or added_orgs or removed_orgs:
            yield entity_id, "changed", changed_fields, added_orgs, removed_orgs


def provider_changed_paths(tables: Tables):
    def get_values_by_path(message: Message) -> dict[str, list[str]]:
        provider_node = message.top.find(PROVIDER)[0]
        leaves_by_path = group_by(
            provider_node.leaves,
            lambda leaf: leaf.trail[len(provider_node.trail) + 1 :],
        )
        return {
            path: [leaf.text for leaf in leaves]
            for path, leaves in leaves_by_path.items()
        }

    for entity_id, history in tables.histories.items():
        for previous, current in pairwise(history):
            before = get_values_by_path(previous)
            after = get_values_by_path(current)
            for path in {*before, *after}:
                old = before.get(path, [])
                new = after.get(path, [])
                change = "changed" if old and new else "removed" if old else "added"
                if old != new:
                    yield current.rowkey, path, entity_id, previous.rowkey, change, len(
                        old
                    ), len(new)


def iter_field_values(tables: Tables, fields: tuple, role_fields: tuple):
    for message in tables.messages:
        for record, names in (
            (message, fields),
            *((role, role_fields) for role in message.roles),
        ):
            for name in names:
                yield month(message.cell_ts), name, getattr(record, name)


def provider_field_completeness(tables: Tables):
    role_fields = (
        "organization_id",
        "organization_name",
        "tax_id",
        "address_line_1",
        "city",
    )
    role_fields += ("state", "county", "country", "latitude", "longitude")
    observations = iter_field_values(
        tables, ("entity_id", *IDENTITY_FIELDS), role_fields
    )
    for key, group in group_by(
        observations, lambda observation: observation[:2]
    ).items():
        values = [value for _, _, value in group]
        n_null = values.count(None)
        n_empty = values.count("")
        n_populated = sum(bool(trim(value)) for value in values)
        n_blank = len(values) - n_null - n_empty - n_populated
        yield *key, n_null, n_empty, n_blank, n_populated, n_populated / len(values)


def provider_id_validation(tables: Tables):
    def validate_id(text: str, length: int, error_status: str, is_invalid) -> str:
        if not re.fullmatch(f"[0-9]{{{length}}}", text):
            return "format" if text else "missing"
        return error_status if is_invalid(text) else "ok"

    def fails_luhn(npi: str) -> bool:
        weighted = (
            int(digit) * (1 + i % 2) for i, digit in enumerate(reversed("80840" + npi))
        )
        return sum(sum(divmod(value, 10)) for value in weighted) % 10 > 0

    npi_counts = Counter(trim(message.npi_id) for message in tables.providers)
    for message in tables.providers:
        npi, ssn = trim(message.npi_id), re.sub("[- ]", "", message.ssn or "")
        npi_status = validate_id(npi, 10, "checksum", fails_luhn)
        ssn_status = validate_id(
            ssn, 9, "placeholder", lambda digits: len(set(digits)) == 1
        )
        n_duplicates = npi_counts[npi] - 1 if npi_status == "ok" else None
        yield message.entity_id, npi or None, npi_status, ssn_status, n_duplicates


def practice_address_validation(tables: Tables):
    areas_by_zip = {
        a.zip: (a.city, a.state_code, a.county_code)
        for a in tables.rows("postal_areas")
    }
    for message in tables.providers:
        for role_no, role in enumerate(message.roles, 1):
            zip_code = trim(role.part1) or None
            city, state, county = areas_by_zip.get(zip_code, (None, None, None))
            checks = {
                "no_zip": not zip_code,
                "unknown_zip": zip_code not in areas_by_zip,
                "wrong_state": normalize_text(role.state)
                not in ("", normalize_text(state)),
                "wrong_county": normalize_text(role.county)
                not in ("", normalize_text(county)),
                "wrong_city": normalize_text(role.city)
                not in ("", normalize_text(city)),
                "ok": True,
            }
            status = next(filter(checks.get, checks))
            yield message.entity_id, role_no, zip_code, status, city, state, county


def provider_latest_source_ids(tables: Tables):
    source_codes = {"MPIN": "NDB", "PULSE PROV CODE": "PULSE"}
    for entity_id, history in tables.histories.items():
        candidates = [
            (day(entry.start), *newest(message), -position, entry.value, entry.name)
            for message in history
            for position, entry in enumerate(message.role_entries)
            if entry.name and entry.value and day(entry.start)
        ]
        for source, group in group_by(candidates, lambda entry: entry[-1]).items():
            start, _, rowkey, _, value, _ = max(group)
            n_ids = len({entry[-2] for entry in group})
            yield entity_id, source, source_codes.get(
                source, source
            ), value, start, rowkey, n_ids


def group_periods_by_id(tables: Tables) -> dict[tuple, list[SimpleNamespace]]:
    periods = (
        SimpleNamespace(
            id=(entry.name, entry.value),
            entity=message.entity_id,
            first=day(entry.start),
            last=day(entry.cancel) or date.max,
        )
        for message in tables.providers
        for entry in message.entries
    )
    valid_periods = (p for p in periods if all(p.id) and p.first and p.first <= p.last)
    return group_by(valid_periods, lambda period: period.id)


def provider_identifier_coverage(tables: Tables):
    for source_id, periods in group_periods_by_id(tables).items():
        for entity_id, entity_periods in group_by(
            periods, lambda period: period.entity
        ).items():
            spans = []
            for start, end in sorted(
                (period.first, period.last) for period in entity_periods
            ):
                gap_days = (start - spans[-1][1]).days - 1 if spans else None
                if gap_days is None or gap_days > 0:
                    spans.append([start, end, 1, gap_days])
                else:
                    spans[-1][1:3] = max(end, spans[-1][1]), spans[-1][2] + 1
            yield from ((entity_id, *source_id, *span) for span in spans)


def provider_identifier_conflicts(tables: Tables):
    for source_id, periods in group_periods_by_id(tables).items():
        overlaps = {}
        for a, b in permutations(periods, 2):
            start = max(a.first, b.first)
            end = min(a.last, b.last)
            if a.entity < b.entity and start <= end:
                overlaps.setdefault((a.entity, b.entity), []).extend([start, end])
        yield from (
            (*source_id, *pair, min(dates), max(dates))
            for pair, dates in overlaps.items()
        )


def organization_roster(tables: Tables):
    affiliations = [
        (m.entity_id, r) for m in tables.providers for r in m.roles if r.organization_id
    ]
    for org_id, group in group_by(
        affiliations, lambda pair: pair[1].organization_id
    ).items():
        entity_ids, roles = zip(*group)
        yield (
            org_id,
            min(
                multimode(filter(None, (role.organization_name for role in roles))),
                default=None,
            ),
            len(set(entity_ids)),
            len(roles),
            len(distinct(role.part1 for role in roles)),
            distinct(role.state for role in roles),
            distinct(role.tax_id for role in roles if role.tax_type == "TIN"),
        )


def organization_network_hops(tables: Tables):
    org_sizes = Counter(
        org_id for message in tables.providers for org_id in message.organizations
    )
    edges = {
        edge
        for message in tables.providers
        for edge in permutations(message.organizations, 2)
    }
    frontier = {
        org_id: (0, None)
        for org_id in sorted(
            org_sizes, key=lambda org_id: (-org_sizes[org_id], org_id)
        )[:1]
    }
    visited = {}
    while frontier:
        visited |= frontier
        outgoing_edges = sorted(
            (
                (src, dst)
                for src, dst in edges
                if src in frontier and dst not in visited
            ),
            reverse=True,
        )
        frontier = {dst: (visited[src][0] + 1, src) for src, dst in outgoing_edges}
    return [(org_id, *visited.get(org_id, (None, None))) for org_id in org_sizes]


def county_provider_supply(tables: Tables):
    counties = group_by(
        tables.rows("postal_areas"), lambda a: (a.state_code, a.county_code)
    )
    for county, areas in counties.items():
        zips, n_residents = {area.zip for area in areas}, sum(
            area.residents or 0 for area in areas
        )
        n_parties = sum((party.zip or "")[:5] in zips for party in tables.live_parties)
        n_providers = sum(
            any(role.part1 in zips for role in m.roles) for m in tables.providers
        )
        parties_per_provider = n_parties / n_providers if n_providers else None
        providers_per_10k = 10_000 * n_providers / n_residents if n_residents else None
        yield *county, n_residents, n_parties, n_providers, parties_per_provider, providers_per_10k


def directory(tables: Tables):
    for message in tables.providers:
        for org_id in message.organizations:
            n_roles = sum(role.organization_id == org_id for role in message.roles)
            provider_fields = message.texts("last_name", "npi_id")
            yield message.entity_id, org_id, n_roles, *provider_fields, message.cell_ts
