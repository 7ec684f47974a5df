"""Expected rows for the jobs that extract records from XML documents."""

from __future__ import annotations

from tests.brute_force import Tables
from tests.brute_force.documents import (
    IDENTITY_FIELDS,
    PERSON_FIELDS,
    PROVIDER,
    Message,
    Node,
    Party,
    last_text,
)
from tests.brute_force.parties import get_merged_parties
from tests.support import utc_timestamp

_REGION_FIELDS = ("state", "county", "country", "latitude", "longitude")
_ADDRESS_FIELDS = ("address_line_1", "address_line_2", "city", "zip", *_REGION_FIELDS)


def _entity_id_or_default(entity_id: str | None) -> str:
    return "NA" if entity_id is None else entity_id


def _with_delimited_line(fields: tuple) -> tuple:
    return *fields, "|".join(fields)


def _forward_fill(values: list) -> list[str]:
    filled = [""]
    for value in values:
        filled.append(filled[-1] if value is None else value)
    return filled[1:]


def _party_record(party: Party) -> tuple:
    birth_date = (party.birth_date or "")[:10]
    names = party.texts("first_name", "middle_name", "last_name")
    birth_date = birth_date if len(birth_date) == 10 else "2999-01-01"
    return _entity_id_or_default(party.entity_id), *names, birth_date, party.ssn or ""


def party_text_export(tables: Tables):
    in_range = (party for party in tables.parties if "1" <= party.rowkey < "110900230")
    return [
        (party.rowkey, *_with_delimited_line(_party_record(party)))
        for party in in_range
    ]


def _party_extended_record(party: Party) -> tuple:
    key_chain = ",".join(map(":".join, party.listed_keys))
    return (
        *_party_record(party),
        *party.texts(*_ADDRESS_FIELDS),
        key_chain if len(key_chain) > 2 else "",
    )


def party_extended_export(tables: Tables):
    return [
        (party.rowkey, *_with_delimited_line(_party_extended_record(party)))
        for party in tables.parties
    ]


def party_delta_export(tables: Tables):
    before = {
        party.rowkey: _party_extended_record(party) for party in tables.live_parties
    }
    after = {
        key: _party_extended_record(party)
        for key, *_, party in get_merged_parties(tables)
        if party.readable
    }
    columns = ("entity_id", *PERSON_FIELDS, *_ADDRESS_FIELDS, "key_chain")
    for key in {*before, *after}:
        if key not in before:
            yield key, "insert", [], *after[key]
        elif key not in after:
            yield key, "delete", [], *before[key]
        elif changed_columns := [
            c for c, old, new in zip(columns, before[key], after[key]) if old != new
        ]:
            yield key, "update", changed_columns, *after[key]


def party_live_export(tables: Tables):
    return [
        (party.rowkey, party.status, *_party_record(party))
        for party in tables.live_parties
    ]


def _provider_flat_record(message: Message) -> tuple:
    def get_location_field(path: str) -> str:
        location_path = (
            f"{PROVIDER}//professional//hCPRole/serviceProviderPracticeLocation"
        )
        return message.top.last(f"{location_path}/{path}") or ""

    return (
        _entity_id_or_default(message.entity_id),
        *message.texts(*PERSON_FIELDS),
        *map(get_location_field, ("locationName", "city")),
        f"{get_location_field('postalCode/part1')}-{get_location_field('postalCode/part2')}",
        *map(
            get_location_field,
            ("state", "countyCode", "country/code", "latLong/lat", "latLong/long"),
        ),
    )


def provider_flat_export(tables: Tables):
    return [
        (message.rowkey, *_with_delimited_line(_provider_flat_record(message)))
        for message in tables.messages
    ]


def provider_text_roundtrip(tables: Tables):
    for message in tables.messages:
        fields = _provider_flat_record(message)
        yield message.rowkey, *fields, bool(set("".join(fields)) & set("|\n\r"))


def _addresses(message: Message) -> list[tuple]:
    org_names = _forward_fill([role.organization_name for role in message.roles])
    addresses = []
    for role, org_name in zip(message.roles, org_names):
        postcode = f"{role.part1 or ''}-{role.part2 or ''}" if role.has_postcode else ""
        other_values = (
            getattr(role, field) for field in (*_REGION_FIELDS, "tax_type", "tax_id")
        )
        values = (
            role.organization_id,
            org_name,
            role.address_line_1,
            role.city,
            postcode,
            *other_values,
        )
        addresses.append(tuple(value or "" for value in values))
    return addresses[::-1]


def _latest_keys(message: Message) -> list[tuple]:
    prev_names = ["", *_forward_fill([entry.name for entry in message.role_entries])]
    candidates = []
    for entry, prev_name in zip(message.role_entries, prev_names):
        for date_node in entry.node.find("/EffDate"):
            name = last_text(date_node.earlier("name"))
            start_dates = [
                node.last("/effStartDate")
                for node in (*date_node.earlier("EffDate"), date_node)
            ]
            value = last_text(date_node.earlier("value"))
            candidates.append(
                (
                    prev_name if name is None else name,
                    _forward_fill(start_dates)[-1],
                    value,
                )
            )
    keys = []
    for source, code in (("PULSE PROV CODE", "PULSE"), ("MPIN", "NDB")):
        matches = [
            (start, value) for name, start, value in candidates if name == source
        ] or [("", "")]
        start, value = max(matches, key=lambda candidate: candidate[0])
        keys.append((code, value if start else matches[-1][1]))
    return [key for key in keys if key[1]]


def provider_nested_export(tables: Tables):
    for message in tables.messages:
        addresses = [address[1:-2] for address in _addresses(message)]
        identity = _entity_id_or_default(message.entity_id), *message.texts(
            *PERSON_FIELDS
        )
        yield message.rowkey, *identity, addresses, _latest_keys(message)


def provider_golden_export(tables: Tables):
    for message in tables.messages:
        columns = (
            _forward_fill([getattr(entry, field) for entry in message.entries])
            for field in ("name", "value", "start", "cancel")
        )
        identity = _entity_id_or_default(message.entity_id), *message.texts(
            *IDENTITY_FIELDS
        )
        yield message.rowkey, *identity, _addresses(message), list(zip(*columns))[::-1]


def provider_lines_export(tables: Tables):
    path = f"{PROVIDER}//professional//hCPRole//ServiceProviderIDObj//taxID/value"
    for line in tables.lines:
        ssn = last_text(
            [n for n in line.top.find(path) if last_text(n.earlier("name")) == "SSN"]
        )
        if line.readable:
            yield _with_delimited_line(
                (
                    _entity_id_or_default(line.line_id),
                    *line.texts(*PERSON_FIELDS[:4]),
                    ssn or "",
                )
            )


def provider_time_range_export(tables: Tables):
    in_window = (
        m
        for m in tables.messages
        if utc_timestamp("07-01") <= m.cell_ts < utc_timestamp("12-01")
    )
    return [
        (
            m.rowkey,
            m.cell_ts,
            _entity_id_or_default(m.entity_id),
            *m.texts(*IDENTITY_FIELDS),
        )
        for m in in_window
    ]


def xml_mapped_extract(tables: Tables):
    for message in tables.messages:
        root = message.top
        gender = root.first("//professional/gender")
        telehealth = root.first("//telehealth//offered")
        yield (
            message.rowkey,
            message.message_id,
            "U" if gender is None else gender,
            root.first("//lastName") or "",
            root.last("//hCPRole//city") or "",
            "N" if telehealth is None else telehealth,
            [node.text for node in root.find("//taxID/value")],
        )


def provider_role_rows(tables: Tables):
    fields = (
        "address_line_1",
        "city",
        "part1",
        "part2",
        *_REGION_FIELDS,
        "tax_type",
        "tax_id",
    )
    for message in tables.messages:
        filled_names = _forward_fill([role.organization_name for role in message.roles])
        for role_no, (role, filled_name) in enumerate(
            zip(message.roles, filled_names), 1
        ):
            organization = role.organization_id, role.organization_name, filled_name
            values = (getattr(role, field) for field in fields)
            yield message.rowkey, role_no, message.entity_id, *organization, *values


def provider_identifier_rows(tables: Tables):
    for message in tables.messages:
        for role_no, parent in enumerate([message, *message.roles]):
            for entry_no, entry in enumerate(parent.entries, 1):
                values = entry.name, entry.value, entry.start, entry.cancel
                yield message.rowkey, role_no, entry_no, message.entity_id, *values


def xml_leaf_rows(tables: Tables):
    def build_xpath(node: Node) -> str:
        if not node.parent:
            return ""
        return f"{build_xpath(node.parent)}/{node.name}[{len(node.earlier(node.name)) + 1}]"

    for party in tables.parties:
        for leaf_no, leaf in enumerate(party.top.leaves, 1):
            yield party.rowkey, leaf_no, build_xpath(leaf), leaf.text


def provider_carry_over_audit(tables: Tables):
    for message in tables.messages:
        fields = {
            "organization_name": [role.organization_name for role in message.roles],
            "source_name": [entry.name for entry in message.entries],
            "source_id": [entry.value for entry in message.entries],
            "start_date": [entry.start for entry in message.entries],
            "cancel_date": [entry.cancel for entry in message.entries],
        }
        for name, values in fields.items():
            source_position, fill_value = None, ""
            for position, value in enumerate(values, 1):
                if value is not None:
                    source_position, fill_value = position, value
                elif fill_value:
                    yield message.rowkey, message.entity_id, name, position, source_position, fill_value
