"""Expected rows for the feed monitoring, service and sales jobs."""

from __future__ import annotations

import csv
import re
from collections import Counter
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise
from types import SimpleNamespace

from tests.brute_force import Tables
from tests.brute_force.documents import PERSON_FIELDS
from tests.brute_force.parties import group_parties_by_source_key
from tests.brute_force.providers import group_periods_by_id
from tests.brute_force.values import day, distinct, group_by, month, size, trim


def _fields(line: SimpleNamespace) -> list[str]:
    return next(csv.reader([line.line_text], delimiter="|"))


def _parse_valid_services(tables: Tables) -> list[SimpleNamespace]:
    services = []
    for line in tables.rows("pipe_rows"):
        fields = _fields(line)
        if len(fields) == 8 and fields[0] and day(fields[5]):
            if re.fullmatch(r"-?[0-9]{1,10}(\.[0-9]{1,2})?", fields[6]):
                services.append(
                    SimpleNamespace(
                        place=(line.file_name, line.line_no),
                        id=fields[0],
                        member=tuple(fields[1:3]),
                        provider=tuple(fields[3:5]),
                        day=day(fields[5]),
                        amount=Decimal(fields[6]),
                    )
                )
    return sorted(services, key=lambda service: service.place)


def converted_lines(tables: Tables):
    parsed_rows = map(_fields, tables.rows("pipe_rows"))
    return [
        [field or None for field in fields]
        for fields in parsed_rows
        if len(fields) == 8
    ]


def service_member_totals(tables: Tables):
    crosswalk = {
        key: group[-1].entity_id
        for key, group in group_parties_by_source_key(tables).items()
    }
    deduplicated = {
        service.id: service for service in _parse_valid_services(tables)
    }.values()
    for key, group in group_by(
        deduplicated, lambda s: (crosswalk.get(s.member), month(s.day))
    ).items():
        n_systems = len(distinct(service.member[0] for service in group))
        yield *key, len(group), n_systems, sum(service.amount for service in group)


def service_provider_resolution(tables: Tables):
    periods_by_id = group_periods_by_id(tables)
    for service in _parse_valid_services(tables):
        periods = periods_by_id.get(service.provider, [])
        active_periods = (
            period for period in periods if period.first <= service.day <= period.last
        )
        candidates = [
            (service.day - period.first, period.entity) for period in active_periods
        ]
        n_providers = len({entity_id for _, entity_id in candidates})
        outcomes = ["out_of_period" if periods else "unknown", "matched", "ambiguous"]
        result = (
            min(candidates)[1] if candidates else None,
            n_providers,
            outcomes[min(n_providers, 2)],
        )
        yield *service.place, service.id, service.day, *result


def enriched_services(tables: Tables):
    member_lookup = {
        key: (g[-1].entity_id, g[-1].state)
        for key, g in group_parties_by_source_key(tables).items()
    }
    for service in _parse_valid_services(tables):
        member = member_lookup.get(service.member, (None, None))
        yield *service.place, service.id, service.day, service.amount, *member


def nightly_extract_run(tables: Tables):
    validity_by_table = {
        "party_records": [
            p.readable for p in tables.all_parties if "1" <= p.rowkey < "110900230"
        ],
        "provider_records": [message.readable for message in tables.all_messages],
        "provider_lines": [line.readable for line in tables.lines],
        "pipe_rows": [len(_fields(line)) == 8 for line in tables.rows("pipe_rows")],
        "opportunities": [True for _ in tables.rows("opportunities")],
    }
    for name, flags in validity_by_table.items():
        n_input = len(tables.rows(name))
        yield name, n_input, n_input - len(flags), flags.count(False), flags.count(True)


def unreadable_documents(tables: Tables):
    documents = [("party_records", party.rowkey, party) for party in tables.all_parties]
    documents += [("provider_records", m.rowkey, m) for m in tables.all_messages]
    documents += [
        ("provider_lines", f"{m.file_name}:{m.line_no}", m) for m in tables.lines
    ]
    for table, key, document in documents:
        text = document.markup
        if text is None:
            yield table, key, "missing", None
        elif not document.readable:
            reason = (
                "doctype"
                if "<!DOCTYPE" in text
                else "malformed" if trim(text) else "blank"
            )
            yield table, key, reason, size(text)


def _count_message_errors(messages: list) -> tuple[int, int]:
    n_unreadable = sum(not message.readable for message in messages)
    return (
        n_unreadable,
        sum(not message.entity_id for message in messages) - n_unreadable,
    )


def sender_feed_scorecard(tables: Tables):
    def is_late(message) -> bool:
        if not re.match("[0-9]{13}", message.rowkey):
            return False
        load_ts = datetime.fromtimestamp(0, UTC) + timedelta(
            milliseconds=int(message.rowkey[:13])
        )
        return load_ts - message.cell_ts > timedelta(hours=24)

    for sender, group in group_by(
        tables.all_messages, lambda message: message.sender_id
    ).items():
        payloads = [message.markup for message in group if message.markup is not None]
        issue_counts = (
            *_count_message_errors(group),
            len(payloads) - len(set(payloads)),
            sum(map(is_late, group)),
        )
        n_providers = len(distinct(message.entity_id for message in group))
        yield sender, len(group), *issue_counts, n_providers, max(
            message.cell_ts for message in group
        )


def hourly_health(tables: Tables):
    def truncate_to_hour(message) -> datetime:
        return message.cell_ts.replace(minute=0, second=0, microsecond=0)

    for hour_start, group in group_by(tables.all_messages, truncate_to_hour).items():
        n_bytes = sum(size(message.markup) for message in group)
        yield hour_start, len(group), *_count_message_errors(group), n_bytes, 10 * sum(
            _count_message_errors(group)
        ) > len(group)


def file_ledger(tables: Tables):
    for file_name, lines in group_by(tables.lines, lambda line: line.file_name).items():
        n_readable = sum(line.readable for line in lines)
        n_providers = len(distinct(line.line_id for line in lines))
        yield file_name, len(lines), n_readable, len(lines) - n_readable, n_providers


def provider_lines_reconcile(tables: Tables):
    sorted_lines = sorted(tables.lines, key=lambda line: (line.file_name, line.line_no))
    file_records = {line.line_id: line for line in sorted_lines if line.line_id}
    table_records = {message.entity_id: message for message in tables.providers}
    for entity_id in {*file_records, *table_records}:
        line, message = file_records.get(entity_id), table_records.get(entity_id)
        if line is None:
            yield entity_id, "table_only", [], message.rowkey, None, None
        elif message is None:
            yield entity_id, "file_only", [], None, line.file_name, line.line_no
        else:
            mismatched_fields = [
                field
                for field in PERSON_FIELDS[:4]
                if line.texts(field) != message.texts(field)
            ]
            outcome = "differs" if mismatched_fields else "same"
            yield entity_id, outcome, mismatched_fields, message.rowkey, line.file_name, line.line_no


def xml_path_profile(tables: Tables):
    sources = {"party_records": tables.parties, "provider_records": tables.messages}
    for table, documents in sources.items():
        elements = ((d.rowkey, node) for d in documents for node in d.top.below)
        for path, group in group_by(elements, lambda element: element[1].trail).items():
            keys, nodes = zip(*group)
            lengths = [len(node.text) for node in nodes if not node.children]
            max_per_parent = max(Counter(node.parent for node in nodes).values())
            leaf_stats = len(lengths), lengths.count(0), max(lengths, default=None)
            yield table, path, len(set(keys)), len(nodes), max_per_parent, *leaf_stats


def xml_layout_drift(tables: Tables):
    path_rates = {}
    for month_start, group in group_by(
        tables.messages, lambda message: month(message.cell_ts)
    ).items():
        counts = Counter(
            path for m in group for path in {node.trail for node in m.top.below}
        )
        path_rates[month_start] = {
            path: Fraction(count, len(group)) for path, count in counts.items()
        }
    for prev_month, curr_month in pairwise(sorted(path_rates)):
        for path in {*path_rates[prev_month], *path_rates[curr_month]}:
            prev_rate = path_rates[prev_month].get(path, 0)
            curr_rate = path_rates[curr_month].get(path, 0)
            change = (
                "shifted"
                if prev_rate and curr_rate
                else "vanished" if prev_rate else "appeared"
            )
            if change != "shifted" or abs(curr_rate - prev_rate) >= Fraction(1, 10):
                yield curr_month, path, change, float(curr_rate), float(prev_rate)


def profile_columns(tables: Tables, dtypes: list[tuple[str, str]]):
    for position, (name, data_type) in enumerate(dtypes, 1):
        counts = Counter(getattr(row, name) for row in tables.rows("opportunities"))
        n_rows = counts.total()
        n_null = counts.pop(None, 0)
        max_length = (
            max(map(len, counts), default=None) if data_type == "string" else None
        )
        max_frequency = max(counts.values(), default=0)
        yield name, position, data_type, n_rows, n_null, len(
            counts
        ), max_frequency, max_length


def xml_layout_validation(tables: Tables):
    rules = {
        "provider": "providerIDObj professional",
        "professional": "name* dateOfBirth? gender? legacyRegion? telehealth? hCPIDObj hCPRole*",
        "taxID": "name value",
        "otherID": "name value EffDate?",
        "OtherID": "name value EffDate?",
        "EffDate": "effStartDate effCancelDate?",
    }

    def find_violations(rule: list[str], actual_tags: list[str]):
        expected_tags = [entry.rstrip("?*") for entry in rule]
        for entry, name in zip(rule, expected_tags):
            if entry == name and name not in actual_tags:
                yield name, "missing"
            if not entry.endswith("*") and actual_tags.count(name) > 1:
                yield name, "repeated"
        for i, name in enumerate(actual_tags):
            if name not in expected_tags:
                yield name, "unknown"
            elif set(actual_tags[:i]) & set(
                expected_tags[expected_tags.index(name) + 1 :]
            ):
                yield name, "misplaced"

    counts = Counter(
        (message.rowkey, node.name, *violation)
        for message in tables.messages
        for node in message.top.below
        if node.name in rules
        for violation in set(
            find_violations(
                rules[node.name].split(), [child.name for child in node.children]
            )
        )
    )
    return [(*key, n_parents) for key, n_parents in counts.items()]


def flag_rows_for_erasure(tables: Tables):
    """Yield ``(row, table, audit_key, should_erase)`` for each row of the four affected tables."""
    records = tables.rows("party_records")
    cells = tables.rows("party_cells")
    rows_with_status = (row for row in records if row.status is not None)
    statuses = [
        (row.cell_ts, 0, row.rowkey, row.status.encode()) for row in rows_with_status
    ]
    for cell in cells:
        if (cell.col_family, cell.col_name) == ("ri", "status"):
            statuses.append((cell.cell_ts, 1, cell.rowkey, cell.cell_bytes))
    latest_statuses = {rowkey: status for _, _, rowkey, status in sorted(statuses)}
    deleted_rowkeys = {
        rowkey for rowkey, status in latest_statuses.items() if status == b"Deleted"
    }
    source_keys = {
        key
        for party in tables.parties
        if party.rowkey in deleted_rowkeys
        for key in party.keys
    }
    source_keys -= {
        key
        for party in tables.parties
        if party.rowkey not in deleted_rowkeys
        for key in party.keys
    }

    for name in ("party_records", "party_cells"):
        yield from (
            (row, name, row.rowkey, row.rowkey in deleted_rowkeys)
            for row in tables.rows(name)
        )
    for row in tables.rows("match_reviews"):
        should_erase = (
            row.left_rowkey in deleted_rowkeys or row.right_rowkey in deleted_rowkeys
        )
        yield row, "match_reviews", str(row.review_id), should_erase
    for row in tables.rows("pipe_rows"):
        should_erase = (
            len(_fields(row)) == 8 and tuple(_fields(row)[1:3]) in source_keys
        )
        yield row, "pipe_rows", f"{row.file_name}:{row.line_no}", should_erase


def party_erasure_run(tables: Tables):
    counts = Counter(
        (table, key)
        for _, table, key, should_erase in flag_rows_for_erasure(tables)
        if should_erase
    )
    return [(*key, n_removed) for key, n_removed in counts.items()]
