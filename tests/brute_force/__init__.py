"""Brute-force reference implementations of each job that share no code with the library."""

from __future__ import annotations

from functools import cache, cached_property
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.brute_force.documents import Message, Party
from tests.brute_force.values import group_by, newest, trim


class Tables:
    """In-memory cache of the standard tables in a folder."""

    def __init__(self, folder: Path | str) -> None:
        self.folder = str(folder)
        self.rows = cache(self._load)

    def _load(self, name: str) -> list[SimpleNamespace]:
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        return [SimpleNamespace(**row) for row in table.to_pylist()]

    @cached_property
    def all_parties(self) -> list[Party]:
        return [Party(row.raw_xml, row) for row in self.rows("party_records")]

    @cached_property
    def parties(self) -> list[Party]:
        return [party for party in self.all_parties if party.readable]

    @cached_property
    def live_parties(self) -> list[Party]:
        return [party for party in self.parties if party.status != "Deleted"]

    @cached_property
    def all_messages(self) -> list[Message]:
        return [Message(row.raw_msg, row) for row in self.rows("provider_records")]

    @cached_property
    def messages(self) -> list[Message]:
        return [message for message in self.all_messages if message.readable]

    @cached_property
    def histories(self) -> dict[str, list[Message]]:
        """Each provider's messages, oldest first."""
        sorted_messages = sorted((m for m in self.messages if m.entity_id), key=newest)
        return group_by(sorted_messages, lambda message: message.entity_id)

    @cached_property
    def providers(self) -> list[Message]:
        return [history[-1] for history in self.histories.values()]

    @cached_property
    def lines(self) -> list[Message]:
        return [
            Message(trim(row.line_text), row) for row in self.rows("provider_lines")
        ]
