"""Exports defined by a declarative mapping from XML paths to columns."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.functions import xml
from recordloom.plans.exports import export_table
from recordloom.records import provider
from recordloom.records.exported import RecordSpec
from recordloom.sources.tables import read_table

_SELECTOR_FACTORIES = {"first": xml.first, "last": xml.last, "all": xml.every}


@dataclass(frozen=True)
class MappedColumn:
    """A column holding the text of the ``first``, the ``last`` or ``all`` matches of a path.

    The default applies only when nothing matches; in that case ``all`` returns an empty array.
    """

    column: str
    path: str
    choice: str = "first"
    default: str | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z]\w*", self.column, re.ASCII):
            raise ValueError(f"not a column name: {self.column!r}")
        if self.choice not in _SELECTOR_FACTORIES:
            raise ValueError(
                f"{self.column}: the choice must be one of {list(_SELECTOR_FACTORIES)}"
            )
        if not self.selector.path:
            raise ValueError(f"{self.column}: the path is empty")
        if self.default is not None and (
            self.choice == "all" or not isinstance(self.default, str)
        ):
            raise ValueError(
                f"{self.column}: a default is a text, for the choices first and last"
            )

    @property
    def selector(self) -> xml.Selector:
        """The XML selector that extracts this column's value."""
        return _SELECTOR_FACTORIES[self.choice](self.path)


# Provider feed fields not covered by the fixed-schema exports.
PROVIDER_EXTRAS = (
    MappedColumn("message_id", "//header/messageID"),
    MappedColumn("gender", "//professional/gender", default="U"),
    MappedColumn("any_last_name", "//lastName", default=""),
    MappedColumn("last_city", "//hCPRole//city", "last", default=""),
    MappedColumn("telehealth", "//telehealth//offered", default="N"),
    MappedColumn("tax_ids", "//taxID/value", "all"),
)


def build_mapped_record(mapping: Sequence[MappedColumn]) -> RecordSpec:
    """Build a ``RecordSpec`` from a column mapping, for use with any export."""
    if not mapping or len({entry.column.lower() for entry in mapping}) < len(mapping):
        raise ValueError("a mapping needs at least one column, and no column twice")
    entries_by_alias = {f"_found_{entry.column}": entry for entry in mapping}
    return RecordSpec(
        {name: entry.selector for name, entry in entries_by_alias.items()},
        {
            entry.column: F.coalesce(name, F.lit(entry.default))
            for name, entry in entries_by_alias.items()
        },
    )


def xml_mapped_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    mapping: Sequence[MappedColumn] = PROVIDER_EXTRAS,
    strict: bool = False,
) -> DataFrame:
    """Export additional provider message fields to Parquet using a column mapping."""
    record_spec = build_mapped_record(mapping)
    table = read_table(spark, data_dir, "provider_records")
    return export_table(
        table, provider.DOCUMENT, record_spec, output, "parquet", strict=strict
    ).records
