"""Export record definitions and their mappings from parsed document fields.

Downstream consumers expect non-null strings: missing values default to ``''`` and a missing
entity id to ``NA``. Arrays are in reverse document order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordloom.functions import xml
from recordloom.functions.identity import exported_birth_date
from recordloom.functions.text import default_if_null
from recordloom.records import party, provider

UNKNOWN_ENTITY = "NA"

_PERSON_FIELDS = ("first_name", "middle_name", "last_name", "birth_date", "ssn")
_ADDRESS_FIELDS = ("address_line_1", "city", "zip", "state", "county", "country")
_LOCATION_FIELDS = (*_ADDRESS_FIELDS, "latitude", "longitude")

# Maps golden record field names to the dated identifier fields they are read from.
_GOLDEN_KEY_FIELDS = {
    "sourcename": "source_name",
    "sourceid": "source_id",
    "neweffstrtdate": "start_date",
    "neweffenddate": "cancel_date",
}


@dataclass(frozen=True)
class RecordSpec:
    """An XML layout to parse and the column expressions that derive the output fields from it."""

    layout: xml.Layout
    fields: Mapping[str, Column]

    def build(self, parsed_df: DataFrame) -> DataFrame:
        """Replace the layout columns with the output fields, keeping passthrough columns first."""
        passthrough_cols = [
            name for name in parsed_df.columns if name not in self.layout
        ]
        return parsed_df.select(
            *passthrough_cols, *(expr.alias(name) for name, expr in self.fields.items())
        )


def party_record(any_order: bool = False) -> RecordSpec:
    """Return the spec for a party's six identity fields."""
    layout = party.layout("entity_id", *_PERSON_FIELDS, any_order=any_order)
    return RecordSpec(
        layout, {**_identity_columns(), "birth_date": exported_birth_date("birth_date")}
    )


def party_extended_record(any_order: bool = False) -> RecordSpec:
    """Return the 16-field party spec: identity, mailing address and source key chain."""
    identity_spec = party_record(any_order)
    source_key = {**party.SOURCE_KEY, "content": xml.first(""), "child": xml.tag("//*")}
    layout = {
        **identity_spec.layout,
        **party.layout(*party.ADDRESS_FIELDS, any_order=any_order),
        "source_keys": xml.struct_array(party.SOURCE_KEY_PATH, source_key),
    }
    address_cols = {name: default_if_null(name) for name in party.ADDRESS_FIELDS}
    return RecordSpec(
        layout,
        {**identity_spec.fields, **address_cols, "key_chain": _format_source_keys()},
    )


def provider_identity_record() -> RecordSpec:
    """Return the spec for a provider's seven identity fields."""
    layout = provider.layout(*provider.IDENTITY_FIELDS)
    return RecordSpec(
        layout, {**_identity_columns(), "npi_id": default_if_null("npi_id")}
    )


def provider_flat_record() -> RecordSpec:
    """Return the provider spec with one address, using each field's last value across roles."""
    location_selectors = {
        name: xml.last(provider.ROLE + provider.ROLE_PATHS[name])
        for name in _with_zip_parts(_LOCATION_FIELDS)
    }
    address_cols = {name: default_if_null(name) for name in _LOCATION_FIELDS}
    address_cols["zip"] = _format_postcode(F.col("zip_part1"), F.col("zip_part2"))
    return RecordSpec(
        provider.layout(*_PERSON_FIELDS, **location_selectors),
        {**_identity_columns(), **address_cols},
    )


def provider_nested_record(carry_forward: bool = True) -> RecordSpec:
    """Return the provider spec with an address per role and the latest key in two source systems.

    With ``carry_forward``, a missing organization name is forward-filled from the previous role,
    and a missing source name from the previous identifier.
    """
    address_fields = ("organization_name", *_LOCATION_FIELDS)
    part_selectors = {
        "tag": xml.tag(""),
        "source": xml.if_named("name", xml.first("")),
        "value": xml.if_named("value", xml.first("")),
        "start": xml.if_named("EffDate", xml.last("/effStartDate")),
    }
    parts = xml.struct_array("/*", part_selectors, carried=["source", "value", "start"])
    layout = provider.layout(
        *_PERSON_FIELDS,
        roles=_address_roles(address_fields, carry_forward),
        role_keys=xml.struct_array(
            provider.ROLE + provider.ROLE_IDENTIFIER,
            {"source": xml.last("/name"), "parts": parts},
            carried=["source"],
        ),
    )
    array_cols = {
        "address": _addresses(address_fields, carry_forward),
        "key_chain": _latest_role_keys(carry_forward),
    }
    return RecordSpec(layout, {**_identity_columns(), **array_cols})


def provider_golden_record(carry_forward: bool = True) -> RecordSpec:
    """Return the full provider spec, with NPI, organization and tax ids, and all dated identifiers.

    With ``carry_forward``, a missing organization name is forward-filled from the previous role,
    and missing identifier fields from the previous identifier.
    """
    fields = (
        "organization_id",
        "organization_name",
        *_LOCATION_FIELDS,
        "tax_type",
        "tax_id",
    )
    layout = provider.layout(
        *provider.IDENTITY_FIELDS,
        roles=_address_roles(fields, carry_forward),
        identifiers=(
            provider.CARRIED_IDENTIFIERS if carry_forward else provider.IDENTIFIERS
        ),
    )

    def build_key(identifier: Column) -> Column:
        values = (
            default_if_null(identifier[source]).alias(name)
            for name, source in _GOLDEN_KEY_FIELDS.items()
        )
        return F.struct(*values)

    extra_cols = {
        "npi_id": default_if_null("npi_id"),
        "address": _addresses(fields, carry_forward),
        "key_chain": F.reverse(F.transform("identifiers", build_key)),
    }
    return RecordSpec(layout, {**_identity_columns(), **extra_cols})


def provider_line_layout(*fields: str) -> xml.Layout:
    """Return the line file layout. The id is its element's full text, as ``value`` may be absent."""
    entity_id = xml.first(provider.ENTERPRISE_ID).within("enterpriseID")
    return provider.layout(*fields, entity_id=entity_id)


def provider_line_record() -> RecordSpec:
    """Return the six-field identity spec for line files. The SSN comes from the role tax ids."""
    ssn = xml.last(
        f"{provider.ROLE}//ServiceProviderIDObj//taxID/value[after name='SSN']"
    )
    return RecordSpec(
        {**provider_line_layout(*_PERSON_FIELDS), "ssn": ssn}, _identity_columns()
    )


def _identity_columns() -> dict[str, Column]:
    person_cols = {name: default_if_null(name) for name in _PERSON_FIELDS}
    return {"entity_id": default_if_null("entity_id", UNKNOWN_ENTITY), **person_cols}


def _with_zip_parts(fields: Sequence[str]) -> list[str]:
    return [name for name in fields if name != "zip"] + ["zip_part1", "zip_part2"]


def _format_postcode(part1: Column, part2: Column) -> Column:
    return F.concat_ws("-", default_if_null(part1), default_if_null(part2))


def _format_source_keys() -> Column:
    """Format non-empty keys as comma-separated ``system:id`` pairs; ``''`` if too short for a pair."""
    non_empty_keys = F.filter(
        "source_keys", lambda key: (key["content"] != "") | key["child"].isNotNull()
    )
    pairs = F.transform(
        non_empty_keys,
        lambda key: F.array_join(
            F.array(key["source_system"], key["source_id"]), ":", ""
        ),
    )
    key_chain = F.array_join(pairs, ",")
    return F.when(F.length(key_chain) >= len("s:1"), key_chain).otherwise("")


def _role_field(name: str, carry_forward: bool) -> str:
    return "carried_name" if carry_forward and name == "organization_name" else name


def _address_roles(fields: Sequence[str], carry_forward: bool) -> xml.Selector:
    role_fields = (_role_field(name, carry_forward) for name in _with_zip_parts(fields))
    return provider.roles(*role_fields, "n_postcodes")


def _addresses(fields: Sequence[str], carry_forward: bool) -> Column:
    def build_address(role: Column) -> Column:
        values = {name: role[_role_field(name, carry_forward)] for name in fields}
        postcode = _format_postcode(role["zip_part1"], role["zip_part2"])
        values["zip"] = F.when(role["n_postcodes"] > 0, postcode)
        return F.struct(
            *(default_if_null(value).alias(name) for name, value in values.items())
        )

    return F.reverse(F.transform("roles", build_address))


def _latest_role_keys(carry_forward: bool) -> Column:
    """Return the latest role identifier per known source system, comparing start dates as strings.

    Ties keep the first candidate, or the last if none has a date. Empty results are dropped.
    """
    empty_fields = (F.lit("").alias("value"), F.lit("").alias("start"))
    initial_keys = F.array(
        *(
            F.struct(F.lit(s).alias("source"), *empty_fields)
            for s in provider.SOURCE_CODES
        )
    )

    def merge_key(acc: Column, key: Column) -> Column:
        def pick_latest(current: Column) -> Column:
            is_later = (current["start"] == "") | (key["start"] > current["start"])
            return F.when(
                (key["source"] == current["source"]) & is_later, key
            ).otherwise(current)

        return F.transform(acc, pick_latest)

    key_chain = F.zip_with(
        F.lit(list(provider.SOURCE_CODES.values())),
        F.aggregate(_dated_role_keys(carry_forward), initial_keys, merge_key),
        lambda code, latest: F.struct(
            code.alias("key_chain"), latest["value"].alias("key_value")
        ),
    )
    return F.filter(key_chain, lambda key: key["key_value"] != "")


def _dated_role_keys(carry_forward: bool) -> Column:
    """Return a candidate key per ``EffDate``, using the preceding fields of its role identifier."""

    def build_candidates(identifier: Column, index: Column) -> Column:
        fallback_source = (
            F.get("role_keys", index - 1)["source"] if carry_forward else F.lit("")
        )

        def build_candidate(part: Column) -> Column:
            return F.struct(
                default_if_null(F.coalesce(part["source"], fallback_source)).alias(
                    "source"
                ),
                default_if_null(part["value"]).alias("value"),
                default_if_null(part["start"]).alias("start"),
            )

        date_parts = F.filter(
            identifier["parts"], lambda part: part["tag"] == "EffDate"
        )
        return F.transform(date_parts, build_candidate)

    return F.flatten(F.transform("role_keys", build_candidates))
