"""Parsing for provider messages, each a full point-in-time snapshot of one care provider."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordloom.functions import xml
from recordloom.operators.documents import parse_readable_documents
from recordloom.operators.latest import get_latest_records

DOCUMENT = "raw_msg"

# Ordering columns for a provider's messages; the highest values identify the latest message.
MESSAGE_ORDER = ("cell_ts", "rowkey")

# Maps source systems to their export codes, in key chain order.
SOURCE_CODES = {"PULSE PROV CODE": "PULSE", "MPIN": "NDB"}

PROVIDER = "//ProvMasterMsg//body//provider"
ENTERPRISE_ID = f"{PROVIDER}//providerIDObj//enterpriseID"
PROFESSIONAL = f"{PROVIDER}//professional"
ROLE = f"{PROFESSIONAL}//hCPRole"

# Paths relative to a role element.
ROLE_IDENTIFIER = "/hCPRoleIDObj/OtherID"
_OWNER = "/ServiceProviderIDObj/relationshipOwner"
_LOCATION = "/serviceProviderPracticeLocation"

# Selectors for message-level fields; each takes the first occurrence.
_MESSAGE_FIELDS = {
    "message_id": xml.first("//header/messageID").within("messageID"),
    "entity_id": xml.first(f"{ENTERPRISE_ID}//value").within("enterpriseID"),
    "first_name": xml.first(f"{PROFESSIONAL}//name//firstName").within("firstName"),
    "middle_name": xml.first(f"{PROFESSIONAL}//name//middleName").within("middleName"),
    "last_name": xml.first(f"{PROFESSIONAL}//name//lastName").within("lastName"),
    "birth_date": xml.first(f"{PROFESSIONAL}//dateOfBirth").within("dateOfBirth"),
    "ssn": xml.first(f"{PROFESSIONAL}//hCPIDObj//ssn//value").within("hCPIDObj"),
    "npi_id": xml.first(f"{PROFESSIONAL}//hCPIDObj//nonValidatedNPI//value").within(
        "hCPIDObj"
    ),
}
IDENTITY_FIELDS = (
    "first_name",
    "middle_name",
    "last_name",
    "birth_date",
    "ssn",
    "npi_id",
)

# Paths for role-level fields; each takes the last occurrence. The "realted" typo is in the feed.
ROLE_PATHS = {
    "organization_id": f"{_OWNER}/realtedTINOwner/organizationId/value",
    "organization_name": f"{_OWNER}/relatedSPOwner/organizationNames/name",
    "address_line_1": f"{_LOCATION}/locationName",
    "city": f"{_LOCATION}/city",
    "zip_part1": f"{_LOCATION}/postalCode/part1",
    "zip_part2": f"{_LOCATION}/postalCode/part2",
    "state": f"{_LOCATION}/state",
    "county": f"{_LOCATION}/countyCode",
    "country": f"{_LOCATION}/country/code",
    "latitude": f"{_LOCATION}/latLong/lat",
    "longitude": f"{_LOCATION}/latLong/long",
    "tax_type": "/ServiceProviderIDObj/taxID/name",
    "tax_id": "/ServiceProviderIDObj/taxID/value",
}

# An effective-dated external id. The element is otherID on providers and OtherID on roles.
IDENTIFIER = {
    "source_name": xml.last("/name"),
    "source_id": xml.last("/value"),
    "start_date": xml.last("/EffDate/effStartDate"),
    "cancel_date": xml.last("/EffDate/effCancelDate"),
}
_OWN_IDENTIFIER = f"{PROFESSIONAL}//hCPIDObj//otherID"
IDENTIFIERS = xml.struct_array(_OWN_IDENTIFIER, IDENTIFIER).within("hCPIDObj")
# Like IDENTIFIERS, but missing fields are forward-filled from the previous identifier.
CARRIED_IDENTIFIERS = xml.struct_array(
    _OWN_IDENTIFIER, IDENTIFIER, carried=IDENTIFIER
).within("hCPIDObj")


def layout(*fields: str, **selectors: xml.Selector) -> xml.Layout:
    """Return selectors for ``entity_id`` and the given message fields, followed by ``selectors``."""
    field_selectors = {name: _MESSAGE_FIELDS[name] for name in ("entity_id", *fields)}
    return {**field_selectors, **selectors}


def roles(*fields: str) -> xml.Selector:
    """Return a selector for the given fields of each role, in document order.

    ``carried_name`` is the organization name, forward-filled from earlier roles when missing.
    """
    selectors = {name: xml.last(path) for name, path in ROLE_PATHS.items()}
    selectors["n_postcodes"] = xml.count(f"{_LOCATION}/postalCode")
    selectors["identifiers"] = xml.struct_array(ROLE_IDENTIFIER, IDENTIFIER)
    selectors["carried_name"] = selectors["organization_name"]
    return xml.struct_array(
        ROLE, {name: selectors[name] for name in fields}, {"carried_name"} & set(fields)
    )


def readable_messages(
    records: DataFrame, *fields: str, **selectors: xml.Selector
) -> DataFrame:
    """Return ``rowkey``, ``cell_ts``, ``entity_id`` and the given fields for parseable messages."""
    messages_df = records.select("rowkey", "cell_ts", DOCUMENT)
    return parse_readable_documents(messages_df, DOCUMENT, layout(*fields, **selectors))


def identified_messages(
    records: DataFrame, *fields: str, **selectors: xml.Selector
) -> DataFrame:
    """Return the parseable messages that have a non-empty ``entity_id``."""
    return readable_messages(records, *fields, **selectors).filter("entity_id != ''")


def current_messages(
    records: DataFrame, *fields: str, **selectors: xml.Selector
) -> DataFrame:
    """Return the latest message for each provider."""
    return get_latest_records(
        identified_messages(records, *fields, **selectors), ["entity_id"], MESSAGE_ORDER
    )


def current_roles(records: DataFrame, *fields: str) -> DataFrame:
    """Return ``entity_id``, ``role_no`` and the given fields per role in the latest messages."""
    providers_df = current_messages(records, roles=roles(*fields))
    exploded_df = providers_df.select(
        "entity_id", F.posexplode("roles").alias("at", "role")
    )
    return exploded_df.selectExpr("entity_id", "at + 1 AS role_no", "role.*")


def field_observations(
    records: DataFrame, fields: Sequence[str], role_fields: Sequence[str]
) -> DataFrame:
    """Unpivot parseable messages and their roles to ``cell_ts``, ``field_name`` and ``field_value``.

    The message fields always include ``entity_id``. Missing fields have a null value.
    """

    def build_field_entries(
        names: Sequence[str], get_value: Callable[[str], Column]
    ) -> Column:
        return F.array(
            *(
                F.struct(
                    F.lit(n).alias("field_name"), get_value(n).alias("field_value")
                )
                for n in names
            )
        )

    messages_df = readable_messages(records, *fields, roles=roles(*role_fields))
    role_entries = F.transform(
        "roles", lambda role: build_field_entries(role_fields, role.getField)
    )
    all_entries = F.concat(
        build_field_entries(["entity_id", *fields], F.col), F.flatten(role_entries)
    )
    return messages_df.select("cell_ts", F.inline(all_entries))
