"""Parsing for party XML documents, each of which holds one person record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordloom.functions import xml
from recordloom.operators.documents import parse_readable_documents
from recordloom.operators.latest import get_latest_records
from recordloom.sources.keyed import Scan, scan_records

DOCUMENT = "raw_xml"
DELETED = "Deleted"

# Ordering columns for party records; the highest values identify the latest record.
RECORD_ORDER = ("cell_ts", "rowkey")

# Column family and column names for a party's status and document in the cell log.
CELL_FAMILY = "ri"
STATUS_CELL = "status"
DOCUMENT_CELL = "rawXml"

# Maps name and address fields to their XML elements.
_NAME_ELEMENTS = {
    "first_name": "GivenNameOne",
    "middle_name": "GivenNameTwo",
    "last_name": "LastName",
}
_ADDRESS_ELEMENTS = {
    "address_line_1": "AddressLineOne",
    "address_line_2": "AddressLineTwo",
    "city": "City",
    "zip": "ZipPostalCode",
    "state": "ProvinceStateValue",
    "county": "CountyCode",
    "country": "CountryValue",
    "latitude": "LatitudeDegrees",
    "longitude": "LongitudeDegrees",
}
NAME_FIELDS = tuple(_NAME_ELEMENTS)
ADDRESS_FIELDS = tuple(_ADDRESS_ELEMENTS)

SOURCE_KEY_PATH = "//TCRMAdminContEquivBObj"
SOURCE_KEY = {
    "source_system": xml.last("/AdminSystemValue"),
    "source_id": xml.last("/AdminPartyId"),
}


def layout(*fields: str, any_order: bool = False) -> xml.Layout:
    """Return XML selectors for the given fields.

    A party can have several names, identifications and addresses. Fields come from the preferred
    name, the SSN and the mailing address, each independently taking its last occurrence. A value
    must follow its qualifier to match, unless ``any_order`` allows the qualifier in any position.
    """
    position = "beside" if any_order else "after"
    mailing_path = f"//TCRMPartyAddressBObj/TCRMAddressBObj[{position} AddressUsageValue='Mailing']"
    selectors = {
        "entity_id": xml.first("//EntityId"),
        "birth_date": xml.first("//BirthDate"),
        "merge_target": xml.first("//TCRMPartyLinkBObj/TargetEntityId"),
        "source_keys": xml.struct_array(SOURCE_KEY_PATH, SOURCE_KEY),
        "ssn": xml.last(
            "//TCRMPartyIdentificationBObj"
            f"/IdentificationNumber[{position} IdentificationValue='Social Security Number']"
        ),
    }
    for name, element in _NAME_ELEMENTS.items():
        selectors[name] = xml.last(
            f"//TCRMPersonNameBObj/{element}[{position} NameUsageValue='Preferred']"
        )
    for name, element in _ADDRESS_ELEMENTS.items():
        selectors[name] = xml.last(f"{mailing_path}/{element}")
    return {name: selectors[name] for name in fields}


def live_parties(records: DataFrame, *fields: str) -> DataFrame:
    """Return ``rowkey``, ``cell_ts`` and the given fields for parseable, non-deleted parties."""
    active_df = scan_records(records, Scan(drop_status=DELETED), ["cell_ts", DOCUMENT])
    return parse_readable_documents(active_df, DOCUMENT, layout(*fields))


def complete_keys(source_keys: Column | str) -> Column:
    """Return the distinct source keys that have both a system and an id."""
    return F.filter(
        F.array_distinct(source_keys),
        lambda key: (key["source_system"] != "") & (key["source_id"] != ""),
    )


def resolve_source_key_owners(
    records: DataFrame, *fields: str, **aggregates: Column
) -> DataFrame:
    """Map each complete source key to the latest non-deleted party with that key and an entity id.

    Returns its ``entity_id``, ``rowkey`` and ``fields``, plus ``aggregates`` over all such parties.
    """
    parties_df = live_parties(records, "entity_id", "source_keys", *fields).filter(
        "entity_id != ''"
    )
    exploded_keys = F.inline(complete_keys("source_keys"))
    candidates_df = parties_df.select(
        exploded_keys, "entity_id", "rowkey", "cell_ts", *fields
    )
    return get_latest_records(
        candidates_df, list(SOURCE_KEY), RECORD_ORDER, **aggregates
    ).drop("cell_ts")
