"""Tests for record extraction from hand-written documents. All persons and IDs are synthetic."""

from __future__ import annotations

import pytest

from recordloom.plans.exports import extract_records
from recordloom.records import exported
from tests.support import xml_element, message


@pytest.fixture
def extract(spark):
    def run(spec: exported.RecordSpec, document: str):
        df = spark.createDataFrame([(document,)], "document string")
        return extract_records(df, "document", spec).first()

    return run


def name(usage: str, **fields: str) -> str:
    return xml_element("TCRMPersonNameBObj", NameUsageValue=usage, **fields)


def make_source_key_xml(*content: str, **fields: str) -> str:
    return xml_element("TCRMAdminContEquivBObj", *content, **fields)


def role(*content: str, organization: str | None = None, **location: str) -> str:
    names = xml_element(
        "relatedSPOwner", organizationNames=xml_element("name", organization or "")
    )
    owner = xml_element("ServiceProviderIDObj", relationshipOwner=names)
    location_xml = xml_element("serviceProviderPracticeLocation", **location)
    return xml_element(
        "hCPRole", "" if organization is None else owner, location_xml, *content
    )


def make_role_ids_xml(*entries: dict) -> str:
    return role(
        xml_element(
            "hCPRoleIDObj", *(xml_element("OtherID", **entry) for entry in entries)
        )
    )


def make_start_date_xml(start_date: str) -> str:
    return xml_element("effStartDate", start_date)


def test_empty_party_uses_defaults(extract):
    assert extract(exported.party_record(), "<p/>") == (
        "NA",
        "",
        "",
        "",
        "2999-01-01",
        "",
    )
    assert extract(exported.party_record(), "<p><EntityId/></p>").entity_id == ""


def test_preferred_name_uses_last_value_per_field(extract):
    document = xml_element(
        "p",
        name("Preferred", GivenNameOne="Ann", GivenNameTwo="B", LastName="Old"),
        name("Preferred", GivenNameTwo="", LastName="New"),
        name("Alias", GivenNameOne="Nan"),
    )
    assert extract(exported.party_record(), document)[1:4] == ("Ann", "", "New")


def test_value_before_qualifier_requires_any_order(extract):
    document = xml_element(
        "TCRMPersonNameBObj", LastName="Early", NameUsageValue="Preferred"
    )
    assert extract(exported.party_record(), document).last_name == ""
    assert extract(exported.party_record(any_order=True), document).last_name == "Early"


@pytest.mark.parametrize(
    ("keys", "chain"),
    [
        ([make_source_key_xml(AdminSystemValue="S", AdminPartyId="1")] * 2, "S:1,S:1"),
        (
            [
                make_source_key_xml(),
                make_source_key_xml(" "),
                make_source_key_xml(AdminPartyId="1"),
            ],
            ":,:1",
        ),
        ([make_source_key_xml(AdminSystemValue="S")], ""),
    ],
)
def test_party_key_chain(extract, keys, chain):
    assert (
        extract(exported.party_extended_record(), xml_element("p", *keys)).key_chain
        == chain
    )


def test_flat_address_combines_fields_across_roles(extract):
    document = message(
        "P1",
        role(city="Elm", state="QA", postalCode=xml_element("part2", "1234")),
        role(state="", postalCode=xml_element("part1", "01001")),
    )
    record = extract(exported.provider_flat_record(), document)
    assert (record.city, record.state, record.zip) == ("Elm", "", "01001-1234")
    assert extract(exported.provider_flat_record(), message("P1")).zip == "-"


@pytest.mark.parametrize(
    ("carry_forward", "names"),
    [(True, ["", "", "Clinic", "Clinic"]), (False, ["", "", "", "Clinic"])],
)
def test_addresses_are_reversed_and_forward_fill_organization_name(
    extract, carry_forward, names
):
    roles = (
        role(organization="Clinic"),
        role(postalCode=""),
        role(organization=""),
        role(),
    )
    record = extract(
        exported.provider_nested_record(carry_forward), message("P1", *roles)
    )
    assert [address.organization_name for address in record.address] == names
    assert [address.zip for address in record.address] == ["", "", "-", ""]


def test_key_chain_keeps_latest_key_and_first_on_tie(extract):
    keys = make_role_ids_xml(
        {"name": "MPIN", "value": "old", "EffDate": make_start_date_xml("2019-01-01")},
        {
            "name": "MPIN",
            "value": "first",
            "EffDate": make_start_date_xml("2020-01-01"),
        },
        {
            "name": "MPIN",
            "value": "second",
            "EffDate": make_start_date_xml("2020-01-01"),
        },
        {"name": "MPIN", "value": "undated"},
        {"name": "PULSE PROV CODE", "value": "earlier", "EffDate": ""},
        {"name": "PULSE PROV CODE", "value": "later", "EffDate": ""},
    )
    record = extract(exported.provider_nested_record(), message("P1", keys))
    assert record.key_chain == [("PULSE", "later"), ("NDB", "first")]


@pytest.mark.parametrize(
    ("carry_forward", "chain"), [(True, [("NDB", "7")]), (False, [])]
)
def test_source_name_is_forward_filled_across_roles(extract, carry_forward, chain):
    roles = make_role_ids_xml({"name": "MPIN"}), make_role_ids_xml(
        {"value": "7", "EffDate": ""}
    )
    record = extract(
        exported.provider_nested_record(carry_forward), message("P1", *roles)
    )
    assert record.key_chain == chain


@pytest.mark.parametrize(
    ("carry_forward", "newest"),
    [(True, ("S", "2", "2020", "")), (False, ("", "2", "", ""))],
)
def test_golden_identifiers_forward_fill_missing_fields(extract, carry_forward, newest):
    identifiers = xml_element(
        "hCPIDObj",
        xml_element(
            "otherID", name="S", value="1", EffDate=make_start_date_xml("2020")
        ),
        xml_element("otherID", value="2"),
        nonValidatedNPI=xml_element("value", "1234567893"),
    )
    record = extract(
        exported.provider_golden_record(carry_forward), message("P1", identifiers)
    )
    assert record.key_chain == [newest, ("S", "1", "2020", "")]
    assert (record.npi_id, record.address) == ("1234567893", [])


def test_line_record_reads_ssn_from_tax_ids_ignoring_namespace_prefixes(extract):
    tax_ids = (
        xml_element("taxID", name=kind, value=f"{kind}-1") for kind in ("SSN", "TIN")
    )
    document = message(
        "P1", xml_element("hCPRole", xml_element("ServiceProviderIDObj", *tax_ids))
    )
    prefixed = document.replace("<", "<m:").replace("<m:/", "</m:")
    assert extract(exported.provider_line_record(), prefixed) == (
        "P1",
        "",
        "",
        "",
        "",
        "SSN-1",
    )


def test_organization_name_forward_fill_scales_to_many_roles(extract):
    owner = xml_element(
        "relatedSPOwner", organizationNames=xml_element("name", "Clinic")
    )
    named_role = xml_element(
        "hCPRole", xml_element("ServiceProviderIDObj", relationshipOwner=owner)
    )
    record = extract(
        exported.provider_golden_record(),
        message("1", named_role, "<hCPRole/>" * 100_000),
    )
    assert [address.organization_name for address in record.address] == [
        "Clinic"
    ] * 100_001
