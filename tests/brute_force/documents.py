"""DOM-based reference XML parser that matches path expressions against each element's full path."""

from __future__ import annotations

import re
from types import SimpleNamespace
from xml.dom import expatbuilder
from xml.parsers.expat import ExpatError

PROVIDER = "//ProvMasterMsg//body//provider"
PERSON_FIELDS = ("first_name", "middle_name", "last_name", "birth_date", "ssn")
IDENTITY_FIELDS = (*PERSON_FIELDS, "npi_id")


class Node:
    """An XML element or the document node."""

    def __init__(self, dom=None, parent: Node | None = None) -> None:
        self.parent = parent
        self.name = dom.nodeName.split(":")[-1] if parent else ""
        self.trail = f"{parent.trail}/{self.name}" if parent else ""
        self.children, self.below, self.text = [], [], ""
        for dom_child in dom.childNodes if dom else ():
            if dom_child.nodeType == dom_child.ELEMENT_NODE:
                child = Node(dom_child, self)
                self.children.append(child)
                self.below += [child, *child.below]
                self.text += child.text
            elif dom_child.nodeType in (
                dom_child.TEXT_NODE,
                dom_child.CDATA_SECTION_NODE,
            ):
                self.text += dom_child.data

    def find(self, path: str) -> list[Node]:
        pattern = re.compile(re.escape(self.trail) + path.replace("//", "(?:/[^/]+)*/"))
        name = path.split("/")[-1]
        return [
            node
            for node in self.below
            if node.name == name and pattern.fullmatch(node.trail)
        ]

    def first(self, path: str) -> str | None:
        return last_text(self.find(path)[:1])

    def last(self, path: str) -> str | None:
        return last_text(self.find(path))

    def earlier(self, name: str) -> list[Node]:
        siblings = self.parent.children
        return [node for node in siblings[: siblings.index(self)] if node.name == name]

    @property
    def leaves(self) -> list[Node]:
        return [node for node in self.below if not node.children]


def last_text(nodes: list[Node]) -> str | None:
    return nodes[-1].text if nodes else None


class Document:
    """A table row's columns and its parsed XML tree, which is empty if the XML is unreadable."""

    def __init__(self, raw_xml: str | None, row: SimpleNamespace) -> None:
        vars(self).update(vars(row))
        try:
            dom = expatbuilder.parseString(raw_xml or "", namespaces=False)
        except ExpatError:
            dom = None
        self.markup = raw_xml
        self.readable = dom is not None and dom.doctype is None
        self.top = Node(dom if self.readable else None)

    def texts(self, *fields: str) -> tuple[str, ...]:
        return tuple(getattr(self, field) or "" for field in fields)


class Party(Document):
    def __init__(self, raw_xml: str | None, row: SimpleNamespace) -> None:
        super().__init__(raw_xml, row)
        self.entity_id = self.top.first("//EntityId")
        self.birth_date = self.top.first("//BirthDate")
        self.target = self.top.first("//TCRMPartyLinkBObj/TargetEntityId")
        self.listed_keys = [
            (entry.last("/AdminSystemValue") or "", entry.last("/AdminPartyId") or "")
            for entry in self.top.find("//TCRMAdminContEquivBObj")
            if entry.children or entry.text
        ]
        self.keys = {key for key in self.listed_keys if all(key)}
        vars(self).update(
            self.qualified(lambda node, name: last_text(node.earlier(name)))
        )

    def qualified(self, get_qualifier) -> dict[str, str | None]:
        """Extract the preferred name, SSN and mailing address fields.

        ``get_qualifier(node, name)`` returns the text of an element's named qualifier.
        """

        def get_name_field(tag: str) -> str | None:
            nodes = self.top.find(f"//TCRMPersonNameBObj/{tag}")
            return last_text(
                [n for n in nodes if get_qualifier(n, "NameUsageValue") == "Preferred"]
            )

        def get_address_field(tag: str) -> str | None:
            nodes = self.top.find(f"//TCRMPartyAddressBObj/TCRMAddressBObj/{tag}")
            return last_text(
                [
                    n
                    for n in nodes
                    if get_qualifier(n.parent, "AddressUsageValue") == "Mailing"
                ]
            )

        id_nodes = self.top.find("//TCRMPartyIdentificationBObj/IdentificationNumber")
        ssn_type = "Social Security Number"
        return {
            "first_name": get_name_field("GivenNameOne"),
            "middle_name": get_name_field("GivenNameTwo"),
            "last_name": get_name_field("LastName"),
            "ssn": last_text(
                [
                    n
                    for n in id_nodes
                    if get_qualifier(n, "IdentificationValue") == ssn_type
                ]
            ),
            "address_line_1": get_address_field("AddressLineOne"),
            "address_line_2": get_address_field("AddressLineTwo"),
            "city": get_address_field("City"),
            "zip": get_address_field("ZipPostalCode"),
            "state": get_address_field("ProvinceStateValue"),
            "county": get_address_field("CountyCode"),
            "country": get_address_field("CountryValue"),
            "latitude": get_address_field("LatitudeDegrees"),
            "longitude": get_address_field("LongitudeDegrees"),
        }


class Message(Document):
    def __init__(self, raw_xml: str | None, row: SimpleNamespace) -> None:
        super().__init__(raw_xml, row)
        root = self.top
        person_path = f"{PROVIDER}//professional"
        self.message_id = root.first("//header/messageID")
        self.entity_id = root.first(f"{PROVIDER}//providerIDObj//enterpriseID//value")
        self.line_id = root.first(f"{PROVIDER}//providerIDObj//enterpriseID")
        self.first_name = root.first(f"{person_path}//name//firstName")
        self.middle_name = root.first(f"{person_path}//name//middleName")
        self.last_name = root.first(f"{person_path}//name//lastName")
        self.birth_date = root.first(f"{person_path}//dateOfBirth")
        self.ssn = root.first(f"{person_path}//hCPIDObj//ssn//value")
        self.npi_id = root.first(f"{person_path}//hCPIDObj//nonValidatedNPI//value")
        self.entries = [
            _parse_identifier_entry(node)
            for node in root.find(f"{person_path}//hCPIDObj//otherID")
        ]
        self.roles = [
            _parse_role(node) for node in root.find(f"{person_path}//hCPRole")
        ]
        self.role_entries = [
            _parse_identifier_entry(node)
            for node in root.find(f"{person_path}//hCPRole/hCPRoleIDObj/OtherID")
        ]
        self.organizations = sorted(
            {r.organization_id for r in self.roles if r.organization_id}
        )


def _parse_identifier_entry(node: Node) -> SimpleNamespace:
    return SimpleNamespace(
        node=node,
        name=node.last("/name"),
        value=node.last("/value"),
        start=node.last("/EffDate/effStartDate"),
        cancel=node.last("/EffDate/effCancelDate"),
    )


def _parse_role(node: Node) -> SimpleNamespace:
    owner_path = "/ServiceProviderIDObj/relationshipOwner"
    location_path = "/serviceProviderPracticeLocation"
    return SimpleNamespace(
        organization_id=node.last(f"{owner_path}/realtedTINOwner/organizationId/value"),
        organization_name=node.last(
            f"{owner_path}/relatedSPOwner/organizationNames/name"
        ),
        address_line_1=node.last(f"{location_path}/locationName"),
        city=node.last(f"{location_path}/city"),
        has_postcode=bool(node.find(f"{location_path}/postalCode")),
        part1=node.last(f"{location_path}/postalCode/part1"),
        part2=node.last(f"{location_path}/postalCode/part2"),
        state=node.last(f"{location_path}/state"),
        county=node.last(f"{location_path}/countyCode"),
        country=node.last(f"{location_path}/country/code"),
        latitude=node.last(f"{location_path}/latLong/lat"),
        longitude=node.last(f"{location_path}/latLong/long"),
        tax_type=node.last("/ServiceProviderIDObj/taxID/name"),
        tax_id=node.last("/ServiceProviderIDObj/taxID/value"),
        entries=[
            _parse_identifier_entry(entry)
            for entry in node.find("/hCPRoleIDObj/OtherID")
        ],
    )
