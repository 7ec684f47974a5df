"""Generate small edge-case datasets for the standard tables.

All names, SSNs, addresses and malformed documents are synthetic. Values are drawn from short
lists to force collisions, keys are skewed so that a third of the rows share one hot key, and XML
content is randomly reordered, duplicated, nested and truncated.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from xml.sax.saxutils import escape

NAMES = [
    "Ann",
    "ann ",
    "Anne",
    "Annie",
    "ÅSA",
    "Åsa",
    "ΟΔΟΣ",
    "𠮷田",
    "𠮷",
    "İz",
    "",
    " ",
]
TEXTS = [
    "Elm",
    "elm\t",
    "a|b",
    "two\nlines",
    "cr\rhere",
    'say "hi"',
    "\\",
    "%7C",
    "<&>",
    "",
    " ",
]
STREETS = [
    "12 Long Meadow Road",
    "12 long meadow road ",
    "12 Long Meadow Rd",
    "7 Mill",
    "",
    " ",
]
DATES = [
    "1980-02-29",
    "1980-02-29T10:00",
    "1981-02-29",
    "1900-01-01",
    "2999-01-01",
    "1975-06-01",
]
DATES += [
    "1975-06-01",
    "19750601",
    " 1975-06-01",
    "0000-01-01",
    "1500-03-01",
    "١٩٧٥-٠٦-٠١",
    "",
]
SSNS = [
    "900-00-0001",
    "900 00 0001",
    "900000002",
    "999999999",
    "90000000",
    "900000003\n",
    "",
    "-",
]
NPIS = [
    "1234567893",
    " 1234567893",
    "1234567890",
    "9000000007",
    "12345",
    "123456789x",
    "",
    " ",
]
ZIPS = ["01001", "01001-1234", " 01001", "01002", "02001", "99999", "0100", ""]
DAYS = [
    "2024-01-01",
    "2024-01-31",
    "2024-02-01",
    "2024-03-15",
    "2024-06-30",
    "9999-12-31",
]
DAYS += ["1/1", ""]
AMOUNTS = ["1.5", "-0.25", "9999999999.99", "007"] * 4 + ["1.234", "1.", " 1", "1e2"]
SYSTEMS = ["MPIN", "MPIN", "PULSE PROV CODE", "mpin", ""]
STATUSES = ["Active", "Active", "Active", "Deleted", "DELETED", "Deleted ", "", None]
REASONS = ["PRICE", "price", "PRICE ", "NETWORK", "", None]
COORDINATES = [
    (40.0, -100.0),
    (40.3, -100.2),
    (0.0, 179.99),
    (0.0, -179.99),
    (89.99, 10.0),
]
FILES = ["a.txt", "B.txt", "_c d+%20[1].txt", "é/f.txt"]


class _EdgeCaseGenerator(random.Random):
    def skewed(self, prefix: str, n_values: int) -> str:
        return f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(n_values)}"

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.randint(0, max_count))]

    def moment(self) -> datetime:
        month_start = datetime(2024, self.choice([1, 2, 4, 7, 9, 12]), 1, tzinfo=UTC)
        offset = timedelta(minutes=30 * self.randint(-3, 9))
        return month_start + offset + timedelta(microseconds=self.choice([0, 0, 1]))

    def point(self) -> tuple[str, str]:
        lat, lon = self.choice(COORDINATES)
        jittered = (
            f"{lat - self.random() / 2:.5f}",
            f"{lon * (1 - self.random() / 400):.5f}",
        )
        edge_cases = [
            ("0", "-0.0"),
            ("91", "1"),
            ("4e1", "1"),
            ("40", "-100"),
            ("40.0", "-100.00"),
        ]
        return jittered if self.random() < 0.7 else self.choice(edge_cases)

    def markup(self, node: tuple, prefix: str, separator: str) -> str:
        """Serialize a ``(tag, text or children)`` node to XML with random structural mutations."""
        tag, content = node
        if isinstance(content, str):
            use_cdata = self.random() < 0.1 and "\r" not in content
            inner = (
                f"<![CDATA[{content}]]>"
                if use_cdata
                else escape(content, {"\r": "&#13;"})
            )
            inner += self.choice(["<!-- note -->", "<b>x</b>y"] + [""] * 150)
        else:
            children = [child for child in content if self.random() > 0.04]
            if children and self.random() < 0.08:
                children.append(self.choice(children))
            if self.random() < 0.12:
                self.shuffle(children)
            if children and self.random() < 0.05:
                i = self.randrange(len(children))
                children[i : i + 2] = [
                    (self.choice([tag, "extra"]), children[i : i + 2])
                ]
            inner = separator.join(
                self.markup(child, prefix, separator) for child in children
            )
        return f"<{prefix}{tag}>{inner}</{prefix}{tag}>"

    def document(self, root: tuple) -> str | None:
        text = self.markup(root, self.choice(["", "", "p:"]), self.choice(["", "\n  "]))
        if self.random() < 0.85:
            return text
        return self.choice(
            [
                None,
                "",
                " \t",
                text[:-5],
                text + "<again/>",
                text.replace("</", "&</", 1),
                f'<!DOCTYPE a [<!ENTITY e SYSTEM "file:///nowhere">]>{text}',
                f"<!-- <!DOCTYPE a> -->{text}",
                f'<?xml version="1.0" encoding="ISO-8859-1"?>{text}',
                f'<env xmlns="urn:made-up" id="1"><provider>outer</provider>{text}</env>',
                f"<xml:env>{text}</xml:env>",
            ]
        )

    def party(self) -> str | None:
        def make_name() -> tuple:
            usage = (
                "NameUsageValue",
                self.choice(["Preferred"] * 4 + ["Alias", "preferred"]),
            )
            tags = ("GivenNameOne", "GivenNameTwo", "LastName")
            parts = [(tag, self.choice(NAMES)) for tag in tags]
            extra_usage = [("NameUsageValue", "Alias")] * (self.random() < 0.1)
            return "TCRMPersonNameBObj", [usage, *parts, *extra_usage]

        def make_identification() -> tuple:
            id_type = self.choice(["Social Security Number"] * 3 + ["Card"])
            fields = [
                ("IdentificationValue", id_type),
                ("IdentificationNumber", self.choice(SSNS)),
            ]
            return "TCRMPartyIdentificationBObj", fields

        def make_address() -> tuple:
            free_text_tags = (
                "AddressLineTwo",
                "City",
                "ProvinceStateValue",
                "CountyCode",
                "CountryValue",
            )
            fields = [
                ("AddressLineOne", self.choice(STREETS)),
                ("ZipPostalCode", self.choice(ZIPS)),
                *((tag, self.choice(TEXTS)) for tag in free_text_tags),
                *zip(("LatitudeDegrees", "LongitudeDegrees"), self.point()),
            ]
            usage = ("AddressUsageValue", self.choice(["Mailing"] * 3 + ["Home"]))
            return "TCRMPartyAddressBObj", [usage, ("TCRMAddressBObj", fields)]

        def make_source_key() -> tuple:
            system = self.choice(["S", "T", ""])
            party_id = self.choice(["", str(self.randrange(150))])
            key = [("AdminSystemValue", system), ("AdminPartyId", party_id)]
            return "TCRMAdminContEquivBObj", self.choice(
                [key] * 6 + ["", " ", [("other", "")]]
            )

        entity_num = self.randrange(120)
        target_id = self.choice(
            [f"E{entity_num + 1}"] * 6
            + [f"E{entity_num}", f"E{entity_num - 2}", "E0", ""]
        )
        children = [
            ("EntityId", self.choice([f"E{entity_num}"] * 9 + [""])),
            ("BirthDate", self.choice(DATES)),
            *(factory() for factory in (make_name, make_identification, make_address)),
            *(
                node
                for factory in (make_name, make_identification, make_address)
                for node in self.some(factory, 1)
            ),
            *self.some(make_source_key, 3),
            ("TCRMPartyLinkBObj", [("TargetEntityId", target_id)]),
        ]
        return self.document(("Party", children))

    def identifier(self, tag: str) -> tuple:
        def make_effective_dates() -> tuple:
            date_tags = ("effStartDate", "effCancelDate")
            return "EffDate", [(date_tag, self.choice(DAYS)) for date_tag in date_tags]

        def make_fields() -> list:
            value = self.choice([self.skewed("K", 40)] * 9 + [""])
            return [
                ("name", self.choice(SYSTEMS)),
                ("value", value),
                make_effective_dates(),
            ]

        return tag, make_fields() + (
            self.sample(make_fields(), 2) if self.random() < 0.2 else []
        )

    def role(self) -> tuple:
        def make_tax_id() -> tuple:
            id_type = self.choice(["TIN", "SSN", "tin"])
            return "taxID", [("name", id_type), ("value", self.choice(SSNS))]

        organization_id = self.choice([self.skewed("G", 60)] * 9 + [""])
        organization = ("organizationId", [("value", organization_id)])
        names = (
            "organizationNames",
            self.some(lambda: ("name", self.choice(TEXTS)), 2),
        )
        owner = [("realtedTINOwner", [organization]), ("relatedSPOwner", [names])]
        location = [
            *((tag, self.choice(TEXTS)) for tag in ("locationName", "city")),
            ("state", self.choice(["QA", "qa ", "QB", ""])),
            ("countyCode", self.choice(["001", "001", "003", " "])),
            (
                "postalCode",
                [("part1", self.choice(ZIPS)), ("part2", self.choice(["1234", ""]))],
            ),
            ("latLong", list(zip(("lat", "long"), self.point()))),
            ("country", [("code", "XA")]),
        ]
        return "hCPRole", [
            (
                "ServiceProviderIDObj",
                [*self.some(make_tax_id, 2), ("relationshipOwner", owner)],
            ),
            ("serviceProviderPracticeLocation", location),
            ("hCPRoleIDObj", self.some(lambda: self.identifier("OtherID"), 2)),
        ]

    def message(self) -> str | None:
        entity_id = self.choice([self.skewed("P", 110)] * 19 + [""])
        ids = [
            ("ssn", [("value", self.choice(SSNS))]),
            ("nonValidatedNPI", [("value", self.choice(NPIS))]),
            *self.some(lambda: self.identifier("otherID"), 14),
        ]
        professional = [
            (
                "name",
                [
                    (f"{part}Name", self.choice(NAMES))
                    for part in ("first", "middle", "last")
                ],
            ),
            ("dateOfBirth", self.choice(DATES)),
            (self.choice(["gender", "Gender", "x.y-z"]), self.choice(["F", ""])),
            ("hCPIDObj", ids),
            *self.some(self.role, 3),
            *self.some(lambda: ("telehealth", [("offered", "Y")]), 1),
        ]
        enterprise = (
            "enterpriseID",
            self.choice([[("value", entity_id)]] * 9 + [entity_id]),
        )
        provider = [("providerIDObj", [enterprise]), ("professional", professional)]
        header = ("header", [("messageID", str(self.randrange(1000)))])
        return self.document(
            ("ProvMasterMsg", [header, ("body", [("provider", provider)])])
        )

    def message_line(self) -> str:
        padding = self.choice(["", " ", "\t\x1a", "\r", "\x00"])
        return padding + (self.message() or "").replace("\n", " ") + padding

    def service_line(self) -> str:
        fields = [
            self.choice([self.skewed("V", 150)] * 19 + [""]),
            self.choice(["S", '"S"', "T", ""]),
            self.skewed("", 150),
            self.choice(SYSTEMS),
            self.skewed("K", 50),
            self.choice(DAYS + ["2023-12-31", "2024-02-15", "2024-02-30"]),
            self.choice(AMOUNTS),
            self.choice(["", '""', '"a|b"', " note ", "é𠮷"]),
        ]
        return "|".join(self.choice([fields] * 12 + [[], fields[:3], fields + [""]]))

    def opportunity(self) -> tuple:
        return (
            self.choice([1, 1, 2, 3, None]),
            self.choice(["DENTAL", "VISION", None]),
            self.choice(["BROKER", "", None]),
            self.choice([10, 500, 0, -1, None]),
            self.choice(
                [Decimal("999999999999.99"), Decimal("-0.01"), Decimal(0), None]
            ),
            self.choice(["WON", "LOST", "OPEN", "won", None]),
            self.choice(REASONS),
            self.choice([self.moment()] * 5 + [None]),
        )

    def lines(self, make_line, n_lines: int) -> list[tuple]:
        texts = self.repeating([make_line() for _ in range(n_lines)])
        return [
            (self.choice(FILES), line_no, text) for line_no, text in enumerate(texts, 1)
        ]

    def repeating(self, rows: list) -> list:
        """Return the rows in random order, with about 10% added as duplicates."""
        rows = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(rows, len(rows))


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every standard table, keyed by table name."""
    gen = _EdgeCaseGenerator(seed)
    keys = [
        "0",
        "1",
        "110900229",
        "110900230",
        "2",
        *(str(1000 + 3 * n) for n in range(155)),
    ]

    cells = {}
    for _ in range(200):
        column = gen.choice(
            [("ri", "status"), ("ri", "rawXml")] * 3 + [("au", "status")]
        )
        text = gen.choice(STATUSES) if column[1] == "status" else gen.party()
        content = (
            (text or "").encode().replace(b"nn", gen.choice([b"nn", b"\xff\xe2\x82"]))
        )
        cells[
            gen.choice([keys[0]] * 25 + keys[:50] + ["new"]), *column, gen.moment()
        ] = content

    sent_messages = gen.repeating([(gen.message(), gen.moment()) for _ in range(260)])
    messages_by_key = {"malformed-key": (*sent_messages[0], 1)}
    for message in sent_messages:
        load_time_ms = gen.choice([1704200000000, 1711929600000, 1727740800000])
        key = f"{load_time_ms}-{gen.randrange(2):02d}-{gen.randrange(200):012d}"
        messages_by_key[key] = (*message, gen.choice([1, 1, 2, 3, None]))

    opportunity_ids = [
        -(2**63),
        2**63 - 1,
        0,
        *(gen.getrandbits(64) - 2**63 for _ in range(60)),
    ]
    changes = []
    for sequence_no in range(-5, 150):
        operation = gen.choice("IUUUDd")
        values = (None,) * 8 if operation == "D" else gen.opportunity()
        opportunity_id = gen.choice(opportunity_ids + [0] * 30 + [7, 8])
        changes.append((sequence_no, operation, opportunity_id, *values, gen.moment()))

    def make_review(review_id: int) -> tuple:
        pair = gen.choice([keys[9]] * 80 + keys), gen.choice(keys + ["gone"])
        return (
            review_id,
            *pair,
            gen.choice([True, False, None]),
            gen.choice([gen.moment(), None]),
        )

    return {
        "party_records": [
            (k, gen.choice(STATUSES), gen.party(), gen.moment()) for k in keys
        ],
        "party_cells": gen.repeating(
            [(*cell_key, content) for cell_key, content in cells.items()]
        ),
        "provider_records": [
            (key, *message) for key, message in messages_by_key.items()
        ],
        "provider_lines": gen.lines(gen.message_line, 70),
        "pipe_rows": gen.lines(gen.service_line, 300),
        "opportunities": [
            (
                key,
                *gen.opportunity(),
                gen.choice([gen.moment(), None]),
                gen.choice(TEXTS),
            )
            for key in opportunity_ids
        ],
        "opportunity_changes": gen.repeating(changes),
        "match_reviews": [make_review(review_id) for review_id in range(120)],
        "postal_areas": [
            ("01001", "Elm", "QA", "001", 100),
            ("01002", " ELM", "QA", "003", None),
            ("02001", "", "QB", "001", 0),
            ("03001", "Far", "QB", "005", 7),
        ],
    }
