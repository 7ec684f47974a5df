"""Tests for XML value selectors. The malformed documents are synthetic test data."""

from __future__ import annotations

from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, fromstring

import pytest

from recordloom.functions import xml
from tests.support import rows_of


@pytest.fixture
def select(spark):
    def run(document: str | None, **selectors: xml.Selector):
        df = spark.createDataFrame([(document,)], "document string").coalesce(1)
        return rows_of(df.select(xml.select("document", selectors)))[0][0]

    return run


def test_distinguishes_missing_from_empty_elements(select):
    result = select(
        "<r><a/></r>", a=xml.first("//a"), b=xml.first("//b"), all=xml.every("//b")
    )
    assert result == ("", None, ())


def test_only_leading_descendant_step_includes_root(select):
    selectors = {
        "root": xml.count("//r"),
        "inner": xml.count("//r//r"),
        "child": xml.count("/a"),
    }
    assert select("<r><a><r/></a></r>", **selectors) == (2, 1, 0)


def test_text_preserves_all_character_data(select):
    document = "<r> a &amp; <![CDATA[<b>]]><!-- no --><i>&#233;</i>&#13;\n</r>"
    assert select(document, text=xml.first("/r")) == (" a & <b>é\r\n",)


def test_matches_case_sensitive_local_names(select):
    document = '<p:r xmlns="urn:made-up"><q:a>1</q:a><A>2</A><a id="x">3</a></p:r>'
    assert select(document, a=xml.every("/r/a")) == (("1", "3"),)


def test_nested_same_name_elements_match_once_in_document_order(select):
    document = "<g><v>1</v><g><v>2</v></g><v>3</v></g>"
    result = select(document, children=xml.every("//g/v"), below=xml.every("//g//v"))
    assert result == (("1", "2", "3"), ("1", "2", "3"))


def test_after_and_beside_predicates_filter_by_sibling_value(select):
    document = "<r><e><v>1</v><k>yes</k><v>2</v><k>no</k><v>3</v></e><e><v>4</v><k>yes</k></e></r>"
    result = select(
        document,
        after=xml.every("//e/v[after k='yes']"),
        beside=xml.every("//e/v[beside k='yes']"),
    )
    assert result == (("2",), ("4",))


def test_struct_array_resolves_paths_relative_to_each_element(select):
    entries = xml.struct_array(
        "//e", {"v": xml.last("/v"), "first_child": xml.tag("/*")}
    )
    result = select("<r><e><w/><v>1</v><v>2</v></e><e/></r>", entries=entries)
    assert result == ((("2", "w"), (None, None)),)


def test_path_can_match_both_leaf_and_parent_elements(select):
    document = (
        "<r><a><v>1</v></a><a>2</a><p:a>no<v/><v><w>3</w></v><v> 4</v></p:a><a/></r>"
    )
    path_stats, names, texts = select(
        document,
        counted=xml.paths_below("/r"),
        names=xml.path_names("/r"),
        texts=xml.texts_by_path("/r"),
    )
    expected = [
        ("/a", 4, 4, ("2", "")),
        ("/a/v", 4, 3, ("1", "", " 4")),
        ("/a/v/w", 1, 1, ("3",)),
    ]
    assert sorted(path_stats) == expected
    assert sorted(names) == [path for path, *_ in expected]
    assert sorted(texts) == [(path, leaf_texts) for path, *_, leaf_texts in expected]


@pytest.mark.parametrize(
    "selector", [xml.paths_below, xml.path_names, xml.texts_by_path]
)
def test_leaf_or_missing_element_has_no_descendant_paths(select, selector):
    assert select("<r>1</r>", leaf=selector("/r"), absent=selector("/s")) == ((), ())


def test_texts_by_path_does_not_rescan_parents():
    class ElementWithoutFindall(Element):
        findall = None

    parser = XMLParser(target=TreeBuilder(ElementWithoutFindall))
    root = fromstring("<r><a><v>1</v></a><a><v>2</v><v/></a></r>", parser)
    assert dict(xml.texts_by_path("").read([root])) == {"/a/v": ["1", "2", ""]}


@pytest.mark.parametrize(
    ("document", "expected"),
    [
        (
            "<r><s><v>1</v></s><x><v>2</v></x><p:s><v>3</v>4</p:s><v>5</v></r>",
            (("1", "3"), 2),
        ),
        ('<r><s a=">"/><x/></r>', ((), 1)),
        ("<r><s><v>1</v></s><x><![CDATA[s<x>]]><!-- s<x> --></x></r>", (("1",), 1)),
        ("<s><v>1</v></s>", (("1",), 1)),
        ("<r><v>1</v></r>", ((), 0)),
        ("<r><s><v>1</v></s><x>&</x></r>", None),
        ("<r><s><v>1</v></s><x>", None),
    ],
)
def test_scoping_to_section_does_not_change_results(select, document, expected):
    selectors = {
        "texts": xml.every("//s/v").within("s"),
        "n": xml.count("//s").within("s"),
    }
    assert select(document, **selectors) == expected


@pytest.mark.parametrize("path", ["//a/b", "//ss", "//a/s[beside k='v']"])
def test_within_rejects_paths_not_confined_to_section(path):
    with pytest.raises(ValueError, match="no step"):
        xml.first(path).within("s")


def test_encoding_declaration_is_ignored_for_decoded_text(select):
    assert select(
        '<?xml version="1.0" encoding="UTF-16"?><r>é</r>', r=xml.first("/r")
    ) == ("é",)


def test_parses_deeply_nested_documents(select):
    document = "<a>" * 3000 + "x" + "</a>" * 3000
    text, ((path, leaf),) = select(document, text=xml.first("/a"), leaves=xml.leaves())
    assert (text, path, leaf) == ("x", "/a[1]" * 3000, "x")


def test_to_single_line_handles_deeply_nested_documents(spark):
    def make_nested_xml(content: str) -> str:
        return '<p:a xmlns:p="urn:&amp;">' * 3000 + content + "</p:a>" * 3000

    df = spark.createDataFrame(
        [(make_nested_xml("1\r\n<![CDATA[<\n]]>&#13;"),)], "document string"
    )
    assert rows_of(df.select(xml.to_single_line("document"))) == [
        (make_nested_xml("1&#10;&lt;&#10;&#13;"),)
    ]


@pytest.mark.parametrize(
    "document",
    [
        None,
        "",
        "<r><a>1</a>",
        "<r><a>1</a></R>",
        "<r><a>1</a>&</r>",
        "<a>1</a><a/>",
        "<a>\x01</a>",
    ],
)
def test_missing_or_malformed_document_returns_null(select, document):
    assert select(document, a=xml.first("//a")) is None


def test_doctype_is_rejected_unless_inside_cdata(select, tmp_path):
    secret_file = tmp_path / "secret"
    secret_file.write_text("made up")
    xxe_document = (
        f'<!DOCTYPE r [<!ENTITY e SYSTEM "{secret_file.as_uri()}">]><r>&e;</r>'
    )
    assert select(xxe_document, r=xml.first("/r")) is None
    assert select("<!DOCTYPE r><r/>", r=xml.first("/r")) is None
    assert select("<r><![CDATA[<!DOCTYPE r>]]></r>", r=xml.first("/r")) == (
        "<!DOCTYPE r>",
    )


def test_parse_error_reports_line_and_column(spark):
    df = spark.createDataFrame([("<r/>",), ("<r>\n</a>",)], "document string")
    errors = rows_of(df.select(xml.error("document")))
    assert errors == [(None,), ("mismatched tag: line 2, column 2",)]


@pytest.mark.parametrize(
    "path",
    [
        "a",
        "/",
        "///a",
        "/a/",
        "/p:a",
        "/a[1]",
        "/a/@b",
        "//a[after k='v']",
        "/a b",
        "/..",
    ],
)
def test_rejects_unsupported_path_syntax(path):
    with pytest.raises(ValueError, match="not an element path"):
        xml.first(path)
