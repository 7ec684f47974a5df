"""Tests for the provider audit trail. All messages, including the malformed one, are synthetic."""

from __future__ import annotations

import pytest

from recordloom.plans.provider_changes import provider_changed_paths
from tests.support import (
    assert_rows,
    utc_timestamp,
    xml_element,
    message,
    iter_plan_nodes,
    write_tables,
)


@pytest.mark.parametrize("in_chunks", [False, True])
def test_diffs_edge_case_messages_in_order(spark, tmp_path, request, in_chunks):
    if in_chunks:
        request.getfixturevalue("tiny_tasks")
    a1_xml = xml_element("a", "1")
    a2_xml = xml_element("a", "2")
    records = [
        ("undated", message("E", a1_xml, a2_xml, b="x", c="y")),
        ("swapped", message("E", a2_xml, a1_xml, b="y", c="x"), utc_timestamp("01-01")),
        *[
            (
                "reordered",
                message("E", "<c>x</c>", a2_xml, "<b>y</b>", a1_xml),
                utc_timestamp("01-02"),
            )
        ]
        * 30,
        ("damaged", message("E", "<a>"), utc_timestamp("01-03")),
        ("missing", None, utc_timestamp("01-03")),
        *[
            (f"anonymous{n}", message("", a=str(n)), utc_timestamp("01-03"))
            for n in range(2)
        ],
        (
            "nested",
            message("E", a2_xml, b=xml_element("d", "y"), c="x", e=""),
            utc_timestamp("01-04"),
        ),
        ("alone", message("F", a="1"), utc_timestamp("01-05")),
    ]
    expected = [
        ("swapped", "professional/a", "E", "undated", "changed", 2, 2),
        ("swapped", "professional/b", "E", "undated", "changed", 1, 1),
        ("swapped", "professional/c", "E", "undated", "changed", 1, 1),
        ("nested", "professional/a", "E", "reordered", "changed", 2, 1),
        ("nested", "professional/b", "E", "reordered", "removed", 1, 0),
        ("nested", "professional/b/d", "E", "reordered", "added", 0, 1),
        ("nested", "professional/e", "E", "reordered", "added", 0, 1),
    ]
    data_dir = write_tables(tmp_path, provider_records=records)
    assert_rows(provider_changed_paths(spark, data_dir), expected)


def test_unchanged_paths_are_not_exploded(spark, tmp_path):
    unchanged_fields = {f"field{n}": "same" for n in range(50)}
    records = [
        (
            str(n),
            message("E", moving=str(n), **unchanged_fields),
            utc_timestamp("01-01"),
        )
        for n in range(5)
    ]
    changes_df = provider_changed_paths(
        spark, write_tables(tmp_path, provider_records=records)
    )
    assert len(changes_df.collect()) == 4
    generate_nodes = (
        node for node in iter_plan_nodes(changes_df) if node.nodeName() == "Generate"
    )
    assert (
        sum(node.metrics().apply("numOutputRows").value() for node in generate_nodes)
        == 4
    )
