"""Extract values by path from a column of XML documents, parsing each document once.

A *layout* maps field names to selectors such as ``first("//header/messageID")``. Path syntax:

* ``/name`` matches a direct child and ``//name`` a descendant at any depth; ``*`` matches any name;
* ``/value[after kind='SSN']`` matches a child whose nearest preceding ``kind`` sibling is ``SSN``;
* ``/value[beside kind='SSN']`` matches a child whose parent's last ``kind`` is ``SSN``, whether it
  comes before or after that child;
* the empty path matches the current element.

Matching uses case-sensitive local names. A missing element yields null and an empty one ``''``.

Spark's built-in XML functions cannot express this. ``from_xml`` requires every element at a fixed
depth and loses sibling order; ``xpath`` reparses the document for each field and fails the job on
the first malformed document. Extraction therefore runs in an Arrow UDF, while all downstream
transformations use native Spark expressions.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from itertools import accumulate, batched
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

from recordloom.functions import xml_tree
from recordloom.functions.xml_tree import (
    Elements,
    numbered_leaves,
    collect_paths,
    parse,
    text,
)

# Serialize the helpers with each task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xml_tree)

_NAME_PATTERN = r"[A-Za-z_\x80-\U0010ffff][-.0-9A-Za-z_\x80-\U0010ffff]*"
_STEP_PATTERN = re.compile(
    rf"//(?P<descendant>{_NAME_PATTERN}|\*)"
    rf"|/(?P<child>{_NAME_PATTERN}|\*(?!\[))"
    rf"(?:\[(?P<rule>after|beside) (?P<qualifier>{_NAME_PATTERN})='(?P<wanted>[^']*)'\])?"
)
_STRING_TYPE = StringType()
_INTEGER_TYPE = IntegerType()

# Convert values to Arrow in small batches to limit live Python objects and reduce GC overhead.
_DOCUMENTS_PER_SLICE = 32


@dataclass(frozen=True)
class Selector:
    """An element path and a function that converts its matches to one ``data_type`` value."""

    path: str
    data_type: DataType
    read: Callable[[Elements], Any]
    section: str | None = None

    def __post_init__(self) -> None:
        if "".join(step[0] for step in _STEP_PATTERN.finditer(self.path)) != self.path:
            raise ValueError(f"not an element path: {self.path!r}")

    def within(self, section: str) -> Selector:
        """Return a copy with a section hint: a path element that closes early in most documents.

        The hint does not affect results. Parsing is faster when every field in a layout has one.
        """
        if section not in re.findall(_NAME_PATTERN, self.path) or "[" in self.path:
            raise ValueError(
                f"{section!r} is no step of an unqualified path: {self.path!r}"
            )
        return replace(self, section=section)


Layout = Mapping[str, Selector]


def first(path: str) -> Selector:
    """Select the text of the first match."""
    return Selector(path, _STRING_TYPE, xml_tree.text_at(0))


def last(path: str) -> Selector:
    """Select the text of the last match."""
    return Selector(path, _STRING_TYPE, xml_tree.text_at(-1))


def every(path: str) -> Selector:
    """Select the text of every match, in document order."""
    return Selector(
        path, ArrayType(_STRING_TYPE), lambda nodes: [text(node) for node in nodes]
    )


def count(path: str) -> Selector:
    """Select the number of matches."""
    return Selector(path, _INTEGER_TYPE, len)


def tag(path: str) -> Selector:
    """Select the local name of the first match."""
    return Selector(path, _STRING_TYPE, lambda nodes: nodes[0].tag if nodes else None)


def child_names(path: str) -> Selector:
    """Select the local names of each match's children, in document order."""
    data_type = ArrayType(ArrayType(_STRING_TYPE))
    return Selector(
        path, data_type, lambda nodes: [[child.tag for child in node] for node in nodes]
    )


def leaf_text() -> Selector:
    """Select the text of the current element, or null if it has children."""
    return Selector(
        "", _STRING_TYPE, lambda nodes: None if len(nodes[0]) else text(nodes[0])
    )


def first_struct(path: str, layout: Layout) -> Selector:
    """Select the first match as a struct. Layout paths are relative to that element."""
    reader = _build_reader(layout)
    return Selector(
        path, _build_schema(layout), lambda nodes: reader(nodes[0]) if nodes else None
    )


def struct_array(path: str, layout: Layout, carried: Collection[str] = ()) -> Selector:
    """Select one struct per match, in document order. Layout paths are relative to each match.

    Missing ``carried`` fields are forward-filled from the previous match. An empty value counts as
    present and is itself carried forward.
    """
    reader = _build_reader(layout)
    array_type = ArrayType(_build_schema(layout))
    if not carried:
        return Selector(path, array_type, lambda nodes: list(map(reader, nodes)))
    fill_indices = [list(layout).index(name) for name in carried]

    def ffill(previous: tuple, current: tuple) -> tuple:
        for i in fill_indices:
            if current[i] is None:
                current = *current[:i], previous[i], *current[i + 1 :]
        return current

    return Selector(
        path, array_type, lambda nodes: list(accumulate(map(reader, nodes), ffill))
    )


def if_named(name: str, selector: Selector) -> Selector:
    """Apply the selector if the current element's tag is ``name``; otherwise select null."""
    reader = _build_reader({name: selector})
    return Selector(
        "",
        selector.data_type,
        lambda nodes: reader(nodes[0])[0] if nodes[0].tag == name else None,
    )


def paths_below(path: str) -> Selector:
    """Select each distinct element path under the first match, with its counts and leaf values."""
    entry_type = (
        StructType()
        .add("xml_path", _STRING_TYPE)
        .add("n_elements", _INTEGER_TYPE)
        .add("max_per_parent", _INTEGER_TYPE)
        .add("leaf_texts", ArrayType(_STRING_TYPE))
    )

    def read_path_stats(nodes: Elements) -> list[tuple]:
        return xml_tree.collect_path_stats(nodes[0]) if nodes else []

    return Selector(path, ArrayType(entry_type), read_path_stats)


def path_names(path: str) -> Selector:
    """Select the same paths as :func:`paths_below`, without counts or leaf values."""

    def read_paths(nodes: Elements) -> list[str]:
        leaf_texts, parents = collect_paths(nodes[0]) if nodes else ({}, [])
        return list(dict(parents[1:]) | leaf_texts)

    return Selector(path, ArrayType(_STRING_TYPE), read_paths)


def texts_by_path(path: str) -> Selector:
    """Select a map from each leaf path under the first match to its text values, in order."""

    def read_leaf_texts(nodes: Elements) -> dict[str, list[str]]:
        return collect_paths(nodes[0])[0] if nodes else {}

    return Selector(
        path, MapType(_STRING_TYPE, ArrayType(_STRING_TYPE)), read_leaf_texts
    )


def leaves(without: Collection[str] = ()) -> Selector:
    """Select the indexed path (e.g. ``/a[1]/b[2]``) and text of each descendant leaf, in order.

    Children named in ``without`` are excluded, along with their subtrees.
    """
    entry_type = (
        StructType().add("xml_path", _STRING_TYPE).add("leaf_text", _STRING_TYPE)
    )
    excluded = set(without)
    return Selector(
        "", ArrayType(entry_type), lambda nodes: numbered_leaves(nodes[0], excluded)
    )


def is_name(name: str) -> bool:
    """Return whether ``name`` is a valid element name in a path."""
    return re.fullmatch(_NAME_PATTERN, name) is not None


def select(document: Column | str, layout: Layout) -> Column:
    """Extract the layout's fields as a struct, or null if the document cannot be parsed."""
    reader = _build_reader(layout)
    section_hints = {field.section for field in layout.values()}
    sections = (
        [] if None in section_hints else [section.encode() for section in section_hints]
    )

    def read_document(xml_bytes: bytes | None) -> tuple | None:
        root = parse(xml_bytes, sections)
        return None if root is None else reader(root)

    return _apply_document_udf(read_document, _build_schema(layout), document)


def error(document: Column | str) -> Column:
    """Return the parse error and its location, or null for well-formed XML without a DOCTYPE."""
    return _apply_document_udf(xml_tree.find_error, _STRING_TYPE, document)


def to_single_line(document: Column | str) -> Column:
    """Rewrite a parseable document on a single line, preserving the text of every element."""
    return _apply_document_udf(xml_tree.on_one_line, _STRING_TYPE, document)


def _build_schema(layout: Layout) -> StructType:
    return StructType(
        [StructField(name, field.data_type) for name, field in layout.items()]
    )


def _compile_step(step: re.Match) -> xml_tree.PathStep:
    if step["descendant"]:
        return xml_tree.descendants(step["descendant"])
    return xml_tree.children(*step.group("child", "rule", "qualifier", "wanted"))


def _build_reader(layout: Layout) -> Callable[[Any], tuple]:
    """Build a function that extracts the layout's values from an element.

    Shared path prefixes are traversed only once.
    """
    slots, steps = {"": 0}, []
    for field in layout.values():
        for step in _STEP_PATTERN.finditer(field.path):
            if field.path[: step.end()] not in slots:
                slots[field.path[: step.end()]] = len(slots)
                steps.append((slots[field.path[: step.start()]], _compile_step(step)))
    field_readers = [(slots[field.path], field.read) for field in layout.values()]

    def read_fields(element) -> tuple:
        matches = [(element,)]
        for slot, apply_step in steps:
            parents = matches[slot]
            matches.append(parents and apply_step(parents))
        return tuple([read_field(matches[slot]) for slot, read_field in field_readers])

    return read_fields


def _apply_document_udf(
    convert: Callable, data_type: DataType, document: Column | str
) -> Column:
    arrow_type = to_arrow_type(data_type)

    def read_xml(documents: pa.Array) -> pa.Array:
        xml_bytes = documents.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        batches = batched(map(convert, xml_bytes), _DOCUMENTS_PER_SLICE)
        arrays = [pa.array(batch, arrow_type) for batch in batches]
        return pa.chunked_array(arrays, arrow_type).combine_chunks()

    # The UDF is deterministic. Marking it nondeterministic only stops the optimizer from inlining
    # the call into each filter on a field, which would reparse every document.
    return F.arrow_udf(read_xml, data_type).asNondeterministic()(document)
