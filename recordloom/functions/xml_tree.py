"""Per-document helpers for :mod:`recordloom.functions.xml`.

Parsing uses the standard library's expat. This module imports nothing from the package, so it can
be serialized to the executors along with the function that uses it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from html import escape
from itertools import pairwise
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

Elements = Sequence[Element]
PathStep = Callable[[Elements], Elements]


def _reject_doctype(*_declaration) -> None:
    raise expat.ExpatError("a DOCTYPE is not accepted; remove the declaration")


def _new_parser():
    """Create a parser that allows undeclared prefixes and rejects a DOCTYPE before expansion."""
    parser = expat.ParserCreate("utf-8", intern=None)
    parser.StartDoctypeDeclHandler = _reject_doctype
    return parser


def _build_tree(document: bytes, n_bytes: int) -> Element:
    """Build a tree from the first ``n_bytes`` of the document, under an unnamed synthetic root.

    The whole document is still checked for well-formedness.
    """
    parser, builder = _new_parser(), TreeBuilder()
    root = builder.start("", {})
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    parser.Parse(document[:n_bytes], n_bytes == len(document))
    if n_bytes < len(document):
        parser.StartElementHandler = parser.EndElementHandler = (
            parser.CharacterDataHandler
        ) = None
        parser.Parse(document[n_bytes:], True)
    return root


def find_error(document: bytes | None) -> str | None:
    """Return the parse error message, or None if the document parses. Does not build a tree."""
    if document is None:
        return "there is no document"
    try:
        _new_parser().Parse(document, True)
    except expat.ExpatError as error:
        return str(error)
    return None


def parse(document: bytes | None, sections: Sequence[bytes] = ()) -> Element | None:
    """Parse a document under an unnamed synthetic root, stripping namespace prefixes from tags.

    Returns None if the document cannot be parsed. Pass ``sections`` when only those elements will
    be read: content after the last of them is checked but not built, which takes a third of the
    time.
    """
    if document is None:
        return None
    end = document.find(b"<", max(map(document.rfind, sections))) if sections else -1
    try:
        root = _build_tree(document, len(document) if end < 0 else end)
    except expat.ExpatError:
        return None
    if b":" in document:
        for element in root.iter():
            if ":" in element.tag:
                element.tag = element.tag.rpartition(":")[2]
    return root


def on_one_line(document: bytes) -> str:
    """Serialize a well-formed document to a single line, preserving its elements and text."""
    if b"\n" not in document and b"\r" not in document:
        return document.decode()
    parser, parts = _new_parser(), []

    def handle_start(name: str, attributes: dict[str, str]) -> None:
        attrs_text = "".join(
            f' {key}="{escape(value)}"' for key, value in attributes.items()
        )
        parts.append(f"<{name}{attrs_text}>")

    parser.StartElementHandler = handle_start
    parser.EndElementHandler = lambda name: parts.append(f"</{name}>")
    parser.CharacterDataHandler = lambda data: parts.append(escape(data, quote=False))
    parser.Parse(document, True)
    return "".join(parts).replace("\n", "&#10;").replace("\r", "&#13;")


def text(element: Element) -> str:
    """Return all character data in the element and its descendants."""
    return "".join(element.itertext()) if len(element) else element.text or ""


def text_at(position: int) -> Callable[[Elements], str | None]:
    """Return a function that gets the text of the first (0) or last (-1) element, if any."""

    def get_text(elements: Elements) -> str | None:
        if not elements:
            return None
        element = elements[position]
        return text(element) if len(element) else element.text or ""

    return get_text


def descendants(name: str) -> PathStep:
    """Build the path step ``//name``. Matches under nested parents are deduplicated."""

    def apply_step(parents: Elements) -> Elements:
        matches = [
            e for parent in parents for e in parent.iter(name) if e is not parent
        ]
        return (
            matches
            if len(matches) < 2 or len(parents) < 2
            else list(dict.fromkeys(matches))
        )

    return apply_step


def children(
    name: str, rule: str | None, qualifier: str | None, expected: str | None
) -> PathStep:
    """Build the path step ``/name``, optionally filtered by the text of a ``qualifier`` sibling.

    The ``after`` rule compares the nearest preceding qualifier with ``expected``; the ``beside``
    rule compares the parent's last qualifier.
    """

    def select_after(parent: Element, name: str) -> Elements:
        matches, qualified = [], False
        for child in parent[:]:
            if qualified and child.tag == name:
                matches.append(child)
            if child.tag == qualifier:
                qualified = text(child) == expected
        return matches

    def select_beside(parent: Element, name: str) -> Elements:
        qualifiers = parent.findall(qualifier)
        return (
            parent.findall(name)
            if qualifiers and text(qualifiers[-1]) == expected
            else ()
        )

    select = {None: Element.findall, "after": select_after, "beside": select_beside}[
        rule
    ]

    def apply_step(parents: Elements) -> Elements:
        if len(parents) == 1:
            return select(parents[0], name)
        matches = [child for parent in parents for child in select(parent, name)]
        if len(matches) > 1 and any(b in a.iter(b.tag) for a, b in pairwise(parents)):
            # The children of nested parents interleave, so restore document order.
            match_set = set(matches)
            return [
                element
                for element in descendants(name)(parents)
                if element in match_set
            ]
        return matches

    return apply_step


def collect_paths(
    root: Element,
) -> tuple[dict[str, list[str]], list[tuple[str, Element]]]:
    """Return leaf texts by path, and (path, element) pairs for ``root`` and all non-leaf elements.

    The traversal is breadth-first, which keeps elements with the same path in document order.
    """
    texts, parents = {}, [("", root)]
    for parent_path, parent in parents:
        for child in parent[:]:
            path = f"{parent_path}/{child.tag}"
            if len(child):
                parents.append((path, child))
            elif path in texts:
                texts[path].append(child.text or "")
            else:
                texts[path] = [child.text or ""]
    return texts, parents


def collect_path_stats(root: Element) -> list[tuple[str, int, int, list[str]]]:
    """Return (path, element count, max occurrences per parent, leaf texts) for each path."""
    texts, parents = collect_paths(root)
    stats, groups = [], {}
    for path, parent in parents:
        groups.setdefault(path, []).append(parent)
    for path in filter(None, groups | texts):
        leaf_texts = texts.get(path, [])
        max_occurs = n_elements = len(leaf_texts) + len(groups.get(path, ()))
        if max_occurs > 1:
            parent_path, _, name = path.rpartition("/")
            if len(groups[parent_path]) > 1:
                max_occurs = max(
                    [len(parent.findall(name)) for parent in groups[parent_path]]
                )
        stats.append((path, n_elements, max_occurs, leaf_texts))
    return stats


def numbered_leaves(root: Element, excluded_tags: set[str]) -> list[tuple[str, str]]:
    """Return (indexed path, text) per leaf, skipping children of ``root`` in ``excluded_tags``."""
    leaves, stack = [], [("", root)]
    while stack:
        path, element = stack.pop()
        if path and not len(element):
            leaves.append((path, element.text or ""))
            continue
        tag_counts, child_entries = {}, []
        for child in element[:]:
            tag_counts[child.tag] = position = tag_counts.get(child.tag, 0) + 1
            if path or child.tag not in excluded_tags:
                child_entries.append((f"{path}/{child.tag}[{position}]", child))
        stack.extend(reversed(child_entries))
    return leaves
