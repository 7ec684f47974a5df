"""Validate the structure of well-formed XML messages against declared element rules.

The exports extract whatever matches their paths, so they do not detect missing, duplicate,
unknown or out-of-order elements. This validation quarantines such messages.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.functions import xml
from recordloom.functions.arrays import names_where
from recordloom.operators.documents import parse_documents, unreadable_reason
from recordloom.records import provider
from recordloom.sinks.files import write_with_rejects
from recordloom.sinks.filesystem import require_path_absent
from recordloom.sinks.ledger import write_report
from recordloom.sources.tables import read_table
from recordloom.workspace import new_scratch_path

PROVIDER_RULES = (
    "provider (providerIDObj, professional)",
    "professional (name*, dateOfBirth?, gender?, legacyRegion?, telehealth?, hCPIDObj, hCPRole*)",
    "taxID (name, value)",
    "otherID (name, value, EffDate?)",
    "OtherID (name, value, EffDate?)",
    "EffDate (effStartDate, effCancelDate?)",
)


@dataclass(frozen=True)
class ElementRule:
    """Content model for an element at any depth: its ordered children and their cardinalities."""

    parent: str
    children: dict[str, str]

    @classmethod
    def of(cls, text: str) -> ElementRule:
        """Parse ``parent (a, b?, c*)``: exactly one ``a``, an optional ``b``, zero or more ``c``."""
        match = re.fullmatch(r"\s*(\S+?)\s*\((.*)\)\s*", text, re.DOTALL)
        child_specs = re.findall(r"([^\s,?*]+)([?*]?)", match[2]) if match else []
        names = [name for name, _ in child_specs]
        has_valid_syntax = match and all(map(xml.is_name, [match[1], *names]))
        if not has_valid_syntax or len(set(names)) < len(names):
            raise ValueError(f"not a rule: {text!r}")
        return cls(match[1], dict(child_specs))

    def faults(self, child_names: Column) -> Column:
        """Return the distinct validation errors for an element with the given child names."""
        names = list(self.children)

        def count_occurrences(name: str) -> Column:
            return F.size(child_names) - F.size(F.array_remove(child_names, name))

        def is_out_of_order(name: str) -> Column:
            reverse_pos = F.nullif(
                F.array_position(F.reverse(child_names), name), F.lit(0)
            )
            preceding = F.slice(
                child_names, 1, (F.size(child_names) - reverse_pos).cast("int")
            )
            return F.arrays_overlap(preceding, F.lit(names[names.index(name) + 1 :]))

        required = (
            name for name, quantifier in self.children.items() if not quantifier
        )
        non_repeating = (
            name for name, quantifier in self.children.items() if quantifier != "*"
        )
        errors = {
            "missing": names_where(
                {name: count_occurrences(name) == 0 for name in required}
            ),
            "repeated": names_where(
                {name: count_occurrences(name) > 1 for name in non_repeating}
            ),
            "unknown": F.array_except(child_names, F.lit(names)),
            "misplaced": names_where(
                {name: is_out_of_order(name) for name in names[:-1]}
            ),
        }
        return F.concat(
            *(
                self._entries(error_type, children)
                for error_type, children in errors.items()
            )
        )

    def _entries(self, error_type: str, children: Column) -> Column:
        parent = F.lit(self.parent).alias("parent_name")
        error = F.lit(error_type).alias("fault")
        names = children.cast("array<string>")
        return F.transform(
            names, lambda name: F.struct(parent, name.alias("child_name"), error)
        )


def with_validation_errors(
    df: DataFrame, column: str, rules: Sequence[ElementRule]
) -> DataFrame:
    """Add a ``readable`` flag and a ``faults`` array listing each element's rule violations."""
    if not rules or len({rule.parent for rule in rules}) < len(rules):
        raise ValueError("give at least one rule, and only one for each element")
    layout = {
        f"_rule{i}": xml.child_names(f"//{rule.parent}") for i, rule in enumerate(rules)
    }
    errors = (
        F.flatten(F.transform(name, rule.faults)) for name, rule in zip(layout, rules)
    )
    parsed = parse_documents(df, column, layout)
    return parsed.withColumn("faults", F.concat(*errors)).drop(*layout)


def xml_layout_validation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Sequence[str] = PROVIDER_RULES,
) -> DataFrame:
    """Write the provider messages that pass validation and return error counts for the rest.

    Invalid messages are quarantined with their ``faults``, or with the reason they could not be
    parsed.
    """
    output = output or new_scratch_path(spark, "validated")
    parsed_rules = list(map(ElementRule.of, rules))
    require_path_absent(spark, output)
    messages = read_table(spark, data_dir, "provider_records")
    reason = F.when(~F.col("readable"), unreadable_reason(F.col(provider.DOCUMENT)))
    reason = reason.when(F.size("faults") > 0, "layout")
    reject_details = F.struct(*messages.columns, reason.alias("reason"), "faults")
    reject = F.when(reason.isNotNull(), reject_details)
    validated = with_validation_errors(
        messages, provider.DOCUMENT, parsed_rules
    ).withColumn("_reject", reject)
    accepted, rejected = write_with_rejects(
        validated.drop("readable", "faults"),
        "_reject",
        output,
        ("records", "quarantine"),
    )

    n_invalid = rejected.rows.filter("reason = 'layout'").count()
    reject_counts = {"n_faulty": n_invalid, "n_unreadable": rejected.n_rows - n_invalid}
    write_report(spark, output, {"n_conforming": accepted.n_rows, **reject_counts})
    errors = rejected.rows.select("rowkey", F.inline("faults"))
    return errors.groupBy(errors.columns).agg(
        F.count("*").cast("int").alias("n_parents")
    )
