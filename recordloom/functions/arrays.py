"""Array expressions for the repeated elements of a document."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_distinct_values(values: Column | str) -> Column:
    """Deduplicate and sort an array, dropping nulls and empty strings."""
    return F.sort_array(F.array_remove(F.array_compact(F.array_distinct(values)), ""))


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in mapping order."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )
