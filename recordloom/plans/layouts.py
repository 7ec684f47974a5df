"""XML structure analysis: element path profiling, schema drift detection and schema inference."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from recordloom.functions import xml
from recordloom.functions.dates import utc_month
from recordloom.operators.documents import parse_readable_documents
from recordloom.plans.exports import export_table
from recordloom.records import party, provider
from recordloom.records.exported import RecordSpec
from recordloom.sources.tables import read_table
from recordloom.workspace import checkpoint

# Arrow supports at most 64 nesting levels, and a repeated element uses two.
_MAX_DEPTH = 24

_ALL_MESSAGES_PATH = ""
_SHIFT_DENOMINATOR = 10


def profile_paths(documents: DataFrame, column: str) -> DataFrame:
    """Compute occurrence, repetition and text statistics per path in the parseable documents."""
    parsed = parse_readable_documents(
        documents.select(column), column, {"paths": xml.paths_below("")}
    )
    texts = F.col("leaf_texts")
    return (
        parsed.select(F.inline("paths"))
        .groupBy("xml_path")
        .agg(
            F.count("*").alias("n_documents"),
            F.sum("n_elements").alias("n_elements"),
            F.max("max_per_parent").alias("max_per_parent"),
            F.sum(F.size(texts)).alias("n_leaves"),
            F.sum(F.size(texts) - F.size(F.array_remove(texts, ""))).alias("n_empty"),
            F.max(F.array_max(F.transform(texts, lambda text: F.length(text)))).alias(
                "max_length"
            ),
        )
    )


def infer_layout(
    documents: DataFrame, column: str, max_fields: int = 2_000
) -> xml.Layout:
    """Infer a layout that preserves every element of every parseable document.

    An element that repeats anywhere becomes an array. One that is a leaf in some documents and a
    parent in others becomes a struct with its text in ``_text``. The ``max_fields`` most frequent
    paths each get a field. Paths that are less frequent or exceed the nesting limit are stored in
    their parent's ``_other_leaves``, as indexed paths with their text values.
    """
    path_stats = checkpoint(profile_paths(documents, column))
    by_parent = path_stats.groupBy(
        F.regexp_replace("xml_path", "/[^/]*$", "").alias("xml_path")
    )
    path_stats = path_stats.join(
        by_parent.agg(F.count("*").alias("n_below")), "xml_path", "full"
    )
    within_depth = path_stats.filter(
        F.regexp_count("xml_path", F.lit("/")) <= _MAX_DEPTH
    )
    # A parent is at least as frequent as its child and sorts first, so no selected path is orphaned.
    top_paths = within_depth.orderBy(
        F.desc_nulls_first("n_documents"), "xml_path"
    ).take(max_fields + 1)
    children_by_parent = defaultdict(list)
    for path in sorted(top_paths[1:]):
        children_by_parent[path.xml_path.rpartition("/")[0]].append(path)
    return _build_child_layout(top_paths[0], children_by_parent) if top_paths else {}


def xml_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the element paths of the party and provider documents, with their counts."""

    def profile_table(table_name: str, column: str) -> DataFrame:
        path_stats = profile_paths(read_table(spark, data_dir, table_name), column)
        return path_stats.select(F.lit(table_name).alias("source_table"), "*")

    party_profile = profile_table("party_records", party.DOCUMENT)
    return party_profile.union(profile_table("provider_records", provider.DOCUMENT))


def xml_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect month-over-month schema drift in the provider feed.

    Each changed path is reported as ``appeared``, ``vanished`` or ``shifted``. A path has shifted
    if the share of messages containing it changes by at least 10 percentage points.
    """
    records = read_table(spark, data_dir, "provider_records")
    with_month = records.select(utc_month("cell_ts").alias("month"), provider.DOCUMENT)
    messages = parse_readable_documents(
        with_month, provider.DOCUMENT, {"paths": xml.path_names("")}
    )
    paths = F.explode(F.array_append("paths", _ALL_MESSAGES_PATH)).alias("xml_path")
    counts = checkpoint(
        messages.select("month", paths).groupBy("month", "xml_path").count()
    )
    is_total = F.col("xml_path") == _ALL_MESSAGES_PATH

    with_totals = counts.filter(~is_total).join(
        _consecutive_month_pairs(counts.filter(is_total)), "month"
    )
    is_current_month = F.col("month") == F.col("month_start")
    paired_counts = with_totals.groupBy(
        "month_start", "xml_path", "total", "previous_total"
    ).agg(
        F.sum(F.when(is_current_month, F.col("count")).otherwise(0)).alias("now"),
        F.sum(F.when(~is_current_month, F.col("count")).otherwise(0)).alias("before"),
    )
    # Cross-multiply to compare shares exactly; in floating point, 0.3 - 0.2 is less than 0.1.
    count, previous_count, total, previous_total = (
        F.col(name).cast("decimal(16,0)")
        for name in ("now", "before", "total", "previous_total")
    )
    scaled_delta = F.abs(count * previous_total - previous_count * total)
    change_type = (
        F.when(previous_count == 0, "appeared")
        .when(count == 0, "vanished")
        .when(scaled_delta * _SHIFT_DENOMINATOR >= total * previous_total, "shifted")
    )
    changed_paths = paired_counts.withColumn("change", change_type).filter(
        "change IS NOT NULL"
    )
    return changed_paths.selectExpr(
        "month_start",
        "xml_path",
        "change",
        "now / total AS share",
        "before / previous_total AS previous_share",
    )


def xml_inferred_parquet(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_fields: int = 2_000,
) -> DataFrame:
    """Convert full provider messages to Parquet using one schema inferred from all messages."""
    records = read_table(spark, data_dir, "provider_records")
    layout = infer_layout(records, provider.DOCUMENT, max_fields) or {
        "_text": xml.first("")
    }
    record_spec = RecordSpec(
        {"document": xml.first_struct("", layout)}, {"document": F.col("document")}
    )
    passthrough_columns = ["cell_ts", "sender_id"]
    return export_table(
        records,
        provider.DOCUMENT,
        record_spec,
        output,
        "parquet",
        keep=passthrough_columns,
    ).records


def _consecutive_month_pairs(totals: DataFrame) -> DataFrame:
    """Pair each monthly total with the previous one, emitting a row per ``month`` in the pair."""
    month_window = Window.partitionBy("xml_path").orderBy("month")
    pairs = totals.withColumn(
        "previous", F.lag(F.struct("month", "count")).over(month_window)
    )
    return pairs.filter("previous IS NOT NULL").selectExpr(
        "month AS month_start",
        "count AS total",
        "previous.count AS previous_total",
        "explode(array(month, previous.month)) AS month",
    )


def _build_child_layout(
    parent: Row, children_by_parent: Mapping[str, Sequence[Row]]
) -> dict[str, xml.Selector]:
    children = {
        path.xml_path.rpartition("/")[2]: path
        for path in children_by_parent[parent.xml_path]
    }
    valid_names = list(filter(xml.is_name, children))
    layout = {}
    for name in valid_names:
        path, step, is_repeated = (
            children[name],
            f"/{name}",
            children[name].max_per_parent > 1,
        )
        if path.n_below:
            child_layout = _build_child_layout(path, children_by_parent)
            if path.n_leaves:
                child_layout[_unique_column_name("_text", child_layout)] = (
                    xml.leaf_text()
                )
            selector = (
                xml.struct_array(step, child_layout)
                if is_repeated
                else xml.first_struct(step, child_layout)
            )
        else:
            selector = xml.every(step) if is_repeated else xml.first(step)
        layout[_unique_column_name(name, layout)] = selector
    if len(valid_names) < parent.n_below:
        layout[_unique_column_name("_other_leaves", layout)] = xml.leaves(
            without=valid_names
        )
    return layout


def _unique_column_name(element: str, layout: xml.Layout) -> str:
    """Return a sanitized column name that is case-insensitively unique, as Spark requires."""
    name = re.sub(r"\W", "_", element)
    existing_names = {column.lower() for column in layout}
    while name.lower() in existing_names:
        name += "_"
    return name
