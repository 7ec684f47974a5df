"""Approximate aggregations and sampling, using sketches whose size is independent of the input."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.functions import xml
from recordloom.functions.arrays import sorted_distinct_values
from recordloom.functions.dates import utc_month
from recordloom.functions.text import byte_length
from recordloom.records import party, provider
from recordloom.sinks.files import write_parquet
from recordloom.sources.tables import read_table
from recordloom.workspace import checkpoint_counted, new_scratch_path

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_BITS = 14
# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2_000
# Counters per potentially frequent value; keeps the relative error of a share below 10%.
_COUNTERS_PER_VALUE = 50
# Maximum number of counters supported by Spark's approx_top_k sketch.
_MAX_COUNTERS = 1_000_000
_OVERSAMPLING = 4


def build_provider_sketches(records: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of provider ids for each role state and month."""
    messages = provider.identified_messages(records, roles=provider.roles("state"))
    provider_states = messages.select(
        F.explode(sorted_distinct_values("roles.state")).alias("state"),
        utc_month("cell_ts").alias("month_start"),
        "entity_id",
    )
    sketch = F.hll_sketch_agg("entity_id", _SKETCH_BITS).alias("sketch")
    return provider_states.groupBy("state", "month_start").agg(sketch)


def estimate_providers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct providers per state and month, plus state totals with a null month.

    The sketches may come from multiple runs, even if their input messages overlap.
    """
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_providers")
    grouping_sets = [["state", "month_start"], ["state"]]
    return sketches.groupingSets(grouping_sets, "state", "month_start").agg(estimate)


def approx_distinct_providers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct providers per state and month, and save the sketches for reuse."""
    sketches = build_provider_sketches(read_table(spark, data_dir, "provider_records"))
    stored = write_parquet(
        sketches, f"{output or new_scratch_path(spark, 'sketches')}/sketches"
    )
    return estimate_providers(stored.rows)


def approx_document_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate document size percentiles in bytes, by table and month."""

    def read_document_sizes(table_name: str, column: str) -> DataFrame:
        return read_table(spark, data_dir, table_name).select(
            F.lit(table_name).alias("source_table"),
            utc_month("cell_ts").alias("month_start"),
            byte_length(column).alias("n_bytes"),
        )

    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "n_bytes", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        read_document_sizes("party_records", party.DOCUMENT)
        .union(read_document_sizes("provider_records", provider.DOCUMENT))
        .filter("n_bytes IS NOT NULL")
        .groupBy("source_table", "month_start")
        .agg(
            F.count("*").alias("n_documents"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
            F.max("n_bytes").alias("max_bytes"),
        )
    )


def approx_frequent_identifiers(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find catch-all and placeholder ids: values making up at least ``min_share`` of their field.

    Counts are never underestimated, so there are no false negatives, but values just below the
    threshold may be included. The sketch is sized for ``min_share``, falling back to exact counts
    if it would exceed the maximum sketch size.
    """
    observed = provider.field_observations(
        read_table(spark, data_dir, "provider_records"),
        fields=["ssn", "npi_id"],
        role_fields=["organization_id", "tax_id"],
    )
    observed = observed.filter("field_value != ''")
    n_frequent = math.ceil(1 / min_share)
    if (n_counters := n_frequent * _COUNTERS_PER_VALUE) <= _MAX_COUNTERS:
        top_k = F.expr(
            f"approx_top_k(field_value, {2 * n_frequent}, {n_counters})"
        ).alias("top")
        fields = observed.groupBy("field_name").agg(
            top_k, F.count("*").alias("n_observed")
        )
        values = F.inline("top").alias("field_value", "n_estimate")
        counts = fields.select("field_name", values, "n_observed")
    else:
        values = observed.groupBy("field_name", "field_value").agg(
            F.count("*").alias("n_estimate")
        )
        fields = values.groupBy("field_name").agg(
            F.sum("n_estimate").alias("n_observed")
        )
        counts = values.join(F.broadcast(fields), "field_name")
    return counts.filter(F.col("n_estimate") / F.col("n_observed") >= min_share)


def provider_message_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: int = 100,
    seed: int = 42,
) -> DataFrame:
    """Take a reproducible random sample of readable messages and write it as XML lines.

    Selects the readable rows with the smallest seeded key hashes, so the result is independent of
    row order and partitioning. Only rows below the hash threshold need to be parsed.
    """
    records = read_table(spark, data_dir, "provider_records")
    n_records = records.count()
    scaled_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "rowkey"), 11) / float(
        1 << 53
    )
    hashed = records.select(
        "rowkey", "cell_ts", provider.DOCUMENT, scaled_hash.alias("lot")
    )
    is_readable = xml.error(provider.DOCUMENT).isNull()

    n_candidates = size
    while True:
        n_candidates *= _OVERSAMPLING
        candidates = hashed.filter(F.col("lot") * n_records < n_candidates)
        readable, n_readable = checkpoint_counted(candidates.filter(is_readable))
        if n_readable >= size or n_candidates > n_records:
            break
    sample = readable.orderBy("lot", "rowkey").limit(size).drop("lot")
    lines = sample.select(xml.to_single_line(provider.DOCUMENT))
    lines.write.text(f"{output or new_scratch_path(spark, 'sample')}/records")
    return sample
