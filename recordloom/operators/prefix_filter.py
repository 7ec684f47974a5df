"""Split the large buckets of a set-similarity join by prefix filtering, without losing matches.

With tokens sorted globally by ascending frequency, the first shared token of two similar sets falls
within a short prefix of each, and likewise the second and third (Xiao, Wang, Lin and Yu,
"Efficient similarity joins for near duplicate detection", 2008). A bucket can therefore be replaced
by one child bucket per possible next shared token, separating sets that share only frequent tokens.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordloom.operators.skew import lookup_join
from recordloom.workspace import checkpoint, checkpoint_counted, checkpoint_measured

# Shuffling one entry costs about as much as this many pairwise comparisons in a join.
_COMPARISONS_PER_ENTRY = 10
# Smaller buckets are cheaper to join than to split.
_LARGE_BUCKET_THRESHOLD = 150
_SAMPLE_RATE = 0.1
_ROUNDING_TOLERANCE = 1e-9


def separate_by_bucket_size(
    entries: DataFrame, n_entries: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``entries`` into those whose ``bucket`` is small enough to join directly and the rest.

    Sizes are estimated from a sample to avoid shuffling the many entries in small buckets just to
    count them. Each bucket goes entirely to one output, and a bad estimate only affects performance.
    """
    sizes = (
        entries.select("bucket").sample(_SAMPLE_RATE, seed=1).groupBy("bucket").count()
    )
    large_buckets = checkpoint(
        sizes.filter(F.col("count") > _LARGE_BUCKET_THRESHOLD * _SAMPLE_RATE).select(
            "bucket"
        )
    )
    return (
        lookup_join(entries, large_buckets, ["bucket"], "anti", n_entries),
        lookup_join(entries, large_buckets, ["bucket"], "semi", n_entries),
    )


def split_large_buckets(
    entries: DataFrame, n_entries: int, token_sets: DataFrame, threshold: float
) -> tuple[DataFrame, int]:
    """Split the buckets of ``entries`` (``bucket``, ``id``, set size ``n``) while it reduces cost.

    ``token_sets`` holds each id's ``tokens``. Two sets in the same bucket that meet the Jaccard
    ``threshold`` still share a bucket afterwards, in which the smaller set is ``indexed``. Returns
    the entries and an upper bound on their count.
    """
    columns = [*entries.columns, "indexed"]
    entries = entries.selectExpr("*", "true AS indexed", "0 AS n_passed")
    finalized = []
    max_entries = n_entries
    sorted_sets = None
    while True:
        costs = _estimate_bucket_costs(entries, "bucket")
        large_buckets, n_large = checkpoint_counted(
            costs.filter(f"size > {_LARGE_BUCKET_THRESHOLD}")
        )
        if not n_large:
            break
        members = lookup_join(
            entries, large_buckets.select("bucket"), ["bucket"], "semi", n_entries
        )
        if sorted_sets is None:
            sorted_sets = _sort_tokens_by_frequency(
                lookup_join(token_sets, members.select("id").distinct(), ["id"])
            )
        children = _extend_prefixes(
            members.join(sorted_sets.hint("merge"), "id"), len(finalized), threshold
        )
        children, n_children = checkpoint_counted(children)

        child_costs = _estimate_bucket_costs(children, "bucket", "child")
        split_costs = child_costs.groupBy("bucket").agg(F.sum("cost").alias("split"))
        cheaper_if_split = large_buckets.join(split_costs, "bucket").filter(
            "split < cost"
        )
        buckets_to_split = checkpoint(cheaper_if_split.select("bucket"))
        finalized.append(
            lookup_join(entries, buckets_to_split, ["bucket"], "anti", n_entries)
        )
        split_entries = lookup_join(
            children, buckets_to_split, ["bucket"], "semi", n_children
        ).drop("bucket")
        entries, n_entries = checkpoint_counted(
            split_entries.withColumnRenamed("child", "bucket")
        )
        max_entries += n_entries
    parts = (part.select(columns) for part in [*finalized, entries])
    return reduce(DataFrame.union, parts), max_entries


def _estimate_bucket_costs(entries: DataFrame, *bucket_cols: str) -> DataFrame:
    size = F.count("*").cast("double")
    cost = size * (F.count_if("indexed") + _COMPARISONS_PER_ENTRY)
    return entries.groupBy(*bucket_cols).agg(size.alias("size"), cost.alias("cost"))


def _sort_tokens_by_frequency(token_sets: DataFrame) -> DataFrame:
    token_sets, counts = checkpoint_measured(
        token_sets, n_tokens=F.sum(F.size("tokens"))
    )
    tokens = token_sets.select("id", F.explode("tokens").alias("token"))
    frequencies = tokens.groupBy("token").count()
    with_frequency = lookup_join(
        tokens, frequencies, ["token"], n_rows=counts["n_tokens"]
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("count", "token")))["token"]
    return checkpoint(with_frequency.groupBy("id").agg(sorted_tokens.alias("tokens")))


def _extend_prefixes(entries: DataFrame, n_shared: int, threshold: float) -> DataFrame:
    """Explode each entry into one row per possible next shared token after ``n_shared`` matches."""

    def prefix_length(min_overlap: float) -> Column:
        return (
            F.floor(F.col("n") * (1 - min_overlap) + _ROUNDING_TOLERANCE) + n_shared + 1
        )

    # A set that is no larger than its match must share a higher fraction of its tokens.
    probe_len = prefix_length(threshold)
    index_len = prefix_length(2 * threshold / (1 + threshold))
    positions = F.explode(F.sequence(F.col("n_passed") + 1, probe_len.cast("int")))
    # The position after the last token is a sentinel for having no more shared tokens.
    child_bucket = F.xxhash64("bucket", F.try_element_at("tokens", F.col("n_passed")))
    exploded = entries.withColumn("n_passed", positions).filter("n_passed <= n + 1")
    is_indexed = F.col("n_passed") <= index_len
    return exploded.withColumns({"child": child_bucket, "indexed": is_indexed}).drop(
        "tokens"
    )
