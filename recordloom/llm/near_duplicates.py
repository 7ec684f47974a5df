"""Cluster near-duplicate documents by the similarity of their word shingles.

Documents with identical shingle sets collapse into one node. Nodes that share a MinHash band are
candidate pairs, which are pruned by a sequential Bayesian test on their signatures and then verified
on the full shingle sets. Only the connected components are needed, not every edge, so each node is
first compared with a single pivot, its most central candidate. This resolves large clusters in
linear time. Nodes that share a bucket but remain in different components are then compared in tiles
of bounded size, so no connection is missed. If many remain, as with a very common passage, an exact
upper bound on similarity filters out most of them first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.llm.batches import (
    make_batcher,
    map_groups,
    map_rows,
    concat_ranges,
    slice_by_weight,
)
from recordloom.llm.corpus import (
    add_row_key,
    read_corpus_table,
    get_column_type,
    join_findings,
    join_texts,
)
from recordloom.llm.links import assign_tiles, select_component_representatives
from recordloom.llm.minhash import MINHASH_DTYPE, MinHash
from recordloom.operators.bloom import BloomFilter
from recordloom.operators.graph import connected_components
from recordloom.operators.skew import salted_join
from recordloom.workspace import release_staged, stage, stage_and_count

_BUCKET_COLUMNS = ["band", "bucket"]
_TILE_COLUMNS = [*_BUCKET_COLUMNS, "low", "high"]
# Pivot rounds continue while tiling would need more than this many comparisons per member.
_COMPARISONS_PER_MEMBER = 500
_PAIRS_PER_STEP = 1 << 15
# Tiles hold their members' texts, so each text uses one block slot per this many bytes.
_BYTES_PER_PLACE = 32 << 10


def find_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), block_size: int = 512
) -> DataFrame:
    """Assign each row to a cluster of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the cluster, null only
    if all its ids are null) and ``kept`` (true for every row whose id is the ``component_id``).

    Words are split on ASCII whitespace, with A-Z lowercased. Null texts and texts without words
    match nothing. Duplicate rows match each other, while different texts with the same id are
    separate documents. Texts are never truncated, the similarity threshold is inclusive, other
    columns are ignored, and empty input gives empty output.
    """
    assignments = _assign_representatives(add_row_key(documents), minhash, block_size)
    component_id = F.coalesce("keeper", "row")["doc_id"].alias("component_id")
    clustered = assignments.select("row.doc_id", "n_shingles", component_id)
    return clustered.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), block_size: int = 512
) -> DataFrame:
    """Keep exactly one row per cluster, one with the smallest id, preserving all input columns."""
    rows = add_row_key(documents)
    assignments = _assign_representatives(rows, minhash, block_size)
    row_counts = (
        assignments.filter("keeper IS NOT NULL").groupBy("row", "keeper").count()
    )
    duplicates = row_counts.filter("row != keeper OR count > 1").selectExpr(
        "row", "row = keeper AS stays"
    )
    duplicates, metrics = stage(duplicates, n_repeated=F.count_if("stays"))
    rows = rows.select("row", "document")
    deduplicated = join_findings(rows, duplicates).filter("stays IS NULL").drop("stays")
    if metrics["n_repeated"]:
        # Representatives with exact duplicate rows were dropped above, so restore one copy of each.
        keys_to_restore = duplicates.filter("stays")
        candidates = BloomFilter(
            keys_to_restore, ["row"], metrics["n_repeated"]
        ).passing(rows)
        deduplicated = deduplicated.union(
            candidates.dropDuplicates(["row"]).join(keys_to_restore, "row", "semi")
        )
    return deduplicated.select("document.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`find_near_duplicates` on the corpus with five-word shingles and a 75% threshold."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def _assign_representatives(
    rows: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Return each ``row`` with ``n_shingles`` and its cluster's ``keeper`` (null for singletons)."""
    texts = rows.select("row", F.col("text").cast("binary"))
    signatures, n_rows = stage_and_count(_compute_signatures(texts, minhash))
    nodes = signatures.filter("n_shingles > 0").groupBy(
        "digest", "n_shingles", "signature"
    )
    nodes = nodes.agg(
        F.min("row").alias("first"),
        F.count("*").alias("n_copies"),
        F.max("weight").alias("weight"),
    )
    nodes, _ = stage(nodes.withColumn("node", F.monotonically_increasing_id()))

    edge_dfs = _find_verified_edges(nodes, texts, minhash, block_size)
    near_matches = select_component_representatives(
        nodes, reduce(DataFrame.union, edge_dfs), "digest"
    )
    release_staged(*edge_dfs)
    exact_matches = nodes.filter("n_copies > 1").selectExpr("digest", "first AS keeper")
    representatives = (
        near_matches.unionByName(exact_matches)
        .groupBy("digest")
        .agg(F.min("keeper").alias("keeper"))
    )
    return salted_join(
        signatures.drop("signature", "weight"),
        representatives,
        ["digest"],
        n_rows,
        "left",
    )


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def hash_texts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row_key, text in rows:
            shingles = minhash.shingles(text)
            digest = xxhash.xxh3_128_digest(shingles)
            weight = 1 + len(text) // _BYTES_PER_PLACE
            yield row_key, len(shingles), digest, minhash.signature(shingles), weight

    columns = "n_shingles long, digest binary, signature binary, weight int"
    return map_rows(
        texts, hash_texts, f"row {get_column_type(texts, 'row')}, {columns}"
    )


def _find_verified_edges(
    nodes: DataFrame, texts: DataFrame, minhash: MinHash, block_size: int
) -> list[DataFrame]:
    """Return staged tables of verified edges (``node``, ``other``) that span every cluster."""

    def find_edges(bucket_members: DataFrame, n_rows: int) -> DataFrame:
        tiles = assign_tiles(
            bucket_members, _BUCKET_COLUMNS, n_rows, block_size, "weight"
        )
        candidates = BloomFilter(bucket_members, ["node"], n_rows).passing(nodes)
        survivors, n_survivors = stage_and_count(
            _prune_candidates(tiles, candidates, minhash)
        )
        edges, _ = stage(_confirm(join_texts(survivors, n_survivors, texts), minhash))
        release_staged(survivors, bucket_members)
        return edges

    members, n_members = _get_bucket_members(nodes, minhash)
    edge_dfs, prev_comparisons = [], np.inf
    while True:
        edge_dfs.append(
            find_edges(*stage_and_count(_build_pivot_buckets(members, n_members)))
        )
        components = connected_components(reduce(DataFrame.union, edge_dfs))
        unresolved, metrics = _find_unresolved_buckets(members, components)
        release_staged(members, components)
        members = unresolved
        n_members = metrics["n_rows"]
        n_comparisons = metrics["n_comparisons"] or 0
        if (
            n_comparisons <= _COMPARISONS_PER_MEMBER * n_members
            or n_comparisons > prev_comparisons / 2
        ):
            break
        prev_comparisons = n_comparisons

    hot_buckets = (
        members.filter("is_host")
        .groupBy(_BUCKET_COLUMNS)
        .count()
        .filter(f"count > {block_size}")
    )
    hot_buckets, n_hot_buckets = stage_and_count(hot_buckets.select(_BUCKET_COLUMNS))
    if n_hot_buckets:
        hot_members = salted_join(
            members, hot_buckets, _BUCKET_COLUMNS, n_members, "semi"
        )
        other_members = salted_join(
            members, hot_buckets, _BUCKET_COLUMNS, n_members, "anti"
        )
        viable_members = _filter_viable_members(hot_members, nodes, texts, minhash)
        remaining, n_members = stage_and_count(
            other_members.unionByName(viable_members)
        )
        release_staged(members, viable_members)
        members = remaining
    release_staged(hot_buckets)
    return [*edge_dfs, find_edges(members, n_members)]


def _get_bucket_members(nodes: DataFrame, minhash: MinHash) -> tuple[DataFrame, int]:
    """Stage and count the members of each distinct multi-node bucket, with the bucket's ``size``."""
    band_bytes = minhash.band_size * MINHASH_DTYPE.itemsize
    bands = (
        F.substring("signature", 1 + n * band_bytes, band_bytes)
        for n in range(minhash.n_bands)
    )
    buckets = F.posexplode(F.array(*map(F.xxhash64, bands))).alias(*_BUCKET_COLUMNS)
    entries = nodes.select("node", "weight", buckets)
    shared, n_shared = stage_and_count(
        entries.groupBy(_BUCKET_COLUMNS).count().filter("count > 1")
    )
    entries, n_entries = stage_and_count(
        BloomFilter(shared, _BUCKET_COLUMNS, n_shared).passing(entries)
    )
    members = salted_join(
        entries, _deduplicate_buckets(entries), _BUCKET_COLUMNS, n_entries
    )
    staged = stage_and_count(
        members.selectExpr("*", "node AS component", "true AS is_host")
    )
    release_staged(shared, entries)
    return staged


def _deduplicate_buckets(entries: DataFrame) -> DataFrame:
    """Return multi-node buckets with their ``size``, keeping the first band for each set of nodes.

    Near duplicates collide in many bands, but a pair is kept only in the first band it shares.
    """
    buckets = entries.groupBy(_BUCKET_COLUMNS).agg(
        F.count("*").alias("size"),
        F.min("node").alias("least"),
        F.bit_xor(F.xxhash64("node")).alias("checksum"),
    )
    by_node_set = buckets.filter("size > 1").groupBy("size", "least", "checksum")
    first_buckets = by_node_set.agg(
        F.min_by("bucket", "band").alias("bucket"), F.min("band").alias("band")
    )
    return first_buckets.select(*_BUCKET_COLUMNS, "size")


def _build_pivot_buckets(members: DataFrame, n_members: int) -> DataFrame:
    """Build synthetic buckets (band -1), each with a pivot (``is_host``) and its assigned nodes.

    Pivots are chosen by centrality, the total size of a node's buckets, so an original document
    ranks above its near duplicates.
    """
    centrality = members.groupBy("node").agg(F.sum("size").alias("standing"))
    eligible = members.filter("is_host").join(centrality, "node")
    most_central = F.max(F.struct("standing", "node", "component", "weight"))
    pivots = eligible.groupBy(_BUCKET_COLUMNS).agg(most_central.alias("p"))
    candidates = salted_join(members, pivots, _BUCKET_COLUMNS, n_members).filter(
        "p.component != component"
    )
    assignments = candidates.groupBy("node", "component", "weight").agg(
        F.max("p").alias("p")
    )
    node_and_pivot = F.expr(
        "inline(array(struct(node, component, weight, false AS is_host),"
        " struct(p.node, p.component, p.weight, true AS is_host)))"
    )
    return assignments.select(
        F.lit(-1).alias("band"), F.col("p.node").alias("bucket"), node_and_pivot
    ).distinct()


def _find_unresolved_buckets(
    members: DataFrame, components: DataFrame
) -> tuple[DataFrame, dict]:
    """Stage buckets that span multiple components; ``is_host`` marks nodes outside the largest."""
    members = members.drop("component", "is_host").join(components, "node", "left")
    members = members.withColumn("component", F.coalesce("component", "node"))
    members, n_members = stage_and_count(members)
    counts = (
        members.groupBy(*_BUCKET_COLUMNS, "size", "component")
        .count()
        .filter("count < size")
    )
    largest = counts.groupBy(_BUCKET_COLUMNS).agg(
        F.max(F.struct("count", "component")).alias("largest")
    )
    joined = salted_join(members, largest, _BUCKET_COLUMNS, n_members)
    unresolved = joined.withColumn("is_host", F.expr("component != largest.component"))
    staged = stage(
        unresolved.drop("largest"), n_comparisons=F.expr("sum(if(is_host, size, 0D))")
    )
    release_staged(members)
    return staged


def _filter_viable_members(
    members: DataFrame, nodes: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Stage the members that could still match another component in their bucket.

    The upper bound on Jaccard similarity assumes that a node's match contains all of its shingles
    that occur in any other component here, and is as small as the bucket's smallest node. This runs
    in linear time and has no false negatives.
    """

    def extract_shingles(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (node, component, minhash.shingles(text).view(np.int64))
            for node, component, text in rows
        )

    node_sizes = nodes.selectExpr("node", "first AS row", "n_shingles")
    with_sizes, n_members = stage_and_count(members.join(node_sizes, "node"))
    node_texts = join_texts(
        with_sizes.select("node", "component", "row").distinct(), n_members, texts
    )
    schema = "node long, component long, shingles array<long>"
    shingle_sets = map_rows(
        node_texts.select("node", "component", "text"), extract_shingles, schema
    )
    postings = shingle_sets.selectExpr(
        "node", "component", "explode(shingles) AS shingle"
    )
    postings, n_postings = stage_and_count(postings)

    shingles = postings.groupBy("shingle").agg(
        F.expr("min(component) < max(component) AS several")
    )
    overlaps = (
        salted_join(postings, shingles.filter("several"), ["shingle"], n_postings)
        .groupBy("node")
        .count()
    )
    min_sizes = with_sizes.groupBy(_BUCKET_COLUMNS).agg(
        F.min("n_shingles").alias("smallest")
    )
    with_bounds = salted_join(with_sizes, min_sizes, _BUCKET_COLUMNS, n_members).join(
        overlaps, "node"
    )
    can_match = f"100 * count >= {minhash.percent} * (n_shingles + greatest(smallest - count, 0))"
    viable_members, _ = stage(with_bounds.filter(can_match).select(members.columns))
    release_staged(with_sizes, postings)
    return viable_members


def _prune_candidates(
    tiles: DataFrame, nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the tile members in pairs that pass pruning; one lists the other in ``partners``."""

    def prune_by_posterior(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        signatures = np.frombuffer(
            b"".join(batch["signature"].to_pylist()), MINHASH_DTYPE
        )
        signatures = signatures.reshape(len(batch), -1)
        bands, components, sizes = (
            batch[c].to_numpy() for c in ("band", "component", "n_shingles")
        )
        retained_pairs = []
        for pairs in _iter_candidate_pairs(batch, bounds):
            similar_size = 100 * sizes[pairs].min(axis=1) >= minhash.percent * sizes[
                pairs
            ].max(axis=1)
            cross_component = components[pairs[:, 0]] != components[pairs[:, 1]]
            pairs = minhash.survivors(signatures, pairs[similar_size & cross_component])
            in_earlier_band = (
                minhash.first_shared_band(signatures, pairs) < bands[pairs[:, 0]]
            )
            retained_pairs.append(pairs[~in_earlier_band])
        pairs = np.concatenate(retained_pairs)
        offsets = np.searchsorted(pairs[:, 0], np.arange(len(batch) + 1))
        partners = pa.ListArray.from_arrays(offsets, batch["node"].take(pairs[:, 1]))
        yield batch.select(output_columns).append_column("partners", partners).take(
            np.unique(pairs)
        )

    output_columns = [*_TILE_COLUMNS, "node", "component", "row"]
    node_signatures = nodes.selectExpr(
        "node", "first AS row", "n_shingles", "signature"
    )
    joined = tiles.select(*_TILE_COLUMNS, "node", "component", "block", "is_host").join(
        node_signatures, "node"
    )
    schema = ", ".join(
        f"{name} {get_column_type(joined, name)}" for name in output_columns
    )
    return map_groups(
        joined, _TILE_COLUMNS, prune_by_posterior, f"{schema}, partners array<long>"
    )


def _iter_candidate_pairs(
    tiles: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of row index pairs to compare within each tile, ordered by the first index."""
    blocks, lows, highs = (tiles[name].to_numpy() for name in ("block", "low", "high"))
    is_host = tiles["is_host"].to_numpy(zero_copy_only=False)
    starts, sizes = np.repeat([bounds[:-1], np.diff(bounds)], np.diff(bounds), axis=1)
    pair_counts = np.where(is_host & (blocks == lows), sizes, 0)
    for chunk in slice_by_weight(pair_counts, _PAIRS_PER_STEP):
        left = np.repeat(np.arange(chunk.start, chunk.stop), pair_counts[chunk])
        right = concat_ranges(starts[chunk], pair_counts[chunk])
        is_canonical = (lows[left] < highs[left]) | ~is_host[right] | (left < right)
        yield np.column_stack([left, right])[
            is_canonical & (blocks[right] == highs[right])
        ]


def _confirm(survivors: DataFrame, minhash: MinHash) -> DataFrame:
    """Verify candidate pairs on full shingle sets, skipping those already connected in the tile."""
    schema = "node long, other long"
    to_batches = make_batcher(schema)

    def iter_tile_edges(tile: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        nodes = tile["node"].to_pylist()
        components = tile["component"].to_numpy().copy()
        index_by_node = {node: i for i, node in enumerate(nodes)}
        get_shingles = cache(lambda i: minhash.shingles(tile["text"][i].as_py()))
        for i, partners in enumerate(tile["partners"].to_pylist()):
            for j in map(index_by_node.get, partners):
                if components[i] != components[j] and minhash.links(
                    get_shingles(i), get_shingles(j)
                ):
                    components[components == components[j]] = components[i]
                    yield nodes[i], nodes[j]

    def verify_pairs(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        tiles = (batch[start:stop] for start, stop in pairwise(bounds))
        return to_batches(edge for tile in tiles for edge in iter_tile_edges(tile))

    return map_groups(
        survivors.drop("row", "n_copies"), _TILE_COLUMNS, verify_pairs, schema
    )
