"""Group near-duplicate embeddings by cosine similarity.

Identical vectors are collapsed into one node. Multi-probe cross-polytope LSH assigns each node one
primary bucket per table and probes a few more. Embeddings are joined back only to nodes that
collide with another node. Buckets are split into tiles of bounded size, where exact cosine
similarities are computed. Each tile emits link counts and a spanning forest instead of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.llm.batches import map_groups, slice_by_weight
from recordloom.llm.corpus import read_corpus_table
from recordloom.llm.cross_polytope import (
    CrossPolytope,
    find_first_collision,
    normalize_vectors,
)
from recordloom.llm.links import (
    assign_tiles,
    select_component_representatives,
    label_local_components,
)
from recordloom.operators.skew import salted_join
from recordloom.workspace import stage, stage_and_count

_BUCKET_COLUMNS = ["space", "table", "code"]
_TILE_COLUMNS = [*_BUCKET_COLUMNS, "low", "high"]
_VECTORS_PER_STEP = 1_024
_PAIRS_PER_STEP = 1 << 18
_VALID_EMBEDDING_FILTER = (
    "label IS NOT NULL AND exists(embedding, x -> x != 0)"
    " AND forall(embedding, x -> coalesce(abs(x) < double('infinity'), false))"
)


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    recall: float = 0.999,
    lsh: CrossPolytope = CrossPolytope(),
    block_size: int = 512,
) -> DataFrame:
    """Assign each row (``vec_id``, ``embedding``, ``label``) to a group of near duplicates.

    Rows with the same label and dimension are linked if their double-precision cosine similarity is
    at least ``min_cosine``. A pair exactly at the threshold is found with probability ``recall``,
    and there are no false positives. Rows with a null label, or a vector that is null, empty, zero
    or has a null or non-finite element, are never linked. Duplicate rows count as separate vectors
    and link to each other.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the group's smallest id, or null if it has
    none) and ``kept`` (whether the row has that id). Other columns are ignored, and empty input
    gives an empty result.
    """
    digest_halves = (
        F.xxhash64(F.lit(n), "label", "embedding").alias(f"half{n}") for n in range(2)
    )
    digest = F.when(F.expr(_VALID_EMBEDDING_FILTER), F.struct(*digest_halves)).alias(
        "digest"
    )
    space = F.xxhash64("label", F.array_size("embedding")).alias("space")
    rows = vectors.select("vec_id", "embedding", space, digest)
    ids, metrics = stage(
        rows.select(
            "vec_id", "digest", F.array_size("embedding").alias("n_dimensions")
        ),
        n_dimensions=F.max("n_dimensions"),
    )
    n_tables = lsh.tables_needed(metrics["n_dimensions"] or 0, min_cosine, recall)

    nodes = rows.filter("digest IS NOT NULL").groupBy("digest", "space")
    nodes = nodes.agg(
        F.first("embedding").alias("embedding"),
        F.min("vec_id").alias("first"),
        F.count("*").alias("n_copies"),
    )
    with_node_ids = nodes.withColumn("node", F.monotonically_increasing_id())
    nodes, n_nodes = stage_and_count(
        with_node_ids.withColumn("probes", _compute_probes(lsh, n_tables))
    )

    n_probe_rows = n_nodes * n_tables * lsh.n_probes
    tiles = assign_tiles(
        _explode_probes(nodes, lsh), _BUCKET_COLUMNS, n_probe_rows, block_size
    )
    verified, _ = stage(_verify(tiles, nodes, min_cosine, lsh))
    link_counts = verified.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked = select_component_representatives(
        nodes, verified.select("node", "other")
    ).join(link_counts, "node")
    groups = nodes.join(linked, "node", "left").selectExpr(
        "digest",
        "n_copies - 1 + coalesce(n_links, 0) AS n_links",
        "coalesce(keeper, first) AS keeper",
    )
    result = salted_join(ids, groups, ["digest"], metrics["n_rows"], "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(keeper, vec_id) AS component_id",
    )
    return result.withColumn("kept", F.expr("vec_id <=> component_id"))


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`find_embedding_duplicates` on all embeddings with a cosine threshold of 0.93."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def _compute_probes(lsh: CrossPolytope, n_tables: int) -> Column:
    """Return the bucket codes that each vector probes, concatenated across hash tables."""

    def hash_vectors(vectors: pa.Array) -> pa.Array:
        dims = pc.list_value_length(vectors).to_numpy()
        probes = np.empty((len(vectors), n_tables * lsh.n_probes), np.int32)
        for dim in np.unique(dims):
            indices = np.flatnonzero(dims == dim)
            for rows in np.split(
                indices, range(_VECTORS_PER_STEP, len(indices), _VECTORS_PER_STEP)
            ):
                unit_vectors = normalize_vectors(
                    vectors.take(rows).flatten().to_numpy().reshape(-1, dim)
                )
                probes[rows] = np.hstack(
                    [lsh.probes(unit_vectors, table) for table in range(n_tables)]
                )
        offsets = np.arange(len(vectors) + 1) * probes.shape[1]
        return pa.ListArray.from_arrays(offsets, probes.ravel())

    return F.arrow_udf(hash_vectors, "array<int>")("embedding")


def _explode_probes(nodes: DataFrame, lsh: CrossPolytope) -> DataFrame:
    return nodes.select("node", "space", F.posexplode("probes")).selectExpr(
        "node",
        "space",
        f"int(pos DIV {lsh.n_probes}) AS table",
        "col AS code",
        f"pos % {lsh.n_probes} = 0 AS is_host",
    )


def _verify(
    tiles: DataFrame, nodes: DataFrame, min_cosine: float, lsh: CrossPolytope
) -> DataFrame:
    """Return partial link counts per linked ``node``, with a node of its component in ``other``."""

    def verify_cosines(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for chunk in slice_by_weight(np.diff(bounds) ** 2, _PAIRS_PER_STEP):
            chunk_bounds = bounds[chunk.start : chunk.stop + 1]
            rows = batch[chunk_bounds[0] : chunk_bounds[-1]]
            similar_pairs = _find_similar_pairs(
                rows, chunk_bounds - chunk_bounds[0], min_cosine
            )
            yield _summarize_links(
                rows, _keep_first_collisions(rows, similar_pairs, lsh.n_probes)
            )

    tiles_by_node = tiles.groupBy("node").agg(
        F.collect_set(F.struct(*_TILE_COLUMNS, "block")).alias("tiles")
    )
    members = tiles_by_node.join(nodes.drop("space"), "node")
    members = members.select(
        F.inline("tiles"), "node", "n_copies", "probes", "embedding"
    )
    return map_groups(
        members, _TILE_COLUMNS, verify_cosines, "node long, other long, n_links long"
    )


def _find_similar_pairs(
    tiles: pa.RecordBatch, bounds: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return each tile's candidate row pairs with a similarity of at least ``min_cosine``."""
    values = tiles["embedding"].values.to_numpy()
    offsets = tiles["embedding"].offsets.to_numpy()
    pairs_by_tile = []
    for start, stop in pairwise(bounds):
        unit_vectors = normalize_vectors(
            values[offsets[start] : offsets[stop]].reshape(stop - start, -1)
        )
        pairs_by_tile.append(
            np.argwhere(unit_vectors @ unit_vectors.T >= min_cosine) + start
        )
    pairs = np.concatenate(pairs_by_tile)
    left, right = pairs.T
    blocks, lows, highs = (tiles[name].to_numpy() for name in ("block", "low", "high"))
    return pairs[
        (left < right) & ((lows == highs)[left] | (blocks[left] != blocks[right]))
    ]


def _keep_first_collisions(
    tiles: pa.RecordBatch, pairs: np.ndarray, n_probes: int
) -> np.ndarray:
    """Deduplicate pairs by keeping each one only in the first bucket where it collides."""
    probes = tiles["probes"].flatten().to_numpy().reshape(len(tiles), -1, n_probes)
    tables = tiles["table"].to_numpy()
    codes = tiles["code"].to_numpy()
    unique_pairs = []
    for table in range(probes.shape[1]):
        left, right = pairs.T
        collided, first_code = find_first_collision(
            probes[left, table], probes[right, table]
        )
        unique_pairs.append(
            pairs[collided & (tables[left] == table) & (codes[left] == first_code)]
        )
        pairs = pairs[~collided & (tables[left] > table)]
    return np.concatenate(unique_pairs)


def _summarize_links(tiles: pa.RecordBatch, links: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(tiles["node"].to_numpy(), return_inverse=True)
    endpoints = node_indices[links]
    neighbor_copies = tiles["n_copies"].to_numpy()[links[:, ::-1]]
    n_links = np.bincount(
        endpoints.ravel(), neighbor_copies.ravel(), len(nodes)
    ).astype(np.int64)
    roots = nodes[label_local_components(len(nodes), *endpoints.T)]
    return pa.record_batch({"node": nodes, "other": roots, "n_links": n_links}).filter(
        n_links > 0
    )
