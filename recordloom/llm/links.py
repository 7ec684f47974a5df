"""Bucket tiling and connected component helpers shared by the near-duplicate operators."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordloom.operators.graph import connected_components
from recordloom.operators.skew import salted_join
from recordloom.workspace import release_staged, stage_and_count


def assign_tiles(
    members: DataFrame,
    bucket_columns: Sequence[str],
    n_members: int,
    block_size: int,
    weight_expr: str = "1",
) -> DataFrame:
    """Split buckets of any size into tiles that pair each primary member with every other member.

    Members have a ``node`` and ``is_host``, which is true for primary members and false for
    probe-only members. A small bucket is a single block; a larger one has primary blocks followed
    by probe-only blocks. Each member is replicated, with its ``block``, to that block's tiles. A
    tile (``low``, ``high``) pairs a primary block with itself or a later block, so each pair is
    compared exactly once. Buckets with no candidate pairs are dropped. The SQL expression
    ``weight_expr`` gives how much a member counts toward ``block_size``.
    """
    capped_weight = F.least(F.expr(weight_expr), F.lit(block_size))
    bucket_sizes = members.groupBy(*bucket_columns).agg(
        F.count("*").alias("n_members"),
        F.sum(capped_weight).alias("n"),
        F.sum(F.when(F.col("is_host"), capped_weight)).alias("hosts"),
    )
    bucket_sizes = bucket_sizes.filter("hosts > 0 AND n_members > 1").selectExpr(
        *bucket_columns,
        f"int(ceil(hosts / {block_size})) AS host_blocks",
        f"if(n <= {block_size}, 0, int(ceil((n - hosts) / {block_size}))) AS guest_blocks",
    )
    block = F.expr(
        "int(if(is_host OR guest_blocks = 0, pmod(xxhash64(node), host_blocks),"
        " host_blocks + pmod(xxhash64(node), guest_blocks)))"
    )
    paired_block = F.expr(
        "explode(sequence(0, host_blocks + if(block < host_blocks, guest_blocks, 0) - 1))"
    )
    blocks = salted_join(members, bucket_sizes, bucket_columns, n_members).withColumn(
        "block", block
    )
    return blocks.withColumn("met", paired_block).selectExpr(
        *members.columns,
        "block",
        "least(block, met) AS low",
        "greatest(block, met) AS high",
    )


def label_local_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest index in its connected component, within a single task."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def select_component_representatives(
    nodes: DataFrame, edges: DataFrame, key: str = "node"
) -> DataFrame:
    """Return each linked node's ``key`` and ``keeper``, the smallest ``first`` in its component."""
    components = connected_components(edges)
    linked = components.join(nodes, "node").select(key, "component", "first")
    linked, n_linked = stage_and_count(linked)
    release_staged(components)
    representatives = linked.groupBy("component").agg(F.min("first").alias("keeper"))
    return salted_join(linked, representatives, ["component"], n_linked).select(
        key, "keeper"
    )
