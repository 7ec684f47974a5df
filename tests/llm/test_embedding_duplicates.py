"""Test cross-polytope LSH against a brute-force all-pairs comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from recordloom.llm.cross_polytope import (
    CrossPolytope,
    find_first_collision,
    rotate,
    normalize_vectors,
)
from recordloom.llm.embedding_duplicates import (
    embedding_duplicate_groups,
    find_embedding_duplicates,
)
from tests.llm.corpora import read_table_rows, table
from tests.llm.groups import find_connected_components, get_min_id
from tests.support import assert_rows, rows_of

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"
EDGE_CASE_VECTORS = [
    (1, [1.0, 0.0], 0),
    (1, [1.0, 0.0], 0),
    (2, [1e200, 1e198], 0),
    (3, [1e-200, 0.0], 0),
    (None, [2.0, 0.1], 0),
    (4, [1.0, 0.0], 1),
    (4, [0.0, 1.0], 1),
    (None, [1.0, 1.0], 2),
    (5, [1.0, 0.0, 0.0], 0),
    (6, [-1.0, 0.0], 0),
    (7, [3.0], 0),
    (8, [4.0], 0),
    *2 * [(9, [1.0, 0.0], None), (10, None, 0), (11, [], 0), (12, [0.0, -0.0], 0)],
    *2 * [(13, [1.0, None], 0), (14, [1.0, np.nan], 0), (15, [-np.inf, 0.0], 0)],
]


def compute_expected_rows(rows):
    unit_vectors = {
        i: (label, normalize_vectors(np.array([vector]))[0])
        for i, (_, vector, label) in enumerate(rows)
        if label is not None
        and any(vector or [])
        and np.isfinite(np.array(vector, float)).all()
    }
    edges = [
        (a, b)
        for (a, (label_a, u)), (b, (label_b, v)) in combinations(
            unit_vectors.items(), 2
        )
        if label_a == label_b and len(u) == len(v) and u @ v >= 0.93
    ]
    degrees = Counter(node for edge in edges for node in edge)
    for i, component in enumerate(find_connected_components(len(rows), edges)):
        min_id = get_min_id(rows, component)
        yield rows[i][0], degrees[i], min_id, rows[i][0] == min_id


def make_pairs_with_cosine(cosine, n_pairs, n_dimensions):
    planes = np.linalg.qr(
        np.random.default_rng(n_pairs).normal(size=(n_pairs, n_dimensions, 2))
    ).Q
    return planes[:, :, 0], planes @ [cosine, np.sqrt(1 - cosine**2)]


def test_rotation_preserves_angles_and_spreads_sparse_vectors():
    rotated = rotate(np.eye(100), "seed")
    assert (
        np.allclose(rotated @ rotated.T, np.eye(100), atol=1e-5)
        and np.abs(rotated).max() < 0.5
    )


def test_multiprobe_needs_fewer_tables_and_dissimilar_vectors_rarely_collide():
    table_counts = [
        CrossPolytope(n_probes=n).tables_needed(64, 0.93, 0.999) for n in (1, 5)
    ]
    assert table_counts[0] > 2 * table_counts[1]
    collided, _ = find_first_collision(
        *(
            CrossPolytope().probes(vectors, 0)
            for vectors in make_pairs_with_cosine(0.3, 5_000, 64)
        )
    )
    assert collided.mean() < 0.005


@pytest.mark.parametrize("rows", [EDGE_CASE_VECTORS, []], ids=["odd", "empty"])
def test_edge_case_and_empty_tables(spark, rows):
    assert_rows(
        find_embedding_duplicates(table(spark, rows, VECTOR_SCHEMA)),
        compute_expected_rows(rows),
    )


def test_counts_each_edge_once_in_hot_buckets(spark, tiny_tasks):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(3, 48))
    vectors = [
        centroids[n % 3] + rng.normal(size=48) * (0.05, 0.27, 2)[n % 3]
        for n in range(240)
    ]
    rows = [(n, vectors[n % 240 if n < 270 else 0].tolist(), 0) for n in range(300)]
    result_df = find_embedding_duplicates(
        table(spark, rows, VECTOR_SCHEMA), recall=0.999999, block_size=16
    )
    assert_rows(result_df, compute_expected_rows(rows))


def test_meets_recall_at_threshold_without_false_positives(spark):
    above = np.vstack(make_pairs_with_cosine(0.930001, 1_000, 64))
    below = np.vstack(make_pairs_with_cosine(0.929999, 200, 64))
    rows = [
        (n, vector, 0) for n, vector in enumerate([*above.tolist(), *below.tolist()])
    ]
    matched_rows = rows_of(
        find_embedding_duplicates(table(spark, rows, VECTOR_SCHEMA)).filter(
            "n_links > 0"
        )
    )
    assert len(matched_rows) >= 0.995 * len(above) and max(matched_rows)[0] < len(above)


def test_sample_matches_brute_force(spark, sample_tables):
    rows = read_table_rows(
        sample_tables.folder, "embeddings", "vec_id", "embedding", "label"
    )
    assert_rows(
        embedding_duplicate_groups(spark, sample_tables.folder),
        compute_expected_rows(rows),
    )
