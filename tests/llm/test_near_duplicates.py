"""Test Bayesian pruning error bounds, and compare near-duplicate clusters with brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordloom.llm import near_duplicates as near
from recordloom.llm.corpus import add_row_key, join_texts
from recordloom.llm.minhash import MINHASH_DTYPE, MinHash
from recordloom.workspace import stage_and_count
from tests.llm.corpora import (
    create_corpus_df,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    add_extra_columns,
)
from tests.llm.groups import get_shingles, get_min_id, cluster_near_duplicates
from tests.support import assert_rows, iter_plan_nodes, sum_shuffle_metric


def compute_expected_rows(documents):
    for (doc_id, text), cluster in zip(documents, cluster_near_duplicates(documents)):
        min_id = get_min_id(documents, cluster)
        yield doc_id, len(get_shingles(text)), min_id, doc_id == min_id


def make_numbered_words(start, stop, prefix=""):
    return " ".join(f"{prefix}w{n}" for n in range(start, stop))


def make_signature_pairs(minhash, overlap_pct, n_pairs):
    """Return signatures and indices of random set pairs sharing exactly ``overlap_pct``% of 200 items."""
    unions = np.random.default_rng(overlap_pct).integers(
        1 << 64, size=(n_pairs, 200), dtype=np.uint64
    )
    sets = [
        subset
        for union in unions
        for subset in (union[: 100 + overlap_pct], union[100 - overlap_pct :])
    ]
    signatures = np.frombuffer(b"".join(map(minhash.signature, sets)), MINHASH_DTYPE)
    return signatures.reshape(len(sets), -1), np.arange(len(sets)).reshape(-1, 2)


def test_posterior_matches_normalized_likelihood_tail():
    similarity = np.linspace(0, 1, 200_001)
    likelihood = similarity**20 * (1 - similarity) ** 12
    expected = likelihood[similarity >= 0.75].sum() / likelihood.sum()
    assert MinHash().posterior(20, 32) == pytest.approx(expected, rel=1e-3)


def test_false_negative_rate_at_threshold_is_within_bound():
    minhash = MinHash(miss_probability=0.02)
    signatures, pairs = make_signature_pairs(minhash, 75, 4_000)
    assert len(minhash.survivors(signatures, pairs)) >= 0.98 * len(pairs)
    hash_matches = (signatures[::2] == signatures[1::2])[
        :, : minhash.n_bands * minhash.band_size
    ]
    assert (
        hash_matches.reshape(len(pairs), minhash.n_bands, -1)
        .all(axis=2)
        .any(axis=1)
        .mean()
        >= 0.975
    )


def test_prunes_dissimilar_pairs_and_keeps_borderline_pairs():
    assert len(MinHash().survivors(*make_signature_pairs(MinHash(), 45, 1_000))) == 0
    assert (
        len(MinHash().survivors(*make_signature_pairs(MinHash(), 75, 1_000))) == 1_000
    )


@pytest.mark.parametrize(
    "documents", [make_edge_case_documents(), []], ids=["odd", "empty"]
)
def test_edge_case_and_empty_corpora(spark, documents):
    assert_rows(
        near.find_near_duplicates(create_corpus_df(spark, documents)),
        compute_expected_rows(documents),
    )


def test_threshold_is_exact_and_clustering_is_transitive(spark):
    documents = [
        (100 - n, make_numbered_words(10 * n, 10 * n + 100)) for n in range(30)
    ]
    documents += [
        (200, make_numbered_words(0, 104, "a")),
        (201, make_numbered_words(0, 79, "a")),
    ]
    documents += [
        (300, make_numbered_words(0, 104, "b")),
        (301, make_numbered_words(0, 78, "b")),
    ]
    expected = list(compute_expected_rows(documents))
    assert {min_id for _, _, min_id, _ in expected} == {71, 200, 300, 301}
    assert_rows(near.find_near_duplicates(create_corpus_df(spark, documents)), expected)


@pytest.mark.parametrize("comparisons_per_member", [0, 10**9])
def test_hot_buckets_match_brute_force_for_any_pivot_budget(
    spark, tiny_tasks, monkeypatch, comparisons_per_member
):
    monkeypatch.setattr(near, "_COMPARISONS_PER_MEMBER", comparisons_per_member)
    original = generate_text(150, "original")
    passage = generate_text(90, "passage")
    texts = [apply_random_edits(original, 1 + n % 6, n) for n in range(90)] + [
        original
    ] * 30
    texts += [
        f"{passage} {generate_text(18 + n % 12, n % 50)} end{n}" for n in range(70)
    ]
    result_df = near.find_near_duplicates(
        create_corpus_df(spark, enumerate(texts)), block_size=16
    )
    assert_rows(result_df, compute_expected_rows(list(enumerate(texts))))


def test_nodes_colliding_in_multiple_bands_share_only_first_bucket(spark):
    minhash = MinHash()
    signatures = np.repeat([[0], [1], [2], [3]], minhash.n_hashes, axis=1).astype(
        MINHASH_DTYPE
    )
    signatures[1, 2 * minhash.band_size :] = 0
    signatures[2, 7 * minhash.band_size :] = 0
    rows = [(node, 1, signature.tobytes()) for node, signature in enumerate(signatures)]
    signatures_df = spark.createDataFrame(
        rows, "node long, weight int, signature binary"
    )
    members_df, _ = near._get_bucket_members(signatures_df, minhash)
    expected = [(2, 0, 2), (2, 1, 2), (7, 0, 3), (7, 1, 3), (7, 2, 3)]
    assert_rows(members_df.select("band", "node", "size"), expected)


def test_hot_bucket_of_long_texts_is_verified_in_size_bounded_tiles(spark, monkeypatch):
    tile_bytes, original_confirm = [], near._confirm

    def confirm_spy(candidates_df, minhash):
        tiles_df = candidates_df.groupBy(near._TILE_COLUMNS).agg(
            F.sum(F.length("text")).alias("n")
        )
        tile_bytes.extend(tile.n for tile in tiles_df.collect())
        return original_confirm(candidates_df, minhash)

    original = generate_text(1_000, "original")
    monkeypatch.setattr(near, "_confirm", confirm_spy)
    monkeypatch.setattr(near, "_BYTES_PER_PLACE", len(original) // 50)
    documents = [(n, apply_random_edits(original, 1 + n % 5, n)) for n in range(100)]
    assert_rows(
        near.find_near_duplicates(create_corpus_df(spark, documents)),
        compute_expected_rows(documents),
    )
    assert max(tile_bytes) < 25 * len(original.encode())


def test_join_texts_shuffles_text_once_when_keys_exceed_broadcast_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    documents = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, "c"),
        (None, None),
        (2, ""),
        (3, "unwanted"),
    ]
    keyed_df = add_row_key(
        session.createDataFrame(documents, "doc_id long, text string")
    )
    keys_and_count = stage_and_count(
        keyed_df.filter("text != 'unwanted'").select("row").distinct()
    )
    texts_df = join_texts(*keys_and_count, keyed_df).select(
        "row.doc_id", "text", "n_copies"
    )
    shuffle_schemas = [
        node.schema()
        for node in iter_plan_nodes(texts_df)
        if node.nodeName() == "Exchange"
    ]
    assert sum("string" in schema.catalogString() for schema in shuffle_schemas) == 1
    assert_rows(
        texts_df, [(1, "a", 2), (1, "b", 1), (None, "c", 1), (None, "", 1), (2, "", 1)]
    )


def test_singletons_are_shuffled_once_when_assigning_cluster_ids(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    documents = [(n, make_numbered_words(0, 9, n)) for n in range(10, 310)]
    documents += [
        (1, make_numbered_words(0, 99)),
        *[(2, make_numbered_words(0, 100))] * 2,
    ]
    documents += [
        (None, "a copy"),
        (3, "a copy"),
        (3, "another text"),
        (4, None),
        (5, ""),
    ]
    clusters_df = near.find_near_duplicates(create_corpus_df(session, documents))
    assert sum_shuffle_metric(clusters_df, "shuffleRecordsWritten") < 1.1 * len(
        documents
    )
    assert_rows(clusters_df, compute_expected_rows(documents))


def test_keeps_exactly_one_row_per_cluster(spark):
    documents = make_edge_case_documents()
    sort_keys = [(doc_id is None, doc_id) for doc_id, _ in documents]
    clusters = set(cluster_near_duplicates(documents))
    canonical_documents = [
        documents[min(cluster, key=sort_keys.__getitem__)] for cluster in clusters
    ]
    assert_rows(
        near.drop_near_duplicates(create_corpus_df(spark, documents)),
        add_extra_columns(canonical_documents),
    )


def test_sample_matches_brute_force(spark, sample_tables):
    documents = read_table_rows(sample_tables.folder, "documents", "doc_id", "text")
    assert_rows(
        near.near_duplicate_groups(spark, sample_tables.folder),
        compute_expected_rows(documents),
    )
