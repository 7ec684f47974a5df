"""Rule-based record matching and entity resolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.functions.identity import usable_birth_date, normalize_ssn
from recordloom.functions.text import comparable, null_if_empty
from recordloom.operators.documents import parse_readable_documents
from recordloom.operators.graph import connected_components, resolve_pointer_chains
from recordloom.operators.latest import get_latest_records
from recordloom.operators.similarity import find_edit_distance_pairs, find_trigram_pairs
from recordloom.operators.skew import balanced_join, salted_join
from recordloom.records import party, provider
from recordloom.sources.tables import read_table
from recordloom.workspace import checkpoint_counted, checkpoint_measured

# (rule name, fields that must all match); earlier rules take precedence.
MATCH_RULES = (
    ("ssn", ("ssn", "birth_date")),
    ("ssn", ("ssn", "last_name")),
    ("name_birth", ("first_name", "last_name", "birth_date")),
)

_PERSON_FIELDS = ("first_name", "last_name", "birth_date", "ssn")


def standardize_persons(persons: DataFrame) -> DataFrame:
    """Normalize names, birth date and SSN for matching, replacing unusable values with null."""
    return persons.withColumns(
        {
            "first_name": comparable("first_name"),
            "last_name": comparable("last_name"),
            "birth_date": usable_birth_date("birth_date"),
            "ssn": normalize_ssn("ssn"),
        }
    )


def build_match_keys(
    persons: DataFrame, field_sets: Sequence[Sequence[str]], passthrough_column: str
) -> DataFrame:
    """Build a join key (``set_no``, ``values``) per person and field set, skipping any with nulls."""
    key_arrays = F.array(
        *(F.array(*(F.col(f).cast("string") for f in fields)) for fields in field_sets)
    )
    keys = persons.select(
        passthrough_column, F.posexplode(key_arrays).alias("set_no", "values")
    )
    return keys.filter(F.forall("values", lambda value: value.isNotNull()))


def party_provider_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match providers to parties and return the highest-priority matching rule for each pair."""
    parties = party.live_parties(
        read_table(spark, data_dir, "party_records"), *_PERSON_FIELDS
    )
    messages = read_table(spark, data_dir, "provider_records")
    providers = provider.current_messages(messages, *_PERSON_FIELDS)
    rule_names, field_sets = zip(*MATCH_RULES)
    matches = balanced_join(
        build_match_keys(standardize_persons(parties), field_sets, "rowkey"),
        build_match_keys(standardize_persons(providers), field_sets, "entity_id"),
        ["set_no", "values"],
    )
    return matches.groupBy(
        "rowkey", F.col("entity_id").alias("provider_entity_id")
    ).agg(F.lit(list(rule_names))[F.min("set_no")].alias("match_rule"))


def party_duplicate_candidates(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Find party pairs with the same birth date and similar names for data steward review."""
    parties = party.live_parties(
        read_table(spark, data_dir, "party_records"), *_PERSON_FIELDS
    )
    names = standardize_persons(parties).selectExpr(
        "struct(rowkey, ssn) AS item",
        "birth_date AS block",
        "concat(first_name, ' ', last_name) AS text",
    )
    return find_edit_distance_pairs(names.dropna(), max_edits).selectExpr(
        "left.rowkey AS left_rowkey",
        "right.rowkey AS right_rowkey",
        "block AS birth_date",
        "distance",
        "left.ssn = right.ssn AS same_ssn",
    )


def party_similar_records(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Fuzzy-match parties on name and street, even if they share no birth date, SSN or key."""
    fields = ("first_name", "last_name", "address_line_1")
    parties = party.live_parties(read_table(spark, data_dir, "party_records"), *fields)
    complete_parties = parties.withColumns(
        {name: comparable(name) for name in fields}
    ).dropna()
    texts = complete_parties.select(
        F.col("rowkey").alias("item"), F.concat_ws(" ", *fields).alias("text")
    )
    return find_trigram_pairs(texts, threshold).toDF(
        "left_rowkey", "right_rowkey", "similarity"
    )


def party_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster parties that are transitively linked by shared SSNs, entity ids or source keys.

    The cluster id is its smallest row key; an unlinked party forms a singleton cluster.
    """
    records = read_table(spark, data_dir, "party_records")
    parties = party.live_parties(records, "entity_id", "ssn", "source_keys")
    party_ids = F.array(
        F.array(F.lit("ssn"), normalize_ssn("ssn")),
        F.array(F.lit("entity"), null_if_empty("entity_id")),
    )
    source_ids = F.transform(
        party.complete_keys("source_keys"),
        lambda key: F.array(F.lit("source"), key["source_id"], key["source_system"]),
    )
    links = F.concat(F.filter(party_ids, lambda link: link[1].isNotNull()), source_ids)
    parties, n_parties = checkpoint_counted(
        parties.select("rowkey", links.alias("links"))
    )

    # Connect nodes sharing an identifier to the smallest such node to avoid all-pairs edges.
    node_links = parties.selectExpr("rowkey AS node", "explode(links) AS link")
    n_nodes = F.count("*").alias("n_nodes")
    min_nodes = node_links.groupBy("link").agg(F.min("node").alias("other"), n_nodes)
    edges = salted_join(
        node_links, min_nodes.filter("n_nodes > 1"), ["link"], n_parties
    )
    members, n_members = checkpoint_counted(connected_components(edges))

    clusters = members.groupBy("component").agg(F.min("node").alias("name"), n_nodes)
    cluster_assignments = salted_join(members, clusters, ["component"], n_members)
    return parties.join(
        cluster_assignments, F.col("rowkey") == F.col("node"), "left"
    ).selectExpr(
        "rowkey",
        "coalesce(name, rowkey) AS cluster_id",
        "coalesce(n_nodes, 1) AS cluster_size",
    )


def party_merge_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each entity id to its surviving id by following the merge chain.

    The outcome is ``kept``, ``merged``, ``dangling`` (the chain ends at an unknown id) or ``loop``.
    """
    records = read_table(spark, data_dir, "party_records").drop("status")
    parsed = parse_readable_documents(
        records, party.DOCUMENT, party.layout("entity_id", "merge_target")
    )
    latest_records = get_latest_records(
        parsed.filter("entity_id != ''"), ["entity_id"], party.RECORD_ORDER
    )
    target = F.nullif(null_if_empty("merge_target"), F.col("entity_id"))
    entities, metrics = checkpoint_measured(
        latest_records.select(F.col("entity_id").alias("node"), target.alias("target")),
        n_merged=F.count("target"),
    )
    chain_ends = resolve_pointer_chains(entities.filter("target IS NOT NULL"))
    unmerged = entities.filter("target IS NULL").selectExpr(
        "node", "node AS end", "0L AS hops"
    )
    survivors = unmerged.selectExpr("end", "true AS is_entity")
    resolved_merges = salted_join(
        chain_ends, survivors, ["end"], metrics["n_merged"], "left"
    )
    outcome = (
        F.when(F.col("hops") == 0, "kept")
        .when(F.isnull("end"), "loop")
        .when(F.col("is_entity"), "merged")
        .otherwise("dangling")
    )
    return resolved_merges.unionByName(unmerged, allowMissingColumns=True).select(
        F.col("node").alias("entity_id"),
        outcome.alias("outcome"),
        F.col("end").alias("survivor_id"),
        F.col("hops").cast("int"),
    )
