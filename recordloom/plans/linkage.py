"""Unsupervised probabilistic record linkage between parties and providers.

Uses the Fellegi-Sunter model ("A theory for record linkage", 1969). For each field, *m* is the
probability that two records of the same person agree and *u* the probability that unrelated
records agree. Agreement weights are frequency-adjusted, so a common name or date provides little
evidence. Relatives form a third match class (Winkler, "Comparative analysis of record linkage
decision rules", 1992); otherwise twins would be linked as one person. *m* and the class priors are
fitted by expectation-maximization on the counts of agreement patterns, whose number does not grow
with the data.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.functions.text import comparable
from recordloom.operators.skew import balanced_join, salted_join
from recordloom.plans.matching import build_match_keys, standardize_persons
from recordloom.records import party, provider
from recordloom.sinks.ledger import write_report
from recordloom.sources.tables import read_table
from recordloom.workspace import (
    checkpoint,
    checkpoint_counted,
    checkpoint_concurrently,
    new_scratch_path,
)

FIELDS = ("first_name", "middle_initial", "last_name", "birth_date", "ssn")

# For each match class, the fields that agree more often than by chance.
FIELDS_BY_MATCH_CLASS = {"same": FIELDS, "relatives": ("last_name", "birth_date")}

# A pair is a candidate if it agrees on all fields of any blocking key. Block size is not capped.
BLOCKING_KEYS = (
    ("ssn",),
    ("first_name", "last_name"),
    ("birth_date", "last_name"),
    ("birth_date", "first_name"),
)

_PAIR_COLUMNS = ("party", "provider", "n_pairs")
_CONVERGENCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LinkageModel:
    """Fitted parameters: a prior per match class, *m* per class and field, and *u* per field."""

    prior: dict[str, float]
    m: dict[str, dict[str, float]]
    u: dict[str, float]
    n_iterations: int
    converged: bool

    def weight(self, match_class: str) -> Column:
        """Return the match weight: the log2 likelihood ratio of this class versus unrelated."""
        return F.col("rarity")[match_class] + sum(
            F.when(F.col(name), math.log2(m))
            .when(~F.col(name), math.log2((1 - m) / (1 - self.u[name])))
            .otherwise(0.0)
            for name, m in self.m[match_class].items()
        )

    def probability(self, match_class: str) -> Column:
        """Return the posterior probability that a pair belongs to this match class."""
        odds = {
            name: prior * F.pow(2.0, self.weight(name))
            for name, prior in self.prior.items()
        }
        return odds[match_class] / sum(odds.values(), 1 - sum(self.prior.values()))


def fit_linkage_model(
    pairs: DataFrame,
    u: dict[str, float],
    n_possible_pairs: int,
    max_iterations: int = 20_000,
) -> LinkageModel:
    """Fit *m* and the priors to the candidate pairs, out of ``n_possible_pairs`` total pairs."""
    rounded_rarities = (
        F.rint(F.col("rarity")[match_class]) for match_class in FIELDS_BY_MATCH_CLASS
    )
    patterns = pairs.groupBy(*FIELDS, *rounded_rarities).sum("n_pairs").collect()
    pattern_matrix = np.array(patterns, dtype=float).reshape(
        -1, len(FIELDS) + len(FIELDS_BY_MATCH_CLASS) + 1
    )
    flags, rarity, counts = np.hsplit(pattern_matrix, [len(FIELDS), -1])
    agrees, disagrees = flags == 1, flags == 0
    # The arrays below have, or broadcast to, one column per match class.
    u_probs = np.array([[u[name]] for name in FIELDS])
    field_mask = np.array(
        [
            [name in fields for fields in FIELDS_BY_MATCH_CLASS.values()]
            for name in FIELDS
        ]
    )

    m, expected_counts = np.full(field_mask.shape, 0.9), np.tile(
        counts / (len(FIELDS_BY_MATCH_CLASS) + 1), len(FIELDS_BY_MATCH_CLASS)
    )
    n_iterations, converged = 0, False
    while not converged and n_iterations < max_iterations:
        prior = (expected_counts.sum(axis=0) + 1) / (
            n_possible_pairs + len(FIELDS_BY_MATCH_CLASS) + 1
        )
        agree_weights = field_mask * np.log2(m)
        disagree_weights = field_mask * np.log2((1 - m) / (1 - u_probs))
        odds = prior * np.exp2(
            rarity + agrees @ agree_weights + disagrees @ disagree_weights
        )
        expected_counts = (
            counts * odds / (odds.sum(axis=1, keepdims=True) + 1 - prior.sum())
        )
        previous_m, m = m, _smoothed_probability(
            agrees.T @ expected_counts, (agrees | disagrees).T @ expected_counts
        )
        n_iterations = n_iterations + 1
        converged = bool(np.abs(m - previous_m).max() < _CONVERGENCE_TOLERANCE)
    fitted_m = {
        match_class: {
            name: m[FIELDS.index(name), class_index].item() for name in fields
        }
        for class_index, (match_class, fields) in enumerate(
            FIELDS_BY_MATCH_CLASS.items()
        )
    }
    return LinkageModel(
        dict(zip(FIELDS_BY_MATCH_CLASS, prior.tolist())),
        fitted_m,
        u,
        n_iterations,
        converged,
    )


def party_provider_linkage_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit match weights for the identity fields and score party-provider pairs.

    Returns every candidate pair with its weight in bits and its probability; ``is_link`` marks
    probabilities above 0.5. Identities are deduplicated before comparison. The fitted parameters
    and convergence status are written to ``<output>/report.json``.
    """
    input_fields = (*party.NAME_FIELDS, "birth_date", "ssn")
    live_parties = party.live_parties(
        read_table(spark, data_dir, "party_records"), *input_fields
    )
    current_providers = provider.current_messages(
        read_table(spark, data_dir, "provider_records"), *input_fields
    )
    (parties, n_parties), (providers, n_providers) = checkpoint_concurrently(
        _select_identity_fields(live_parties, "rowkey"),
        _select_identity_fields(current_providers, "entity_id"),
    )

    rarities, u = _value_statistics(parties, providers)
    pairs = checkpoint(_with_rarity(_candidate_pairs(parties, providers), rarities))
    model = fit_linkage_model(pairs, u, n_parties * n_providers)
    write_report(spark, output or new_scratch_path(spark, "linkage"), asdict(model))

    scores = {
        "match_weight": model.weight("same"),
        "match_probability": model.probability("same"),
    }
    scored = pairs.withColumns(scores).select("party", "provider", *scores)
    for side, persons, n_rows in (
        ("party", parties, n_parties),
        ("provider", providers, n_providers),
    ):
        record_identities = persons.select(
            persons.columns[0], F.array(*FIELDS).alias(side)
        )
        scored = salted_join(
            record_identities, scored, [side], n_rows, many_to_many=True
        )
    return scored.selectExpr(
        "rowkey",
        "entity_id AS provider_entity_id",
        *scores,
        "match_probability > 0.5 AS is_link",
    )


def _smoothed_probability(successes, trials):
    """Apply Laplace smoothing to avoid probabilities of 0 or 1, so no field is ever conclusive."""
    return (successes + 1) / (trials + 2.0)


def _select_identity_fields(persons: DataFrame, key: str) -> DataFrame:
    initial = F.substring(comparable("middle_name"), 1, 1)
    standardized = standardize_persons(persons).withColumn("middle_initial", initial)
    return standardized.select(key, *(F.col(name).cast("string") for name in FIELDS))


def _value_statistics(
    parties: DataFrame, providers: DataFrame
) -> tuple[DataFrame, dict]:
    """Return the ``rarity`` in bits of each value present on both sides, and each field's *u*."""
    counts = checkpoint(
        parties.unionByName(providers, allowMissingColumns=True)
        .select(
            "rowkey",
            "entity_id",
            F.posexplode(F.array(*FIELDS)).alias("field_no", "value"),
        )
        .filter("value IS NOT NULL")
        .groupBy("field_no", "value")
        .agg(
            F.count("rowkey").alias("n_parties"),
            F.count("entity_id").alias("n_providers"),
        )
    )
    n_parties = F.col("n_parties").cast("double")
    n_providers = F.col("n_providers").cast("double")
    u_estimate = _smoothed_probability(
        F.sum(n_parties * n_providers), F.sum(n_parties) * F.sum(n_providers)
    )
    field_stats = (
        counts.groupBy("field_no")
        .agg(F.sum(n_parties + n_providers), u_estimate)
        .collect()
    )

    n_non_null = [0.0] * len(FIELDS)
    u = dict.fromkeys(FIELDS, _smoothed_probability(0, 0))
    for field_no, total, probability in field_stats:
        n_non_null[field_no], u[FIELDS[field_no]] = total, probability
    rarity = F.log2(
        F.lit(n_non_null)[F.col("field_no")] / (n_parties + n_providers)
    ).alias("rarity")
    return (
        counts.filter(n_parties * n_providers > 0).select("field_no", "value", rarity),
        u,
    )


def _candidate_pairs(parties: DataFrame, providers: DataFrame) -> DataFrame:
    """Return distinct candidate identity pairs with an agreement flag per field.

    ``n_pairs`` counts the record pairs each row represents. A flag is null if either value is null.
    """

    def build_blocking_keys(persons: DataFrame, side: str) -> DataFrame:
        identities = persons.groupBy(*FIELDS).count()
        identity_with_count = F.struct(F.array(*FIELDS).alias("identity"), "count")
        return build_match_keys(
            identities.withColumn(side, identity_with_count), BLOCKING_KEYS, side
        )

    candidates = balanced_join(
        build_blocking_keys(parties, "party"),
        build_blocking_keys(providers, "provider"),
        ["set_no", "values"],
    )
    return candidates.selectExpr(
        "party.identity AS party",
        "provider.identity AS provider",
        "party.count * provider.count AS n_pairs",
        *(
            f"party.identity[{i}] = provider.identity[{i}] AS {name}"
            for i, name in enumerate(FIELDS)
        ),
    ).distinct()


def _with_rarity(pairs: DataFrame, rarities: DataFrame) -> DataFrame:
    """Add the rarity of each pair's agreeing values, summed over the fields of each match class."""
    pairs, n_pairs = checkpoint_counted(pairs)
    values = pairs.select(
        *_PAIR_COLUMNS, *FIELDS, F.posexplode("party").alias("field_no", "value")
    )
    agreeing_values = values.filter(F.array(*FIELDS)[F.col("field_no")])
    weighted_values = salted_join(
        agreeing_values, rarities, ["field_no", "value"], n_pairs
    )

    def sum_rarity(match_class: str) -> Column:
        is_class_field = F.col("field_no").isin(
            *map(FIELDS.index, FIELDS_BY_MATCH_CLASS[match_class])
        )
        return F.sum(F.when(is_class_field, F.col("rarity")).otherwise(0.0)).alias(
            match_class
        )

    return weighted_values.groupBy(*_PAIR_COLUMNS, *FIELDS).agg(
        F.struct(*map(sum_rarity, FIELDS_BY_MATCH_CLASS)).alias("rarity")
    )
