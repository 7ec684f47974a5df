"""Supervised models trained on data stewards' party match reviews and on sales outcomes."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.functions.identity import zip5
from recordloom.functions.text import comparable
from recordloom.operators.bloom import BloomFilter
from recordloom.operators.classifier import score_with_saved_model, train_and_score
from recordloom.operators.documents import parse_readable_documents
from recordloom.operators.skew import HotKeys
from recordloom.plans.matching import standardize_persons
from recordloom.records import party
from recordloom.sources.tables import read_table
from recordloom.workspace import checkpoint, new_scratch_path

_COMPARISON_FIELDS = (*party.NAME_FIELDS, "birth_date", "ssn", "address_line_1", "zip")
_MAX_EDIT_DISTANCE = 2


def party_match_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: datetime = datetime(2024, 9, 1, tzinfo=UTC),
) -> DataFrame:
    """Train a party match classifier on reviews before the cutoff and score the remaining pairs."""
    reviews = read_table(spark, data_dir, "match_reviews")
    pairs = _join_party_attributes(
        reviews, read_table(spark, data_dir, "party_records")
    )
    features = _pair_features()
    keys = ("review_id", "left_rowkey", "right_rowkey")
    examples = pairs.withColumns(features).select(
        *keys,
        F.col("is_match").alias("label"),
        (F.col("reviewed_at") < train_before).alias("for_training"),
        *features,
    )
    scored = train_and_score(
        examples, list(features), output or new_scratch_path(spark, "match-model")
    )
    return scored.selectExpr(*keys, "label AS is_match", "score AS match_probability")


def score_party_pairs(
    pairs: DataFrame, party_records: DataFrame, folder: str
) -> DataFrame:
    """Add a saved model's ``match_probability`` to (``left_rowkey``, ``right_rowkey``) pairs."""
    with_features = _join_party_attributes(pairs, party_records).withColumns(
        _pair_features()
    )
    scored = score_with_saved_model(with_features, folder)
    return scored.select(*pairs.columns, F.col("score").alias("match_probability"))


def opportunity_win_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: datetime = datetime(2024, 5, 1, tzinfo=UTC),
) -> DataFrame:
    """Train a win classifier on earlier closed opportunities and score the newer and open ones."""
    features = _opportunity_features()
    status = F.col("status_cd")
    with_features = read_table(spark, data_dir, "opportunities").withColumns(features)
    examples = with_features.select(
        "opportunity_id",
        F.when(status.isin("WON", "LOST"), status == "WON").alias("label"),
        (F.col("created_at") < train_before).alias("for_training"),
        *features,
    )
    scored = train_and_score(
        examples, list(features), output or new_scratch_path(spark, "win-model")
    )
    return scored.selectExpr(
        "opportunity_id", "label AS won", "score AS win_probability"
    )


def score_opportunities(opportunities: DataFrame, folder: str) -> DataFrame:
    """Add a saved model's ``win_probability`` to opportunities."""
    scored = score_with_saved_model(
        opportunities.withColumns(_opportunity_features()), folder
    )
    return scored.select(
        *opportunities.columns, F.col("score").alias("win_probability")
    )


def _join_party_attributes(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``left`` and ``right`` attribute structs, keeping pairs where both parties parse."""
    pair_keys = pairs.select(
        F.explode(F.array("left_rowkey", "right_rowkey")).alias("rowkey")
    )
    n_keys = 2 * pairs.count()
    # Most parties are in no pair, so prefilter to avoid parsing them. Parse the rest before joining.
    candidate_records = BloomFilter(pair_keys, ["rowkey"], n_keys).passing(
        records.select("rowkey", party.DOCUMENT)
    )
    parsed = parse_readable_documents(
        candidate_records,
        party.DOCUMENT,
        party.layout(*_COMPARISON_FIELDS, "source_keys"),
    )
    attributes = F.struct(
        "first_name",
        "last_name",
        "ssn",
        F.col("birth_date").cast("string").alias("birth_date"),
        comparable("middle_name").alias("middle_name"),
        comparable("address_line_1").alias("address_line_1"),
        zip5("zip").alias("zip"),
        party.complete_keys("source_keys").alias("source_keys"),
    )
    parties = checkpoint(
        standardize_persons(parsed).select("rowkey", attributes.alias("evidence"))
    )
    hot_keys = HotKeys(pair_keys, ["rowkey"], n_keys)
    for side in ("left", "right"):
        pairs = hot_keys.join(
            pairs, parties.toDF(f"{side}_rowkey", side), [f"{side}_rowkey"]
        )
    return pairs


def _pair_features() -> dict[str, Column]:
    """Build similarity features for a party pair. All are symmetric in ``left`` and ``right``."""
    left, right = F.col("left"), F.col("right")

    def compare_field(name: str) -> Column:
        distance = F.levenshtein(left[name], right[name], _MAX_EDIT_DISTANCE)
        return (
            F.when(distance == 0, "equal")
            .when(distance > 0, "close")
            .when(distance < 0, "different")
        )

    swapped_matches = (
        left["first_name"] == right["last_name"],
        left["last_name"] == right["first_name"],
    )
    return {
        **{f"{name}_agreement": compare_field(name) for name in _COMPARISON_FIELDS},
        "names_swapped": swapped_matches[0] & swapped_matches[1],
        "shared_source_key": F.arrays_overlap(
            left["source_keys"], right["source_keys"]
        ),
    }


def _opportunity_features() -> dict[str, Column]:
    """Build features known at creation time, excluding status reason to avoid target leakage."""
    log_members = F.ln("est_members")
    log_amount = F.ln(F.col("amount").cast("double"))
    numeric_features = {
        "log_members": log_members,
        "log_amount": log_amount,
        "log_price": log_amount - log_members,
    }
    return {
        "product": F.col("product_cd"),
        "channel": F.col("channel_cd"),
        **numeric_features,
        **{
            f"{name}_unknown": feature.isNull()
            for name, feature in numeric_features.items()
        },
    }
