"""Test estimates, samples and models against their error tolerances."""

from __future__ import annotations

import json
import math
import random
from collections import Counter
from itertools import product
from types import SimpleNamespace

import pytest

from recordloom.plans import estimates, geography, linkage, matching, models, scans
from recordloom.sources.keyed import Scan, scan_records
from recordloom.sources.tables import read_table
from tests.brute_force import parties, providers
from tests.brute_force.documents import Document
from tests.brute_force.values import distinct, group_by, month, point, size
from tests.support import (
    assert_rows,
    utc_timestamp,
    xml_element,
    message,
    rows_of,
    read_text_output,
    write_tables,
)


def area_under_roc(scored: list[tuple[bool | None, float]]) -> float:
    positives, negatives = (
        [score for label, score in scored if label is target]
        for target in (True, False)
    )
    return sum((a > b) + (a == b) / 2 for a, b in product(positives, negatives)) / (
        len(positives) * len(negatives)
    )


def make_party_xml(first_name: str, last_name: str, birth_date: str, ssn: str) -> str:
    name_usage = xml_element("NameUsageValue", "Preferred")
    id_type = xml_element("IdentificationValue", "Social Security Number")
    name = xml_element(
        "TCRMPersonNameBObj", name_usage, GivenNameOne=first_name, LastName=last_name
    )
    identifier = xml_element(
        "TCRMPartyIdentificationBObj", id_type, IdentificationNumber=ssn
    )
    return xml_element("Party", name, identifier, BirthDate=birth_date)


def make_provider_xml(
    entity_id: str, first_name: str, last_name: str, birth_date: str, ssn: str
) -> str:
    name = xml_element("name", firstName=first_name, lastName=last_name)
    return message(
        entity_id, name, dateOfBirth=birth_date, hCPIDObj=xml_element("ssn", value=ssn)
    )


def test_approx_distinct_providers_within_tolerance_and_sketches_merge(
    spark, tables, tmp_path
):
    entities_by_group = {}
    for entity_id, history in tables.histories.items():
        for msg in history:
            states = distinct(role.state for role in msg.roles)
            for group in product(states, (month(msg.cell_ts), None)):
                entities_by_group.setdefault(group, set()).add(entity_id)

    result = estimates.approx_distinct_providers(spark, tables.folder, str(tmp_path))
    sketches_df = spark.read.parquet(str(tmp_path / "sketches"))
    for rows in map(
        rows_of, (result, estimates.estimate_providers(sketches_df.union(sketches_df)))
    ):
        assert Counter(row[:2] for row in rows) == Counter(entities_by_group.keys())
        assert all(
            row[2] == pytest.approx(len(entities_by_group[row[:2]]), rel=0.05, abs=2)
            for row in rows
        )


def test_size_quantiles_within_rank_error(spark, tables):
    documents = {
        "party_records": tables.all_parties,
        "provider_records": tables.all_messages,
    }
    sizes = {
        (table_name, month_start): sorted(size(document.markup) for document in group)
        for table_name, rows in documents.items()
        for month_start, group in group_by(
            (row for row in rows if row.markup is not None),
            lambda row: month(row.cell_ts),
        ).items()
    }
    rows = rows_of(estimates.approx_document_size_quantiles(spark, tables.folder))
    assert {row[:2] for row in rows} == set(sizes)
    for table_name, month_start, n, *quantiles, max_size in rows:
        sorted_sizes = sizes[table_name, month_start]
        assert (n, max_size) == (len(sorted_sizes), sorted_sizes[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = (
                rank
                for rank, doc_size in enumerate(sorted_sizes, 1)
                if doc_size == value
            )
            assert any(abs(rank - probability * n) <= 0.002 * n + 1 for rank in ranks)


def test_frequent_identifiers_are_all_found(spark, tables):
    fields = ("entity_id", "ssn", "npi_id"), ("organization_id", "tax_id")
    observed = providers.iter_field_values(tables, *fields)
    counts = Counter((field, value) for _, field, value in observed if value)
    totals = Counter(field for field, _ in counts.elements())
    rows = rows_of(estimates.approx_frequent_identifiers(spark, tables.folder))
    assert {key for key, n in counts.items() if 200 * n >= totals[key[0]]} <= {
        r[:2] for r in rows
    }
    for field, value, estimate, total in rows:
        assert total == totals[field]
        assert counts[field, value] >= 0.004 * total
        assert abs(estimate - counts[field, value]) <= 0.001 * total


def test_sample_contains_valid_rows_and_matches_text_output(spark, tables, tmp_path):
    def parse_nodes(markup: str) -> list[tuple]:
        return [
            (node.trail, node.text)
            for node in Document(markup, SimpleNamespace()).top.below
        ]

    sample = rows_of(
        estimates.provider_message_sample(spark, tables.folder, str(tmp_path))
    )
    valid_rows = sorted((m.rowkey, m.cell_ts, m.markup) for m in tables.messages)
    assert len(set(sample)) == len(sample) == min(100, len(valid_rows))
    for position, row in enumerate(sorted(sample)):
        assert (
            abs(position / len(sample) - valid_rows.index(row) / len(valid_rows)) < 0.24
        )
    lines = read_text_output(tmp_path / "records").replace("\r", "\n").split("\n")[:-1]
    assert sorted(map(parse_nodes, lines)) == sorted(
        parse_nodes(row[2]) for row in sample
    )


def test_sample_is_deterministic_per_seed_with_mostly_invalid_rows(spark, tmp_path):
    rows = [
        (str(n), message("P") if n % 20 == 0 else "", utc_timestamp("01-01"))
        for n in range(1000)
    ]

    def draw_sample(name: str, rows: list, seed: int) -> set:
        folder = write_tables(tmp_path / name, provider_records=rows)
        return set(
            rows_of(
                estimates.provider_message_sample(spark, folder, size=10, seed=seed)
            )
        )

    sample = draw_sample("a", rows, 1)
    assert len(sample) == 10
    assert sample == draw_sample("b", rows[::-1], 1) != draw_sample("c", rows, 2)


def test_similar_records_have_correct_scores_and_high_recall(spark, tables):
    expected = {
        (left, right): score
        for left, right, score in parties.party_similar_records(tables)
    }
    actual = rows_of(matching.party_similar_records(spark, tables.folder))
    max_missed = math.ceil(0.05 * len(expected))
    assert all(
        score == pytest.approx(expected.pop((left, right)))
        for left, right, score in actual
    )
    assert len(expected) <= max_missed
    assert 1 not in expected.values()


def test_service_areas_converge_and_saved_model_reproduces_assignments(
    spark, tables, tmp_path
):
    areas_df = geography.practice_service_areas(spark, tables.folder, str(tmp_path))
    weights = Counter(
        filter(None, (point(role) for m in tables.providers for role in m.roles))
    )
    points_df = areas_df.select("latitude", "longitude", "n_roles")
    assert_rows(points_df, [(*location, n) for location, n in weights.items()])

    rows = rows_of(areas_df)
    centroids = {row[3]: row[4:] for row in rows}
    assert set(centroids) <= set(range(12))
    for cluster_id, members in group_by(rows, lambda row: row[3]).items():
        total_weight = sum(row[2] for row in members)
        mean = [
            sum(row[axis] * row[2] for row in members) / total_weight for axis in (0, 1)
        ]
        assert math.dist(mean, centroids[cluster_id]) <= 0.05
    for row in rows:
        min_distance = min(
            math.dist(row[:2], centroid) for centroid in centroids.values()
        )
        assert math.dist(row[:2], row[4:]) == pytest.approx(min_distance, abs=1e-6)
    assert_rows(geography.assign_service_areas(points_df, str(tmp_path)), rows)

    locations = list(weights.elements())
    global_mean = [sum(axis) / len(locations) for axis in zip(*locations)]
    inertia = sum(row[2] * math.dist(row[:2], row[4:]) ** 2 for row in rows)
    assert inertia <= 0.15 * sum(
        math.dist(location, global_mean) ** 2 for location in locations
    )


def test_match_model_meets_min_auc_and_saved_model_is_symmetric(
    spark, sample_tables, tmp_path
):
    output = tmp_path / "model"
    scored_df = models.party_match_model(spark, sample_tables.folder, str(output))
    auc = area_under_roc([row[3:] for row in rows_of(scored_df)])
    assert auc >= 0.85
    reported_auc = json.loads((output / "report.json").read_text())["area_under_roc"]
    assert reported_auc == pytest.approx(auc, abs=0.01)

    swapped_df = scored_df.select("review_id", "right_rowkey", "left_rowkey").toDF(
        *scored_df.columns[:3]
    )
    records_df = read_table(spark, sample_tables.folder, "party_records")
    rescored_df = models.score_party_pairs(swapped_df, records_df, str(output))
    columns = ["review_id", "match_probability"]
    assert_rows(rescored_df.select(columns), rows_of(scored_df.select(columns)))


def test_match_model_scores_exactly_the_non_training_reviews(spark, tables):
    party_keys = {party.rowkey for party in tables.parties}
    expected = [
        (r.review_id, r.left_rowkey, r.right_rowkey, r.is_match)
        for r in tables.rows("match_reviews")
        if {r.left_rowkey, r.right_rowkey} <= party_keys
        and (
            r.is_match is None
            or r.reviewed_at is None
            or r.reviewed_at >= utc_timestamp("09-01")
        )
    ]
    scored_df = models.party_match_model(spark, tables.folder)
    in_range_df = scored_df.filter("match_probability BETWEEN 0 AND 1")
    assert_rows(in_range_df.drop("match_probability"), expected)


def test_win_model_meets_min_auc_and_saved_model_has_no_label_leakage(
    spark, sample_tables, tmp_path
):
    output = str(tmp_path / "model")
    rows = rows_of(models.opportunity_win_model(spark, sample_tables.folder, output))
    assert area_under_roc([row[1:] for row in rows]) >= 0.68

    input_columns = [
        "opportunity_id",
        "product_cd",
        "channel_cd",
        "est_members",
        "amount",
    ]
    features_df = read_table(spark, sample_tables.folder, "opportunities").select(
        input_columns
    )
    rescored_rows = rows_of(models.score_opportunities(features_df, output))
    assert {(row[0], row[-1]) for row in rows} <= {
        (row[0], row[-1]) for row in rescored_rows
    }


def test_win_model_scores_exactly_the_non_training_opportunities(spark, odd_tables):
    label_by_status = {"WON": True, "LOST": False}
    expected = [
        (row.opportunity_id, label_by_status.get(row.status_cd))
        for row in odd_tables.rows("opportunities")
        if row.status_cd not in label_by_status
        or row.created_at is None
        or row.created_at >= utc_timestamp("05-01")
    ]
    scored_df = models.opportunity_win_model(spark, odd_tables.folder)
    assert_rows(
        scored_df.filter("win_probability BETWEEN 0 AND 1").drop("win_probability"),
        expected,
    )


def test_model_trained_on_single_class_predicts_one_half(spark, tmp_path):
    rows = [
        (1, 1, "DENTAL", "BROKER", 5, None, "WON", None, utc_timestamp("01-01")),
        (2,),
    ]
    scored_df = models.opportunity_win_model(
        spark, write_tables(tmp_path, opportunities=rows)
    )
    assert_rows(scored_df, [(2, None, 0.5)])


def test_unsupervised_linkage_recovers_rule_based_matches(
    spark, sample_tables, tmp_path
):
    pairs_df = linkage.party_provider_linkage_model(
        spark, sample_tables.folder, str(tmp_path)
    )
    links = {row[:2] for row in rows_of(pairs_df.filter("is_link"))}
    rule_matches = {row[:2] for row in parties.party_provider_match(sample_tables)}
    assert len(links & rule_matches) >= 0.95 * len(rule_matches)
    assert len(links & rule_matches) >= 0.8 * len(links)
    u_probabilities = json.loads((tmp_path / "report.json").read_text())["u"]
    assert u_probabilities["ssn"] < u_probabilities["middle_initial"]


def test_linkage_finds_known_links_among_twins_and_typos(spark, tmp_path):
    # Synthetic people, generated as pairs of twin siblings who differ in first name and SSN.
    rng = random.Random(1)

    def make_noisy_person(person_id: int) -> list[str]:
        family_id = person_id // 2
        birth_date = f"{1940 + family_id % 50}-0{1 + family_id % 7}-15"
        values = (
            f"first{person_id % 61}",
            f"last{family_id % 83}",
            birth_date,
            str(900_000_000 + person_id),
        )
        return [rng.choice([value] * 18 + ["", value + "x"]) for value in values]

    party_ids = range(400)
    provider_ids = range(0, 600, 3)
    cell_ts = utc_timestamp("01-01")
    folder = write_tables(
        tmp_path,
        party_records=[
            (str(n), None, make_party_xml(*make_noisy_person(n)), cell_ts)
            for n in party_ids
        ],
        provider_records=[
            (str(n), make_provider_xml(str(n), *make_noisy_person(n)), cell_ts)
            for n in provider_ids
        ],
    )
    pairs_df = linkage.party_provider_linkage_model(spark, folder)
    links = {row[:2] for row in rows_of(pairs_df.filter("is_link"))}
    true_links = {(str(n), str(n)) for n in provider_ids if n in party_ids}
    assert len(links & true_links) >= 0.95 * len(true_links)
    assert len(links & true_links) >= 0.95 * len(links)


def test_linkage_gives_each_pair_one_probability(spark, tables):
    rows = rows_of(linkage.party_provider_linkage_model(spark, tables.folder))
    assert len({row[:2] for row in rows}) == len(rows)
    assert {row[:2] for row in parties.party_provider_match(tables)} <= {
        row[:2] for row in rows
    }
    assert all(0 <= row[3] <= 1 for row in rows)


def test_linkage_scores_every_provider_that_shares_a_name_or_an_ssn(spark, tmp_path):
    # All personal data is synthetic.
    persons = {"name": ("ana", "lee", "", ""), "ssn": ("", "", "", "900000001")}
    folder = write_tables(
        tmp_path,
        party_records=[
            (key, None, make_party_xml(*p), utc_timestamp("01-01"))
            for key, p in persons.items()
        ],
        provider_records=[
            (
                key + suffix,
                make_provider_xml(key + suffix, *persons[key]),
                utc_timestamp("01-01"),
            )
            for key, suffix in product(persons, "12")
        ],
    )
    pairs_df = linkage.party_provider_linkage_model(
        spark, folder, str(tmp_path / "out")
    )
    expected = [(key, key + suffix) for key, suffix in product(persons, "12")]
    assert_rows(pairs_df.select("rowkey", "provider_entity_id"), expected)
    assert json.loads((tmp_path / "out" / "report.json").read_text())["converged"]


@pytest.mark.parametrize("min_share", [0.00005, 0.000001])
def test_frequent_identifiers_are_all_found_with_small_min_share(
    spark, tmp_path, min_share
):
    records = [(str(n), message(str(n)), utc_timestamp("01-01")) for n in range(15_000)]
    folder = write_tables(tmp_path, provider_records=records)
    frequent_df = estimates.approx_frequent_identifiers(spark, folder, min_share)
    assert_rows(
        frequent_df, [("entity_id", key, 1, len(records)) for key, *_ in records]
    )


def test_key_ranges_are_balanced_and_cover_every_key_once(spark, tables):
    plan = sorted(rows_of(scans.key_range_plan(spark, tables.folder)))
    rows_by_table = {
        "party_records": tables.all_parties,
        "provider_records": tables.all_messages,
    }
    for table_name, rows in rows_by_table.items():
        row_bytes = {
            row.rowkey: len((row.rowkey + (row.markup or "")).encode()) for row in rows
        }
        ranges, total_bytes = [
            split[1:] for split in plan if split[0] == table_name
        ], sum(row_bytes.values())
        assert [split[0] for split in ranges] == list(range(1, min(16, len(rows)) + 1))
        assert [*(split[1] for split in ranges), None] == [
            None,
            *(split[2] for split in ranges),
        ]
        for _, start, stop, *stats in ranges:
            sizes = [
                row_bytes[k]
                for k in row_bytes
                if k >= (start or "") and (not stop or k < stop)
            ]
            assert sizes and stats == [len(sizes), sum(sizes), len(rows), total_bytes]
            assert sum(sizes) <= total_bytes / 16 + max(row_bytes.values())


@pytest.mark.parametrize("heavy", ["1", "5", "9"])
def test_skewed_row_sizes_produce_no_empty_key_range(spark, tmp_path, heavy):
    records = [(str(n), "x" * 9_999 * (str(n) == heavy)) for n in range(1, 12)]
    folder = write_tables(tmp_path, provider_records=records)
    plan = scans.key_range_plan(
        spark, folder, tables=["provider_records"], n_ranges=5
    ).collect()
    df = read_table(spark, folder, "provider_records")
    row_counts = [
        scan_records(df, Scan(split.start_key, split.stop_key)).count()
        for split in plan
    ]
    assert row_counts == [split.n_rows for split in plan]
    assert len(plan) == 5 and min(row_counts) > 0 and sum(row_counts) == len(records)
