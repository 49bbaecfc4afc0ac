"""Tests for text similarity and entity resolution. Names, addresses and numbers are synthetic."""

import random
import string
from collections import defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from careroll.functions.signatures import trigram_similarity
from careroll.operators import similarity
from careroll.operators.similarity import find_similar_texts
from careroll.operators.skew import DEFAULT_ROWS_PER_PARTITION, ROWS_PER_PARTITION_KEY
from careroll.plans.linkage import duplicates
from careroll.plans.linkage.records import deduplicate_records, score_candidates
from careroll.plans.linkage.sites import facility_entity_resolution, resolve_sites
from careroll.settings import CROSSWALK
from careroll.sources.scratch import materialize
from careroll.sources.tables import create_local_dataframe
from tests.support import (
    FEB,
    JAN,
    assert_rows,
    facilities,
    registry,
    fetch_sql_rows,
    table,
    collect_tuples,
)


def jaccard_similarity(*texts):
    left, right = (
        {*zip(text, text[1:], text[2:])} for text in (value or "" for value in texts)
    )
    return len(left & right) / len(left | right) if left and right else None


def word(rng, length=8):
    return "".join(rng.choices(string.ascii_uppercase, k=length))


def test_trigram_similarity_is_exact_for_unicode_text(spark):
    rng = random.Random(0)
    texts = [None, "", "ab", "a" * 9, "abc" * 20_000]
    texts += [
        "".join(rng.choices("ab é\n\U0001f3e5", k=rng.randrange(60))) for _ in range(40)
    ]
    pairs = list(combinations(texts, 2))
    pairs_df = create_local_dataframe(spark, pairs, "a string, b string")
    scores_df = pairs_df.select(trigram_similarity(F.col("a"), F.col("b")))
    assert collect_tuples(scores_df) == [(jaccard_similarity(*pair),) for pair in pairs]


def collect_similar_pairs(spark, texts, threshold):
    texts_df = create_local_dataframe(
        spark, texts, "block string, text string"
    ).withColumn("label", F.lit(0))
    pairs = find_similar_texts(texts_df, threshold).collect()
    scores_by_pair = {
        frozenset((pair.text_a, pair.text_b)): pair.similarity for pair in pairs
    }
    assert len(scores_by_pair) == len(pairs)
    return scores_by_pair


@pytest.mark.parametrize(
    ("threshold", "padding"), [(0.7, 0), (0.7, 25_000), (0.3, 0), (1, 0)]
)
def test_similarity_join_matches_brute_force_at_any_block_size(
    spark, threshold, padding
):
    rng = random.Random(0)
    texts = {
        ("tiny", "".join(rng.choices("xy", k=rng.randint(3, 9)))) for _ in range(300)
    }
    for _ in range(150):
        block, base = (
            rng.choice("aaab"),
            f"{word(rng)} CARE {word(rng, rng.randint(1, 60))}",
        )
        for _ in range(4):
            suffix = base[rng.randrange(len(base) // 4) :]
            texts.add(
                (block, "".join(c if rng.random() > 0.02 else "É" for c in suffix))
            )
    expected = {
        frozenset((a, b)): jaccard_similarity(a, b)
        for (block, a), (other_block, b) in combinations(texts, 2)
        if block == other_block and jaccard_similarity(a, b) >= threshold
    }
    invalid = [
        (None, "NO BLOCK"),
        (None, "NO BLOCK"),
        ("a", "AB"),
        ("a", "AB"),
        ("a", None),
    ]
    unrelated = [("a", word(rng, 20).lower()) for _ in range(padding)]
    assert (
        collect_similar_pairs(spark, [*texts, *invalid, *unrelated], threshold)
        == expected
    )
    assert len(expected) > 100


@pytest.mark.parametrize("few_seekers", [1, 20, 1000])
def test_probe_rows_find_all_matches_with_or_without_signatures(
    spark, monkeypatch, few_seekers
):
    monkeypatch.setattr(similarity, "FEW_SEEKERS", few_seekers)
    rng, texts = random.Random(0), []
    for _ in range(60):
        block, base = (
            rng.choice("aaaaab"),
            f"{word(rng)} CARE {word(rng, rng.randint(1, 40))}",
        )
        texts += [
            (block, base[offset:], 0, rng.random() < 0.3) for offset in range(0, 12, 3)
        ]
    expected = [
        (min(a, b), max(a, b), jaccard_similarity(a, b))
        for (block, a, _, is_probe), (
            other_block,
            b,
            _,
            other_is_probe,
        ) in combinations(texts, 2)
        if block == other_block
        and (is_probe or other_is_probe)
        and jaccard_similarity(a, b) >= 0.55
    ]
    texts_df = create_local_dataframe(
        spark, texts, "block string, text string, label int, is_new boolean"
    )
    pairs_df = find_similar_texts(texts_df, 0.55, seeks=F.col("is_new"))
    ordered_pair = F.least("text_a", "text_b"), F.greatest("text_a", "text_b")
    assert_rows(pairs_df.select(*ordered_pair, "similarity"), expected)
    assert len(expected) > 100


def test_missing_address_adds_at_most_one_key_per_text_in_block(spark, monkeypatch):
    rng, materialized_dfs = random.Random(0), []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(similarity, "materialize", spy_materialize)
    rows = [
        {
            "facid": f"B{n}",
            "facname": word(rng, 20),
            "zip": "01001",
            "address": f"{n} MAIN ST",
        }
        for n in range(1, 501)
    ]
    registry_df = registry(spark, *rows, {**rows[0], "facid": "X", "address": None})
    candidates_df, _ = score_candidates(deduplicate_records(registry_df), len(rows) + 1)
    assert_rows(candidates_df.select("a", "b"), [("B1", "X")])
    assert materialized_dfs[0].select(F.explode("keys")).count() <= 2 * (len(rows) + 1)


def test_duplicate_texts_are_fully_paired_when_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "PAIRING_LANE_ROWS", 5)
    names = {
        f"{n:02d}": "OAK CARE HOME" if n < 30 else "OAK CARE HOMES" for n in range(32)
    }
    rows = [
        {"facid": k, "facname": v, "address": "", "zip": "1"} for k, v in names.items()
    ]
    expected = [
        (a, b, jaccard_similarity(names[a], names[b]))
        for a, b in combinations(names, 2)
    ]
    assert_rows(duplicates.find_near_duplicates(facilities(spark, *rows)), expected)


@pytest.mark.parametrize("lane_rows", [DEFAULT_ROWS_PER_PARTITION, 1])
def test_resolve_sites_merges_duplicates_but_not_neighbours(spark, set_conf, lane_rows):
    set_conf(ROWS_PER_PARTITION_KEY, lane_rows)
    rng = random.Random(0)

    def make_site(index):
        return {
            "facid": f"{index:09d}",
            "facname": f"{word(rng)} {word(rng)} CARE",
            "fac_type_code": rng.choice("ABCD"),
            "address": f"{1000 + index % 500} {word(rng)} ST",
            "zip": f"0100{index % 5}",
            "contact_phone_number": (
                "5550100000" if index % 3 == 0 else f"555020{index:04d}"
            ),
        }

    base_rows = [make_site(index) for index in range(1, 301)]
    near_duplicates = [
        {
            **row,
            "facid": f"T{row['facid']}",
            "facname": f"{row['facname'].title()}, Inc.",
        }
        for row in base_rows[:30]
    ]
    # These share only the postal code, house number and type with another site.
    neighbours = [
        {**make_site(501 + n), "fac_type_code": base_rows[n]["fac_type_code"]}
        for n in range(3)
    ]
    relisted = {
        **base_rows[40],
        "facid": " 41",
        "snapshot_date": FEB,
        "facname": "RENAMED",
    }
    without_id = [{**make_site(400 + n), "facid": "000000000"} for n in range(2)]
    links = [("OLDEST", "OLD"), ("OLD", "41")]
    crosswalk_df = table(
        spark, CROSSWALK, [{"facid": a, "successor_facid": b} for a, b in links]
    )

    registry_df = registry(
        spark, *base_rows, *near_duplicates, *neighbours, relisted, *without_id
    )
    resolution = resolve_sites(registry_df, crosswalk_df)
    members = defaultdict(set)
    for record_key, site_id in resolution.members().collect():
        members[site_id].add(record_key)
    expected = {
        row["facid"]: {row["facid"], f"T{row['facid']}"} for row in base_rows[:30]
    }
    expected["000000041"] = {"000000041", "OLD", "OLDEST"}
    assert {site: keys for site, keys in members.items() if len(keys) > 1} == expected
    assert len(members) == len(base_rows) + len(neighbours) + len(without_id)
    columns = (
        "facility_name",
        "first_seen",
        "last_seen",
        "crosswalk_ids",
        "registry_rows",
    )
    listed_df = resolution.sites.filter("is_listed").select(*columns)
    assert collect_tuples(listed_df) == [("RENAMED", JAN, FEB, 2, 2)]


def test_every_registry_row_belongs_to_one_site(spark, data_dir):
    sites = facility_entity_resolution(spark, data_dir).collect()
    [(row_count,)] = fetch_sql_rows(data_dir, "SELECT count(*) FROM facility_locations")
    assert len({site.site_id for site in sites}) == len(sites)
    assert sum(site.registry_rows for site in sites) == row_count


def test_unrelated_record_does_not_split_site_regardless_of_id_order(spark):
    rng, rows, expected = random.Random(0), [], []

    def make_record(facid, name, address, phone):
        contact = {
            "address": address,
            "zip": "01001",
            "contact_phone_number": f"55502{phone:05d}",
        }
        return {"facid": facid, "facname": name, **contact}

    for index, (original, duplicate, unrelated) in enumerate(permutations("ABC")):
        name, street = f"{word(rng)} VALLEY CARE", f"{12 + index} {word(rng, 7)} ST"
        addresses = {
            original: street,
            duplicate: f"SUITE 4, {street}",
            unrelated: f"90{index} PINE RD",
        }
        rows += [
            make_record(f"{prefix}{index}", name, address, index)
            for prefix, address in addresses.items()
        ]
        expected.append(
            (f"{min(original, duplicate)}{index}", f"{max(original, duplicate)}{index}")
        )
    rows += [
        make_record(f"D{n}", word(rng), f"{n} {word(rng)} AVE", n)
        for n in range(1000, 1300)
    ]
    resolution = resolve_sites(registry(spark, *rows), table(spark, CROSSWALK, []))
    assert_rows(resolution.matches.select("a", "b"), expected)


def test_large_facility_chain_avoids_all_pairs_comparison(spark):
    chain_fields = {
        "facname": "OAK VALLEY CARE",
        "zip": "01001",
        "contact_phone_number": "5550100000",
    }
    rows = [
        {**chain_fields, "facid": str(n), "address": f"{n} LONG MAIN STREET"}
        for n in range(1, 2001)
    ]
    candidates_df, _ = score_candidates(
        deduplicate_records(registry(spark, *rows)), len(rows)
    )
    assert candidates_df.count() < len(rows)


def test_record_without_address_is_paired_once_with_each_chain_branch(spark):
    chain_fields = {
        "facname": "OAK VALLEY CARE",
        "zip": "01001",
        "contact_phone_number": "5550100000",
    }
    rows = [
        {**chain_fields, "facid": f"B{n}", "address": f"{n} LONG MAIN STREET"}
        for n in range(1, 3001)
    ]
    registry_df = registry(
        spark, *rows, {**chain_fields, "facid": "X", "facname": "OAK VALLEY CARE INC"}
    )
    candidates_df, _ = score_candidates(deduplicate_records(registry_df), len(rows) + 1)
    assert_rows(candidates_df.select("a", "b"), [(row["facid"], "X") for row in rows])


def test_records_match_despite_changed_or_missing_name_or_address(spark):
    rng = random.Random(0)

    def make_site(index):
        return {
            "facid": f"B{index}",
            "facname": f"{word(rng)} {word(rng)} CARE",
            "fac_type_code": rng.choice("ABCD"),
            "address": f"{100 + index} {word(rng)} ST",
            "zip": f"0100{index % 5}",
            "contact_phone_number": f"555020{index:04d}",
            "latitude": 30 + index / 100,
            "longitude": -120.0,
        }

    base_rows = [make_site(index) for index in range(300)]
    no_location = {"latitude": None}
    no_phone = {"contact_phone_number": None}
    overrides = [
        {"facname": "NEW DAWN", "address": "{address}REET", "zip": None, **no_phone},
        {"facname": None, "address": "{address}REET", **no_location},
        {"facname": "{facname} INC", "address": None},
        {"facname": "{facname} INC", "address": None, **no_location},
        {"facname": "{facname} INC", "address": "NULL", **no_location},
        {"facname": "FRESH START", "address": None},
    ]
    relisted = [
        {
            **row,
            **{k: v and v.format(**row) for k, v in override.items()},
            "facid": f"C{index}",
        }
        for index, (row, override) in enumerate(zip(base_rows, overrides))
    ]
    # C3 has no address and also matches this branch, but B3 is the stronger match.
    chain_fields = {
        key: base_rows[3][key] for key in ("facname", "zip", "contact_phone_number")
    }
    branch = {**make_site(300), **chain_fields, "fac_type_code": None}
    registry_df = registry(spark, *base_rows, *relisted, branch)
    resolution = resolve_sites(registry_df, table(spark, CROSSWALK, []))
    expected = [(f"B{index}", f"C{index}") for index in range(len(overrides))]
    assert_rows(resolution.matches.select("a", "b"), expected)


def test_shared_blocking_key_yields_pairs_beyond_the_first_record(spark):
    shared_fields = {
        "contact_phone_number": "5550100000",
        "latitude": 30.0,
        "longitude": -120.0,
    }
    names = {"A": "GIFT SHOP", "B": "OAK CARE", "C": "NEW DAWN", "D": "NEW DAWN"}
    rows = [
        {**shared_fields, "facid": facid, "facname": name}
        for facid, name in names.items()
    ]
    candidates_df, _ = score_candidates(
        deduplicate_records(registry(spark, *rows)), len(rows)
    )
    assert_rows(candidates_df.select("a", "b"), [*combinations("ABC", 2), ("C", "D")])
