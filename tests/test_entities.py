"""Institutions from made-up catalogue listings: short forms, typing errors, renamed and taken-over banks."""

import os
import re
import unicodedata
from collections import defaultdict

import pytest

from linkfunnel import jobs
from linkfunnel.plans.entities import candidates, core_profiles, institution_entities, named_listings, untried_providers
from linkfunnel.sources.events import EventTables
from plain_events import Events

SCHEMA = "listing_id long, data_provider string, institution_name string, postcode string, routing_numbers array<string>"

# Made-up institutions, one group per line. Names, postcodes and numbers are invented.
SAME = [
    # Short forms, additions, case, spaces and decomposed accents.
    [("Élan Valley Savings Bank", "P1", ["123456780"]), ("Élan Valley Svgs Bk", None, None), ("ÉLAN  VALLEY savings bank, Inc.", "P1", None),
     (unicodedata.normalize("NFD", "Élan Valley Savings Bank") + " - Online Banking", None, [])],
    [("Savings & Loan of Zorby", "P2", None), ("S&L of Zorby (US)", "P2", None), ("Savings & Loan of Zorby", None, None)],
    # One typing error each: a letter too few, too many, wrong, or two swapped.
    [("Quorndon Credit Union", "P3", None)] * 3 + [(name, None, None) for name in ("Quorndn CU", "Quorrndon Credit Union", "Quarndon Credit Union", "Quorndon Credti Union")],
    # An earlier name: same postcode and bank number.
    [("Old Ferryman Trust", "P4", ["223456780"])] * 2 + [("Newharbour Wealth", "P4", ["223456780", "323456780"])] * 4,
    # Shares the crowded postcode and placeholder numbers with the next ones, and nothing else.
    [("Hopwell Mutual", "HQ-0", ["000000000"])] * 2,
    [("Strand Brokerage", "HQ-0", ["000000000", "n/a", None, ""])] * 2,
    # Took over the business of Newharbour Wealth and holds one of its numbers, at another postcode.
    [("Tidemark Bancorp", "P5", ["423456780", "323456780"])] * 3,
    # Alike by one letter, but elsewhere and with numbers of their own.
    [("Pasbury Bank", "P6", ["523456780"])] * 2,
    [("Rasbury Bank", "P7", ["623456780"])] * 2,
    # One wrong listing holds the number and postcode of another well-listed bank.
    [("Granville Financial", "P8", ["723456780"])] * 9 + [("Granville Financial", "P9", ["823456780"])],
    [("Ockham Financial", "P9", ["823456780"])] * 9,
]


@pytest.fixture(scope="module")
def listings(spark):
    rows = [(name, place, numbers) for group in SAME for name, place, numbers in group]
    crowd = [(f"{word}stead Bank", "HQ-0", ["000000000"]) for word in ("Alp", "Bro", "Cly", "Dun", "Eft", "Fenn", "Gwyl")]
    rows += crowd + [(None, "P1", None), ("", None, None), ("&", None, None)]
    return spark.createDataFrame([(i, "p1", *row) for i, row in enumerate(rows)], SCHEMA).repartition(4)


def groups(rows):
    found = defaultdict(set)
    for row in rows:
        found[row.entity_id].add(row.listing_id)
    return {frozenset(ids) for ids in found.values()}


def test_listings_of_an_institution_meet_and_others_stay_apart(spark, listings):
    rows = institution_entities(listings, most=6).collect()
    want, at = set(), 0
    for group in SAME:
        want.add(frozenset(range(at, at + len(group))))
        at += len(group)
    want |= {frozenset([i]) for i in range(at, listings.count())}
    assert groups(rows) == want
    assert all(row.entity_id == min(ids) for ids in want for row in rows if row.listing_id in ids)
    names = {row.entity_id: row.entity_name for row in rows}
    assert "Newharbour Wealth" in names.values() and "Old Ferryman Trust" not in names.values()
    assert institution_entities(listings.limit(0)).count() == 0


def test_a_name_between_two_institutions_joins_only_one(spark):
    # Made-up names: the middle one is a single letter away from both.
    rows = [("Barnwick Bank", None, None)] * 5 + [("Barnwock Bank", None, None)] + [("Barnwocks Bank", None, None)] * 4
    listings = spark.createDataFrame([(i, "p1", *row) for i, row in enumerate(rows)], SCHEMA)
    assert groups(institution_entities(listings).collect()) == {frozenset(range(6)), frozenset(range(6, 10))}


def key(name):
    return re.sub(r"[\W_]", "", unicodedata.normalize("NFC", name or "").lower())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_untried_providers(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    events = Events(data_dir)
    code = lambda row: row["data_provider"].lower().strip() if row["data_provider"] is not None else None
    listed, keys = defaultdict(int), defaultdict(set)
    for row in jobs.institution_entity_resolution(spark, data_dir).collect():
        listed[row.entity_id, code(row)] += 1
        keys[row.entity_id].add(key(row.institution_name))
    tried, facts = defaultdict(set), defaultdict(list)
    for row in events.selected:
        tried[key(row["institution_name"])].add(code(row))
    for fact in events.facts():
        facts[key(fact["institution_name"])].append(fact["successful_connection"])
    want = []
    for (entity, provider), n in listed.items():
        own = [flag for name in keys[entity] - {""} for flag in facts[name]]
        if own and provider is not None and not any(provider in tried[name] for name in keys[entity] - {""}):
            want.append((entity, provider, n, len(own), own.count(0)))
    got = jobs.untried_providers(spark, data_dir)
    assert got.columns == ["entity_id", "data_provider", "listings", "connections", "quick_drops"]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_names_are_joined_without_broadcasts(spark, listings):
    profiles = core_profiles(named_listings(listings)).cache()
    try:
        for found in (institution_entities(listings), candidates(profiles, 50)):
            assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        profiles.unpersist()


def test_keys_of_names_are_shuffled_once_for_both_sides(spark, listings):
    profiles = core_profiles(named_listings(listings)).cache()
    try:
        found = candidates(profiles, 50)
        found.collect()
        final = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert final.count("xxhash64(key") == 1
    finally:
        profiles.unpersist()


def test_untried_providers_joins_names_without_broadcasts(spark, listings):
    # Made-up events and facts without rows: only the plan counts.
    events = EventTables(*[spark.createDataFrame([], "institution_name string, data_provider string")] * 3)
    facts = spark.createDataFrame([], "institution_name string, successful_connection int")
    entities = institution_entities(listings).select("entity_id", "data_provider", "name_key")
    assert "BroadcastExchange" not in untried_providers(entities, events, facts)._jdf.queryExecution().executedPlan().toString()
