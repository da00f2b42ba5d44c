"""Nearest sellers and categories bought together, on small made-up tables and against brute force."""

import itertools
import math
import random

import pytest

from tradewind.plans import baskets, nearest

PLACE = "zip_code string, lat double, lng double"
CUSTOMER = "customer_id string, zip_code string"
SELLER = "seller_id string, zip_code string"


def _km(a, b):
    (lat1, lng1), (lat2, lng2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def _found(spark, places, customers, sellers, count=5):
    frame = nearest.nearest_sellers(
        spark.createDataFrame([("c", z) for z in customers], CUSTOMER),
        spark.createDataFrame(sellers, SELLER),
        spark.createDataFrame([(z, *p) for z, p in places.items()], PLACE),
        count,
    )
    return {(r.customer_zip_code, r.seller_id): (r.distance_km, r["rank"]) for r in frame.collect()}


def test_ties_unknown_places_and_sellers_with_two_addresses(spark):
    places = {"home": (0.0, 0.0), "east": (0.0, 1.0), "far": (0.0, 90.0), "blank": (None, 1.0)}
    sellers = [("a", "home"), ("a", "far"), ("b", "east"), ("c", "east"), ("c", "east"), ("d", "far"), ("e", "blank"), ("f", None), (None, "home")]
    got = _found(spark, places, ["home", "home", "blank", "unknown", None], sellers, count=2)
    degree = pytest.approx(6371 * math.pi / 180)
    assert got == {("home", "a"): (0.0, 1), ("home", "b"): (degree, 2), ("home", "c"): (degree, 2)}
    assert _found(spark, places, ["home"], sellers[:2]) == {("home", "a"): (0.0, 1)}
    assert _found(spark, places, ["home"], []) == {}


def test_search_equals_brute_force_across_poles_and_date_line(spark):
    rng = random.Random(7)
    # A dense town, a thin countryside, and places around the date line and both poles.
    spots = [(-23.5 + rng.gauss(0, 0.05), -46.6 + rng.gauss(0, 0.05)) for _ in range(150)]
    spots += [(rng.uniform(-30, 0), rng.uniform(-60, -40)) for _ in range(60)]
    spots += [(rng.uniform(-5, 5), rng.choice([-1, 1]) * rng.uniform(179, 180)) for _ in range(20)]
    spots += [(rng.choice([-1, 1]) * rng.uniform(88, 90), rng.uniform(-180, 180)) for _ in range(20)]
    places = {str(i): p for i, p in enumerate(spots)}
    sellers = [(f"s{i}", str(rng.randrange(len(spots)))) for i in range(120)] + [("s0", "0"), ("s1", "200"), ("s2", "245")]
    got = _found(spark, places, list(places), sellers)
    expected = {}
    for prefix, here in places.items():
        distance = {}
        for seller, there in sellers:
            distance[seller] = min(distance.get(seller, math.inf), _km(here, places[there]))
        for seller, km in distance.items():
            rank = 1 + sum(other < km - 1e-6 for other in distance.values())
            if rank <= 5:
                expected[prefix, seller] = (pytest.approx(km, abs=1e-6), rank)
    assert got == expected


def test_sets_of_categories_with_their_lift(spark):
    bought = [["toys", "books", "garden"], ["toys", "books"], ["toys"], ["books", "toys"], ["garden"], ["music"]]
    frame = spark.createDataFrame([(str(i), b) for i, b in enumerate(bought)], "customer_unique_id string, categories array<string>")
    for one_in in (1, 2, 3, 6, 1000):
        got = {tuple(r.categories): (r.persons, r.share, r.lift) for r in baskets.categories_bought_together(frame, one_in).collect()}
        having = lambda group: sum(set(group) <= set(b) for b in bought)
        expected = {}
        for size in (2, 3, 4):
            for group in itertools.combinations(("books", "garden", "music", "toys"), size):
                if having(group) and having(group) * one_in >= len(bought):
                    chance = math.prod(having([c]) / len(bought) for c in group)
                    share = having(group) / len(bought)
                    expected[group] = (having(group), pytest.approx(share), pytest.approx(share / chance))
        assert got == expected
    assert baskets.categories_bought_together(frame.limit(0)).count() == 0
