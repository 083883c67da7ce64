import random
from itertools import permutations
from math import asin, cos, radians, sin, sqrt

import pytest

from tests.rows import make_df, values
from tillhouse.operators.geo import EARTH_RADIUS_KM, find_pairs_within_radius


def haversine_km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = map(radians, a), map(radians, b)
    half_chord = sqrt(
        sin((lat_b - lat_a) / 2) ** 2
        + cos(lat_a) * cos(lat_b) * sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * asin(half_chord)


def test_pairs_within_radius_match_brute_force(spark):
    rng = random.Random(4)
    points = [(rng.uniform(38, 46), rng.uniform(7, 18)) for _ in range(60)]
    points += [(0.0, 179.9), (0.0, -179.9), (89.9, 0.0), (89.9, 180.0), points[0]]
    rows = [(point_id, *point) for point_id, point in enumerate([*points, (None, 9.0)])]
    pairs_df = find_pairs_within_radius(
        make_df(spark, "place bigint, latitude double, longitude double", rows), 150
    )

    distances = {
        (a, b): haversine_km(points[a], points[b])
        for a, b in permutations(range(len(points)), 2)
    }
    expected = {pair: km for pair, km in distances.items() if km <= 150}
    assert pairs_df.count() == len(expected)
    assert {(a, b): km for a, b, km in values(pairs_df)} == pytest.approx(
        expected, abs=1e-3
    )
