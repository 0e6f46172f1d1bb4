"""Identity, encounter and sketch reports: SQL oracles, brute force and bounds."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from flightlake.operators import encounters
from tests.oracle import duckdb_rows


def _ground_nm(a, b):
    (lat1, lon1), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(h)) * 0.539956803


@pytest.mark.parametrize("lat,lon", [(39.5, -98.3), (0.0, 180.0), (-89.99, 10.0)])
def test_close_encounters_equal_brute_force(spark, lat, lon):
    # Made-up positions around one place, some of them beyond the date line.
    dice = random.Random(7)
    spread = 0.05 / max(math.cos(math.radians(lat)), 0.01)
    points = [
        (f"A{dice.randrange(30):02}", dice.randrange(40), lat + dice.uniform(-0.005, 0.05) * (1 if lat < 0 else -1),
         (lon + dice.uniform(-spread, spread) + 180) % 360 - 180, dice.randrange(0, 4000, 100))
        for _ in range(500)
    ]
    rows = [(a, dt.date(2026, 6, 1), f"12:00:{s:02}.000000", y, x, z) for a, s, y, x, z in points]
    squitters = spark.createDataFrame(
        rows, "hex_ident string, generated_date date, generated_time string, lat double, lon double, altitude int"
    )
    want = {
        (a[0], b[0])
        for a in points
        for b in points
        if a[0] < b[0] and abs(a[1] - b[1]) <= 5 and abs(a[4] - b[4]) < 1000 and _ground_nm(a[2:4], b[2:4]) < 1
    }
    got = {(r.aircraft_a, r.aircraft_b) for r in encounters.close_encounters(squitters).collect()}
    assert want and got == want


def _components_by_union_find(warehouse):
    _, rows = duckdb_rows(
        warehouse,
        "SELECT DISTINCT upper(hex_ident), CASE WHEN trim(callsign) <> '' THEN trim(callsign) END "
        "FROM squitters WHERE hex_ident <> ''",
    )
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, c in rows:
        find(("a", a))
        if c is not None:
            ra, rc = find(("a", a)), find(("c", c))
            if ra != rc:
                parent[ra] = rc
    members = defaultdict(list)
    for node in list(parent):
        if node[0] == "a":
            members[find(node)].append(node[1])
    out = {}
    for group in members.values():
        for a in group:
            out[a] = (min(group), len(group))
    return out
