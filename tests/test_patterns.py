"""Phases, tracks, forecasts and daily sketches against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
import random

import numpy as np
import pytest

from flightlake.operators import movements, phases, sketches, tracks
from flightlake.sources import tables

T0 = dt.datetime(2026, 6, 1, 12)


def test_phases_are_the_cheapest_path():
    rng = random.Random(1)
    for _ in range(150):
        evidence = "".join(rng.choices("0123-", k=rng.randint(1, 6)))

        def cost(path):
            return sum(e not in ("-", p) for e, p in zip(evidence, path)) + 2 * sum(a != b for a, b in zip(path, path[1:]))

        paths = ("".join(p) for p in itertools.product("0123", repeat=len(evidence)))
        assert phases.likeliest_phases(evidence) == min(paths, key=lambda p: (cost(p), p))


def _messages(spark, rows):
    """Made-up messages ``(minutes, altitude, is_on_ground, lat, lon)`` of one aircraft, by the receiver's clock."""
    table = []
    for minutes, *values in rows:
        t = T0 + dt.timedelta(minutes=minutes, hours=-5)
        table.append(("ab", t.date(), t.strftime("%H:%M:%S.%f"), *values))
    return spark.createDataFrame(
        table, "hex_ident string, generated_date date, generated_time string, altitude int, is_on_ground short, lat double, lon double"
    )


def test_go_around_across_the_hour(spark):
    shape = [(50, 3500, 0), (55, 2600, 0), (59, 2400, 0), (59.5, 2400, 0), (60.5, 2450, None), (69, 3400, 0)]
    rows = [(m, a, g, 39.0 + m / 100, -98.0) for m, a, g in shape]
    found = movements.go_arounds(_messages(spark, rows)).collect()
    assert [(r.hex_ident, r.event_time, r.low_altitude, r.lat) for r in found] == [("AB", T0 + dt.timedelta(minutes=59), 2400, 39.59)]
    landed = [*rows, (61, None, -1, None, None)]
    assert movements.go_arounds(_messages(spark, landed)).count() == 0
    late = [row for row in rows if row[0] != 69] + [(69.02, 3400, 0, None, None)]
    assert movements.go_arounds(_messages(spark, late)).count() == 0


def _worst_gap(points, kept):
    def off(p, a, b):
        along = b - a
        share = min(1, max(0, (p - a) @ along / (along @ along))) if along @ along else 0
        return np.linalg.norm(p - a - share * along)

    return max((off(points[k], points[a], points[b]) for a, b in zip(kept, kept[1:]) for k in range(a + 1, b)), default=0)


def test_kept_points_cover_the_track_and_are_needed():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 3, 50, 400):
        for step in (0.02, 0.3):
            points = np.cumsum(rng.normal(0, step, (n, 2)) + [0.05, 0], axis=0)
            kept = tracks.needed_points(points)
            assert kept == sorted(set(kept)) and {*kept[:1], *kept[-1:]} == {*range(n)[:1], *range(n)[-1:]}
            assert _worst_gap(points, kept) <= 0.1 + 1e-9
            for a, b in zip(kept, kept[2:]):
                assert _worst_gap(points, [a, b]) > 0.1
    assert tracks.needed_points(np.zeros((9, 2))) == [0, 8]


def test_a_new_day_leaves_the_other_summaries_alone(spark, sf001, scratch):
    messages = tables.squitters(spark, sf001)
    day = messages.selectExpr("max(to_date(parsed_time))").first()[0]
    read = lambda: {r.day: bytes(r.aircraft) for r in spark.read.schema("aircraft binary, day date").parquet(f"{scratch}/days").collect()}
    sketches.store_daily_aircraft(messages.where(f"to_date(parsed_time) < '{day}'"), f"{scratch}/days")
    before = read()
    sketches.store_daily_aircraft(messages.where(f"to_date(parsed_time) = '{day}'"), f"{scratch}/days")
    after = read()
    assert day in after and day not in before and before.items() <= after.items()


def test_states_are_carried_over_the_hour_without_copying_them_to_every_minute(spark, sf001):
    columns = {f.name: None for f in tables.squitters(spark, sf001).schema}
    first = columns | {"hex_ident": "A00001", "generated_date": dt.date(2026, 6, 1), "generated_time": "12:58:10", "altitude": 900}
    times = [("13:02:05", 1), ("13:03:00", 2)]
    rows = [first] + [first | {"generated_time": t, "altitude": None, "squawk": k} for t, k in times]
    found = movements.state_vectors(spark.createDataFrame([tuple(r.values()) for r in rows], tables.squitters(spark, sf001).schema))
    assert [(r.altitude, r.squawk) for r in found.orderBy("minute").collect()] == [(900, None), (900, 1), (None, 2)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 1
