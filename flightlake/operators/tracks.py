"""Flight tracks with few points, for drawing on a map."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.config import HOME_RECEIVER
from flightlake.operators.sessions import flight_tracks

TOLERANCE_NM = 0.1


def flat_nm(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Positions in nautical miles east and north on a flat map around the receiver."""
    return np.column_stack([60 * math.cos(math.radians(HOME_RECEIVER.lat)) * lon, 60 * lat])


def _covers(points: np.ndarray, a: int, b: int, tolerance: float) -> bool:
    """Whether all points between ``a`` and ``b`` lie near the line piece that joins the two."""
    between, along = points[a + 1 : b] - points[a], points[b] - points[a]
    length = along @ along
    share = np.clip(between @ along / length, 0, 1) if length else np.zeros(len(between))
    off = between - share[:, None] * along
    return bool((np.einsum("ij,ij->i", off, off) <= tolerance**2).all())


def needed_points(points: np.ndarray, tolerance: float = TOLERANCE_NM) -> list[int]:
    """Places of the points to keep, so that all others lie within ``tolerance`` of the line and none is needless.

    Steps along the track double in length while they hold. Then points whose
    neighbours cover them go, until there is none.
    """
    kept, last = [0][: len(points)], len(points) - 1
    while kept and kept[-1] < last:
        here, step = kept[-1], 1
        while here + step < last and _covers(points, here, min(here + 2 * step, last), tolerance):
            step *= 2
        kept.append(min(here + step, last))
    while True:
        left = kept[:1]
        for place, following in zip(kept[1:], kept[2:]):
            if not _covers(points, left[-1], following, tolerance):
                left.append(place)
        left += kept[1:][-1:]
        if len(left) == len(kept):
            return kept
        kept = left


def simplified_tracks(squitters: DataFrame, tolerance: float = TOLERANCE_NM) -> DataFrame:
    """Every flight's track with as few points as an error of ``tolerance`` nautical miles allows.

    ``positions`` counts the points of the whole track. The first and the last
    point always stay, and a flight without positions has an empty list.
    """

    @F.pandas_udf("array<int>")
    def needed(lat: pd.Series, lon: pd.Series) -> pd.Series:
        return pd.Series([needed_points(flat_nm(y, x), tolerance) for y, x in zip(lat, lon)])

    tracks = flight_tracks(squitters).withColumn("kept", needed("points.lat", "points.lon"))
    return tracks.select(
        "hex_ident", "segment_start", F.size("points").cast("long").alias("positions"),
        F.transform("kept", lambda place: F.get("points", place)).alias("points"),
    )


def _geometry() -> Column:
    place = F.transform("points", lambda p: F.array(p["lon"], p["lat"]))
    line = F.struct(F.lit("LineString").alias("type"), place.alias("coordinates"))
    point = F.struct(F.lit("Point").alias("type"), F.get(place, F.lit(0)).alias("coordinates"))
    return F.when(F.size("points") > 1, F.to_json(line)).otherwise(F.to_json(point))


def write_geojson(tracks: DataFrame, path: str) -> None:
    """Write tracks for a web map as text files with one GeoJSON feature per line. Flights without positions have none."""
    properties = F.to_json(F.struct("hex_ident", "segment_start", "positions"))
    feature = F.format_string('{"type":"Feature","properties":%s,"geometry":%s}', properties, _geometry())
    tracks.where(F.size("points") > 0).select(feature.alias("value")).write.text(path)
