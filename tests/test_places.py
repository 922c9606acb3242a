"""Search and spatial joins equal a comparison of everything with everything."""

import math
import random
import re
import unicodedata
from itertools import combinations

import pytest

from placeloom.analysis.gazetteer import search_names
from placeloom.errors import SpecError
from placeloom.operators import spatial
from placeloom.queries import places
from placeloom.queries.settings import read_latest_exports
from tests.helpers import assert_rows, frame

POINTS_SCHEMA = "iso_code string, entity_id string, latitude double, longitude double"


def normalize_text(text):
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(
        letter for letter in decomposed if unicodedata.category(letter) != "Mn"
    ).lower()


def tokenize(text):
    return re.findall(r"[^\W_]+", normalize_text(text or ""))


def haversine_km(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    across = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + across)))
    )


def make_edge_case_points():
    """A dense cluster, a pile on one spot, both poles, the 180th meridian and far strays."""
    draw = random.Random(7)
    spots = [(50 + draw.gauss(0, 0.02), 15 + draw.gauss(0, 0.02)) for _ in range(300)]
    spots += [(50.0, 15.0)] * 40 + [(0.0, 1.0), (0.0, 0.0), (0.0, -1.0)] * 2
    for side in [-1, 1] * 30:
        spots.append((side * draw.uniform(89.98, 90), draw.uniform(-180, 180)))
        spots.append((draw.uniform(0, 0.05), side * draw.uniform(179.97, 180)))
    spots += [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(400)]
    points = [("XA", f"Q{number}", *spot) for number, spot in enumerate(spots)]
    return [
        *points,
        ("XB", "Q1", 50.0, 15.0),
        ("XB", "Q3", -4.0, -160.0),
        ("XC", "Q3", 50.0, 15.0),
    ]


@pytest.mark.parametrize(
    "block", [spatial.POINTS_PER_BLOCK, 7], ids=["plain", "salted"]
)
def test_close_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spatial, "POINTS_PER_BLOCK", block)
    points = make_edge_case_points()
    pairs = [(a, b) for a, b in combinations(sorted(points), 2) if a[0] == b[0]]
    measured = [(a[0], a[1], b[1], haversine_km(a[2:], b[2:])) for a, b in pairs]
    result = spatial.find_pairs_within_radius(
        frame(spark, points, POINTS_SCHEMA), ["iso_code"], 2.0
    )
    assert_rows(result, [pair for pair in measured if pair[3] <= 2.0])


@pytest.mark.parametrize(
    "site_ids", ["Q1", r"Q\d?1", r"Q\d*[124578]"], ids=["one", "few", "many"]
)
def test_nearest_site(spark, site_ids):
    points = make_edge_case_points()
    sites = [point for point in points if re.fullmatch(site_ids, point[1])]
    expected = []
    for code, entity, *spot in points:
        others = {
            s[1]: haversine_km(spot, s[2:])
            for s in sites
            if s[0] == code and s[1] != entity
        }
        if others:
            least = min(others.values())
            winner = min(
                site for site, distance in others.items() if distance <= least + 1e-6
            )
            expected.append((code, entity, winner, others[winner]))
    asking = frame(spark, points, POINTS_SCHEMA)
    offered = frame(spark, sites, POINTS_SCHEMA)
    result = spatial.find_nearest_sites(asking, offered, ["iso_code"])
    assert_rows(
        result.select("iso_code", "entity_id", "site.entity_id", "distance_km"),
        expected,
    )


def test_name_search(spark, data_dir):
    expected = []
    for record in read_latest_exports(spark, data_dir).collect():
        own = tokenize(record.name_local) + tokenize(record.name_en)
        for search in ("dorna", "HŮRVÉ", "ud dor", "velm", "Дорна"):
            if all(
                any(word.startswith(start) for word in own)
                for start in tokenize(search)
            ):
                shown = (record.iso_code, record.entity_id, record.name_local)
                expected.append((search, *shown, set(tokenize(search)) <= set(own)))
    assert_rows(places.name_search(spark, data_dir), expected)


def test_search_without_a_word_is_refused(spark):
    with pytest.raises(SpecError):
        search_names(frame(spark, [], "place_records"), ["brod", "?!"])


def test_duplicate_settlements(spark, data_dir):
    named = [
        (
            (r.iso_code, normalize_text(r.name_local).strip(" ")),
            r.entity_id,
            (r.latitude, r.longitude),
        )
        for r in read_latest_exports(spark, data_dir)
        .dropna(subset=["latitude", "longitude"])
        .collect()
        if abs(r.latitude) <= 90 and abs(r.longitude) <= 180
    ]
    expected = [
        (a[0][0], a[1], b[1], haversine_km(a[2], b[2]))
        for a, b in combinations(sorted(named), 2)
        if a[0] == b[0] and a[0][1] and haversine_km(a[2], b[2]) <= 2
    ]
    assert expected
    assert_rows(places.duplicate_settlements(spark, data_dir), expected)
