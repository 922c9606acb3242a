"""Test queries on small synthetic tables against hand-computed results."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placeloom.queries.catalog import all_queries
from placeloom.sources.tables import SCHEMAS
from tests.helpers import assert_rows, build_statements

CZ, PL, NORTH = "Q213", "Q36", "Q58001001"
CITY = "Q515"
TOWN = "Q3957"
VILLAGE = "Q532"
DISSOLVED = "Q19730508"
APRIL, MAY, JUNE, JULY = (date(2025, month, 1) for month in (4, 5, 6, 7))


def graph(entities: dict) -> dict:
    return dict(
        zip(["triples", "entity_labels"], build_statements(entities), strict=True)
    )


def june_datetime(day: int) -> datetime:
    return datetime(2025, 6, day, tzinfo=UTC)


WORLD_GRAPH = graph(
    {
        # Two classes that form a cycle under two root classes, and three subclasses of DISSOLVED.
        CITY: {"cs": "město"},
        TOWN: {"en": "town"},
        "Q10": {"P279": [CITY, "Q11"]},
        "Q11": {"P279": ["Q10", TOWN]},
        "Q12": {"P279": "Q14"},
        "Q13": {"P279": DISSOLVED},
        "Q14": {"P279": DISSOLVED},
        # Two regions with the same name, a district in both that is part of a cycle, an empty unit.
        CZ: {"P31": "Q58000010", "P421": "Q70", "en": "Czechia"},
        NORTH: {"P17": CZ, "P31": "Q38911", "P131": CZ, "cs": "Sever"},
        "Q2": {
            "P17": CZ,
            "P31": "Q38911",
            "P131": CZ,
            "P421": ["Q72", "Q71"],
            "cs": "Sever",
        },
        "Q3": {
            "P17": CZ,
            "P31": "Q548611",
            "P131": [NORTH, "Q2", "Q4"],
            "cs": "",
            "en": "Vale",
        },
        "Q4": {"P131": "Q3"},
        "Q20": {"P31": "Q5153984"},
        # A city with duplicate triples and four villages: dangling parent, dissolved, foreign, no parent.
        "Q5": {"P17": [CZ, CZ], "P31": ["Q10", CITY], "P131": ["Q3", "Q3"]}
        | {
            "P625": ["Point(1 2)", ""],
            "P1082": ["+12", "12.9", "x"],
            "cs": "Brod",
            "de": "Furt",
        },
        "Q6": {
            "P17": [CZ, PL],
            "P31": [VILLAGE, "Q12", "Q14", "Q13"],
            "P131": "Q404",
            "P421": "",
        }
        | {"P625": "Point(3 4)", "P281": ["b", "B", "b", ""], "en-gb": "Six"},
        "Q7": {"P17": CZ, "P31": [VILLAGE, DISSOLVED, "Q13"], "P131": ["Q4", "Q404"]}
        | {"P625": "Point(5 6)", "P1082": "100"},
        "Q8": {"P17": PL, "P31": VILLAGE, "P131": "Q5", "P1082": ["5", "7"]}
        | {"P856": ["http://a", "nope"]},
        "Q9": {"P17": CZ, "P31": VILLAGE},
    }
)
SMALL_GRAPH = graph(
    {
        "a": {"P17": ["X", "X"], "P6": ["b", "b", "gone"], "cs": ["Á", "Á"], "de": "Ä"},
        "b": {"P17": ["X", "Y"], "P6": "c", "P1": "", "cs": "", "en": " Bee"},
        "c": {"P17": "X", "en-gb": "Sea"},
        "d": {"de": "De"},
    }
)
SPECS = [
    {
        "spec_name": "bounded",
        "country_id": CZ,
        "lang": "cs",
        "root_types": [CITY, None, "Q 1", CITY],
        "max_population": 12,
        "admin_levels": [{"level_no": 1, "property": "P131", "classes": ["Q38911"]}],
        "data_fields": [
            {"field_name": "people", "property": "P1082", "data_type": "float"},
            None,
            {
                "field_name": "where",
                "property": "P625",
                "data_type": "integer",
                "required": True,
            },
        ],
    },
    {
        "spec_name": "open",
        "country_id": PL,
        "lang": "pl",
        "data_fields": [
            {"field_name": name, "property": prop}
            for name, prop in [("code", "P281"), ("site", "P856"), ("typo", "Q856")]
        ],
    },
]


def make_response_body(*bindings: dict) -> str:
    defaults = {"settlementLabel": "n", "type": "T", "lat": "1", "lon": "2"}
    terms = [
        {name: {"value": text} for name, text in (defaults | binding).items()}
        for binding in bindings
    ]
    return json.dumps({"results": {"bindings": terms}})


Q5 = {"settlement": "http://kg.example/entity/Q5"}
Q6 = {"settlement": "Q6"}
RESPONSE_TABLES = {
    "query_responses": 2
    * [
        (
            1,
            1,
            "A",
            1,
            200,
            june_datetime(1),
            make_response_body(Q5 | {"lat": "x", "type": "U"}, Q5 | {"lat": "1.0"}, {}),
        ),
        (
            2,
            1,
            "B",
            1,
            500,
            june_datetime(1),
            make_response_body(Q5 | {"population": "3"}, Q6 | {"population": "4"}),
        ),
        (
            3,
            1,
            None,
            1,
            200,
            june_datetime(1),
            make_response_body(Q5 | {"population": ""}, Q6),
        ),
        (4, 1, "C", 1, 200, june_datetime(3), make_response_body(Q6)[:-1]),
        (5, 1, "C", 2, None, june_datetime(2), None),
        (6, 1, "D", 1, 429, june_datetime(1), "slow down"),
        (7, 1, "D", 2, 200, june_datetime(1), make_response_body()),
        (
            8,
            2,
            "C",
            1,
            200,
            june_datetime(1),
            make_response_body(Q6 | {"population": "5"}),
        ),
    ]
}


def records(columns: str, *rows: tuple) -> dict:
    defaults = {"iso_code": "XA", "export_date": JUNE, "name_local": "n"}
    return {
        "place_records": [defaults | dict(zip(columns.split(), row)) for row in rows]
    }


MONTHLY_RECORDS = records(
    "iso_code entity_id export_date name_local admin_level_2 area_km2",
    ("XA", "stays", APRIL, "a", "", math.nan),
    ("XA", "stays", MAY, "a", None, None),
    ("XA", "stays", JULY, "A", None, 1.0),
    ("XA", "returns", APRIL, "b"),
    ("XA", "returns", JULY, "b"),
    ("XB", "stays", JUNE, "a"),
)

CASES = {
    "match_types": (
        WORLD_GRAPH,
        [("Q5", CITY, "město", True), ("Q5", TOWN, "town", False)]
        + [(village, VILLAGE, VILLAGE, True) for village in ("Q6", "Q7", "Q8", "Q9")],
    ),
    "within_region": (
        WORLD_GRAPH,
        [(NORTH, "Sever", 0), ("Q3", "Vale", 1), ("Q4", "Q4", 2), ("Q5", "Brod", 2)]
        + [("Q7", "Q7", 3), ("Q8", "Q8", 3)],
    ),
    "resolve_hierarchy": (
        WORLD_GRAPH,
        [(NORTH, 1, NORTH, "Sever", 1), ("Q2", 1, "Q2", "Sever", 1)]
        + [(entity, 1, "Q2", "Sever", 2) for entity in ("Q3", "Q5", "Q7")]
        + [(entity, 2, "Q3", "Vale", 1) for entity in ("Q3", "Q5", "Q7")]
        + [(entity, 1, None, None, 0) for entity in ("Q6", "Q9")]
        + [(entity, 2, None, None, 0) for entity in (NORTH, "Q2", "Q6", "Q9")]
        + [
            (entity, 3, None, None, 0)
            for entity in (NORTH, "Q2", "Q3", "Q5", "Q6", "Q7", "Q9")
        ],
    ),
    "join_required": (
        WORLD_GRAPH,
        [("Q5", "Point(1 2)"), ("Q5", ""), ("Q6", "Point(3 4)"), ("Q7", "Point(5 6)")],
    ),
    "join_optional": (
        WORLD_GRAPH,
        [
            *product(["Q6"], ["b", "B", ""]),
            *product([NORTH, "Q2", "Q3", "Q5", "Q7", "Q9"], [None]),
        ],
    ),
    "solution_rows": (
        WORLD_GRAPH,
        [
            *[
                ("Q5", "Brod", *values, None)
                for values in product(
                    [CITY, TOWN], ["Point(1 2)", ""], ["+12", "12.9", "x"]
                )
            ],
            *[
                ("Q6", "Q6", VILLAGE, "Point(3 4)", None, code)
                for code in ("b", "B", "")
            ],
        ],
    ),
    "multi_valued_fields": (
        WORLD_GRAPH,
        [
            ("Q5", None, 0, None, 0, 1, 12, 12),
            ("Q6", "B|b", 2, None, 0, 0, None, None),
            ("Q7", None, 0, None, 0, 1, 100, 100),
            ("Q8", None, 0, "http://a", 1, 2, 5, 7),
        ],
    ),
    "region_batch_gaps": (
        WORLD_GRAPH,
        [
            ("Q5", "repeated", 2, True),
            ("Q6", "lost", 0, True),
            ("Q9", "lost", 0, False),
        ],
    ),
    "hierarchy_completeness": (
        WORLD_GRAPH,
        [(True, True, False, 1, 1), (False, False, False, 2, 0)],
    ),
    "fanout_profile": (
        WORLD_GRAPH,
        [("Q5", 6, "P1082", 3), ("Q6", 3, "P281", 3), ("Q8", 4, "P1082", 2)],
    ),
    "historical_leaks": (WORLD_GRAPH, [("Q6", "Q13", 1)]),
    "dangling_links": (
        WORLD_GRAPH,
        [("P17", PL, 2, "Q6"), ("P131", "Q404", 2, "Q6"), ("P31", VILLAGE, 4, "Q6")]
        + [
            ("P31", "Q38911", 2, "Q2"),
            ("P31", "Q548611", 1, "Q3"),
            ("P31", "Q5153984", 1, "Q20"),
        ]
        + [
            ("P31", "Q58000010", 1, CZ),
            ("P31", DISSOLVED, 1, "Q7"),
            ("P421", "", 1, "Q6"),
        ]
        + [("P421", "Q70", 1, CZ), ("P421", "Q71", 1, "Q2"), ("P421", "Q72", 1, "Q2")]
        + [("P279", DISSOLVED, 2, "Q13")],
    ),
    "country_conflicts": (
        WORLD_GRAPH,
        [("Q4", CZ, "no_country", None), ("Q8", CZ, "other_country", PL)],
    ),
    "class_instance_counts": (
        WORLD_GRAPH,
        [
            (CITY, 1, 1, 2),
            (TOWN, 0, 1, 2),
            ("Q10", 1, 1, 1),
            ("Q11", 0, 1, 1),
            (VILLAGE, 4, 4, 0),
        ]
        + [(DISSOLVED, 1, 2, 3), ("Q12", 1, 1, 0), ("Q13", 2, 2, 0), ("Q14", 1, 1, 1)]
        + [("Q38911", 2, 2, 0), ("Q548611", 1, 1, 0), ("Q5153984", 1, 1, 0)]
        + [("Q58000010", 1, 1, 0)],
    ),
    "population_rollup": (
        WORLD_GRAPH,
        [
            (NORTH, "Sever", 2, 2, 17),
            ("Q2", "Sever", 2, 2, 17),
            ("Q3", "Vale", 2, 2, 17),
        ]
        + [("Q20", "Q20", 0, 0, None)],
    ),
    "admin_paths": (
        WORLD_GRAPH,
        [
            (NORTH, CZ, 1, f"{NORTH}/Q213", f"{NORTH} > Czechia"),
            ("Q2", CZ, 1, "Q2/Q213", "Q2 > Czechia"),
            ("Q3", CZ, 2, "Q3/Q2/Q213", "Vale > Q2 > Czechia"),
            ("Q4", CZ, 3, "Q4/Q3/Q2/Q213", "Q4 > Vale > Q2 > Czechia"),
            ("Q5", CZ, 3, "Q5/Q3/Q2/Q213", "Q5 > Vale > Q2 > Czechia"),
            ("Q7", CZ, 4, "Q7/Q4/Q3/Q2/Q213", "Q7 > Q4 > Vale > Q2 > Czechia"),
            ("Q8", CZ, 4, "Q8/Q5/Q3/Q2/Q213", "Q8 > Q5 > Vale > Q2 > Czechia"),
        ],
    ),
    "inherit_timezone": (
        WORLD_GRAPH,
        [(NORTH, "Q70", CZ, 1), ("Q6", None, None, None), ("Q9", None, None, None)]
        + [("Q2", "Q71", "Q2", 0), ("Q3", "Q71", "Q2", 1), ("Q5", "Q71", "Q2", 2)]
        + [("Q7", "Q71", "Q2", 3), ("Q8", "Q71", "Q2", 3)],
    ),
    "extract_spec_cells": (
        WORLD_GRAPH | {"extract_specs": SPECS},
        [
            ("bounded", "Q5", 1, "people", None, 12.0, None, None),
            ("bounded", "Q5", 3, "where", None, None, 2.0, 1.0),
            ("open", "Q6", 1, "code", "B", None, None, None),
            ("open", "Q8", 2, "site", "http://a", None, None, None),
        ],
    ),
    "check_spec_ids": (
        WORLD_GRAPH | {"extract_specs": SPECS},
        [
            ("bounded", "country", CZ, True, 7),
            ("bounded", "root", CITY, True, 2),
            ("bounded", "root", "Q 1", False, 0),
            ("bounded", "level_class", "Q38911", True, 2),
            ("bounded", "field_property", "P1082", True, 6),
            ("bounded", "field_property", "P625", True, 4),
            ("open", "country", PL, True, 2),
            ("open", "field_property", "P281", True, 3),
            ("open", "field_property", "P856", True, 2),
            ("open", "field_property", "Q856", False, 0),
        ],
    ),
    "resolve_labels": (
        SMALL_GRAPH,
        [("a", "Á", "Á", "Ä", "cs"), ("b", " Bee", " Bee", " Bee", "en")]
        + [("c", "c", "c", "c", None), ("d", "d", "d", "De", None)],
    ),
    "entity_valued_fields": (
        SMALL_GRAPH,
        [("a", "P6", "b", "Á", " Bee"), ("a", "P6", "gone", "Á", "gone")]
        + [("b", "P6", "c", " Bee", "c")],
    ),
    "property_catalog": (
        SMALL_GRAPH,
        [
            ("X", "P17", 3, 4, 1, 2, 1.0),
            ("X", "P6", 2, 3, 1, 2, 2 / 3),
            ("X", "P1", 1, 1, 0, 1, 1 / 3),
            ("Y", "P17", 1, 2, 1, 2, 1.0),
            ("Y", "P6", 1, 1, 0, 1, 1.0),
            ("Y", "P1", 1, 1, 0, 1, 1.0),
        ],
    ),
    "label_coverage": (
        SMALL_GRAPH,
        [
            ("X", "cs", 1, 1, 1),
            ("X", "de", 1, 1, 1),
            ("X", "en-gb", 1, 1, 1),
            ("X", "en", 1, 0, 2),
        ]
        + [("Y", "en", 1, 0, 0)],
    ),
    "approx_hot_objects": (
        graph(
            {
                "a": {
                    "P1": ["hot"] * 5 + ["warm"] * 3,
                    "P2": ["hot", *map(str, range(991))],
                }
            }
        ),
        [("P1", "hot", 5, 1000)],
    ),
    "graph_as_of": (
        graph({"a": {"P1": ["kept", "kept", "gone", "gone", "late"]}})
        | {
            "graph_changes": [
                (change_id, june_datetime(day), june_datetime(30), op, "a", "P1", value)
                for change_id, day, op, value in [
                    *[
                        (1, 2, "remove", "gone"),
                        (2, 1, "add", "gone"),
                        (3, 15, "remove", "late"),
                    ],
                    *[
                        (4, 3, "remove", "tie"),
                        (5, 3, "add", "tie"),
                        (6, 4, "ping", "tie"),
                    ],
                ]
            ]
        },
        [("a", "P1", "kept", None), ("a", "P1", "late", None), ("a", "P1", "tie", 5)],
    ),
    "dedupe_conflicts": (
        RESPONSE_TABLES,
        [(1, "Q5", "lat", 2, "1.0"), (1, "Q5", "population", 2, None)],
    ),
    "region_counts": (
        RESPONSE_TABLES,
        [(1, "A", 3, 1, 1), (1, "B", 2, 2, 1), (2, "C", 1, 1, 0)],
    ),
    "unfetched_regions": (RESPONSE_TABLES, [(1, "C", 2, 5, None, june_datetime(2))]),
    "region_statistics": (
        records(
            "entity_id admin_level_1 population area_km2 elevation_m export_date",
            ("a", "North", 0, 1.5, 10.0),
            ("b", "North", 5, math.inf, 20.0),
            ("c", "", 9, None, math.nan),
            ("d", None, None, 2.0, None),
            ("e", "north", None, None, None),
            ("old", "North", 99, 9.0, 9.0, MAY),
        ),
        [
            ("XA", "region", "North", 2, 2, 5, 2.5, 1.5, 15.0),
            ("XA", "region", "", 2, 1, 9, 9.0, 2.0, None),
            ("XA", "region", "north", 1, 0, None, None, None, None),
            ("XA", "country", "", 5, 3, 14, 5.0, 3.5, 15.0),
        ],
    ),
    "largest_settlements": (
        records(
            "entity_id admin_level_1 population",
            *[(f"Q{number}", "North", 1) for number in range(1, 11)],
            *[
                ("Q99", "North", 30),
                ("a", "North", None),
                ("b", "", 7),
                ("c", "Waste", 0),
            ],
        ),
        [
            ("XA", "North", 1, "Q99", "n", 30, 0.75),
            ("XA", "Waste", 1, "c", "n", 0, None),
        ]
        + [
            ("XA", "North", rank, f"Q{number}", "n", 1, 0.025)
            for rank, number in enumerate([1, 10, 2, 3, 4, 5, 6, 7, 8], start=2)
        ],
    ),
    "coordinate_outliers": (
        records(
            "entity_id latitude longitude iso_code",
            *[(name, 50.0, 100.0) for name in "abcd"],
            *[("near", 58.9, 100.0), ("far", 59.1, 100.0), ("swapped", 100.0, 50.0)],
            *[
                ("half", math.nan, 1.0),
                ("none", None, math.inf),
                ("alone", 100.0, 50.0, "XB"),
            ],
        ),
        [
            ("XA", "far", "far"),
            ("XA", "swapped", "swapped"),
            ("XA", "half", "incomplete"),
        ]
        + [("XB", "alone", "out_of_range")],
    ),
    "export_diff": (
        MONTHLY_RECORDS,
        [
            ("XA", MAY, "returns", APRIL, "removed", None),
            ("XA", JULY, "returns", MAY, "added", None),
            ("XA", JULY, "stays", MAY, "changed", "name_local,area_km2"),
        ],
    ),
    "record_history": (
        MONTHLY_RECORDS,
        [
            ("XA", "stays", APRIL, JULY, "a", None, None),
            ("XA", "stays", JULY, None, "A", None, None),
            ("XA", "returns", APRIL, MAY, "b", None, None),
            ("XA", "returns", JULY, None, "b", None, None),
            ("XB", "stays", JUNE, None, "a", None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def started(request, spark, tmp_path_factory):
    """Run the selected queries concurrently, each on its own tables, and yield futures by name."""
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    queries, futures = all_queries(), {}
    with ThreadPoolExecutor(4) as pool:
        for name in query_names:
            data_dir = tmp_path_factory.mktemp(name)
            for table, rows in CASES[name][0].items():
                schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
                row_dicts = [
                    row if isinstance(row, dict) else dict(zip(schema.names, row))
                    for row in rows
                ]
                pq.write_table(
                    pa.Table.from_pylist(row_dicts, schema),
                    data_dir / f"{table}.parquet",
                )
            futures[name] = pool.submit(queries[name].run, spark, str(data_dir))
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(started, name):
    assert_rows(started[name].result(), CASES[name][1])
