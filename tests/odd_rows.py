"""Edge-case rows to inject into the sample tables.

All data is synthetic, including the corrupted text. Rows are sampled from small value pools with
a fixed seed, so they collide and produce cycles, ties, duplicates and conflicting values.
"""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from placeloom.sources.tables import SCHEMAS

PLACES = [f"Q9{number}" for number in range(60)]
COUNTRIES = ["Q213", "Q213", "Q145", "Q183", "Q36", "Q214", "Q21", "", "Q90"]
ROOTS = ["Q515", "Q3957", "Q532", "Q262166", "Q5084", "Q1115575", "Q5195043"]
UNIT_CLASSES = [
    "Q38911",
    "Q548611",
    "Q5153984",
    "Q3336843",
    "Q48091",
    "Q1221156",
    "Q58000010",
]
SUBCLASSES = [f"Q8{number}" for number in range(12)]
NUMBERS = [
    *(
        "0",
        "-0",
        "12.9",
        "-12.9",
        "+12",
        " 7 ",
        ".5",
        "5.",
        "1e3",
        "999.9",
        "1000",
        "1000.5",
    ),
    *(
        "9999.9",
        "10000",
        "1e30",
        "9223372036854775807",
        "-9223372036854775808",
        "1e999",
    ),
    *(
        "9007199254740993",
        "",
        " ",
        "1,500",
        "NaN",
        "inf",
        "1d",
        "0x10",
        "12\n",
        "\t3",
        "１２",
    ),
]
TEXTS = [
    *(
        "",
        " ",
        "a",
        "A",
        " a ",
        "Z",
        "N/A",
        "NULL",
        "-",
        "#1",
        '"',
        'say "hi"',
        "a,b",
        "a;b",
    ),
    *(
        "a\\",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "é",
        "e\u0301",
        "\uffee",
        "\U0001f3d8",
        "Q90",
        "007",
    ),
]
VALUES = {
    "P625": [
        *(
            "Point(15 50)",
            "Point(14 50)",
            "Point(16 49.5)",
            "Point(-6.0 49.9)",
            "Point(2 55.8)",
        ),
        *(
            "Point(400 -100)",
            "Point(.5 5e1)",
            "Point(1e999 1)",
            "Point(1  2)",
            "Point(1 2)\n",
        ),
        *("point(1 2)", "Point(1 2 3)", "Point(1)", ""),
    ],
    "P1082": NUMBERS,
    "P2044": NUMBERS[:14],
    "P2046": NUMBERS[20:] + NUMBERS[:6],
    "P571": [
        "0885-01-01",
        "-0500-01",
        "-12000-01",
        "+1200-00",
        "885",
        "c. 1348",
        "1234567890-1",
    ],
    "P856": [
        "https://plzeň.example",
        "a+b://x",
        "http://",
        "file:///a",
        "a.example",
        " http://a",
    ],
    "P281": TEXTS,
    "P421": ["", "Q71", "Q72", "_:b1"],
    "P17": COUNTRIES,
    "P31": [*ROOTS, *ROOTS, *UNIT_CLASSES, *SUBCLASSES, "Q19730508"],
    "P131": [*PLACES, "Q58001001", "Q213", "Q404", ""],
}
DOUBLES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 1e-7, 12345678.0, 0.1]
POSITIONS = [
    *(
        (50.0, 15.0),
        (50.0, 15.0),
        (50.01, 15.0),
        (49.99, 15.0),
        (15.0, 50.0),
        (90.0, 0.0),
    ),
    *(
        (90.0, 77.0),
        (0.0, 180.0),
        (0.0, -180.0),
        (0.0, 179.995),
        (0.0, 0.0),
        (-0.0, 0.0),
    ),
    *((91.0, 0.0), (None, 15.0), (math.nan, 15.0), (math.inf, math.nan), (None, None)),
]
_BASE_TIME = datetime(2025, 6, 15, tzinfo=UTC)


def _make_fact(draw: random.Random) -> dict:
    if draw.random() < 0.03:
        parents = [*SUBCLASSES, *ROOTS, "Q19730508"]
        return {"s": draw.choice(SUBCLASSES), "p": "P279", "o": draw.choice(parents)}
    predicate = draw.choice([*VALUES, "P17", "P31", "P625"])
    return {
        "s": draw.choice(PLACES),
        "p": predicate,
        "o": draw.choice(VALUES[predicate]),
    }


def _triples(draw: random.Random) -> list[dict]:
    chain = [*(f"Q7{number:03}" for number in range(20)), "Q58001001"]
    edges = [
        {"s": child, "p": "P131", "o": parent} for child, parent in pairwise(chain)
    ]
    return [_make_fact(draw) for _ in range(1000)] + edges


def _make_entity_labels(draw: random.Random) -> list[dict]:
    return [
        {"id": entity, "lang": language, "label": draw.choice(TEXTS)}
        for entity in (*PLACES, *SUBCLASSES, "Q71", "Q405")
        for language in draw.sample(["cs", "en", "de", "en-gb", "EN"], 2)
    ]


def _make_graph_changes(draw: random.Random) -> list[dict]:
    fact_pool = [_make_fact(draw) for _ in range(150)]
    rows = []
    for number in range(400):
        changed_at = _BASE_TIME + timedelta(
            microseconds=draw.choice([-1, 0, 1, 3600 * 10**6])
        )
        delay = timedelta(
            hours=1, microseconds=draw.choice([-1, 0, 1, 10**12, -(10**12)])
        )
        kind = draw.choice(["add", "add", "remove", "ADD", "touch"])
        change = {
            "changed_at": changed_at,
            "received_at": changed_at + delay,
            "change_kind": kind,
        }
        rows.append({"change_id": -1 - number, **change, **draw.choice(fact_pool)})
    return rows


def _make_dump_lines(draw: random.Random) -> list[dict]:
    entity_iri = "<http://kg.example/entity/{}>".format
    subjects = [*map(entity_iri, ("Q90", "Q91", "Q91", "Q", "P5")), "_:b1", "<a b>"]
    predicates = [
        "<http://kg.example/prop/direct/P281>",
        "<http://vocab.example/rdf-schema#label>",
    ]
    objects = [
        *(
            entity_iri("Q92"),
            entity_iri("L1"),
            "_:b.1",
            '""',
            '""@cs',
            '"a . # b"@en-GB',
            '"a"@',
            '"open',
        ),
        *(
            r'"\\u0041"',
            r'"\u005Cn"',
            r'"\U0001F3D8\t\b\f\r\n\"\'"@cs',
            r'"\x41"',
            r'"\u00"',
        ),
        '"1"^^<http://vocab.example/schema#int>',
    ]
    parts = (
        subjects,
        [*predicates, "<urn:p>"],
        objects,
        [".", ".", ". # note", "", ". ."],
    )
    lines = [
        draw.choice([" ", "\t", ""]).join(map(draw.choice, parts)) for _ in range(400)
    ]
    return [
        {"line_id": -1 - number, "file_name": "odd.nt", "line_text": text}
        for number, text in enumerate([*lines, "", " \t", " # note"])
    ]


def _make_binding(draw: random.Random) -> dict:
    pools = {
        "settlement": [
            *(f"http://kg.example/entity/{q}" for q in PLACES[:6]),
            "FAQ91",
            "t1",
            "",
        ],
        "settlementLabel": TEXTS,
        "type": ["http://kg.example/entity/Q515", "town", ""],
        "typeLabel": ["city", "FAQ1", "village", ""],
        "lat": [*NUMBERS[:8], "x"],
        "lon": [*NUMBERS[:8], ""],
        "population": NUMBERS,
        "Population": ["1"],
        "postal_code": TEXTS,
        "website": VALUES["P856"],
        "inception": VALUES["P571"],
        "admin1Label": TEXTS,
    }
    terms = {
        name: {"type": "literal", "value": draw.choice(pool)}
        for name, pool in pools.items()
    }
    terms[draw.choice(list(terms))] = {"type": "literal"}
    return {name: term for name, term in terms.items() if draw.random() < 0.93}


def _make_query_responses(draw: random.Random) -> list[dict]:
    rows = []
    for number in range(60):
        bindings = [_make_binding(draw) for _ in range(draw.randrange(9))] + [
            {}
        ] * draw.randrange(2)
        body = json.dumps(
            {"results": {"bindings": bindings}}, indent=draw.choice([None, 1])
        )
        malformed = [None, "", "null", body[:-1], body + " x", body + body, f"[{body}]"]
        malformed.append('{"results": {"bindings": {}}}')
        rows.append(
            {
                "response_id": -1 - number,
                "run_id": -draw.randrange(1, 6),
                "region_id": draw.choice([None, "", "Q1", "Q2", "Q3", "Q4"]),
                "attempt": 1,
                "http_status": draw.choice([None, 200, 500]),
                "fetched_at": _BASE_TIME + timedelta(days=draw.randrange(2)),
                "body_text": body if draw.random() < 0.6 else draw.choice(malformed),
            }
        )
    return rows


def _make_place_records(draw: random.Random) -> list[dict]:
    def make_values() -> dict:
        return {
            "name_local": draw.choice(TEXTS),
            "name_en": draw.choice([None, "Dorná-Ud", *TEXTS]),
            "settlement_type": draw.choice([None, "", "city", "city", "City", "town"]),
            **dict(zip(("latitude", "longitude"), draw.choice(POSITIONS), strict=True)),
            "population": draw.choice([None, 0, 0, -5, 5, 5, 70]),
            "elevation_m": draw.choice(DOUBLES),
            "area_km2": draw.choice(DOUBLES),
            "postal_code": draw.choice([None, *TEXTS]),
            "founded_year": draw.choice([None, -500, 0, 1348]),
            "admin_level_1": draw.choice([None, "", " ", "a", "A"]),
            "admin_level_2": draw.choice([None, "", "b"]),
            "admin_level_3": draw.choice([None, *TEXTS]),
        }

    rows = []
    export_months = {"YA": (1, 2, 4, 6), "y/b=%": (2, 5), "007": (3,), "": (3, 4)}
    for iso_code, months in export_months.items():
        for entity in PLACES[: 30 if iso_code == "YA" else 3]:
            state = make_values()
            for month in months:
                state = state | dict(
                    draw.sample(sorted(make_values().items()), draw.randrange(3))
                )
                export = {"iso_code": iso_code, "export_date": date(2025, month, 1)}
                if draw.random() < 0.8:
                    rows.append({"entity_id": entity, **state, **export})
    return rows


def _make_extract_specs(draw: random.Random) -> list[dict]:
    def make_level(level_no: int) -> dict:
        classes = draw.choice(
            [None, [], [None, *UNIT_CLASSES[:3]], UNIT_CLASSES[2:], ["Q515"]]
        )
        predicate = draw.choice(["P131", "P131", "P17"])
        return {"level_no": level_no, "property": predicate, "classes": classes}

    def make_field() -> dict:
        return {
            "field_name": draw.choice([None, "a", "b"]),
            "property": draw.choice([None, *VALUES, "P1082", "P625"]),
            "data_type": draw.choice([None, "integer", "float", "year", "url"]),
            "required": draw.choice([None, False, False, False, False, True]),
        }

    return [
        {
            "spec_name": f"odd/{number}",
            "country_id": draw.choice(["Q21", "Q90", "", "Q214"]),
            "lang": draw.choice(["cs", "en", "en-gb"]),
            "root_types": draw.choice(
                [None, [], [*ROOTS[::-1], None, "Q515"], SUBCLASSES]
            ),
            "include_types": draw.choice([None, [], [None, *ROOTS[:4], "Q81"]]),
            "exclude_historical": draw.choice([None, True, False]),
            "min_population": draw.choice([None, None, None, 0]),
            "max_population": draw.choice([None, None, None, 1000]),
            "bounding_box": draw.choice(
                [None, [1], [0, None, 1, 1], [49.5, 0, 60, 15]]
            ),
            "batch_level": draw.choice([None, None, None, 1, 4]),
            "admin_levels": [None, *map(make_level, (1, 1, 2, 4))],
            "data_fields": [
                make_field(),
                None,
                make_field(),
                make_field(),
                make_field(),
            ],
        }
        for number in range(30)
    ]


def _make_label_changes(draw: random.Random) -> list[dict]:
    timestamps = [datetime(2025, 6, day, tzinfo=UTC) for day in (2, 3, 10, 30)]
    return [
        {
            "change_id": -number,
            "changed_at": draw.choice(timestamps),
            "received_at": draw.choice(timestamps),
            "change_kind": draw.choice(["set", "set", "remove", "alias"]),
            "id": draw.choice(PLACES),
            "lang": draw.choice(["cs", "en", "de"]),
            "label": draw.choice([None, *TEXTS]),
        }
        for number in range(1, 200)
    ]


_UNITS = {
    "U1": ("length", 0.0),
    "U2": ("area", 1e300),
    "U3": ("length", None),
    "U4": (None, 2.0),
}
_UNITS |= {"U5": ("length", 0.5), "U6": ("area", 1e4), "U7": ("area", math.nan)}


def _make_measure_units(draw: random.Random) -> list[dict]:
    return [
        {"unit_id": unit, "dimension": dimension, "si_factor": si_factor}
        for unit, (dimension, si_factor) in _UNITS.items()
    ]


def _make_quantity_statements(draw: random.Random) -> list[dict]:
    return [
        {
            "statement_id": -number,
            "s": draw.choice(PLACES),
            "p": draw.choice(["P1082", "P2044", "P2046"]),
            "amount": draw.choice(NUMBERS),
            "unit_id": draw.choice([None, None, "unlisted", *_UNITS]),
            "statement_rank": draw.choice(
                ["preferred", *["normal"] * 4, "deprecated", "Normal"]
            ),
            "as_of": draw.choice(
                [None, date(1900, 1, 1), date(2020, 2, 29), date(2021, 3, 1)]
            ),
        }
        for number in range(1, 900)
    ]


_ROW_GENERATORS = {
    "label_changes": _make_label_changes,
    "measure_units": _make_measure_units,
    "quantity_statements": _make_quantity_statements,
    "triples": _triples,
    "entity_labels": _make_entity_labels,
    "graph_changes": _make_graph_changes,
    "dump_lines": _make_dump_lines,
    "query_responses": _make_query_responses,
    "place_records": _make_place_records,
    "extract_specs": _make_extract_specs,
}
_TABLES_WITHOUT_DUPLICATES = (
    "dump_lines",
    "place_records",
    "export_files",
    "extract_specs",
    "measure_units",
)


def inject_edge_case_rows(source: Path, target: Path, seed: int = 1) -> None:
    """Copy a data directory, appending edge-case rows and duplicates of some of them."""
    draw = random.Random(seed)
    for name in SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        rows = _ROW_GENERATORS[name](draw) if name in _ROW_GENERATORS else []
        if name not in _TABLES_WITHOUT_DUPLICATES:
            rows += draw.sample(rows, len(rows) // 5)
        combined = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(combined, target / f"{name}.parquet")
