"""Parsing and loading dumps. The damaged lines here are made up for the tests."""

import gzip

from placeloom.jobs.load import export_from_dump, load_dump
from placeloom.plans import presets
from placeloom.plans.spec import Country, Spec
from placeloom.sources.graph_store import match_patterns, write_facts
from placeloom.sources.ntriples import Namespaces, audit_dump, parse_lines
from placeloom.sources.tables import read_graph
from tests.helpers import (
    RUN_TIME,
    assert_rows,
    read_csv_rows,
    frame,
    get_physical_plan,
    collect_rows,
    session_settings,
)

S = "<http://kg.example/entity/Q1>"
P = "<http://kg.example/prop/direct/P2>"
LABEL_IRI = "<http://vocab.example/rdf-schema#label>"


def parse(spark, lines, column):
    parsed = parse_lines(frame(spark, [(line,) for line in lines], "line_text string"))
    return dict(collect_rows(parsed.select("line_text", column)))


def test_lines_are_judged_by_the_grammar(spark):
    by_kind = {
        "skipped": ["", " \t", "# note", f"  # {S} {P} {S} ."],
        "fact": [
            f"{S}{P}{S}.",
            f'\t{S}\t{P}\t"a # b"\t.\t# note . "',
            f"{S} {P} _:b.1.",
            f'{S} {P} "a"@en .\r',
            rf'<http://kg.example/entity/\u00511> {P} "a" .',
        ],
        "label": [f'{S} {LABEL_IRI} ""@en-GB-1996 .'],
        "other": [
            f'_:é {P} "a" .',
            f'{S} {LABEL_IRI} "no language" .',
            f'{S} <http://kg.example/prop/direct/P> "a" .',
            f'<http://kg.example/entity/Q1x> {P} "a" .',
        ],
        "malformed": [
            f"{S} {P} {S}",
            f"{S} {P} {S} . .",
            f'{S} {P} "open .',
            f'{S} {P} "a"b" .',
            rf'{S} {P} "\x" .',
            rf'{S} {P} "\u12" .',
            rf"{S} {P} <urn:a\n> .",
            f"{S} {P} <http://a b> .",
            f'{S} {P} "a"@ .',
            f'{S} {P} "a"@en^^<urn:t> .',
            f"{S} _:p {S} .",
            f'"a" {P} {S} .',
            f"{S} {P} 12 .",
            f"{S} {P} {S} .\n{S} {P} {S} .",
        ],
    }
    expected = {line: kind for kind, lines in by_kind.items() for line in lines}
    assert parse(spark, expected, "row_kind") == expected


def test_objects_are_decoded_exactly_once(spark):
    contents = {
        S: "Q1",
        r"<http://a.example/\u00E9>": "http://a.example/é",
        "_:b1": "_:b1",
        '" 1 "^^<urn:int>': " 1 ",
        '"http://kg.example/entity/Q1"': "http://kg.example/entity/Q1",
        r'"\t\b\n\r\f\"\'\\"': "\t\b\n\r\f\"'\\",
        r'"\\u0041 \u005Cn \\\u0041"': "\\u0041 \\n \\A",
        r'"\U0001F3D8\uD83C\uDFD8\U00000041"': "\U0001f3d8\U0001f3d8A",
        r'"\uFEFF\U0000FEFF\u0000\uFFFE"': "\ufeff\ufeff\x00\ufffe",
        r'"\uD800 \U0000DC00 \U00110000"': "\ufffd \ufffd \ufffd",
        '"' + r"a\n" * 50_000 + '"': "a\n" * 50_000,
    }
    expected = {f"{S} {P} {term} .": content for term, content in contents.items()}
    assert parse(spark, expected, "content") == expected


def test_second_load_replaces_the_store_and_damage_is_set_aside(spark, tmp_path):
    dump = tmp_path / "dump"
    store = tmp_path / "store"
    dump.mkdir()
    (dump / "a.nt").write_text(
        f'{S} {P} "x" .\r\n{S} {LABEL_IRI} "Žleb"@cs .\n{S} {P}\n', "utf-8"
    )
    (dump / "b.nt.gz").write_bytes(
        gzip.compress(f'{S} {P} "x" .\n{S} {P} "" .\n'.encode())
    )
    for _ in range(2):
        load_dump(spark, str(dump), str(store))
    graph = read_graph(spark, str(store))
    assert_rows(graph.triples, [("Q1", "P2", "x"), ("Q1", "P2", "")])
    assert_rows(graph.labels, [("Q1", "cs", "Žleb")])
    assert_rows(
        spark.read.parquet(str(store / "malformed_lines.parquet")),
        [("a.nt", f"{S} {P}")],
    )


def test_audit_numbers_the_lines_of_a_file_that_many_tasks_read(spark, tmp_path):
    sound = f'{S} {P} "x" .\n'
    (tmp_path / "a.nt").write_text(
        sound * 700 + "\n" + f"{S} {P}\n" + sound * 300 + f"{S}\n"
    )
    (tmp_path / "b.nt").write_text(sound * 2)
    (tmp_path / "c.nt").write_text(sound + S)
    settings = {
        "spark.sql.files.maxPartitionBytes": "5000",
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(spark, settings):
        assert_rows(
            audit_dump(spark, str(tmp_path)),
            [
                ("a.nt", 1003, 1000, 0, 0, 1, 2, 702),
                ("b.nt", 2, 2, 0, 0, 0, 0, None),
                ("c.nt", 2, 1, 0, 0, 0, 1, 2),
            ],
        )


def test_export_from_a_dump_with_its_own_namespaces(spark, tmp_path):
    dump = tmp_path / "dump"
    dump.mkdir()
    (dump / "a.nt").write_text(
        '<urn:e:Q5> <urn:p:P17> <urn:e:Q1> .\n<urn:e:Q5> <urn:n> "b"@cs .\n'
    )
    (dump / "b.nt").write_text(
        '<urn:e:Q5> <urn:n> "a"@cs .\n<urn:e:Q5> <urn:n> ""@cs .\n'
    )
    spec = Spec(Country("Q1", "cs"), (presets.ID, presets.local_name_field("cs")))
    namespaces = Namespaces("urn:e:", "urn:p:", "urn:n")
    export = export_from_dump(
        spark, str(dump), spec, str(tmp_path / "out"), RUN_TIME, namespaces
    )
    assert read_csv_rows(export.path)[1:] == [["Q5", "a", "2025-07-01"]]


def test_patterns_read_only_the_folders_of_their_properties(spark, tmp_path):
    triples = frame(
        spark, [("a", "P1", "x"), ("a", "P1", "y"), ("a", "P2", "x")], "triples"
    )
    stored = write_facts(triples, str(tmp_path))
    for path in (tmp_path / "triples.parquet" / "p=P2").glob("part-*"):
        path.write_text("made-up damage that only a read of this folder would notice")
    matches = match_patterns(stored, [("P1", "x"), ("P1", None), ("P3", None)])
    assert_rows(matches.select("pattern_no", "o"), [(1, "x"), (2, "x"), (2, "y")])
    assert "PartitionFilters" in get_physical_plan(matches)


def test_subfolders_are_loaded_and_audited_under_their_own_names(spark, tmp_path):
    fact = '<http://kg.example/entity/Q1> <http://kg.example/prop/direct/P1> "{}" .\n'.format
    dump = tmp_path / "my dump"
    (dump / "sub+1" / "day=2").mkdir(parents=True)
    (dump / "a.nt").write_text(fact("top"))
    # Made up for the test: a line that is cut off.
    (dump / "sub+1" / "day=2" / "a.nt").write_text(fact("nested") + "<http://kg\n")
    stored = load_dump(spark, str(dump), str(tmp_path / "store"))
    assert_rows(stored.triples.select("o"), [("top",), ("nested",)])
    audit = audit_dump(spark, str(dump)).select(
        "file_name", "line_count", "first_malformed_id"
    )
    assert_rows(audit, [("a.nt", 1, None), ("sub+1/day=2/a.nt", 2, 2)])
