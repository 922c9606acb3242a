"""Test that the CLI dispatches to every job and maps failures to an exit code."""

import json
import os
import shutil
from pathlib import Path

import pytest

from placeloom.cli import main
from tests.helpers import read_csv_rows, list_part_files


@pytest.fixture
def tables(spark):
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


def command_name(value):
    return value[0] if isinstance(value, list) else ""


def write_spec_file(directory, country):
    fields = [
        {"field_name": "id", "property": "SUBJECT", "required": True},
        {"field_name": "people", "property": "P1082", "data_type": "integer"},
        {"field_name": "code", "property": "P281", "output_column": "PSČ č. 1"},
    ]
    output = {
        "file_path": "mine.csv",
        "delimiter": ";",
        "date_format": "%y%m",
        "null_value": "?",
    }
    content = {"country": {"qid": country, "language": "cs"}, "data_fields": fields}
    (directory / "spec.json").write_text(json.dumps(content | {"output": output}))
    return str(directory / "spec.json")


def test_export_from_spec_file(tables, tmp_path):
    options = [
        "--fields",
        "code",
        "--limit",
        "3",
        "--run-time",
        "2024-11-05",
        "--report",
    ]
    spec_path = write_spec_file(tmp_path, "Q213")
    assert main(["export", tables, str(tmp_path), "--spec", spec_path, *options]) == 0
    header, *rows = read_csv_rows(tmp_path / "mine.csv", separator=";")
    assert header == ["id", "PSČ č. 1", "export_date"]
    assert [row[2] for row in rows] == ["2411"] * 3 and all(row[1] for row in rows)
    assert "rows: 3" in (tmp_path / "mine.report.txt").read_text("utf-8")


def test_failures_return_exit_code_one(tables, tmp_path, caplog):
    assert main(["check", "--spec", "no_such_preset"]) == 1
    assert (
        main(
            [
                "export",
                tables,
                str(tmp_path),
                "--spec",
                write_spec_file(tmp_path, "Q404"),
            ]
        )
        == 1
    )
    assert "no_such_preset" in caplog.text and "no entity of Q404" in caplog.text


def test_list_and_check_commands(capsys):
    assert main(["list"]) == main(["check", "--spec", "british_towns"]) == 0
    stdout = capsys.readouterr().out
    assert (
        "slovakia" in stdout
        and "nearest_city: " in stdout
        and "`os_toid` string" in stdout
    )


@pytest.mark.parametrize(
    ("command", "output"),
    [
        (
            ["export-regions", "--spec", "czech_towns_by_region", "--waves", "1"],
            "waves",
        ),
        (["export-all"], "exports"),
        (["refresh", "--spec", "british_towns"], "gb_towns.csv"),
        (["publish", "--formats", "json,parquet"], "json"),
        (["register"], "."),
        (
            ["release", "--spec", "british_towns", "--formats", "csv.gz"],
            "place_records.parquet",
        ),
        (
            ["backfill", "--spec", "british_towns", "--dates", "2025-06-10"],
            "place_records.parquet",
        ),
        (["export-figures", "--spec", "british_towns"], "gb_towns.csv"),
        (["trends", "--spec", "czechia"], "."),
        (["sample", "--fraction", "0.5"], "triples.parquet"),
        (["query", "--name", "missing_counts"], "."),
    ],
    ids=command_name,
)
def test_jobs_with_table_input(tables, tmp_path, command, output):
    assert main([*command, tables, str(tmp_path)]) == 0
    assert list_part_files(tmp_path / output)


def test_stores_are_readable_by_downstream_commands(spark, tables, tmp_path):
    def run_command(command, source, *options):
        assert main([command, str(source), str(tmp_path / command), *options]) == 0
        return tmp_path / command

    def count_rows(path):
        return spark.read.parquet(str(path)).count()

    (tmp_path / "list.txt").write_text("Q213\nd\n")
    index_dir = run_command("index", tables)
    list_args = ["--list", str(tmp_path / "list.txt")]
    assert main(["update-index", tables, str(index_dir)]) == 0
    assert count_rows(run_command("find-ids", index_dir, *list_args)) > 2
    assert count_rows(
        run_command("find-names", index_dir, *list_args) / "matches.parquet"
    )
    assert count_rows(run_command("find-box", index_dir, "--box", "48,12,51,19"))
    export_dir = run_command(
        "export-box", index_dir, "--spec", "czechia", "--box", "48,12,51,19"
    )
    assert list((export_dir / "cz_settlements.csv").glob("part-*"))
    timeline_dir = run_command("timeline", tables, "--spec", "british_towns")
    assert count_rows(
        run_command("as-of", timeline_dir, "--moments", "2025-06-10T12:00")
    )
    decoded_dir = run_command("decode", run_command("encode", tables))
    shutil.copyfile(
        Path(tables) / "entity_labels.parquet", decoded_dir / "entity_labels.parquet"
    )
    assert (
        count_rows(
            run_command("compare", decoded_dir, "--earlier", tables)
            / "graph_changes.parquet"
        )
        == 0
    )


FACT_LINE = "<urn:Q1> <http://kg.example/prop/direct/P17> <urn:Q213> ."
RESPONSE_BODY = '{"results": {"bindings": [{"settlement": {"value": "Q1"}}]}}'


@pytest.mark.parametrize(
    ("command", "content", "output"),
    [
        (["load-dump", "--entity-iri", "urn:"], FACT_LINE, "triples.parquet/p=P17"),
        (["export-dump", "--entity-iri", "urn:", "--spec"], FACT_LINE, "mine.csv"),
        (["normalize", "--spec"], RESPONSE_BODY, "exports/run_id=1"),
        (
            ["load-answers", "--run-id", "4"],
            RESPONSE_BODY,
            "query_responses.parquet/run_id=4",
        ),
        (
            ["load-exports", "--separator", ";"],
            "entity_id;name_local\nQ1;x",
            "records.parquet",
        ),
        (["audit-dump"], FACT_LINE, "."),
        (["audit-exports"], "entity_id\nQ1", "."),
        (["follow-dump", "--entity-iri", "urn:"], FACT_LINE, "triples.parquet/p=P17"),
    ],
    ids=command_name,
)
def test_jobs_with_file_input(spark, tmp_path, command, content, output):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "file").write_text(content)
    spec_args = [write_spec_file(tmp_path, "Q213")] if command[-1] == "--spec" else []
    assert (
        main([*command, *spec_args, str(tmp_path / "in"), str(tmp_path / "out")]) == 0
    )
    assert list_part_files(tmp_path / "out" / output)


@pytest.mark.parametrize(
    ("command", "table", "output"),
    [
        (["follow-responses", "--spec", "czechia"], "query_responses", "records"),
        (["follow-graph", "--graph"], "graph_changes", "edits"),
        (
            ["follow-export", "--spec", "british_towns", "--graph"],
            "graph_changes",
            "records",
        ),
        (["follow-units", "--spec", "czechia", "--graph"], "graph_changes", "units"),
        (["follow-activity", "--graph"], "graph_changes", "counts"),
    ],
    ids=command_name,
)
def test_streaming_jobs(tables, tmp_path, command, table, output):
    (tmp_path / "in").mkdir()
    shutil.copyfile(
        Path(tables) / f"{table}.parquet", tmp_path / "in" / "first.parquet"
    )
    graph_args = [tables] if command[-1] == "--graph" else []
    assert (
        main([*command, *graph_args, str(tmp_path / "in"), str(tmp_path / "out")]) == 0
    )
    assert list((tmp_path / "out" / output).glob("*batch-0/part-*"))
