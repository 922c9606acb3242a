"""Reading and cleaning saved answers. The broken bodies here are made up for the tests."""

import json

import pytest
from pyspark.sql.functions import array_size, col

from placeloom.jobs.load import load_responses
from placeloom.jobs.normalize import normalize_responses
from placeloom.plans import presets
from placeloom.plans.normalization import region_counts, unfetched_regions
from placeloom.plans.spec import Country, Spec
from placeloom.sources import responses as source
from placeloom.sources.documents import parse_bindings
from placeloom.sources.responses import read_response_files, scan_bindings
from placeloom.sources.tables import read_table
from tests.helpers import (
    RUN_TIME,
    assert_rows,
    read_csv_rows,
    frame,
    list_part_files,
    collect_rows,
)

SPEC = Spec(Country("Q1", "cs"), (presets.ID, presets.COORDINATES, presets.POPULATION))


def make_response_body(*bindings, indent=None):
    terms = [
        {name: {"value": value} for name, value in binding.items()}
        for binding in bindings
    ]
    return json.dumps({"results": {"bindings": terms}}, indent=indent)


def test_only_one_complete_document_is_usable(spark):
    whole = make_response_body({"a": "1"}, {})
    unusable = [
        None,
        "",
        "<html>",
        "null",
        "{}",
        '{"results": {"bindings": {}}}',
        whole[:-1],
    ]
    unusable += [
        whole + tail
        for tail in (" x", "}", "]", whole, f",{whole}", ',{"is_end":true}]')
    ]
    unusable += [f"[{whole}]", whole.replace('"', "'"), whole.replace('"1"', "NaN")]
    sizes = {
        whole: 2,
        f"\n{whole}\n": 2,
        make_response_body(): 0,
        '{"results": {"bindings": [5, {"a": 1}]}}': 2,
    }
    bodies = frame(spark, [(text,) for text in [*sizes, *unusable]], "text string")
    for variables in (None, ["a"]):
        found = bodies.select(
            "text", array_size(parse_bindings(col("text"), variables))
        )
        assert dict(collect_rows(found)) == sizes | dict.fromkeys(unusable)


def test_folder_of_documents_is_read_in_name_order(spark, tmp_path):
    (tmp_path / "b.json").write_text(make_response_body({}, {"x": 'é "\n'}, indent=2))
    (tmp_path / "a.json").write_text(make_response_body({"X": ""}))
    (tmp_path / "c.json").write_text(make_response_body({"x": "lost"})[:-3])
    terms = scan_bindings(read_response_files(spark, str(tmp_path)))
    shown = terms.select("response_id", "binding_no", "variable_name", "term_value")
    assert_rows(shown, [(1, 1, "X", ""), (2, 2, "x", 'é "\n')])


def test_first_valid_binding_is_exported_and_everything_else_accounted_for(
    spark, tmp_path
):
    place = {"settlement": "http://kg.example/entity/Q5", "lat": "0", "lon": "1"}
    bodies = {
        (1, 7): make_response_body(
            {"settlement": "Q5", "lat": "0"}, place | {"lon": "east"}
        ),
        (2, 7): "Too many requests",
        (3, 7): make_response_body(
            place | {"population": "12.9"}, place | {"population": "1"}
        ),
        (4, 8): make_response_body(place),
    }
    rows = [(*key, None, 1, 200, RUN_TIME, text) for key, text in bodies.items()]
    responses = frame(spark, rows + rows, "query_responses")
    result = normalize_responses(responses, SPEC, str(tmp_path), RUN_TIME)

    assert read_csv_rows(tmp_path / "exports" / "run_id=7") == [
        ["entity_id", "latitude", "longitude", "population", "export_date"],
        ["Q5", "0.0", "1.0", "12", "2025-07-01"],
    ]
    rejected = [(1, 1, 7, "Q5", "latitude,longitude"), (1, 2, 7, "Q5", "longitude")]
    assert_rows(result.rejected_bindings, rejected)
    assert_rows(result.unusable_responses.select("body_text"), [("Too many requests",)])
    assert_rows(result.stage_counts, [(7, 3, 1, 4, 2, 1, 1), (8, 1, 0, 1, 0, 0, 1)])


def test_a_repeated_run_replaces_all_its_outputs_and_no_other_run_s(spark, tmp_path):
    valid = {"settlement": "Q5", "lat": "0", "lon": "1"}
    invalid = {"settlement": "Q6"}

    def normalize(run, *bodies):
        rows = [
            (number, run, None, 1, 200, RUN_TIME, text)
            for number, text in enumerate(bodies)
        ]
        responses = frame(spark, rows, "query_responses")
        return normalize_responses(responses, SPEC, str(tmp_path), RUN_TIME)

    normalize(1, make_response_body(valid, invalid), "timed out")
    normalize(2, make_response_body(valid, invalid), "timed out")
    result = normalize(1, make_response_body())
    assert_rows(result.stage_counts, [(1, 1, 0, 0, 0, 0, 0), (2, 2, 1, 2, 1, 0, 1)])
    assert_rows(result.rejected_bindings.select("run_id"), [(2,)])
    assert_rows(result.unusable_responses.select("run_id"), [(2,)])
    assert [path.name for path in (tmp_path / "exports").glob("run_id=*")] == [
        "run_id=2"
    ]


def test_a_run_writes_only_its_own_rows_and_a_repeated_one_only_its_range(
    spark, tmp_path
):
    def normalize(run, text):
        responses = frame(
            spark, [(1, run, None, 1, 200, RUN_TIME, text)], "query_responses"
        )
        return normalize_responses(responses, SPEC, str(tmp_path), RUN_TIME)

    normalize(1, "timed out")
    first = set(list_part_files(tmp_path))
    normalize(2, "timed out")
    normalize(1000, "timed out")
    assert first < set(list_part_files(tmp_path)) and not list(
        tmp_path.glob(".replaced/*/*.parquet")
    )
    result = normalize(1000, make_response_body())
    assert first < set(list_part_files(tmp_path))
    assert_rows(result.unusable_responses.select("run_id"), [(1,), (2,)])
    assert_rows(
        result.stage_counts.select("run_id", "unusable_count"),
        [(1, 1), (2, 1), (1000, 0)],
    )


def save(folder, bodies):
    for name, text in bodies.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_folders_tell_run_region_and_order(spark, tmp_path):
    one = make_response_body({"settlement": "Q5"})
    both = make_response_body({"settlement": "Q5"}, {"settlement": "Q6"})
    bodies = {
        "run=7/region=Q1/12.json": both,
        "run=7/region=Q2/answer-3.json": one,
        "run=7/region=Q 3%2F/20.json": "",
        "run_8/region_Q1/page10.json": one,
        "run_8/region_Q2/page10.json": one[:-1],
        "run_8/page9.json": both,
    }
    store = str(tmp_path / "store")
    loaded = load_responses(spark, save(tmp_path / "in", bodies), store)
    assert_rows(
        region_counts(loaded),
        [(7, "Q1", 2, 2, 1), (7, "Q2", 1, 1, 1), (8, "Q1", 1, 1, 0)],
    )
    missing = unfetched_regions(loaded).select(
        "run_id", "region_id", "last_response_id"
    )
    assert_rows(missing, [(7, "Q 3/", 20), (8, "Q2", 3)])

    again = load_responses(
        spark, save(tmp_path / "run=7", {"2.json": f" {one}\r\n"}), store
    )
    assert_rows(
        source.describe_responses(again),
        [
            (2, 7, None, len(one) + 3, True, 1),
            (1, 8, None, len(both), True, 2),
            (2, 8, "Q1", len(one), True, 1),
            (3, 8, "Q2", len(one) - 1, False, None),
        ],
    )


def test_many_runs_share_folders_and_are_still_replaced_one_by_one(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("placeloom.jobs.load.MAX_RUN_FOLDERS", 2)
    store, stored = tmp_path / "store", {}
    for number, runs in enumerate([[0, 1], range(1, 9), [3]], start=1):
        folder = save(
            tmp_path / f"in{number}", {f"run={run}/{number}.json": "{}" for run in runs}
        )
        loaded = load_responses(spark, folder, str(store))
        stored |= {run: (run, number, "{}") for run in runs}
        for table in (loaded, read_table(spark, str(store), "query_responses")):
            assert_rows(
                table.select("run_id", "response_id", "body_text"), stored.values()
            )
            assert table.columns == loaded.columns
    assert len(list((store / "query_responses.parquet").glob("*=*"))) == 2


@pytest.mark.parametrize("top", ["region_answers", "run-2025"])
def test_the_top_folder_s_name_does_not_hide_the_folders_inside(spark, tmp_path, top):
    folder = save(
        tmp_path / top,
        {
            "run=1/region=Q1/10.json": make_response_body(),
            "run=2/20.json": make_response_body(),
        },
    )
    found = read_response_files(spark, folder).select(
        "response_id", "run_id", "region_id"
    )
    assert_rows(found, [(10, 1, "Q1"), (20, 2, None)])


def test_a_stray_file_is_left_out_and_renumbers_nothing(spark, tmp_path, caplog):
    names = ["run=1/2.json", "run=2/30.json", "run=2/31.json", "run=2/notes.txt"]
    found = read_response_files(
        spark, save(tmp_path, dict.fromkeys(names, make_response_body()))
    )
    assert_rows(found.select("run_id", "response_id"), [(1, 2), (2, 30), (2, 31)])
    assert "run=2/notes.txt" in caplog.text
