"""Test that byte-range reads of a response match whole-file reads. All bodies are synthetic."""

import json
import random

import pytest

from placeloom.errors import StorageError
from placeloom.jobs.load import load_responses
from placeloom.jobs.normalize import normalize_responses
from placeloom.plans.normalization import region_counts, unfetched_regions
from placeloom.sources import document_parts
from placeloom.sources.responses import (
    describe_responses,
    read_response_files,
    scan_bindings,
)
from placeloom.sources.tables import read_table
from placeloom.storage.scratch import materialize
from tests.helpers import RUN_TIME, assert_rows, collect_rows, session_settings
from tests.test_responses import SPEC, make_response_body, save
from tests.work import work_of

EDGE_CASE_STRINGS = [
    '"',
    "\\",
    '\\"',
    "}",
    "{",
    "]",
    "[",
    "},{",
    '"}]}}',
    "é",
    "🙂",
    "\n",
    " ",
    "Q5",
    "1",
]


def split_size_settings(split_bytes: int) -> dict[str, str]:
    file_conf = {
        "maxPartitionBytes": split_bytes,
        "openCostInBytes": 0,
        "maxPartitionNum": 6,
    }
    return {f"spark.sql.files.{name}": str(value) for name, value in file_conf.items()}


def make_response_bodies() -> list[str]:
    rng = random.Random(1)

    def make_binding() -> object:
        if rng.random() < 0.15:
            return rng.choice(
                [{}, 5, None, "text", [{}, {}], {"lat": [{"value": "1"}]}]
            )
        text = "".join(rng.choices(EDGE_CASE_STRINGS, k=rng.randrange(5)))
        terms = {
            "settlement": f"Q{rng.randrange(30)}",
            "lat": "1",
            "lon": "2",
            "note}": text,
        }
        return {
            name: {"value": value}
            for name, value in terms.items()
            if rng.random() < 0.9
        }

    def make_document() -> str:
        ignored, bindings = (
            [make_binding() for _ in range(rng.choice([0, 1, 12]))] for _ in range(2)
        )
        results = [
            ("before", ignored),
            ("bindings", bindings),
            ("map", {"a": {}, "b": {"c": {}}}),
        ]
        top_level = [
            ("head", {"bindings": ignored}),
            ("results", dict(rng.sample(results, 3))),
        ]
        json_options = {
            "indent": rng.choice([None, 1]),
            "ensure_ascii": rng.random() < 0.5,
        }
        return json.dumps(dict(rng.sample(top_level, 2)), **json_options) + rng.choice(
            ["", "\r\n"]
        )

    def corrupt(text: str) -> str:
        pos = rng.randrange(len(text))
        return rng.choice(
            [text[:pos], text[:pos] + rng.choice('"{}[],\\') + text[pos + 1 :]]
        )

    valid_bodies = [make_document() for _ in range(40)]
    long_body = make_response_body(*[{"settlement": "Q1"}] * 30)
    edge_cases = [long_body + suffix for suffix in ("", "}", " x", long_body)] + [
        f"\ufeff{long_body}",
        f"[{long_body}]",
    ]
    edge_cases += [
        long_body.replace("}}, {", "}} {"),
        long_body.replace('"Q1"', "Q1"),
        "<html>" * 99,
        "}" * 300,
    ]
    return [
        *valid_bodies,
        *map(corrupt, valid_bodies),
        *edge_cases,
        make_response_body() + " " * 300,
        "",
    ]


@pytest.fixture(scope="module")
def answers(tmp_path_factory) -> tuple[str, list[str]]:
    input_dir = tmp_path_factory.mktemp("answers")
    bodies = make_response_bodies()
    files = {
        f"region=Q{number // 2}/{number}.json": text
        for number, text in enumerate(bodies)
    }
    return save(input_dir, files), bodies


@pytest.mark.parametrize(
    ("split_bytes", "part_bytes"), [(61, 1), (700, 200), (1 << 20, 150)]
)
def test_parts_reassemble_body_and_preserve_bindings(
    spark, answers, split_bytes, part_bytes
):
    input_dir, bodies = answers
    whole_df = materialize(read_response_files(spark, input_dir))
    with session_settings(spark, split_size_settings(split_bytes)):
        parts_df = read_response_files(spark, input_dir, part_bytes=part_bytes)
    parts_df = materialize(parts_df)
    reassembled = [""] * len(bodies)
    for row in parts_df.orderBy("body_part.number").collect():
        reassembled[row.response_id] += row.body_text or ""
    assert reassembled == bodies and parts_df.count() > 3 * len(bodies)
    for job in (scan_bindings, describe_responses):
        assert_rows(job(parts_df), collect_rows(job(whole_df)))


def test_job_results_match_for_stored_parts_and_whole_responses(
    spark, answers, tmp_path
):
    whole_df = materialize(read_response_files(spark, answers[0]))
    load_responses(spark, answers[0], str(tmp_path), part_bytes=200)
    parts_df = read_table(spark, str(tmp_path), "query_responses")
    for job in (region_counts, unfetched_regions):
        assert_rows(job(parts_df.union(parts_df)), collect_rows(job(whole_df)))
    expected = normalize_responses(whole_df, SPEC, str(tmp_path / "whole"), RUN_TIME)
    actual = normalize_responses(
        parts_df.union(parts_df), SPEC, str(tmp_path / "parts"), RUN_TIME
    )
    for table in ("records", "rejected_bindings", "stage_counts"):
        assert_rows(getattr(actual, table), collect_rows(getattr(expected, table)))
    agg_exprs = "count(DISTINCT response_id)", "sum(length(body_text))"
    unusable_totals = [
        result.unusable_responses.selectExpr(*agg_exprs)
        for result in (actual, expected)
    ]
    assert_rows(unusable_totals[0], collect_rows(unusable_totals[1]))


def test_large_response_is_split_across_rows_and_tasks(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(document_parts, "MAX_FRAME_BYTES", 2000)
    text = make_response_body(
        *[{"settlement": f"Q{number}"} for number in range(1, 60_001)]
    )
    input_dir = save(tmp_path, {"1.json": text, "2.json": text[:-1]})
    with session_settings(spark, split_size_settings(200_000)), work_of(
        spark
    ) as metrics:
        parts_df = materialize(read_response_files(spark, input_dir, part_bytes=50_000))
    assert parts_df.selectExpr("max(length(body_text))").first()[0] < 51_000
    assert metrics.largest_shuffle_read < 0.6 * 2 * text.count("}")
    terms_df = scan_bindings(parts_df).select("response_id", "binding_no", "term_value")
    assert_rows(terms_df, [(1, number, f"Q{number}") for number in range(1, 60_001)])


def test_oversized_non_response_document_raises_with_file_name(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(document_parts, "MAX_FRAME_BYTES", 100)
    input_dir = save(tmp_path, {"7.json": json.dumps(list(range(100)))})
    with pytest.raises(StorageError, match=r"7\.json"):
        read_response_files(spark, input_dir, part_bytes=50)
