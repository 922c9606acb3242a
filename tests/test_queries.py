"""Every ready-to-run query that has SQL returns what DuckDB computes from that SQL."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from placeloom.plans import inheritance
from placeloom.queries.catalog import all_queries
from tests.helpers import assert_rows, get_physical_plan, session_settings

QUERIES = all_queries()
DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
}


def assert_matches_duckdb(result, duck, name):
    expected = duck.sql(QUERIES[name].sql)
    assert result.columns == expected.columns
    assert [DUCKDB_TYPES[kind] for _, kind in result.dtypes] == list(
        map(str, expected.types)
    )
    assert "Python" not in get_physical_plan(result)
    rows = expected.fetchall()
    assert rows, "an empty result would prove nothing"
    assert_rows(result, rows)


@pytest.fixture(scope="class")
def started(request, spark, data_dir):
    """The selected queries, run a few at a time, since one alone leaves most cores idle."""
    tests = [test for test in request.session.items if test.cls is request.cls]
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(QUERIES[name].run, spark, data_dir) for name in names}
        pool.shutdown(cancel_futures=True)


class TestWithDefaultSettings:
    @pytest.mark.parametrize(
        "name", [name for name, query in QUERIES.items() if query.sql]
    )
    def test_query_equals_its_sql(self, started, duck, name):
        assert_matches_duckdb(started[name].result(), duck, name)


@pytest.mark.parametrize(
    "name",
    [
        "extract_country",
        "extract_all_specs",
        "admin_paths",
        "nearest_city",
        "export_diff",
    ],
)
def test_result_is_the_same_without_broadcasts(
    spark, data_dir, duck, as_if_large, name
):
    assert_matches_duckdb(QUERIES[name].run(spark, data_dir), duck, name)


@pytest.mark.parametrize(
    "name", ["extract_class_list_levels", "extract_resume_regions"]
)
def test_result_is_the_same_if_only_tiny_tables_are_broadcast(
    spark, data_dir, duck, name
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert_matches_duckdb(QUERIES[name].run(spark, data_dir), duck, name)


def test_result_is_the_same_from_the_country_s_own_containers(
    spark, data_dir, duck, monkeypatch
):
    monkeypatch.setattr(inheritance, "MANY_LINKS", 0)
    monkeypatch.setattr(inheritance, "MANY_LINKS_PER_MEMBER", 0)
    assert_matches_duckdb(
        QUERIES["extract_entities"].run(spark, data_dir), duck, "extract_entities"
    )


@pytest.mark.parametrize(
    "name", ["coerce_values", "graph_as_of", "stream_change_counts"]
)
def test_result_is_the_same_in_another_time_zone_and_without_ansi(
    spark, data_dir, duck, name
):
    settings = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.ansi.enabled": "false",
    }
    with session_settings(spark, settings):
        assert_matches_duckdb(QUERIES[name].run(spark, data_dir), duck, name)


def test_every_query_is_documented():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert not [
        name for name, q in QUERIES.items() if f"| `{name}` | {q.purpose} |" not in text
    ]
