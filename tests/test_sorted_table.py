"""Tests that sorted tables match a reference dict and that lookups skip irrelevant data."""

import random
from pathlib import Path

from placeloom.storage import sorted_files, sorted_table
from placeloom.storage.sorted_files import PAGE_ROWS, LookupKeys
from placeloom.storage.sorted_table import SortedTable
from tests.crashes import crash_before_commit
from tests.helpers import assert_rows, frame, session_settings
from tests.work import work_of

SCHEMA = "key string, part int, value int"
CHANGES_SCHEMA = f"{SCHEMA}, _deleted boolean"
EDGE_CASE_KEYS = [
    "",
    " ",
    "a'b",
    "a\\",
    "${a}",
    "é",
    "e\u0301",
    "🙂",
    "\uffff",
    "x" * 5000,
    "Q1",
]


def make_table(spark, path) -> SortedTable:
    return SortedTable(spark, str(path), SCHEMA, ["key", "part"])


def make_keys(spark, keys) -> LookupKeys:
    return LookupKeys(frame(spark, [(key,) for key in keys], "key string"))


def make_numbered_table(spark, path, row_count: int) -> SortedTable:
    table = make_table(spark, path)
    table.replace(
        spark.range(row_count).selectExpr(
            "'Q' || id AS key", "0 AS part", "id AS value"
        )
    )
    return table


def test_merges_and_compactions_match_reference_dict(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sorted_table, "RUNS_PER_COMPACTION", 3)
    rng = random.Random(1)
    table = make_table(spark, tmp_path)
    expected = {(key, part): 0 for key in EDGE_CASE_KEYS for part in range(3)}
    table.replace(frame(spark, [(*pk, 0) for pk in expected] * 2, SCHEMA))
    for step in range(1, 11):
        changes = {
            (rng.choice(EDGE_CASE_KEYS), rng.randrange(4)): rng.random() < 0.4
            for _ in range(9)
        }
        table.merge(
            frame(
                spark,
                [(*pk, step, is_deleted) for pk, is_deleted in changes.items()],
                CHANGES_SCHEMA,
            )
        )
        expected |= dict.fromkeys(changes, step)
        expected = {pk: value for pk, value in expected.items() if not changes.get(pk)}
        assert_rows(table.read(), [(*pk, value) for pk, value in expected.items()])

    monkeypatch.setattr(sorted_files, "PAGE_ROWS", 1)
    rows = [(*pk, value) for pk, value in expected.items()]
    reopened = make_table(spark, tmp_path)
    result_df = reopened.lookup(
        make_keys(spark, [*EDGE_CASE_KEYS[:-1], None, "absent", "é"])
    )
    assert_rows(result_df, [row for row in rows if row[0] != "Q1"])
    rows_in_ranges = [
        row for row in rows if row[0] <= "a'b" or "é" <= row[0] <= "\uffff"
    ]
    assert_rows(reopened.between([("", "a'b"), ("é", "\uffff")]), rows_in_ranges)
    assert len({Path(file).parent for file in reopened.read().inputFiles()}) <= 4


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    table = make_numbered_table(spark, tmp_path, 1)
    with crash_before_commit("first"):
        table.merge(frame(spark, [("Q0", 0, 5)], SCHEMA), "first")
    snapshot_df = table.read()
    for value in (6, 7):
        table.merge(frame(spark, [("Q0", 0, value)], SCHEMA), "first")
    assert_rows(snapshot_df, [("Q0", 0, 0)])
    assert_rows(table.read(), [("Q0", 0, 6)])
    assert_rows(table.merged("first"), [("Q0", 0, 6, False)])


def test_lookup_reads_one_page_per_key_without_shuffle(
    spark, tmp_path, as_if_large, monkeypatch
):
    table = make_numbered_table(spark, tmp_path, 600_000)
    lookup_ids = range(0, 600_000, 1000)
    monkeypatch.setattr(sorted_files, "KEYS_PER_SCAN", 550)
    keys = make_keys(spark, [f"Q{number}" for number in lookup_ids])
    with work_of(spark) as metrics:
        assert_rows(
            table.lookup(keys), [(f"Q{number}", 0, number) for number in lookup_ids]
        )
    assert (
        metrics.rows_read <= len(lookup_ids) * (PAGE_ROWS + 1)
        and metrics.rows_shuffled == 0
    )


def test_lookup_of_many_adjacent_keys_reads_only_matching_pages(spark, tmp_path):
    table = make_numbered_table(spark, tmp_path, 1_200_000)
    keys = LookupKeys(spark.range(500_000, 509_000).selectExpr("'Q' || id"))
    with work_of(spark) as metrics:
        assert_rows(table.lookup(keys).select("value"), zip(range(500_000, 509_000)))
    assert metrics.rows_read < 3 * keys.count


def test_bloom_filters_skip_pages_for_missing_keys(spark, tmp_path):
    table = make_numbered_table(spark, tmp_path, 50_000)
    keys = make_keys(spark, ["Q17x", "Q33x", "Q49x"])
    with work_of(spark) as metrics:
        assert_rows(table.lookup(keys), [])
    assert metrics.rows_read < PAGE_ROWS


def test_lookup_prunes_files_when_keys_exceed_collect_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sorted_files, "FILE_ROWS", 100)
    monkeypatch.setattr(sorted_files, "MAX_LISTED_KEYS", 2)
    keys = make_keys(spark, ["A", "Q0", "Q2500", "Q2501x", "Q999", "Z"])
    result_df = make_numbered_table(spark, tmp_path, 5000).lookup(keys)
    assert_rows(result_df.select("value"), [(0,), (2500,), (999,)])
    assert keys.listed is None and len(result_df.inputFiles()) <= 4


def test_join_based_lookup_avoids_full_table_shuffle(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(sorted_files, "MAX_LISTED_KEYS", 2)
    table = make_numbered_table(spark, tmp_path, 50_000)
    lookup_ids = range(0, 50_000, 100)
    keys = make_keys(spark, [f"Q{number}" for number in lookup_ids])
    bloom_filter_conf = {
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"
    }
    with session_settings(spark, bloom_filter_conf), work_of(spark) as metrics:
        assert_rows(table.lookup(keys).select("value"), zip(lookup_ids))
    assert metrics.rows_shuffled < 3 * len(lookup_ids)


def test_hot_key_is_split_across_files(spark, tmp_path, as_if_large):
    table = make_table(spark, tmp_path)
    table.replace(spark.range(3000).selectExpr("'hot' AS key", "id AS part"))
    result_df = table.lookup(make_keys(spark, ["hot"]))
    assert result_df.count() == 3000 and len(result_df.inputFiles()) == 3
