"""Test the entity, spatial and name indexes and the encoded graph against naive implementations."""

import random
import unicodedata
from bisect import bisect_left
from collections import defaultdict
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from placeloom.errors import StorageError
from placeloom.functions.curve import curve_position, curve_ranges
from placeloom.indexes import names as name_index
from placeloom.indexes.entities import EntityStore
from placeloom.indexes.names import NameIndex
from placeloom.indexes.points import PointIndex
from placeloom.indexes.terms import EncodedGraph
from placeloom.jobs.search import index_graph, match_names, update_indexes
from placeloom.operators.graph import facts
from placeloom.operators.traversal import transitive_closure
from placeloom.queries import graph_steps, lookups
from placeloom.queries import sql_parts as sql
from placeloom.queries.settings import SEARCH_TERMS
from placeloom.sources.tables import read_graph, read_table
from placeloom.storage import sorted_files
from placeloom.storage.scratch import materialize
from tests.crashes import crash_before_commit
from tests.helpers import (
    assert_rows,
    make_edits,
    frame,
    make_graph,
    list_part_files,
    collect_rows,
)
from tests.work import work_of


def column(spark, values):
    return frame(spark, [(value,) for value in values], "value string")


def make_label_changes(spark, *edits):
    rows = [
        (day, datetime(2025, 6, day, tzinfo=UTC), None, *rest) for day, *rest in edits
    ]
    return frame(spark, rows, "label_changes")


def test_entity_lookup_reads_similar_row_count_in_10x_larger_store(
    spark, sample_dir, tmp_path
):
    rows_read = []
    for scale in ("sf0.01", "sf0.1"):
        graph = read_graph(spark, str(Path(sample_dir).with_name(scale)))
        store = EntityStore(spark, str(tmp_path / scale))
        store.store(graph)
        ids_df = materialize(
            graph.triples.select("s").distinct().orderBy(F.hash("s")).limit(100)
        )
        with work_of(spark) as metrics:
            result_df = store.describe(ids_df)
        expected = collect_rows(graph.triples.join(ids_df, "s").distinct())
        assert_rows(result_df.filter("row_kind = 'fact'").drop("row_kind"), expected)
        rows_read.append(metrics.rows_read)
    assert (
        rows_read[1] < 1.5 * rows_read[0] and rows_read[1] < graph.triples.count() / 15
    )


def test_entity_point_and_name_indexes_share_directory_and_reflect_edits(
    spark, tmp_path
):
    town = {"P625": "Point(15 50)", "P281": "", "P131": "Q9", "cs": "Žleb", "en": ""}
    index_dir = str(tmp_path)
    ids_df = column(spark, ["Q1", "Q1", "q1", "Q9", None])
    index_graph(make_graph(spark, {"Q1": town}), index_dir)
    absent = [("q1", "absent", "", ""), ("Q9", "absent", "", "")]
    unchanged = [("Q1", "fact", "P281", ""), ("Q1", "fact", "P131", "Q9"), *absent]
    before = [("Q1", "fact", "P625", "Point(15 50)"), ("Q1", "label", "cs", "Žleb")]
    assert_rows(EntityStore(spark, index_dir).describe(ids_df), unchanged + before)

    point_edits = [
        (1, "remove", "Q1", "P625", "Point(15 50)"),
        (2, "add", "Q1", "P625", "Point(1 2)"),
    ]
    for _ in range(2):
        renames_df = make_label_changes(spark, (1, "set", "Q1", "cs", "Brod"))
        update_indexes(make_edits(spark, point_edits), renames_df, index_dir)
    after = [("Q1", "fact", "P625", "Point(1 2)"), ("Q1", "label", "cs", "Brod")]
    assert_rows(EntityStore(spark, index_dir).describe(ids_df), unchanged + after)
    assert_rows(
        PointIndex(spark, index_dir).within((0, 0, 90, 90)),
        [("Q1", "Point(1 2)", 2.0, 1.0)],
    )
    matches_df = NameIndex(spark, index_dir).search(column(spark, ["zleb", "BRO"]))
    assert_rows(matches_df, [("BRO", "Q1", "cs", "Brod", "prefix")])


def test_lookup_raises_when_directory_has_no_index(spark, tmp_path):
    with pytest.raises(StorageError, match="nothing has been stored"):
        EntityStore(spark, str(tmp_path)).describe(column(spark, ["Q1"]))


def test_curve_ranges_cover_every_point_in_bounding_box(spark):
    rng = random.Random(1)

    def random_degrees() -> float:
        return rng.choice(
            [0.0, -90.0, 90.0, 180.0, -1e9, 1e-9, rng.uniform(-200, 200), 45.0]
        )

    points = [(random_degrees(), random_degrees()) for _ in range(2000)]
    points += [(50 + rng.random() / 1e4, 15 + rng.random() / 1e4) for _ in range(2000)]
    points_df = frame(spark, points, "latitude double, longitude double")
    indexed_points = collect_rows(
        points_df.select("*", curve_position(struct("latitude", "longitude")))
    )
    for max_ranges in (1, 5, 48) * 40:
        (south, north), (west, east) = map(sorted, zip(*rng.choices(points, k=2)))
        ranges = curve_ranges((south, west, north, east), max_ranges)
        bounds = [bound for curve_range in ranges for bound in curve_range]
        assert 1 <= len(ranges) <= max_ranges and bounds == sorted(bounds)
        positions_in_bbox = [
            pos
            for lat, lon, pos in indexed_points
            if south <= lat <= north and west <= lon <= east
        ]
        assert all(
            any(low <= pos <= high for low, high in ranges) for pos in positions_in_bbox
        )
    assert curve_ranges((1, 170, 2, -170)) == []


def test_bounding_box_lookup_matches_full_scan_and_prunes_files(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(sorted_files, "FILE_ROWS", 100)
    index = PointIndex(spark, str(tmp_path))
    index.store(read_table(spark, data_dir, "triples"))
    scan_rows = collect_rows(graph_steps.filter_bbox(spark, data_dir))
    assert_rows(index.within((47.5, 12.0, 51.5, 19.0)), scan_rows)

    *_, south, west = min(scan_rows)
    result_df = index.within((south, west, south + 0.2, west + 0.2))
    expected = [
        row
        for row in scan_rows
        if south <= row[2] <= south + 0.2 and west <= row[3] <= west + 0.2
    ]
    assert_rows(result_df, expected)
    assert len(result_df.inputFiles()) < len(list_part_files(tmp_path)) / 10
    assert_rows(index.within((2, 2, 1, 1)), [])


def tokenize(text: str) -> list[str]:
    unaccented = [
        char
        for char in unicodedata.normalize("NFD", text)
        if unicodedata.category(char) != "Mn"
    ]
    normalized = "".join(unaccented).lower()
    return "".join(
        char if char.isalpha() or char.isdecimal() else " " for char in normalized
    ).split()


def brute_force_matches(queries, labels) -> list[tuple]:
    """Return the best match per query and entity, checking all labels that prefix-match the last query token."""
    tokens_by_label = {label: tokenize(label) for *_, label in labels}
    postings = sorted(
        {(token, *row) for row in labels for token in tokens_by_label[row[2]]}
    )
    candidates = defaultdict(list)
    for query, query_tokens in (
        (query, tokenize(query)) for query in set(queries) if tokenize(query)
    ):
        start, end = (
            bisect_left(postings, (query_tokens[-1] + suffix,))
            for suffix in ("", "\U0010ffff")
        )
        for _, entity_id, lang, label in postings[start:end]:
            label_tokens = tokens_by_label[label]
            if all(
                any(token.startswith(prefix) for token in label_tokens)
                for prefix in query_tokens
            ):
                rank = (label_tokens != query_tokens) + (
                    not set(query_tokens) <= set(label_tokens)
                )
                candidates[query, entity_id].append((rank, lang, label))
    best_matches = {key: min(matches) for key, matches in candidates.items()}
    return [
        (*key, *match[1:], ("equal", "words", "prefix")[match[0]])
        for key, match in best_matches.items()
    ]


def test_name_search_matches_brute_force_for_all_exported_names(spark, data_dir, duck):
    labels = duck.sql(f"FROM {sql.edited_labels()} WHERE label <> ''").fetchall()
    names = [
        name for (name,) in duck.sql("SELECT name_local FROM place_records").fetchall()
    ]
    expected = brute_force_matches([*names, *SEARCH_TERMS], labels)
    assert {row[-1] for row in expected} == {"equal", "words", "prefix"}
    assert_rows(lookups.match_name_list(spark, data_dir), expected)


@pytest.mark.parametrize("few_stems", [0, 64])
def test_name_search_returns_same_matches_for_scan_and_lookup(
    spark, tmp_path, monkeypatch, few_stems
):
    monkeypatch.setattr(name_index, "FEW_STEMS", few_stems)
    long_name = "llanfairpwllgwyngyll"
    labels = [("a", "cs", "Dolní Ves"), ("a", "de", "Ves, dolni"), ("b", "cs", "Dolní")]
    labels += [
        ("b", "en", "Ves"),
        ("c", "cy", long_name),
        ("d", "ja", "かずかご村"),
        ("e", "en", "?!"),
    ]
    queries = [
        "DOLNÍ ves",
        "ves dol",
        "d do dol",
        "ves",
        long_name[:18],
        long_name[:17] + "x",
        "かす",
    ]
    queries += ["", "?!", "ves x"]
    index = NameIndex(spark, str(tmp_path))
    index.store(frame(spark, labels * 2, "entity_labels"))
    result = match_names(
        index, column(spark, [*queries, *queries, None]), str(tmp_path)
    )
    assert_rows(result.matches, brute_force_matches(queries, labels))
    assert_rows(result.unmatched, [("",), ("?!",), ("ves x",), (long_name[:17] + "x",)])


def test_name_index_handles_late_duplicate_and_interrupted_label_changes(
    spark, tmp_path
):
    index = NameIndex(spark, str(tmp_path))
    queries_df = column(spark, ["old", "new", "late"])
    index.store(make_graph(spark, {"a": {"cs": "Old"}, "b": {"cs": "Old"}}).labels)
    edits_df = make_label_changes(
        spark, (5, "set", "a", "cs", "New"), (6, "remove", "b", "cs", None)
    )
    with crash_before_commit("/names/"):
        index.apply_changes(edits_df)
    assert_rows(
        index.search(queries_df).select("entity_id", "label"),
        [("a", "Old"), ("b", "Old")],
    )
    index.apply_changes(edits_df)
    files_before = list_part_files(tmp_path)
    index.apply_changes(
        edits_df.union(make_label_changes(spark, (1, "set", "b", "cs", "Late")))
    )
    index.apply_changes(make_label_changes(spark, (2, "set", "a", "cs", "Late")))
    assert list_part_files(tmp_path) == files_before
    assert_rows(index.search(queries_df).select("entity_id", "label"), [("a", "New")])


def test_term_ids_are_unique_and_stable_and_round_trip(spark, data_dir, duck):
    rows = collect_rows(lookups.encode_graph_terms(spark, data_dir))
    added_sql = "SELECT 2, s, p, o FROM graph_changes WHERE change_kind = 'add'"
    expected = duck.sql(
        f"SELECT unnest([1, 2]), * FROM triples UNION {added_sql}"
    ).fetchall()
    assert sorted(row[:4] for row in rows) == sorted(expected)
    term_id_pairs = {pair for row in rows for pair in zip(row[1:4], row[4:])}
    assert len(dict(term_id_pairs)) == len(term_id_pairs)
    assert sorted(term_id for _, term_id in term_id_pairs) == list(
        range(1, len(term_id_pairs) + 1)
    )


def test_encoded_graph_load_is_atomic_and_idempotent(spark, tmp_path, as_if_large):
    first_batch = [("a", "P1", ""), ("a", "P1", "P1")]
    second_batch = [("a", "P1", ""), ("A", "P1", "a ")]
    store = EncodedGraph(spark, str(tmp_path))
    store.load(frame(spark, first_batch * 2, "triples"))
    with crash_before_commit("/ids/"):
        store.load(frame(spark, second_batch, "triples"))
    assert_rows(store.decode(store.facts()), first_batch)
    store.load(frame(spark, second_batch, "triples"))
    files_before = list_part_files(tmp_path)
    store.load(frame(spark, first_batch + second_batch, "triples"))
    assert list_part_files(tmp_path) == files_before
    assert_rows(store.decode(store.facts()), {*first_batch, *second_batch})
    assert_rows(store.dictionary(), [("", 1), ("P1", 2), ("a", 3), ("A", 4), ("a ", 5)])


def test_encoded_transitive_closure_matches_unencoded_and_shuffles_less(
    spark, sample_dir, tmp_path
):
    triples_df = read_table(spark, sample_dir, "triples")
    store = EncodedGraph(spark, str(tmp_path))
    store.load(triples_df)
    closures, shuffle_bytes = [], []
    for edges_df in map(
        materialize, (facts(triples_df, "P131").distinct(), store.facts("P131"))
    ):
        with work_of(spark) as metrics:
            closures.append(materialize(transitive_closure(edges_df)))
        shuffle_bytes.append(metrics.bytes_shuffled)
    assert_rows(
        store.decode(closures[1], closures[1].columns[:3]), collect_rows(closures[0])
    )
    assert shuffle_bytes[1] < 0.9 * shuffle_bytes[0]
