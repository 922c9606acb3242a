"""Test sketch error bounds, and that graph samples are deterministic and transitively closed."""

import bisect
import math
from collections import Counter, defaultdict

from placeloom.jobs.sample import CONTEXT_LINKS, sample_graph
from placeloom.queries import graph_quality
from placeloom.queries import sql_parts as sql
from placeloom.sources.tables import Graph, read_graph
from tests.helpers import assert_rows, collect_rows


def test_property_cardinality(spark, data_dir, duck):
    exact_sql = "SELECT p, count(*), count(DISTINCT s), count(DISTINCT o) FROM triples GROUP BY p"
    estimates = sorted(
        collect_rows(graph_quality.approx_property_cardinality(spark, data_dir))
    )
    for estimate, exact in zip(
        estimates, sorted(duck.sql(exact_sql).fetchall()), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert all(
            abs(estimate[i] - exact[i]) <= max(2, 0.05 * exact[i]) for i in (2, 3)
        )


def test_numeric_quantiles(spark, data_dir, duck):
    exact_sql = f"""
        SELECT c.o, f.p, list_sort(list({sql.number("f.o")}))
        FROM (SELECT DISTINCT * FROM triples) f JOIN (SELECT DISTINCT * FROM triples) c USING (s)
        WHERE c.p = 'P17' AND f.p IN ('P1082', 'P2044', 'P2046') AND {sql.number("f.o")} IS NOT NULL
        GROUP BY c.o, f.p
    """
    exact = {
        (country, prop): values
        for country, prop, values in duck.sql(exact_sql).fetchall()
    }
    estimates = defaultdict(list)
    for *key, percentile, count, estimate in sorted(
        collect_rows(graph_quality.approx_numeric_quantiles(spark, data_dir))
    ):
        values, tolerance = exact[tuple(key)], 0.01 * count + 1
        min_rank = bisect.bisect_left(values, estimate) + 1
        max_rank = bisect.bisect(values, estimate)
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
        estimates[tuple(key)].append(estimate)
    assert estimates.keys() == exact.keys()
    assert all(
        len(quantiles) == 6 and quantiles == sorted(quantiles)
        for quantiles in estimates.values()
    )


def test_sample_is_ten_percent_of_entities_plus_transitive_closure(
    spark, data_dir, tmp_path
):
    graph = read_graph(spark, data_dir)
    triples, labels = (set(collect_rows(table)) for table in graph)
    sample_df = graph_quality.sample_test_graph(spark, data_dir)
    sampled_ids = {
        entity for entity, is_sampled, *_ in collect_rows(sample_df) if is_sampled
    }
    candidate_ids = {s for s, p, _ in triples if p == "P17"}
    assert sampled_ids <= candidate_ids
    assert abs(len(sampled_ids) - len(candidate_ids) / 10) <= 1.5 * math.sqrt(
        len(candidate_ids)
    )

    ids = set(sampled_ids)
    while (
        frontier := {o for s, p, o in triples if s in ids and p in CONTEXT_LINKS} - ids
    ):
        ids |= frontier
    triple_counts, label_counts = (
        Counter(row[0] for row in table) for table in (triples, labels)
    )
    expected = [
        (entity, entity in sampled_ids, triple_counts[entity], label_counts[entity])
        for entity in ids
    ]
    assert_rows(sample_df, expected)

    duplicated_graph = Graph(*[table.union(table).repartition(5) for table in graph])
    assert_rows(sample_graph(duplicated_graph, str(tmp_path)), expected)
    for stored_df, all_rows in zip(
        read_graph(spark, str(tmp_path)), (triples, labels), strict=True
    ):
        assert_rows(stored_df, [row for row in all_rows if row[0] in ids])
