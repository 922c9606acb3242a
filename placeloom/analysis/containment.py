"""Rollups, value inheritance and paths over the "located in" hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, struct

from placeloom import vocabulary as v
from placeloom.functions.columns import exact_sum
from placeloom.functions.values import Form
from placeloom.operators.graph import (
    contained_entities,
    direct_instances,
    facts,
    min_property_values,
    subjects,
)
from placeloom.operators.joins import skew_join
from placeloom.operators.labels import with_label
from placeloom.operators.traversal import (
    NEAREST_VALUE,
    inner_edges,
    reachable_marks,
    spread,
)
from placeloom.plans.hierarchy import select_settlements
from placeloom.plans.spec import Spec
from placeloom.session import run_concurrently
from placeloom.sources.tables import Graph
from placeloom.storage.scratch import materialize
from placeloom.storage.sizing import Measured, save_measured


def population_rollup(graph: Graph, spec: Spec) -> DataFrame:
    """Aggregate settlement counts and population per unit of the spec's levels, in all countries.

    A settlement is counted once per ancestor unit, even if multiple paths lead to that unit.
    """
    triples = graph.triples
    units = direct_instances(
        triples, [name for level in spec.levels for name in level.classes]
    )
    settlements, contained = run_concurrently(
        triples.sparkSession,
        lambda: select_settlements(triples, spec, anywhere=True),
        lambda: contained_entities(triples, units),
    )
    populations = min_property_values(triples, v.POPULATION, Form.INTEGER, "population")
    totals = (
        skew_join(
            contained, settlements.join(populations, "entity_id", "left"), "entity_id"
        )
        .groupBy("unit_id")
        .agg(
            count("*").alias("settlement_count"),
            count("population").alias("populated_count"),
            exact_sum(col("population")).alias("population_sum"),
        )
    )
    labeled = with_label(
        units.toDF("unit_id"),
        graph.labels,
        "unit_id",
        "unit_label",
        spec.country.language,
    )
    return labeled.join(totals, "unit_id", "left").fillna(
        0, ["settlement_count", "populated_count"]
    )


def inherit_value(
    triples: DataFrame, source_property: str, output_col: str
) -> DataFrame:
    """Fill a sparse property from the entity itself or its nearest ancestor that has a value.

    Returns every entity that has a country, with the value, its ``source_id`` and the number of
    ``hops`` to that source.
    """
    direct_values = min_property_values(
        triples, source_property, Form.TEXT, output_col
    ).dropna()
    source = struct(col("entity_id").alias("source_id"), output_col)
    seeds = direct_values.select(
        lit(v.LOCATED_IN).alias("p"),
        col("entity_id").alias("node"),
        lit(source_property).alias("mark"),
        source.alias("value"),
    )
    inherited = reachable_marks(
        facts(triples, v.LOCATED_IN), seeds, NEAREST_VALUE
    ).select(
        col("node").alias("entity_id"), f"value.{output_col}", "value.source_id", "hops"
    )
    return subjects(facts(triples, v.COUNTRY)).join(inherited, "entity_id", "left")


def _init_paths(graph: Graph, countries: DataFrame, language: str) -> DataFrame:
    """Build a single-node path per place, with its next hop in ``next_id`` (null for countries)."""
    edges = facts(graph.triples, v.LOCATED_IN)
    seeds = countries.selectExpr(
        f"'{v.LOCATED_IN}' AS p", "entity_id AS node", "'country' AS mark"
    )
    distances = spread(inner_edges(edges), seeds).reduced(
        lambda marks: marks.selectExpr("node AS o", "hops")
    )
    candidates = skew_join(edges, distances, "o").selectExpr("s", "hops + 1", "o")
    roots = countries.selectExpr(
        "entity_id", "0 AS hops", "CAST(NULL AS STRING) AS next_id"
    )
    shortest = (
        roots.union(candidates)
        .groupBy("entity_id")
        .agg(expr("min(struct(hops, next_id)) AS way"))
    )
    return with_label(
        shortest, graph.labels, "entity_id", "path_labels", language
    ).selectExpr(
        "entity_id",
        "entity_id AS country_id",
        "way.*",
        "entity_id AS path_ids",
        "path_labels",
    )


def _extend_paths(paths: DataFrame, suffixes: Measured) -> DataFrame:
    """Extend each incomplete path with the suffix path that starts at its ``next_id``."""
    lookup = suffixes.reduced(
        lambda df: df.selectExpr("entity_id AS next_id", "struct(*) AS rest")
    )
    return skew_join(paths, lookup, "next_id").selectExpr(
        "entity_id",
        "rest.country_id",
        "hops",
        "rest.next_id",
        "concat(path_ids, '/', rest.path_ids) AS path_ids",
        "concat(path_labels, ' > ', rest.path_labels) AS path_labels",
    )


def admin_paths(
    graph: Graph,
    language: str = v.FALLBACK_LANGUAGE,
    country_class: str = v.SOVEREIGN_COUNTRY,
) -> DataFrame:
    """Return each place's shortest containment path to a country, breaking ties by smallest ID.

    Paths of internal nodes are built by pointer jumping, doubling in length on each iteration.
    Leaf nodes, which are far more numerous, get their parent's path in a single final join.
    """
    countries = direct_instances(graph.triples, [country_class])
    initial_paths = materialize(_init_paths(graph, countries, language))
    parent_ids = initial_paths.selectExpr("next_id AS entity_id").distinct()
    internal = save_measured(
        initial_paths.join(parent_ids, "entity_id", "left_semi"), open="count(next_id)"
    )
    while internal.metrics["open"]:
        extended = internal.frame.filter("next_id IS NULL").unionByName(
            _extend_paths(internal.frame, internal)
        )
        internal = save_measured(extended, open="count(next_id)")
    return _extend_paths(initial_paths, internal).drop("next_id")
