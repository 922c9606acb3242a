"""Data quality checks for graph defects that silently change extraction results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, count, count_if, expr, lit

from placeloom import vocabulary as v
from placeloom.operators.graph import (
    entity_classes_under,
    contained_entities,
    direct_instances,
    facts,
    known_entity_ids,
    subjects,
    property_values,
)
from placeloom.operators.joins import skew_join
from placeloom.operators.reachability import label_hierarchy
from placeloom.operators.traversal import ancestor_marks, build_seeds
from placeloom.plans.hierarchy import regions, select_settlements, units, ancestor_units
from placeloom.plans.spec import Spec
from placeloom.session import run_concurrently
from placeloom.sources.tables import Graph
from placeloom.storage.scratch import materialize

LINK_PROPERTIES = (
    v.COUNTRY,
    v.INSTANCE_OF,
    v.LOCATED_IN,
    v.SUBCLASS_OF,
    v.TIME_ZONE,
    v.HERITAGE_GRADE,
    v.HEAD_OF_GOVERNMENT,
)


def dangling_links(
    graph: Graph, properties: Sequence[str] = LINK_PROPERTIES
) -> DataFrame:
    """Find link targets with no triples or labels, with their referrer count and first referrer."""
    links = facts(graph.triples, *properties).distinct()
    targets = links.groupBy(
        col("p").alias("property"), col("o").alias("missing_id")
    ).agg(count("*").alias("referrer_count"), F.min("s").alias("first_referrer"))
    known_ids = known_entity_ids(*graph).toDF("missing_id")
    return targets.join(known_ids, "missing_id", "left_anti").select(*targets.columns)


def historical_leaks(triples: DataFrame) -> DataFrame:
    """Find places typed as dissolved only through a subclass, with the closest such class."""
    closest = (
        entity_classes_under(triples, [v.DISSOLVED_PLACE])
        .groupBy("entity_id")
        .agg(expr("min(struct(hops, class_id)) AS via"))
    )
    return closest.filter("via.hops > 0").select(
        "entity_id", "via.class_id", "via.hops"
    )


def country_conflicts(
    triples: DataFrame, country_class: str = v.SOVEREIGN_COUNTRY
) -> DataFrame:
    """Find entities located in a country they do not declare, which its export therefore omits."""
    countries = build_seeds(direct_instances(triples, [country_class]), v.LOCATED_IN)
    contained = ancestor_marks(facts(triples, v.LOCATED_IN), countries).selectExpr(
        "node AS entity_id", "mark AS country_id"
    )
    declared = property_values(triples, v.COUNTRY, "country_id")
    undeclared = contained.join(declared, ["entity_id", "country_id"], "left_anti")
    first_declared = declared.groupBy("entity_id").agg(
        F.min("country_id").alias("stated_country")
    )
    return skew_join(undeclared, first_declared, "entity_id", "left").selectExpr(
        "entity_id",
        "country_id",
        "IF(stated_country IS NULL, 'no_country', 'other_country') AS issue",
        "stated_country",
    )


def region_batch_gaps(triples: DataFrame, spec: Spec, level_no: int) -> DataFrame:
    """Find settlements that an export batched by one level's regions would miss or duplicate."""
    settlements, contained = run_concurrently(
        triples.sparkSession,
        lambda: select_settlements(triples, spec),
        lambda: contained_entities(
            triples, regions(triples, spec, [level_no]).select("region_id")
        ),
    )
    children = subjects(facts(triples, v.LOCATED_IN)).withColumn("is_child", lit(True))
    return (
        settlements.join(contained.groupBy("entity_id").count(), "entity_id", "left")
        .filter("count IS NULL OR count > 1")
        .join(children, "entity_id", "left")
        .selectExpr(
            "entity_id",
            "IF(count IS NULL, 'lost', 'repeated') AS issue",
            "coalesce(count, 0) AS region_count",
            "is_child IS NOT NULL AS has_parent",
        )
    )


def hierarchy_completeness(triples: DataFrame, spec: Spec) -> DataFrame:
    """Count a country's settlements by level coverage, and those with multiple units at a level."""
    settlements, ancestors = run_concurrently(
        triples.sparkSession,
        lambda: select_settlements(triples, spec),
        lambda: ancestor_units(triples, spec.levels, units(triples, spec.levels)),
    )
    level_numbers = [level.number for level in spec.levels]
    unit_counts = ancestors.groupBy("entity_id").agg(
        array(*[count_if(col("level_no") == number) for number in level_numbers]).alias(
            "units"
        )
    )
    level_flags = [
        expr(f"coalesce(units[{i}], 0) > 0 AS has_level_{number}")
        for i, number in enumerate(level_numbers)
    ]
    return (
        settlements.join(unit_counts, "entity_id", "left")
        .groupBy(*level_flags)
        .agg(
            expr("count(*) AS settlement_count"),
            expr("count_if(array_max(units) > 1) AS ambiguous_count"),
        )
    )


def validate_proposed_links(
    triples: DataFrame, proposed: DataFrame, properties: Sequence[str]
) -> DataFrame:
    """Check whether each distinct proposed link is implied by the graph or would create a cycle.

    Each link is checked independently against its own property's hierarchy. Reachability is
    resolved with interval labels, so the cost does not depend on the depth of the endpoints.
    """
    endpoints = {name: concat_ws(" ", "p", name) for name in ("s", "o")}
    edges = facts(triples, *properties).withColumns(endpoints)
    candidates = facts(proposed, *properties).selectExpr(
        "*", "s AS entity_id", "o AS parent_id"
    )
    bidirectional = candidates.withColumns(endpoints).selectExpr(
        "p AS property",
        "entity_id",
        "parent_id",
        "stack(2, s, o, true, o, s, false) AS (s, o, up)",
    )
    # Prune edges: a path can only use edges whose source is a proposed endpoint or an edge target.
    path_nodes = edges.selectExpr("o AS s").union(bidirectional.select("s")).distinct()
    labels = label_hierarchy(
        materialize(skew_join(edges, path_nodes, "s", "left_semi"))
    )
    return (
        labels.with_reach(bidirectional)
        .groupBy("property", "entity_id", "parent_id")
        .agg(
            expr("bool_or(reaches AND up) AS is_implied"),
            expr("bool_or(reaches AND NOT up) AS closes_cycle"),
        )
    )
