"""Select a spec's settlements and administrative units, and resolve their containment hierarchy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)

from placeloom.operators.graph import (
    entity_classes_under,
    country_members,
    exclude_historical,
    facts,
    filter_facts,
    subjects,
)
from placeloom.operators.joins import skew_join
from placeloom.operators.labels import with_label
from placeloom.operators.ordering import number_rows
from placeloom.operators.sieve import filter_by_keys
from placeloom.operators.traversal import reachable_marks
from placeloom.plans.spec import Level, Spec
from placeloom.sources.tables import Graph
from placeloom.storage.scratch import checkpoint, materialize
from placeloom.storage.sizing import save_measured
from placeloom.vocabulary import COUNTRY, INSTANCE_OF


def select_settlements(
    triples: DataFrame, spec: Spec, anywhere: bool = False
) -> DataFrame:
    """Return the entities that match the spec's country, type and historical filters.

    Set ``anywhere`` to skip the country filter.
    """
    entities = (
        subjects(triples) if anywhere else country_members(triples, spec.country.id)
    )
    if spec.root_types:
        type_matches = (
            entity_classes_under(triples, spec.allowed_roots)
            .select("entity_id")
            .distinct()
        )
        entities = (
            type_matches
            if anywhere
            else type_matches.join(entities, "entity_id", "left_semi")
        )
    return (
        exclude_historical(entities, triples)
        if spec.filters.exclude_historical
        else entities
    )


def units(
    triples: DataFrame, levels: Sequence[Level], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return ``unit_id``, ``level_no`` and link ``p`` for each direct instance of a level's classes.

    ``extra_columns`` are passed through from the facts.
    """
    matching_levels = array(
        *[
            when(
                col("o").isin(list(level.classes)),
                struct(lit(level.number).alias("level_no"), lit(level.link).alias("p")),
            )
            for level in levels
        ]
    ).cast("array<struct<level_no: int, p: string>>")
    classes = [class_id for level in levels for class_id in level.classes]
    instances = filter_facts(triples, INSTANCE_OF, classes)
    units_df = instances.select(
        col("s").alias("unit_id"), inline(matching_levels), *extra_columns
    )
    return units_df.dropna().distinct()


def regions(triples: DataFrame, spec: Spec, level_numbers: Sequence[int]) -> DataFrame:
    """Return ``region_id`` and ``level_no`` for units that link directly to the spec's country."""
    levels = [spec.level(number) for number in level_numbers]
    all_units = save_measured(units(triples, levels), materialize)
    unit_ids = all_units.reduced(lambda df: df.select("unit_id").distinct())
    members = filter_facts(triples, COUNTRY, [spec.country.id]).selectExpr(
        "s AS unit_id"
    )
    country_units = all_units.frame.join(
        filter_by_keys(members, "unit_id", unit_ids), "unit_id", "left_semi"
    )
    return country_units.selectExpr("level_no", "unit_id AS region_id")


def list_regions(graph: Graph, spec: Spec, level_numbers: Sequence[int]) -> DataFrame:
    """Return a country's units with their labels, numbered in label order within each level."""
    country_regions = save_measured(regions(graph.triples, spec, level_numbers))
    labeled_regions = with_label(
        country_regions,
        graph.labels,
        "region_id",
        "region_label",
        spec.country.language,
    )
    return number_rows(
        checkpoint(labeled_regions), ["region_label", "region_id"], within=["level_no"]
    )


def ancestor_units(
    triples: DataFrame, levels: Sequence[Level], units_df: DataFrame
) -> DataFrame:
    """Pair each ``entity_id`` with every unit in ``units_df`` that is the entity or contains it."""
    saved_units = save_measured(units_df)
    seeds = saved_units.frame.selectExpr("p", "unit_id AS node", "unit_id AS mark")
    unit_marks = reachable_marks(
        facts(triples, *{level.link for level in levels}), seeds
    )
    pairs = unit_marks.selectExpr("p", "node AS entity_id", "mark AS unit_id")
    return skew_join(pairs, saved_units, ["p", "unit_id"]).drop("p")


def resolve_hierarchy(graph: Graph, spec: Spec) -> DataFrame:
    """Return the unit count and the first unit by name, per entity in the country and per level.

    Levels are resolved independently, so an entity with no district still gets its region.
    """
    all_units = save_measured(units(graph.triples, spec.levels))
    labeled_units = with_label(
        all_units, graph.labels, "unit_id", "unit_label", spec.country.language
    )
    unit_sort_key = struct("unit_label", "unit_id")
    aggregations = []
    for level in spec.levels:
        at_level = col("level_no") == level.number
        aggregations.append(
            struct(
                F.min(when(at_level, unit_sort_key)).alias("unit"),
                count_if(at_level).alias("count"),
            )
        )
    by_level = map_from_arrays(
        lit([level.number for level in spec.levels]), array(*aggregations)
    )
    units_by_entity = ancestor_units(graph.triples, spec.levels, labeled_units).groupBy(
        "entity_id"
    )
    return (
        country_members(graph.triples, spec.country.id)
        .join(units_by_entity.agg(by_level.alias("picks")), "entity_id", "left")
        .withColumn("level_no", explode(lit([level.number for level in spec.levels])))
        .selectExpr(
            "entity_id",
            "level_no",
            "picks[level_no].unit.unit_id AS unit_id",
            "picks[level_no].unit.unit_label AS unit_label",
            "coalesce(picks[level_no].count, 0) AS unit_count",
        )
    )
