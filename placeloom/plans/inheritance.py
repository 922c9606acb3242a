"""Resolve the values that entities inherit from their classes and containing units.

This is the only iterative stage of an extraction, and it traverses only classes and places that
contain other places. The result has one row per link target ``(p, o)``, so the entities need
just a single join regardless of hierarchy depth.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substr, when

from placeloom.functions.columns import quoted
from placeloom.operators.graph import facts, filter_facts
from placeloom.operators.joins import skew_join
from placeloom.operators.labels import with_label
from placeloom.operators.traversal import (
    SMALLEST_VALUE,
    ancestor_edges,
    inner_edges,
    spread,
)
from placeloom.plans.hierarchy import regions, units
from placeloom.plans.spec import Spec
from placeloom.session import run_concurrently
from placeloom.sources.tables import FACT_COLUMNS, Graph, create_literal_df
from placeloom.storage.files import is_unpartitioned_by
from placeloom.storage.scratch import materialize, materialize_partitioned
from placeloom.storage.sizing import Measured, measure_with_counts, save_measured
from placeloom.vocabulary import COUNTRY, INSTANCE_OF, LOCATED_IN, SUBCLASS_OF

TYPE = "_type"
REGION = "_region"
LEVEL_PREFIX = "_level_"
# Types are encoded as a zero-padded rank followed by the name, so min() selects the best rank.
RANK_DIGITS = 6
# Restrict the traversal to the country's ancestors once the graph's containment links reach both
# thresholds: in total and per entity in the country. Otherwise traversing all containers is cheaper.
MANY_LINKS = 5_000_000
MANY_LINKS_PER_MEMBER = 10


def level_column_name(level_no: int) -> str:
    """Return the name of the inherited column that holds a level's unit name."""
    return f"{LEVEL_PREFIX}{level_no}"


def type_name_column() -> Column:
    """Return the inherited type's name without its rank prefix."""
    return substr(TYPE, lit(RANK_DIGITS + 1))


def _requires_type(spec: Spec) -> bool:
    return bool(spec.root_types) or any(
        field.source == INSTANCE_OF for field in spec.fields
    )


def containment_properties(spec: Spec) -> list[str]:
    """Return the properties traversed to find units. Regions always use "located in"."""
    properties = {level.link for level in spec.levels if level.classes}
    return sorted(properties if spec.batch_level is None else properties | {LOCATED_IN})


def inheritance_properties(spec: Spec) -> list[str]:
    """Return the properties through which an entity inherits values."""
    return containment_properties(spec) + (
        [INSTANCE_OF] if _requires_type(spec) else []
    )


def _subclass_properties(spec: Spec) -> list[str]:
    return [SUBCLASS_OF] if spec.root_types else []


def transitive_properties(spec: Spec) -> list[str]:
    """Return the properties that are traversed transitively."""
    return _subclass_properties(spec) + containment_properties(spec)


def hierarchy_properties(spec: Spec) -> list[str]:
    """Return the properties whose facts determine the inherited values."""
    properties = {SUBCLASS_OF} if spec.root_types else {INSTANCE_OF}
    if containment_properties(spec):
        properties |= {INSTANCE_OF, *containment_properties(spec)}
    return sorted(properties if spec.batch_level is None else properties | {COUNTRY})


def lazily_resolved_properties(spec: Spec) -> list[str]:
    """Return the properties whose targets are resolved only once they are referenced."""
    return (
        containment_properties(spec)
        if spec.root_types
        else inheritance_properties(spec)
    )


def _split_hierarchy_facts(
    triples: DataFrame, spec: Spec
) -> tuple[DataFrame, DataFrame]:
    """Return the facts that define classes and units, and the facts that locate places."""
    classes = [class_id for level in spec.levels for class_id in level.classes]
    countries = [] if spec.batch_level is None else [spec.country.id]
    return (
        facts(triples, *_subclass_properties(spec)).union(
            filter_facts(triples, INSTANCE_OF, classes)
        ),
        facts(triples, *containment_properties(spec)).union(
            filter_facts(triples, COUNTRY, countries)
        ),
    )


def select_structural_facts(triples: DataFrame, spec: Spec) -> DataFrame:
    """Return the facts that determine what descendants of their subject would inherit."""
    class_facts, location_facts = _split_hierarchy_facts(triples, spec)
    return class_facts.union(location_facts)


def find_hierarchy_edit_subjects(
    edits: DataFrame, spec: Spec, known_targets: DataFrame
) -> DataFrame:
    """Return the subjects of edits that may change inherited values. Other edits affect one entity.

    ``known_targets`` holds the targets of ``lineage.resolve_lineage`` from before the edits.
    """
    class_edits, location_edits = _split_hierarchy_facts(edits, spec)
    moved_targets = (
        location_edits.select("s")
        .distinct()
        .join(known_targets.selectExpr("o AS s"), "s", "left_semi")
    )
    added_links = facts(edits, *lazily_resolved_properties(spec)).filter("holds")
    links_to_new_targets = skew_join(
        added_links, known_targets, ["p", "o"], "left_anti"
    )
    return (
        class_edits.select("s")
        .union(moved_targets)
        .union(links_to_new_targets.select("s"))
    )


def inherited_columns(spec: Spec) -> list[str]:
    """Return the names of the inherited value columns."""
    return [TYPE, REGION, *[level_column_name(level.number) for level in spec.levels]]


def inherited_schema(spec: Spec) -> str:
    """Return the DDL schema of ``Inheritance.values``."""
    return ", ".join(
        f"{quoted(name)} string" for name in ("p", "o", *inherited_columns(spec))
    )


def _root_classes(triples: DataFrame, spec: Spec) -> DataFrame:
    """Return the allowed roots ranked in spec order. Without roots, each class is its own root."""
    if spec.root_types or not _requires_type(spec):
        ranked_roots = [
            (root, f"{rank:0{RANK_DIGITS}}")
            for rank, root in enumerate(spec.allowed_roots)
        ]
        return create_literal_df(
            triples.sparkSession, ranked_roots, "node string, rank string"
        )
    referenced_classes = facts(triples, INSTANCE_OF).selectExpr("o AS node").distinct()
    return referenced_classes.withColumn("rank", lit("0" * RANK_DIGITS))


def build_type_seeds(triples: DataFrame, spec: Spec) -> DataFrame:
    """Build ``(p, mark, node, rank)`` seeds for the classes whose names are inherited."""
    return _root_classes(triples, spec).selectExpr(
        f"'{TYPE}' AS p", f"'{TYPE}' AS mark", "*"
    )


def build_unit_seeds(found: DataFrame) -> DataFrame:
    """Convert ``hierarchy.units`` rows to the column layout of ``build_type_seeds``."""
    extra_columns = [
        name for name in found.columns if name not in ("p", "level_no", "unit_id")
    ]
    return found.selectExpr(
        "p", f"concat('{LEVEL_PREFIX}', level_no)", "unit_id", "''", *extra_columns
    )


def build_region_seeds(found: DataFrame) -> DataFrame:
    """Build seeds with a unique mark per ``region_id``, since an entity may be in several regions."""
    return found.selectExpr(
        f"'{LOCATED_IN}' AS p",
        "region_id AS node",
        f"concat('{REGION}', region_id) AS mark",
        "region_id AS value",
        *[name for name in found.columns if name != "region_id"],
    )


def build_hierarchy_seeds(graph: Graph, spec: Spec) -> DataFrame:
    """Build the class, unit and region seeds, resolving names in a single label lookup."""
    labels = graph.labels
    seeds = build_type_seeds(graph.triples, spec)
    if containment_properties(spec):
        seeds = save_measured(
            seeds.union(build_unit_seeds(units(graph.triples, spec.levels)))
        )
    elif spec.root_types:
        labels = labels.filter(col("id").isin(spec.allowed_roots))
    labeled_seeds = with_label(seeds, labels, "node", "name", spec.country.language)
    seeds_with_values = labeled_seeds.selectExpr(
        "p", "node", "mark", "concat(rank, name) AS value"
    )
    if spec.batch_level is None:
        return seeds_with_values
    region_ids = regions(graph.triples, spec, [spec.batch_level]).select("region_id")
    return seeds_with_values.unionByName(build_region_seeds(region_ids))


def build_class_edges(triples: DataFrame, spec: Spec) -> DataFrame:
    """Return subclass edges under a separate ``p``, so a level can also use the same property."""
    return facts(triples, *_subclass_properties(spec)).withColumn("p", lit(TYPE))


def aggregate_inherited_values(
    marks: DataFrame, spec: Spec, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the best type, a region and each level's first unit name per link target ``(p, o)``."""
    mark = col("mark")
    link = when(mark == TYPE, INSTANCE_OF).otherwise(col("p"))
    slot = when(mark.startswith(REGION), REGION).otherwise(mark)
    aggregations = [
        F.min(when(slot == name, col("value"))).alias(name)
        for name in inherited_columns(spec)
    ]
    return marks.groupBy(link.alias("p"), col("node").alias("o"), *extra_columns).agg(
        *aggregations
    )


def join_inherited_values(
    triples: DataFrame,
    spec: Spec,
    inherited: Measured | DataFrame,
    join: Callable = skew_join,
) -> DataFrame:
    """Join each inheritance link to its target's row from ``aggregate_inherited_values``.

    Classes are few and have very many instances, so they are broadcast even if units cannot be.
    """
    properties = inheritance_properties(spec)
    join_keys = ["p", "o"]
    if isinstance(inherited, Measured):
        if inherited.is_small:
            return join(facts(triples, *properties), inherited, join_keys)
        inherited = inherited.frame
    is_class = col("p") == INSTANCE_OF
    links = facts(triples, *properties)
    class_values = save_measured(inherited.filter(is_class), materialize)
    containment_rows = join(
        links.filter(~is_class), inherited.filter(~is_class), join_keys
    )
    return join(links.filter(is_class), class_values, join_keys).unionByName(
        containment_rows
    )


def _select_hierarchy_facts(triples: DataFrame, spec: Spec) -> DataFrame:
    """Return a superset of the hierarchy and country facts that is cheap to filter by property.

    These facts are read repeatedly, so if the source table is not partitioned by property, they
    are first materialized into one that is.
    """
    if not is_unpartitioned_by(triples, "p"):
        return triples
    link, target = col("p"), col("o")
    is_type_fact = link == INSTANCE_OF
    if spec.root_types or not _requires_type(spec):
        is_type_fact &= target.isin(
            [class_id for level in spec.levels for class_id in level.classes]
        )
    is_country_fact = (link == COUNTRY) & (target == spec.country.id)
    relevant_facts = triples.filter(
        link.isin(transitive_properties(spec)) | is_type_fact | is_country_fact
    )
    return materialize_partitioned(relevant_facts, "p").select(*FACT_COLUMNS)


def _members(triples: DataFrame, spec: Spec) -> Measured:
    """Measure the country's entities ``s`` and count all containment ``links`` in a single pass."""
    members = filter_facts(triples, COUNTRY, [spec.country.id]).select("s")
    return measure_with_counts(
        members, links=facts(triples, *containment_properties(spec))
    )


@dataclass(frozen=True)
class Inheritance:
    """A graph's hierarchies resolved for one spec, along with the entities in the spec's country."""

    spec: Spec
    marks: Measured
    members: Measured

    def values(self) -> DataFrame:
        """Aggregate all marks into inherited values per link target."""
        return aggregate_inherited_values(self.marks.frame, self.spec)

    def _region_marks(self) -> Measured:
        return self.marks.reduced(
            lambda marks: marks.filter(col("mark").startswith(REGION))
        )

    def regions(self) -> DataFrame:
        """Return the ``region_id`` of every region at the spec's batch level."""
        return (
            self._region_marks()
            .frame.filter("hops = 0")
            .selectExpr("value AS region_id")
        )

    def region_contents(self, triples: DataFrame) -> DataFrame:
        """Return distinct ``(entity_id, region_id)`` memberships, including each region in itself."""
        parents = self._region_marks().reduced(
            lambda marks: marks.selectExpr("node AS o", "value AS region_id")
        )
        descendants = skew_join(facts(triples, LOCATED_IN), parents, "o")
        self_pairs = self.regions().selectExpr("region_id AS entity_id", "region_id")
        return self_pairs.union(descendants.select("s", "region_id")).distinct()


def resolve_inheritance(graph: Graph, spec: Spec) -> Inheritance:
    """Traverse the class hierarchy and all containment hierarchies together.

    Containers with none of the country's entities may be omitted.
    """
    triples = _select_hierarchy_facts(graph.triples, spec)
    seeds, members = run_concurrently(
        triples.sparkSession,
        lambda: build_hierarchy_seeds(Graph(triples, graph.labels), spec),
        lambda: _members(triples, spec),
    )
    edges = build_class_edges(triples, spec)
    links = facts(triples, *containment_properties(spec))
    link_threshold = max(MANY_LINKS, MANY_LINKS_PER_MEMBER * members.rows)
    traverse_all = members.metrics["links"] < link_threshold
    edges = edges.unionByName(
        inner_edges(links) if traverse_all else ancestor_edges(links, members)
    )
    return Inheritance(spec, spread(edges, seeds, SMALLEST_VALUE), members)
