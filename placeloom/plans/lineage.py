"""Resolve the ancestor classes and units of each link target by id, so labels can be joined last.

An extraction propagates names down the hierarchies, since it only needs the smallest. A stored
export instead keeps every candidate by id, with one row per ancestor class or unit of a container.
These rows are independent of labels, so after a rename a single join recomputes the inherited
values.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, split, when

from placeloom.operators.graph import facts
from placeloom.operators.joins import skew_join
from placeloom.operators.labels import with_label
from placeloom.operators.traversal import inner_edges, spread
from placeloom.plans import inheritance
from placeloom.plans.hierarchy import regions, units
from placeloom.plans.inheritance import REGION, TYPE
from placeloom.plans.spec import Spec
from placeloom.storage.sizing import save_measured
from placeloom.vocabulary import INSTANCE_OF, LOCATED_IN

LINEAGE_SCHEMA = "p string, o string, slot string, rank string, source string"


def _build_lineage_seeds(triples: DataFrame, spec: Spec) -> DataFrame:
    """Build a seed for every class, unit and region, each with a unique ``slot:rank:id`` mark."""
    seeds = inheritance.build_type_seeds(triples, spec)
    if inheritance.containment_properties(spec):
        seeds = seeds.union(inheritance.build_unit_seeds(units(triples, spec.levels)))
    if spec.batch_level is not None:
        batch_regions = regions(triples, spec, [spec.batch_level])
        seeds = seeds.union(
            batch_regions.selectExpr(
                f"'{LOCATED_IN}'", f"'{REGION}'", "region_id", "''"
            )
        )
    return seeds.selectExpr("p", "node", "concat_ws(':', mark, rank, node) AS mark")


def resolve_lineage(triples: DataFrame, spec: Spec) -> DataFrame:
    """Pair each link target ``(p, o)`` with every candidate ``source`` for each of its slots.

    The result covers exactly the targets that a new entity could link to without recomputing the
    lineage. A target with no inherited values gets a row of nulls. A unit that contains nothing
    has no row, because its ancestors were never traversed.
    """
    container_edges = inner_edges(
        facts(triples, *inheritance.containment_properties(spec))
    )
    edges = inheritance.build_class_edges(triples, spec).unionByName(container_edges)
    mark_parts = split("mark", ":", 3)
    candidates = spread(edges, _build_lineage_seeds(triples, spec)).frame.select(
        when(col("p") == TYPE, INSTANCE_OF).otherwise(col("p")).alias("p"),
        col("node").alias("o"),
        *[
            mark_parts[index].alias(name)
            for index, name in enumerate(("slot", "rank", "source"))
        ],
    )
    lazy_properties = inheritance.lazily_resolved_properties(spec)
    referenced_targets = facts(triples, *lazy_properties).select("p", "o").distinct()
    return referenced_targets.join(candidates, ["p", "o"], "left").union(
        candidates.filter(~col("p").isin(lazy_properties))
    )


def resolve_inherited_labels(
    lineage: DataFrame, labels: DataFrame, spec: Spec
) -> DataFrame:
    """Join labels to a lineage and apply ``inheritance.aggregate_inherited_values`` per target."""
    sources = save_measured(lineage.select("source").dropna().distinct())
    source_names = save_measured(
        with_label(sources, labels, "source", "name", spec.country.language)
    )
    marks = skew_join(lineage, source_names, "source", "left").selectExpr(
        "p",
        "o AS node",
        "slot AS mark",
        f"IF(slot = '{REGION}', source, concat(rank, name)) AS value",
    )
    return inheritance.aggregate_inherited_values(marks, spec)
