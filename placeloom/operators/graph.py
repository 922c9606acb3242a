"""Select entities from a triples table and join their property values.

Entity sets are DataFrames with an ``entity_id`` column. These operators are composable; for a
full spec, ``plans.extraction`` produces the same result in a single aggregation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from placeloom.functions.values import Form, coerce
from placeloom.operators.joins import skew_join
from placeloom.operators.labels import preferred_names, with_label
from placeloom.operators.traversal import reachable_marks, build_seeds, spread
from placeloom.sources.tables import create_literal_df
from placeloom.storage.sizing import Measured, save_measured
from placeloom.vocabulary import (
    COUNTRY,
    DISSOLVED_PLACE,
    INSTANCE_OF,
    LOCATED_IN,
    SUBCLASS_OF,
)


def facts(triples: DataFrame, *properties: str) -> DataFrame:
    """Filter triples by property. Prunes partitions if the store is partitioned by property."""
    return triples.filter(col("p").isin(list(properties)))


def filter_facts(
    triples: DataFrame, property_id: str, objects: Sequence[str]
) -> DataFrame:
    """Return the facts of one property whose value is in ``objects``."""
    return facts(triples, property_id).filter(col("o").isin(list(objects)))


def subjects(triples: DataFrame) -> DataFrame:
    """Return the distinct subjects of the triples as ``entity_id``."""
    return triples.selectExpr("s AS entity_id").distinct()


def property_values(triples: DataFrame, property_id: str, output_col: str) -> DataFrame:
    """Return the distinct pairs of ``entity_id`` and raw value for one property."""
    return (
        facts(triples, property_id)
        .select("s", "o")
        .distinct()
        .toDF("entity_id", output_col)
    )


def min_property_values(
    triples: DataFrame, property_id: str, form: Form, output_col: str
) -> DataFrame:
    """Return each entity's minimum valid value for one property, or null if all are invalid."""
    by_entity = facts(triples, property_id).groupBy(col("s").alias("entity_id"))
    return by_entity.agg(F.min(coerce(col("o"), form)).alias(output_col))


def known_entity_ids(triples: DataFrame, labels: DataFrame) -> DataFrame:
    """Return every entity that has a fact or a label."""
    return subjects(triples.select("s").union(labels.select("id")))


def country_members(triples: DataFrame, country: str) -> DataFrame:
    """Return the entities that reference the country directly, ignoring containment."""
    return subjects(filter_facts(triples, COUNTRY, [country]))


def direct_instances(triples: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return the direct instances of the given classes, without following subclasses."""
    return subjects(filter_facts(triples, INSTANCE_OF, classes))


def exclude_historical(entities: DataFrame, triples: DataFrame) -> DataFrame:
    """Remove dissolved places. Entities marked as dissolved only through a subclass are kept."""
    return entities.join(
        direct_instances(triples, [DISSOLVED_PLACE]), "entity_id", "left_anti"
    )


def join_property_values(
    df: DataFrame,
    triples: DataFrame,
    required: Mapping[str, str],
    optional: Mapping[str, str],
) -> DataFrame:
    """Expand each row into one row per combination of its entity's distinct raw property values.

    ``required`` and ``optional`` map output columns to properties. Rows missing a required
    property are dropped; a missing optional property yields null.

    Missing optional values are added as explicit null rows, because Spark can only split an
    entity with a very large number of values across tasks in an inner join.
    """
    entities = df.select("entity_id").distinct()
    for output_col, property_id in {**required, **optional}.items():
        values = property_values(triples, property_id, output_col)
        if output_col in optional:
            missing = entities.join(
                subjects(facts(triples, property_id)), "entity_id", "left_anti"
            )
            values = values.unionByName(missing, allowMissingColumns=True)
        df = skew_join(df, values, "entity_id")
    return df


def join_required(
    df: DataFrame, triples: DataFrame, property_id: str, output_col: str
) -> DataFrame:
    """Expand each row into one row per property value, dropping rows with no value."""
    return join_property_values(df, triples, {output_col: property_id}, {})


def join_optional(
    df: DataFrame, triples: DataFrame, property_id: str, output_col: str
) -> DataFrame:
    """Expand each row into one row per property value, using null for rows with no value."""
    return join_property_values(df, triples, {}, {output_col: property_id})


def _ids_to_frame(triples: DataFrame, ids: Sequence[str], column: str) -> DataFrame:
    rows = [(value,) for value in dict.fromkeys(ids)]
    return create_literal_df(triples.sparkSession, rows, f"{column} string")


def subclasses(triples: DataFrame, roots: Sequence[str]) -> Measured:
    """Return ``class_id``, ``root_id`` and ``hops`` for each root and its transitive subclasses."""
    seeds = build_seeds(_ids_to_frame(triples, roots, "root_id"), SUBCLASS_OF)
    return spread(facts(triples, SUBCLASS_OF), seeds).reduced(
        lambda df: df.selectExpr("node AS class_id", "mark AS root_id", "hops")
    )


def entity_classes_under(triples: DataFrame, roots: Sequence[str]) -> DataFrame:
    """Join each ``entity_id`` to the ``subclasses`` rows for the classes it is an instance of."""
    instances = facts(triples, INSTANCE_OF).selectExpr(
        "s AS entity_id", "o AS class_id"
    )
    return skew_join(instances, subclasses(triples, roots), "class_id")


def match_types(triples: DataFrame, roots: Sequence[str]) -> DataFrame:
    """Return one row per entity and ``root_id`` it is an instance of, directly or via a subclass."""
    matches = entity_classes_under(triples, roots).groupBy("entity_id", "root_id")
    return matches.agg(expr("min(hops) = 0 AS is_direct"))


def with_type_label(
    matches: DataFrame, labels: DataFrame, roots: Sequence[str], language: str
) -> DataFrame:
    """Add ``type_label``, the name of ``root_id``. Only the roots' labels are read."""
    root_ids = _ids_to_frame(labels, roots, "root_id")
    root_labels = labels.filter(col("id").isin(*roots))
    names = with_label(root_ids, root_labels, "root_id", "type_label", language)
    return skew_join(matches, save_measured(names), "root_id")


def contained_entities(triples: DataFrame, units: DataFrame) -> DataFrame:
    """Return ``entity_id``, ``unit_id`` and ``hops`` for each unit and all entities within it."""
    descendants = reachable_marks(
        facts(triples, LOCATED_IN), build_seeds(units, LOCATED_IN)
    )
    return descendants.selectExpr("node AS entity_id", "mark AS unit_id", "hops")


def within_region(triples: DataFrame, region: str) -> DataFrame:
    """Return all entities in a region at any depth, with the minimum ``hops`` to the region."""
    return contained_entities(
        triples, _ids_to_frame(triples, [region], "unit_id")
    ).drop("unit_id")


def labelled_links(
    triples: DataFrame, labels: DataFrame, properties: Sequence[str], language: str
) -> DataFrame:
    """Return the distinct facts of entity-valued properties with subject and object labels."""
    df = (
        facts(triples, *properties).distinct().toDF("entity_id", "property", "value_id")
    )
    columns = list(df.columns)
    for id_col, label_col in (
        ("entity_id", "entity_label"),
        ("value_id", "value_label"),
    ):
        df = skew_join(
            df, preferred_names(labels, language, id_col, label_col), id_col, "left"
        )
        columns.append(coalesce(label_col, id_col).alias(label_col))
    return df.select(*columns)
