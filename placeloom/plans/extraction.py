"""Extract one typed record per entity from a graph according to a spec.

Joining each property separately would shuffle once per field and fan out rows for multi-valued
properties. Instead, all relevant facts and labels are unioned into *evidence* rows and aggregated
once by entity. An entity with millions of facts is partially aggregated across many tasks, each
of which shuffles only one row for it.

Multiple candidates are resolved deterministically: the smallest valid value of a field, the
first-listed root type, and the unit with the smallest name.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_arrays,
    when,
)

from placeloom.functions.columns import all_of, quoted
from placeloom.functions.text import name_sort_keys
from placeloom.functions.values import (
    Form,
    coerce,
    to_number,
    within_bounds,
    within_box,
)
from placeloom.operators.graph import facts, filter_facts
from placeloom.operators.joins import prefilter, skew_join
from placeloom.operators.labels import (
    NAMES,
    language_fallback_chain,
    name_with_fallback,
)
from placeloom.operators.records import require_fields, stamp_export_date
from placeloom.operators.sieve import BloomFilter
from placeloom.plans.inheritance import (
    REGION,
    TYPE,
    Inheritance,
    hierarchy_properties,
    join_inherited_values,
    inheritance_properties,
    level_column_name,
    resolve_inheritance,
    inherited_columns,
    type_name_column,
)
from placeloom.plans.spec import Field, Level, Spec
from placeloom.sources.tables import Graph
from placeloom.storage.sizing import Measured, estimate_key_skew, measure
from placeloom.vocabulary import COUNTRY, DISSOLVED_PLACE, INSTANCE_OF, LABEL, SUBJECT

# Every record includes its id and local name for sorting and merging, even if the spec omits them.
ENTITY = "_entity"
NAME = "_name"
NAME_ORDER = (NAME, ENTITY)


def export_order(spec: Spec) -> list[Column]:
    """Return sort keys that totally order a spec's records: by name, then by id."""
    return [*name_sort_keys(NAME, spec.collation), col(ENTITY)]


def value_properties(spec: Spec) -> list[str]:
    """Return the source properties of the spec's value fields."""
    return sorted({field.source for field in spec.fields if field.is_value})


def required_properties(spec: Spec) -> list[str]:
    """Return all properties that the spec's records depend on."""
    return sorted(
        {COUNTRY, INSTANCE_OF, *value_properties(spec), *hierarchy_properties(spec)}
    )


def required_languages(spec: Spec) -> tuple[str, ...]:
    """Return all languages that names in the spec's records may use."""
    return language_fallback_chain(
        spec.country.language, *[field.language for field in spec.fields]
    )


def _states(property_id: str, object_ids: Sequence[str]) -> Column:
    return (col("p") == property_id) & col("o").isin(list(object_ids))


def _field_column_name(spec: Spec, field: Field) -> str:
    return f"_field_{spec.fields.index(field)}"


def _unit_flag_name(level: Level) -> str:
    return f"_is_unit_{level.number}"


def _meets_population_bounds(spec: Spec) -> Column:
    """Check population bounds before truncating to an integer, so 9999.9 is below 10000."""
    sources = [field.source for field in spec.fields if field.is_population]
    bounds = spec.filters.min_population, spec.filters.max_population
    return col("p").isin(sources) & within_bounds(to_number(col("o")), *bounds)


def _candidate_value(spec: Spec, field: Field) -> Column:
    """Return a fact's candidate value for a field, or null if the fact does not apply."""
    applies = col("p") == field.source
    if field.is_population and spec.filters.bounds_population:
        applies &= _meets_population_bounds(spec)
    value = coerce(col("o"), field.form)
    if field.form is Form.POINT and not field.is_pair:
        value = value.withField("text", col("o"))
    return when(applies, value)


def _fact_evidence(
    triples: DataFrame, spec: Spec, extra_columns: Sequence[str]
) -> DataFrame:
    """Return one row per relevant fact, with the flags and field values it sets and nulls elsewhere."""
    historical_classes = [DISSOLVED_PLACE] if spec.filters.exclude_historical else []
    flags = {
        "_in_country": _states(COUNTRY, [spec.country.id]),
        "_dissolved": _states(INSTANCE_OF, historical_classes),
        **{
            _unit_flag_name(level): _states(INSTANCE_OF, level.classes)
            for level in spec.levels
        },
    }
    if spec.filters.bounds_population:
        flags["_in_bounds"] = _meets_population_bounds(spec)
    classes = historical_classes + [
        class_id for level in spec.levels for class_id in level.classes
    ]
    fields = [field for field in spec.fields if field.is_value]
    relevant_facts = facts(
        triples, COUNTRY, INSTANCE_OF, *value_properties(spec)
    ).filter(
        flags["_in_country"]
        | _states(INSTANCE_OF, classes)
        | col("p").isin(value_properties(spec))
    )
    evidence = relevant_facts.select(
        "s",
        *extra_columns,
        *[when(condition, True).alias(name) for name, condition in flags.items()],
        *[
            _candidate_value(spec, field).alias(_field_column_name(spec, field))
            for field in fields
        ],
    )
    if bbox := spec.filters.bounding_box:
        point_columns = [
            _field_column_name(spec, field)
            for field in fields
            if field.form is Form.POINT
        ]
        evidence = evidence.withColumns(
            {
                name: when(within_box(col(name), bbox), col(name))
                for name in point_columns
            }
        )
    return evidence


def _name_columns_by_language(spec: Spec) -> dict[str, str]:
    return {tag: f"_name_{index}" for index, tag in enumerate(required_languages(spec))}


def _name_evidence(
    labels: DataFrame, spec: Spec, extra_columns: Sequence[str]
) -> DataFrame:
    """Return one row per label, with a column per language."""
    columns = _name_columns_by_language(spec)
    language = col("lang")
    label = col("label")
    return labels.filter(language.isin(*columns) & (label != "")).select(
        col("id").alias("s"),
        *extra_columns,
        *[
            when(language == tag, label).alias(column)
            for tag, column in columns.items()
        ],
    )


def _meets_spec_filters(spec: Spec) -> Column:
    non_null_columns = ["_in_country"]
    if spec.root_types:
        non_null_columns.append(TYPE)
    if spec.filters.bounds_population:
        non_null_columns.append("_in_bounds")
    if spec.filters.bounding_box:
        non_null_columns += [
            _field_column_name(spec, field)
            for field in spec.fields
            if field.form is Form.POINT
        ]
    conditions = [isnull("_dissolved"), *map(isnotnull, non_null_columns)]
    if spec.batch_level is not None:
        is_region = isnotnull(_unit_flag_name(spec.level(spec.batch_level)))
        conditions.append(isnotnull(REGION) | is_region)
    return all_of(conditions)


def _field_columns(spec: Spec, field: Field) -> list[Column]:
    if field.source == SUBJECT:
        values = [col("s")]
    elif field.source == LABEL:
        values = [
            name_with_fallback(
                language_fallback_chain(field.language, spec.country.language), "s"
            )
        ]
    elif field.source == INSTANCE_OF:
        values = [type_name_column()]
    elif field.form is Form.POINT:
        parts = ["latitude", "longitude"] if field.is_pair else ["text"]
        values = [col(_field_column_name(spec, field))[part] for part in parts]
    else:
        values = [col(_field_column_name(spec, field))]
    return [
        value.alias(name) for value, name in zip(values, field.columns, strict=True)
    ]


def _level_column(level: Level, own_name: Column) -> Column:
    """Return the smallest unit name at a level, including the entity's own if it is such a unit."""
    own_unit_name = when(col(_unit_flag_name(level)), own_name)
    return least(level_column_name(level.number), own_unit_name).alias(level.column)


def gather_evidence(
    graph: Graph,
    spec: Spec,
    inherited_rows: DataFrame,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Union facts, labels and inherited values into rows to be aggregated by ``s`` with ``min``.

    ``extra_columns`` are passed through and must be present in all three inputs.
    """
    evidence = _fact_evidence(graph.triples, spec, extra_columns)
    inherited = inherited_rows.select("s", *extra_columns, *inherited_columns(spec))
    for df in (inherited, _name_evidence(graph.labels, spec, extra_columns)):
        evidence = evidence.unionByName(df, allowMissingColumns=True)
    return evidence


def finalize_records(
    aggregated_evidence: DataFrame, spec: Spec, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build a record for each entity that passes the filters, from one evidence row per entity."""
    name_columns = _name_columns_by_language(spec)
    name_map = map_from_arrays(lit(list(name_columns)), array(*name_columns.values()))
    own_name = name_with_fallback(language_fallback_chain(spec.country.language), "s")
    entities = aggregated_evidence.filter(_meets_spec_filters(spec))
    records = entities.withColumn(NAMES, name_map).select(
        col("s").alias(ENTITY),
        own_name.alias(NAME),
        *[column for field in spec.fields for column in _field_columns(spec, field)],
        *[_level_column(level, own_name) for level in spec.levels],
        *extra_columns,
    )
    return require_fields(records, spec.required_columns, spec.csv.null_text)


def _records_from_evidence(evidence: DataFrame, spec: Spec) -> DataFrame:
    aggregations = [F.min(name).alias(name) for name in evidence.columns if name != "s"]
    return finalize_records(evidence.groupBy("s").agg(*aggregations), spec)


def build_records(
    graph: Graph, spec: Spec, inherited: Measured | DataFrame
) -> DataFrame:
    """Build records for the entities in ``graph`` from their facts and inherited values."""
    inherited_rows = skew_join(
        facts(graph.triples, *inheritance_properties(spec)), inherited, ["p", "o"]
    )
    return _records_from_evidence(gather_evidence(graph, spec, inherited_rows), spec)


def about(graph: Graph, entities: Measured) -> Graph:
    """Filter a graph to the facts and labels of the given entities."""
    return Graph(
        prefilter(graph.triples, "s", entities), prefilter(graph.labels, "id", entities)
    )


def records_for_entities(
    graph: Graph, entities: Measured, spec: Spec, inherited: Measured | DataFrame
) -> DataFrame:
    """Build records for an entity set of any size from their facts and inherited values.

    If the set is too large to broadcast, a Bloom filter drops most other entities at scan time. A
    single shuffle into partitions of bounded size then serves both the filter and the aggregation.
    """
    if entities.is_small:
        return build_records(about(graph, entities), spec, inherited)
    bloom_filter = BloomFilter(entities)
    filtered_graph = Graph(
        bloom_filter.split(graph.triples, ["s"])[0],
        bloom_filter.split(graph.labels, ["id"])[0],
    )
    key_skew = estimate_key_skew(
        facts(filtered_graph.triples, *required_properties(spec)).select("s")
    )
    evidence = gather_evidence(
        filtered_graph,
        spec,
        join_inherited_values(filtered_graph.triples, spec, inherited),
    )
    distinct_ids = entities.reduced(
        lambda ids: ids.toDF("s").repartition(key_skew.tasks, "s").distinct()
    )
    return _records_from_evidence(
        prefilter(evidence, "s", distinct_ids, key_skew), spec
    )


def country_entities(graph: Graph, spec: Spec) -> Measured:
    """Return the entities in the spec's country."""
    return measure(filter_facts(graph.triples, COUNTRY, [spec.country.id]).select("s"))


def country_records(graph: Graph, spec: Spec) -> tuple[DataFrame, Inheritance]:
    """Return all records for the spec and the resolved hierarchies used to build them."""
    inheritance = resolve_inheritance(graph, spec)
    inherited = inheritance.marks.widened(len(inherited_columns(spec))).reduced(
        lambda _: inheritance.values()
    )
    return (
        records_for_entities(graph, inheritance.members, spec, inherited),
        inheritance,
    )


def extract(
    graph: Graph, spec: Spec, run_time: date, fields: Sequence[str] | None = None
) -> DataFrame:
    """Return one typed record per entity selected by the spec, in no particular order.

    ``fields`` limits the output fields. The id and administrative levels are always included.
    """
    spec, columns = spec.narrowed(fields) if fields else (spec, spec.columns)
    records, _ = country_records(graph, spec)
    return stamp_export_date(
        records.select(*map(quoted, columns)), run_time, spec.csv.date_format
    )
