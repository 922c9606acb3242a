"""Individual extraction steps as standalone queries, for exploring a graph or debugging a spec."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from placeloom import vocabulary as v
from placeloom.analysis import spec_design
from placeloom.functions import values
from placeloom.operators import graph, labels, traversal
from placeloom.plans import hierarchy, presets
from placeloom.plans.extraction import extract
from placeloom.plans.spec import Field, Filters, Spec
from placeloom.queries import sql_parts as sql
from placeloom.queries.settings import RUN_TIME
from placeloom.sources.tables import read_graph, read_table
from placeloom.storage.scratch import materialize

_SPEC = presets.CZECHIA
_COUNTRY = _SPEC.country.id
_LANGUAGE = _SPEC.country.language
_MEMBERS_SQL = sql.entities_with("P17", "Q213")


def _triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "triples")


def _convert_values(
    triples: DataFrame, link: str, **output_columns: Column
) -> DataFrame:
    return graph.property_values(triples, link, "raw_value").withColumns(output_columns)


def _raw_value() -> Column:
    return col("raw_value")


def _values_sql(link: str, name: str = "raw_value") -> str:
    return (
        f"(SELECT DISTINCT s AS entity_id, o AS {name} FROM triples WHERE p = '{link}')"
    )


def filter_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entities whose country is Czechia."""
    return graph.country_members(_triples(spark, data_dir), _COUNTRY)


FILTER_COUNTRY_SQL = f"SELECT s AS entity_id FROM {_MEMBERS_SQL}"


def exclude_historical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Czech entities, excluding dissolved ones."""
    triples = _triples(spark, data_dir)
    return graph.exclude_historical(graph.country_members(triples, _COUNTRY), triples)


EXCLUDE_HISTORICAL_SQL = (
    f"{FILTER_COUNTRY_SQL} WHERE s NOT IN {sql.entities_with('P31', 'Q19730508')}"
)


def join_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join Czech entities to their coordinates, dropping entities that have none."""
    triples = _triples(spark, data_dir)
    members = graph.country_members(triples, _COUNTRY)
    return graph.join_required(members, triples, v.COORDINATES, "point_text")


JOIN_REQUIRED_SQL = f"""
    SELECT * FROM ({FILTER_COUNTRY_SQL}) JOIN {_values_sql("P625", "point_text")} USING (entity_id)
"""


def join_optional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join Czech entities to their postal codes, with null for entities that have none."""
    triples = _triples(spark, data_dir)
    members = graph.country_members(triples, _COUNTRY)
    return graph.join_optional(members, triples, v.POSTAL_CODE, "postal_code")


JOIN_OPTIONAL_SQL = f"""
    SELECT * FROM ({FILTER_COUNTRY_SQL})
    LEFT JOIN {_values_sql("P281", "postal_code")} USING (entity_id)
"""


def join_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return direct instances of the settlement root classes, one row per matching class."""
    instances = graph.filter_facts(
        _triples(spark, data_dir), v.INSTANCE_OF, _SPEC.root_types
    )
    return graph.property_values(instances, v.INSTANCE_OF, "class_id")


JOIN_VALUES_SQL = f"""
    SELECT * FROM {_values_sql("P31", "class_id")}
    WHERE class_id IN ({sql.listed(sql.SETTLEMENT_ROOTS)})
"""


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (country, class) pairs across all entities."""
    triples = _triples(spark, data_dir)
    members = graph.property_values(triples, v.COUNTRY, "country_id")
    solutions = graph.join_required(members, triples, v.INSTANCE_OF, "class_id")
    return solutions.drop("entity_id").distinct()


DISTINCT_ROWS_SQL = f"""
    SELECT DISTINCT country_id, class_id
    FROM {_values_sql("P17", "country_id")} JOIN {_values_sql("P31", "class_id")} USING (entity_id)
"""


def solution_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per Czech settlement, root type, point, population and postal code."""
    triples, entity_labels = read_graph(spark, data_dir)
    members = graph.exclude_historical(
        graph.country_members(triples, _COUNTRY), triples
    )
    labelled = labels.with_label(
        members, entity_labels, "entity_id", "name_cs", _LANGUAGE
    )
    settlements = labelled.join(
        graph.match_types(triples, _SPEC.root_types).drop("is_direct"), "entity_id"
    )
    optional = {"population_text": v.POPULATION, "postal_code": v.POSTAL_CODE}
    return graph.join_property_values(
        materialize(settlements), triples, {"point_text": v.COORDINATES}, optional
    )


SOLUTION_ROWS_SQL = f"""
    SELECT entity_id, {sql.label("entity_id", "cs", "en")} AS name_cs, root_id,
           point_text, population_text, postal_code
    FROM ({EXCLUDE_HISTORICAL_SQL}) JOIN {sql.typed_entities()} ON s = entity_id
    JOIN {_values_sql("P625", "point_text")} USING (entity_id)
    LEFT JOIN {_values_sql("P1082", "population_text")} USING (entity_id)
    LEFT JOIN {_values_sql("P281", "postal_code")} USING (entity_id)
"""


def select_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select coordinates and area for non-historical Czech entities, using the spec's column names."""
    coordinates_field = Field("coordinates", v.COORDINATES, ("north", "east"))
    spec = Spec(
        _SPEC.country, (presets.ID, coordinates_field, presets.POPULATION, presets.AREA)
    )
    selected = extract(
        read_graph(spark, data_dir), spec, RUN_TIME, fields=["coordinates", "area"]
    )
    return selected.drop("export_date")


SELECT_FIELDS_SQL = f"""
    SELECT s AS entity_id, point.lat AS north, point.lon AS east,
           {sql.min_value("e.s", "P2046", sql.number("f.o"))} AS area_km2
    FROM (
        SELECT entity_id AS s, {sql.min_value("entity_id", "P625", sql.point("f.o"))} AS point
        FROM ({EXCLUDE_HISTORICAL_SQL})
    ) e
"""


def transitive_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of the class and containment hierarchies."""
    edges = graph.facts(_triples(spark, data_dir), v.SUBCLASS_OF, v.LOCATED_IN)
    return traversal.transitive_closure(edges)


def closure_sql(link: str) -> str:
    """Build SQL that pairs every node of a hierarchy with each of its ancestors."""
    return sql.below(
        link, f"(SELECT DISTINCT unnest([s, o]) AS s FROM triples WHERE p = '{link}')"
    )


TRANSITIVE_CLOSURE_SQL = f"""
    SELECT 'P279' AS property, node AS node_id, top AS ancestor_id, hops FROM {closure_sql("P279")}
    UNION ALL SELECT 'P131', * FROM {closure_sql("P131")}
"""


def within_region(
    spark: SparkSession, data_dir: str, region: str = "Q58001001"
) -> DataFrame:
    """Return all entities contained in a region, at any depth."""
    triples, entity_labels = read_graph(spark, data_dir)
    region_entities = graph.within_region(triples, region)
    labelled = labels.with_label(
        region_entities, entity_labels, "entity_id", "name_cs", _LANGUAGE
    )
    return labelled.select("entity_id", "name_cs", "hops")


WITHIN_REGION_SQL = f"""
    SELECT node AS entity_id, {sql.label("node", "cs", "en")} AS name_cs, hops
    FROM {sql.below("P131", sql.ids("Q58001001"))}
"""


def match_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each entity to the settlement root types that its classes descend from."""
    triples, entity_labels = read_graph(spark, data_dir)
    matches = graph.match_types(triples, _SPEC.root_types)
    labelled = graph.with_type_label(
        matches, entity_labels, _SPEC.root_types, _LANGUAGE
    )
    return labelled.select("entity_id", "root_id", "type_label", "is_direct")


MATCH_TYPES_SQL = f"""
    SELECT s AS entity_id, root_id, {sql.label("root_id", "cs", "en")} AS type_label, is_direct
    FROM {sql.typed_entities()}
"""


def filter_types_include(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return type matches restricted to cities and towns by an include list."""
    spec = replace(_SPEC, filters=Filters(include_types=(v.CITY, v.TOWN)))
    return graph.match_types(_triples(spark, data_dir), spec.allowed_roots).drop(
        "is_direct"
    )


FILTER_TYPES_INCLUDE_SQL = f"""
    SELECT s AS entity_id, root_id FROM {sql.typed_entities()} WHERE root_id IN ('Q515', 'Q3957')
"""


def type_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Czech entity's direct class label, using a spec without root types."""
    spec = Spec(_SPEC.country, (presets.ID, Field("type_label", v.INSTANCE_OF)))
    return extract(read_graph(spark, data_dir), spec, RUN_TIME).drop("export_date")


TYPE_LABEL_SQL = f"""
    SELECT entity_id, min({sql.label("class_id", "cs", "en")}) AS type_label
    FROM ({EXCLUDE_HISTORICAL_SQL}) LEFT JOIN {_values_sql("P31", "class_id")} USING (entity_id)
    GROUP BY entity_id
"""


def resolve_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each Czech entity's administrative unit per level, with the number of candidates."""
    return hierarchy.resolve_hierarchy(read_graph(spark, data_dir), _SPEC)


UNITS_ABOVE_SQL = f"""(
    SELECT DISTINCT u.node AS entity_id, level_no, u.top AS unit_id
    FROM {sql.below("P131", sql.entities_with("P31", "Q38911", "Q548611", "Q5153984"))} u
    JOIN triples t ON t.s = u.top AND t.p = 'P31' JOIN {sql.CZECH_LEVELS} ON class_id = t.o
)"""
RESOLVE_HIERARCHY_SQL = f"""
    SELECT entity_id, level_no, first(unit_id ORDER BY name, unit_id) AS unit_id,
           min(name) AS unit_label, count(unit_id) AS unit_count
    FROM (SELECT * FROM ({FILTER_COUNTRY_SQL}), {sql.CZECH_LEVELS})
    LEFT JOIN (SELECT *, {sql.label("unit_id", "cs", "en")} AS name FROM {UNITS_ABOVE_SQL})
        USING (entity_id, level_no)
    GROUP BY entity_id, level_no
"""


def list_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List Czech administrative units, numbered in label order within each level."""
    return hierarchy.list_regions(read_graph(spark, data_dir), _SPEC, [1, 2, 3])


LIST_REGIONS_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY level_no ORDER BY region_label, region_id) AS row_no
    FROM (
        SELECT level_no, entity_id AS region_id,
               {sql.label("entity_id", "cs", "en")} AS region_label
        FROM {_values_sql("P31", "class_id")} JOIN {sql.CZECH_LEVELS} USING (class_id)
        WHERE entity_id IN {_MEMBERS_SQL}
    )
"""


def resolve_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each entity's Czech, English and German labels, with fallbacks."""
    triples, entity_labels = read_graph(spark, data_dir)
    return labels.resolve_labels(
        graph.known_entity_ids(triples, entity_labels),
        entity_labels,
        _LANGUAGE,
        ["en", "de"],
    )


RESOLVE_LABELS_SQL = f"""
    SELECT s AS entity_id, {sql.label("s", "cs", "en")} AS name_cs,
           {sql.label("s", "en", "cs")} AS name_en, {sql.label("s", "de", "cs", "en")} AS name_de,
           (SELECT min(lang) FROM entity_labels
            WHERE id = s AND lang IN ('cs', 'en') AND label <> '') AS source_lang
    FROM (SELECT s FROM triples UNION SELECT id FROM entity_labels)
"""


def label_in_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Poland's entities with their Polish and German labels."""
    triples, entity_labels = read_graph(spark, data_dir)
    country = presets.POLAND.country
    members = graph.country_members(triples, country.id)
    return labels.resolve_labels(members, entity_labels, country.language, ["de"]).drop(
        "source_lang"
    )


LABEL_IN_LANGUAGE_SQL = f"""
    SELECT s AS entity_id, {sql.label("s", "pl", "en")} AS name_pl,
           {sql.label("s", "de", "pl", "en")} AS name_de
    FROM {sql.entities_with("P17", "Q36")}
"""


def entity_valued_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and label of each entity's class, parent, time zone, heritage grade and mayor."""
    link_properties = (
        v.INSTANCE_OF,
        v.LOCATED_IN,
        v.TIME_ZONE,
        v.HERITAGE_GRADE,
        v.HEAD_OF_GOVERNMENT,
    )
    return graph.labelled_links(
        *read_graph(spark, data_dir), link_properties, _LANGUAGE
    )


ENTITY_VALUED_FIELDS_SQL = f"""
    SELECT DISTINCT s AS entity_id, p AS property, o AS value_id,
           {sql.label("s", "cs", "en")} AS entity_label, {sql.label("o", "cs", "en")} AS value_label
    FROM triples WHERE p IN ('P31', 'P131', 'P421', 'P1435', 'P6')
"""


def coerce_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast literal values to their target types and flag those that fail to parse."""
    return spec_design.coerce_values(_triples(spark, data_dir))


COERCE_VALUES_SQL = f"""
    SELECT s, p, o,
           coalesce(latitude, integer_value, float_value, year_value, length(url_value)) IS NOT NULL
               AS is_valid,
           * EXCLUDE (s, p, o)
    FROM (
        SELECT DISTINCT *,
            IF(p = 'P625', {sql.point("o")}.lat, NULL) AS latitude,
            IF(p = 'P625', {sql.point("o")}.lon, NULL) AS longitude,
            IF(p = 'P1082', {sql.integer("o")}, NULL) AS integer_value,
            IF(p IN ('P2044', 'P2046'), {sql.number("o")}, NULL) AS float_value,
            IF(p = 'P571', {sql.year("o")}, NULL) AS year_value,
            IF(p = 'P571', TRY_CAST(regexp_extract(o, '^([+-]?[0-9]{{4,9}})-', 1) AS INTEGER), NULL)
                AS signed_year,
            IF(p IN ('P856', 'P41', 'P94'), {sql.url("o")}, NULL) AS url_value
        FROM triples WHERE p IN ('P625', 'P1082', 'P2044', 'P2046', 'P571', 'P856', 'P41', 'P94')
    )
"""


def split_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse coordinate literals into latitude and longitude."""
    points = _convert_values(
        _triples(spark, data_dir), v.COORDINATES, point=values.to_point(_raw_value())
    )
    return points.select("entity_id", "raw_value", "point.*")


SPLIT_POINT_SQL = f"""
    SELECT *, {sql.point("raw_value")}.lat AS latitude, {sql.point("raw_value")}.lon AS longitude
    FROM {_values_sql("P625")}
"""


def filter_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter coordinates to an inclusive bounding box around Central Europe."""
    points = _convert_values(
        _triples(spark, data_dir), v.COORDINATES, point=values.to_point(_raw_value())
    )
    points_in_bbox = points.filter(
        values.within_box(col("point"), (47.5, 12.0, 51.5, 19.0))
    )
    return points_in_bbox.select("entity_id", "raw_value", "point.*")


FILTER_BBOX_SQL = f"""{SPLIT_POINT_SQL}
    WHERE latitude BETWEEN 47.5 AND 51.5 AND longitude BETWEEN 12 AND 19
"""


def to_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse population literals as integers, truncating toward zero."""
    return _convert_values(
        _triples(spark, data_dir),
        v.POPULATION,
        population=values.to_integer(_raw_value()),
    )


TO_INTEGER_SQL = (
    f"SELECT *, {sql.integer('raw_value')} AS population FROM {_values_sql('P1082')}"
)


def filter_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep populations from 1,000 to 10,000 inclusive, checking the bounds before truncation."""
    in_bounds = values.within_bounds(values.to_number(_raw_value()), 1_000, 10_000)
    return to_integer(spark, data_dir).filter(in_bounds)


FILTER_POPULATION_SQL = (
    f"{TO_INTEGER_SQL} WHERE {sql.number('raw_value')} BETWEEN 1000 AND 10000"
)


def to_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse area literals as numbers, without unit conversion."""
    return _convert_values(
        _triples(spark, data_dir), v.AREA, area_km2=values.to_number(_raw_value())
    )


TO_FLOAT_SQL = (
    f"SELECT *, {sql.number('raw_value')} AS area_km2 FROM {_values_sql('P2046')}"
)


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse inception dates into the year used in exports and the actual signed year."""
    return _convert_values(
        _triples(spark, data_dir),
        v.INCEPTION,
        founded_year=values.to_year(_raw_value()),
        signed_year=values.to_year(_raw_value(), signed=True),
    )


EXTRACT_YEAR_SQL = f"""
    SELECT s AS entity_id, o AS raw_value, year_value AS founded_year, signed_year
    FROM ({COERCE_VALUES_SQL}) WHERE p = 'P571'
"""


def valid_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate website literals, returning null for URLs that lack a scheme or host."""
    return _convert_values(
        _triples(spark, data_dir), v.WEBSITE, website=values.to_url(_raw_value())
    )


VALID_URL_SQL = (
    f"SELECT *, {sql.url('raw_value')} AS website FROM {_values_sql('P856')}"
)
