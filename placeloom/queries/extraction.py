"""Queries that export a country's settlements from the graph."""

from collections.abc import Sequence
from dataclasses import replace
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from placeloom.analysis.spec_design import check_ids
from placeloom.jobs.all_specs import export_all_specs
from placeloom.jobs.export import Export, export_entities, write_report
from placeloom.jobs.regions import RegionalExport
from placeloom.operators.ordering import ROW_NO
from placeloom.operators.records import level_column
from placeloom.plans import presets
from placeloom.plans.extraction import extract
from placeloom.plans.spec import Filters, Spec
from placeloom.plans.spec_file import load_spec
from placeloom.plans.spec_table import DEFAULT_LEVELS, SpecTablePlan
from placeloom.queries import sql_parts as sql
from placeloom.queries.settings import RUN_TIME
from placeloom.sources.tables import read_graph, read_table
from placeloom.storage.scratch import new_scratch_path
from placeloom.vocabulary import CITY

# Maps each value column to its property id and the SQL builder that parses its values.
_VALUES_SQL = {
    "population": ("P1082", sql.integer),
    "elevation_m": ("P2044", sql.number),
    "area_km2": ("P2046", sql.number),
    "postal_code": ("P281", sql.text),
    "website": ("P856", sql.url),
    "founded_year": ("P571", sql.year),
    "nuts_code": ("P605", sql.text),
    "os_grid_ref": ("P613", sql.text),
    "timezone": ("P421", sql.text),
    "heritage_status": ("P1435", sql.text),
    "iso_3166_2_code": ("P300", sql.text),
    "os_toid": ("P3120", sql.text),
}
_COMMON_COLUMNS = "settlement_type latitude longitude population elevation_m area_km2 postal_code website"


def settlements_sql(
    country: str,
    language: str,
    columns: str,
    roots: Sequence[str] = sql.SETTLEMENT_ROOTS,
    levels: Sequence[Sequence[str]] = (),
    condition: str = "e.point IS NOT NULL",
    point_filter: str = "true",
    population_filter: str = "true",
) -> str:
    """Build SQL for a country's settlements: entity id, ``columns``, admin levels and export date."""

    def column_sql(name: str) -> str:
        if name.startswith("name_"):
            return sql.label("e.s", name.removeprefix("name_"), language, "en")
        if name == "settlement_type":
            return sql.label("e.root_id", language, "en")
        if name in ("latitude", "longitude"):
            return f"e.point.{name[:3]}"
        property_id, parse_sql = _VALUES_SQL[name]
        value_filter = population_filter if name == "population" else "true"
        return sql.min_value("e.s", property_id, parse_sql("f.o"), value_filter)

    select_exprs = [f"{column_sql(name)} AS {name}" for name in columns.split()]
    select_exprs += [
        f"level_{level_no}.name AS admin_level_{level_no}"
        for level_no in range(1, len(levels) + 1)
    ]
    level_joins = [
        f"""LEFT JOIN (
            SELECT node, min({sql.label("u.top", language, "en")}) AS name
            FROM {sql.below("P131", sql.entities_with("P31", *classes))} u GROUP BY node
        ) level_{level_no} ON level_{level_no}.node = e.s"""
        for level_no, classes in enumerate(levels, start=1)
    ]
    return f"""
        SELECT e.s AS entity_id, {", ".join(select_exprs)}, '2025-07-01' AS export_date
        FROM (
            SELECT *, {sql.min_value("m.s", "P625", sql.point("f.o"), point_filter)} AS point
            FROM {sql.settlements(country, roots)} m
        ) e {" ".join(level_joins)}
        WHERE {condition}
    """


def _run_export(spark: SparkSession, data_dir: str, spec: Spec, **options) -> Export:
    graph = read_graph(spark, data_dir)
    return export_entities(
        graph, spec, new_scratch_path(spark, "export"), RUN_TIME, **options
    )


def _minimal_spec(spec: Spec, **changes) -> Spec:
    """Reduce a spec to id, name, type, coordinates and population, without administrative levels."""
    fields = (
        *spec.fields[:2],
        presets.SETTLEMENT_TYPE,
        presets.COORDINATES,
        presets.POPULATION,
    )
    return replace(spec, fields=fields, levels=(), **changes)


def extract_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export Czechia's existing settlements with every field and three administrative levels."""
    return _run_export(spark, data_dir, presets.CZECHIA).records


EXTRACT_COUNTRY_SQL = settlements_sql(
    "Q213",
    "cs",
    f"name_cs name_en {_COMMON_COLUMNS} founded_year nuts_code",
    levels=[["Q38911"], ["Q548611"], ["Q5153984"]],
)


def extract_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Slovakia's settlements as typed rows for use in Spark, without writing an export."""
    return extract(read_graph(spark, data_dir), presets.SLOVAKIA, RUN_TIME)


EXTRACT_ENTITIES_SQL = settlements_sql(
    "Q214",
    "sk",
    f"name_sk name_en {_COMMON_COLUMNS}",
    levels=[["Q192283"], ["Q548611"]],
)


def extract_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the Czech cities and towns located in a region, deduplicated, and count per region."""
    return _run_export(spark, data_dir, presets.CZECH_TOWNS_BY_REGION).records


EXTRACT_BY_REGION_SQL = settlements_sql(
    "Q213",
    "cs",
    "name_cs latitude longitude population",
    roots=["Q515", "Q3957"],
    levels=[["Q38911"], ["Q548611"]],
    condition=f"e.s IN (SELECT node FROM {sql.below('P131', sql.CZECH_REGIONS)})",
)


def extract_cities_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export British cities, towns and boroughs with optional fields and no hierarchy."""
    return _run_export(spark, data_dir, presets.BRITISH_TOWNS).records


EXTRACT_CITIES_FLAT_SQL = settlements_sql(
    "Q145",
    "en",
    "name_en latitude longitude population iso_3166_2_code os_toid",
    roots=["Q515", "Q3957", "Q5195043"],
    condition="true",
)


def extract_class_list_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the United Kingdom, whose admin levels accept multiple, overlapping classes."""
    return _run_export(spark, data_dir, presets.UNITED_KINGDOM).records


EXTRACT_CLASS_LIST_LEVELS_SQL = settlements_sql(
    "Q145",
    "en",
    f"name_en {_COMMON_COLUMNS} founded_year os_grid_ref timezone",
    roots=["Q515", "Q3957", "Q532", "Q1115575", "Q15284"],
    levels=[["Q3336843"], ["Q48091", "Q180673"], ["Q349084", "Q3336843"]],
)


def extract_constituent_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return England's settlements; a civil parish is both a settlement and its own admin unit."""
    return extract(read_graph(spark, data_dir), presets.ENGLAND, RUN_TIME)


EXTRACT_CONSTITUENT_COUNTRY_SQL = settlements_sql(
    "Q21",
    "en",
    f"name_en {_COMMON_COLUMNS} os_grid_ref founded_year heritage_status",
    roots=["Q515", "Q3957", "Q532", "Q1115575", "Q5084"],
    levels=[["Q48091"], ["Q180673", "Q349084"], ["Q1115575", "Q1187580"]],
)


def extract_large_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the Czech cities with at least 10,000 inhabitants."""
    filters = Filters(min_population=10_000, include_types=(CITY,))
    return _run_export(
        spark, data_dir, _minimal_spec(presets.CZECHIA, filters=filters)
    ).records


_IS_LARGE_SQL = f"{sql.number('f.o')} >= 10000"
EXTRACT_LARGE_CITIES_SQL = settlements_sql(
    "Q213",
    "cs",
    "name_cs settlement_type latitude longitude population",
    roots=["Q515"],
    condition=f"e.point IS NOT NULL AND {sql.min_value('e.s', 'P1082', '1', _IS_LARGE_SQL)} = 1",
    population_filter=_IS_LARGE_SQL,
)


def extract_in_bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the British settlements inside a bounding box around England and Wales."""
    spec = _minimal_spec(
        presets.UNITED_KINGDOM,
        root_types=presets.ENGLAND.root_types,
        filters=Filters(bounding_box=(49.9, -6.0, 55.8, 2.0)),
    )
    return _run_export(spark, data_dir, spec).records


EXTRACT_IN_BOUNDING_BOX_SQL = settlements_sql(
    "Q145",
    "en",
    "name_en settlement_type latitude longitude population",
    roots=["Q515", "Q3957", "Q532", "Q1115575", "Q5084"],
    point_filter=f"""{sql.point("f.o")}.lat BETWEEN 49.9 AND 55.8
        AND {sql.point("f.o")}.lon BETWEEN -6.0 AND 2.0""",
)


def extract_selected_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export four selected fields for Poland, from a spec whose second level is a placeholder."""
    spec = replace(
        presets.POLAND,
        levels=presets.build_levels("Q54935504", "Q mid_unit", "Q13539802"),
    )
    fields = ["name", "coordinates", "population", "website"]
    return _run_export(spark, data_dir, spec, fields=fields).records


EXTRACT_SELECTED_FIELDS_SQL = settlements_sql(
    "Q36",
    "pl",
    "name_pl latitude longitude population website",
    levels=[["Q54935504"], ["Q mid_unit"], ["Q13539802"]],
)


def extract_first_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 100 settlements of the Czech export, ordered by name."""
    spec = _minimal_spec(presets.CZECHIA)
    fields = ["name", "coordinates", "population"]
    export = _run_export(
        spark, data_dir, spec, fields=fields, limit=100, refuse_empty=False
    )
    return export.records.select(ROW_NO, *export.columns[:-1])


EXTRACT_FIRST_N_SQL = f"""
    SELECT row_number() OVER (ORDER BY name_cs, entity_id) AS row_no, * EXCLUDE (export_date)
    FROM ({settlements_sql("Q213", "cs", "name_cs latitude longitude population")})
    QUALIFY row_no <= 100
"""


def extract_with_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export Germany and return the saved report of per-column coverage and statistics."""
    return write_report(_run_export(spark, data_dir, presets.GERMANY))


_GERMANY_SQL = settlements_sql(
    "Q183",
    "de",
    f"name_de name_en {_COMMON_COLUMNS}",
    levels=[["Q1221156"], ["Q22865"], ["Q106658"]],
)
EXTRACT_WITH_REPORT_SQL = f"""
    WITH cells AS (
        SELECT *, CASE WHEN column_name IN ('population', {sql.listed(sql.DOUBLE_COLUMNS)})
                       THEN TRY_CAST(cell AS DOUBLE) END AS number
        FROM (SELECT COLUMNS(*)::VARCHAR FROM ({_GERMANY_SQL}))
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    )
    SELECT column_name, count(*) AS total_rows, count(cell) AS filled_rows,
           floor(1000 * count(cell) / count(*) + 0.5) / 10 AS coverage_pct,
           min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
    FROM cells GROUP BY column_name
"""


def extract_resume_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export Czech cities and towns per region in two runs, the second resuming the first."""
    fields = (presets.ID, presets.local_name_field("cs"), presets.POPULATION)
    spec = replace(
        presets.CZECH_TOWNS_BY_REGION, fields=fields, levels=presets.CZECHIA.levels[:1]
    )
    graph = read_graph(spark, data_dir)
    output_dir = new_scratch_path(spark, "regions")
    RegionalExport(spark, spec, output_dir).run(graph, waves=2, stop_after=1)
    resumed_export = RegionalExport(spark, spec, output_dir)
    resumed_export.run(graph, waves=1)
    return resumed_export.read().select(
        "region_id", "entity_id", "region_label", "name_cs", "population"
    )


EXTRACT_RESUME_REGIONS_SQL = f"""
    SELECT r.top AS region_id, e.s AS entity_id, {sql.label("r.top", "cs", "en")} AS region_label,
           {sql.label("e.s", "cs", "en")} AS name_cs,
           {sql.min_value("e.s", "P1082", sql.integer("f.o"))} AS population
    FROM {sql.settlements("Q213", ["Q515", "Q3957"])} e
    JOIN {sql.below("P131", sql.CZECH_REGIONS)} r ON r.node = e.s
"""


def extract_any_spec(
    spark: SparkSession, data_dir: str, spec_path: str | None = None
) -> DataFrame:
    """Export to CSV from a spec file, defaulting to the bundled spec that uses every setting."""
    bundled_spec = resources.files("placeloom") / "specs" / "rural_atlas.yaml"
    with resources.as_file(bundled_spec) as bundled_path:
        spec = load_spec(spec_path or bundled_path)
    return _run_export(spark, data_dir, spec).records


_RURAL_SQL = settlements_sql(
    "Q213",
    "cs",
    "name_cs name_de settlement_type population latitude longitude elevation_m founded_year",
    roots=["Q5084", "Q532", "Q262166"],
    levels=[["Q38911"], ["Q548611", "Q5153984"]],
    condition=f"""e.point IS NOT NULL
        AND e.s IN (SELECT node FROM {sql.below("P131", sql.CZECH_REGIONS)})""",
    point_filter=f"""{sql.point("f.o")}.lat BETWEEN 48 AND 52
        AND {sql.point("f.o")}.lon BETWEEN 11 AND 19.5""",
    population_filter=f"{sql.number('f.o')} BETWEEN 0 AND 5000",
)
EXTRACT_ANY_SPEC_SQL = f"""
    SELECT entity_id AS place_id, name_cs AS place_name, name_de AS exonym, settlement_type AS kind,
           population AS inhabitants, latitude AS north, longitude AS east, elevation_m AS height_m,
           founded_year AS first_mention,
           {sql.min_value("entity_id", "P94", sql.url("f.o"))} AS coat_of_arms,
           {sql.min_value("entity_id", "P473", sql.text("f.o"))} AS dialling_code,
           admin_level_1, admin_level_2, '01.07.2025' AS export_date
    FROM ({_RURAL_SQL}) WHERE population IS NOT NULL
"""


def extract_all_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every stored spec in one job: entities, names, types and administrative units."""
    graph = read_graph(spark, data_dir)
    specs = read_table(spark, data_dir, "extract_specs")
    records = export_all_specs(graph, specs, new_scratch_path(spark, "specs")).records
    base_columns = ("spec_name", "entity_id", "name_local", "settlement_type")
    return records.select(*base_columns, *map(level_column, DEFAULT_LEVELS))


_IN_BOUNDS_SQL = f"""{sql.number("f.o")} BETWEEN coalesce(m.min_population, '-inf'::DOUBLE)
    AND coalesce(m.max_population, 'inf'::DOUBLE)"""
_IN_BOX_SQL = f"""{sql.point("f.o")}.lat BETWEEN m.bounding_box[1] AND m.bounding_box[3]
    AND {sql.point("f.o")}.lon BETWEEN m.bounding_box[2] AND m.bounding_box[4]"""
_SELECTED_SQL = f"""
    WITH RECURSIVE
    members AS (
        SELECT x.*, c.s,
               coalesce(min_population, max_population) IS NOT NULL AS has_bounds,
               coalesce(len(bounding_box) = 4 AND list_count(bounding_box) = 4, false) AS has_box
        FROM extract_specs x
        JOIN (SELECT DISTINCT s, o FROM triples WHERE p = 'P17') c ON c.o = x.country_id
    ),
    units(spec_name, level_no, link, unit, node) AS (
        SELECT spec_name, l.level_no, l.property, t.s, t.s
        FROM (SELECT spec_name, unnest(admin_levels) AS l FROM extract_specs)
        JOIN triples t ON t.p = 'P31' AND list_contains(l.classes, t.o)
        UNION
        SELECT spec_name, level_no, link, unit, t.s
        FROM units JOIN triples t ON t.p = link AND t.o = node
    ),
    roots AS (
        SELECT m.spec_name, m.s, arg_min(c.top, list_position(m.root_types, c.top)) AS root_id
        FROM members m
        JOIN triples t ON t.s = m.s AND t.p = 'P31'
        JOIN {sql.below("P279", "(SELECT DISTINCT unnest(root_types) AS s FROM extract_specs)")} c
            ON c.node = t.o
        WHERE list_contains(m.root_types, c.top)
            AND (coalesce(len(m.include_types), 0) = 0 OR list_contains(m.include_types, c.top))
        GROUP BY ALL
    ),
    fields AS (
        SELECT spec_name, field_no, d.*,
               CASE WHEN d.property = 'P625' THEN 'point'
                    WHEN d.data_type IN ('integer', 'float', 'year') THEN d.data_type
                    WHEN d.property IN ('P856', 'P41', 'P94') THEN 'url' ELSE 'text' END AS form
        FROM (
            SELECT spec_name, unnest(data_fields) AS d,
                   generate_subscripts(data_fields, 1)::INTEGER AS field_no
            FROM extract_specs
        )
    ),
    valid AS (
        SELECT m.spec_name, m.s, d.field_no, d.field_name, d.required,
               CASE form WHEN 'url' THEN {sql.url("f.o")} WHEN 'text' THEN {sql.text("f.o")}
               END AS text_value,
               CASE form WHEN 'integer' THEN {sql.integer("f.o")} WHEN 'year' THEN {sql.year("f.o")}
                         WHEN 'float' THEN {sql.number("f.o")} END AS number_value,
               CASE form WHEN 'point' THEN {sql.point("f.o")} END AS point,
               CASE WHEN f.p = 'P1082' AND has_bounds THEN {_IN_BOUNDS_SQL}
                    WHEN f.p = 'P625' AND has_box THEN {_IN_BOX_SQL} ELSE true END AS counts
        FROM members m JOIN fields d USING (spec_name)
        JOIN triples f ON f.s = m.s AND f.p = d.property
        WHERE text_value IS NOT NULL OR number_value IS NOT NULL OR point IS NOT NULL
    ),
    selected AS (
        SELECT m.spec_name, m.s, m.lang, r.root_id
        FROM members m LEFT JOIN roots r USING (spec_name, s)
        WHERE (m.exclude_historical IS FALSE OR m.s NOT IN {sql.entities_with("P31", "Q19730508")})
            AND (coalesce(len(m.root_types), 0) = 0 OR r.root_id IS NOT NULL)
            AND (SELECT count(*) FROM fields d WHERE d.spec_name = m.spec_name AND d.required) = (
                SELECT count(DISTINCT field_no) FROM valid v
                WHERE v.spec_name = m.spec_name AND v.s = m.s AND v.required)
            AND (NOT has_bounds OR {sql.min_value("m.s", "P1082", "1", _IN_BOUNDS_SQL)} = 1)
            AND (NOT has_box OR {sql.min_value("m.s", "P625", "1", _IN_BOX_SQL)} = 1)
            AND (m.batch_level IS NULL OR EXISTS (
                SELECT 1 FROM units u JOIN triples c ON c.s = u.unit AND c.p = 'P17'
                WHERE u.spec_name = m.spec_name AND u.level_no = m.batch_level
                    AND u.node = m.s AND c.o = m.country_id))
    )
"""
_UNIT_NAME_SQL = sql.label("u.unit", "e.lang", "en")
EXTRACT_ALL_SPECS_SQL = f"""{_SELECTED_SQL}
    SELECT e.spec_name, e.s AS entity_id, min({sql.label("e.s", "e.lang", "en")}) AS name_local,
           min({sql.label("coalesce(e.root_id, c.o)", "e.lang", "en")}) AS settlement_type,
           min({_UNIT_NAME_SQL}) FILTER (level_no = 1) AS admin_level_1,
           min({_UNIT_NAME_SQL}) FILTER (level_no = 2) AS admin_level_2,
           min({_UNIT_NAME_SQL}) FILTER (level_no = 3) AS admin_level_3
    FROM selected e
    LEFT JOIN triples c ON c.s = e.s AND c.p = 'P31'
    LEFT JOIN units u ON u.spec_name = e.spec_name AND u.node = e.s
    GROUP BY e.spec_name, e.s
"""


def extract_spec_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields declared by each stored spec in long format, one typed value per row."""
    triples = read_table(spark, data_dir, "triples")
    return SpecTablePlan(read_table(spark, data_dir, "extract_specs"), triples).cells()


EXTRACT_SPEC_CELLS_SQL = f"""{_SELECTED_SQL}
    SELECT spec_name, s AS entity_id, field_no, field_name, min(text_value) AS text_value,
           min(number_value) AS number_value,
           min(point).lat AS latitude, min(point).lon AS longitude
    FROM valid JOIN selected USING (spec_name, s)
    WHERE counts GROUP BY spec_name, s, field_no, field_name
"""


def check_spec_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every id in the stored specs against the graph, to find typos before a long run."""
    triples = read_table(spark, data_dir, "triples")
    return check_ids(triples, read_table(spark, data_dir, "extract_specs"))


CHECK_SPEC_IDS_SQL = """
    WITH mentions AS (
        SELECT spec_name, 'country' AS used_as, country_id AS ref_id FROM extract_specs
        UNION SELECT spec_name, 'root', unnest(root_types) FROM extract_specs
        UNION SELECT spec_name, 'level_class', unnest(l.classes)
              FROM (SELECT spec_name, unnest(admin_levels) AS l FROM extract_specs)
        UNION SELECT spec_name, 'field_property', unnest(data_fields).property FROM extract_specs
    ),
    facts AS (SELECT DISTINCT * FROM triples)
    SELECT *,
           regexp_full_match(ref_id, IF(used_as = 'field_property', 'P[0-9]+', 'Q[0-9]+'))
               AS well_formed,
           CASE used_as
               WHEN 'country' THEN (SELECT count(*) FROM facts WHERE p = 'P17' AND o = ref_id)
               WHEN 'level_class' THEN (SELECT count(*) FROM facts WHERE p = 'P31' AND o = ref_id)
               WHEN 'field_property' THEN (SELECT count(*) FROM facts WHERE p = ref_id)
               ELSE (SELECT count(*) FROM facts WHERE p IN ('P31', 'P279') AND o = ref_id)
           END AS fact_count
    FROM mentions WHERE ref_id IS NOT NULL
"""
