"""Population, elevation and area queries over quantity statements with a unit, rank and date."""

from pyspark.sql import DataFrame, SparkSession

from placeloom.jobs.quantities import export_population_trends, export_with_units
from placeloom.plans import presets
from placeloom.queries import sql_parts as sql
from placeloom.queries.extraction import EXTRACT_COUNTRY_SQL
from placeloom.queries.settings import RUN_TIME
from placeloom.sources.tables import read_graph, read_table
from placeloom.storage.scratch import new_scratch_path


def extract_with_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export Czechia with its latest best-ranked quantities, in metres and square kilometres."""
    graph = read_graph(spark, data_dir)
    output_dir = new_scratch_path(spark, "export")
    statements = read_table(spark, data_dir, "quantity_statements")
    units = read_table(spark, data_dir, "measure_units")
    return export_with_units(
        graph, presets.CZECHIA, statements, units, output_dir, RUN_TIME
    ).records


def _latest_value_sql(link: str, value: str) -> str:
    return f"""(
        SELECT * FROM (SELECT s, as_of, {value} AS figure FROM candidates WHERE p = '{link}')
        WHERE figure IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY s ORDER BY as_of DESC NULLS LAST, figure) = 1
    )"""


def _unit_conversion_sql(dimension: str, target_si_factor: str) -> str:
    amount = sql.number("amount")
    return f"""CASE WHEN unit_id IS NULL THEN {amount}
        WHEN dimension = '{dimension}' AND si_factor > 0 AND isfinite({amount} * si_factor)
        THEN {amount} * si_factor / {target_si_factor} END"""


EXTRACT_WITH_UNITS_SQL = f"""
    WITH candidates AS (
        SELECT * FROM quantity_statements LEFT JOIN measure_units USING (unit_id)
        QUALIFY statement_rank = IF(
            bool_or(statement_rank = 'preferred') OVER (PARTITION BY s, p), 'preferred', 'normal')
    )
    SELECT entity_id, name_cs, name_en, settlement_type, latitude, longitude,
           people.figure AS population, people.as_of AS population_as_of,
           height.figure AS elevation_m, extent.figure AS area_km2, postal_code, website,
           founded_year, nuts_code, admin_level_1, admin_level_2, admin_level_3, export_date
    FROM ({EXTRACT_COUNTRY_SQL})
    LEFT JOIN {_latest_value_sql("P1082", sql.integer("amount"))} people ON people.s = entity_id
    LEFT JOIN {_latest_value_sql("P2044", _unit_conversion_sql("length", "1"))} height ON height.s = entity_id
    LEFT JOIN {_latest_value_sql("P2046", _unit_conversion_sql("area", "1e6"))} extent ON extent.s = entity_id
"""


def population_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each settlement's population time series, with the annualized change between dates."""
    triples = read_table(spark, data_dir, "triples")
    path = new_scratch_path(spark, "trends")
    statements = read_table(spark, data_dir, "quantity_statements")
    return export_population_trends(triples, presets.CZECHIA, statements, path)


POPULATION_TRENDS_SQL = f"""
    SELECT s AS entity_id, as_of, population, lag(as_of) OVER series AS previous_as_of,
           lag(population) OVER series AS previous_population,
           (population::HUGEINT - previous_population)::DOUBLE * 365.25 / (as_of - previous_as_of)
               AS change_per_year
    FROM (
        SELECT s, as_of, {sql.integer("amount")} AS population FROM quantity_statements
        WHERE p = 'P1082' AND statement_rank IN ('preferred', 'normal') AND as_of IS NOT NULL
            AND population IS NOT NULL AND s IN (SELECT s FROM {sql.settlements(None)})
        QUALIFY row_number() OVER (
            PARTITION BY s, as_of ORDER BY statement_rank DESC, population) = 1
    )
    WINDOW series AS (PARTITION BY s ORDER BY as_of)
"""
