"""Queries that normalize and reconcile saved responses from a graph query service."""

from pyspark.sql import DataFrame, SparkSession

from placeloom.functions.values import short_id
from placeloom.jobs.normalize import normalize_responses, quarantine_bindings
from placeloom.plans import normalization
from placeloom.plans.normalization import BINDING_ORDER
from placeloom.queries import sql_parts as sql
from placeloom.queries.settings import RECORD_SPEC, RUN_TIME
from placeloom.sources import responses
from placeloom.sources.tables import read_table
from placeloom.storage.scratch import new_scratch_path

# Only the required fields are needed to validate a binding.
_VALIDATION_SPEC = RECORD_SPEC.required_only()

RESPONSES_SQL = """(
    SELECT *, CASE WHEN json_valid(body_text) THEN
        CASE WHEN json_type(body_text, '$.results.bindings') = 'ARRAY'
             THEN json_extract(body_text, '$.results.bindings[*]') END END AS bindings
    FROM (SELECT DISTINCT * FROM query_responses)
)"""
BINDINGS_SQL = f"""(
    SELECT response_id, run_id, region_id, fetched_at, unnest(bindings) AS binding,
           generate_subscripts(bindings, 1)::INTEGER AS binding_no
    FROM {RESPONSES_SQL}
)"""


def binding_value_sql(variable: str) -> str:
    """Return SQL that extracts a variable's string value from the ``binding`` column."""
    return f"json_extract_string(binding, '$.{variable}.value')"


_HAS_LAT_LON_SQL = "json_exists(binding, '$.lat') AND json_exists(binding, '$.lon')"
CANDIDATES_SQL = f"""(
    SELECT *, {sql.text(sql.short_id(binding_value_sql("settlement")))} AS entity_id,
           {sql.text(binding_value_sql("settlementLabel"))} AS name_local,
           nullif(coalesce({binding_value_sql("typeLabel")}, {sql.short_id(binding_value_sql("type"))}), '')
               AS settlement_type,
           CASE WHEN {_HAS_LAT_LON_SQL} THEN {sql.number(binding_value_sql("lat"))} END AS latitude,
           CASE WHEN {_HAS_LAT_LON_SQL} THEN {sql.number(binding_value_sql("lon"))} END AS longitude,
           concat_ws(',', IF(entity_id IS NULL, 'entity_id', NULL),
                     IF(name_local IS NULL, 'name_local', NULL),
                     IF(settlement_type IS NULL, 'settlement_type', NULL),
                     IF(latitude IS NULL, 'latitude', NULL),
                     IF(longitude IS NULL, 'longitude', NULL)) AS failed_columns
    FROM {BINDINGS_SQL}
)"""
_FIRST_VALID_SQL = f"""(
    SELECT * FROM {CANDIDATES_SQL} WHERE failed_columns = ''
    QUALIFY row_number() OVER (PARTITION BY run_id, entity_id ORDER BY response_id, binding_no) = 1
)"""


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_responses")


def _candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalization.build_candidates(
        _read_responses(spark, data_dir), _VALIDATION_SPEC
    )


def _read_bindings(spark: SparkSession, data_dir: str, *variables: str) -> DataFrame:
    parsed_df = responses.parse_responses(_read_responses(spark, data_dir), variables)
    return responses.explode_bindings(parsed_df).filter("binding_no IS NOT NULL")


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the saved responses into one export per run, quarantining invalid bindings."""
    responses_df = _read_responses(spark, data_dir)
    output_dir = new_scratch_path(spark, "runs")
    return normalize_responses(responses_df, RECORD_SPEC, output_dir, RUN_TIME).records


NORMALIZE_RECORDS_SQL = f"""
    SELECT run_id, entity_id, name_local, settlement_type, latitude, longitude,
           {sql.integer(binding_value_sql("population"))} AS population,
           {sql.number(binding_value_sql("elevation"))} AS elevation_m,
           {sql.number(binding_value_sql("area"))} AS area_km2,
           {sql.text(binding_value_sql("postal_code"))} AS postal_code,
           {sql.url(binding_value_sql("website"))} AS website,
           {sql.year(binding_value_sql("inception"))} AS founded_year,
           {sql.text(binding_value_sql("nuts_code"))} AS nuts_code,
           {sql.text(binding_value_sql("admin1Label"))} AS admin_level_1,
           {sql.text(binding_value_sql("admin2Label"))} AS admin_level_2,
           {sql.text(binding_value_sql("admin3Label"))} AS admin_level_3,
           '2025-07-01' AS export_date
    FROM {_FIRST_VALID_SQL}
"""


def scan_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the saved responses into one row per term, preserving binding order."""
    return responses.scan_bindings(_read_responses(spark, data_dir))


SCAN_BINDINGS_SQL = f"""
    SELECT response_id, binding_no, entry.key AS variable_name,
           entry.value['type'] AS term_type, entry.value['value'] AS term_value,
           entry.value['datatype'] AS term_datatype, entry.value['xml:lang'] AS term_lang
    FROM (
        SELECT response_id, binding_no,
               unnest(map_entries(binding::MAP(VARCHAR, MAP(VARCHAR, VARCHAR)))) AS entry
        FROM {BINDINGS_SQL}
    )
"""


def reject_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid bindings, listing the required columns that failed validation."""
    return quarantine_bindings(
        _candidates(spark, data_dir), new_scratch_path(spark, "quarantine")
    )


REJECT_ROWS_SQL = f"""
    SELECT response_id, binding_no, run_id, entity_id, failed_columns
    FROM {CANDIDATES_SQL} WHERE failed_columns <> ''
"""


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fetched, skipped, duplicate and exported row counts of each run."""
    return normalization.stage_counts(_candidates(spark, data_dir))


STAGE_COUNTS_SQL = f"""
    SELECT run_id, response_count, unusable_count, count(binding_no) AS fetched_rows,
           count(*) FILTER (failed_columns <> '') AS skipped_rows,
           count(*) FILTER (failed_columns = '')
               - count(DISTINCT entity_id) FILTER (failed_columns = '') AS duplicate_rows,
           count(DISTINCT entity_id) FILTER (failed_columns = '') AS exported_rows
    FROM (
        SELECT run_id, count(*) AS response_count, count(*) - count(bindings) AS unusable_count
        FROM {RESPONSES_SQL} GROUP BY run_id
    ) LEFT JOIN {CANDIDATES_SQL} USING (run_id)
    GROUP BY run_id, response_count, unusable_count
"""


def dedupe_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report variables whose values conflict when deduplicating to each entity's first record."""
    variables = ["type", "lat", "lon", "population", "postal_code"]
    return normalization.dedupe_conflicts(
        _read_responses(spark, data_dir), _VALIDATION_SPEC, variables
    )


DEDUPE_CONFLICTS_SQL = f"""
    SELECT run_id, entity_id, variable_name, count(DISTINCT offer) AS value_count,
           first(offer ORDER BY response_id, binding_no) AS kept_value
    FROM (
        SELECT *, json_extract_string(binding, '$.' || variable_name || '.value') AS offer
        FROM {CANDIDATES_SQL},
             unnest(['type', 'lat', 'lon', 'population', 'postal_code']) names(variable_name)
        WHERE failed_columns = ''
    )
    GROUP BY run_id, entity_id, variable_name HAVING value_count > 1
"""


def region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bindings, entities and entities shared with other regions, per run and region."""
    return normalization.region_counts(_read_responses(spark, data_dir))


REGION_COUNTS_SQL = f"""
    SELECT run_id, region_id, count(*) AS binding_count, count(DISTINCT entity_id) AS entity_count,
           count(DISTINCT entity_id) FILTER (regions > 1) AS shared_count
    FROM (
        SELECT *, count(DISTINCT region_id) OVER (PARTITION BY run_id, entity_id) AS regions
        FROM {CANDIDATES_SQL} WHERE region_id IS NOT NULL
    )
    GROUP BY run_id, region_id
"""


def unfetched_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's regions with no complete response, so that only those are retried."""
    return normalization.unfetched_regions(_read_responses(spark, data_dir))


UNFETCHED_REGIONS_SQL = f"""
    SELECT run_id, region_id, count(*) AS response_count, max(response_id) AS last_response_id,
           last(http_status ORDER BY response_id) AS last_status,
           last(fetched_at ORDER BY response_id) AS last_fetched_at
    FROM {RESPONSES_SQL} WHERE region_id IS NOT NULL
    GROUP BY run_id, region_id HAVING count(bindings) = 0
"""


def term_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each binding's raw name and population strings, with null for unbound variables."""
    return _read_bindings(spark, data_dir, "settlementLabel", "population").select(
        *BINDING_ORDER,
        responses.term_value("settlementLabel").alias("name_text"),
        responses.term_value("population").alias("population_text"),
    )


TERM_VALUE_SQL = f"""
    SELECT response_id, binding_no, {binding_value_sql("settlementLabel")} AS name_text,
           {binding_value_sql("population")} AS population_text
    FROM {BINDINGS_SQL}
"""


def shorten_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each binding's raw entity IRI and the entity id extracted from it."""
    iri = responses.term_value("settlement")
    return _read_bindings(spark, data_dir, "settlement").select(
        *BINDING_ORDER, iri.alias("entity_iri"), short_id(iri).alias("entity_id")
    )


SHORTEN_IDS_SQL = f"""
    SELECT response_id, binding_no, {binding_value_sql("settlement")} AS entity_iri,
           {sql.short_id("entity_iri")} AS entity_id
    FROM {BINDINGS_SQL}
"""


def dedupe_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid record per run and entity, with its source binding for lineage."""
    deduplicated_df = normalization.select_first_valid_records(
        _candidates(spark, data_dir), _VALIDATION_SPEC
    )
    return deduplicated_df.select("run_id", "entity_id", *BINDING_ORDER, "name_local")


DEDUPE_FIRST_SQL = f"""
    SELECT run_id, entity_id, response_id, binding_no, name_local FROM {_FIRST_VALID_SQL}
"""
