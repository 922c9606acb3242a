"""Graph profiling and data quality queries for designing specs and debugging their results."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from placeloom import vocabulary as v
from placeloom.analysis import (
    class_counts,
    containment,
    estimates,
    graph_audit,
    spec_design,
)
from placeloom.jobs.sample import sample_graph
from placeloom.operators.cycles import find_cycles
from placeloom.operators.graph import facts
from placeloom.plans.extraction import value_properties
from placeloom.plans.presets import CZECHIA
from placeloom.plans.spec import Filters
from placeloom.queries import sql_parts as sql
from placeloom.queries.graph_steps import (
    TRANSITIVE_CLOSURE_SQL,
    UNITS_ABOVE_SQL,
    closure_sql,
)
from placeloom.sources.tables import read_graph, read_table
from placeloom.storage.scratch import new_scratch_path

_MEMBERSHIPS_SQL = "(SELECT DISTINCT s, o AS country_id FROM triples WHERE p = 'P17')"
_IN_COUNTRIES_SQL = sql.below("P131", sql.entities_with("P31", "Q58000010"))


def _triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "triples")


def multi_valued_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all values of multi-valued fields per entity instead of keeping only the minimum."""
    return spec_design.multi_valued_fields(_triples(spark, data_dir))


MULTI_VALUED_FIELDS_SQL = f"""
    SELECT s AS entity_id,
           string_agg(DISTINCT code, '|' ORDER BY code) AS postal_codes,
           count(DISTINCT code) AS postal_code_count,
           string_agg(DISTINCT site, '|' ORDER BY site) AS websites,
           count(DISTINCT site) AS website_count,
           count(DISTINCT people) AS population_count,
           min(people) AS population_min, max(people) AS population_max
    FROM (
        SELECT s, IF(p = 'P281', {sql.text("o")}, NULL) AS code,
               IF(p = 'P856', {sql.url("o")}, NULL) AS site,
               IF(p = 'P1082', {sql.integer("o")}, NULL) AS people
        FROM triples
    )
    WHERE code IS NOT NULL OR site IS NOT NULL OR people IS NOT NULL GROUP BY s
"""


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entities remaining after each filter to debug an unexpectedly small extraction."""
    spec = replace(CZECHIA, filters=Filters(min_population=1_000))
    return spec_design.filter_funnel(_triples(spark, data_dir), spec)


FILTER_FUNNEL_SQL = f"""
    WITH members AS (
        SELECT CASE
            WHEN s NOT IN (SELECT s FROM {sql.typed_entities()}) THEN 1
            WHEN s IN {sql.entities_with("P31", "Q19730508")} THEN 2
            WHEN {sql.min_value("m.s", "P625", sql.point("f.o"))} IS NULL THEN 3
            WHEN {sql.min_value("m.s", "P1082", "1", sql.number("f.o") + " >= 1000")} IS NULL THEN 4
            ELSE 5 END AS last_stage
        FROM {sql.entities_with("P17", "Q213")} m
    )
    SELECT stage_no, stage_name,
           (SELECT count(*) FROM members WHERE last_stage >= stage_no) AS entity_count,
           (SELECT count(*) FROM members WHERE last_stage = stage_no - 1) AS removed_count
    FROM (VALUES (1, 'country'), (2, 'type'), (3, 'not_historical'), (4, 'coordinates'),
                 (5, 'population')) stages(stage_no, stage_name)
"""


def region_batch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Czech settlements that an export batched by region would omit or duplicate."""
    return graph_audit.region_batch_gaps(_triples(spark, data_dir), CZECHIA, level_no=1)


REGION_BATCH_GAPS_SQL = f"""
    SELECT e.s AS entity_id, IF(count(r.top) = 0, 'lost', 'repeated') AS issue,
           count(r.top) AS region_count,
           e.s IN (SELECT s FROM triples WHERE p = 'P131') AS has_parent
    FROM {sql.settlements("Q213")} e
    LEFT JOIN {sql.below("P131", sql.CZECH_REGIONS)} r ON r.node = e.s
    GROUP BY e.s HAVING region_count <> 1
"""


def hierarchy_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure completeness and ambiguity in the administrative hierarchy of Czech settlements."""
    return graph_audit.hierarchy_completeness(_triples(spark, data_dir), CZECHIA)


HIERARCHY_COMPLETENESS_SQL = f"""
    SELECT first > 0 AS has_level_1, second > 0 AS has_level_2, third > 0 AS has_level_3,
           count(*) AS settlement_count,
           count(*) FILTER (greatest(first, second, third) > 1) AS ambiguous_count
    FROM (
        SELECT count(*) FILTER (level_no = 1) AS first, count(*) FILTER (level_no = 2) AS second,
               count(*) FILTER (level_no = 3) AS third
        FROM {sql.settlements("Q213")} LEFT JOIN {UNITS_ABOVE_SQL} ON entity_id = s GROUP BY s
    )
    GROUP BY ALL
"""


def property_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile property coverage per country to help choose a spec's fields."""
    return spec_design.property_catalog(_triples(spark, data_dir))


PROPERTY_CATALOG_SQL = f"""
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY country_id) AS total FROM {_MEMBERSHIPS_SQL}
    )
    SELECT country_id, p AS property, count(*) AS entity_count, sum(n)::BIGINT AS fact_count,
           count(*) FILTER (n > 1) AS multi_valued_count, max(n) AS max_values,
           count(*) / total AS coverage
    FROM members JOIN (SELECT s, p, count(DISTINCT o) AS n FROM triples GROUP BY s, p) USING (s)
    GROUP BY country_id, p, total
"""


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled entities and fallbacks to English or the id, per country and language."""
    return spec_design.label_coverage(read_graph(spark, data_dir))


LABEL_COVERAGE_SQL = f"""
    WITH members AS (
        SELECT country_id, coalesce(list(lang) FILTER (label <> ''), []) AS languages
        FROM {_MEMBERSHIPS_SQL} LEFT JOIN entity_labels ON id = s GROUP BY country_id, s
    )
    SELECT country_id, lang, count(*) FILTER (lang IN languages) AS labelled_count,
           count(*) FILTER (lang NOT IN languages AND 'en' IN languages) AS english_fallback_count,
           count(*) FILTER (lang NOT IN languages AND 'en' NOT IN languages) AS id_fallback_count
    FROM members
    JOIN (SELECT DISTINCT country_id, unnest(languages) AS lang FROM members) USING (country_id)
    GROUP BY country_id, lang
"""


def fanout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities that cause join fan-out, each with its highest-cardinality property."""
    return spec_design.fanout_profile(
        _triples(spark, data_dir), value_properties(CZECHIA)
    )


FANOUT_PROFILE_SQL = """
    SELECT s AS entity_id, product(n)::BIGINT AS solution_count,
           first(p ORDER BY n DESC, p) AS widest_property, max(n) AS widest_count
    FROM (
        SELECT s, p, count(DISTINCT o) AS n FROM triples
        WHERE p IN ('P625', 'P1082', 'P2044', 'P2046', 'P281', 'P856', 'P571', 'P605')
        GROUP BY s, p
    )
    GROUP BY s HAVING solution_count > 1
"""


def historical_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dissolved places that the historical filter misses because only a subclass marks them."""
    return graph_audit.historical_leaks(_triples(spark, data_dir))


HISTORICAL_LEAKS_SQL = f"""
    SELECT t.s AS entity_id, first(t.o ORDER BY hops, t.o) AS class_id, min(hops) AS hops
    FROM triples t JOIN {sql.below("P279", sql.ids("Q19730508"))} ON t.p = 'P31' AND t.o = node
    WHERE t.s NOT IN {sql.entities_with("P31", "Q19730508")} GROUP BY t.s
"""


def dangling_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links to entities missing from the graph, which break hierarchy and label resolution."""
    return graph_audit.dangling_links(read_graph(spark, data_dir))


DANGLING_LINKS_SQL = """
    SELECT p AS property, o AS missing_id, count(DISTINCT s) AS referrer_count,
           min(s) AS first_referrer
    FROM triples
    WHERE p IN ('P17', 'P31', 'P131', 'P279', 'P421', 'P1435', 'P6')
        AND o NOT IN (SELECT s FROM triples) AND o NOT IN (SELECT id FROM entity_labels)
    GROUP BY p, o
"""


def country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities located in a country by containment but missed by its country filter."""
    return graph_audit.country_conflicts(_triples(spark, data_dir))


COUNTRY_CONFLICTS_SQL = f"""
    SELECT DISTINCT e.s AS entity_id, c.top AS country_id,
           IF(stated IS NULL, 'no_country', 'other_country') AS issue,
           list_min(stated) AS stated_country
    FROM triples e JOIN {_IN_COUNTRIES_SQL} c ON e.p = 'P131' AND e.o = c.node
    LEFT JOIN (SELECT s, list(o) AS stated FROM triples WHERE p = 'P17' GROUP BY s) USING (s)
    WHERE stated IS NULL OR c.top NOT IN stated
"""


def hierarchy_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect cycles in the class and containment hierarchies so they can be repaired."""
    return find_cycles(facts(_triples(spark, data_dir), v.SUBCLASS_OF, v.LOCATED_IN))


HIERARCHY_CYCLES_SQL = f"""
    WITH closure AS MATERIALIZED ({TRANSITIVE_CLOSURE_SQL})
    SELECT up.property, up.node_id AS entity_id, min(up.ancestor_id) AS cycle_id,
           count(*) AS cycle_size
    FROM closure up JOIN closure back ON back.property = up.property
        AND back.node_id = up.ancestor_id AND back.ancestor_id = up.node_id
    GROUP BY up.property, up.node_id
    HAVING cycle_size > 1
        OR EXISTS (SELECT 1 FROM triples WHERE p = up.property AND s = up.node_id AND o = s)
"""


def screen_link_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag added class and containment links that are redundant or would create a cycle."""
    additions = read_table(spark, data_dir, "graph_changes").filter(
        "change_kind = 'add'"
    )
    link_properties = [v.SUBCLASS_OF, v.LOCATED_IN]
    return graph_audit.validate_proposed_links(
        _triples(spark, data_dir), additions, link_properties
    )


SCREEN_LINK_EDITS_SQL = f"""
    WITH paths AS MATERIALIZED (SELECT * EXCLUDE (hops) FROM ({TRANSITIVE_CLOSURE_SQL}))
    SELECT DISTINCT p AS property, s AS entity_id, o AS parent_id,
           s = o OR (p, s, o) IN (FROM paths) AS is_implied,
           s = o OR (p, o, s) IN (FROM paths) AS closes_cycle
    FROM graph_changes WHERE change_kind = 'add' AND p IN ('P279', 'P131')
"""


def class_instance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the instances and subclasses of each class to help choose a spec's root types."""
    return class_counts.class_instance_counts(_triples(spark, data_dir))


CLASS_INSTANCE_COUNTS_SQL = f"""
    SELECT top AS class_id, count(DISTINCT t.s) FILTER (node = top) AS direct_count,
           count(DISTINCT t.s) AS total_count, count(DISTINCT node) - 1 AS subclass_count
    FROM (
        SELECT node, top FROM {closure_sql("P279")} UNION SELECT o, o FROM triples WHERE p = 'P31'
    ) LEFT JOIN triples t ON t.p = 'P31' AND t.o = node
    GROUP BY top
"""


def population_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up settlement counts and population to each containing administrative unit, at any depth."""
    return containment.population_rollup(read_graph(spark, data_dir), CZECHIA)


POPULATION_ROLLUP_SQL = f"""
    SELECT top AS unit_id, {sql.label("top", "cs", "en")} AS unit_label,
           count(s) AS settlement_count, count(population) AS populated_count,
           TRY_CAST(sum(population) AS BIGINT) AS population_sum
    FROM {sql.below("P131", sql.entities_with("P31", "Q38911", "Q548611", "Q5153984"))}
    LEFT JOIN (
        SELECT s, {sql.min_value("e.s", "P1082", sql.integer("f.o"))} AS population
        FROM {sql.settlements(None)} e
    ) ON s = node
    GROUP BY top
"""


def admin_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's shortest containment path to a country, without using configured levels."""
    return containment.admin_paths(read_graph(spark, data_dir))


ADMIN_PATHS_SQL = f"""
    WITH RECURSIVE
    distance AS MATERIALIZED (
        SELECT node, min(hops) AS hops, {sql.label("node", "en")} AS name
        FROM {_IN_COUNTRIES_SQL} GROUP BY node
    ),
    step AS MATERIALIZED (
        SELECT e.s, a.name, min(e.o) AS o
        FROM triples e JOIN distance a ON a.node = e.s JOIN distance b ON b.node = e.o
        WHERE e.p = 'P131' AND a.hops = b.hops + 1 GROUP BY e.s, a.name
    ),
    paths(entity_id, country_id, hops, path_ids, path_labels) AS (
        SELECT node, node, 0, node, name FROM distance WHERE hops = 0
        UNION ALL
        SELECT s, country_id, hops + 1, s || '/' || path_ids, name || ' > ' || path_labels
        FROM paths JOIN step ON o = entity_id
    )
    SELECT * FROM paths WHERE hops > 0
"""


def inherit_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing time zones from the nearest containing unit that has one."""
    return containment.inherit_value(
        _triples(spark, data_dir), v.TIME_ZONE, "timezone_id"
    )


INHERIT_TIMEZONE_SQL = f"""
    SELECT e.s AS entity_id, {sql.min_value("top", "P421", sql.text("f.o"))} AS timezone_id,
           top AS source_id, hops
    FROM (SELECT DISTINCT s FROM triples WHERE p = 'P17') e
    LEFT JOIN {sql.below("P131", "(SELECT DISTINCT s FROM triples WHERE p = 'P421' AND o <> '')")}
        ON node = e.s
    QUALIFY row_number() OVER (PARTITION BY e.s ORDER BY hops, top) = 1
"""


def approx_property_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many entities and distinct values each property has."""
    return estimates.property_cardinality(_triples(spark, data_dir))


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate population, elevation and area quantiles per country."""
    properties = (v.POPULATION, v.ELEVATION, v.AREA)
    percentiles = (10, 25, 50, 75, 90, 99)
    return estimates.numeric_quantiles(
        _triples(spark, data_dir), properties, percentiles
    )


def approx_hot_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: property-value pairs that account for a large share of all triples."""
    return estimates.find_heavy_hitters(_triples(spark, data_dir), share=0.005)


APPROX_HOT_OBJECTS_SQL = """
    SELECT p, o, count(*) AS count_estimate, (SELECT count(*) FROM triples) AS total_rows
    FROM triples GROUP BY p, o HAVING 200 * count_estimate >= total_rows
"""


def sample_test_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a self-contained 10% sample of the graph for testing specs quickly."""
    return sample_graph(
        read_graph(spark, data_dir), new_scratch_path(spark, "sample"), fraction=0.1
    )
