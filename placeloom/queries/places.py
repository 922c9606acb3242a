"""Statistics, search, coordinate validation and imputation on each country's latest export."""

from pyspark.sql import DataFrame, SparkSession

from placeloom.analysis import gap_filling, gazetteer
from placeloom.queries import sql_parts as sql
from placeloom.queries.settings import SEARCH_TERMS, read_latest_exports

_DISTANCE_SQL = sql.distance("a.latitude", "a.longitude", "b.latitude", "b.longitude")


def region_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate settlement statistics per region and per country."""
    return gazetteer.region_statistics(read_latest_exports(spark, data_dir))


REGION_STATISTICS_SQL = f"""
    SELECT iso_code, IF(grouping(unit) = 0, 'region', 'country') AS scope,
           coalesce(unit, '') AS admin_level_1, count(*) AS settlement_count,
           count(population) AS populated_count,
           TRY_CAST(sum(population) AS BIGINT) AS population_sum,
           median(population::DOUBLE) AS population_median,
           sum({sql.present("area_km2")}) AS area_sum_km2,
           avg({sql.present("elevation_m")}) AS mean_elevation_m
    FROM (SELECT *, coalesce(admin_level_1, '') AS unit FROM {sql.LATEST_RECORDS})
    GROUP BY GROUPING SETS ((iso_code, unit), (iso_code))
"""


def largest_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most populous settlements in each region."""
    return gazetteer.largest_settlements(read_latest_exports(spark, data_dir), count=10)


LARGEST_SETTLEMENTS_SQL = f"""
    SELECT iso_code, admin_level_1,
           (row_number() OVER (region ORDER BY population DESC, entity_id))::INTEGER AS rank_no,
           entity_id, name_local, population,
           population / nullif(sum(population) OVER region, 0) AS population_share
    FROM {sql.LATEST_RECORDS} WHERE population IS NOT NULL AND admin_level_1 <> ''
    WINDOW region AS (PARTITION BY iso_code, admin_level_1)
    QUALIFY rank_no <= 10
"""


def name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search settlement names by token and token prefix, ignoring case and accents."""
    return gazetteer.search_names(read_latest_exports(spark, data_dir), SEARCH_TERMS)


def duplicate_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate settlements with different ids, which deduplication by id cannot catch."""
    return gazetteer.duplicate_settlements(
        read_latest_exports(spark, data_dir), radius_km=2.0
    )


def nearest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each settlement's nearest city in the same country, to disambiguate shared names."""
    return gazetteer.nearest_city(read_latest_exports(spark, data_dir))


NEAREST_CITY_SQL = f"""
    SELECT * FROM (
        SELECT a.iso_code, a.entity_id, b.entity_id AS city_id, b.name_local AS city_name,
               IF(city_id IS NULL, NULL, {_DISTANCE_SQL}) AS distance_km
        FROM {sql.GEOLOCATED_RECORDS} a
        LEFT JOIN (SELECT * FROM {sql.GEOLOCATED_RECORDS} WHERE settlement_type = 'city') b
            ON b.iso_code = a.iso_code AND b.entity_id <> a.entity_id
        QUALIFY city_id IS NULL
            OR distance_km <= 1e-6 + min(distance_km) OVER (PARTITION BY a.iso_code, a.entity_id)
    )
    QUALIFY row_number() OVER (PARTITION BY iso_code, entity_id ORDER BY city_id) = 1
"""


def coordinate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag coordinates that are incomplete, out of range, swapped or far from their country."""
    return gazetteer.coordinate_outliers(
        read_latest_exports(spark, data_dir), radius_km=1000.0
    )


COORDINATE_OUTLIERS_SQL = f"""
    SELECT iso_code, entity_id, CASE
        WHEN (lat IS NULL) <> (lon IS NULL) THEN 'incomplete'
        WHEN lat IS NULL THEN NULL
        WHEN abs(lat) <= 90 AND abs(lon) <= 180
             AND {sql.distance("lat", "lon", "north", "east")} <= 1000 THEN NULL
        WHEN abs(lon) <= 90 AND abs(lat) <= 180
             AND {sql.distance("lon", "lat", "north", "east")} <= 1000 THEN 'swapped'
        WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'out_of_range'
        ELSE 'far' END AS issue
    FROM (
        SELECT *, {sql.present("latitude")} AS lat, {sql.present("longitude")} AS lon
        FROM {sql.LATEST_RECORDS}
    ) LEFT JOIN (
        SELECT iso_code, list_sort(list(latitude))[(count(*) + 1) // 2] AS north,
               list_sort(list(longitude))[(count(*) + 1) // 2] AS east
        FROM {sql.GEOLOCATED_RECORDS} GROUP BY iso_code
    ) USING (iso_code)
    WHERE issue IS NOT NULL
"""


def impute_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing settlement populations from the other fields."""
    return gap_filling.impute_population(read_latest_exports(spark, data_dir))


def classify_settlement_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing settlement types from size and other fields."""
    return gap_filling.classify_settlement_type(read_latest_exports(spark, data_dir))


def predict_missing_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the region of settlements with an incomplete hierarchy from their coordinates."""
    return gap_filling.predict_region(read_latest_exports(spark, data_dir))
