"""Statistics, name search and coordinate validation over one export per country."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    desc,
    expr,
    inline,
    lit,
    struct,
    trim,
    when,
)

from placeloom.errors import SpecError
from placeloom.functions.columns import all_of, exact_sum, with_columns_evaluated_once
from placeloom.functions.geo import distance_km, is_valid_coordinate
from placeloom.functions.text import fold, spaced_words
from placeloom.operators.joins import skew_join
from placeloom.operators.ordering import middle_values, top_per_group
from placeloom.operators.records import present
from placeloom.operators.spatial import (
    find_pairs_within_radius,
    filter_valid_coordinates,
    find_nearest_sites,
)
from placeloom.sources.tables import PLACE_KEY, create_literal_df
from placeloom.storage.sizing import save_measured

REGION_KEY = ("iso_code", "admin_level_1")
COORDINATE_COLUMNS = ("latitude", "longitude")


def region_statistics(records: DataFrame) -> DataFrame:
    """Compute counts, totals and the exact median population per region and per country.

    Records without a region are grouped under an empty region name.
    """
    keys = ["iso_code", "scope", "admin_level_1"]
    scoped = records.select(
        "iso_code",
        expr(
            "stack(2, 'region', coalesce(admin_level_1, ''), 'country', '') AS (scope, unit)"
        ),
        "population",
        present(records, "area_km2").alias("area_km2"),
        present(records, "elevation_m").alias("elevation_m"),
    ).withColumnRenamed("unit", "admin_level_1")
    totals = scoped.groupBy(*keys).agg(
        F.count("*").alias("settlement_count"),
        F.count("population").alias("populated_count"),
        exact_sum(col("population")).alias("population_sum"),
        F.sum("area_km2").alias("area_sum_km2"),
        avg("elevation_m").alias("mean_elevation_m"),
    )
    return totals.join(
        middle_values(scoped, keys, "population"), keys, "left"
    ).selectExpr(
        *keys,
        "settlement_count",
        "populated_count",
        "population_sum",
        "lower_middle / 2 + upper_middle / 2 AS population_median",
        "area_sum_km2",
        "mean_elevation_m",
    )


def largest_settlements(records: DataFrame, count: int = 10) -> DataFrame:
    """Return the most populous settlements per region, with their share of its population."""
    eligible = records.filter("population IS NOT NULL AND admin_level_1 != ''")
    order_by = [desc("population"), "entity_id"]
    totals = eligible.groupBy(*REGION_KEY).agg(
        expr("double(sum(CAST(population AS DECIMAL(20, 0)))) AS total")
    )
    top_settlements = top_per_group(eligible, REGION_KEY, order_by, count, "rank_no")
    return top_settlements.join(totals, list(REGION_KEY)).selectExpr(
        *REGION_KEY,
        "rank_no",
        "entity_id",
        "name_local",
        "population",
        "try_divide(population, total) AS population_share",
    )


def search_names(records: DataFrame, queries: Sequence[str]) -> DataFrame:
    """Return records where every query token is a prefix of a word in the local or English name.

    Matching ignores case and accents. ``whole_words`` distinguishes whole-word matches from prefix
    matches. All queries run in a single scan, with no shuffle.
    """
    queries_df = create_literal_df(
        records.sparkSession, [(query,) for query in queries], "text string"
    )
    normalized = queries_df.select("text", spaced_words(col("text"))).take(len(queries))
    tokens_by_query = {
        query: normalized_text.split() for query, normalized_text in normalized
    }
    if not tokens_by_query or not all(tokens_by_query.values()):
        raise SpecError("every search needs at least one letter or digit")

    names = col("names")
    match_structs = [
        struct(
            lit(query).alias("search_text"),
            all_of(names.contains(f" {token}") for token in tokens).alias("found"),
            all_of(names.contains(f" {token} ") for token in tokens).alias(
                "whole_words"
            ),
        )
        for query, tokens in tokens_by_query.items()
    ]
    return (
        records.withColumn(
            "names", spaced_words(concat_ws(" ", "name_local", "name_en"))
        )
        .select(*PLACE_KEY, "name_local", inline(array(*match_structs)))
        .filter("found")
        .select("search_text", *PLACE_KEY, "name_local", "whole_words")
    )


def duplicate_settlements(records: DataFrame, radius_km: float = 2.0) -> DataFrame:
    """Find nearby same-country place pairs whose names match ignoring case, accents and padding."""
    normalized = filter_valid_coordinates(records).withColumn(
        "name", trim(fold(col("name_local")))
    )
    return find_pairs_within_radius(
        normalized.filter("name != ''"), ["iso_code", "name"], radius_km
    ).drop("name")


def nearest_city(records: DataFrame, city_type: str = "city") -> DataFrame:
    """Match each geolocated settlement to the nearest other city in its country, if any."""
    places = filter_valid_coordinates(records)
    point_cols = (*PLACE_KEY, *COORDINATE_COLUMNS)
    cities = places.filter(col("settlement_type") == city_type).select(
        *point_cols, "name_local"
    )
    nearest = find_nearest_sites(
        places.select(*point_cols), cities, ["iso_code"]
    ).selectExpr(
        *PLACE_KEY,
        "site.entity_id AS city_id",
        "site.name_local AS city_name",
        "distance_km",
    )
    return places.select(*PLACE_KEY).join(nearest, list(PLACE_KEY), "left")


def country_centres(records: DataFrame) -> DataFrame:
    """Compute each country's center as its median latitude and longitude, robust to outliers."""
    coordinates = filter_valid_coordinates(records).selectExpr(
        "iso_code", "posexplode(array(latitude, longitude)) AS (axis, degrees)"
    )
    return (
        middle_values(coordinates, ["iso_code", "axis"], "degrees")
        .groupBy("iso_code")
        .agg(
            expr("min(IF(axis = 0, lower_middle, NULL)) AS centre_latitude"),
            expr("min(IF(axis = 1, lower_middle, NULL)) AS centre_longitude"),
        )
    )


def coordinate_outliers(records: DataFrame, radius_km: float = 1000.0) -> DataFrame:
    """Find records with ``incomplete``, ``swapped``, ``out_of_range`` or ``far`` coordinates."""
    latitude = col("latitude")
    longitude = col("longitude")
    lat_missing, lon_missing = (
        present(records, name).isNull() for name in COORDINATE_COLUMNS
    )

    def is_plausible(lat: Column, lon: Column) -> Column:
        distance = distance_km(
            lat, lon, col("centre_latitude"), col("centre_longitude")
        )
        return is_valid_coordinate(lat, lon) & (distance <= radius_km)

    issue = (
        when(lat_missing != lon_missing, "incomplete")
        .when(lat_missing | is_plausible(latitude, longitude), None)
        .when(is_plausible(longitude, latitude), "swapped")
        .when(~is_valid_coordinate(latitude, longitude), "out_of_range")
        .otherwise("far")
    )
    with_centres = skew_join(
        records, save_measured(country_centres(records)), "iso_code", "left"
    )
    flagged = with_columns_evaluated_once(with_centres, {"issue": issue})
    return flagged.filter("issue IS NOT NULL").select(*PLACE_KEY, "issue")
