"""Select and convert quantities that have a unit, rank and date: population, elevation and area."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expr,
    isnull,
    lag,
    lit,
    struct,
    unix_date,
    when,
)

from placeloom.functions.values import is_finite, to_integer, to_number
from placeloom.operators.graph import facts
from placeloom.operators.joins import skew_join
from placeloom.storage.sizing import measure
from placeloom.vocabulary import AREA, ELEVATION, POPULATION

# Maps each measured property to its dimension and the SI conversion factor of its export unit.
MEASURES = {ELEVATION: ("length", 1.0), AREA: ("area", 1e6)}
QUANTITIES = (POPULATION, *MEASURES)
DAYS_PER_YEAR = 365.25


def _rank_statements(statements: DataFrame, *properties: str) -> DataFrame:
    """Keep preferred and normal statements, adding ``rank`` 0 for preferred and 1 for normal."""
    accepted_df = facts(statements, *properties).filter(
        "statement_rank IN ('preferred', 'normal')"
    )
    return accepted_df.withColumn("rank", expr("int(statement_rank = 'normal')"))


def _with_units(statements: DataFrame, units: DataFrame) -> DataFrame:
    unit_lookup = measure(units.select("unit_id", "dimension", "si_factor"))
    return skew_join(statements, unit_lookup, "unit_id", "left")


def _is_convertible(prop: str) -> Column:
    factor = col("si_factor")
    is_valid_unit = (
        (col("dimension") == MEASURES[prop][0]) & (factor > 0) & is_finite(factor)
    )
    return isnull("unit_id") | coalesce(is_valid_unit, lit(False))


def _converted_value(prop: str) -> Column:
    """Return a statement's amount in the export unit, or null if it is invalid or unconvertible."""
    if prop == POPULATION:
        return to_integer(col("amount"))
    amount = to_number(col("amount"))
    si_amount = amount * col("si_factor")
    is_valid = _is_convertible(prop) & is_finite(si_amount)
    return when(isnull("unit_id"), amount).when(is_valid, si_amount / MEASURES[prop][1])


def latest_quantities(statements: DataFrame, units: DataFrame) -> DataFrame:
    """Return one row per entity ``s``, with a ``value`` and ``as_of`` struct for each property.

    The candidates are the preferred statements if any exist, even invalid ones, and otherwise the
    normal ones. The latest valid candidate wins. Undated candidates sort last, and ties are broken
    by the smallest value.
    """
    agg_exprs = []
    for prop in QUANTITIES:
        recency_keys = [
            isnull("as_of").alias("undated"),
            (-unix_date("as_of")).alias("age"),
        ]
        candidate = struct(
            "rank", *recency_keys, _converted_value(prop).alias("value"), "as_of"
        )
        matches_prop = col("p") == prop
        best = F.min(when(matches_prop & _converted_value(prop).isNotNull(), candidate))
        has_best_rank = best["rank"] == F.min(when(matches_prop, col("rank")))
        agg_exprs.append(
            when(has_best_rank, best.dropFields("rank", "undated", "age")).alias(prop)
        )
    return (
        _with_units(_rank_statements(statements, *QUANTITIES), units)
        .groupBy("s")
        .agg(*agg_exprs)
    )


def unconvertible_statements(statements: DataFrame, units: DataFrame) -> DataFrame:
    """Return best-ranked statements with an unknown unit, invalid SI factor or wrong dimension."""
    ranked_df = _rank_statements(statements, *MEASURES)
    is_convertible = coalesce(
        *[when(col("p") == prop, _is_convertible(prop)) for prop in MEASURES]
    )
    best_ranks = ranked_df.groupBy("s", "p").agg(F.min("rank").alias("rank"))
    invalid_df = skew_join(
        _with_units(ranked_df, units).filter(~is_convertible),
        best_ranks,
        ["rank", "p", "s"],
    )
    return invalid_df.select(*statements.columns).distinct()


def population_series(statements: DataFrame) -> DataFrame:
    """Return one population per entity and date, with the annualized change since the prior date.

    Each date uses its smallest preferred value, falling back to the smallest normal one. Values
    are deduplicated by date first, so the number of dates bounds the window partition size.
    """
    ranked_df = _rank_statements(statements, POPULATION).withColumn(
        "population", _converted_value(POPULATION)
    )
    valid_df = ranked_df.dropna(subset=["as_of", "population"])
    by_date = valid_df.groupBy(col("s").alias("entity_id"), "as_of")
    series = by_date.agg(expr("min(struct(rank, population)).population AS population"))
    window = Window.partitionBy("entity_id").orderBy("as_of")
    lagged_df = series.withColumns(
        {f"previous_{name}": lag(name).over(window) for name in ("as_of", "population")}
    )
    growth = col("population").cast("decimal(20, 0)") - col("previous_population")
    days = datediff("as_of", "previous_as_of")
    return lagged_df.withColumn(
        "change_per_year", growth.cast("double") * DAYS_PER_YEAR / days
    )
