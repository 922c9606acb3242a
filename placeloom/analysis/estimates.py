"""Approximate statistics for very large graphs, using fixed-size sketches per task and group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    posexplode,
    xxhash64,
)

from placeloom.errors import SpecError
from placeloom.functions.values import to_number
from placeloom.operators.graph import facts, property_values
from placeloom.operators.joins import skew_join
from placeloom.session import run_concurrently
from placeloom.storage.sizing import save_measured
from placeloom.vocabulary import COUNTRY

# 2**15 registers give a standard error of about 0.6%, and small sets are counted almost exactly.
_HLL_PRECISION = 15
# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 1000
_MIN_SHARE = 2e-4


def property_cardinality(triples: DataFrame) -> DataFrame:
    """Count rows per property and estimate its distinct subjects and values with HyperLogLog."""

    def estimate_distinct(column: str) -> Column:
        # Hash first, because the sketch ignores empty strings.
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(column), _HLL_PRECISION))

    return triples.groupBy(col("p").alias("property")).agg(
        count("*").alias("row_count"),
        estimate_distinct("s").alias("subject_estimate"),
        estimate_distinct("o").alias("value_estimate"),
    )


def numeric_quantiles(
    triples: DataFrame, properties: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles per country and numeric property."""
    numeric_values = (
        facts(triples, *properties)
        .distinct()
        .select(col("s").alias("entity_id"), "p", to_number(col("o")).alias("number"))
        .dropna()
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = (
        skew_join(
            numeric_values, property_values(triples, COUNTRY, "country_id"), "entity_id"
        )
        .groupBy("country_id", col("p").alias("property"))
        .agg(
            count("*").alias("value_count"),
            percentile_approx("number", probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
    )
    exploded = quantiles.select(
        "*", posexplode(lit(list(percentiles))).alias("place", "percentile")
    )
    return exploded.selectExpr(
        "country_id",
        "property",
        "percentile",
        "value_count",
        "estimates[place] AS estimate",
    )


def find_heavy_hitters(triples: DataFrame, share: float = 0.005) -> DataFrame:
    """Return the (property, value) pairs that account for at least ``share`` of all rows.

    A frequent-items sketch yields at most ``2 / share`` candidates, with no false negatives. Only
    the candidates are then counted, so the long tail of rare values is never shuffled.
    """
    if not _MIN_SHARE <= share <= 1:
        raise SpecError(f"the share must lie between {_MIN_SHARE} and 1, got {share}")
    pairs = triples.select("p", "o", xxhash64("p", "o").alias("pair"))
    sketch = pairs.freqItems(["pair"], share / 2)
    candidates, total_rows = run_concurrently(
        triples.sparkSession,
        lambda: save_measured(sketch.select(explode("pair_freqItems").alias("pair"))),
        triples.count,
    )
    return (
        skew_join(pairs, candidates, "pair", "left_semi")
        .groupBy("p", "o")
        .agg(count("*").alias("count_estimate"))
        .filter(col("count_estimate") / max(total_rows, 1) >= share)
        .withColumn("total_rows", lit(total_rows).cast("bigint"))
    )
