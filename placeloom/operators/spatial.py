"""Exact spatial joins built from equi-joins, for points that may be heavily clustered.

Inputs must have an ``entity_id`` that is unique within the grouping keys, and a valid ``latitude``
and ``longitude``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from placeloom.functions.geo import (
    distance_km,
    is_valid_coordinate,
    to_cartesian,
    z_order,
)
from placeloom.operators.joins import skew_join
from placeloom.operators.ordering import ROW_NO, keep_first, number_rows
from placeloom.session import shuffle_partitions
from placeloom.storage.scratch import checkpoint, materialize
from placeloom.storage.sizing import Measured, save_measured

AXES = ("x", "y", "z")
# Distances that differ by no more than a millimetre count as equal.
TIE_KM = 1e-6
# Margin added to pruning bounds to allow for ties and floating-point error.
_TOLERANCE_KM = 2 * TIE_KM
_FAN_OUT_BITS = 3
# Grid cells with more points than this are salted across multiple tasks.
POINTS_PER_BLOCK = 500


def filter_valid_coordinates(records: DataFrame) -> DataFrame:
    """Keep the records with a valid latitude and longitude."""
    return records.filter(is_valid_coordinate(col("latitude"), col("longitude")))


def _with_cartesian_coordinates(points: DataFrame) -> DataFrame:
    return points.withColumns(to_cartesian(col("latitude"), col("longitude")))


def _distance_to(other: str) -> Column:
    coordinate_cols = (
        "latitude",
        "longitude",
        f"{other}.latitude",
        f"{other}.longitude",
    )
    return distance_km(*map(col, coordinate_cols))


def find_pairs_within_radius(
    points: DataFrame, keys: Sequence[str], radius_km: float
) -> DataFrame:
    """Find all pairs of points with equal ``keys`` at most ``radius_km`` apart, smaller id first.

    Each point probes only the 3D grid cells that its radius overlaps, so the number of comparisons
    is proportional to the pairs found, and a frequent key such as a common name adds no cost by
    itself. Dense cells are salted into blocks.
    """
    search_radius_km = radius_km + _TOLERANCE_KM
    cell_size_km = 4 * search_radius_km
    join_keys = [*keys, *[f"cube_{axis}" for axis in AXES]]
    xyz_df = checkpoint(
        _with_cartesian_coordinates(
            points.select(*keys, "entity_id", "latitude", "longitude")
        )
    )

    indexed_df = xyz_df.selectExpr(
        *keys,
        *[f"floor({axis} / {cell_size_km}D) AS cube_{axis}" for axis in AXES],
        "struct(entity_id, latitude, longitude) AS other",
    )
    dense_cells = save_measured(
        indexed_df.groupBy(*join_keys)
        .agg(expr(f"ceil(count(*) / {POINTS_PER_BLOCK}) AS blocks"))
        .filter("blocks > 1")
    )
    probe_df = xyz_df
    for axis in AXES:
        cell_bounds = (
            f"floor(({axis} {sign} {search_radius_km}D) / {cell_size_km}D)"
            for sign in "-+"
        )
        probe_df = probe_df.selectExpr(
            "*", f"explode(sequence({', '.join(cell_bounds)})) AS cube_{axis}"
        )
    if dense_cells.rows:
        indexed_df = skew_join(indexed_df, dense_cells, join_keys, "left").selectExpr(
            *join_keys,
            "other",
            "pmod(xxhash64(other.entity_id), coalesce(blocks, 1)) AS block",
        )
        probe_df = skew_join(probe_df, dense_cells, join_keys, "left").selectExpr(
            "*", "explode(sequence(0, coalesce(blocks, 1) - 1)) AS block"
        )
        join_keys = [*join_keys, "block"]
        # Use a fixed partition count, because a small input here can produce many comparisons.
        num_partitions = shuffle_partitions(points.sparkSession)
        indexed_df = indexed_df.repartition(num_partitions, *join_keys)
        probe_df = probe_df.repartition(num_partitions, *join_keys)

    pairs = probe_df.join(indexed_df, join_keys).filter("entity_id < other.entity_id")
    return pairs.select(
        *keys,
        col("entity_id").alias("entity_id_a"),
        col("other.entity_id").alias("entity_id_b"),
        _distance_to("other").alias("distance_km"),
    ).filter(col("distance_km") <= radius_km)


def _number_sites(sites: DataFrame, keys: Sequence[str]) -> Measured:
    """Number the sites from 0 along a Z-order curve, in the ``node`` column."""
    # Among co-located sites only the first can win, or the second if the first is the query point.
    candidates = keep_first(
        sites, [*keys, "latitude", "longitude"], ["entity_id"], count=2
    )
    z_order_df = candidates.withColumn(
        "_curve", z_order(col("latitude"), col("longitude"))
    )
    numbered_df = number_rows(z_order_df, ["_curve", "entity_id"], within=keys)
    site = struct(*[name for name in sites.columns if name not in keys]).alias("site")
    return save_measured(
        _with_cartesian_coordinates(numbered_df).select(
            *keys, (col(ROW_NO) - 1).alias("node"), site, *AXES
        ),
        last="max(node)",
    )


def _build_bounding_boxes(
    sites: DataFrame, keys: Sequence[str], height: int
) -> Measured:
    """Build a bounding box for each run of 8, 64, 512, ... sites, with a middle ``witness`` site."""
    runs = (
        sites.selectExpr("*", f"explode(sequence(1, {height})) AS level")
        .selectExpr("*", f"shiftleft(1L, {_FAN_OUT_BITS} * level) AS run_length")
        .selectExpr(
            *keys,
            *AXES,
            "level",
            "node DIV run_length AS node",
            "abs(2 * (node % run_length) - run_length) AS off_middle",
            "site.entity_id AS site_id",
        )
    )
    boxes = runs.groupBy(*keys, "level", "node").agg(
        *[
            expr(f"{agg}({axis}) AS {agg}_{axis}")
            for axis in AXES
            for agg in ("min", "max")
        ],
        expr("min(struct(off_middle, site_id, x, y, z)) AS witness"),
    )
    return save_measured(boxes, materialize)


def _key_by_parent_box(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key boxes or sites by the ``node`` of their parent box."""
    value_cols = [name for name in nodes.columns if name not in (*keys, "node")]
    return nodes.selectExpr(
        *keys,
        f"shiftright(node, {_FAN_OUT_BITS}) AS node",
        "node AS _child",
        *value_cols,
    )


def _euclidean_norm_sql(components: Sequence[str]) -> str:
    return (
        "sqrt(" + " + ".join(f"pow({component}, 2)" for component in components) + ")"
    )


def find_nearest_sites(
    points: DataFrame, sites: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find each point's nearest other ``site`` with equal ``keys``, and its ``distance_km``.

    The result is exact at any distance, and ties are broken by the smallest id. Points without a
    site are omitted. ``site`` is a struct of the site's columns.

    Sites are packed into an R-tree with a fan-out of eight, which adapts to any density. A
    branch-and-bound search descends with one join per level and prunes boxes that are farther away
    than the nearest site seen so far. Each point is compared with a few dozen boxes instead of
    every site, even if it lies far from all of them.
    """
    numbered_sites = _number_sites(sites, keys)
    height = (
        math.ceil((numbered_sites.metrics["last"] or 0).bit_length() / _FAN_OUT_BITS)
        - 1
    )
    point_cols = [*keys, "entity_id", "latitude", "longitude", *AXES]
    point_window = Window.partitionBy(*keys, "entity_id")
    box_distance = _euclidean_norm_sql(
        [f"greatest(min_{a} - {a}, {a} - max_{a}, 0D)" for a in AXES]
    )
    witness_distance = _euclidean_norm_sql(
        [f"witness.{axis} - {axis}" for axis in AXES]
    )
    within_bound = f"_gap <= _bound + {_TOLERANCE_KM}D"

    # As long as the boxes are broadcast, every window below reuses this single shuffle.
    partitioned_df = points.repartition(
        shuffle_partitions(points.sparkSession), *keys, "entity_id"
    )
    frontier = _with_cartesian_coordinates(partitioned_df).selectExpr(
        *point_cols, "0L AS node", "double('inf') AS _bound"
    )
    boxes = (
        _build_bounding_boxes(numbered_sites.frame, keys, height)
        if height > 0
        else None
    )
    for level in range(height, 0, -1):
        child_boxes = boxes.reduced(
            lambda df, lvl=level: _key_by_parent_box(df.filter(f"level = {lvl}"), keys)
        )
        upper_bound = expr(
            f"least(_bound, IF(witness.site_id = entity_id, NULL, {witness_distance}))"
        )
        frontier = (
            skew_join(frontier, child_boxes.exact(), [*keys, "node"])
            .select(
                *point_cols,
                "_child",
                expr(box_distance).alias("_gap"),
                upper_bound.alias("_bound"),
            )
            .filter(within_bound)
            .withColumn("_bound", F.min("_bound").over(point_window))
            .filter(within_bound)
            .selectExpr(*point_cols, "_child AS node", "_bound")
        )

    leaves = numbered_sites.reduced(lambda df: _key_by_parent_box(df.drop(*AXES), keys))
    candidates = skew_join(frontier, leaves, [*keys, "node"]).filter(
        "site.entity_id != entity_id"
    )
    nearest_df = (
        candidates.select(
            *keys, "entity_id", "site", _distance_to("site").alias("distance_km")
        )
        .withColumn("_least", F.min("distance_km").over(point_window))
        .filter(f"distance_km <= _least + {TIE_KM}D")
    )
    return keep_first(
        nearest_df.drop("_least"), [*keys, "entity_id"], ["site.entity_id"]
    )
