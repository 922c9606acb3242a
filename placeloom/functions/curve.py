"""Z-order (Morton) encoding of coordinates, which usually gives nearby points similar values."""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, floor, greatest, least, lit

# Each axis has 2**AXIS_BITS cells, which makes a cell about a metre high.
AXIS_BITS = 24
MAX_RANGES = 48

_CELLS_PER_AXIS = 1 << AXIS_BITS
_COORDINATE_LIMITS = {"latitude": 90.0, "longitude": 180.0}
# Subdivide a bounding box into several times more squares than ranges to find the largest gaps.
_SQUARES_PER_RANGE = 8


def curve_position(point: Column) -> Column:
    """Return the Z-order value of a point's grid cell, clamping out-of-range coordinates."""

    def spread_bits(axis: str) -> Column:
        limit = _COORDINATE_LIMITS[axis]
        degrees = greatest(least(point[axis], lit(limit)), lit(-limit))
        cell = least(
            floor((degrees + limit) / (2 * limit) * _CELLS_PER_AXIS),
            lit(_CELLS_PER_AXIS - 1),
        )
        return conv(F.bin(cell), 4, 10).cast("bigint")

    return 2 * spread_bits("latitude") + spread_bits("longitude")


def _cell_index(degrees: float, limit: float) -> int:
    clamped = max(min(degrees, limit), -limit)
    return min(
        math.floor((clamped + limit) / (2 * limit) * _CELLS_PER_AXIS),
        _CELLS_PER_AXIS - 1,
    )


def _square_range(row: int, column: int, side: int) -> tuple[int, int]:
    """Return the inclusive Z-order range of an aligned square, given its south-west cell."""
    start = 2 * int(f"{row:b}", 4) + int(f"{column:b}", 4)
    return start, start + side * side - 1


def curve_ranges(
    bbox: Sequence[float], max_ranges: int = MAX_RANGES
) -> list[tuple[int, int]]:
    """Cover a bounding box with at most ``max_ranges`` sorted, inclusive Z-order ranges.

    ``bbox`` is south, west, north, east. Squares that cross its boundary are split into quadrants
    until there are enough. The ranges are then merged across all but the largest gaps, so they
    may also cover cells outside the box.
    """
    south, west, north, east = map(
        _cell_index, bbox, 2 * list(_COORDINATE_LIMITS.values())
    )
    if south > north or west > east:
        return []
    ranges, boundary_squares, side = [], [(0, 0)], _CELLS_PER_AXIS
    while (
        boundary_squares
        and side > 1
        and len(boundary_squares) < max_ranges * _SQUARES_PER_RANGE
    ):
        side //= 2
        quadrants, boundary_squares = (
            product(boundary_squares, (0, side), (0, side)),
            [],
        )
        for (row, column), row_offset, column_offset in quadrants:
            bottom = row + row_offset
            left = column + column_offset
            if south <= bottom <= north - side + 1 and west <= left <= east - side + 1:
                ranges.append(_square_range(bottom, left, side))
            elif south - side < bottom <= north and west - side < left <= east:
                boundary_squares.append((bottom, left))
    ranges = sorted(
        ranges + [_square_range(*corner, side) for corner in boundary_squares]
    )
    gaps = {i: ranges[i][0] - ranges[i - 1][1] - 1 for i in range(1, len(ranges))}
    splits = sorted(
        sorted(filter(gaps.get, gaps), key=gaps.get, reverse=True)[: max_ranges - 1]
    )
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in zip([0, *splits], [*splits, 0])
    ]
