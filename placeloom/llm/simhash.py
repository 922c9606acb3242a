"""SimHash near-deduplication using a segment-popcount embedding.

Each 64-bit fingerprint is split into segments and mapped to a point whose coordinates are the
segments' popcounts. The Manhattan distance between two points is a lower bound on the Hamming
distance between their fingerprints, so a range join on the points finds every near-duplicate pair.
Each candidate is then verified against the exact Hamming distance.

Points within distance ``d`` differ on at most ``d`` axes. The axes are assigned round-robin to
groups, with one grid for each way of omitting ``d`` groups; its cells are one unit wide on the
remaining axes. Every matching pair shares a cell in some grid, so neighbouring cells are not probed.

Identical fingerprints are deduplicated before the join. Skewed cells are split into tiles that
separate tasks search, and each task emits a spanning forest of its edges instead of all pairs.
"""

import math
import operator
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from placeloom.errors import SpecError
from placeloom.llm.components import connected_components
from placeloom.llm.frames import (
    bytes_or_empty,
    id_as_long,
    filter_by_decisions,
    row_key,
)
from placeloom.llm.workers import append_arrow_columns, prepare_workers
from placeloom.operators.joins import skew_join
from placeloom.storage.scratch import materialize
from placeloom.storage.sizing import save_measured

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SEGMENT_BITS = 2
TILE_POINTS = 2048

_TARGET_CELL_POINTS = 32
_VOTE_BATCH_SIZE = 1 << 16


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*[words[i:] for i in range(min(shingle_words, len(words)))])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), signed=True)


def with_fingerprints(
    docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, text_column: str = "text"
) -> DataFrame:
    """Append a SimHash ``fingerprint``: each bit is set if over half of the shingle hashes set it.

    Shingles are n-grams of whitespace-delimited, ASCII-lowercased words, including duplicates. A
    text shorter than ``shingle_words`` is a single shingle, and one with no words hashes to 0.
    """
    if shingle_words < 1:
        raise SpecError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [[_compute_simhash(text, shingle_words) for text in texts.to_pylist()]]

    return append_arrow_columns(
        docs, [bytes_or_empty(text_column)], compute_fingerprints, "fingerprint bigint"
    )


def embed_fingerprint(fingerprint: Column, segment_bits: int) -> Column:
    """Replace each segment of the fingerprint with the unary encoding of its popcount.

    With this encoding, the Manhattan distance between two points is the popcount of their XOR.
    """
    one, coordinates = lit(1).cast("bigint"), []
    for offset in range(0, 64, segment_bits):
        segment = shiftrightunsigned(fingerprint, offset).bitwiseAND(
            (1 << segment_bits) - 1
        )
        unary = call_function("shiftleft", one, bit_count(segment)) - 1
        coordinates.append(shiftleft(unary, offset))
    return reduce(lambda left, right: left.bitwiseOR(right), coordinates)


def grid_masks(num_points: int, max_distance: int, segment_bits: int) -> list[int]:
    """Return one signed bitmask per grid, selecting the bits of a point that identify its cell.

    Larger inputs use more and finer grids, so that few unrelated fingerprints share a cell.
    """
    num_axes = 64 // segment_bits
    if max_distance >= num_axes:
        return [0]
    collision_prob = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits
    num_groups = min(max_distance + 2, num_axes)
    while num_groups < num_axes:
        if (
            num_points
            * collision_prob ** (num_axes - num_axes * max_distance / num_groups)
            <= _TARGET_CELL_POINTS
        ):
            break
        num_groups += 1
    axis_masks = [
        ((1 << segment_bits) - 1) << offset for offset in range(0, 64, segment_bits)
    ]
    group_masks = [sum(axis_masks[group::num_groups]) for group in range(num_groups)]
    masks = [
        reduce(operator.or_, subset)
        for subset in combinations(group_masks, num_groups - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_tiles(cells: DataFrame, tile_points: int) -> DataFrame:
    """Return ``(tile, fingerprint, point)`` such that any two points in a cell share a tile.

    Skewed cells are hashed into buckets (``strips``), and each pair of buckets forms a tile.
    """
    bucket_counts = cells.groupBy("cell").agg(
        ceil(count("*") * 2 / tile_points).alias("strips")
    )
    skewed_cells = save_measured(bucket_counts.filter("strips > 2"), materialize)
    bucket = pmod(xxhash64("fingerprint"), col("strips"))
    other_buckets = array_remove(sequence(lit(0), col("strips") - 1), bucket)
    tile_ids = transform(
        other_buckets, lambda other: xxhash64("cell", sort_array(array(bucket, other)))
    )
    tile = explode(coalesce(tile_ids, array("cell"))).alias("tile")
    return skew_join(cells, skewed_cells, "cell", "left").select(
        tile, "fingerprint", "point"
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge edges into a union-find forest, keeping all paths fully compressed."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _find_spanning_edges(rows: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Run a vectorized range self-join on complete tiles and return spanning forest edges."""
    tiles, fingerprints, points = rows
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    left = np.arange(len(tiles))
    tile_starts = np.flatnonzero(np.r_[True, tiles[1:] != tiles[:-1], True])
    remaining_in_tile = np.repeat(tile_starts[1:], np.diff(tile_starts)) - left - 1
    for offset in range(1, remaining_in_tile.max(initial=0) + 1):
        left = left[remaining_in_tile[left] >= offset]
        candidates = left[
            np.bitwise_count(points[left] ^ points[left + offset]) <= max_distance
        ]
        distances = np.bitwise_count(
            fingerprints[candidates] ^ fingerprints[candidates + offset]
        )
        matches = candidates[distances <= max_distance]
        roots = _union_components(roots, nodes[matches], nodes[matches + offset])
    members = np.flatnonzero(roots != np.arange(len(roots)))
    signed = distinct.view(np.int64)
    return pa.record_batch({"member": signed[members], "root": signed[roots[members]]})


def _search_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Search a partition sorted by tile, buffering tiles that may span a batch boundary."""
    pending = np.empty((3, 0), np.uint64)
    for batch in batches:
        columns = [column.to_numpy().view(np.uint64) for column in batch.columns]
        rows = np.hstack([pending, columns])
        last_tile_start = np.argmax(rows[0] == rows[0, -1])
        if last_tile_start:
            yield _find_spanning_edges(rows[:, :last_tile_start], max_distance)
        pending = rows[:, last_tile_start:]
    if pending.size:
        yield _find_spanning_edges(pending, max_distance)


def cluster_fingerprints(
    fingerprints: DataFrame,
    *,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
    tile_points: int = TILE_POINTS,
) -> DataFrame:
    """Return ``(fingerprint, root)`` for each distinct ``fingerprint`` that is near another one.

    Fingerprints share a root if they are connected by edges of Hamming distance at most
    ``max_distance``. ``segment_bits`` and ``tile_points`` tune the search without affecting the
    result.
    """
    if segment_bits not in (2, 4, 8, 16) or max_distance < 0 or tile_points < 2:
        raise SpecError(
            "segments need 2, 4, 8 or 16 bits, tiles 2 points, and distances no sign"
        )
    prepare_workers(fingerprints.sparkSession)
    distinct = fingerprints.select("fingerprint").dropna().distinct()
    embedded = distinct.withColumn(
        "point", embed_fingerprint(col("fingerprint"), segment_bits)
    )
    points = save_measured(embedded, materialize)
    masks = lit(grid_masks(points.rows, max_distance, segment_bits)).cast(
        "array<bigint>"
    )
    cell = xxhash64("mask", col("point").bitwiseAND(col("mask")))
    cells = points.frame.withColumn("mask", explode(masks)).withColumn("cell", cell)
    tiles = (
        _assign_tiles(cells, tile_points)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    search = partial(_search_tiles, max_distance=max_distance)
    edges = tiles.mapInArrow(search, "member bigint, root bigint")
    return connected_components(edges).toDF("fingerprint", "root")


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one decision per row: ``doc_id, fingerprint, component_id, kept, row_key``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits; those
    with no words have fingerprint 0 and get no special handling. ``component_id`` is the smallest
    ID in the connected component, and is null only if all its IDs are null. That document and its
    exact duplicate rows are marked ``kept``; ``row_key`` breaks ties between texts with that ID.
    """
    hashed = with_fingerprints(
        docs, shingle_words=shingle_words, text_column=text_column
    )
    key = row_key(id_column, text_column).alias("row_key")
    doc_fingerprints = materialize(
        hashed.select(id_as_long(id_column).alias("doc_id"), "fingerprint", key)
    )
    roots = save_measured(
        cluster_fingerprints(doc_fingerprints, max_distance=max_distance), materialize
    )
    members = skew_join(doc_fingerprints, roots, "fingerprint", "left")
    members = members.withColumn("root", coalesce("root", "fingerprint"))

    sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "row_key")
    components = members.groupBy("root").agg(
        F.min(sort_key).alias("leader"), count("*").alias("size")
    )
    representatives = save_measured(
        components.filter("size > 1").drop("size"), materialize
    )
    representative = coalesce("leader", sort_key)
    return skew_join(members, representatives, "root", "left").select(
        "doc_id",
        "fingerprint",
        representative["doc_id"].alias("component_id"),
        (representative["row_key"] == col("row_key")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per component found by ``find_near_duplicates``, with its columns unchanged."""
    decisions = find_near_duplicates(
        docs,
        shingle_words=shingle_words,
        max_distance=max_distance,
        id_column=id_column,
        text_column=text_column,
    )
    return filter_by_decisions(docs, decisions, id_column, text_column)
