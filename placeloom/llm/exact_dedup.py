"""Exact deduplication by a tree merge of sorted digest runs.

Each partition sorts the digests of its texts into a run. In every round, ``fan_in`` nodes whose
ids differ in one digit exchange slices of their runs, and each merges the slices for one digest
subrange. Each subrange is therefore reduced through its own binomial tree, and all nodes stay
the size of a leaf: no root node holds the whole corpus.

Each merge keeps one entry per text, with its best row and a count, so a text with a billion
duplicates costs one entry per node. To guard against collisions, entries are combined only if
their SHA-256, text length and a second, independent hash all match. Texts are not shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    pmod,
    replace,
    sha2,
    substring,
    unhex,
    when,
    xxhash64,
)

from placeloom.errors import SpecError
from placeloom.llm.frames import id_as_long, filter_by_decisions, row_key, text_or_empty
from placeloom.llm.words import WHITE_SPACE
from placeloom.llm.workers import prepare_workers
from placeloom.operators.joins import skew_join
from placeloom.storage.scratch import materialize
from placeloom.storage.sizing import Measured, save_measured

FAN_IN = 8
RUN_ENTRIES = 250_000

# SHA-256, followed by the XXH64 and length that guard against collisions.
_DIGEST_BYTES = 32 + 8 + 4
# Big-endian and unsigned, so a bytewise sort orders by digest and then puts the best row first.
_ENTRY_DTYPE = np.dtype(
    [
        ("digest", f"V{_DIGEST_BYTES}"),
        ("shortness", ">u4"),
        ("lacks_id", "?"),
        ("id", ">u8"),
        ("row", ">u8"),
        ("copies", ">u8"),
    ]
)
_SIGN_BIT = np.uint64(1 << 63)
_RUNS_SCHEMA = "node bigint, run binary"
_GROUPS_SCHEMA = "digest binary, keep_id bigint, keep_row bigint, group_size bigint"
# monotonically_increasing_id() stores the partition id in the bits from this position up.
_PARTITION_ID_SHIFT = 33


def _compute_digests(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = text_or_empty(text_column)
    normalised = reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text)
    content_df = docs.select(
        id_as_long(id_column).alias("doc_id"),
        row_key(id_column, text_column).alias("row_key"),
        F.length(text).alias("code_points"),
        normalised.cast("binary").alias("content"),
    )
    second_hash = lpad(F.hex(xxhash64("content")), 16, "0")
    length = lpad(F.hex(F.length("content")), 8, "0")
    digest = unhex(concat(sha2("content", 256), second_hash, length))
    digests_df = content_df.withColumns(
        {"digest": digest, "row": monotonically_increasing_id()}
    )
    return digests_df.drop("content")


def _merge_runs(entries: np.ndarray) -> np.ndarray:
    """Merge concatenated runs into one sorted run, keeping the best entry for each digest.

    NumPy's stable sort of byte strings is a natural merge sort, so it exploits the existing runs.
    """
    sorted_entries = np.sort(
        entries.view(f"S{_ENTRY_DTYPE.itemsize}"), kind="stable"
    ).view(_ENTRY_DTYPE)
    group_starts = np.flatnonzero(
        np.r_[True, sorted_entries["digest"][1:] != sorted_entries["digest"][:-1]]
    )
    run = sorted_entries[group_starts]
    run["copies"] = np.add.reduceat(sorted_entries["copies"], group_starts)
    return run


def _partition_run(
    run: np.ndarray, node: int, stride: int, nodes: int, fan_in: int
) -> pa.RecordBatch:
    """Range-partition a run among nodes whose ids differ only in the digit with place value ``stride``."""
    digest_prefixes = np.ndarray(len(run), ">u4", run, strides=_ENTRY_DTYPE.itemsize)
    digits = (digest_prefixes.astype(np.int64) * nodes >> 32) // stride % fan_in
    unique_digits, starts = np.unique(digits, return_index=True)
    target_nodes = node + (unique_digits - node // stride % fan_in) * stride
    chunks = [chunk.tobytes() for chunk in np.split(run, starts[1:])]
    return pa.record_batch({"node": target_nodes, "run": pa.array(chunks, pa.binary())})


def _to_entries(batch: pa.RecordBatch) -> np.ndarray:
    entries = np.zeros(batch.num_rows, _ENTRY_DTYPE)
    entries["digest"] = np.frombuffer(
        b"".join(batch["digest"].to_pylist()), _ENTRY_DTYPE["digest"]
    )
    entries["shortness"] = ~batch["code_points"].to_numpy().astype(np.uint32)
    entries["lacks_id"] = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
    entries["id"] = batch["doc_id"].fill_null(0).to_numpy().view(np.uint64) ^ _SIGN_BIT
    entries["row"], entries["copies"] = batch["row"].to_numpy(), 1
    return entries


def _merge_received_runs(runs: pa.Table) -> np.ndarray:
    return _merge_runs(np.frombuffer(b"".join(runs["run"].to_pylist()), _ENTRY_DTYPE))


def _duplicate_groups(runs: pa.Table) -> pa.Table:
    run = _merge_received_runs(runs)
    groups = run[run["copies"] > 1]
    ids = (groups["id"] ^ _SIGN_BIT).view(np.int64)
    return pa.table(
        {
            "digest": pa.array(groups["digest"].tolist(), pa.binary()),
            "keep_id": pa.array(ids, mask=groups["lacks_id"].copy()),
            "keep_row": groups["row"].astype(np.int64),
            "group_size": groups["copies"].astype(np.int64),
        }
    )


def _tree_merge(digests: Measured, fan_in: int, run_entries: int) -> DataFrame:
    """Return each duplicated digest with the row to keep and the group size."""
    n_leaves = max(digests.metrics["partitions"], math.ceil(digests.rows / run_entries))
    strides = [1]
    while strides[0] * fan_in < n_leaves:
        strides.insert(0, strides[0] * fan_in)
    nodes = strides[0] * fan_in
    partition_run = partial(_partition_run, nodes=nodes, fan_in=fan_in)

    def build_leaf_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = _to_entries(batch)
            leaf_ids = batch["leaf"].to_numpy()
            for node in np.unique(leaf_ids):
                yield partition_run(
                    _merge_runs(entries[leaf_ids == node]), node, strides[0]
                )

    def exchange(runs: DataFrame, stride: int) -> DataFrame:
        def merge_and_partition(node_runs: pa.Table) -> pa.Table:
            return pa.table(
                partition_run(
                    _merge_received_runs(node_runs),
                    node_runs["node"][0].as_py(),
                    stride,
                )
            )

        return runs.groupBy("node").applyInArrow(merge_and_partition, _RUNS_SCHEMA)

    entries_df = digests.frame.select(
        "digest", "code_points", "doc_id", "row", _leaf_node(nodes, run_entries)
    )
    runs = reduce(
        exchange, strides[1:], entries_df.mapInArrow(build_leaf_runs, _RUNS_SCHEMA)
    )
    return runs.groupBy("node").applyInArrow(_duplicate_groups, _GROUPS_SCHEMA)


def _leaf_node(nodes: int, run_entries: int) -> Column:
    """Assign each row to a leaf node. A partition too large for one run is split across several."""
    return pmod(xxhash64(expr(f"row DIV {run_entries}")), nodes).alias("leaf")


def find_exact_duplicates(
    docs: DataFrame,
    *,
    fan_in: int = FAN_IN,
    run_entries: int = RUN_ENTRIES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one decision per row: ``doc_id, keep_id, group_size, kept, text_sha256, row_key``.

    Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and
    blank texts form one group. Each group keeps the row with the most code points, breaking ties
    by smallest id, nulls last. Exactly one row is kept even if entire rows are duplicated.
    ``fan_in`` and ``run_entries`` tune the merge tree and do not affect the result.
    """
    if fan_in < 2 or run_entries < 1:
        raise SpecError(
            "a tree merge needs a fan-in of 2 or more and runs of 1 or more entries"
        )
    prepare_workers(docs.sparkSession)
    digests = save_measured(
        _compute_digests(docs, id_column, text_column),
        materialize,
        partitions=f"coalesce(shiftright(max(row), {_PARTITION_ID_SHIFT}), 0) + 1",
    )
    groups = save_measured(_tree_merge(digests, fan_in, run_entries), materialize)
    is_unique = col("group_size").isNull()
    return skew_join(digests.frame, groups, "digest", "left").select(
        "doc_id",
        when(is_unique, col("doc_id")).otherwise(col("keep_id")).alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (is_unique | (col("row") == col("keep_row"))).alias("kept"),
        lower(F.hex(substring("digest", 1, 32))).alias("text_sha256"),
        "row_key",
    )


def drop_exact_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    decisions = find_exact_duplicates(
        docs, id_column=id_column, text_column=text_column
    )
    return filter_by_decisions(docs, decisions, id_column, text_column)
