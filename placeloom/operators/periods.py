"""Temporal joins and graph propagation for rows with validity periods.

A period is the half-open integer interval ``[_since, _until)``. The caller chooses the unit:
microseconds for a full history, or indexes into a few snapshot dates.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    lag,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from placeloom.functions.columns import quoted
from placeloom.operators.joins import skew_join
from placeloom.operators.ordering import ROW_NO, keep_first, number_rows
from placeloom.operators.ranges import POSITION, with_next_value
from placeloom.operators.traversal import (
    FEW_JUMPS,
    MAX_JUMP_GROWTH,
    estimate_self_join_rows,
    checkpoint_pass,
)
from placeloom.storage.scratch import materialize
from placeloom.storage.sizing import Measured

PERIOD = SINCE, UNTIL = "_since", "_until"

# Edits are sorted in chunks of 2^_CHUNK_BITS microseconds, which is about an hour.
_CHUNK_BITS = 32
_TARGET_KEYS = ("p", "node", "mark", "is_jump")


@dataclass(frozen=True)
class Clock:
    """The timeline's bounds and an expression mapping ``changed_at`` to an edit's effective tick."""

    tick: Column
    start: int
    end: int

    def always(self, rows: DataFrame) -> DataFrame:
        """Add a validity period that spans the entire timeline."""
        return rows.selectExpr(
            "*", f"{self.start}L AS {SINCE}", f"{self.end}L AS {UNTIL}"
        )


def with_periods(
    base_df: DataFrame,
    edits: DataFrame,
    keys: Sequence[str],
    clock: Clock,
    key_filter: Callable[[DataFrame], DataFrame],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Build each key's ``state`` history from its minimum state in ``base_df`` and its edits.

    Within a tick, the latest edit by ``changed_at`` and ``change_id`` wins. An edited key's periods
    cover the entire timeline, starting with a null state if ``base_df`` has none. ``key_filter``
    selects the required rows by key. The base is shuffled once and then materialized for reuse.
    """
    timed_edits = edits.withColumn(SINCE, clock.tick).filter(col(SINCE) < clock.end)
    latest_edits = keep_first(
        key_filter(timed_edits), [*keys, SINCE], [desc("changed_at"), desc("change_id")]
    )
    events = materialize(latest_edits.select(*keys, "state", SINCE))
    edited_keys = events.selectExpr(*keys, "NULL AS state", "true AS is_edited")
    combined_df = key_filter(
        base_df.selectExpr(*keys, "state", "false AS is_edited").union(edited_keys)
    )
    agg_exprs = F.min("state").alias("state"), bool_or("is_edited").alias("is_edited")
    initial_df = materialize(
        combined_df.groupBy(*keys).agg(*agg_exprs), ["is_edited", *partition_by]
    )
    first_states, unedited_df = (
        clock.always(initial_df.filter(cond).drop("is_edited"))
        for cond in ("is_edited", "NOT is_edited")
    )
    history_df = with_next_value(
        first_states.drop(UNTIL).unionByName(events), keys, SINCE, UNTIL, _CHUNK_BITS
    )
    edited_df = materialize(
        history_df.withColumn(UNTIL, coalesce(UNTIL, lit(clock.end)))
    )
    return edited_df.unionByName(unedited_df)


def join_while(
    rows: DataFrame,
    table: DataFrame | Measured,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join on keys and intersect the validity periods, dropping pairs that do not overlap.

    In a left join, each key in ``table`` must cover the entire timeline or be absent.
    """

    def rename_period(df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed({SINCE: "_also_since", UNTIL: "_also_until"})

    right = (
        table.reduced(rename_period)
        if isinstance(table, Measured)
        else rename_period(table)
    )
    overlap = {
        SINCE: greatest(SINCE, "_also_since"),
        UNTIL: least(UNTIL, "_also_until"),
    }
    joined = (
        skew_join(rows, right, on, how)
        .withColumns(overlap)
        .drop("_also_since", "_also_until")
    )
    return joined.filter(col(SINCE) < col(UNTIL))


def _merge_candidate_periods(candidates: DataFrame, clock: Clock) -> DataFrame:
    """Merge overlapping or adjacent periods per value, pruning values that are never the minimum."""
    is_always_valid = (col(SINCE) == clock.start) & (col(UNTIL) == clock.end)
    upper_bound = F.min(when(is_always_valid, col("value"))).over(
        Window.partitionBy(*_TARGET_KEYS)
    )
    pruned_df = candidates.withColumn("ceiling", upper_bound).filter(
        "coalesce(value <= ceiling, true)"
    )
    window = Window.partitionBy(*_TARGET_KEYS, "value").orderBy(*PERIOD)
    prev_max_until = F.max(UNTIL).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    island_start = when(coalesce(col(SINCE) > prev_max_until, lit(True)), col(SINCE))
    flagged_df = pruned_df.withColumn("opening", island_start)
    islands_df = flagged_df.withColumn(SINCE, F.max("opening").over(window))
    return islands_df.groupBy(*_TARGET_KEYS, "value", SINCE).agg(
        F.max(UNTIL).alias(UNTIL)
    )


def propagate_over_periods(
    edges: DataFrame, seeds: DataFrame, clock: Clock
) -> Measured:
    """Propagate each seed mark's ``value`` down every path while the seed and all edges are valid.

    Edges, seeds and result match those of ``traversal.spread``, with periods added. At any tick,
    the minimum value of a node's mark equals the result of traversing that tick's graph. As in
    ``spread``, each pass applies pointer doubling while the jump count stays within budget, and
    otherwise reuses the existing jumps.
    """
    pass_counter = count(1)

    def merge_and_checkpoint(candidates: DataFrame) -> Measured:
        row_hash = f"xxhash64(p, node, mark, value, {SINCE}, {UNTIL})"
        metrics = {
            "jumps": "count_if(is_jump)",
            "marks": f"bit_xor(IF(is_jump, 0, {row_hash}))",
        }
        return checkpoint_pass(
            _merge_candidate_periods(candidates, clock), next(pass_counter), **metrics
        )

    initial_jumps = edges.selectExpr(
        "p", "s AS node", "o AS mark", *PERIOD, "true AS is_jump"
    )
    initial_marks = seeds.selectExpr("*", "false AS is_jump")
    state = merge_and_checkpoint(
        initial_marks.unionByName(
            initial_jumps.filter("node != mark"), allowMissingColumns=True
        )
    )
    jump_budget = max(MAX_JUMP_GROWTH * state.metrics["jumps"], FEW_JUMPS)
    is_doubling = True
    while state.metrics["jumps"]:
        jumps = state.frame.filter("is_jump")
        marks = state.reduced(lambda df: df.filter("NOT is_jump"))
        is_doubling = is_doubling and estimate_self_join_rows(jumps) <= jump_budget
        jumps_by_target = jumps.selectExpr(
            "p", "node AS start", "mark AS node", *PERIOD
        )
        joined = join_while(
            jumps_by_target, state if is_doubling else marks, ["p", "node"]
        )
        propagated = joined.drop("node").withColumnRenamed("start", "node")
        prev_state = state
        state = merge_and_checkpoint(
            (marks if is_doubling else state).frame.unionByName(propagated)
        )
        if state.metrics["marks"] == prev_state.metrics["marks"]:
            break
    return state.reduced(lambda df: df.filter("NOT is_jump").drop("is_jump"))


def min_between_boundaries(rows: DataFrame, key: str) -> DataFrame:
    """Split each key's periods at all of its boundaries and take each column's minimum per segment.

    A key's rows are processed in one task and split at every boundary, so each key must have few.
    """
    value_cols = [name for name in rows.columns if name not in (key, *PERIOD)]
    periods = collect_list(array(*PERIOD)).over(Window.partitionBy(key))
    with_ticks = rows.withColumn("_ticks", sort_array(array_distinct(flatten(periods))))
    index_range = (
        f"array_position(_ticks, {SINCE}), array_position(_ticks, {UNTIL}) - 1"
    )
    segments = with_ticks.selectExpr(
        "*", f"explode(sequence({index_range})) AS _end"
    ).withColumns({SINCE: expr("_ticks[_end - 1]"), UNTIL: expr("_ticks[_end]")})
    return segments.groupBy(key, *PERIOD).agg(
        *[F.min(quoted(name)).alias(name) for name in value_cols]
    )


def merge_periods(states: DataFrame, key: str) -> DataFrame:
    """Merge adjacent periods with equal values into numbered versions, like ``to_versions``.

    Each key must have only a few periods, and they must be disjoint.
    """
    value_cols = [quoted(name) for name in states.columns if name not in PERIOD]
    window = Window.partitionBy(key).orderBy(SINCE)
    start_state, end_state = (
        struct(col(boundary).alias("_tick"), *value_cols) for boundary in PERIOD
    )
    flagged_df = states.withColumn(
        "_is_new", ~lag(end_state).over(window).eqNullSafe(start_state)
    )
    numbered_df = flagged_df.withColumn(
        "version_no", F.sum(col("_is_new").cast("int")).over(window)
    )
    return numbered_df.groupBy(*value_cols, "version_no").agg(
        F.min(SINCE).alias(SINCE), F.max(UNTIL).alias(UNTIL)
    )


def to_positions(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Replace period boundaries with positions that are consecutive within each key.

    Also returns the calendar, a lookup table from each ``_position`` back to its ``tick``.
    """
    boundaries = rows.select(key, explode(array(*PERIOD)).alias("tick")).distinct()
    calendar = number_rows(boundaries, [key, "tick"]).withColumnRenamed(
        ROW_NO, POSITION
    )
    for boundary in PERIOD:
        joined = rows.join(
            calendar.withColumnRenamed("tick", boundary), [key, boundary]
        )
        rows = joined.drop(boundary).withColumnRenamed(POSITION, boundary)
    return rows, calendar.drop(key)


def to_versions(states: DataFrame, key: str, calendar: DataFrame) -> DataFrame:
    """Collapse one row per key and ``_position`` into maximal periods with no change or gap.

    ``version_no`` numbers each key's periods from 1. Each row emits +1 at its position and -1 at
    the next. These cancel between equal adjacent rows, and the remaining boundaries are paired
    in order.
    """
    value_cols = [quoted(name) for name in states.columns if name != POSITION]
    deltas = states.selectExpr(
        *value_cols,
        f"stack(2, {POSITION}, 1, {POSITION} + 1, -1) AS ({POSITION}, _sign)",
    )
    net_deltas = deltas.groupBy(*value_cols, POSITION).agg(
        F.sum("_sign").alias("_sign")
    )
    boundaries = net_deltas.filter("_sign != 0").join(
        calendar.withColumnRenamed("tick", "_tick"), POSITION
    )
    numbered_df = number_rows(materialize(boundaries), ["_tick", "_sign"], [key])
    return numbered_df.groupBy(
        *value_cols, expr(f"({ROW_NO} + 1) DIV 2 AS version_no")
    ).agg(F.min("_tick").alias(SINCE), F.max("_tick").alias(UNTIL))
