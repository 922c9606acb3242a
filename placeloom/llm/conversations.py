"""Repair conversations so that user and assistant turns alternate, after an optional system turn.

Conversations are processed in size-bounded chunks (the ``piece`` column); most fit in one. Longer
ones are never collected into a single row: their turns are numbered by a range sort and duplicates
are found by an aggregation. Each chunk is parsed from every possible top-of-stack state, compact
per-chunk transitions determine the best parse's boundary states, and the chunks are then repaired
independently.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placeloom.errors import SpecError
from placeloom.functions.columns import quoted
from placeloom.llm.frames import id_as_long, text_or_empty
from placeloom.llm.role_grammar import (
    DELETE,
    INSERT,
    KEEP,
    SPEAKERS,
    START,
    TOP_STATES,
    EditCosts,
    Token,
    parse_tokens,
)
from placeloom.llm.words import WHITE_SPACE
from placeloom.llm.workers import append_arrow_columns, prepare_workers
from placeloom.operators.joins import skew_join
from placeloom.operators.ordering import ROW_NO, number_rows
from placeloom.storage.scratch import materialize
from placeloom.storage.sizing import Measured, save_measured

CHUNK_TURNS = 2048
CHUNK_BYTES = 16 << 20
COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_FAULTS = BLANK, DUPLICATE, TRUNCATED = COUNT_COLUMNS[1:4]
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
_SLICE_TURNS = 8192
# A chunk's entry and exit parser states, plus the number and role of the preceding turn.
_BOUNDARY_SCHEMA = "struct<entry: string, exit: string, turn: bigint, role: string>"
_TRANSITIONS_SCHEMA = (
    "passages array<struct<entry: string, exit: string, cost: bigint, audit_rank: int>>"
)
_REPAIRED_SCHEMA = f"""{", ".join(f"{name} bigint" for name in COUNT_COLUMNS)}, audit string,
    turns array<struct<turn: bigint, role: string, text: string, edit: string>>"""


def _detect_faults(turns: Sequence[dict]) -> list[str | None]:
    """Return the first fault of each turn, or None if it has no fault."""
    seen, faults = set(), []
    for turn in turns:
        dedup_key = (turn["role"], turn["text"])
        stripped = turn["text"].rstrip(WHITE_SPACE)
        if not stripped:
            faults.append(BLANK)
        elif turn["is_repeat"] or dedup_key in seen:
            faults.append(DUPLICATE)
        else:
            faults.append(None if stripped.endswith(_SENTENCE_ENDS) else TRUNCATED)
        seen.add(dedup_key)
    return faults


def _to_tokens(
    turns: Sequence[dict], faults: Sequence[str | None]
) -> tuple[Token, ...]:
    return tuple(
        Token(turn["role"][:1], fault in (BLANK, DUPLICATE), fault == TRUNCATED)
        for turn, fault in zip(turns, faults)
    )


def _apply_edits(turns: Sequence[dict], audit: str, roles: str) -> Iterator[tuple]:
    remaining = iter(turns)
    for edit, role_code in zip(audit, roles):
        turn = {"turn": None, "text": ""} if edit == INSERT else next(remaining)
        if edit != DELETE:
            role = turn["role"] if edit == KEEP else SPEAKERS[role_code]
            yield turn["turn"], role, turn["text"], edit


def _repair_chunk(
    turns: list[dict], boundary: dict | None, is_last: bool, costs: EditCosts
) -> tuple:
    faults = _detect_faults(turns)
    parses = parse_tokens(
        _to_tokens(turns, faults),
        costs,
        boundary["entry"] if boundary else START,
        is_last,
    )
    best = parses[boundary["exit"]] if boundary else min(parses.values())
    context_turns = (
        [boundary, *turns] if boundary and boundary["role"] is not None else turns
    )
    turn_numbers = {turn["turn"] for turn in context_turns} - {None}
    role_pairs = pairwise(turn["role"][:1] for turn in context_turns)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, _FAULTS),
        sum(pair not in _VALID_ROLE_TRANSITIONS for pair in role_pairs),
        best.cost,
        best.audit,
        list(_apply_edits(turns, best.audit, best.roles)),
    )


def _compute_transitions(
    turns: list[dict], is_last: bool, costs: EditCosts
) -> list[tuple]:
    """Return each (entry, exit) state pair's best parse cost and its audit's rank per entry."""
    tokens = _to_tokens(turns, _detect_faults(turns))
    transitions = []
    for entry in TOP_STATES:
        parses = parse_tokens(tokens, costs, entry, is_last)
        by_audit = sorted(parses.items(), key=lambda item: item[1].audit)
        transitions += [
            (entry, state, parse.cost, rank)
            for rank, (state, parse) in enumerate(by_audit)
        ]
    return transitions


def _choose_boundary_states(pieces: pa.Table) -> pa.Table:
    """Choose each chunk's entry and exit states with a Viterbi pass, as the parser does per turn.

    No audit of a chunk is a prefix of another, so their ranks order full audits lexicographically.
    """
    pieces, best, backpointers = pieces.sort_by("piece"), {START: (0, 0)}, []
    for transitions in pieces["passages"]:
        candidates = [
            (best[entry][0] + cost, best[entry][1], rank, entry, state)
            for entry, state, cost, rank in (
                row.values() for row in transitions.as_py()
            )
            if entry in best
        ]
        best_paths = {
            path[-1]: path for path in sorted(candidates, reverse=True)
        }.values()
        by_audit = enumerate(sorted(best_paths, key=itemgetter(1, 2)))
        best = {state: (cost, rank) for rank, (cost, *_, state) in by_audit}
        backpointers.append({state: entry for *_, entry, state in best_paths})
    states = [min(best, key=best.get)]
    for entry_by_exit in reversed(backpointers):
        states.append(entry_by_exit[states[-1]])
    states.reverse()
    previous_turns = {
        name: pa.array([None, *pieces[name].to_pylist()[:-1]], pieces[name].type)
        for name in ("turn", "role")
    }
    keys = {name: pieces[name] for name in ("key", "piece")}
    return pa.table(
        {**keys, "entry": states[:-1], "exit": states[1:], **previous_turns}
    )


def _collect_turns(df: DataFrame) -> DataFrame:
    sorted_turns = sort_array(collect_list(struct("turn", "role", "text", "is_repeat")))
    return df.groupBy("key", "piece", "pieces").agg(sorted_turns.alias("turns"))


def _chunk_long_conversations(
    df: DataFrame, long_convs: Measured, costs: EditCosts
) -> DataFrame:
    """Split oversized conversations into chunks, each with its boundary in the ``seam`` column."""
    # Without a unique tiebreaker, a large run of identical rows would be sorted by a single task.
    long_turns = skew_join(df, long_convs, "key").withColumn(
        "copy", monotonically_increasing_id()
    )
    numbered = number_rows(
        materialize(long_turns), ["turn", "role", "text", "copy"], ["key"]
    )
    hashed = numbered.withColumn("digest", unhex(sha2("text", 256)))
    first_seen = hashed.groupBy("key", "role", "digest").agg(
        F.min(ROW_NO).alias("first")
    )
    flagged = skew_join(hashed, first_seen, ["key", "role", "digest"]).selectExpr(
        "*",
        f"({ROW_NO} - 1) DIV piece_turns AS piece",
        f"{ROW_NO} > first AS is_repeat",
    )
    chunks = materialize(_collect_turns(flagged))

    def parse_batch(turns: pa.Array, is_last: pa.Array) -> list[list]:
        rows = zip(turns.to_pylist(), is_last.to_pylist())
        return [[_compute_transitions(*chunk, costs) for chunk in rows]]

    inputs = [col("turns"), expr("piece = pieces - 1")]
    parsed = append_arrow_columns(
        chunks, inputs, parse_batch, _TRANSITIONS_SCHEMA, _SLICE_TURNS
    ).selectExpr(
        "key",
        "piece",
        "passages",
        "element_at(turns, -1).turn AS turn",
        "element_at(turns, -1).role AS role",
    )
    boundary_type = StructType.fromDDL(_BOUNDARY_SCHEMA)
    schema = StructType([parsed.schema["key"], parsed.schema["piece"], *boundary_type])
    states = parsed.groupBy("key").applyInArrow(_choose_boundary_states, schema)
    boundaries = states.select(
        "key", "piece", struct(*boundary_type.names).alias("seam")
    )
    return skew_join(chunks, save_measured(boundaries, materialize), ["key", "piece"])


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    *,
    piece_turns: int = CHUNK_TURNS,
    piece_bytes: int = CHUNK_BYTES,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Return the repaired turns, one row per ``conv_id`` and ``piece`` (0-based, of ``pieces``).

    Turns are ordered by number (nulls first), role and text. Each is counted under its first
    fault: ``blank`` (whitespace only), ``duplicate`` (role and text seen earlier) or ``truncated``
    (not ending in ``.``, ``!`` or ``?``). Blank and duplicate turns are always deleted. ``gaps``
    counts missing turn numbers, and ``illegal`` counts invalid role transitions between adjacent
    turns. Roles are identified by their first letter.

    ``audit`` is the edit script with the lowest ``cost``, one letter per edit: Keep, Rerole, Delete
    or Insert. Ties are broken alphabetically. ``turns`` holds the resulting turns, each with its
    original number and its edit. Inserted turns have a null number and empty text. Summing the
    counts and concatenating the audits and turns of a conversation's chunks gives the same result
    for any chunk size limits.

    A null role or text is treated as empty, and rows with a null id form one conversation. Repeated
    rows count as duplicates. Text is never truncated, and other columns are not read.
    """
    if min(piece_turns, piece_bytes) < 1:
        raise SpecError("a piece needs room for at least one turn")
    df = turns.select(
        # Wrap the id in a struct for a null-safe join key: a bare null id would not match itself.
        struct(col(quoted(id_column)).alias("conv_id")).alias("key"),
        id_as_long(turn_column).alias("turn"),
        make_valid_utf8(text_or_empty(role_column)).alias("role"),
        make_valid_utf8(text_or_empty(text_column)).alias("text"),
    )
    max_turns_sql = (
        f"{piece_bytes} DIV max(octet_length(role) + octet_length(text) + 1L)"
    )
    sizes = df.groupBy("key").agg(
        count("*").alias("size"),
        expr(f"greatest(least({piece_turns}, {max_turns_sql}), 1) AS piece_turns"),
    )
    oversized = sizes.where("size > piece_turns").selectExpr(
        "key", "piece_turns", "(size - 1) DIV piece_turns + 1 AS pieces"
    )
    long_convs = save_measured(oversized, materialize)
    short_df = skew_join(df, long_convs, "key", "left_anti") if long_convs.rows else df
    chunks = _collect_turns(
        short_df.selectExpr("*", "0L AS piece", "1L AS pieces", "false AS is_repeat")
    )
    chunks = chunks.withColumn("seam", lit(None).cast(_BOUNDARY_SCHEMA))
    if long_convs.rows:
        chunks = chunks.unionByName(_chunk_long_conversations(df, long_convs, costs))

    def repair_batch(*columns: pa.Array) -> list[tuple]:
        rows = zip(*[column.to_pylist() for column in columns])
        return list(zip(*[_repair_chunk(*chunk, costs) for chunk in rows]))

    inputs = [col("turns"), col("seam"), expr("piece = pieces - 1")]
    repaired = append_arrow_columns(
        chunks, inputs, repair_batch, _REPAIRED_SCHEMA, _SLICE_TURNS
    )
    return repaired.select(
        "key.conv_id", "piece", "pieces", *COUNT_COLUMNS, "audit", "turns"
    )


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """Return each conversation's counts, ``audit`` and transcript hash (``repaired_sha256``).

    The transcript has one ``role:text`` line per turn. SHA-256 cannot be computed in parallel, so
    the chunks of a long conversation are streamed in order through a single hasher.
    """
    prepare_workers(repaired.sparkSession)
    lines = transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"]))
    chunks = repaired.withColumn("transcript", array_join(lines, "\n")).drop("turns")
    single_chunk = chunks.where("pieces = 1").select(
        "conv_id",
        *COUNT_COLUMNS,
        "audit",
        sha2("transcript", 256).alias("repaired_sha256"),
    )
    schema = to_arrow_schema(single_chunk.schema)

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        for conv_id, conv_chunks in groupby(sorted_chunks, itemgetter("conv_id")):
            totals, audits, hasher, sep = (
                dict.fromkeys(COUNT_COLUMNS, 0),
                [],
                hashlib.sha256(),
                "",
            )
            for chunk in conv_chunks:
                totals = {name: total + chunk[name] for name, total in totals.items()}
                audits.append(chunk["audit"])
                if chunk["transcript"]:
                    hasher.update((sep + chunk["transcript"]).encode())
                    sep = "\n"
            summary = {"audit": "".join(audits), "repaired_sha256": hasher.hexdigest()}
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **totals, **summary}], schema
            )

    multi_chunk = chunks.where("pieces > 1").repartition("conv_id")
    merged = multi_chunk.sortWithinPartitions("conv_id", "piece").mapInArrow(
        merge_chunks, single_chunk.schema
    )
    return single_chunk.union(merged)
