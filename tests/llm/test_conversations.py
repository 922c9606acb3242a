"""Test conversation repair against brute-force alignment. All conversations are synthetic."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from placeloom.errors import SpecError
from placeloom.llm.conversations import repair_conversations, summarize_repairs
from placeloom.llm.role_grammar import EditCosts, Token, parse_tokens
from tests.helpers import assert_rows, frame
from tests.llm.brute_force import repair_conversation, sha256
from tests.llm.corpora import LONG_TEXT

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ["user"] * 4 + ["assistant"] * 4 + ["system", "agent", "User", "tool", "", None]
TEXTS = [
    "Hi.",
    "Why?\n",
    "No! ",
    "cut of",
    "é…",
    "Done.\xa0",
    " \t",
    "",
    None,
    *"abc",
    "A.",
    "B.",
]


def expected_summaries(rows: list[tuple]) -> list[tuple]:
    turns_by_conv_id = {}
    for conv_id, turn, role, text in rows:
        turns_by_conv_id.setdefault(conv_id, []).append((turn, role or "", text or ""))
    return [
        (conv_id, *repair_conversation(turns))
        for conv_id, turns in turns_by_conv_id.items()
    ]


def test_short_sequences_get_min_cost_audit_with_lexicographic_tie_break():
    turn_types = [*itertools.product("suax", (".", "")), ("u", None)]
    for length in range(5):
        for sequence in itertools.product(turn_types, repeat=length):
            tokens = tuple(
                Token(role, suffix is None, suffix == "") for role, suffix in sequence
            )
            [best] = parse_tokens(tokens, EditCosts()).values()
            texts = [
                "" if suffix is None else f"{i}{suffix}"
                for i, (_, suffix) in enumerate(sequence)
            ]
            turns = [(i, sequence[i][0], text) for i, text in enumerate(texts)]
            assert (best.cost, best.audit) == repair_conversation(turns)[5:7]


@pytest.mark.parametrize(
    "bounds", [{}, {"piece_turns": 3}, {"piece_bytes": 1}], ids=str
)
def test_repairs_match_brute_force_for_any_chunk_size(spark, bounds):
    rng = random.Random(1)
    rows = [
        (
            conv_id,
            rng.choice([None, *range(-3, 40)]),
            rng.choice(ROLES),
            rng.choice(TEXTS),
        )
        for conv_id in [None, *range(150)]
        for _ in range(rng.randint(1, 25))
    ]
    rows += [*rows[::20], (7, 50, "user", LONG_TEXT), (-1, None, None, None)]
    conflicting_columns = [
        lit(1).alias(name) for name in ("key", "piece", "turns", "cost", "row_no")
    ]
    turns_df = (
        frame(spark, rows, TURNS_SCHEMA)
        .repartition(3)
        .select("*", *conflicting_columns)
    )
    assert_rows(
        summarize_repairs(repair_conversations(turns_df, **bounds)),
        expected_summaries(rows),
    )


def test_repaired_turns_include_original_turn_number_and_edit(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi."),
        ("user", "Hi."),
        ("user", "Hello!"),
    ]
    rows = [("a", 2 * i, *turn) for i, turn in enumerate([*messages, ("user", "Bye.")])]
    turns_df = frame(spark, rows, "chat string, no int, who string, words string")
    columns = {"turn_column": "no", "role_column": "who", "text_column": "words"}
    repaired_df = repair_conversations(
        turns_df, EditCosts(delete=9, insert=1), id_column="chat", **columns
    )
    [chunk] = repaired_df.collect()
    assert chunk[:10] == ("a", 0, 1, 4, 0, 1, 0, 3, 11, "KKDIKR")
    assert list(map(tuple, chunk.turns)) == [
        (0, "system", "Be brief.", "K"),
        (2, "user", "Hi.", "K"),
        (None, "assistant", "", "I"),
        (6, "user", "Hello!", "K"),
        (8, "assistant", "Bye.", "R"),
    ]


def test_large_conversation_is_repaired_in_bounded_chunks(spark, as_if_large):
    messages = [(("user", "assistant")[i % 2], f"Turn {i}.") for i in range(6000)]
    rows = [(1, i, *turn) for i, turn in enumerate(messages)] + [
        (1, 6000, *messages[0])
    ] * 3000
    repaired_df = repair_conversations(
        frame(spark, rows, TURNS_SCHEMA), piece_turns=501
    )
    assert repaired_df.agg(F.max(F.length("audit"))).first()[0] == 501
    digest = sha256("\n".join(map(":".join, messages)))
    counts = (0, 0, 3000, 0, 2999, 6000)
    assert_rows(
        summarize_repairs(repaired_df), [(1, *counts, "K" * 6000 + "D" * 3000, digest)]
    )


def test_empty_input_returns_no_conversations(spark):
    assert_rows(
        summarize_repairs(repair_conversations(frame(spark, [], TURNS_SCHEMA))), []
    )


def test_rejects_zero_insert_cost():
    with pytest.raises(SpecError):
        EditCosts(insert=0)
