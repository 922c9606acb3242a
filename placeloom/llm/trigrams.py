"""A trigram inverted index, and Boolean queries over it derived from regular expressions.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Posting lists are stored as
bitmaps of 64 consecutive IDs, so a trigram that occurs in every document is spread over many rows,
and a single bitwise operation intersects the postings of 64 documents.

Trigrams are lowercased ASCII, with non-ASCII characters replaced by spaces. This normalization can
cause false positives but never false negatives.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    collect_list,
    explode,
    expr,
    length,
    lit,
    lower,
    map_from_entries,
    pmod,
    regexp_replace,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    zeroifnull,
)

from placeloom.functions.columns import evaluate_once
from placeloom.llm.frames import id_as_long, text_or_empty

# A subpattern that can match more strings than this is treated as a wildcard.
_MAX_EXACT_STRINGS = 12
_PIECE_BYTES = 4096
_REPEAT_OPS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH_OPS = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)
# Nested and intersected character classes, vertical whitespace and Unicode case folding, which
# Java and Python both accept but interpret differently.
_NON_PORTABLE_SYNTAX = re.compile(r"\[[^\]]*\[|&&|\\v|\(\?[a-z]*u")


@dataclass(frozen=True)
class Query:
    """A conjunction or disjunction of terms. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        nested = [
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        ]
        return set().union(*nested)


MATCH_ALL = Query(True, ())


def _all_of(terms: Iterable[Query | str]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(terms: Sequence[Query]) -> Query:
    return MATCH_ALL if MATCH_ALL in terms else Query(False, tuple(terms))


def _contains_any(strings: set[str]) -> Query:
    trigram_lists = [
        [text[i : i + 3] for i in range(len(text) - 2)] for text in sorted(strings)
    ]
    return _any_of([_all_of(trigrams) for trigrams in trigram_lists])


def _within_size_limit(strings: set[str] | None) -> set[str] | None:
    return strings if strings and len(strings) <= _MAX_EXACT_STRINGS else None


def _concat_string_sets(
    left: set[str] | None, right: set[str] | None
) -> set[str] | None:
    return _within_size_limit(
        left and right and {prefix + suffix for prefix in left for suffix in right}
    )


def _union_string_sets(string_sets: list[set[str] | None]) -> set[str] | None:
    return (
        None if None in string_sets else _within_size_limit(set().union(*string_sets))
    )


def _expand_sequence(nodes: Iterable[tuple]) -> set[str] | None:
    """Return all strings a sequence of syntax nodes can match, or ``None`` if there are too many."""
    return reduce(_concat_string_sets, (_expand_node(*node) for node in nodes), {""})


def _expand_node(op: object, value) -> set[str] | None:
    if op is syntax.LITERAL:
        return {chr(value).lower() if value < 128 else " "}
    if op is syntax.RANGE and value[1] - value[0] < _MAX_EXACT_STRINGS:
        codes = range(value[0], value[1] + 1)
        return _union_string_sets(
            [_expand_node(syntax.LITERAL, code) for code in codes]
        )
    if op is syntax.IN:
        return _union_string_sets([_expand_node(*member) for member in value])
    if op is syntax.BRANCH:
        return _union_string_sets([_expand_sequence(branch) for branch in value[1]])
    if op is syntax.SUBPATTERN:
        return _expand_sequence(value[-1])
    if op in _REPEAT_OPS and value[1] <= _MAX_EXACT_STRINGS:
        min_count, max_count, body = value
        return _union_string_sets(
            [
                _expand_sequence(list(body) * count)
                for count in range(min_count, max_count + 1)
            ]
        )
    return {""} if op in _ZERO_WIDTH_OPS else None


def _required_trigrams(nodes: Iterable[tuple]) -> Query:
    """Split a node sequence into runs with few exact matches, and require one match from each."""
    required, exact_strings = [], {""}
    for op, value in nodes:
        node_strings = _expand_node(op, value)
        if extended := _concat_string_sets(exact_strings, node_strings):
            exact_strings = extended
            continue
        required.append(_contains_any(exact_strings))
        exact_strings = node_strings or {""}
        if op is syntax.BRANCH:
            required.append(
                _any_of([_required_trigrams(branch) for branch in value[1]])
            )
        elif op is syntax.SUBPATTERN or (op in _REPEAT_OPS and value[0] > 0):
            required.append(_required_trigrams(value[-1]))
    return _all_of([*required, _contains_any(exact_strings)])


def trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text that contains a match for ``pattern``.

    Returns ``MATCH_ALL`` if the pattern has no required trigram, or uses syntax that is not
    portable between Java and Python.
    """
    if _NON_PORTABLE_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _required_trigrams(parser.parse(pattern))
    except re.error:
        return MATCH_ALL


def posting_block_and_bit(id_column: str) -> tuple[Column, Column]:
    """Return a document's 64-ID block and its bitmask in that block. Null IDs are treated as 0."""
    doc_id = zeroifnull(id_as_long(id_column))
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(doc_id, 64).cast("int")
    )
    return shiftright(doc_id, 6), bit


def build_index(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Build a ``(trigram, block, postings)`` index of every trigram in the corpus.

    Materialize the index to search the same corpus repeatedly. Otherwise, Spark pushes the search
    predicate below the aggregation, so only the queried trigrams' postings are shuffled.
    """

    def split_into_overlapping_chunks(text: Column) -> Column:
        starts = sequence(lit(1), length(text) + 1, lit(_PIECE_BYTES))
        return transform(starts, lambda start: substring(text, start, _PIECE_BYTES + 2))

    # Cast to binary, because indexing into a string scans its characters from the start.
    normalized = lower(
        regexp_replace(text_or_empty(text_column), r"[^\x00-\x7F]", " ")
    ).cast("binary")
    block, bit = posting_block_and_bit(id_column)
    chunk = explode(evaluate_once(normalized, split_into_overlapping_chunks)).alias(
        "piece"
    )
    chunks = docs.select(block.alias("block"), bit.alias("bit"), chunk).filter(
        "length(piece) > 2"
    )
    positions = chunks.selectExpr("*", "explode(sequence(1, length(piece) - 2)) AS at")
    trigrams = positions.selectExpr(
        "string(substring(piece, at, 3)) AS trigram", "block", "bit"
    )
    return trigrams.groupBy("trigram", "block").agg(bit_or("bit").alias("postings"))


def _bitmap_sql(term: Query | str) -> str:
    if isinstance(term, str):
        return f"coalesce(postings[string(X'{term.encode().hex()}')], 0L)"
    return (
        f"({(' & ' if term.needs_all else ' | ').join(map(_bitmap_sql, term.terms))})"
    )


def search(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return ``(block, candidates)`` for each block with a candidate, with one bitmap per query."""
    query_trigrams = sorted(set().union(*[query.trigrams() for query in queries]))
    postings = map_from_entries(collect_list(struct("trigram", "postings")))
    blocks = index.filter(col("trigram").isin(query_trigrams)).groupBy("block")
    bitmaps = array(*[expr(_bitmap_sql(query)) for query in queries]).alias(
        "candidates"
    )
    candidates = blocks.agg(postings.alias("postings")).select("block", bitmaps)
    return candidates.filter("exists(candidates, bitmap -> bitmap != 0)")
