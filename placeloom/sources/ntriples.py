"""Read RDF 1.1 N-Triples dumps. The format is line-based, so files split at any line boundary."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    decode,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    substr,
    transform,
    translate,
    unhex,
    when,
)

from placeloom.functions.columns import with_columns_evaluated_once
from placeloom.functions.values import matches
from placeloom.storage.files import relative_file_path
from placeloom.vocabulary import ENTITY_ID_PATTERN, PROPERTY_ID_PATTERN

FACT = "fact"
LABEL = "label"
OTHER = "other"
SKIPPED = "skipped"
MALFORMED = "malformed"
LINE_KINDS = (FACT, LABEL, OTHER, SKIPPED, MALFORMED)

# Terminals of the N-Triples grammar. Possessive quantifiers avoid backtracking and recursion, so
# literals of any length are safe to match.
_UCHAR = r"\\u\p{XDigit}{4}|\\U\p{XDigit}{8}"
_IRI = rf'(?:[^\x00-\x20<>"{{}}|^`\\]++|{_UCHAR})*+'
_STRING = rf"""(?:[^"\\\n\r]++|\\[tbnrf"'\\]|{_UCHAR})*+"""
_LANGUAGE = r"[a-zA-Z]++(?:-[a-zA-Z0-9]++)*+"
_NAME_START = (
    r"A-Za-z0-9_:\xC0-\xD6\xD8-\xF6\xF8-\x{2FF}\x{370}-\x{37D}\x{37F}-\x{1FFF}\x{200C}-\x{200D}"
    r"\x{2070}-\x{218F}\x{2C00}-\x{2FEF}\x{3001}-\x{D7FF}\x{F900}-\x{FDCF}\x{FDF0}-\x{FFFD}"
    r"\x{10000}-\x{EFFFF}"
)
_NAME_PART = _NAME_START + r"\-\xB7\x{300}-\x{36F}\x{203F}-\x{2040}"
_BLANK_NODE = rf"_:[{_NAME_START}](?:\.*+[{_NAME_PART}])*+"
_WHITESPACE = r"[ \t]*+"
_BLANK_OR_COMMENT = rf"{_WHITESPACE}(?:#[^\r\n]*+)?+\r?+"
_STATEMENT = _WHITESPACE + _WHITESPACE.join(
    [
        rf"(?:<(?<subject>{_IRI})>|{_BLANK_NODE})",
        rf"<(?<predicate>{_IRI})>",
        rf'(?:<(?<iri>{_IRI})>|(?<blank>{_BLANK_NODE})|"(?<text>{_STRING})"'
        rf"{_WHITESPACE}(?:\^\^{_WHITESPACE}<{_IRI}>|@(?<language>{_LANGUAGE}))?+)",
        r"(?<dot>\.)" + _BLANK_OR_COMMENT,
    ]
)
# Capture groups of _STATEMENT, in order.
_TERM_GROUPS = ("subject", "predicate", "iri", "blank", "text", "language", "dot")

_SURROGATE_PAIR = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_STRING_TOKEN = rf"[^\\]++|{_SURROGATE_PAIR}|{_UCHAR}|\\."
# Escapes the grammar allows that are not valid characters: lone surrogates, values above U+10FFFF.
_INVALID_CODE_POINT = r"\\(?:u|U0000)[dD][89a-fA-F]..|\\U(?!000|0010).{8}"


@dataclass(frozen=True)
class Namespaces:
    """IRIs that identify entities, facts and labels in a dump."""

    entity: str = "http://kg.example/entity/"
    fact: str = "http://kg.example/prop/direct/"
    label: str = "http://vocab.example/rdf-schema#label"


DEFAULT_NAMESPACES = Namespaces()


def to_dump_lines(text: DataFrame, folder: str, *extra_columns: Column) -> DataFrame:
    """Select ``file_name`` and ``line_text`` from a batch or streaming text source.

    ``file_name`` is relative to ``folder``, so same-named files in subdirectories do not collide.
    """
    file_name = relative_file_path(text.sparkSession, folder).alias("file_name")
    return text.select(file_name, col("value").alias("line_text"), *extra_columns)


def read_dump(spark: SparkSession, folder: str, *extra_columns: Column) -> DataFrame:
    """Recursively read the lines of all plain or compressed dump files in a directory."""
    return to_dump_lines(
        spark.read.text(folder, recursiveFileLookup=True), folder, *extra_columns
    )


def _unescape_token(piece: Column) -> Column:
    code_units = unhex(translate(piece, "\\uU", ""))
    return (
        when(~piece.startswith("\\"), piece)
        .when(length(piece) == 2, translate(piece.substr(2, 1), "tbnrf", "\t\b\n\r\f"))
        .when(matches(piece, _INVALID_CODE_POINT), "\N{REPLACEMENT CHARACTER}")
        .when(piece.startswith("\\u"), decode(code_units, "UTF-16BE"))
        # The UTF-32 decoder strips one leading BOM, so prepend one to preserve an escaped U+FEFF.
        .otherwise(decode(concat(unhex(lit("0000FEFF")), code_units), "UTF-32"))
    )


def unescape(text: Column) -> Column:
    """Decode each backslash escape in a well-formed term exactly once."""
    tokens = transform(regexp_extract_all(text, lit(_STRING_TOKEN), 0), _unescape_token)
    return when(text.contains("\\"), array_join(tokens, "")).otherwise(text)


def _extract_terms(line: Column) -> Column:
    """Extract a statement's terms in one regex match. All are empty if the line does not match."""
    template = "\n".join(f"${group}" for group in range(1, len(_TERM_GROUPS) + 1))
    terms = F.split(
        regexp_replace(line, rf"\A(?:{_STATEMENT}\z|(?s:.*+))", template), "\n"
    )
    return when(line.contains("\\"), transform(terms, unescape)).otherwise(terms)


def _local_name(iri: Column, namespace: str, pattern: str) -> Column:
    name = substr(iri, lit(len(namespace) + 1))
    return when(iri.startswith(namespace) & matches(name, pattern), name)


def parse_lines(
    lines: DataFrame, namespaces: Namespaces = DEFAULT_NAMESPACES
) -> DataFrame:
    """Classify each ``line_text`` by ``row_kind`` and parse facts and labels into three columns.

    The columns are ``entity_id``, ``attribute`` (property ID or language tag) and ``content``.
    """
    terms_df = with_columns_evaluated_once(
        lines, {"_terms": _extract_terms(col("line_text"))}
    )
    terms = {name: col("_terms")[index] for index, name in enumerate(_TERM_GROUPS)}
    with_ids_df = terms_df.withColumns(
        {
            "entity_id": _local_name(
                terms["subject"], namespaces.entity, ENTITY_ID_PATTERN
            ),
            "_property": _local_name(
                terms["predicate"], namespaces.fact, PROPERTY_ID_PATTERN
            ),
        }
    )
    unmatched_kind = when(
        matches(col("line_text"), _BLANK_OR_COMMENT), SKIPPED
    ).otherwise(MALFORMED)
    kind = (
        when(terms["dot"] == "", unmatched_kind)
        .when(isnull("entity_id"), OTHER)
        .when(isnotnull("_property"), FACT)
        .when(
            (terms["predicate"] == namespaces.label) & (terms["language"] != ""), LABEL
        )
        .otherwise(OTHER)
    )
    object_id = _local_name(terms["iri"], namespaces.entity, ENTITY_ID_PATTERN)
    return with_ids_df.select(
        *lines.columns,
        kind.alias("row_kind"),
        "entity_id",
        coalesce("_property", terms["language"]).alias("attribute"),
        coalesce(object_id, concat(terms["iri"], terms["blank"], terms["text"])).alias(
            "content"
        ),
    )


def parse_loadable_lines(
    lines: DataFrame, namespaces: Namespaces = DEFAULT_NAMESPACES
) -> DataFrame:
    """Return parsed facts, labels and malformed lines. Only malformed lines keep ``line_text``."""
    kind = col("row_kind")
    parsed_df = parse_lines(lines, namespaces).filter(kind.isin(FACT, LABEL, MALFORMED))
    return parsed_df.withColumn("line_text", when(kind == MALFORMED, col("line_text")))


def _count_lines_by_kind(parsed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return parsed_df.groupBy(*keys).agg(
        count("*").alias("line_count"),
        *[
            expr(f"count_if(row_kind = '{kind}') AS {kind}_lines")
            for kind in LINE_KINDS
        ],
        expr(f"min(IF(row_kind = '{MALFORMED}', line_id, NULL)) AS first_malformed_id"),
        F.min("line_id").alias("first_id"),
    )


def audit_lines(
    lines: DataFrame, namespaces: Namespaces = DEFAULT_NAMESPACES
) -> DataFrame:
    """Count each file's lines by kind and report its lowest malformed ``line_id``."""
    return _count_lines_by_kind(parse_lines(lines, namespaces), ["file_name"]).drop(
        "first_id"
    )


def audit_dump(
    spark: SparkSession, folder: str, namespaces: Namespaces = DEFAULT_NAMESPACES
) -> DataFrame:
    """Compute the ``audit_lines`` report for a directory, using per-file line numbers as IDs.

    Lines are numbered within each input split, then offset by the line counts of earlier splits.
    """
    split = col("_metadata.file_block_start").alias("split")
    lines = read_dump(
        spark, folder, split, monotonically_increasing_id().alias("line_id")
    )
    split_counts_df = _count_lines_by_kind(
        parse_lines(lines, namespaces), ["file_name", "split"]
    )
    offset_sql = (
        "sum(line_count) OVER (PARTITION BY file_name ORDER BY split) - line_count"
    )
    line_no = expr(f"{offset_sql} + first_malformed_id - first_id + 1")
    count_columns = ["line_count", *[f"{kind}_lines" for kind in LINE_KINDS]]
    by_file = split_counts_df.withColumn("line_no", line_no).groupBy("file_name")
    return by_file.agg(
        *[F.sum(name).alias(name) for name in count_columns],
        F.min("line_no").alias("first_malformed_id"),
    )
