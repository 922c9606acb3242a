"""Parse SPARQL JSON result documents, either whole or as split by ``sources.document_parts``.

A body is *usable* if it is a single complete JSON object with an array at ``results.bindings``.
Each array element is a *binding*: an object that maps variables to RDF *terms*.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    instr,
    lit,
    size,
    substr,
    transform,
    when,
)

from placeloom.functions.columns import quoted, evaluate_once

_TERM_SCHEMA = (
    "struct<type: string, value: string, datatype: string, `xml:lang`: string>"
)
# Random, so it cannot collide with document content.
_END_SENTINEL = uuid.uuid4().hex
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def wrap_as_document(elements: Column) -> Column:
    """Wrap comma-separated JSON values as the bindings array of a result document."""
    return concat(lit('{"results":{"bindings":['), elements, lit("]}}"))


def after_first_comma(text: Column) -> Column:
    """Return the substring after the first comma."""
    return substr(text, instr(text, ",") + 1)


def parse_binding_array(body: Column, element_type: str = "string") -> Column:
    """Parse the array at ``results.bindings``, returning null if the body is not usable.

    ``from_json`` stops after the first value and ignores trailing content. To detect such content,
    the body is parsed as the first element of a two-element array that ends with a sentinel.
    """
    parsed = from_json(
        concat(lit("["), body, lit(f',{{"end":"{_END_SENTINEL}"}}]')),
        f"array<struct<results: struct<bindings: array<{element_type}>>, end: string>>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_bindings(elements: Column) -> Column:
        is_complete = (size(elements) == 2) & (get(elements, 1)["end"] == _END_SENTINEL)
        return when(is_complete, get(elements, 0)["results"]["bindings"])

    return evaluate_once(parsed, extract_bindings)


def parse_bindings(body: Column, variables: Sequence[str] | None = None) -> Column:
    """Parse a body's bindings, returning null if the body is not usable.

    By default, each binding is a map of full terms. If ``variables`` is given, it is a struct with
    only those variables' values, which is much cheaper to parse and shuffle.
    """
    binding_schema = f"map<string, {_TERM_SCHEMA}>"
    if variables is not None:
        fields = ", ".join(
            f"{quoted(name)}: struct<value: string>" for name in variables
        )
        binding_schema = f"struct<{fields}>"
    # A single malformed element fails the typed parse; only then fall back to per-element parsing.
    fallback = transform(
        parse_binding_array(body), lambda text: from_json(text, binding_schema)
    )
    return coalesce(parse_binding_array(body, binding_schema), fallback)
