"""Parse the graph's string values into numbers, years, points and URLs.

Every conversion returns null for malformed input, so invalid values never fail a job,
with or without Spark's ANSI mode.
"""

import math
from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_extract,
    regexp_substr,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from placeloom.functions.columns import all_of
from placeloom.vocabulary import ENTITY_ID_PATTERN

# Possessive quantifiers keep matching linear on long runs of digits.
_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_PADDED_DECIMAL = rf" *+{_DECIMAL} *+"
_INTEGER_LIMIT = float(2**63)


class Form(StrEnum):
    """Target types that a field's values can be coerced to."""

    POINT = "point"
    INTEGER = "integer"
    NUMBER = "float"
    YEAR = "year"
    URL = "url"
    TEXT = "text"


def matches(text: Column, pattern: str) -> Column:
    """Check that the entire string, including any trailing newline, matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_finite(number: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def to_number(text: Column) -> Column:
    """Parse an ASCII decimal as a finite double; ``1,500``, ``NaN`` and ``1d`` yield null."""
    number = text.try_cast("double")
    return when(matches(text, _PADDED_DECIMAL) & is_finite(number), number)


def to_integer(text: Column) -> Column:
    """Parse a number and truncate it toward zero, returning null on 64-bit overflow."""
    number = text.try_cast("double")
    # The cast rejects every out-of-range value except 2**63 itself, which it would clamp.
    is_valid = matches(text, _PADDED_DECIMAL) & (number < _INTEGER_LIMIT)
    return when(is_valid, number.try_cast("bigint"))


def to_year(text: Column, signed: bool = False) -> Column:
    """Extract the first four consecutive digits, or with ``signed`` an ISO date's signed year.

    Unsigned mode parses ``-0500-01-01`` as 500, for compatibility with earlier exports.
    """
    pattern = r"\A([+-]?[0-9]{4,9})-" if signed else "([0-9]{4})"
    return to_text(regexp_extract(text, pattern, 1)).cast("int")


def to_point(text: Column) -> Column:
    """Parse WKT ``Point(LON LAT)`` into a struct that sorts by latitude, then longitude."""
    longitude = substring_index(substring_index(text, " ", 1), "(", -1).try_cast(
        "double"
    )
    latitude = substring_index(substring_index(text, " ", -1), ")", 1).try_cast(
        "double"
    )
    return when(
        matches(text, rf"Point\({_DECIMAL} {_DECIMAL}\)")
        & is_finite(latitude)
        & is_finite(longitude),
        struct(latitude.alias("latitude"), longitude.alias("longitude")),
    )


def to_url(text: Column) -> Column:
    """Return the string if it has a URL scheme and authority. Non-ASCII hosts are allowed."""
    return when(text.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*+://[^/?#]"), text)


def to_text(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


_CONVERSIONS = {
    Form.POINT: to_point,
    Form.INTEGER: to_integer,
    Form.NUMBER: to_number,
    Form.YEAR: to_year,
    Form.URL: to_url,
    Form.TEXT: to_text,
}


def coerce(text: Column, form: Form) -> Column:
    """Parse a string column as the given ``Form``."""
    return _CONVERSIONS[form](text)


def short_id(text: Column) -> Column:
    """Extract the first entity ID from an IRI, falling back to the original string."""
    return coalesce(regexp_substr(text, lit(ENTITY_ID_PATTERN)), text)


def within_bounds(
    number: Column, minimum: float | None, maximum: float | None
) -> Column:
    """Check that a number is within inclusive bounds. ``None`` is unbounded; 0 is a valid bound."""
    conditions = [number.isNotNull()] if minimum is None else [number >= minimum]
    return all_of(conditions if maximum is None else [*conditions, number <= maximum])


def within_box(point: Column, bbox: Sequence[float] | Column) -> Column:
    """Check that a point is in the inclusive bounding box ``south, west, north, east``.

    The box never wraps around the antimeridian.
    """
    return point["latitude"].between(bbox[0], bbox[2]) & point["longitude"].between(
        bbox[1], bbox[3]
    )


def null_if_missing(value: Column, data_type: DataType) -> Column:
    """Replace empty strings, NaN and infinities with null. Zero and whitespace are preserved."""
    if isinstance(data_type, StringType):
        return to_text(value)
    if isinstance(data_type, (DoubleType, FloatType)):
        return when(is_finite(value), value)
    return value


def text_or_placeholder(value: Column, data_type: DataType, placeholder: str) -> Column:
    """Cast a value to string, replacing missing values with ``placeholder``."""
    return coalesce(null_if_missing(value, data_type).cast("string"), lit(placeholder))
