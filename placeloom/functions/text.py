"""Normalize case, accents and Unicode form for name matching, and sort names by collation."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    col,
    collate,
    concat,
    lit,
    lower,
    reflect,
    regexp_replace,
    when,
)

from placeloom.errors import SpecError

# Spark has no Unicode normalization function, but it ships ICU, which ``reflect`` can call in the JVM.
_NORMALIZER = "com.ibm.icu.text.Normalizer"


def fold(text: Column) -> Column:
    """Apply NFD decomposition, strip nonspacing marks and convert to lowercase."""
    decomposed = reflect(lit(_NORMALIZER), lit("decompose"), text, lit(False))
    unaccented = regexp_replace(decomposed, r"\p{Mn}+", "")
    return lower(when(text.rlike(r"\P{ASCII}"), unaccented).otherwise(text))


def spaced_words(text: Column) -> Column:
    """Normalize text to folded alphanumeric tokens, each with a space before and after it.

    This reduces both word-prefix and whole-word matching to substring checks.
    """
    return regexp_replace(
        concat(lit(" "), fold(text), lit(" ")), r"[^\p{L}\p{Nd}]+", " "
    )


def name_sort_keys(column_name: str, collation: str | None) -> list[Column]:
    """Return sort keys for a name column: by collation if given, then by binary order.

    ``collation`` is one of Spark's ICU collations, such as ``cs``, ``de`` or ``sr_Cyrl``.
    """
    return (
        [collate(column_name, collation), col(column_name)]
        if collation
        else [col(column_name)]
    )


def check_collation(spark: SparkSession, collation: str | None) -> None:
    """Raise ``SpecError`` if Spark does not support the collation. No data is read."""
    try:
        spark.range(0).selectExpr("'' AS name").orderBy(
            *name_sort_keys("name", collation)
        )
    except (PySparkException, Py4JJavaError) as error:
        raise SpecError(
            f"{collation!r} is no collation; try a language tag like 'cs'"
        ) from error
