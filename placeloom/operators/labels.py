"""Resolve entity names through a language fallback chain, defaulting to the entity id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, map_from_arrays, when

from placeloom.operators.joins import prefilter
from placeloom.storage.sizing import Measured
from placeloom.vocabulary import FALLBACK_LANGUAGE

NAMES = "_names"


def language_fallback_chain(*languages: str | None) -> tuple[str, ...]:
    """Return the given languages in order, followed by English, without duplicates."""
    return tuple(dict.fromkeys(filter(None, (*languages, FALLBACK_LANGUAGE))))


def names_by_language(
    labels: DataFrame, languages: Sequence[str], key: str = "id"
) -> DataFrame:
    """Return one row per labelled entity, with its id as ``key`` and a language-to-name map.

    Empty labels are ignored. If a language has several labels, the minimum is used.
    """
    lang_col = col("lang")
    label_col = col("label")
    names = map_from_arrays(
        lit(list(languages)),
        array(*[F.min(when(lang_col == lang, label_col)) for lang in languages]),
    )
    valid_labels = labels.filter(lang_col.isin(*languages) & (label_col != ""))
    return valid_labels.groupBy(col("id").alias(key)).agg(names.alias(NAMES))


def name_with_fallback(languages: Sequence[str], id_col: str) -> Column:
    """Return the first available name, or ``id_col``. Requires a join to ``names_by_language``."""
    names = col(NAMES)
    return coalesce(*[names[language] for language in languages], id_col)


def preferred_names(
    labels: DataFrame, language: str, id_col: str, output_col: str
) -> DataFrame:
    """Return each labelled entity's id and its name in ``language``, falling back to English."""
    languages = language_fallback_chain(language)
    names = names_by_language(labels, languages, id_col)
    return names.select(id_col, name_with_fallback(languages, id_col).alias(output_col))


def with_label(
    df: DataFrame | Measured,
    labels: DataFrame,
    id_col: str,
    output_col: str,
    language: str,
) -> DataFrame:
    """Add ``output_col``: the entity's name in ``language``, falling back to English, then its id.

    Assumes few rows per id. If ``df`` is measured as small, only its labels are shuffled.
    """
    if isinstance(df, Measured):
        labels = prefilter(labels, "id", df.reduced(lambda frame: frame.select(id_col)))
        df = df.frame
    joined = df.join(
        preferred_names(labels, language, id_col, output_col), id_col, "left"
    )
    return joined.select(*df.columns, coalesce(output_col, id_col).alias(output_col))


def resolve_labels(
    entities: DataFrame,
    labels: DataFrame,
    language: str,
    extra_languages: Sequence[str] = (),
) -> DataFrame:
    """Resolve names for distinct ``entity_id`` values in a country's language and any extra ones.

    Each ``name_<language>`` column tries its own language, the country's, English and then the id.
    ``source_lang`` is the language actually used for the country-language name, or null if that
    name fell back to the id.
    """
    output_langs = tuple(dict.fromkeys((language, *extra_languages)))
    names = names_by_language(
        labels, language_fallback_chain(*output_langs), "entity_id"
    )
    source_langs = [
        when(col(NAMES)[lang].isNotNull(), lang)
        for lang in language_fallback_chain(language)
    ]
    return entities.join(names, "entity_id", "left").select(
        "entity_id",
        *[
            name_with_fallback(
                language_fallback_chain(lang, language), "entity_id"
            ).alias(f"name_{lang}")
            for lang in output_langs
        ],
        coalesce(*source_langs).alias("source_lang"),
    )
