"""An inverted index over entity labels in all languages, for batch name search.

Postings map each normalized token to the labels that contain it. A match requires every query
token, so candidates come from the rarest token only, and a very common token adds no cost unless it
is the entire query. Each candidate is then verified against its label.
"""

import sys
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    contains,
    explode,
    expr,
    forall,
    inline,
    left,
    lit,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from placeloom.functions.text import spaced_words
from placeloom.operators.changes import latest_label_edits
from placeloom.operators.joins import prefilter, skew_join
from placeloom.session import run_concurrently
from placeloom.storage.commits import DELETED_COLUMN
from placeloom.storage.files import join_path
from placeloom.storage.scratch import materialize
from placeloom.storage.sizing import save_measured
from placeloom.storage.sorted_files import LookupKeys
from placeloom.storage.sorted_table import SortedTable

MATCH_KINDS = ("equal", "words", "prefix")
# Postings truncate tokens to this length. Longer query tokens get extra candidates, not extra matches.
STEM_LENGTH = 16
# Maximum number of prefixes to fetch by range lookup. Above this, the postings are scanned once.
FEW_STEMS = 64

_LABEL_KEY = ["id", "lang"]
_LABEL_SCHEMA = """
    id string, lang string, label string, words string, changed_at timestamp, change_id bigint"""


def _split_words(words: str) -> Column:
    return array_remove(split(words, " "), "")


def _stems(words: str) -> Column:
    stems = transform(_split_words(words), lambda word: left(word, lit(STEM_LENGTH)))
    return coalesce(array_distinct(stems), array())


def _postings(labels: DataFrame, stems: Column) -> DataFrame:
    return labels.select(explode(stems).alias("stem"), *_LABEL_KEY)


def _match_rank(words: Column) -> Column:
    """Rank a label's ``words`` against the query in ``wanted``, as an index into ``MATCH_KINDS``."""

    def contains_all(to_pattern: Callable[[Column], Column]) -> Column:
        return forall("wanted_words", lambda word: contains(words, to_pattern(word)))

    return (
        when(words == col("wanted"), 0)
        .when(contains_all(lambda word: concat(lit(" "), word, lit(" "))), 1)
        .when(contains_all(lambda word: concat(lit(" "), word)), 2)
    )


def _best_match() -> Column:
    """Return the best match in ``labels`` as an array of at most one ``(rank, lang, label)`` struct."""

    def with_rank(candidate: Column) -> Column:
        output_fields = [candidate[name].alias(name) for name in ("lang", "label")]
        return struct(_match_rank(candidate["words"]).alias("rank"), *output_fields)

    matches = F.filter(
        transform("labels", with_rank), lambda candidate: candidate["rank"].isNotNull()
    )
    return F.slice(sort_array(matches), 1, 1)


class NameIndex:
    """One label per entity and language with its normalized tokens, plus postings keyed by token."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._labels = SortedTable(
            spark, join_path(folder, "names"), _LABEL_SCHEMA, _LABEL_KEY
        )
        self._postings = SortedTable(
            spark,
            join_path(folder, "words"),
            "stem string, id string, lang string",
            ["stem", *_LABEL_KEY],
        )

    def store(self, labels: DataFrame) -> None:
        """Overwrite the index, keeping the smallest non-empty label per entity and language."""
        deduplicated = (
            labels.filter("label != ''")
            .groupBy(*_LABEL_KEY)
            .agg(F.min("label").alias("label"))
        )
        normalized = materialize(
            deduplicated.withColumn("words", spaced_words(col("label")))
        )
        run_concurrently(
            self._spark,
            lambda: self._labels.replace(normalized),
            lambda: self._postings.replace(_postings(normalized, _stems("words"))),
        )

    def apply_changes(self, label_changes: DataFrame) -> None:
        """Apply edits newer than each label's stored version, regardless of order or batching.

        New postings are written before the labels and stale ones are deleted afterwards. A failure
        in between leaves only extra postings, which do not affect search results.
        """
        edits = materialize(latest_label_edits(label_changes))
        stored_labels = (
            self._labels.existing()
            .lookup(LookupKeys(edits.select("id")))
            .selectExpr(
                *_LABEL_KEY,
                "words AS old_words",
                "struct(changed_at, change_id) AS version"
            )
        )
        newer_edits = edits.join(stored_labels, _LABEL_KEY, "left").filter(
            "version IS NULL OR struct(changed_at, change_id) > version"
        )
        updated_labels = materialize(
            newer_edits.withColumn("words", spaced_words(col("label")))
        )
        new_stems = _stems("words")
        old_stems = _stems("old_words")
        self._postings.merge(
            _postings(updated_labels, array_except(new_stems, old_stems))
        )
        self._labels.merge(updated_labels)
        stale_postings = _postings(updated_labels, array_except(old_stems, new_stems))
        self._postings.merge(stale_postings.withColumn(DELETED_COLUMN, lit(True)))

    def _hits(self, prefixes: LookupKeys) -> DataFrame:
        """Return each prefix (``beginning``) with the ``id`` of every label with a matching token."""
        if prefixes.count > FEW_STEMS:
            postings = self._postings.read()
        else:
            prefix_list = prefixes.listed
            root_prefixes = [
                prefix
                for prefix in prefix_list
                if sum(map(prefix.startswith, prefix_list)) == 1
            ]
            postings = self._postings.between(
                [(prefix, prefix + chr(sys.maxunicode)) for prefix in root_prefixes]
            )
        exploded = postings.selectExpr(
            "*", "explode(sequence(1, length(stem))) AS letters"
        )
        edge_ngrams = exploded.selectExpr("left(stem, letters) AS beginning", "id")
        return prefilter(edge_ngrams, "beginning", prefixes.measured)

    def _candidates(self, hits: DataFrame) -> DataFrame:
        """Return each distinct hit with the entity's ``labels`` that have a token with its prefix."""
        prefixes_by_id = materialize(
            hits.groupBy("id").agg(collect_set("beginning").alias("beginnings"))
        )
        stored_labels = self._labels.existing().lookup(
            LookupKeys(prefixes_by_id.select("id"))
        )
        labels = collect_list(struct("lang", "label", "words")).alias("labels")
        labels_by_id = (
            stored_labels.groupBy("id").agg(labels).join(prefixes_by_id, "id")
        )
        exploded = labels_by_id.select(
            "id", "labels", explode("beginnings").alias("beginning")
        )
        matching_labels = expr(
            "filter(labels, it -> contains(it.words, ' ' || beginning))"
        )
        return exploded.withColumn("labels", matching_labels)

    def search(self, names: DataFrame) -> DataFrame:
        """Return ``search_text``, ``entity_id``, ``lang``, ``label`` and ``match_kind`` per match.

        ``names`` is a column of any number of queries. A label matches if every query token is a
        prefix of one of its tokens, ignoring case, accents and order. The match kind is ``equal``
        for identical token sequences, ``words`` if all query tokens match in full, and ``prefix``
        otherwise. Only each entity's best match is returned, ranked by kind and then language tag.
        A query with no tokens matches nothing.
        """
        search_texts = names.toDF("search_text").dropna().distinct()
        normalized = search_texts.withColumn("wanted", spaced_words(col("search_text")))
        queries = materialize(normalized)
        query_prefixes = queries.select(
            "*", explode(_stems("wanted")).alias("beginning")
        )
        hits = materialize(self._hits(LookupKeys(query_prefixes.select("beginning"))))
        hit_counts = skew_join(
            query_prefixes, hits.groupBy("beginning").count(), "beginning", "left"
        )
        rarest_prefix = expr(
            "min(struct(coalesce(count, 0), beginning)).beginning AS beginning"
        )
        by_query = hit_counts.groupBy("search_text", "wanted")
        keyed_queries = save_measured(
            by_query.agg(rarest_prefix).withColumn(
                "wanted_words", _split_words("wanted")
            )
        )

        rarest_hits = prefilter(
            hits, "beginning", keyed_queries.reduced(lambda df: df.select("beginning"))
        )
        # Each joined row has all of an entity's candidate labels, so picking the best needs no shuffle.
        candidate_pairs = skew_join(
            self._candidates(rarest_hits), keyed_queries, "beginning"
        )
        return candidate_pairs.select(
            "search_text", "id", inline(_best_match())
        ).select(
            "search_text",
            col("id").alias("entity_id"),
            "lang",
            "label",
            lit(list(MATCH_KINDS))[col("rank")].alias("match_kind"),
        )
