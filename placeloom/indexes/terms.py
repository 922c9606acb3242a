"""A dictionary-encoded graph that stores 64-bit ids in place of terms.

A *term* is any string used as the subject, property or object of a fact. Joins and aggregations on
ids shuffle fewer bytes than on strings, and only need to compare and hash a machine word.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from placeloom.functions.columns import quoted
from placeloom.operators.joins import (
    balanced_join,
    filter_by_values,
    prefilter,
    skew_join,
)
from placeloom.operators.ordering import ROW_NO, number_rows
from placeloom.sources.tables import FACT_COLUMNS, create_literal_df
from placeloom.storage.files import join_path
from placeloom.storage.scratch import materialize
from placeloom.storage.sizing import Measured, estimate_key_skew, measure, save_measured
from placeloom.storage.sorted_files import LookupKeys
from placeloom.storage.sorted_table import AppendOnlyTable


def _map_columns(df: DataFrame, mapping: Measured, columns: Sequence[str]) -> DataFrame:
    """Map the values of ``columns`` through a two-column lookup table, handling skewed keys."""
    lookups = dict.fromkeys(
        columns, mapping.reduced(lambda mapping_df: mapping_df.toDF("_old", "_new"))
    )
    if "p" in lookups and not mapping.is_small:
        # Properties have low cardinality, so filtering the lookup table to them avoids a shuffle.
        used_properties = save_measured(df.select("p").distinct())
        lookups["p"] = save_measured(
            prefilter(lookups["p"].frame, "_old", used_properties)
        )
    key_skew = {
        name: estimate_key_skew(df.select(quoted(name)))
        for name in lookups
        if not lookups[name].is_small
    }
    for column, lookup in lookups.items():
        keyed = df.withColumn("_old", col(quoted(column)))
        if column in key_skew:
            joined = balanced_join(
                keyed, lookup.frame, "_old", key_skew[column], "left"
            )
        else:
            joined = skew_join(keyed, lookup, "_old", "left")
        df = joined.withColumn(column, col("_new")).drop("_old", "_new")
    return df


class EncodedGraph:
    """A term dictionary and a table of encoded facts, both append-only.

    Ids are consecutive from 1, unique per term and stable across loads. Each load commits its terms
    before its facts, so an interrupted load leaves the facts unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        terms_path = join_path(folder, "terms")
        facts_path = join_path(folder, "ids")
        self._terms = AppendOnlyTable(
            spark, terms_path, "term string, id bigint", ["term"]
        )
        self._facts = AppendOnlyTable(
            spark, facts_path, "s bigint, p bigint, o bigint", FACT_COLUMNS
        )

    def load(self, triples: DataFrame) -> None:
        """Append the terms and facts that are not stored yet, dropping facts that contain a null."""
        valid_triples = triples.select(*FACT_COLUMNS).dropna()
        terms = LookupKeys(valid_triples.select(explode(array(*FACT_COLUMNS))))
        new_terms = terms.frame.toDF("term").join(
            self._terms.lookup(terms), "term", "left_anti"
        )
        next_id = col(ROW_NO) + self._terms.stored_rows()
        self._terms.merge(number_rows(new_terms, ["term"]).withColumn("id", next_id))

        encoded = _map_columns(
            valid_triples, measure(materialize(self._terms.lookup(terms))), FACT_COLUMNS
        )
        if not self._facts.stored_rows():
            self._facts.replace(materialize(encoded))
            return
        encoded = materialize(encoded.distinct())
        stored_facts = self._facts.lookup(LookupKeys(encoded.select("s")))
        self._facts.merge(encoded.join(stored_facts, list(FACT_COLUMNS), "left_anti"))

    def dictionary(self) -> DataFrame:
        """Return the mapping from ``term`` to ``id``."""
        return self._terms.read()

    def facts(self, *properties: str) -> DataFrame:
        """Return the encoded facts, optionally filtered by property. Traversals accept them as is."""
        stored_facts = self._facts.existing().read()
        if not properties:
            return stored_facts
        property_terms = create_literal_df(
            self._spark, [(name,) for name in properties], "term string"
        )
        return filter_by_values(
            stored_facts,
            "p",
            self._terms.lookup(LookupKeys(property_terms)).select("id"),
        )

    def decode(self, df: DataFrame, columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
        """Replace the ids in ``columns`` with their terms. Unknown ids become null."""
        return _map_columns(
            df, measure(self.dictionary().select("id", "term")), columns
        )
