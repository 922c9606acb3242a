"""Graph store: a directory with a label table and a fact table partitioned by property.

Nearly every query filters by property, so partition pruning skips most of the fact table.
``read_graph`` reads a store like any other data directory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from placeloom.functions.columns import any_of
from placeloom.sinks.tables import write_table
from placeloom.sources import ntriples
from placeloom.sources.tables import FACT_COLUMNS, Graph, table_path
from placeloom.vocabulary import COUNTRY, INSTANCE_OF

_STATEMENT_COLUMNS = ("entity_id", "attribute", "content")


def fact_sort_order() -> Column:
    """Return the within-file sort key. Only country and class facts are looked up by object."""
    return when(col("p").isin(COUNTRY, INSTANCE_OF), col("o"))


def write_facts(triples: DataFrame, store_dir: str) -> DataFrame:
    """Overwrite the store's fact table with the deduplicated ``triples`` and return it."""
    return write_table(
        triples.distinct(), table_path(store_dir, "triples"), ["p"], fact_sort_order()
    )


def write_labels(labels: DataFrame, store_dir: str) -> DataFrame:
    """Overwrite the store's label table with the deduplicated ``labels`` and return it."""
    return write_table(labels.distinct(), table_path(store_dir, "entity_labels"))


def match_patterns(
    triples: DataFrame, patterns: Sequence[tuple[str, str | None]]
) -> DataFrame:
    """Return the facts matching each (property, optional object) pattern in a single scan.

    ``pattern_no`` is the 1-based pattern index. A fact appears once for each pattern it matches.
    """
    conditions = [
        (
            (col("p") == property_id)
            if value is None
            else (col("p") == property_id) & (col("o") == value)
        )
        for property_id, value in patterns
    ]
    pattern_numbers = array(
        *[
            when(condition, number)
            for number, condition in enumerate(conditions, start=1)
        ]
    )
    matched_df = triples.filter(any_of(conditions)).select(
        explode(pattern_numbers).alias("pattern_no"), *FACT_COLUMNS
    )
    return matched_df.filter("pattern_no IS NOT NULL")


def statements_to_graph(parsed_df: DataFrame) -> Graph:
    """Build a graph from the fact and label rows of a parsed dump."""
    row_kind = col("row_kind")
    return Graph(
        parsed_df.filter(row_kind == ntriples.FACT)
        .select(*_STATEMENT_COLUMNS)
        .toDF(*FACT_COLUMNS),
        parsed_df.filter(row_kind == ntriples.LABEL)
        .select(*_STATEMENT_COLUMNS)
        .toDF("id", "lang", "label"),
    )


def malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines of a parsed dump in their raw form."""
    return parsed_df.filter(col("row_kind") == ntriples.MALFORMED).drop(
        "row_kind", *_STATEMENT_COLUMNS
    )


def graph_to_statements(graph: Graph) -> DataFrame:
    """Union facts and labels into ``row_kind``, ``entity_id``, ``attribute`` and ``content`` rows."""
    facts = graph.triples.select(lit(ntriples.FACT), *FACT_COLUMNS)
    labels = graph.labels.select(lit(ntriples.LABEL), "id", "lang", "label")
    return facts.union(labels).toDF("row_kind", *_STATEMENT_COLUMNS)
