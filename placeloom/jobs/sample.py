"""Sample a small subgraph with complete hierarchies, for testing a spec quickly."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit, pmod, xxhash64

from placeloom.errors import SpecError
from placeloom.operators.graph import facts, subjects
from placeloom.operators.joins import skew_join
from placeloom.operators.traversal import reachable_nodes
from placeloom.session import run_concurrently
from placeloom.sinks.tables import write_table
from placeloom.sources.tables import Graph, table_path
from placeloom.storage.sizing import save_measured
from placeloom.vocabulary import COUNTRY, INSTANCE_OF, LOCATED_IN, SUBCLASS_OF

CONTEXT_LINKS = (COUNTRY, INSTANCE_OF, LOCATED_IN, SUBCLASS_OF)
_HASH_BUCKETS = 1_000_000


def sample_graph(
    graph: Graph, output_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Write a sample to a data directory and return its entity ids with fact and label counts.

    Entities with a country are sampled by a hash of their id, so the sample is deterministic
    across runs and task retries. Their countries, classes and containing units are included
    transitively; ``is_drawn`` is true only for the directly sampled entities.
    """
    if not 0 <= fraction <= 1:
        raise SpecError(f"the fraction must lie between 0 and 1, got {fraction}")
    bucket = pmod(xxhash64(lit(seed), "s"), lit(_HASH_BUCKETS))
    sampled = subjects(
        facts(graph.triples, COUNTRY).filter(bucket < fraction * _HASH_BUCKETS)
    )
    context = reachable_nodes(facts(graph.triples, *CONTEXT_LINKS), sampled)
    flagged = sampled.selectExpr("*", "true AS is_drawn").union(
        context.selectExpr("*", "false")
    )
    ids = save_measured(
        flagged.groupBy("entity_id").agg(bool_or("is_drawn").alias("is_drawn"))
    )

    def write_and_count(
        df: DataFrame, key: str, table_name: str, count_column: str
    ) -> DataFrame:
        sample_keys = ids.reduced(
            lambda ids_df: ids_df.select(col("entity_id").alias(key))
        )
        filtered = (
            skew_join(df, sample_keys, key, "left_semi").select(*df.columns).distinct()
        )
        written = write_table(filtered, table_path(output_dir, table_name))
        return written.groupBy(key).count().toDF("entity_id", count_column)

    fact_counts, label_counts = run_concurrently(
        graph.triples.sparkSession,
        lambda: write_and_count(graph.triples, "s", "triples", "fact_count"),
        lambda: write_and_count(graph.labels, "id", "entity_labels", "label_count"),
    )
    return (
        ids.frame.join(fact_counts, "entity_id", "left")
        .join(label_counts, "entity_id", "left")
        .fillna(0, ["fact_count", "label_count"])
    )
