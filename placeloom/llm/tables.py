"""Read the Parquet tables in a corpus directory.

- ``documents``: ``doc_id``, ``text``, ``lang`` and any additional columns.
- ``benchmark``: ``item_id`` and ``text`` of test items that must be excluded from training data.
- ``labels``: ``doc_id`` and ``quality`` (1 good, 0 bad) for a subset of the documents.
- ``conversations``: ``conv_id``, ``turn``, ``role`` and ``text`` for each chat turn.
- ``language_model``: optional; the output of ``language_id.save_language_model``.
"""

from pyspark.sql import DataFrame, SparkSession

from placeloom.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, inferring the schema from its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))
