"""Create file stream sources and run streaming jobs with ``foreachBatch``."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from placeloom.session import shuffle_partitions
from placeloom.sources.ntriples import to_dump_lines
from placeloom.sources.tables import read_table, stored_schema, table_path
from placeloom.storage.files import join_path, get_size_bytes
from placeloom.storage.scratch import new_scratch_path, short_lived_scratch

FILES_PER_BATCH = 1000
# Commit tag for the initial state that a job writes before its first batch.
INITIAL_TAG = "initial"
_MIN_FILE_BYTES = 128 * 1024


def _file_stream(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    # By default, Spark ignores newly arrived files whose modification time is over a week old.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using the schema of ``table``."""
    reader = _file_stream(spark, files_per_batch).schema(stored_schema(table))
    return reader.parquet(folder, recursiveFileLookup=True)


def read_dump_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the lines of N-Triples files from a folder and its subfolders."""
    text_df = _file_stream(spark, files_per_batch).text(
        folder, recursiveFileLookup=True
    )
    return to_dump_lines(text_df, folder)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    order: Sequence[str],
    batches: int = 3,
) -> DataFrame:
    """Replay an archived table as a stream of about ``batches`` batches to backfill a job.

    Every row is delivered unchanged. Rows are range-partitioned by ``order``, so nearby rows
    arrive together.
    """
    folder = new_scratch_path(spark, "replay")
    batch_bytes = get_size_bytes(spark, table_path(data_dir, table)) // batches
    files_per_batch = min(batch_bytes // _MIN_FILE_BYTES + 1, shuffle_partitions(spark))
    archive_df = read_table(spark, data_dir, table)
    archive_df.repartitionByRange(batches * files_per_batch, *order).write.parquet(
        folder
    )
    return read_table_stream(spark, folder, table, files_per_batch)


def start_foreach_batch(
    stream: DataFrame,
    folder: str,
    batch_fn: Callable[[DataFrame, str], object],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``batch_fn`` with each batch and a tag that is stable on replay.

    With an ``interval`` such as ``"1 minute"``, the query runs until it is stopped; without one,
    it ends once all available input has been processed. Scratch tables are removed after each
    batch so that they do not accumulate in a long-running query.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(batch.sparkSession):
            batch_fn(batch, f"batch-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", join_path(folder, "_checkpoint"))
        .trigger(**trigger)
        .start()
    )
