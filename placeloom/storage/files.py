"""File system operations that Spark's readers and writers do not provide.

They use Hadoop's ``FileSystem`` API, so they work with any URI scheme that Spark can write to.
"""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, try_url_decode

from placeloom.errors import StorageError

_PATHS_PER_TASK = 4096


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``, which may be a URI."""
    return posixpath.join(str(folder), *names)


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it is missing."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to ``target``, which must not exist."""
    fs, target_path = get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    source_path = get_filesystem_and_path(spark, source)[1]
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise StorageError(f"cannot move {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def decode_file_uri(uri: Column) -> Column:
    """Percent-decode a file URI reported by Spark's readers."""
    return try_url_decode(replace(uri, lit("+"), lit("%2B")))


def relative_file_path(
    spark: SparkSession, folder: str, uri_column: str = "_metadata.file_path"
) -> Column:
    """Convert the file URI in ``uri_column`` to a path relative to ``folder``."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    depth = fs.makeQualified(hadoop_path).depth()
    return decode_file_uri(
        regexp_replace(uri_column, rf"\A[^/]*(?://[^/]*)?/(?:[^/]+/){{0,{depth}}}", "")
    )


def list_input_files(source: DataFrame, folder: str) -> DataFrame:
    """List each input file of ``source``, even if empty, as a ``file_name`` relative to ``folder``."""
    spark = source.sparkSession
    array_seq = spark._jvm.scala.collection.immutable.ArraySeq
    paths = array_seq.unsafeWrapArray(source._jdf.inputFiles())
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    # Use an RDD, since Spark would evaluate a local relation of paths on the driver.
    num_partitions = paths.length() // _PATHS_PER_TASK + 1
    paths_rdd = spark._jsc.sc().parallelize(
        paths, num_partitions, string_encoder.clsTag()
    )
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(paths_rdd, string_encoder).toDF(), spark
    )
    return uris_df.select(relative_file_path(spark, folder, "value").alias("file_name"))


def is_unpartitioned_by(frame: DataFrame, column: str) -> bool:
    """Return whether a DataFrame reads files not partitioned by ``column``. Checks only the first."""
    files = frame._jdf.inputFiles()
    return len(files) > 0 and f"/{column}=" not in files[0]
