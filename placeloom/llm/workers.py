"""Run Python text processing in Spark tasks using size-bounded Arrow batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from placeloom.llm.frames import with_struct_fields
from placeloom.storage.files import join_path, write_bytes
from placeloom.storage.scratch import get_shared_folder

BATCH_BYTES = 12 << 20
SLICE_SIZE = 2 << 20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE_NAME = "placeloom-workers.zip"
_UPLOAD_LOCK = threading.Lock()


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and limit the Arrow batch size.

    The upload is skipped when running from an archive, which ``--py-files`` has already shipped.
    Each batch is copied several times off-heap, so the session's maximum batch size is lowered
    unless it was set explicitly.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, BATCH_BYTES)
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _UPLOAD_LOCK:
        if package_dir.is_dir() and not any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            get_shared_folder(spark)
            path = join_path(sc.getCheckpointDir(), _ARCHIVE_NAME)
            write_bytes(spark, path, _zip_package(package_dir))
            sc.addPyFile(path)


def python_memory_bytes(spark: SparkSession, role: str) -> int:
    """Return the memory budget in bytes for one Python process on the driver or an executor.

    Python uses the memory overhead outside the JVM heap, which an executor's tasks share.
    """
    conf = spark.sparkContext._jsc.sc().getConf()

    def get_size_mb(name: str, default: float) -> int:
        value = conf.get(f"spark.{role}.{name}", str(int(default)))
        return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsMb(value)

    overhead_factor = conf.getDouble(f"spark.{role}.memoryOverheadFactor", 0.1)
    default_overhead_mb = max(
        overhead_factor * get_size_mb("memory", 1024),
        get_size_mb("minMemoryOverhead", 384),
    )
    budget_mb = get_size_mb(
        "pyspark.memory", get_size_mb("memoryOverhead", default_overhead_mb)
    )
    num_tasks = conf.getInt("spark.executor.cores", 1) if role == "executor" else 1
    return (budget_mb << 20) // num_tasks


def slice_batch(
    batch: pa.RecordBatch, size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices with about ``size`` bytes or list elements in the first column.

    The first column must contain byte strings or lists. Rows are never split, regardless of size.
    """
    first_column = batch.column(0)
    length_fn = (
        pc.list_value_length
        if pa.types.is_list(first_column.type)
        else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_fn(first_column).fill_null(0).to_numpy(), dtype=np.int64)
        // size
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def to_list_array(
    values: pa.Array | np.ndarray, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def append_arrow_columns(
    docs: DataFrame,
    inputs: Sequence[Column],
    batch_fn: Callable[..., Sequence],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Append the columns of ``schema``, computed from ``inputs`` without a shuffle.

    ``batch_fn`` takes one Arrow array per input and returns one sequence per output column. Only
    the inputs are serialized to Python, and the first input determines how batches are sliced.
    """
    prepare_workers(docs.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    @arrow_udf(output_schema)
    def analyse_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_batch(
                pa.RecordBatch.from_struct_array(batch), slice_size
            ):
                columns = zip(batch_fn(*batch_slice.columns), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    input_struct = struct(
        *[column.alias(f"input_{i}") for i, column in enumerate(inputs)]
    )
    return with_struct_fields(docs, analyse_texts(input_struct), output_schema.names)
