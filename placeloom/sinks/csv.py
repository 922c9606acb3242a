"""RFC 4180 CSV reader and writer, configured so that values round-trip unchanged."""

import codecs
import sys
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, translate
from pyspark.sql.types import DateType, StructType

from placeloom.errors import EmptyExportError, EncodingError, SpecError
from placeloom.functions.columns import quoted
from placeloom.functions.dates import strftime
from placeloom.operators.records import present
from placeloom.session import switched_on
from placeloom.sinks.tables import overwrite_output
from placeloom.storage.scratch import materialize

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
COMPRESSIONS = ("none", "gzip", "bzip2")

# Maps Python codec names to the charsets that Spark accepts by default.
_SPARK_CHARSET_NAMES = {
    "utf-8": "UTF-8",
    "utf-8-sig": "UTF-8",
    "utf-16": "UTF-16",
    "utf-16-be": "UTF-16BE",
    "utf-16-le": "UTF-16LE",
    "ascii": "US-ASCII",
    "iso8859-1": "ISO-8859-1",
}
# Spark rejects legacy charsets such as windows-1250 unless this setting is enabled.
_LEGACY_CHARSETS_SETTING = "spark.sql.legacy.javaCharsets"


@dataclass(frozen=True)
class CsvFormat:
    """CSV format options. The defaults produce files that open correctly in spreadsheets."""

    separator: str = ","
    encoding: str = "utf-8-sig"
    header: bool = True
    date_format: str = "%Y-%m-%d"
    null_text: str = ""
    compression: str = "none"

    def __post_init__(self) -> None:
        if self.compression not in COMPRESSIONS:
            raise SpecError(f"the compression must be among {', '.join(COMPRESSIONS)}")
        if len(self.separator) != 1 or self.separator in '"\r\n':
            raise SpecError(f"{self.separator!r} cannot separate cells")
        try:
            codecs.lookup(self.encoding)
        except LookupError:
            raise SpecError(f"unknown encoding {self.encoding!r}") from None

    @property
    def codec(self) -> str:
        """The canonical Python codec name for the encoding."""
        return codecs.lookup(self.encoding).name

    @property
    def marks_header(self) -> bool:
        """Whether a byte order mark precedes each file's header."""
        return self.header and self.codec == "utf-8-sig"


DEFAULT_CSV = CsvFormat()


def _csv_options(csv_format: CsvFormat) -> dict[str, str | bool]:
    return {
        "encoding": _SPARK_CHARSET_NAMES.get(csv_format.codec, csv_format.codec),
        "sep": csv_format.separator,
        "header": csv_format.header,
        "nullValue": csv_format.null_text,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }


def _header_names_with_bom(columns: list[str], csv_format: CsvFormat) -> list[str]:
    """Spark has no encoding with a byte order mark, so the first name carries the mark."""
    if not csv_format.marks_header:
        return columns
    if set(columns[0]) & {csv_format.separator, '"', "\r", "\n"}:
        raise SpecError(
            f"{columns[0]!r} needs quotes, so it cannot follow a byte order mark"
        )
    return [BYTE_ORDER_MARK + columns[0], *columns[1:]]


def _check_encodable(
    frame: DataFrame, columns: list[str], csv_format: CsvFormat
) -> None:
    """Raise ``EncodingError`` for unencodable characters, which Spark would replace with ``?``."""
    codec = csv_format.codec
    if chr(sys.maxunicode).encode(codec, "ignore"):
        return
    encodable_chars = (
        "".join(map(chr, range(1 << 16))).encode(codec, "ignore").decode(codec)
    )
    format_strings = [
        csv_format.separator,
        csv_format.null_text,
        csv_format.date_format,
    ]
    for text in format_strings + (columns if csv_format.header else []):
        if not set(text) <= set(encodable_chars):
            raise EncodingError(f"{csv_format.encoding} cannot hold {text!r}")
    unencodable = [
        translate(col(quoted(name)).cast("string"), encodable_chars, "")
        for name in columns
    ]
    counts = frame.agg(*[count_if(chars != "") for chars in unencodable]).first()
    if error_counts := {
        name: count for name, count in zip(columns, counts, strict=True) if count
    }:
        raise EncodingError(
            f"cells per column that {csv_format.encoding} cannot hold: {error_counts}"
        )


def write_csv(
    frame: DataFrame,
    path: str,
    csv_format: CsvFormat = DEFAULT_CSV,
    *,
    partition_by: Sequence[str] = (),
    keep_others: bool = False,
    refuse_empty: bool = True,
) -> None:
    """Overwrite the CSV output at ``path``, preserving column and row order.

    Missing values are written as ``csv_format.null_text``, and dates use ``csv_format.date_format``.
    Text that cannot be encoded raises ``EncodingError`` before anything is written.
    """
    if refuse_empty and frame.isEmpty():
        raise EmptyExportError(f"no rows to write to {path}")
    data_columns = [name for name in frame.columns if name not in partition_by]
    _check_encodable(frame, data_columns, csv_format)
    output_columns = []
    for name, header_name in zip(
        data_columns, _header_names_with_bom(data_columns, csv_format), strict=True
    ):
        column = present(frame, name)
        if isinstance(frame.schema[name].dataType, DateType):
            column = strftime(column, csv_format.date_format)
        output_columns.append(column.alias(header_name))
    write_options = {
        "emptyValue": "",
        "lineSep": "\n",
        "compression": csv_format.compression,
    }
    output_df = frame.select(*output_columns, *partition_by)
    options = _csv_options(csv_format) | write_options
    is_standard_charset = csv_format.codec in _SPARK_CHARSET_NAMES
    with (
        nullcontext()
        if is_standard_charset
        else switched_on(frame.sparkSession, _LEGACY_CHARSETS_SETTING)
    ):
        overwrite_output(output_df, path, "csv", partition_by, keep_others, **options)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    csv_format: CsvFormat = DEFAULT_CSV,
) -> DataFrame:
    """Read CSV written by ``write_csv``. Cells may be multiline, so files are not splittable.

    Files in a legacy charset are read eagerly, so the legacy charset setting need not stay enabled.
    """
    reader = spark.read.schema(schema).options(
        multiLine=True, **_csv_options(csv_format)
    )
    if csv_format.codec in _SPARK_CHARSET_NAMES:
        return reader.csv(path)
    with switched_on(spark, _LEGACY_CHARSETS_SETTING):
        return materialize(reader.csv(path))
