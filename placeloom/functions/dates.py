"""Date and timestamp helpers, including the ``strftime`` formatting that specs use."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, pmod, timestamp_seconds, unix_seconds

from placeloom.errors import SpecError

# Maps strftime directives to the equivalent Spark datetime patterns.
_SPARK_PATTERNS = {
    "%Y": "yyyy",
    "%y": "yy",
    "%m": "MM",
    "%b": "MMM",
    "%B": "MMMM",
    "%d": "dd",
    "%j": "DDD",
    "%a": "EEE",
    "%A": "EEEE",
    "%H": "HH",
    "%M": "mm",
    "%S": "ss",
    "%F": "yyyy-MM-dd",
    "%T": "HH:mm:ss",
    "%%": "'%'",
}
SECONDS_PER_HOUR = 3600


def strftime(date: Column, date_format: str) -> Column:
    """Format a date column using a ``strftime`` format string such as ``%d.%m.%Y``."""
    parts = []
    for token in re.findall(r"%.?|[^%]+", date_format):
        if not token.startswith("%"):
            parts.append(lit(token))
        elif token in _SPARK_PATTERNS:
            parts.append(F.date_format(date, _SPARK_PATTERNS[token]))
        else:
            raise SpecError(
                f"date format {date_format!r} uses the unsupported directive {token!r}"
            )
    return concat(*parts)


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(SECONDS_PER_HOUR)))
