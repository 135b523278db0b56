"""CSV files with a header: writing, and reading with a declared schema.

Quotes are doubled (RFC 4180 style) rather than backslash-escaped, and
whitespace is never trimmed, so text survives a round trip byte for byte.
A null is written as an empty field and an empty string as ``""``.
Reading checks the header against the declared column names before any
row is accepted and fails on the first field that cannot be converted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The parser reports an unquoted empty field as the null token; giving it a
# token of its own keeps it apart from a quoted empty string ("").
_UNQUOTED_EMPTY = "\u0000"

_COMMON = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV files with a header line; by default the folder is replaced."""
    (df.write.mode(mode).options(**_COMMON)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("nullValue", "").option("emptyValue", '""')
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files whose header must name exactly the declared columns.

    ``enforceSchema=false`` makes Spark compare every file's header with
    the schema; ``FAILFAST`` raises on the first malformed record.  Only text can
    hold line breaks, so files without text columns are split over tasks.
    """
    text = any(isinstance(f.dataType, T.StringType) for f in schema.fields)
    return (spark.read.options(**_COMMON).schema(schema)
            .option("enforceSchema", "false").option("mode", "FAILFAST")
            .option("multiLine", text)
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("nullValue", _UNQUOTED_EMPTY).option("emptyValue", "")
            .csv(path))


def roundtrip(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Write ``df`` to ``path`` and read it back with ``schema``."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, schema)
