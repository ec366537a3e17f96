"""CSV folders that read back exactly what was written.

Spark's CSV defaults trim white space on write, read both an unquoted empty cell and a quoted ``""`` as
NULL, use a backslash as the quote escape and cut timestamps to milliseconds. These options keep text,
empty strings, NULLs and microseconds apart:

* quotes are doubled (RFC 4180) and nothing is trimmed;
* an empty string is written quoted (``""``) and a NULL as nothing;
* on read a quoted empty cell gives '' and an unquoted empty cell gives NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Stands for an unquoted empty cell while reading; Spark then turns it into NULL.
_READ_NULL_TOKEN = "\u0001"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampNTZFormat": _TS_FORMAT,
    "timestampFormat": _TS_FORMAT + "XXX",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": _READ_NULL_TOKEN,
    "emptyValue": "",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    "timestampNTZFormat": _TS_FORMAT,
    "timestampFormat": _TS_FORMAT + "XXX",
}


def partition_name(value: str) -> str:
    """``value`` as Spark spells it in the name of a partition folder."""
    return "".join(f"%{ord(c):02X}" if c in "\"#%'*/:=?\\{[]^\x7f" or c < " " else c for c in value)


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    quote_all: bool = False,
    max_records: int | None = None,
) -> None:
    """Write ``df`` as a CSV folder with a header line in every part file, of at most ``max_records`` rows if given."""
    writer = df.write.mode(mode).options(**WRITE_OPTIONS)
    if max_records:
        writer = writer.option("maxRecordsPerFile", max_records)
    if quote_all:
        writer = writer.option("quoteAll", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str, multi_line: bool = False) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with an explicit schema (no inference pass).

    ``multi_line`` allows quoted line breaks but makes each file one split.
    """
    reader = spark.read.options(**READ_OPTIONS).schema(schema)
    if multi_line:
        reader = reader.option("multiLine", "true")
    return reader.csv(path)


def read_raw_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read CSV files with a header as text: every cell a string, quoted or unquoted empty cells and
    cells missing from short rows all become '' (Spark cannot tell them apart once parsed)."""
    reader = (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("inferSchema", "false")
        .option("encoding", "UTF-8")
    )
    if multi_line:
        reader = reader.option("multiLine", "true")
    df = reader.csv(path)
    return df.fillna("")
