"""Headed CSV folders that round-trip exactly.

Spark's CSV defaults lose information: the writer trims surrounding spaces,
timestamps keep only milliseconds, and a backslash before a quote is taken as
an escape. These options keep every value: nulls are empty fields, empty
strings are quoted (``""``), quotes are doubled, fields with commas, quotes or
line breaks are quoted, spaces and no-break spaces survive, timestamps keep
microseconds. Reading them back takes the declared schema, so digit ids stay
text with every digit.

Files that other programs exported are less careful: a missing value may read
``NA`` or ``nan``, and an id column with gaps may have become ``101.0``.
:func:`read_export` repairs both, and can infer the types that a file's
remaining values have.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.functions.expressions import normalize_id
from adfunnel.session import scratch_path

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}


#: How exports spell a missing value.
NULL_TOKENS = ("", "NA", "nan", "null", "None")
#: Columns whose values are names, though they may consist of digits.
ID_COLUMNS = frozenset(
    ["d_utm_campaign", "d_utm_content", "d_lead_utm_campaign", "d_lead_utm_content", "client_id"]
)


#: A file whose fields may hold line breaks is read by one task, so files are kept this short.
ROWS_PER_FILE = 250_000


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` as a folder of headed UTF-8 CSV files of at most ``rows_per_file`` rows.

    The folder must not exist yet: nothing is overwritten.
    """
    df.write.mode("errorifexists").options(**CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` (or any headed CSV) with ``schema``.

    ``multiLine`` lets quoted fields hold line breaks; each file is then read
    by one task, so a folder of many files still reads in parallel.
    """
    opts = dict(CSV_OPTIONS, multiLine="true", mode="FAILFAST", enforceSchema="false")
    opts["emptyValue"] = ""
    return spark.read.options(**opts).schema(schema).csv(path)


def round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new CSV folder at ``path`` and read it back with its own schema."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def read_export(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    null_tokens: Collection[str] = NULL_TOKENS,
    id_columns: Collection[str] = ID_COLUMNS,
) -> DataFrame:
    """Read a headed UTF-8 CSV file, or a folder of them, as another program exported it.

    A field that equals one of ``null_tokens``, quoted or not, is null. Ids written as
    ``101.0`` lose the ``.0``; all other text stays as it is, line breaks inside quotes
    included. With a ``schema`` the columns are found by their names in the header, other
    columns are left out, and a missing column or a value of another type is an error.
    Without one, every column gets the type that Spark infers from its values once the
    null tokens are gone; ids stay text. That takes a copy in the shared checkpoint folder.
    """
    options = dict(CSV_OPTIONS, multiLine="true", mode="FAILFAST", emptyValue="")
    text = spark.read.options(**options).csv(path)
    missing = set(schema.names if schema else ()) - set(text.columns)
    if missing:
        raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")

    def repaired(name: str) -> Column:
        value = F.col(f"`{name}`")
        value = F.when(~value.isin(list(null_tokens)), value)
        return normalize_id(value) if name in id_columns else value

    if schema is not None:
        return text.select([_typed(repaired(f.name), f.dataType).alias(f.name) for f in schema])
    copy = scratch_path(spark, "csv-export")
    write_csv(text.select([repaired(name).alias(name) for name in text.columns]), copy)
    inferred = spark.read.options(**options, inferSchema="true").csv(copy).schema
    kept = [T.StructField(f.name, T.StringType() if f.name in id_columns else f.dataType) for f in inferred]
    return read_csv(spark, copy, T.StructType(kept))


def _typed(value: Column, wanted: T.DataType) -> Column:
    """A text value as the wanted type; whole numbers may be written as ``12.0``."""
    if isinstance(wanted, T.IntegralType):
        value = F.regexp_replace(value, r"^(-?\d+)\.0\z", "$1")
    return value.cast(wanted)
