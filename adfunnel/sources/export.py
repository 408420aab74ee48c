"""Report export: a labelled CSV folder, or the rows of a spreadsheet sheet.

A spreadsheet wants a header row followed by data rows, numbers as numbers, ids
as text and a blank for a missing value. :func:`sheet_rows` builds exactly that as a
DataFrame (the header flagged ``is_header``). :func:`publish_to_sheet` sends it to
any client object with the gspread interface (``open(name).sheet1``),
streaming rows from the executors in chunks, so the driver never holds the
whole report; the client and its credentials come from the caller.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.functions.expressions import blank_nulls
from adfunnel.sources.csv_io import write_csv


def labelled(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Rename columns to their display labels (non-ASCII and spaces allowed)."""
    return df.select(*[F.col(c).alias(labels.get(c, c)) for c in df.columns])


def export_csv(df: DataFrame, path: str, labels: Mapping[str, str] | None = None) -> None:
    """Write the report as a headed CSV folder with display labels; nulls are blank."""
    write_csv(labelled(df, labels or {}), path)


def sheet_rows(
    df: DataFrame, order: Sequence[str], labels: Mapping[str, str] | None = None
) -> DataFrame:
    """Header and rows as text cells, blanks for nulls; ``is_number`` says which cells are numbers.

    ``is_header`` marks the header row and ``sort_key`` orders the data rows;
    :func:`publish_to_sheet` sends them in that order with a distributed sort,
    never a single-partition window.
    """
    labels = labels or {}
    cols = df.columns
    key_type = df.select(F.struct(*order).alias("k")).schema["k"].dataType
    body = df.select(
        F.lit(False).alias("is_header"),
        F.struct(*order).alias("sort_key"),
        F.array(*[blank_nulls(F.col(c)) for c in cols]).alias("cells"),
        F.array(*[F.col(f.name).isNotNull() & F.lit(isinstance(f.dataType, T.NumericType)) for f in df.schema]).alias("is_number"),
    )
    header = df.sparkSession.createDataFrame(
        [(True, None, [labels.get(c, c) for c in cols], [False] * len(cols))],
        T.StructType(
            [
                T.StructField("is_header", T.BooleanType()),
                T.StructField("sort_key", key_type),
                T.StructField("cells", T.ArrayType(T.StringType())),
                T.StructField("is_number", T.ArrayType(T.BooleanType())),
            ]
        ),
    )
    return header.unionByName(body)


def publish_to_sheet(rows: DataFrame, client, spreadsheet: str, chunk_rows: int = 5_000) -> int:
    """Replace the first sheet of ``spreadsheet`` with ``rows`` (from :func:`sheet_rows`).

    Returns the number of rows sent. Rows stream to the driver one partition
    at a time and go out in chunks of ``chunk_rows``. The old sheet is cleared
    only once the first chunk is there, so a failing job leaves it as it is.
    """
    ordered = rows.orderBy(F.col("is_header").desc(), F.col("sort_key").asc_nulls_first())
    it = ([_cell(*c) for c in zip(r["cells"], r["is_number"], strict=True)] for r in ordered.toLocalIterator())
    chunk = list(islice(it, chunk_rows))
    sheet = client.open(spreadsheet).sheet1
    sheet.clear()
    sent = 0
    while chunk:
        sheet.update(chunk, f"A{sent + 1}")
        sent += len(chunk)
        chunk = list(islice(it, chunk_rows))
    return sent


def _cell(text: str, is_number: bool) -> str | int | float:
    if not is_number:
        return text
    return int(text) if text.lstrip("-").isdigit() else float(text)
