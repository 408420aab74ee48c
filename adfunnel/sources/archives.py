"""Ingest of zipped CSV exports (``ads.csv``, ``leads.csv``, ``purchases.csv``).

A zip cannot be split, so each archive is opened by one Python task; the
parallelism comes from the number of archives. One ``mapInArrow`` pass over
the ``archives`` table emits, per archive, the typed rows of the three
members, one reject row per malformed line (or per unreadable archive) and
one row per member file. Members are decompressed and parsed line by line, so a
task holds one archive's compressed bytes plus one chunk of rows at a time. A
damaged member is reported and the others are kept.

Parsing rules: members are found by base name (after the last ``/``); text
is UTF-8 with an optional byte-order mark; lines end in LF or CRLF; empty
lines are skipped; the first line is the header; fields are comma-separated
with double-quote quoting; ``''``, ``NA``, ``nan``, ``null`` and ``None``
are null. A line is rejected (``field_count``) when its number of fields is
wrong, or (``bad_value``) when a non-null field fails its type: dates as
``yyyy-MM-dd``, clicks as whole numbers, money with at most two decimals.
Id values of digits followed by ``.0`` lose the ``.0``.
"""

from __future__ import annotations

import datetime as dt
import decimal
import io
import re
import zipfile
import zlib
from collections.abc import Collection, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKENS = frozenset({"", "NA", "nan", "null", "None"})

# Member base name -> its columns and their kinds, in file order.
MEMBER_SPECS = {
    "ads.csv": (
        ("created_at", "date"),
        ("d_utm_source", "text"),
        ("d_utm_medium", "text"),
        ("d_utm_campaign", "id"),
        ("d_utm_content", "id"),
        ("m_clicks", "int"),
        ("m_cost", "money"),
    ),
    "leads.csv": (
        ("lead_created_at", "date"),
        ("lead_id", "id"),
        ("d_lead_utm_source", "text"),
        ("d_lead_utm_medium", "text"),
        ("d_lead_utm_campaign", "text"),
        ("d_lead_utm_content", "text"),
        ("d_lead_utm_term", "text"),
        ("client_id", "id"),
    ),
    "purchases.csv": (
        ("purchase_created_at", "date"),
        ("purchase_id", "id"),
        ("client_id", "id"),
        ("m_purchase_amount", "money"),
    ),
}

KIND_OF_MEMBER = {"ads.csv": "ads", "leads.csv": "leads", "purchases.csv": "purchases"}

ALL_KINDS = frozenset((*KIND_OF_MEMBER.values(), "reject", "member"))

UNREADABLE = "unreadable_archive"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"
DAMAGED_MEMBER = "unreadable_member"

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("archive_id", T.LongType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw_line", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("created_at", T.DateType()),
        T.StructField("d_utm_source", T.StringType()),
        T.StructField("d_utm_medium", T.StringType()),
        T.StructField("d_utm_campaign", T.StringType()),
        T.StructField("d_utm_content", T.StringType()),
        T.StructField("m_clicks", T.LongType()),
        T.StructField("m_cost", T.DecimalType(18, 2)),
        T.StructField("lead_created_at", T.DateType()),
        T.StructField("lead_id", T.StringType()),
        T.StructField("d_lead_utm_source", T.StringType()),
        T.StructField("d_lead_utm_medium", T.StringType()),
        T.StructField("d_lead_utm_campaign", T.StringType()),
        T.StructField("d_lead_utm_content", T.StringType()),
        T.StructField("d_lead_utm_term", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("purchase_created_at", T.DateType()),
        T.StructField("purchase_id", T.StringType()),
        T.StructField("m_purchase_amount", T.DecimalType(18, 2)),
    ]
)

_FIELDS = [f.name for f in PARSED_SCHEMA.fields]
_DATE = re.compile(r"(\d{4})-(\d{2})-(\d{2})")
_INT = re.compile(r"[+-]?\d+")
_MONEY = re.compile(r"[+-]?\d{1,16}(\.\d{1,2})?")
_ID_DOT_ZERO = re.compile(r"(\d+)\.0")
_INT64 = 2**63
_FIELD = re.compile(r'"([^"]*(?:""[^"]*)*)"(?=,|\Z)|((?:[^",][^,]*)?)(?=,|\Z)')
_CHUNK_ROWS = 10_000


class BadValue(ValueError):
    pass


def _convert(kind: str, value: str):
    if value in NULL_TOKENS:
        return None
    if kind == "text":
        return value
    if kind == "id":
        m = _ID_DOT_ZERO.fullmatch(value)
        return m.group(1) if m else value
    if kind == "date":
        m = _DATE.fullmatch(value)
        if not m:
            raise BadValue(value)
        try:
            return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
        except ValueError as e:
            raise BadValue(value) from e
    if kind == "int":
        if not _INT.fullmatch(value) or not -_INT64 <= int(value) < _INT64:
            raise BadValue(value)
        return int(value)
    if kind == "money":
        if not _MONEY.fullmatch(value):
            raise BadValue(value)
        return decimal.Decimal(value).quantize(decimal.Decimal("0.01"))
    raise ValueError(kind)


def _split_fields(text: str) -> list[str] | None:
    """The fields of one line, of any length; None if its quotes don't match up."""
    if '"' not in text:
        return text.split(",")
    fields, at = [], 0
    while m := _FIELD.match(text, at):
        fields.append(m[2] if m[1] is None else m[1].replace('""', '"'))
        if m.end() == len(text):
            return fields
        at = m.end() + 1
    return None


def _member_rows(archive_id: int, name: str, lines: Iterable[bytes], spec) -> Iterator[dict]:
    """Typed rows and rejects of one CSV member."""
    base = name.rsplit("/", 1)[-1]
    kind = KIND_OF_MEMBER[base]
    header_seen = False
    order = [c for c, _ in spec]
    kinds = dict(spec)
    for i, line in enumerate(lines, start=1):
        raw = line.removesuffix(b"\n").removesuffix(b"\r")
        if i == 1:
            raw = raw.removeprefix(b"\xef\xbb\xbf")
        if not raw:
            continue
        try:
            text = raw.decode("utf-8")
        except UnicodeDecodeError:
            if header_seen:
                yield {
                    "kind": "reject", "archive_id": archive_id, "member": name, "line_no": i,
                    "reason": BAD_VALUE, "raw_line": raw.decode("utf-8", "replace"),
                }
            header_seen = True
            continue
        if not header_seen:
            header_seen = True
            names = _split_fields(text) or []
            if sorted(names) == sorted(order):
                order = names
            continue
        fields = _split_fields(text)
        if fields is None or len(fields) != len(order):
            yield {
                "kind": "reject", "archive_id": archive_id, "member": name, "line_no": i,
                "reason": FIELD_COUNT if fields is not None else BAD_VALUE, "raw_line": text,
            }
            continue
        try:
            row = {c: _convert(kinds[c], v) for c, v in zip(order, fields, strict=True)}
        except BadValue:
            yield {
                "kind": "reject", "archive_id": archive_id, "member": name, "line_no": i,
                "reason": BAD_VALUE, "raw_line": text,
            }
            continue
        row.update(kind=kind, archive_id=archive_id, member=name, line_no=i)
        yield row


_DAMAGED = (
    zipfile.BadZipFile,
    zipfile.LargeZipFile,
    zlib.error,
    EOFError,
    OSError,
    ValueError,
    RuntimeError,
    NotImplementedError,
)


def parse_archive(archive_id: int, content: bytes, kinds: Collection[str] = ALL_KINDS) -> Iterator[dict]:
    """The output rows of one archive of the wanted ``kinds``.

    An archive that does not open as a zip yields one ``unreadable_archive``
    reject. A member that cannot be decompressed in full yields one
    ``unreadable_member`` reject and no other rows.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        infos = [i for i in archive.infolist() if not i.is_dir()]
    except _DAMAGED:
        yield {"kind": "reject", "archive_id": archive_id, "reason": UNREADABLE}
        return
    for info in infos:
        yield {"kind": "member", "archive_id": archive_id, "member": info.filename, "size_bytes": info.file_size}
        base = info.filename.rsplit("/", 1)[-1]
        if base not in MEMBER_SPECS or not {KIND_OF_MEMBER[base], "reject"} & set(kinds):
            continue
        if not _is_sound(archive, info):
            yield {"kind": "reject", "archive_id": archive_id, "member": info.filename, "reason": DAMAGED_MEMBER}
            continue
        with archive.open(info) as lines:
            yield from _member_rows(archive_id, info.filename, lines, MEMBER_SPECS[base])


def _is_sound(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> bool:
    """Whether a member decompresses to its end; checked before its first row is passed on."""
    try:
        with archive.open(info) as data:
            while data.read(1 << 20):
                pass
    except _DAMAGED:
        return False
    return True


def _arrow_type(dtype: T.DataType) -> pa.DataType:
    if isinstance(dtype, T.StringType):
        return pa.string()
    if isinstance(dtype, T.LongType):
        return pa.int64()
    if isinstance(dtype, T.IntegerType):
        return pa.int32()
    if isinstance(dtype, T.DateType):
        return pa.date32()
    if isinstance(dtype, T.DecimalType):
        return pa.decimal128(dtype.precision, dtype.scale)
    raise TypeError(dtype)


_ARROW_SCHEMA = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in PARSED_SCHEMA.fields])


def _to_batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=_ARROW_SCHEMA)


def _parser(kinds: Collection[str]):
    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for archive_id, content in zip(*batch.columns, strict=True)
            for row in parse_archive(archive_id.as_py(), content.as_py(), kinds)
            if row["kind"] in kinds
        )
        while chunk := list(islice(rows, _CHUNK_ROWS)):
            yield _to_batch(chunk)

    return parsed


def parse_archives(archives: DataFrame, num_partitions: int | None = None, kinds: Collection[str] = ALL_KINDS) -> DataFrame:
    """Parse every archive once into the combined output (see :data:`PARSED_SCHEMA`).

    ``kind`` tells the row apart: ``ads``, ``leads``, ``purchases``,
    ``reject`` or ``member``; only the wanted ``kinds`` are returned, and only
    members that can hold them are parsed. ``num_partitions`` spreads the
    archives of a file over that many tasks.
    """
    src = archives.select("archive_id", "content")
    if num_partitions:
        src = src.repartition(num_partitions, "archive_id")
    return src.mapInArrow(_parser(kinds), schema=PARSED_SCHEMA)


ADS_COLUMNS = ["archive_id", "line_no", "created_at", "d_utm_source", "d_utm_medium",
               "d_utm_campaign", "d_utm_content", "m_clicks", "m_cost"]
LEADS_COLUMNS = ["archive_id", "line_no", "lead_created_at", "lead_id", "d_lead_utm_source",
                 "d_lead_utm_medium", "d_lead_utm_campaign", "d_lead_utm_content",
                 "d_lead_utm_term", "client_id"]
PURCHASES_COLUMNS = ["archive_id", "line_no", "purchase_created_at", "purchase_id", "client_id",
                     "m_purchase_amount"]
REJECT_COLUMNS = ["archive_id", "member", "line_no", "reason", "raw_line"]
MEMBER_COLUMNS = ["archive_id", "member_name", "size_bytes"]


def ads_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("kind") == "ads").select(*ADS_COLUMNS)


def leads_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("kind") == "leads").select(*LEADS_COLUMNS)


def purchases_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("kind") == "purchases").select(*PURCHASES_COLUMNS)


def reject_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("kind") == "reject").select(*REJECT_COLUMNS)


def member_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("kind") == "member").select(
        "archive_id", F.col("member").alias("member_name"), "size_bytes"
    )
