"""Parse headed CSV files stored as text values, one file per row.

Uploaded files arrive as rows ``(file_id, content)``.  Each file is parsed by
Python's C ``csv`` reader inside ``mapInPandas``; the reader is the only
per-row Python and everything after it (projection by header name, last
write wins, counts) is Spark.  A file is one input row, so one file is parsed
by one task, as Spark's own multi-line CSV reader does; files spread over
tasks like any other rows.

Parsing rules: a leading U+FEFF is ignored; records end at LF or CRLF outside
quotes; an empty last line is no record; fields split at commas outside
quotes; a quoted value loses its quotes, doubled quotes become one and inner
line breaks stay; other values are kept exactly.  The first record is the
header, its names lower-cased.
"""

from __future__ import annotations

import csv
import re
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "﻿"

RECORD_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), False),
    T.StructField("record_no", T.LongType(), False),
    T.StructField("header", T.ArrayType(T.StringType()), False),
    T.StructField("fields", T.ArrayType(T.StringType()), False),
    T.StructField("crlf", T.BooleanType(), False),
    T.StructField("colliding", T.BooleanType(), False),
])

_CHUNK = 4096
_LONE_CR = re.compile(r"\r(?!\n)")

csv.field_size_limit(min(sys.maxsize, 2**31 - 1))


def split_physical_lines(content: str) -> list[str]:
    """Lines ending at LF (CRLF keeps its CR); a trailing empty line is dropped."""
    parts = content.split("\n")
    lines = [p + "\n" for p in parts[:-1]]
    if parts[-1] != "":
        lines.append(parts[-1])
    return lines


def parse_records(content: str) -> Iterator[tuple[list[str], bool]]:
    """Yield (fields, ended_with_crlf) for every record of one CSV text."""
    if content.startswith(BOM):
        content = content[1:]
    # The reader takes a lone CR for a line end; here it is part of the value.
    kept = None
    if _LONE_CR.search(content):
        kept = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in content)
        content = _LONE_CR.sub(kept, content)
    lines = split_physical_lines(content)
    reader = csv.reader(iter(lines), strict=False)
    for fields in reader:
        last = lines[reader.line_num - 1]
        if kept:
            fields = [value.replace(kept, "\r") for value in fields]
        yield (fields if fields else [""]), last.endswith("\r\n")


def _parse_batches(carry: Sequence[str]):
    return lambda batches: _parse(batches, list(carry))


def _parse(batches: Iterator[pd.DataFrame], carry: list[str]) -> Iterator[pd.DataFrame]:
    out: dict[str, list] = {name: [] for name in RECORD_SCHEMA.fieldNames() + carry}

    def flush():
        frame = pd.DataFrame(out)
        for values in out.values():
            values.clear()
        return frame

    for pdf in batches:
        extras = [pdf[c].tolist() for c in carry]
        for row, (file_id, content) in enumerate(zip(pdf["file_id"], pdf["content"])):
            if content is None:
                continue
            header: list[str] | None = None
            colliding = False
            for record_no, (fields, crlf) in enumerate(parse_records(content)):
                if header is None:
                    header = [name.lower() for name in fields]
                    colliding = len(set(header)) != len(header)
                out["file_id"].append(int(file_id))
                out["record_no"].append(record_no)
                out["header"].append(header)
                out["fields"].append(fields)
                out["crlf"].append(crlf)
                out["colliding"].append(colliding)
                for name, values in zip(carry, extras):
                    out[name].append(values[row])
                if len(out["file_id"]) >= _CHUNK:
                    yield flush()
    if out["file_id"]:
        yield flush()


def parse_csv_column(files: DataFrame, id_col: str = "file_id",
                     content_col: str = "content", carry: Sequence[str] = ()) -> DataFrame:
    """One row per CSV record: ``record_no`` 0 is the header, data records count from 1.

    ``header`` holds the file's lower-cased header names on every row, so data
    records are projected by name without joining back to the header row.
    ``carry`` columns of the file row are copied onto each of its records.
    """
    source = files.select(F.col(id_col).cast("long").alias("file_id"),
                          F.col(content_col).alias("content"), *carry)
    schema = T.StructType(RECORD_SCHEMA.fields + [files.schema[c] for c in carry])
    return source.mapInPandas(_parse_batches(carry), schema)


def field_by_name(name: str) -> Column:
    """The record's value for header ``name``: '' past the record's end, null
    when the file's header lacks the name; fields beyond the header are cut."""
    pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
    return F.when(pos > 0, F.coalesce(F.try_element_at(F.col("fields"), pos), F.lit("")))


def records_by_name(records: DataFrame, names: Sequence[str],
                    keep: Sequence[str] = ("file_id", "record_no")) -> DataFrame:
    """Data records with one string column per wanted header name."""
    data = records.where(F.col("record_no") > 0)
    return data.select(*keep, *[field_by_name(n).alias(n) for n in names])


def read_csv(spark, path: str, multi_line: bool = True, mode: str = "PERMISSIVE") -> DataFrame:
    """Read headed CSV files with Spark's reader: names lower-cased, every value a
    string, blanks kept as ''.  ``multi_line`` allows quoted line breaks but
    makes each file one split; turn it off for large single-line files."""
    reader = (spark.read.option("escape", '"').option("multiLine", multi_line).option("mode", mode)
              .option("inferSchema", False).option("nullValue", None).option("emptyValue", ""))
    # Spark renames repeated header names, so they are read as a record first.
    header = reader.option("header", False).csv(path).first()
    names = [(name or "").lower() for name in header or ()]
    if len(set(names)) != len(names):
        raise ValueError(f"header names collide once lower-cased: {list(header)}")
    df = reader.option("header", True).csv(path)
    return df.toDF(*[c.lower() for c in df.columns]).fillna("")
