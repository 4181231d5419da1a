"""Delivered extracts: reading, parsing against declared types, quarantine.

Extracts arrive as text (every field a string). Each row is parsed in one
projection: typed values for loading plus the first column that fails, so
valid rows and quarantined rows come from the same pass and no row is lost.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerview.functions.parsing import is_empty, parse_value, parses
from ledgerview.schemas import EXTRACT_KEYS, EXTRACT_TYPES, added_columns

RAGGED_LINE = "_ragged_line"
QUARANTINE_COLUMNS = ["source", "record_id", "bad_column", "bad_value"]


def _files_by_header(spark: SparkSession, path: str) -> list:
    """``header, files`` for each different first line among the files at ``path``."""
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id().alias("line")).alias("place"))
    first = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    return first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).collect()


def read_delimited_extract(spark: SparkSession, path: str, extract: str, sep: str = "|",
                           multi_line: bool = True) -> DataFrame:
    """A delivery of delimited UTF-8 files with header rows, every field read as text.

    A field belongs to the column that its own file's header names, in any order and case, so
    files of one delivery may differ. Declared columns that a file lacks are NULL, and columns
    beyond them are kept. A file without the extract's key column stops the read. Fields stay text so that malformed values reach the parser and
    quarantine instead of failing the read or silently becoming NULL. A line with too few or
    too many fields is kept whole in ``_ragged_line``.

    Quoted fields may hold separators, line breaks and doubled quotes. Without ``multi_line``
    they can't hold line breaks, but large files are read by several tasks each.
    """
    declared = {c.lower(): c for c, _ in EXTRACT_TYPES[extract]}
    out = spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in (*declared.values(), RAGGED_LINE)]))
    # One read for each order of columns, of which there are few.
    for header, files in _files_by_header(spark, path):
        fields = next(csv.reader([header.removeprefix("\ufeff").rstrip("\r")], delimiter=sep))
        names = [declared.get(f.strip().lower(), f.strip()) for f in fields]
        if EXTRACT_KEYS[extract] not in names:
            raise ValueError(f"no column {EXTRACT_KEYS[extract]} in the header of {files[0]}")
        rows = (
            spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in (*names, RAGGED_LINE)]))
            .option("header", True)
            .option("sep", sep)
            .option("escape", '"')
            .option("lineSep", "\n")
            .option("multiLine", multi_line)
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", RAGGED_LINE)
            # Fields are only counted if none is skipped.
            .option("columnPruning", False)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv([unquote(file) for file in files])
        )
        out = out.unionByName(rows, allowMissingColumns=True)
    return out


def parse_extract(raw: DataFrame, extract: str) -> DataFrame:
    """Typed declared columns, columns that the delivery has beyond them as they are, and
    ``_record_id``, ``_bad_column`` and ``_bad_value``.

    A field parses when it is empty or matches its declared type; the extract's key must
    also be non-empty. ``_bad_column`` is NULL for a valid row, else the first failing
    column in declared order, or ``_ragged_line`` for a line with too few or too many fields.
    """
    cols = EXTRACT_TYPES[extract]
    key = EXTRACT_KEYS[extract]
    failing = []
    if RAGGED_LINE in raw.columns:
        failing.append((RAGGED_LINE, F.col(RAGGED_LINE).isNotNull()))
    for name, typ in cols:
        ok = parses(F.col(name), typ)
        failing.append((name, ~(ok & ~is_empty(F.col(name)) if name == key else ok)))
    bad_column = reduce(lambda acc, nf: acc.when(nf[1], F.lit(nf[0])), failing[1:],
                        F.when(failing[0][1], F.lit(failing[0][0])))
    bad_value = reduce(lambda acc, nf: acc.when(nf[1], F.col(nf[0])), failing[1:],
                       F.when(failing[0][1], F.col(failing[0][0])))
    return raw.select(
        *[parse_value(F.col(n), t).alias(n) for n, t in cols],
        *added_columns(raw.columns, cols),
        F.col(key).alias("_record_id"),
        bad_column.alias("_bad_column"),
        bad_value.alias("_bad_value"),
    )


def valid_rows(parsed: DataFrame, extract: str) -> DataFrame:
    """Rows that load, typed, in declared order, added columns last (repeated lines kept)."""
    declared = EXTRACT_TYPES[extract]
    return parsed.where(F.col("_bad_column").isNull()).select(
        *[c for c, _ in declared], *added_columns(parsed.columns, declared))


def quarantine_rows(parsed: DataFrame, extract: str) -> DataFrame:
    """Rows that cannot load: ``source, record_id, bad_column, bad_value``."""
    return parsed.where(F.col("_bad_column").isNotNull()).select(
        F.lit(extract).alias("source"),
        F.col("_record_id").alias("record_id"),
        F.col("_bad_column").alias("bad_column"),
        F.col("_bad_value").alias("bad_value"),
    )
