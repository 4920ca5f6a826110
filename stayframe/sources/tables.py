"""Readers for the three raw tables with declared types, columns bound by name.

Parquet is the default format; CSV is read as text with a header and cast, so a
source file may carry extra columns in any order. Only the needed columns are
selected, which lets the Parquet scan prune everything else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayframe import spec
from stayframe.functions.values import null_if_missing

TABLE_SCHEMAS = {
    "patient": spec.PATIENT_SCHEMA,
    "lab": spec.LAB_SCHEMA,
    "nursecharting": spec.NURSE_SCHEMA,
}


# Every text comes back as it was written: quotes inside fields are doubled, and outer
# white space stays. Files whose header differs from the first one's are refused, as
# CSV columns are bound by position.
CSV_OPTIONS = {
    "header": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False, "enforceSchema": False,
}


def table_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of a named table inside a source folder.

    CSV extracts name the charting table nurseCharting.csv; all lower case works too.
    """
    if fmt == "csv" and name == "nursecharting":
        name = "nurse[Cc]harting"
    return os.path.join(source_dir, f"{name}.{fmt}")


def read_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Whole table as stored: Parquet with its own types, CSV as text columns."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path)
    raise ValueError(f"unsupported table format: {fmt}")


def bind(
    df: DataFrame, schema: T.StructType, null_tokens: bool = False,
    extra: tuple[str, ...] = (), exact: tuple[str, ...] = (),
) -> DataFrame:
    """Select the schema's columns by name and cast them to the declared types.

    With ``null_tokens`` empty strings and the missing-value tokens become null in
    string columns (and before casting text to numbers). Numeric columns that are
    already typed pass unchanged. Text columns in ``exact`` keep such tokens, as for keys
    that are compared as exact text. ``extra`` columns are carried through as they are.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"source lacks columns: {missing}")
    source_types = dict(df.dtypes)
    cols = []
    for field in schema.fields:
        name = present[field.name.lower()]
        c = F.col(f"`{name}`")
        text = source_types[name] == "string"
        if text and field.name not in exact and (null_tokens or not isinstance(field.dataType, T.StringType)):
            c = null_if_missing(c)
        if isinstance(field.dataType, T.StringType):
            c = c.cast("string")
        elif text:
            c = c.try_cast(field.dataType)
        else:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols, *extra)


def read_table(
    spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet",
    null_tokens: bool = False, exact: tuple[str, ...] = (),
) -> DataFrame:
    """One of patient, lab or nursecharting with its declared columns."""
    raw = read_raw(spark, table_path(source_dir, name, fmt), fmt)
    return bind(raw, TABLE_SCHEMAS[name], null_tokens=null_tokens, exact=exact)


def exact_columns(fmt: str) -> tuple[str, ...]:
    """Stay columns whose text is never read as missing: the person key, whose exact text
    tells people apart. CSV can't tell a missing key from such text, so there it is missing."""
    return () if fmt == "csv" else (spec.PERSON,)


def read_patient(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Stay source with missing-value tokens read as null in its text columns."""
    return read_table(spark, source_dir, "patient", fmt, null_tokens=True, exact=exact_columns(fmt))


def read_lab(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, source_dir, "lab", fmt)


def read_nurse(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, source_dir, "nursecharting", fmt)


def read_patient_in_file_order(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Stay source with ``_file_path`` and ``_row_index``, which fix its rows' source order.

    CSV has no row numbers, but fields with line breaks keep Spark from splitting a
    file: one task reads all of it, so ids that grow within the task are in file order.
    """
    raw = read_raw(spark, table_path(source_dir, "patient", fmt), fmt)
    index = F.monotonically_increasing_id() if fmt == "csv" else F.col("_metadata.row_index")
    placed = raw.select("*", F.col("_metadata.file_path").alias("_file_path"), index.alias("_row_index"))
    return bind(placed, spec.PATIENT_SCHEMA, null_tokens=True, extra=("_file_path", "_row_index"),
                exact=exact_columns(fmt))
