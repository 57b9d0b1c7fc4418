"""File sinks and round trips: text reports, CSV, JSON Lines, Parquet, save modes."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def decimal_text(c: Column) -> Column:
    """A double as decimal text: its shortest form (``64.701``, ``0.0``), with
    exponent forms (``1.0E-4``) written out in plain digits."""
    text = c.cast("string")
    fixed = c.try_cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(fixed, r"0+\z", "")
    expanded = F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
    return F.when(text.contains("E") & fixed.isNotNull(), expanded).otherwise(text)


def write_text_report(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column table of text lines as plain text files."""
    lines.select(F.col(lines.columns[0]).alias("value")).write.mode(mode).text(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headerless CSV: NULL is an empty field, the empty string is quoted ("")."""
    (
        df.write.mode(mode)
        .option("header", "false")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read headerless CSV with a declared schema, keeping NULL and "" apart.

    An unquoted empty field is NULL and a quoted one is the empty string.  The
    reader needs some text that stands for NULL, so each read draws its own,
    which no field holds.
    """
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("lineSep", "\n")
        .option("nullValue", uuid.uuid4().hex)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def csv_roundtrip(df: DataFrame, path: str, schema: StructType | str) -> DataFrame:
    write_csv(df, path)
    return read_csv(df.sparkSession, path, schema)


def json_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write JSON Lines and read them back with an inferred schema."""
    df.write.json(path)
    return df.sparkSession.read.json(path)


def parquet_roundtrip(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def save(df: DataFrame, path: str, mode: str) -> bool:
    """Write in a save mode; returns False when error mode finds the target."""
    try:
        df.write.mode(mode).parquet(path)
    except Exception as exc:
        if mode in ("error", "errorifexists") and "already exists" in str(exc).lower():
            return False
        if mode in ("error", "errorifexists") and "PATH_ALREADY_EXISTS" in str(exc):
            return False
        raise
    return True
