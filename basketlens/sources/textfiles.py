"""Headerless text files of any loyalty table, in the chain's database text formats.

Tab-separated text: ``\\N`` is NULL; backslash, tab, CR and LF inside text are
written as ``\\\\``, ``\\t``, ``\\r``, ``\\n``; decimals are plain; times are
``dd/MM/yyyy HH:mm:ss`` and are read back also as ``dd.MM.yyyy H:mm:ss``.
CSV: a chosen delimiter, double quotes around text that holds the delimiter,
a quote, CR or LF or is empty, quotes doubled; an unquoted empty field is NULL.

Files are read and written with Spark's text and CSV sources, one task per
file split, and every field is converted with column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.sources.export import csv_field, local_time_text
from basketlens.sources.feeds import DATETIME, INTEGER, NULL_TOKEN
from basketlens.sources.tables import SCHEMAS

# Escapes of the text format, in the order they are applied when writing.
TEXT_ESCAPES = [("\\", "\\\\"), ("\t", "\\t"), ("\r", "\\r"), ("\n", "\\n")]
# A token no real field holds, so that only unquoted empty CSV fields read as NULL.
_CSV_NULL = "\u0000null\u0000"


def _schema(table: str | T.StructType) -> T.StructType:
    return SCHEMAS[table] if isinstance(table, str) else table


def _encode_text(c: Column) -> Column:
    return reduce(lambda acc, kv: F.replace(acc, F.lit(kv[0]), F.lit(kv[1])), TEXT_ESCAPES, c)


def _decode_text(c: Column) -> Column:
    # Split on "\\\\" first so an escaped backslash is never read as the start of another escape.
    parts = F.split(c, r"\\\\", -1)
    decoded = F.transform(parts, lambda p: F.replace(F.replace(F.replace(p, F.lit("\\t"), F.lit("\t")),
                                                               F.lit("\\r"), F.lit("\r")), F.lit("\\n"), F.lit("\n")))
    return F.array_join(decoded, "\\")


def tsv_lines(df: DataFrame) -> DataFrame:
    """One tab-separated line per row, columns in table order."""
    fields = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType)):
            text = local_time_text(c)
        elif isinstance(field.dataType, T.StringType):
            text = _encode_text(c)
        else:
            text = c.cast("string")
        fields.append(F.coalesce(text, F.lit(NULL_TOKEN)))
    return df.select(F.concat_ws("\t", *fields).alias("line"))


def _parse(text: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """(value, failed) for one non-NULL text field."""
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        value = F.when(text.rlike(INTEGER), text.try_cast(data_type))
    elif isinstance(data_type, T.DecimalType):
        value = F.when(text.rlike(rf"\A-?[0-9]+(\.[0-9]{{0,{data_type.scale}}})?\z"), text.try_cast(data_type))
    elif isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        year, month, day, hour, minute, second = (
            F.regexp_extract(text, DATETIME, i).cast("int") for i in (4, 3, 1, 5, 6, 7))
        value = F.when(text.rlike(DATETIME), F.try_make_timestamp_ntz(year, month, day, hour, minute, second))
    else:
        value = _decode_text(text)
    return value, value.isNull()


def parse_tsv_lines(lines: DataFrame, table: str | T.StructType) -> DataFrame:
    """Typed rows from a ``line`` column, plus ``reason`` (NULL when the line parsed)."""
    schema = _schema(table)
    parts = F.split(F.col("line"), "\t", -1)
    values, checks = [], [(F.size(parts) != len(schema.fields), "field_count")]
    for i, field in enumerate(schema.fields):
        raw = F.get(parts, i)
        value, failed = _parse(raw, field.dataType)
        is_null = raw == NULL_TOKEN
        values.append(F.when(is_null, F.lit(None).cast(field.dataType)).otherwise(value).alias(field.name))
        checks.append((~is_null & failed, f"bad_{field.name}"))
    reason = None
    for failed, label in checks:
        reason = F.when(failed, F.lit(label)) if reason is None else reason.when(failed, F.lit(label))
    keep = [c for c in lines.columns if c != "line"]
    return lines.select(*values, *keep, "line", reason.otherwise(F.lit(None).cast("string")).alias("reason"))


def read_tsv(spark: SparkSession, path: str, table: str | T.StructType) -> DataFrame:
    """Read headerless tab-separated files into typed rows with a ``reason`` column for rejects."""
    lines = spark.read.text(path).select(F.col("value").alias("line")).where(F.col("line") != "")
    return parse_tsv_lines(lines, table)


def write_tsv(df: DataFrame, folder: str) -> None:
    """Write a table as headerless tab-separated text to a new folder."""
    tsv_lines(df).write.text(folder)


def csv_records(df: DataFrame, delimiter: str = ";") -> DataFrame:
    """One CSV record per row: text quoted when needed, numbers plain, NULL as an empty field."""
    fields = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            fields.append(csv_field(c, delimiter))
        elif isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType)):
            fields.append(F.coalesce(local_time_text(c), F.lit("")))
        else:
            fields.append(F.coalesce(c.cast("string"), F.lit("")))
    return df.select(F.concat_ws(delimiter, *fields).alias("record"))


def write_csv(df: DataFrame, folder: str, delimiter: str = ";") -> None:
    """Write a table as headerless CSV to a new folder."""
    csv_records(df, delimiter).write.text(folder)


def read_csv(spark: SparkSession, path: str, table: str | T.StructType, delimiter: str = ";") -> DataFrame:
    """Read headerless CSV with quoted multi-line fields; times as written by ``write_csv``."""
    schema = _schema(table)
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (spark.read.schema(as_text)
           .options(sep=delimiter, quote='"', escape='"', multiLine=True, nullValue=_CSV_NULL,
                    emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                    mode="PERMISSIVE")
           .csv(path))
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            cols.append(c.alias(field.name))
        else:
            value, _ = _parse(c, field.dataType)
            cols.append(value.alias(field.name))
    return raw.select(*cols)
