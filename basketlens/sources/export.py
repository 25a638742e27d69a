"""Text exports of the loyalty tables.

Receipts go out in the chain's database text format (tab-separated, ``\\N``
for NULL, day-first times); customers as headerless CSV with a chosen
delimiter. Both are built as one string column with Spark expressions and
written with the text writer, so a file round-trips through the feed parsers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_TOKEN = "\\N"


def _tsv_field(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(NULL_TOKEN))


def local_time_text(c: Column) -> Column:
    """dd/MM/yyyy HH:mm:ss of a time without a zone, as it is: ``date_format`` would move hours that a clock change skips."""
    return F.regexp_replace(c.cast("string"), r"^(\d{4})-(\d\d)-(\d\d) (\d\d:\d\d:\d\d).*$", "$3/$2/$1 $4")


def receipts_tsv_lines(receipts: DataFrame) -> DataFrame:
    """One line per receipts row: five tab-separated fields, times as dd/MM/yyyy HH:mm:ss."""
    fields = [
        _tsv_field(F.col("transaction_id")),
        _tsv_field(F.col("customer_card_id")),
        _tsv_field(F.col("transaction_summ").cast("decimal(20,10)")),
        F.coalesce(local_time_text(F.col("transaction_datetime")), F.lit(NULL_TOKEN)),
        _tsv_field(F.col("transaction_store_id")),
    ]
    return receipts.select(F.concat_ws("\t", *fields).alias("line"))


def csv_field(c: Column, delimiter: str = ";") -> Column:
    """Quote a text field when it holds the delimiter, a quote, CR or LF, or is empty; NULL is bare empty."""
    text = c.cast("string")
    needs_quotes = (F.instr(text, delimiter) > 0) | (F.instr(text, '"') > 0) | (F.instr(text, "\r") > 0) \
        | (F.instr(text, "\n") > 0) | (text == "")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(text)


def customers_csv_records(personal_info: DataFrame, delimiter: str = ";") -> DataFrame:
    """One CSV record per personal_info row, five fields in table order."""
    fields = [F.coalesce(F.col("customer_id").cast("string"), F.lit(""))] + [
        csv_field(F.col(c), delimiter) for c in
        ("customer_name", "customer_surname", "customer_primary_email", "customer_primary_phone")]
    return personal_info.select(F.concat_ws(delimiter, *fields).alias("record"))


def write_text(lines: DataFrame, folder: str) -> None:
    """Write a one-column string DataFrame as UTF-8 text files to a new folder."""
    lines.write.text(folder)
