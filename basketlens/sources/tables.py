"""Declared schemas of the eight loyalty tables and their loader.

Tables are read with an explicit schema (no inference) so a file whose types
drift fails at read time instead of silently changing every downstream job.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(20, 10)
QUANTITY = T.DecimalType(16, 10)
PRICE = T.DecimalType(21, 13)

SCHEMAS: dict[str, T.StructType] = {
    "personal_info": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_surname", T.StringType()),
        T.StructField("customer_primary_email", T.StringType()),
        T.StructField("customer_primary_phone", T.StringType()),
    ]),
    "cards": T.StructType([
        T.StructField("customer_card_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
    ]),
    "sku_groups": T.StructType([
        T.StructField("group_id", T.LongType()),
        T.StructField("group_name", T.StringType()),
    ]),
    "products": T.StructType([
        T.StructField("sku_id", T.LongType()),
        T.StructField("sku_name", T.StringType()),
        T.StructField("group_id", T.LongType()),
    ]),
    "store_prices": T.StructType([
        T.StructField("transaction_store_id", T.LongType()),
        T.StructField("sku_id", T.LongType()),
        T.StructField("sku_purchase_price", PRICE),
        T.StructField("sku_retail_price", PRICE),
    ]),
    "receipts": T.StructType([
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_card_id", T.LongType()),
        T.StructField("transaction_summ", MONEY),
        T.StructField("transaction_datetime", T.TimestampNTZType()),
        T.StructField("transaction_store_id", T.LongType()),
    ]),
    "receipt_lines": T.StructType([
        T.StructField("transaction_id", T.LongType()),
        T.StructField("sku_id", T.LongType()),
        T.StructField("sku_amount", QUANTITY),
        T.StructField("sku_summ", MONEY),
        T.StructField("sku_summ_paid", MONEY),
        T.StructField("sku_discount", MONEY),
    ]),
    "analysis_date": T.StructType([
        T.StructField("analysis_formation", T.TimestampNTZType()),
    ]),
}

FEED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

PRICE_HISTORY_SCHEMA = T.StructType([
    T.StructField("transaction_store_id", T.LongType()),
    T.StructField("sku_id", T.LongType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("sku_purchase_price", PRICE),
    T.StructField("sku_retail_price", PRICE),
])

# Tables in parent-first order: a table's foreign keys point only to tables
# listed before it.
LOAD_ORDER = [
    "personal_info", "cards", "sku_groups", "products", "store_prices",
    "receipts", "receipt_lines", "analysis_date",
]

# Nullable foreign keys; every other column is required.
OPTIONAL_COLUMNS = {
    ("cards", "customer_id"),
    ("products", "group_id"),
    ("receipts", "customer_card_id"),
}


@dataclass(frozen=True)
class RetailTables:
    """The eight input relations of the loyalty model."""

    personal_info: DataFrame
    cards: DataFrame
    sku_groups: DataFrame
    products: DataFrame
    store_prices: DataFrame
    receipts: DataFrame
    receipt_lines: DataFrame
    analysis_date: DataFrame

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def replace(self, **frames: DataFrame) -> "RetailTables":
        current = dict(self.items())
        current.update(frames)
        return RetailTables(**current)

    def analysis_moment(self) -> dt.datetime:
        """The single analysis date; raises unless the table holds exactly one row."""
        rows = self.analysis_date.limit(2).collect()
        if len(rows) != 1 or rows[0][0] is None:
            raise ValueError(f"analysis_date must hold exactly one non-null row, found {len(rows)} row(s)")
        return rows[0][0]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str) -> RetailTables:
    """Read the eight loyalty tables stored as ``<root>/<name>.parquet``."""
    return RetailTables(**{name: read_table(spark, root, name) for name in LOAD_ORDER})


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """Read the log of raw text lines received from stores."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(root, "feed_lines"))


def read_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Read the dated price list: every price a store has set for a SKU."""
    return spark.read.schema(PRICE_HISTORY_SCHEMA).parquet(table_path(root, "price_history"))
