"""basketlens: loyalty analytics for a grocery chain on Apache Spark.

The package turns a chain's loyalty tables (customers, cards, product groups,
SKUs, store price lists, receipts and receipt lines) into customer profiles and
segments, purchase history, per-group demand metrics and personal offers.
Every job is a function from DataFrames to DataFrames built from Spark's own
operators, so Catalyst plans it and it runs unchanged from a laptop to a
cluster.
"""

from basketlens.sources.tables import RetailTables, read_tables

__all__ = ["RetailTables", "read_tables"]
