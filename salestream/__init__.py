"""salestream: keyed, revisable sales transactions on Spark.

Sales transactions arrive as JSON messages and are revised by resending the
same transaction id. This package decodes and validates those messages, keeps
the latest version of every transaction, and maintains net sales rollups (per
day and category, per day, per month) that stay correct under revisions,
resends and late data, plus gross running totals per category. Batch tables
and Structured Streaming share the same DataFrame operators.
"""

__version__ = "0.1.0"
