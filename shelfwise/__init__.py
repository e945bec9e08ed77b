"""shelfwise: monthly pharmacy-chain stock analytics on Spark.

Conform chain stock sheets into one table, build a reconciled star model and
answer inventory questions (value, movement, dead stock, ABC, coverage,
quality) as DataFrames.
"""
