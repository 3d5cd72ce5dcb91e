"""Credit-risk analytics on payment transactions, built on Spark DataFrames."""

__version__ = "0.1.0"
