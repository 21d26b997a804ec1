"""A medallion (bronze, silver, gold) data lake for monthly taxi trip files, built on Spark."""

__version__ = "0.1.0"
