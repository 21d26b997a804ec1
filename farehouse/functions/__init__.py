"""Column expressions that use only built-in Spark functions.

Helpers whose names end in ``_sql`` take and return SQL strings, so the same definition can be
reused in DataFrames, streams and catalog views.
"""
