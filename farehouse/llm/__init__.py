"""Operators that turn raw web text into training data for language models.

Each operator takes DataFrames and returns a DataFrame. :mod:`farehouse.llm.queries` applies them to
a folder of tables, and ``README.md`` in this folder describes them. The rest of the library doesn't
depend on this package.
"""
