"""SQL checks for null and non-finite values."""


def all_not_null_sql(*columns: str) -> str:
    """Build a predicate that is true when all of the columns are non-null."""
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


def finite_or_null_sql(value: str) -> str:
    """Cast the value to double, replacing NaN and infinities with null."""
    return f"IF(abs(double({value})) < double('Infinity'), double({value}), NULL)"
