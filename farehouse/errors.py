"""Exception types and error-handling helpers shared by jobs."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Exceptions raised in Python when a Spark read, write or task fails.
SPARK_ERRORS = (PySparkException, Py4JJavaError)


class CheckFailed(RuntimeError):
    """Raised when data fails validation and must not be published."""


def require(condition: bool, message: str) -> None:
    """Raise :class:`CheckFailed` with ``message`` if ``condition`` is false."""
    if not condition:
        raise CheckFailed(message)


def format_error(error: Exception) -> str:
    """Return the exception type and the first line of its message, without the stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    first_line = message.strip().partition("\n")[0]
    return f"{type(error).__name__}: {first_line}"
