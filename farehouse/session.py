"""SparkSession helpers for the jobs. The library also works with any caller-provided session."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default settings. ``master`` defaults to spark-submit's."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("farehouse").config(map=merged_settings)
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


class SharedSetting:
    """A thread-safe, reference-counted :func:`setting`, restored when the last context exits."""

    def __init__(self, key: str, value: str):
        self._key = key
        self._value = value
        self._lock = threading.Lock()
        self._holders = 0
        self._changes = ExitStack()

    @contextmanager
    def held_in(self, spark: SparkSession) -> Iterator[None]:
        with self._lock:
            if spark.conf.get(self._key, None) != self._value:
                self._changes.enter_context(setting(spark, self._key, self._value))
            self._holders += 1
        try:
            yield
        finally:
            with self._lock:
                self._holders -= 1
                if not self._holders:
                    self._changes.close()
