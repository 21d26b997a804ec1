"""Distribute the package to the Python workers, so they don't need it installed."""

import io
from contextvars import Context
from pathlib import Path
from zipfile import ZipFile

from pyspark.sql import SparkSession

import farehouse
from farehouse.storage import scratch_folder

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Zip ``farehouse`` and make it importable on the executors, once per Spark application."""
    sc = spark.sparkContext
    package_dir = Path(farehouse.__file__).parent
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    # Executors added later also fetch the archive, so it must outlive any ``scratch_scope``.
    folder = Context().run(scratch_folder, spark, "farehouse")
    zip_path = folder / f"{folder.name}.zip"
    zip_path.write(buffer.getvalue())
    sc.addPyFile(str(zip_path))
    _shipped_app_ids.add(sc.applicationId)
