"""Distribute this library to the Python workers of a cluster where it is not installed."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from leadloom.scratch import new_scratch_path
from leadloom.sources.files import write_bytes

ARCHIVE_NAME = "leadloom-code.zip"
_SHIP_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's modules and ship them to the executors through shared storage, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with _SHIP_LOCK:
        # If the package is not a directory, it was loaded from an archive (e.g. --py-files) that Spark already ships.
        if not package_dir.is_dir() or any(
            path.endswith(ARCHIVE_NAME) for path in sc.listFiles
        ):
            return
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = f"{new_scratch_path(spark, 'code')}/{ARCHIVE_NAME}"
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
