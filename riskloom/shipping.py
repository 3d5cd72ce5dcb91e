"""Make this package importable in Python tasks without installing it on the executors."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from riskloom import storage

_PACKAGE_DIR = Path(__file__).parent
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-sources.zip"
_SHIP_LOCK = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's sources to all current and future executors, once per application.

    Does nothing if the package was imported from an archive, since ``--py-files`` already shipped it.
    """
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_path in _PACKAGE_DIR.rglob("*.py"):
                archive.write(source_path, source_path.relative_to(_PACKAGE_DIR.parent))
        archive_path = storage.join(storage.new_folder(spark, "sources"), _ARCHIVE_NAME)
        sc.addPyFile(storage.save_bytes(spark, archive_path, buffer.getvalue()))
