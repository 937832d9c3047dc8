"""Distribute the library to the executors so their Python workers can import it without installing it."""

import io
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from spend_ledger.sources.files import create_file_atomically, delete_at_exit
from spend_ledger.sources.workspace import new_scratch_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip the library and distribute it to the executors via shared scratch storage, once per application.

    This is a no-op if the library was itself loaded from an archive, e.g. with `--py-files`.
    """
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
    path = f"{new_scratch_folder(spark)}.zip"
    create_file_atomically(spark, path, buffer.getvalue())
    delete_at_exit(spark, path)
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)
