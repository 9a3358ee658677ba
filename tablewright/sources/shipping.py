"""Distribute this package to executors for the few operators that run Python on them."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tablewright.sources import files
from tablewright.sources.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_distribution_lock = threading.Lock()


def distribute_package(spark: SparkSession) -> None:
    """Make the package importable on current and future executors via the checkpoint directory."""
    sc = spark.sparkContext
    with _distribution_lock:
        # If the package is not a directory, it was already submitted as an archive.
        if sc in _contexts_with_package or not _PACKAGE_DIR.is_dir():
            return
        path = f"{new_scratch_path(spark, 'package')}.zip"
        files.write_bytes(spark, path, _build_package_archive())
        fs, hadoop_path = files.get_fs_and_path(spark, path)
        fs.deleteOnExit(hadoop_path)
        sc.addPyFile(fs.makeQualified(hadoop_path).toString())
        _contexts_with_package.add(sc)


def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
