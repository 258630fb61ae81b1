"""Bring this package's code to the executors."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

import decklake

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the package to all present and future executors of the session, once, so that it need not be installed there."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        root = os.path.dirname(os.path.dirname(os.path.abspath(decklake.__file__)))
        archive = os.path.join(tempfile.mkdtemp(prefix="decklake-code-"), "decklake")
        context.addPyFile(shutil.make_archive(archive, "zip", root, "decklake"))
        _shipped.add(context.applicationId)
