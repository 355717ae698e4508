"""Make this package importable in Spark's Python workers.

Grouped pandas functions run in executor Python processes.  When the package
is installed on the cluster (or passed with ``--py-files``) nothing is done;
otherwise it is zipped once per Spark application and added with
``SparkContext.addPyFile``, which distributes it to every executor.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def _zip_package() -> str:
    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    target = os.path.join(tempfile.mkdtemp(prefix="incidentlens-pyfiles-"), "incidentlens.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    return target


def ship_package(spark: SparkSession) -> None:
    """Add the package to the executors' Python path once per application."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    if spark.conf.get("spark.incidentlens.installed", "false").lower() != "true":
        sc.addPyFile(_zip_package())
    _shipped.add(app)
