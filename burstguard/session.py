"""Session helpers: a tuned local session for tools and tests, and scratch space.

Scratch data (replay folders, stream checkpoints, lineage cuts) always goes under
the folder the cluster names in ``spark.checkpoint.dir``; a machine-local
temporary folder would vanish with the executor that wrote it.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "burstguard") -> SparkSession:
    """A local session for command-line runs and tests.

    On a cluster, build the session with the cluster's own settings instead; the
    library only reads ``spark.checkpoint.dir`` and the time zone from it.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only when none is set.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting is
    always used as is.  Only an unconfigured session (a test or a laptop run)
    gets a fresh local folder; on a cluster a missing setting is an error, since other
    machines could not read what is written to this one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    folder = tempfile.mkdtemp(prefix="burstguard-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared checkpoint folder for one run."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    The grouped pandas steps run on executors and import ``burstguard`` there.
    When the package is not installed on the executors (a local session, or a
    job started without ``--py-files``), this zips it once per session and adds
    the zip with ``addPyFile``.
    """
    if spark.conf.get("burstguard.shipped", "false") == "true":
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="burstguard-pkg-")
    archive = shutil.make_archive(
        os.path.join(staging, "burstguard"), "zip", os.path.dirname(package_dir), "burstguard"
    )
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("burstguard.shipped", "true")
