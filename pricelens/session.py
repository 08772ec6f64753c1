"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "pricelens.work.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "pricelens") -> SparkSession:
    """Session with the settings the jobs are written for (AQE on, UTC clock, no UI)."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session; only when the session names none (local runs and
    tests) a private folder is created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="pricelens-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for outputs of one run, under the shared work area.

    The work area is ``pricelens.work.dir`` when set, else a folder beside the
    checkpoint folder. Each call gets a new unique sub-folder.
    """
    root = spark.conf.get(WORK_DIR_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "-work"
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable by Python workers (once per application).

    Operators that run Python inside tasks (Arrow UDFs, ``mapInPandas``)
    call this; it zips the package on the driver and registers it with
    ``addPyFile``, as ``--py-files`` would.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = tempfile.mkdtemp(prefix="pricelens-pkg-")
    archive = shutil.make_archive(os.path.join(target, "pricelens"), "zip", root_dir=os.path.dirname(pkg_dir), base_dir="pricelens")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
