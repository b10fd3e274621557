"""Session construction and the shared folder that jobs write into.

Jobs that persist tables, cut lineage or keep streaming state write below
the folder the cluster names in ``spark.checkpoint.dir``. Each run takes a
fresh sub-folder, so nothing is ever overwritten or removed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "mandiflow", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    ANSI mode may stay on: every parse goes through ``try_*`` functions.
    Timestamps are naive UTC, so the session zone is pinned to UTC.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Read from the session. Only a local session without the setting gets a
    private folder of its own; a cluster session without it is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    base = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running mandiflow jobs")
        base = tempfile.mkdtemp(prefix="mandiflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/mandiflow/{job}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Operators that run Python on executors call this. It zips the package as
    loaded on the driver and adds it with ``addPyFile``, which copies it to
    every executor, whatever storage the shared folder is in.
    """
    import os
    import zipfile

    import mandiflow

    sc = spark.sparkContext
    pkg_dir = os.path.dirname(os.path.abspath(mandiflow.__file__))
    if sc.applicationId in _SHIPPED or not os.path.isdir(pkg_dir):
        return
    target = os.path.join(tempfile.mkdtemp(prefix="mandiflow-package-"), "mandiflow.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, files in os.walk(pkg_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def checkpointed(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used for intermediate results that several branches of a plan read, so
    they are computed once and survive the loss of an executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
