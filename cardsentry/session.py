"""Session helpers: UTC time zone and a shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Payment times are instants; calendar parts (hour, weekday, month) and
    the local-time conversion are defined against UTC, so every job runs
    with a UTC session zone.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` is used as is. Only when the
    session has none (a local run or a test) is a fresh folder created and
    registered, so lineage cuts never land on a machine-local path on a
    cluster.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    if current:
        sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="cardsentry-ckpt-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the checkpoint folder for intermediate tables."""
    base = checkpoint_dir(spark)
    return os.path.join(base, name)


def local_session(app: str = "cardsentry", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session for tests and examples (UI off, UTC, AQE on)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Operators that run Python on executors (Arrow batch functions) pickle
    references to this package's functions. When the package is not
    installed on the executors, a zip of it is added to the SparkContext
    once, and Spark distributes it with the job.
    """
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_cardsentry_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    # Stage the zip in the session's checkpoint folder when Python can write
    # there (a local or mounted path); Spark then serves it to the executors.
    ckpt = checkpoint_dir(spark)
    local = ckpt[len("file:"):] if ckpt.startswith("file:") else ckpt
    if local.startswith("/"):
        zip_dir = os.path.join(local, "cardsentry-package", uuid.uuid4().hex)
        os.makedirs(zip_dir, exist_ok=True)
    else:
        zip_dir = tempfile.mkdtemp(prefix="cardsentry-pkg-")
    zip_path = os.path.join(zip_dir, "cardsentry.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(zip_path)
    sc._cardsentry_shipped = True
