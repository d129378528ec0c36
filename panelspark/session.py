"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "panelspark") -> SparkSession:
    """A local session for development and tests (UI off, AQE on, UTC)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs write their outputs, saved state and lineage cuts below it.  It is
    read from the session; a local session without one gets a fresh local
    folder, any other session must set it.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            sc.setCheckpointDir(d)
    if not d and sc.master.startswith("local"):
        # A local session has no shared storage: its own machine is the whole cluster.
        d = tempfile.mkdtemp(prefix="panelspark-ckpt-")
        sc.setCheckpointDir(d)
        d = sc.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir or call "
            "spark.sparkContext.setCheckpointDir(...) to a shared folder"
        )
    return d.rstrip("/")


def job_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh output folder for one run of a job, under `out_dir` or the checkpoint folder."""
    base = (out_dir or f"{checkpoint_dir(spark)}/panelspark").rstrip("/")
    return f"{base}/{job}/{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once as Parquet below the checkpoint folder and read back, for steps that read it several times."""
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    A few operators run pandas code inside Arrow-batched tasks, and their
    functions live in this package.  Clusters normally install it on every
    executor (a wheel, or `--py-files`).  When the checkpoint folder is a
    plain file system path, as in a local session, the package folder is also
    zipped there once per application and added with `addPyFile`, which puts
    it on every worker's path whatever folder the workers start in.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    _SHIPPED.add(app)
    pkg = os.path.dirname(os.path.abspath(__file__))
    base = checkpoint_dir(spark)
    local = base[len("file:") :] if base.startswith("file:") else base
    if "://" in local or not os.path.isdir(pkg) or not os.path.isdir(local):
        return
    target = os.path.join(local, "_pyfiles", f"panelspark-{uuid.uuid4().hex[:12]}.zip")
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    z.write(path, os.path.relpath(path, os.path.dirname(pkg)))
    sc.addPyFile(target)
