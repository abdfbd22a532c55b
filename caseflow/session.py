"""Spark session helpers.

Jobs never create their own scratch space on a machine-local disk when they
run on a cluster: lineage is cut with ``DataFrame.checkpoint`` or a written
table under the cluster's shared ``spark.checkpoint.dir``.  Only when that
setting is absent (a laptop or a test) is a private folder created.
"""

from __future__ import annotations

import os
import tempfile
import types
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "caseflow",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs rely on.

    ANSI mode stays on so bad numeric text stops a job; AQE re-plans joins and
    coalesces shuffle partitions at run time; timestamps are zone-free.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.timestampType", "TIMESTAMP_NTZ")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.legacy.javaCharsets", "true")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    If neither is set, a local-mode session gets a private folder registered
    (tests, a laptop); a cluster session is refused, since executors could
    not share a folder on the driver's disk.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        current = sc._jsc.sc().getCheckpointDir()
        root = current.get() if current.isDefined() else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder every executor shares; "
                "a driver-local temporary folder cannot hold checkpoints on a cluster"
            )
        root = tempfile.mkdtemp(prefix="caseflow-checkpoint-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path under the checkpoint root for one run's outputs."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")


def ship_package(spark: SparkSession, package: types.ModuleType | None = None) -> None:
    """Make a Python package importable in Spark's Python workers.

    Steps that run Python on executors (``mapInPandas``, ``applyInPandas``)
    refer to functions of this package by module name, so the workers must
    be able to import it wherever they start.  The package's ``.py`` files
    are zipped once per session on the driver and handed to
    ``SparkContext.addPyFile``, which distributes them with the job.
    """
    import caseflow

    package = package or caseflow
    sc = spark.sparkContext
    shipped = getattr(sc, "_shipped_packages", set())
    if package.__name__ in shipped:
        return
    pkg_dir = os.path.dirname(os.path.abspath(package.__file__))
    base = os.path.dirname(pkg_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix=f"{package.__name__}-pyfiles-"), f"{package.__name__}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    z.write(full, os.path.relpath(full, base))
    sc.addPyFile(archive)
    sc._shipped_packages = shipped | {package.__name__}
