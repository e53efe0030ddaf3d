"""Session helpers: shared work folders and checkpoint locations.

Jobs that cut lineage or write intermediate tables use the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without
that setting gets a private temporary folder, so tests and laptops work
without configuration while a cluster never writes to machine-local disk.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession


def local_session(app: str = "snapcount", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small data: AQE on, UI off, UTC clock."""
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


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the session's checkpoint directory. A local session without one
    gets a fresh temporary folder; a cluster session without one is an
    error, because executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif _is_local(spark):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="snapcount-ckpt-"))
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a shared folder for checkpoints"
            )
        current = sc.getCheckpointDir()
    return current


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared folder (not created)."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file system path of a ``file:`` URI or plain path, else None."""
    if path.startswith("file:"):
        stripped = path[len("file:"):]
        while stripped.startswith("//"):
            stripped = stripped[1:]
        return stripped
    if "://" in path:
        return None
    return os.path.abspath(path)


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable by Python workers (once per context).

    Operators that run Python on executors (pandas UDFs, ``mapInPandas``)
    pickle references to functions of this package; the package is zipped
    on the driver and added with ``addPyFile``, as ``--py-files`` would.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    with _SHIPPING:
        if sc.applicationId not in _SHIPPED:
            sc.addPyFile(_zipped_package())
            _SHIPPED.add(sc.applicationId)


def _zipped_package() -> str:
    """Zip this package's code in a new temporary folder; return the zip's path."""
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    zip_path = os.path.join(tempfile.mkdtemp(prefix="snapcount-pyfiles-"), "snapcount.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in root:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    return zip_path
