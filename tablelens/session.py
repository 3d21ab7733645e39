"""Session helpers: a tuned local session for scripts and tests, and the shared work folder.

Jobs that write intermediate tables, checkpoints or stream state put them under the folder the
cluster names in ``spark.checkpoint.dir``. That setting is read from the session; only a local
session without it gets a fresh private folder, so tests and laptops work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tablelens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at run time; skew-join
    splitting is on for hot keys. The session clock is UTC because every job reports UTC hours,
    days and months.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Make the session clock UTC so hour, day and month labels are UTC calendar values."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir`` and must be set (a machine-local folder would
    not be visible to other executors). A local session without it gets a new private folder,
    which is also registered as the session's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/")).replace("file:", "", 1)
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tablelens-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared work folder for one run's intermediate output."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    folder = work_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read one Parquet table ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tablelens`` importable in the Python workers of this application.

    Operators that run pandas code inside tasks call this first. The package is zipped once per
    application on the driver and registered with ``SparkContext.addPyFile``, which serves it to
    every executor (as ``--py-files`` would); clusters that install the package on their workers
    simply receive a second copy."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="tablelens-pyfiles-"), "tablelens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable ``checkpoint()`` in the shared
    checkpoint folder. The input is persisted (memory, spilling to disk) while the checkpoint is
    written, because checkpointing re-runs an unpersisted plan; the cache is released afterwards."""
    from pyspark import StorageLevel

    ensure_checkpoint_dir(df.sparkSession)
    staged = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return staged.checkpoint(eager=True)
    finally:
        staged.unpersist()
