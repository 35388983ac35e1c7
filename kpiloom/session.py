"""Session helpers: checkpoint location and lineage cuts."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    When the session names none and Spark runs in local mode, a fresh folder is made for this
    session; on a cluster the setting is required, since a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="kpiloom-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the reliable checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_and_release(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new table at ``path``, and remove what its shuffles left on the executors' disks.

    Spark keeps shuffle files until the driver happens to collect garbage, so those of a job with
    many steps would pile up.
    """
    conf, name = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name, None)
    conf.set(name, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.unset(name) if before is None else conf.set(name, before)


def stored_frame(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it from there.

    Unlike a checkpoint, the table has a known size, so a small one is broadcast in later joins.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    write_and_release(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    Vectorized UDFs and grouped-map functions of the package are unpickled on executors,
    which therefore need the package. It is zipped once per session and distributed with
    ``addPyFile`` (the programmatic form of ``--py-files``); nothing happens when it has
    already been shipped to this session.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="kpiloom-lib-"), "kpiloom.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
