"""Session settings the jobs rely on, and the shared folder for their work.

Intermediate and published files go under the folder the cluster names in
`spark.checkpoint.dir`, which every executor can reach. Only a local session
without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Runtime options: CP1252 text needs Java's extended charsets, and the CSV
# reader must parse whole lines so that dropping malformed lines does not
# depend on which columns a query selects.
RUNTIME_OPTIONS = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.csv.parser.columnPruning.enabled": "false",
}


def apply_runtime_options(spark: SparkSession) -> None:
    for key, value in RUNTIME_OPTIONS.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a new
    temporary folder, any other session must be configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="carelake-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of job `name` in the shared folder."""
    return f"{checkpoint_root(spark)}/carelake/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` materialised in the session's checkpoint folder (lineage cut)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def staged_parquet(df: DataFrame, name: str) -> DataFrame:
    """`df` written once as Parquet in a new folder of the shared work area and
    read back: compressed, columnar, and pruned by later queries."""
    folder = work_folder(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    Executor-side steps (archive unpacking, downloads, workbooks, header
    reads) run Python that imports this package. The package is zipped once
    per application into the shared folder and added with `addPyFile`, so
    the workers can import it whatever they have installed.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    from carelake.sinks.hadoop_fs import FileSystem

    target = f"{work_folder(spark, 'python')}/carelake.zip"
    FileSystem(spark, target).write_bytes(target, buffer.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
