"""Where jobs keep the folders they create: lakes, checkpoints, exports, tables.

Jobs never pick a machine-local folder on a cluster.  They work under the
shared folder the cluster names in ``spark.checkpoint.dir``.  Only when that
setting is absent *and* the session runs in local mode (tests, a laptop) is a
fresh local folder created and registered as the checkpoint folder.

Every run gets its own sub-folder, so runs never clobber each other and no
job has to delete anything.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _context(spark: SparkSession):
    """The SparkContext of a classic session, or None for a remote session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def _is_local(spark: SparkSession) -> bool:
    sc = _context(spark)
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    return str(master).startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job state, read from the session.

    Falls back to a new local folder only for ``local`` masters, and registers
    it so that ``DataFrame.checkpoint()`` uses the same place.
    """
    sc = _context(spark)
    root = (sc.getCheckpointDir() if sc is not None else None) or spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if root:
        if sc is not None and not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="dockline-")
    try:
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    except Exception:
        if sc is None:
            raise
    if sc is not None:
        sc.setCheckpointDir(root)
        return (sc.getCheckpointDir() or root).rstrip("/")
    return root


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def namespace_of(label: str, work: str) -> str:
    """The catalog namespace of a work folder: the same folder always finds its own tables."""
    return f"{label}_{hashlib.sha256(work.encode()).hexdigest()[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark finds ``path``; any other failure, such as missing rights, is raised."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def name_partition_files(spark: SparkSession, folder: str, target: str | None = None) -> None:
    """Name the data file of each ``column=value`` folder after the value.

    Spark names its files itself, so this renames them where they lie, or moves
    them into ``target``.  Each folder must hold one new file.  Works on any
    file system that Spark can reach; only names pass through the driver.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if target:
        files.mkdirs(path(target))
    for status in files.globStatus(path(f"{folder}/*=*/part-*")) or []:
        part = status.getPath()
        value = unquote(part.getParent().getName().split("=", 1)[1])
        named = path(path(target) if target else part.getParent(), value)
        if not files.rename(part, named):
            raise OSError(f"could not rename {part.toString()} to {named.toString()}")


def _landed_files(spark: SparkSession, landing: str):
    """File system of a landing folder and its data files, in ``landing/<load>/<partition>/``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(landing).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files, [status.getPath() for status in files.globStatus(path(f"{landing}/*=*/*=*/part-*")) or []]


def landed_partitions(spark: SparkSession, landing: str) -> list[str]:
    """Partitions, as ``column=value``, with files in the landing folder."""
    return sorted({landed.getParent().getName() for landed in _landed_files(spark, landing)[1]})


def move_landed_files(spark: SparkSession, landing: str, table_folder: str) -> None:
    """Move the files of a landing folder into the table's partition folders.

    A file keeps its name behind that of its load, so what an interrupted move
    has left behind can be moved later, and nothing is there twice.  Only names
    pass through the driver.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files, landed_files = _landed_files(spark, landing)
    for landed in landed_files:
        partition, load = landed.getParent(), landed.getParent().getParent().getName().split("=", 1)[1]
        target = path(table_folder, partition.getName())
        files.mkdirs(target)
        if not files.rename(landed, path(target, f"{load}-{landed.getName()}")):
            raise OSError(f"could not move {landed.toString()} to {target.toString()}")


def run_token() -> str:
    """A short unique token for names that must not collide between runs."""
    return uuid.uuid4().hex[:10]
