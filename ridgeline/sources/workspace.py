"""The shared folder where jobs keep what they write.

Jobs write outputs, stored tables, saved models, search state and stream
checkpoints under the folder the cluster names in ``spark.checkpoint.dir``, so
that every executor and a restarted driver see the same files. The setting is
read from the session; the library never picks a machine-local folder itself.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


class WorkFolderMissing(RuntimeError):
    """Raised when the session names no shared checkpoint folder."""


def work_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, without a trailing slash."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise WorkFolderMissing(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder shared by the cluster"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_path(spark, 'out', tag, 'word_count')``."""
    return "/".join([work_root(spark), "ridgeline", *[p.strip("/") for p in parts]])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it (local, HDFS,
    object store). Creating a reader lists the path without running a job and
    fails when it is missing."""
    try:
        spark.read.format("text").load(path)
    except AnalysisException:
        return False
    return True


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder with files in it (a table written by Spark)
    rather than a single file."""
    return path_exists(spark, f"{path.rstrip('/')}/*")


def enable_checkpoints(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the shared work folder.

    A folder set at startup through ``spark.checkpoint.dir`` is already the
    context's checkpoint folder; one set later in the session conf is applied
    here. Nothing is changed when the context already has a folder.
    """
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_path(spark, "checkpoints"))
