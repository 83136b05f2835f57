"""Where jobs write their outputs and checkpoints.

Jobs that write tables or keep streaming state need a folder every executor
can reach.  The cluster names it in ``spark.checkpoint.dir``; each job run
takes a fresh sub-folder there, so runs never overwrite each other.  Only
when the setting is unset in a local session (as in tests) is a private
temporary folder created and registered as the session's checkpoint folder;
a cluster session without the setting is an error, since a machine-local
folder is not visible to other executors and is lost with its machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if it is unset.

    ``spark.checkpoint.dir`` cannot be changed once the session runs, so an
    unset folder is registered through ``SparkContext.setCheckpointDir``
    (which also serves ``DataFrame.checkpoint``) and read back from there.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if root:
        return root
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if current:
        return current
    if not (context.master == "local" or context.master.startswith("local[")):
        raise ValueError(
            f"{CHECKPOINT_DIR_KEY} is unset; set it to a folder shared by all executors")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="railpulse-"))
    return context.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root.rstrip("/"), f"{job}-{uuid.uuid4().hex[:12]}")


def _file_system(spark: SparkSession, path: str):
    """The path's file system, which may be any that Spark reaches, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    files, hadoop_path = _file_system(spark, path)
    return files.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    files, hadoop_path = _file_system(spark, path)
    return files.exists(hadoop_path) and files.getFileStatus(hadoop_path).isDirectory()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what lies in a folder; none if it does not exist."""
    files, hadoop_path = _file_system(spark, path)
    return [status.getPath().getName() for status in files.listStatus(hadoop_path)] if files.exists(hadoop_path) else []
