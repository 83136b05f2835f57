"""Checkpoint and run folders come from the session's shared checkpoint setting."""

from __future__ import annotations

import pytest

from railpulse.sources.workspace import checkpoint_root, new_run_dir


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    """A stand-in session with no checkpoint folder configured."""

    def __init__(self, master):
        self.conf = _Conf()
        self.sparkContext = _Context(master)


def test_run_dirs_are_unique_under_the_session_root(spark):
    root = checkpoint_root(spark)
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first != second
    assert first.startswith(root.rstrip("/")) and second.startswith(root.rstrip("/"))


def test_unset_folder_on_a_cluster_is_an_error():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(_Session("spark://cluster:7077"))


def test_unset_folder_in_a_local_session_gets_a_private_folder():
    session = _Session("local[2]")
    root = checkpoint_root(session)
    assert root and session.sparkContext.getCheckpointDir() == root
