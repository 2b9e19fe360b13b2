import os
from types import SimpleNamespace

import pytest

from tallyworks.session import CHECKPOINT_DIR_KEY, checkpoint_root, run_dir


def test_checkpoint_root_comes_from_the_session(spark):
    root = spark.conf.get(CHECKPOINT_DIR_KEY)
    assert checkpoint_root(spark) == root
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/") + os.sep) and os.path.basename(a).startswith("job-")


class _Context:
    def __init__(self, master):
        self.master = master
        self.applicationId = f"app-{master}"
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


def _session(master):
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: default),
                           sparkContext=_Context(master))


def test_local_session_without_setting_gets_one_folder():
    session = _session("local[2]")
    root = checkpoint_root(session)
    assert os.path.isdir(root)
    assert session.sparkContext.getCheckpointDir() == os.path.join(root, "rdd")
    assert checkpoint_root(session) == root


def test_cluster_session_without_setting_fails():
    with pytest.raises(RuntimeError):
        checkpoint_root(_session("yarn"))
