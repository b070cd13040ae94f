"""Choosing the folder for checkpoints and written intermediate tables."""

from __future__ import annotations

import os

import pytest

from centerline.session import PRIVATE_DIR_CONF, checkpoint_root


class _Conf:
    """Session settings where, as in Spark, ``spark.checkpoint.dir`` cannot be set."""

    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        if key == "spark.checkpoint.dir":
            raise RuntimeError("cannot modify spark.checkpoint.dir")
        self.values[key] = value


class _Context:
    def __init__(self):
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    def __init__(self, values):
        self.conf = _Conf(values)
        self.sparkContext = _Context()


def test_cluster_folder_is_used_as_named(tmp_path):
    shared = str(tmp_path / "shared")
    session = _Session({"spark.checkpoint.dir": shared})
    assert checkpoint_root(session) == shared
    assert session.sparkContext.dir == os.path.join(shared, "rdd-checkpoints")
    assert PRIVATE_DIR_CONF not in session.conf.values


@pytest.mark.parametrize("unset", [{}, {"spark.checkpoint.dir": ""}])
def test_private_folder_when_unset_is_chosen_once(unset):
    session = _Session(unset)
    first = checkpoint_root(session)
    assert os.path.isdir(first)
    assert session.conf.values[PRIVATE_DIR_CONF] == first
    assert checkpoint_root(session) == first
    assert session.sparkContext.dir == os.path.join(first, "rdd-checkpoints")
