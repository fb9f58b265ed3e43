"""Scratch locations follow the session's checkpoint setting."""

from __future__ import annotations

import types

import pytest

from accesslens import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    """A stand-in for a SparkContext, made up for the test."""

    def __init__(self, master, configured=None, current=None):
        self.master = master
        self._conf = _Conf({"spark.checkpoint.dir": configured} if configured else {})
        self._dir = current

    def getCheckpointDir(self):
        return self._dir

    def getConf(self):
        return self._conf

    def setCheckpointDir(self, path):
        self._dir = path


def _session(context):
    return types.SimpleNamespace(sparkContext=context)


def test_cluster_without_checkpoint_dir_is_refused():
    with pytest.raises(RuntimeError):
        session.checkpoint_root(_session(_Context("yarn")))


def test_configured_checkpoint_dir_is_used():
    spark = _session(_Context("yarn", configured="hdfs:///shared/ckpt"))
    assert session.checkpoint_root(spark) == "hdfs:///shared/ckpt"
    assert session.scratch_path(spark, "x").startswith("hdfs:///shared/ckpt/accesslens/x-")


def test_local_session_gets_a_private_folder():
    spark = _session(_Context("local[2]"))
    root = session.checkpoint_root(spark)
    assert root and session.checkpoint_root(spark) == root


def test_scratch_paths_are_unique(spark):
    assert session.scratch_path(spark, "a") != session.scratch_path(spark, "a")
