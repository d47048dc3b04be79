"""The shared work folder comes from the session, never from a local fallback."""

from __future__ import annotations

import pytest

from martforge import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, folder):
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder


class _Session:
    def __init__(self, conf, folder=None):
        self.conf, self.sparkContext = _Conf(conf), _Context(folder)


def test_shared_root_prefers_the_setting():
    s = _Session({"spark.checkpoint.dir": "hdfs://shared/tmp/"}, "file:/elsewhere")
    assert session.shared_root(s) == "hdfs://shared/tmp"
    assert session.run_folder(s, "abc") == "hdfs://shared/tmp/martforge/run-abc"


def test_shared_root_falls_back_to_the_context_folder():
    assert session.shared_root(_Session({}, "file:/ckpt/123")) == "file:/ckpt/123"


def test_shared_root_refuses_without_a_shared_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_root(_Session({}, None))
