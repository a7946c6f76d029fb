"""Stored tables: a replace publishes a new version, readers see whole versions only."""

import os

import pytest

from trendlens.sources.store import TableStore
from trendlens.streaming.sinks import BatchParts


def test_replace_then_read_latest(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = store.replace(spark.createDataFrame([(1,)], "x int"), "t")
    second = store.replace(spark.createDataFrame([(2,), (3,)], "x int"), "t")
    assert store.current_path("t") == second
    assert sorted(r[0] for r in store.read("t").collect()) == [2, 3]
    assert len(store.versions("t")) == 2 and os.path.isdir(first)


def test_uncommitted_version_is_invisible(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace(spark.createDataFrame([(1,)], "x int"), "t")
    # A folder without the commit marker, as a writer that died half-way leaves it.
    os.makedirs(tmp_path / "t" / "version=99999999999999999999-deadbeef")
    assert [r[0] for r in store.read("t").collect()] == [1]


def test_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TableStore(spark, str(tmp_path)).read("nothing")


def test_batch_replay_changes_nothing(spark, tmp_path):
    parts = BatchParts(spark, str(tmp_path / "b"), "k string, n bigint")
    assert parts.read().count() == 0
    delta = spark.createDataFrame([("a", 1), (None, 2)], "k string, n bigint")
    assert parts.add(delta, 0)
    assert not parts.add(delta, 0)
    os.makedirs(tmp_path / "b" / "batch=000000000001-deadbeef")  # as a writer that died half-way leaves it
    assert parts.add(delta, 1)
    assert sorted((tuple(r) for r in parts.read().collect()), key=str) == sorted([("a", 1, 0), (None, 2, 0), ("a", 1, 1), (None, 2, 1)], key=str)


def test_shared_dir_comes_from_the_session(spark):
    from trendlens.sources.store import CHECKPOINT_CONF, shared_dir

    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        assert shared_dir(spark) == configured.rstrip("/")
    else:
        assert shared_dir(spark) == spark.sparkContext.getCheckpointDir().rstrip("/")
    assert shared_dir(spark) == shared_dir(spark)


def test_local_session_without_a_shared_folder_gets_one(tmp_path):
    # A separate Python process, so a brand-new session starts with no checkpoint setting.
    import subprocess
    import sys

    code = (
        "import sys; sys.path.insert(0, %r)\n"
        "from pyspark.sql import SparkSession\n"
        "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "assert not s.conf.get('spark.checkpoint.dir', None)\n"
        "from trendlens.sources.store import shared_dir\n"
        "d = shared_dir(s); print('DIR', d, d == shared_dir(s))\n"
        "print('ROWS', s.range(5).checkpoint().count())\n"
    ) % os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    conf_dir = tmp_path / "conf"  # an empty configuration folder: no cluster defaults
    conf_dir.mkdir()
    env = dict(os.environ, SPARK_CONF_DIR=str(conf_dir))
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300, cwd=tmp_path, env=env)
    assert "ROWS 5" in out.stdout, out.stderr[-2000:]
    assert " True" in out.stdout
