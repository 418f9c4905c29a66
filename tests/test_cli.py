"""The command line runs batch jobs and bounded streams."""

import os
import subprocess
import sys

import feeds
import helpers as H

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args, cwd=ROOT):
    env = dict(os.environ, PYTHONPATH=ROOT)
    return subprocess.run([sys.executable, "-m", "postpulse", "--master", "local[2]", *args],
                          cwd=cwd, env=env, capture_output=True, text=True, timeout=600)


def test_batch_job_prints_rows(tmp_path):
    out = tmp_path / "ranking"
    done = _run("batch", "hashtag_top20", H.sf_dir("sf0.001"), "--show", "3", "--write", str(out))
    assert done.returncode == 0, done.stderr[-2000:]
    assert "only showing top 3 rows" in done.stdout
    assert any(name.endswith(".parquet") for name in os.listdir(out))


def test_bounded_export_stream(tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    feeds.stage(str(feed))
    done = _run("stream", "export", "--feed", str(feed), "--out", str(tmp_path / "export"),
                "--checkpoint", str(tmp_path / "ck"), "--available-now")
    assert done.returncode == 0, done.stderr[-2000:]
    assert os.path.isdir(tmp_path / "export" / "_spark_metadata")
