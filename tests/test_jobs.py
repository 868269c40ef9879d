"""The featurize job run as a standalone process."""

from __future__ import annotations

import glob
import os
import subprocess
import sys

from tests import fixture_tables as fx

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args):
    env = dict(os.environ, PYTHONPATH=REPO + os.pathsep + os.environ.get("PYTHONPATH", ""))
    return subprocess.run([sys.executable, "-m", "reelframe.plans.featurize", *args], env=env,
                          capture_output=True, text=True, timeout=600)


def test_featurize_job_writes_csv_and_refuses_existing_output(spark, tmp_path):
    data = fx.write_tables(spark, str(tmp_path / "data"))
    out = str(tmp_path / "features")
    first = _run(data, out, "--files", "1")
    assert first.returncode == 0, first.stderr[-2000:]
    parts = glob.glob(os.path.join(out, "part-*.csv"))
    assert len(parts) == 1
    content = open(parts[0], encoding="utf-8").read()
    header = content.splitlines()[0].split(",")
    assert len(header) == 44 and header[:5] == ["movieId", "title", "label", "gCount", "tCount"]
    assert len(content.splitlines()) == 1 + 5
    second = _run(data, out)
    assert second.returncode != 0
    assert open(parts[0], encoding="utf-8").read() == content
