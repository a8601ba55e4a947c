"""The command line lists every job and runs one."""

from __future__ import annotations

from tests.conftest import data_dir
from yuholake.__main__ import main


def test_runs_a_job(spark, data_root, tmp_path, capsys):
    out = tmp_path / "counts"
    assert main(["run", "screen_counts", data_dir(data_root, "sf0.001"), "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == 4
