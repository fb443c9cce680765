"""The command line runs a whole job and writes its table."""

from __future__ import annotations

import glob
import os

from hitparade.__main__ import main


def test_report_from_the_command_line(spark, sf0001, scratch_dir, capsys):
    out = os.path.join(scratch_dir, "report")
    assert main(["report", sf0001, "--out", out, "--show", "3"]) == 0
    assert glob.glob(os.path.join(out, "report", "*.parquet"))
    assert "section" in capsys.readouterr().out
