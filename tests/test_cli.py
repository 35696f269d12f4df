"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import os
import tempfile

from feed_tables import data_root
from courtside.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = {line.split(":")[0] for line in capsys.readouterr().out.splitlines()}
    assert listed == set(available_jobs()) and "turnovers_by_season" in listed


def test_writes_a_job_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="courtside-cli-"), "audit")
    assert main(["audit_play_by_play", os.path.join(data_root(), "sf0.001"), "--output", out]) == 0
    row = spark.read.parquet(out).first()
    assert row.total_actions > 0 and row.games > 0


def test_first_rows_of_a_table(spark, tmp_path, capfd):
    from courtside.sinks.warehouse import replace_table
    replace_table(spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "id int, name string"), "shown_rows", str(tmp_path))
    assert main(["--table", "shown_rows", "--order", "id", "--show", "2"]) == 0
    shown = capfd.readouterr().out
    assert "a" in shown and shown.index("|1") < shown.index("|2") and "|3" not in shown
