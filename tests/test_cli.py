"""The command-line runner lists and runs queries."""

import tempfile

from downline.__main__ import main, query_names


def test_lists_every_query(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "family_pairs" in listed and "nightly_rebuild" in listed and listed == query_names()


def test_runs_a_query_into_a_folder(spark, data_root):
    out = tempfile.mkdtemp(prefix="cli-") + "/regions"
    assert main(["region_leader_summary", f"{data_root}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
