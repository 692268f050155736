import tempfile

from riskstream.__main__ import jobs, main


def test_lists_jobs(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "score_transactions" in out and "user_sessions" in out
    assert "raw_records" not in jobs()


def test_runs_a_job_to_parquet(spark, sf_small):
    out = tempfile.mkdtemp(prefix="riskstream-cli-") + "/top"
    assert main(["run", "top_users_by_volume", sf_small, "--out", out, "--master", "local[2]"]) == 0
    assert spark.read.parquet(out).count() == 20
