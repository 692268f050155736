import glob
import tempfile
from riskstream.plans import history_jobs, scoring_jobs


def test_compaction_keeps_rows_and_reduces_files(spark, sf_small):
    src = tempfile.mkdtemp(prefix="riskstream-small-") + "/scored"
    spark.read.parquet(f"{sf_small}/scored_rows.parquet").repartition(40).write.parquet(src)
    assert len(glob.glob(f"{src}/part-*")) == 40
    root = tempfile.mkdtemp(prefix="riskstream-compacted-") + "/table"
    out = history_jobs.compact_scored_files(spark, sf_small, table_root=root, source_path=src)
    before = spark.read.parquet(src)
    assert out.exceptAll(before.select(*out.columns)).count() == 0
    assert before.select(*out.columns).exceptAll(out).count() == 0
    assert len(glob.glob(f"{root}/v=000001/part-*")) == 1


def test_quarantine_writes_both_outputs(spark, sf_small):
    out = tempfile.mkdtemp(prefix="riskstream-quarantine-")
    bad = scoring_jobs.quarantine_bad_messages(spark, sf_small, out_dir=out)
    good = spark.read.parquet(f"{out}/scored")
    total = spark.read.parquet(f"{sf_small}/tx_messages.parquet").count()
    assert bad.count() + good.count() == total
    assert bad.join(good, "record_id").count() == 0
    assert set(r[0] for r in bad.select("reason").distinct().collect()) <= {"null_value", "not_json_object"}
