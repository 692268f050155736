"""Streams equal batch, resume without loss or repeats, one deadline, failures raised."""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from riskstream.plans import REPORT_CLOCK
from riskstream.plans import scoring_jobs as sj
from riskstream.plans import stream_jobs as sjobs
from riskstream.sources.topics import LandedTopic
from riskstream.streaming import pipelines as sp
from riskstream.streaming.runner import run_queries


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: r[0])


def _fresh():
    return tempfile.mkdtemp(prefix="riskstream-test-")


def test_stream_equals_batch(spark, sf_small):
    streamed = sjobs.score_stream_to_parquet(spark, sf_small, out_root=_fresh())
    batch = sj.score_transactions(spark, sf_small)
    assert streamed.columns == batch.columns
    assert _rows(streamed) == _rows(batch)


def test_fan_out_alerts_have_their_rows(spark, sf_small):
    root = _fresh()
    alerts = sjobs.score_and_alert_stream(spark, sf_small, out_root=root)
    batch = sj.encode_alerts(spark, sf_small)
    assert _rows(alerts.select("record_id", "value")) == _rows(batch)
    scored = spark.read.parquet(f"{root}/scored")
    assert alerts.join(scored, "record_id", "left_anti").count() == 0
    lines = spark.read.text(f"{root}/alerts").select("value").collect()
    assert sorted(r.value for r in lines) == sorted(r.value for r in batch.collect())


def test_resume_adds_each_record_once(spark, sf_small):
    root = _fresh()
    landing = f"{root}/landing"
    raw = spark.read.parquet(f"{sf_small}/tx_messages.parquet")
    first = raw.where(F.col("record_id") % 2 == 0)
    topic = LandedTopic(landing, "part-")
    paths = sp.RunPaths(f"{root}/out")
    first.write.parquet(landing)
    sp.score_to_parquet(spark, topic, paths, now=REPORT_CLOCK, preview=False)
    sp.score_to_parquet(spark, topic, paths, now=REPORT_CLOCK, preview=False)  # nothing new: adds nothing
    assert sp.read_scored(spark, paths).count() == first.count()
    raw.where(F.col("record_id") % 2 == 1).write.mode("append").parquet(landing)
    sp.score_to_parquet(spark, topic, paths, now=REPORT_CLOCK, preview=False)
    final = sp.read_scored(spark, paths)
    assert final.count() == raw.count()
    assert final.select("record_id").distinct().count() == raw.count()


def test_fresh_checkpoint_on_old_output_is_refused(spark, sf_small):
    root = _fresh()
    sp.score_to_parquet(spark, sjobs.raw_topic(sf_small), sp.RunPaths(root), now=REPORT_CLOCK, preview=False)
    os.rename(f"{root}/_checkpoints", f"{root}/_checkpoints_moved")
    with pytest.raises(RuntimeError):
        sp.score_to_parquet(spark, sjobs.raw_topic(sf_small), sp.RunPaths(root), now=REPORT_CLOCK, preview=False)


def test_isolated_runs_each_hold_everything(spark, sf_small):
    out = sjobs.isolated_score_runs(spark, sf_small, out_root=_fresh())
    n = spark.read.parquet(f"{sf_small}/tx_messages.parquet").count()
    counts = {r["run_id"]: (r["n"], r["d"]) for r in
              out.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"),
                                        F.countDistinct("record_id").alias("d")).collect()}
    assert counts == {"a": (n, n), "b": (n, n)}


def test_one_deadline_for_all_queries(spark, sf_small):
    root = _fresh()
    start = time.monotonic()
    result = sp.score_and_alert(spark, sjobs.raw_topic(sf_small), sp.RunPaths(root), now=REPORT_CLOCK,
                                trigger="1 second", preview=False, run_seconds=6)
    elapsed = time.monotonic() - start
    assert result.timed_out and elapsed < 6 + 5
    assert all(not q.isActive for q in spark.streams.active if q.name and q.name.endswith("_main"))
    written = sp.read_scored(spark, sp.RunPaths(root))
    assert written.count() == written.select("record_id").distinct().count()


def test_failed_query_stops_the_others_and_raises(spark, sf_small):
    root = _fresh()
    scored = sp.scored_stream(sp.read_topic_stream(spark, sjobs.raw_topic(sf_small)), now=REPORT_CLOCK)
    good = sp.start_scored_sink(scored, sp.RunPaths(root), trigger="1 second")
    failing = scored.select(F.assert_true(F.col("score") < 0).alias("x")).writeStream.format("noop").option(
        "checkpointLocation", f"{root}/_checkpoints/failing").trigger(processingTime="1 second").start()
    with pytest.raises(Exception):
        run_queries(spark, [good, failing], run_seconds=60)
    assert not good.isActive and not failing.isActive


def test_stream_card_state_equals_batch(spark, sf_small):
    from riskstream.plans import topic_reports as tr
    streamed = sjobs.stateful_card_score_stream(spark, sf_small, out_root=_fresh())
    batch = tr.stateful_card_score(spark, sf_small)
    cols = ["transaction_id", "prior_count_1h", "prior_amount_1h", "score"]
    assert streamed.count() == batch.count()
    assert streamed.select(*cols).exceptAll(batch.select(*cols)).count() == 0


def test_stream_card_state_hour_buckets_equal_batch(spark, sf_small):
    from riskstream.plans import topic_reports as tr
    streamed = sjobs.stateful_card_score_stream(spark, sf_small, card_slots=64, bucket_hours=1, out_root=_fresh())
    batch = tr.stateful_card_score(spark, sf_small)
    cols = ["transaction_id", "prior_count_1h", "prior_amount_1h", "score"]
    assert streamed.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(streamed.select(*cols)).count() == 0


def test_label_queue_rerun_adds_nothing(spark, sf_small):
    root = _fresh()
    paths = sp.RunPaths(root)
    sp.append_label_queue(spark, sjobs.alert_topic(sf_small), paths, now=REPORT_CLOCK)
    first = sp.read_label_queue_rows(spark, paths).count()
    sp.append_label_queue(spark, sjobs.alert_topic(sf_small), paths, now=REPORT_CLOCK)
    assert sp.read_label_queue_rows(spark, paths).count() == first
    assert sp.read_label_queue_lines(spark, paths).count() == first
