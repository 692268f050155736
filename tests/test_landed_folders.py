"""Streams over a topic that lands as a folder of part files, one file per micro-batch."""

import os
import subprocess
import sys

import pytest

from riskstream.functions.json import is_json_object
from riskstream.plans import scoring_jobs, stream_jobs
from riskstream.schemas import RECORD_SCHEMA
from riskstream.sources.topics import LandedTopic, read_topic_batch, read_topic_stream
from riskstream.streaming import pipelines as sp


@pytest.fixture(scope="module")
def folder(spark, sf_small, tmp_path_factory):
    """The small raw topic in 20 files in broker order."""
    base = str(tmp_path_factory.mktemp("landed"))
    table = f"{base}/tx_messages.parquet"
    spark.read.parquet(f"{sf_small}/tx_messages.parquet").repartitionByRange(20, "kafka_ts").write.parquet(table)
    for i, name in enumerate(sorted(n for n in os.listdir(table) if n.startswith("part-"))):
        os.utime(f"{table}/{name}", (1000 + 10 * i, 1000 + 10 * i))  # the stream takes files by age
    return base


def scored(spark, folder):
    topic = LandedTopic(folder, "tx_messages", max_files_per_trigger=1)
    return sp.scored_stream(read_topic_stream(spark, topic, RECORD_SCHEMA), now="2025-04-01",
                            keep=["record_id", "kafka_ts", "kafka_partition", "kafka_offset"])


def test_folder_and_file_give_the_same_scores(spark, sf_small, folder):
    one = stream_jobs.score_stream_to_parquet(spark, sf_small)
    many = stream_jobs.score_stream_to_parquet(spark, folder)
    assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty() and many.count() > 0
    assert read_topic_batch(spark, LandedTopic(folder, "tx_messages")).count() == many.count()


def test_rule_versions_do_not_depend_on_the_driver_zone(sf_small):
    code = ("import sys; from riskstream.session import build_session; from riskstream.plans import scoring_jobs as s; "
            "spark = build_session('local[2]', shuffle_partitions=2); "
            "print('FOUND', sorted(map(tuple, s.score_with_rule_versions(spark, sys.argv[1])"
            ".groupBy('rule_version').count().collect())))")
    found = {zone: subprocess.run([sys.executable, "-c", code, sf_small], env=os.environ | {
        "TZ": zone, "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))},
        capture_output=True, text=True, check=True).stdout.split("FOUND")[1] for zone in ("UTC", "America/New_York")}
    assert found["UTC"] == found["America/New_York"]


def test_text_after_an_object_and_single_quotes_are_no_object(spark):
    # Made-up messages, broken on purpose.
    texts = ['{"a":1}', '{"a":1} \n', '{"a":1} x', "{'a':1}", "[1]", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(is_json_object("t").alias("ok"))
    assert [r.ok for r in rows.collect()] == [True, True, False, False, False, False]


def test_alert_filter_parses_once(spark, sf_small):
    plan = scoring_jobs.select_alerts(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
