"""Streams that meet in published messages only, and streams beside stored history."""

import pytest
from pyspark.sql import functions as F

from riskstream.operators import messages as msg
from riskstream.plans import REPORT_CLOCK, scoring_jobs, stream_jobs
from riskstream.sources.topics import LandedTopic
from riskstream.streaming import pipelines as sp


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_queue_holds_the_alerts_as_they_were(spark, folder, request, tmp_path):
    base = request.getfixturevalue(folder)
    first = _rows(stream_jobs.raw_to_label_queue(spark, base, out_root=str(tmp_path / "run")))
    alerts = scoring_jobs.select_alerts(spark, base)
    text = [F.coalesce(c, F.lit("")).alias(n) for c, n in (("transaction_id", "tx_id"), ("user_id", "user_id"), ("card_id", "card_id"))]
    want = alerts.select(F.lit("2025-04-01 00:00:00").alias("queued_at"), *text, "amount",
                         *[F.coalesce(c, F.lit("")).alias(c) for c in ("currency", "merchant")], "score")
    assert first == _rows(want) and first
    assert _rows(stream_jobs.raw_to_label_queue(spark, base, out_root=str(tmp_path / "run"))) == first


def test_scored_topic_and_table_agree(spark, odd_dir, tmp_path):
    got = stream_jobs.scored_topic_publish(spark, odd_dir, out_root=str(tmp_path / "run"))
    stored = scoring_jobs.score_transactions(spark, odd_dir)
    assert _rows(got.drop("value")) == _rows(stored)
    lines = spark.read.option("lineSep", "\n").text(str(tmp_path / "run" / "transactions.scored"))
    assert _rows(lines) == _rows(got.select("value"))
    schema = ", ".join(f"{n} {'string' if t == 'timestamp' else t}" for n, t in stored.dtypes if n != "record_id")
    back = got.select("record_id", F.from_json("value", schema).alias("m")).select("record_id", "m.*")
    back = back.withColumns({c: F.to_timestamp(c) for c in ("ts", "ingest_ts")})
    assert _rows(back) == _rows(stored)


def test_a_failed_topic_stops_the_table_too(spark, sf_small, tmp_path, monkeypatch):
    monkeypatch.setattr(msg, "scored_message", lambda df: F.raise_error(F.lit("topic is gone")))
    with pytest.raises(Exception, match="topic is gone"):
        sp.score_and_publish(spark, LandedTopic(sf_small, "tx_messages"), sp.RunPaths(str(tmp_path / "run")), "scored_messages",
                             now=REPORT_CLOCK, trigger="1 second")
    assert spark.streams.active == []


def test_history_is_the_same_however_the_stream_is_cut(spark, sf_small, tmp_path):
    for name in ("scored_rows", "verdicts"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.read.parquet(f"{sf_small}/tx_messages.parquet").repartition(5).write.parquet(f"{tmp_path}/tx_messages.parquet")
    whole = stream_jobs.score_with_history_stream(spark, str(tmp_path)).collect()
    parts = stream_jobs.score_with_history_stream(spark, str(tmp_path), max_files_per_batch=2).collect()
    assert sorted(map(str, whole)) == sorted(map(str, parts)) and len(whole) == 1000
    frauds = {r[0] for r in spark.sql(f"""select transaction_id from (select transaction_id, max(struct(labelled_at,
        lower(trim(verdict)) = 'fraud' as f)).f as f from parquet.`{tmp_path}/verdicts.parquet`
        where lower(trim(verdict)) in ('fraud', 'legit') group by 1) where f""").collect()}
    latest = {}
    for r in spark.read.parquet(f"{tmp_path}/scored_rows.parquet").where("transaction_id is not null").orderBy("ingest_ts").collect():
        latest[r.transaction_id] = r
    live = {r.record_id: r for r in spark.read.parquet(f"{tmp_path}/tx_messages.parquet").transform(
        lambda t: msg.parse_records(t, keep=["record_id"])).collect()}
    for r in whole:
        card, device = live[r.record_id].card_id, live[r.record_id].device_id
        on_card = [x for x in latest.values() if card is not None and x.card_id == card]
        amounts = [x.amount for x in on_card if x.amount is not None and x.amount == x.amount]
        assert r.card_transactions == len(on_card) and r.card_frauds == sum(x.transaction_id in frauds for x in on_card)
        assert r.device_frauds == sum(x.device_id == device and x.transaction_id in frauds for x in latest.values() if device is not None)
        assert r.new_device == (None if None in (card, device) else bool(on_card) and device not in {x.device_id for x in on_card})
        assert r.card_avg_amount == (pytest.approx(sum(amounts) / len(amounts)) if amounts else None)


def test_one_wrong_clock_makes_no_window_late(spark, tmp_path):
    def land(rows):  # made-up records
        values = [(i, f'{{"card_id":"{card}","amount":1,"timestamp":"{ts}"}}', at) for i, card, ts, at in rows]
        spark.createDataFrame(values, "record_id long, text string, at string").selectExpr(
            "record_id", "'transactions.raw' as topic", "0 as kafka_partition", "record_id as kafka_offset", "cast(null as binary) as kafka_key",
            "cast(text as binary) as value", "to_timestamp(at) as kafka_ts").coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/in/tx_messages.parquet")

    def run():
        return {r.card_id for r in stream_jobs.watermarked_window_counts(spark, f"{tmp_path}/in", out_root=f"{tmp_path}/out").collect()}
    land([(1, "ahead", "2099-01-01T00:00:00Z", "2025-03-01 10:00:00")])
    run()
    land([(2, "right", "2025-03-01T10:05:00Z", "2025-03-01 10:05:01")])
    run()
    land([(3, "later", "2025-03-01T12:00:00Z", "2025-03-01 12:00:01")])
    assert run() == {"ahead", "right"}
